"""Rows at given positions of a sort order, found by counting instead of sorting.

A tile of a ranking ends at one row, so scoring a table needs only the last row of each tile; every row is then
compared with these few. They are found by narrowing: each round takes approximate quantiles near the wanted
positions, counts exactly how many rows lie between them, and goes on within the gaps that hold a wanted position.
All keys share the same two passes a round, which read only the keys. A pass shuffles a few counts per task.

NULL is the smallest value of a key.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.operators.ranking import search_marks

# Error of the approximate quantiles: one in this many rows. A round narrows a gap about as far.
ACCURACY = 5000
# Quantiles that divide the gap when it isn't known where in it the wanted row lies.
GRID = 64
# Characters by which the ids of rows with equal values are narrowed in a round: 4,096 groups of hex ids.
ID_STEP = 3

Gap = tuple  # open interval of values (low, high) that holds a wanted row; None is no bound


@dataclass(frozen=True)
class Found:
    """The value at a position, the rows that come before that value and those that hold it."""

    value: object
    before: int
    rows: int


@dataclass(frozen=True)
class Cut:
    """The last row of a tile. Of the rows that hold its value, those belong to the tile whose first `id_length` characters
    of the id are at most `last_id`; None: all."""

    value: object
    last_id: str | None = None
    id_length: int = 0


def _marks(df: DataFrame, gaps: dict[tuple[str, Gap], Iterable[float]]) -> dict[str, list]:
    """Values that divide the gaps, sorted per key: their quantiles at the given fractions, least value and bounds.

    The least value is always one that rows hold, so each round settles at least one value, however coarse the quantiles.
    """
    wanted = []
    for i, ((key, (low, high)), fractions) in enumerate(gaps.items()):
        inside = F.col(key).isNotNull()
        inside = inside if low is None else inside & (F.col(key) > F.lit(low))
        inside = inside if high is None else inside & (F.col(key) < F.lit(high))
        value = F.when(inside, F.col(key))
        wanted += [F.percentile_approx(value, sorted(set(fractions)), ACCURACY).alias(f"quantiles_{i}"),
                   F.min(value).alias(f"least_{i}")]
    row = df.agg(*wanted).first()
    marks: dict[str, set] = {}
    for i, (key, gap) in enumerate(gaps):
        marks.setdefault(key, set()).update([*(row[f"quantiles_{i}"] or []), row[f"least_{i}"], *gap])
    return {key: sorted(values - {None}) for key, values in marks.items()}


def _histogram(df: DataFrame, marks: dict[str, list], summed: bool = False) -> dict[str, list[tuple]]:
    """Per key, (bin, rows, sum of values) in ascending order: bin 2i + 1 holds marks[i], bin 2i the gap below it, -1 NULLs."""
    parts = [F.struct(F.lit(key).alias("key"), F.when(F.col(key).isNull(), -1).otherwise(search_marks(F.col(key), values)).alias("bin"),
                      (F.col(key) if summed else F.lit(None).cast("int")).alias("value")) for key, values in marks.items()]
    counted = df.select(F.explode(F.array(*parts)).alias("part")).groupBy("part.key", "part.bin").agg(
        F.count(F.lit(1)), F.sum("part.value"))
    bins: dict[str, list[tuple]] = {key: [] for key in marks}
    for key, *counts in counted.collect():
        bins[key].append(tuple(counts))
    return {key: sorted(values, key=lambda b: b[0]) for key, values in bins.items()}


def _gap(marks: list, index: int) -> Gap:
    """The gap of an even bin."""
    at = index // 2
    return (marks[at - 1] if at else None, marks[at] if at < len(marks) else None)


def values_at(df: DataFrame, positions: dict[str, list[int]], n: int) -> dict[tuple[str, int], Found]:
    """For each key, the values at 1-based ascending positions among all `n` rows."""
    found: dict[tuple[str, int], Found] = {}
    waiting = {(key, p): ((None, None), 0, n) for key, wanted in positions.items() for p in wanted if 1 <= p <= n}
    while waiting:
        gaps: dict[tuple[str, Gap], set] = {}
        for (key, position), (gap, before, rows) in waiting.items():
            near = (position - before) / rows
            gaps.setdefault((key, gap), set()).update(
                min(1.0, max(0.0, near + step / ACCURACY)) for step in (-2, -1, 0, 1, 2))
        marks = _marks(df, gaps)
        bins = _histogram(df, marks)
        for key, position in list(waiting):
            before = 0
            for index, rows, _ in bins[key]:
                if position <= before + rows:
                    break
                before += rows
            if index % 2:
                found[key, position] = Found(None if index < 0 else marks[key][index // 2], before, rows)
                del waiting[key, position]
            else:
                waiting[key, position] = (_gap(marks[key], index), before, rows)
    return found


def _equals(key: str, value) -> Column:
    return F.col(key).isNull() if value is None else F.col(key) == F.lit(value)


def _last_ids(df: DataFrame, ties: dict[tuple, tuple[str, object, int]], id_col: str, skip: int) -> dict[tuple, tuple]:
    """Among rows that hold a value, the start of an id, and its length, that part the first k of them, by id, from the others.

    `ties` gives (key, value, k) per name. Rows that share even the id can't be parted.
    """
    found: dict[tuple, tuple] = {}
    names, start, left = list(ties), dict.fromkeys(ties, ""), {name: k for name, (_, _, k) in ties.items()}
    length = skip
    while left:
        length += ID_STEP
        parts = [F.when(_equals(ties[name][0], ties[name][1]) & F.col(id_col).startswith(start[name]),
                        F.struct(F.lit(names.index(name)).alias("tie"), F.substring(id_col, 1, length).alias("start")))
                 for name in left]
        groups = df.select(F.explode(F.array_compact(F.array(*parts))).alias("part")).groupBy("part.tie", "part.start").count()
        by_tie: dict[int, list] = {}
        for tie, text, rows in groups.collect():
            by_tie.setdefault(tie, []).append((text, rows))
        for name in list(left):
            for text, rows in sorted(by_tie[names.index(name)]):
                if left[name] <= rows:
                    break
                left[name] -= rows
            start[name] = text
            if left[name] == rows or len(text) < length:
                found[name] = (text, length)
                del left[name]
    return found


def tile_cuts(df: DataFrame, ends: dict[str, list[int]], n: int, descending: Iterable[str] = (), id_col: str = "customer_id",
              id_skip: int = 0) -> dict[str, list[Cut]]:
    """The last row of each tile, for several keys at once.

    `ends` gives the 1-based positions at which tiles end, in the order of the key (`descending` for those named) and then
    of the ids, ascending. Ids must not be NULL; their first `id_skip` characters are expected to be alike. Ends
    beyond the last row are left out.
    """
    falling = set(descending)
    rising = {key: sorted({n - p + 1 if key in falling else p for p in wanted if 1 <= p <= n}) for key, wanted in ends.items()}
    values = values_at(df, rising, n)
    ties, cuts = {}, {}
    for key, wanted in ends.items():
        for p in (p for p in wanted if 1 <= p <= n):
            at = values[key, n - p + 1 if key in falling else p]
            first = n - at.before - at.rows if key in falling else at.before
            cuts[key, p] = at.value
            if p - first < at.rows:
                ties[key, p] = (key, at.value, p - first)
    last = _last_ids(df, ties, id_col, id_skip)
    return {key: [Cut(cuts[key, p], *last.get((key, p), ())) for p in wanted if 1 <= p <= n] for key, wanted in ends.items()}


def tile(key: str, cuts: list[Cut], descending: bool = False, id_col: str = "customer_id") -> Column:
    """The 1-based tile of a row: one more than the tiles that end before it."""
    number = F.lit(1)
    for cut in cuts:
        if cut.value is None:
            beyond = F.lit(False) if descending else F.col(key).isNotNull()
        elif descending:
            beyond = F.col(key).isNull() | (F.col(key) < F.lit(cut.value))
        else:
            beyond = F.coalesce(F.col(key) > F.lit(cut.value), F.lit(False))
        if cut.last_id is not None:
            beyond = beyond | (F.coalesce(_equals(key, cut.value), F.lit(False))
                               & (F.substring(id_col, 1, cut.id_length) > F.lit(cut.last_id)))
        number = number + beyond.cast("int")
    return number


def smallest_top_group(df: DataFrame, key: str, share: Fraction) -> tuple[int, Fraction, int, Fraction] | None:
    """The fewest rows with the largest values that hold at least `share` (up to 1) of the sum of `key`.

    Returns (rows, their sum, all rows, whole sum), or None if the whole sum is 0. Values must not be negative. Rows
    with the crossing value all weigh the same, so their number follows by division.
    """
    gap: Gap = (None, None)
    while True:
        marks = _marks(df, {(key, gap): [i / GRID for i in range(1, GRID)]})
        bins = [(index, rows, Fraction(value or 0)) for index, rows, value in _histogram(df, marks, summed=True)[key]]
        n, total = sum(rows for _, rows, _ in bins), sum(value for _, _, value in bins)
        if not total:
            return None
        rows_above, above = 0, Fraction(0)
        for index, rows, value in reversed(bins):
            if above + value >= total * share:
                break
            rows_above, above = rows_above + rows, above + value
        if index % 2:
            one = Fraction(marks[key][index // 2])
            more = ceil((total * share - above) / one)
            return rows_above + more, above + more * one, n, total
        gap = _gap(marks[key], index)
