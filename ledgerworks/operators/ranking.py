"""Exact global ranks, running sums and order statistics without a single-task sort.

A window with ORDER BY and no PARTITION BY makes Spark move every row to one
task. These helpers compute the same numbers in three distributed steps:

1. Cut the sort order into buckets whose boundaries come from approximate
   quantiles (or, for uniformly spread hex keys, from a key prefix). The
   boundaries are frozen as literals, so the approximation only affects how
   evenly rows spread, never the result.
2. A value repeated so often that its rows would overload one bucket gets a
   bucket of its own, split further by the leading characters of the tie-break
   column. That keeps the (key, tie-break) order, because a string prefix
   orders like the string.
3. Count (and sum) rows per bucket. That table has at most a few thousand
   rows per heavy value, so its running totals are taken in one small window
   and broadcast back as offsets for windows partitioned by bucket.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket the helpers aim for; a bucket is sorted by one task.
DEFAULT_ROWS_PER_BUCKET = 2_000_000
# Most quantile boundaries requested; the search over them is a binary CASE tree.
DEFAULT_MAX_BUCKETS = 1024
# Longest tie-break prefix used to split one heavy value (16^4 parts for hex ids).
MAX_SPLIT_CHARS = 4
# Fewest rows worth a bucket of their own when spreading a ranking over the shuffle partitions.
MIN_ROWS_PER_TASK = 250_000

_B, _S = "_rk_bucket", "_rk_split"


@dataclass(frozen=True)
class Buckets:
    """Bucket assignment of one sort order: column expressions plus the literals behind them."""

    bucket: Column
    split: Column
    boundaries: tuple
    heavy: tuple
    single: bool = False


def search_marks(key: Column, values: list, lo: int = 0, hi: int | None = None) -> Column:
    """Place of a non-NULL key among sorted values: 2c for the gap below values[c], 2c+1 for values[c] itself."""
    hi = len(values) if hi is None else hi
    if lo == hi:
        if lo == len(values):
            return F.lit(2 * lo)
        return F.when(key == F.lit(values[lo]), F.lit(2 * lo + 1)).otherwise(F.lit(2 * lo))
    mid = (lo + hi) // 2
    return F.when(key <= F.lit(values[mid]), search_marks(key, values, lo, mid)) \
        .otherwise(search_marks(key, values, mid + 1, hi))


def _split_chars(heaviest_rows: float, rows_per_bucket: int) -> int:
    if heaviest_rows <= rows_per_bucket:
        return 0
    return min(MAX_SPLIT_CHARS, max(1, math.ceil(math.log(heaviest_rows / rows_per_bucket, 16))))


def wanted_buckets(df: DataFrame, n: int, rows_per_bucket: int, max_buckets: int) -> int:
    """Buckets for n rows: enough to cap each at rows_per_bucket, and enough to use every shuffle
    partition once each still gets MIN_ROWS_PER_TASK rows."""
    try:
        parallelism = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    except Exception:
        parallelism = 1
    spread = min(parallelism, n // MIN_ROWS_PER_TASK) if rows_per_bucket >= MIN_ROWS_PER_TASK else 1
    return max(1, min(max_buckets, max(math.ceil(n / rows_per_bucket), spread)))


def quantile_buckets(df: DataFrame, key: str, descending: bool = False, tiebreak: str | None = None,
                     tiebreak_skip: int = 0, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                     max_buckets: int = DEFAULT_MAX_BUCKETS, n: int | None = None) -> Buckets:
    """Order-preserving buckets of a numeric or date `key` from one approximate-quantile pass.

    With at most `rows_per_bucket` rows everything is one bucket and no pass is
    needed. Otherwise 4 quantiles per wanted bucket are requested, so a value
    holding half a bucket's worth of rows shows up at least twice and is given
    a bucket of its own.
    """
    n = df.count() if n is None else n
    want = wanted_buckets(df, n, rows_per_bucket, max_buckets)
    if want == 1:
        return Buckets(bucket=F.lit(0), split=F.lit(""), boundaries=(), heavy=(), single=True)
    points = min(4 * max_buckets, 4 * want)
    fractions = [i / points for i in range(1, points)]
    stats = df.agg(F.count(key).alias("nn"), F.percentile_approx(key, fractions, 10 * points).alias("q")).first()
    non_null = int(stats["nn"])
    quantiles = [v for v in (stats["q"] or []) if v is not None]
    multiplicity: dict = {}
    for v in quantiles:
        multiplicity[v] = multiplicity.get(v, 0) + 1
    rows_per_point = non_null / points
    target = min(rows_per_bucket, max(1, n // want))
    heavy = sorted(v for v, m in multiplicity.items() if m >= 2 and (m + 1) * rows_per_point > target / 2)
    kept = set(quantiles[3::4])
    values = sorted(kept | set(heavy))
    heaviest = max([(multiplicity[v] + 1) * rows_per_point for v in heavy] + [n - non_null, 0])
    chars = _split_chars(heaviest, target) if tiebreak else 0

    k = len(values)
    col = F.col(key)
    index = search_marks(col, values)
    if descending:
        index = F.lit(2 * k) - index
    bucket = F.when(col.isNull(), F.lit(2 * k + 1 if descending else -1)).otherwise(index)
    heavy_index = [2 * values.index(v) + 1 for v in heavy]
    heavy_index = [2 * k - i for i in heavy_index] if descending else heavy_index
    split = F.lit("")
    if chars:
        prefix = F.substring(F.col(tiebreak), tiebreak_skip + 1, chars)
        is_heavy = col.isNull() | bucket.isin(*heavy_index) if heavy_index else col.isNull()
        split = F.when(is_heavy, prefix).otherwise(F.lit(""))
    return Buckets(bucket=bucket, split=split, boundaries=tuple(values), heavy=tuple(heavy))


def prefix_buckets(df: DataFrame, key: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                   max_chars: int = 5, n: int | None = None) -> Buckets:
    """Buckets of a uniformly spread hex string key (such as a SHA-256) by its leading characters."""
    n = df.count() if n is None else n
    want = wanted_buckets(df, n, rows_per_bucket, 16 ** max_chars)
    chars = 0 if want <= 1 else min(max_chars, math.ceil(math.log(want, 16)))
    if not chars:
        return Buckets(bucket=F.lit(""), split=F.lit(""), boundaries=(), heavy=(), single=True)
    bucket = F.substring(F.col(key), 1, chars)
    return Buckets(bucket=F.coalesce(bucket, F.lit("")), split=F.lit(""), boundaries=(), heavy=())


def _ordering(key: str, descending: bool, tiebreak: str | None) -> list[Column]:
    order = [F.col(key).desc_nulls_last() if descending else F.col(key).asc_nulls_first()]
    if tiebreak:
        order.append(F.col(tiebreak).asc_nulls_first())
    return order


def global_rank(df: DataFrame, key: str, descending: bool = False, tiebreak: str | None = None,
                tiebreak_skip: int = 0, rank_col: str = "rank", running_of: str | None = None,
                running_col: str = "running_sum", min_rank_col: str | None = None,
                buckets: Buckets | None = None, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                max_buckets: int = DEFAULT_MAX_BUCKETS, n: int | None = None) -> DataFrame:
    """Add the 1-based position of each row in the order (key, tiebreak), as a long.

    Optionally adds `running_col`, the sum of `running_of` over all rows up to
    and including this one in the same order, and `min_rank_col`, the position
    of the first row with the same key (the SQL RANK() value), so that ties
    share it. Also adds `_rk_total_rows` and, with `running_of`, `_rk_total_sum`.
    Rows with equal (key, tiebreak) get distinct positions in an unspecified order.
    """
    if buckets is None:
        buckets = quantile_buckets(df, key, descending, tiebreak, tiebreak_skip, rows_per_bucket, max_buckets, n)
    if buckets.single:
        return _rank_in_one_bucket(df, key, descending, tiebreak, rank_col, running_of, running_col, min_rank_col)
    bucketed = df.withColumn(_B, buckets.bucket).withColumn(_S, buckets.split)

    aggs = [F.count(F.lit(1)).alias("_rk_rows")]
    if running_of:
        aggs.append(F.sum(running_of).alias("_rk_sum"))
        aggs.append(F.count(running_of).alias("_rk_valued"))
    counts = bucketed.groupBy(_B, _S).agg(*aggs)
    before = Window.orderBy(_B, _S).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(1))
    bucket_first = Window.partitionBy(_B)
    offsets = (counts
               .withColumn("_rk_offset", F.coalesce(F.sum("_rk_rows").over(before), F.lit(0)))
               .withColumn("_rk_total_rows", F.sum("_rk_rows").over(everything)))
    if min_rank_col:
        offsets = offsets.withColumn("_rk_bucket_start", F.min("_rk_offset").over(bucket_first))
    if running_of:
        offsets = (offsets
                   .withColumn("_rk_sum_offset", F.sum("_rk_sum").over(before))
                   .withColumn("_rk_valued_offset", F.coalesce(F.sum("_rk_valued").over(before), F.lit(0)))
                   .withColumn("_rk_total_sum", F.sum("_rk_sum").over(everything)))
    offsets = offsets.drop("_rk_rows", "_rk_sum", "_rk_valued")

    joined = bucketed.join(F.broadcast(offsets), [_B, _S], "inner")
    within = Window.partitionBy(_B, _S).orderBy(*_ordering(key, descending, tiebreak))
    out = joined.withColumn(rank_col, (F.col("_rk_offset") + F.row_number().over(within)).cast("long"))
    if min_rank_col:
        by_key = Window.partitionBy(_B, _S).orderBy(*_ordering(key, descending, None))
        out = out.withColumn(min_rank_col, (F.col("_rk_bucket_start") + F.rank().over(by_key)).cast("long"))
        out = out.drop("_rk_bucket_start")
    if running_of:
        frame = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = F.coalesce(F.col("_rk_sum_offset"), F.lit(0)) + F.coalesce(F.sum(running_of).over(frame), F.lit(0))
        valued = F.col("_rk_valued_offset") + F.count(running_of).over(frame)
        out = out.withColumn(running_col, F.when(valued > 0, running))
        out = out.drop("_rk_sum_offset", "_rk_valued_offset")
    return out.drop(_B, _S, "_rk_offset")


def _rank_in_one_bucket(df: DataFrame, key: str, descending: bool, tiebreak: str | None, rank_col: str,
                        running_of: str | None, running_col: str, min_rank_col: str | None) -> DataFrame:
    """All rows fit one bucket (at most rows_per_bucket of them): plain windows, same columns."""
    ordered = Window.orderBy(*_ordering(key, descending, tiebreak))
    everything = Window.partitionBy()
    out = df.withColumn(rank_col, F.row_number().over(ordered).cast("long"))
    out = out.withColumn("_rk_total_rows", F.count(F.lit(1)).over(everything))
    if min_rank_col:
        out = out.withColumn(min_rank_col, F.rank().over(Window.orderBy(*_ordering(key, descending, None)))
                             .cast("long"))
    if running_of:
        out = out.withColumn(running_col, F.sum(running_of).over(
            ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        out = out.withColumn("_rk_total_sum", F.sum(running_of).over(everything))
    return out


# --- order statistics -----------------------------------------------------------------------

def kth_smallest(df: DataFrame, key: str, positions: list[int], rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
                 max_buckets: int = DEFAULT_MAX_BUCKETS, n: int | None = None, _depth: int = 0) -> dict[int, object]:
    """Values at 1-based ascending positions of the non-NULL `key` values.

    Each position is found in a bucket of the approximate-quantile cut; a heavy
    value's bucket gives its value at once, and any other bucket is cut again
    until it is small enough to sort in one task. Returns {position: value};
    positions outside 1..n are left out. `n`, if given, counts the non-NULL values.
    """
    values = df.select(key).where(F.col(key).isNotNull())
    n = values.count() if n is None else n
    wanted_all = [p for p in positions if 1 <= p <= n]
    if not wanted_all:
        return {}
    if n <= rows_per_bucket:
        ranked = values.withColumn("_pos", F.row_number().over(Window.orderBy(key)))
        return {row["_pos"]: row[key] for row in ranked.where(F.col("_pos").isin(wanted_all)).collect()}
    buckets = quantile_buckets(values, key, rows_per_bucket=rows_per_bucket, max_buckets=max_buckets, n=n)
    counts = {row[0]: int(row[1]) for row in
              values.groupBy(buckets.bucket.alias("b")).count().collect()}
    result: dict[int, object] = {}
    pending: dict[int, list[tuple[int, int]]] = {}
    start = 0
    for b in sorted(counts):
        size = counts[b]
        for p in wanted_all:
            if start < p <= start + size:
                if b % 2 == 1:
                    result[p] = buckets.boundaries[(b - 1) // 2]
                else:
                    pending.setdefault(b, []).append((p, p - start))
        start += size
    for b, wanted in pending.items():
        part = values.where(buckets.bucket == F.lit(b))
        if counts[b] < n and _depth < 3:
            inner = kth_smallest(part, key, [w for _, w in wanted], rows_per_bucket, max_buckets, counts[b],
                                 _depth + 1)
        else:
            ranked = part.withColumn("_pos", F.row_number().over(Window.orderBy(key)))
            inner = {row["_pos"]: row[key] for row in
                     ranked.where(F.col("_pos").isin([w for _, w in wanted])).collect()}
        for p, w in wanted:
            result[p] = inner[w]
    return result
