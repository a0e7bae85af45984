"""Near duplicates: an exact join on the Jaccard similarity of word shingles, with count-vector R-trees.

Two documents that are similar enough share one of their first shingles in any fixed order, so these bring them
together in blocks. Within a block each document is a point: its shingles, hashed into groups, counted by group. The sum
of the smaller counts of two points bounds what the documents can share, and that of two boxes of an R-tree
what any of their points can. Only pairs that pass are compared by their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.texts import id_and_text, likely_listed, mixed, slices, store, unlisted, words
from ledgerworks.operators.network import connected_components

#: Points of a box, and boxes of a larger one.
FANOUT = 16
#: Groups of shingles. Random differences between long texts show only in many groups.
GROUPS = 256
_MOST = 255
#: Pairs of vectors compared at once.
_PAIRS = 1 << 14
_ANY = 1 << 40
_PLACES = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F,
                    0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], np.uint64)


@dataclass(frozen=True)
class JoinOptions:
    #: Words of a shingle, at most eight.
    words: int = 5
    #: Similarity from which two documents link, in percent.
    percent: int = 80
    #: Shingles found in at least this share of about `sample_rows` documents come last in the order, which keeps
    #: blocks small. Any order gives the same links.
    common_share: float = 0.00025
    sample_rows: int = 16_000
    #: Points that a task holds of one block; larger blocks are joined part by part.
    block_rows: int = 100_000


def shingle_sets(column: pa.Array, size: int, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of all texts, sorted within each text, and where each text starts in them.

    Common shingles sort last. A text of fewer words than a shingle has one, its whole sequence.
    """
    word, first = words(column)
    ends = np.repeat(first[1:], np.diff(first))
    at = np.arange(len(word))
    starts = np.flatnonzero((at + size <= ends) | (at == np.repeat(first[:-1], np.diff(first))))
    key = np.zeros(len(starts), np.uint64)
    padded = np.concatenate((word, np.zeros(size, np.uint64)))
    for i in range(size):
        inside = starts + i < ends[starts]
        key += np.where(inside, padded[starts + i] * _PLACES[i], np.uint64(i + 1))
    key = mixed(key) >> np.uint64(1)
    if len(common):
        place = np.searchsorted(common, key)
        place[place == len(common)] = 0
        key |= (common[place] == key).astype(np.uint64) << np.uint64(63)
    cuts = np.searchsorted(starts, first).tolist()
    sets = [np.unique(key[a:b]) for a, b in zip(cuts, cuts[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.concatenate(([0], np.cumsum([len(s) for s in sets]))).astype(np.int64)


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sum of each text's values, which tells its set from others."""
    return np.diff(np.concatenate((np.zeros(1, np.uint64), np.cumsum(values, dtype=np.uint64)))[starts]).view(np.int64)


def _lists(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(values.view(np.int64)))


def _common_shingles(docs: DataFrame, options: JoinOptions) -> np.ndarray:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, _ = shingle_sets(batch.column("text"), options.words, np.zeros(0, np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64))], names=["shingle"])

    rows = docs.count()
    share = min(1.0, options.sample_rows / max(1, rows))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.lit(int(share * (1 << 20)))
    least = max(4, int(options.common_share * share * rows))
    counts = docs.where(draw).mapInArrow(scan, "shingle long").groupBy("shingle").count().where(F.col("count") >= least)
    # The sample bounds how many there are; a limit holds even if its texts are very long.
    top = counts.orderBy(F.desc("count"), "shingle").limit(100_000).toPandas()
    return np.sort(top["shingle"].to_numpy(np.int64).view(np.uint64))


def _points(options: JoinOptions, common: np.ndarray):
    """Per document its set's size and identity, its count vector and the shingles by which it meets others."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, starts = shingle_sets(batch.column("text"), options.words, common)
            size = np.diff(starts)
            owner = np.repeat(np.arange(len(size)), size)
            counts = np.bincount(owner * GROUPS + (found % np.uint64(GROUPS)).astype(np.int64), minlength=len(size) * GROUPS)
            # Where a count doesn't fit, the document passes every bound.
            counts = counts.reshape(-1, GROUPS)
            counts[(counts > _MOST).any(axis=1)] = _MOST
            vectors = counts.astype("u1").tobytes()
            # A set can miss this many shingles and still be similar to another.
            first = np.where(size > 0, size - (size * options.percent + 99) // 100 + 1, 0)
            met = found[np.arange(len(found)) - starts[owner] < first[owner]]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(size), pa.array(_sums(found, starts)), pa.array(_sums(mixed(found), starts)),
                pa.array([vectors[i:i + GROUPS] for i in range(0, len(vectors), GROUPS)], pa.binary()),
                _lists(met, np.concatenate(([0], np.cumsum(first))))],
                names=["doc_id", "n_shingles", "set_a", "set_b", "counts", "first"])
    return scan


class Boxes:
    """A packed R-tree over the count vectors of a block."""

    def __init__(self, vectors: np.ndarray, sizes: np.ndarray, groups: np.ndarray, percent: int):
        self.percent = percent
        self.levels = [(vectors, sizes, sizes, groups)]
        while len(sizes) > 1:
            cuts = np.arange(0, len(sizes), FANOUT)
            vectors, low, high, groups = self.levels[-1]
            same = np.minimum.reduceat(groups, cuts) == np.maximum.reduceat(groups, cuts)
            self.levels.append((np.maximum.reduceat(vectors, cuts), np.minimum.reduceat(low, cuts),
                                np.maximum.reduceat(high, cuts), np.where(same, groups[cuts], -1)))
            sizes = cuts

    def possible(self, level: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether any two points of the boxes (at level 0: the points) may be similar and aren't joined yet."""
        vectors, low, high, groups = self.levels[level]
        near = (100 * high[a] >= self.percent * low[b]) & (100 * high[b] >= self.percent * low[a])
        near &= (groups[a] != groups[b]) | (groups[a] < 0)
        left = np.flatnonzero(near)
        shared = np.minimum(vectors[a[left]], vectors[b[left]]).sum(axis=1, dtype=np.int64)
        shared[vectors[a[left], 0] == _MOST] = _ANY
        shared[vectors[b[left], 0] == _MOST] = _ANY
        near[left] = shared * (100 + self.percent) >= self.percent * (low[a[left]] + low[b[left]])
        return near

    def pairs(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """All pairs of points that may be similar, in arrays of bounded size."""
        stack = [(len(self.levels) - 1, np.zeros(1, np.int64), np.zeros(1, np.int64))]
        child = np.arange(FANOUT)
        while stack:
            level, a, b = stack.pop()
            if len(a) > 4096 and level or len(a) > _PAIRS:
                half = len(a) // 2
                stack += [(level, a[half:], b[half:]), (level, a[:half], b[:half])]
                continue
            keep = self.possible(level, a, b) if level else self.possible(level, a, b) & (a < b)
            a, b = a[keep], b[keep]
            if not level:
                if len(a):
                    yield a, b
                continue
            below = len(self.levels[level - 1][1])
            x = np.repeat(a[:, None] * FANOUT + child, FANOUT, axis=1).ravel()
            y = np.tile(b[:, None] * FANOUT + child, (1, FANOUT)).ravel()
            inside = (x < below) & (y < below) & (x <= y)
            stack.append((level - 1, x[inside], y[inside]))


def _likely_centre(vectors: np.ndarray, sizes: np.ndarray, percent: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of points with the middle one of those left, taking away what may be similar to it, some times over."""
    left = np.arange(len(sizes))
    for _ in range(FANOUT):
        if len(left) < 2:
            return
        # Any point will do; one in the middle of some that are spread over the others gathers the most.
        some = left[::-(-len(left) // 1024)]
        middle = np.median(vectors[some], axis=0).astype(np.float32)
        centre = some[np.abs(vectors[some] - middle).sum(axis=1).argmin()]
        shared = np.concatenate([np.minimum(vectors[left[i:i + _PAIRS]], vectors[centre]).sum(axis=1, dtype=np.int64)
                                 for i in range(0, len(left), _PAIRS)])
        near = shared * (100 + percent) >= percent * (sizes[left] + sizes[centre])
        yield left[near], np.full(int(near.sum()), centre)
        left = left[~near]


def _block_pairs(percent: int, centres: bool):
    """Candidate pairs of every block; the blocks' rows come together and in order."""
    def block(ids, vectors, sizes, groups) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        if centres and len(ids) > FANOUT:
            found = _likely_centre(vectors, sizes, percent)
        else:
            # Points already joined lie together, the others by size, so that boxes are tight.
            crowd = np.unique(groups, return_inverse=True, return_counts=True)
            order = np.lexsort((sizes, np.where(crowd[2][crowd[1]] > 1, groups, -1)))
            ids, found = ids[order], Boxes(vectors[order], sizes[order], groups[order], percent).pairs()
        for a, b in found:
            yield ids[a], ids[b]

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []

        def finished(table: pa.Table) -> Iterator[pa.RecordBatch]:
            number, part, ids, sizes, groups = (table.column(c).to_numpy() for c in ("block", "part", "id", "n_shingles", "component"))
            vectors = np.frombuffer(b"".join(table.column("counts").to_pylist()), "u1").reshape(-1, GROUPS)
            cuts = np.flatnonzero(np.diff(number, prepend=number[0] - 1) | np.diff(part, prepend=part[0]))
            out, waiting = [], 0
            for a, b in zip(cuts, np.append(cuts[1:], len(ids))):
                # Small blocks are tried in full the first time.
                if b - a < 2 or not centres and b - a <= FANOUT or (groups[a:b] == groups[a]).all():
                    continue
                for x, y in block(ids[a:b], vectors[a:b], sizes[a:b], groups[a:b]):
                    out.append((np.minimum(x, y), np.maximum(x, y)))
                    waiting += len(x)
                    if waiting > 200_000:
                        yield _pairs(out)
                        out, waiting = [], 0
            yield _pairs(out)

        for batch in batches:
            if not batch.num_rows:
                continue
            number, part = batch.column("block").to_numpy(), batch.column("part").to_numpy()
            last = int(np.flatnonzero((number != number[-1]) | (part != part[-1]))[-1] + 1) if (
                number[0] != number[-1] or part[0] != part[-1]) else 0
            before = held[-1] if held else None
            if before is not None and (before.column("block")[-1].as_py() != number[0] or before.column("part")[-1].as_py() != part[0]):
                yield from finished(pa.Table.from_batches(held))
                held = []
            if last:
                yield from finished(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held = []
            held.append(batch.slice(last))
        if held:
            yield from finished(pa.Table.from_batches(held))
    return join


def _pairs(found: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    a, b = (np.concatenate([*(f[i] for f in found), np.zeros(0, np.int64)]) for i in (0, 1))
    pairs = np.unique(np.stack((a, b), axis=1)[a != b], axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["a", "b"])


def _blocks(points: DataFrame, options: JoinOptions) -> DataFrame:
    """(block, part, id): documents that share one of their first shingles; each group of documents once."""
    met = points.select("id", F.explode("first").alias("block"))
    who = met.groupBy("block").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("id")).alias("who")).where("n > 1")
    chosen = store(who.groupBy("n", "who").agg(F.min("block").alias("block")), "blocks")
    # A large block is dealt into parts, and every two parts meet.
    parts = F.ceil(F.col("n") / options.block_rows).cast("int")
    mine = F.pmod(F.xxhash64("id"), parts.cast("long")).cast("int")
    rows = likely_listed(met, chosen.select("block"), "block").join(chosen, "block").select("block", "id", parts.alias("parts"), mine.alias("mine")).select(
        "block", "id", "parts", "mine", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    pair = F.least("mine", "other") * F.col("parts") + F.greatest("mine", "other")
    return store(rows.select("block", pair.alias("part"), "id"), "block-members")


def _shingles_of(docs: DataFrame, wanted: DataFrame, options: JoinOptions, common: np.ndarray) -> DataFrame:
    """The full sets of the wanted points (id, wanted_id, wanted_set), from the documents with their doc_id and this set."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, starts = shingle_sets(batch.column("text"), options.words, common)
            fits = _sums(mixed(found), starts) == batch.column("wanted_set").to_numpy()
            yield pa.RecordBatch.from_arrays([batch.column("id"), _lists(found, starts)], names=["id", "shingles"]).filter(pa.array(fits))

    found = store(likely_listed(docs, wanted.select("wanted_id")).join(wanted, F.col("doc_id") == F.col("wanted_id")).select("text", "id", "wanted_set").mapInArrow(
        scan, "id long, shingles array<long>"), "shingle-sets")
    return found if found.count() == wanted.count() else found.dropDuplicates(["id"])


def _joined(docs: DataFrame, points: DataFrame, options: JoinOptions, common: np.ndarray) -> DataFrame:
    """(node, component) of all points that a similar one connects to others."""
    members = _blocks(points, options)
    vectors = points.select("id", "n_shingles", "counts")
    links, joined, full = None, None, None
    # First each large block's middle documents gather their copies; then all pairs that these left apart are tried.
    for centres in (True, False):
        if joined is None:
            rows = members.withColumn("component", F.col("id"))
        else:
            rows = members.join(joined, F.col("id") == F.col("node"), "left").withColumn("component", F.coalesce("component", "id"))
            # Only blocks that still hold several components are read again.
            apart = rows.groupBy("block", "part").agg(F.min("component").alias("a"), F.max("component").alias("b")).where("a < b")
            rows = store(rows.join(apart, ["block", "part"], "left_semi").select("block", "part", "id", "component"), "members-apart")
        pairs = store(rows.join(vectors, "id").select("block", "part", "id", "n_shingles", "component", "counts").repartition("block", "part")
                      .sortWithinPartitions("block", "part").mapInArrow(_block_pairs(options.percent, centres), "a long, b long")
                      .distinct(), "candidate-pairs")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        if full is not None:
            wanted = wanted.join(full, "id", "left_anti")
        wanted = wanted.join(points.select("id", F.col("doc_id").alias("wanted_id"), F.col("set_b").alias("wanted_set")), "id")
        found = _shingles_of(docs, store(wanted, "wanted"), options, common)
        full = found if full is None else full.union(found)
        both = pairs.join(full.select(F.col("id").alias("a"), F.col("shingles").alias("x")), "a").join(
            full.select(F.col("id").alias("b"), F.col("shingles").alias("y")), "b")
        shared = F.size(F.array_intersect("x", "y"))
        similar = store(both.where(100 * shared >= options.percent * (F.size("x") + F.size("y") - shared)).select("a", "b"), "similar-pairs")
        links = similar if links is None else links.union(similar)
        joined = store(connected_components(links, lambda df: store(df, "links")), "components")
    return joined


def near_duplicates(docs: DataFrame, options: JoinOptions = JoinOptions()) -> DataFrame:
    """The group of near duplicates of every document.

    A document's set holds its distinct shingles of words between white space, with A to Z lower-cased; with fewer words,
    their whole sequence. Two documents link when they share at least `percent` of their common set. Returns doc_id,
    n_shingles and component_id, the smallest doc_id that links reach. A NULL, empty or blank text has no
    shingle and links with nothing. Rows without an id link with nothing and have no component. Rows that repeat
    an id are judged by their own texts. Other columns are ignored.
    """
    docs = id_and_text(docs)
    common = _common_shingles(docs, options)
    sets = store(docs.mapInArrow(_points(options, common), "doc_id long, n_shingles long, set_a long, set_b long, counts binary, "
                                                           "first array<long>").withColumn("row", F.monotonically_increasing_id()), "shingle-points")
    identity = ["n_shingles", "set_a", "set_b"]
    # Equal sets are one point, that of one row with their smallest id, even if that row comes again.
    classes = store(sets.where("n_shingles > 0 and doc_id is not null").groupBy(*identity).agg(
        F.min("doc_id").alias("id"), F.min_by("row", "doc_id").alias("kept_row"), F.count(F.lit(1)).alias("copies")), "distinct-sets")
    copies = store(sets.where("doc_id is not null").select("row", *identity).join(classes.where("copies > 1"), identity)
                   .where("row != kept_row").select(F.col("row").alias("copy_row")), "copies")
    points = sets.where("n_shingles > 0 and doc_id is not null").join(copies, F.col("row") == F.col("copy_row"), "left_anti").select(
        F.col("row").alias("id"), "doc_id", "set_b", "n_shingles", "counts", "first")
    # Rows stand for their sets here, as several texts may share a doc_id.
    joined = _joined(docs, points, options, common)
    tied = classes.join(joined, F.col("kept_row") == F.col("node"), "left").withColumn("component", F.coalesce("component", "kept_row"))
    smallest = tied.groupBy(F.col("component").alias("group")).agg(F.min("id").alias("component_id"))
    named = tied.join(smallest, F.col("component") == F.col("group")).select(*identity, "component_id")
    return sets.select("doc_id", *identity).join(named, identity, "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))


def without_near_duplicates(docs: DataFrame, options: JoinOptions = JoinOptions()) -> DataFrame:
    """One document of each group of near duplicates, that of the smallest id, with all its columns; rows without an id stay."""
    dropped = store(near_duplicates(docs, options).where("component_id != doc_id").select("doc_id"), "dropped")
    return unlisted(docs, dropped)
