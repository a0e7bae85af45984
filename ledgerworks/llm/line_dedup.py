"""Lines that repeat an earlier line of the corpus, exactly or up to one edited character.

Two lines are one edit apart if leaving out one character of either makes them equal. So each line yields a
hashed key for every such variant, and equal keys bring the lines together. Long lines that are that close share
their beginning or end, so of these only lines that do so with another yield variants; short lines always do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.llm.texts import NEWLINE, SpanHasher, id_and_text, likely_listed, mixed, pieces, slices, store, text_bytes

#: Bytes from which a line's beginning, end and eighths tell whether another can be one edit away.
_LONG = 32
#: Below this, a line can be one edit from one that is too short for that: a character has four bytes at most.
_SHORT = _LONG + 4
_WHOLE = -1


def _lines(batch: pa.RecordBatch, least: int):
    """Hasher, starts, ends, row and number of every line that is long enough."""
    data, offsets = text_bytes(batch.column("text"))
    starts, ends, _ = pieces(data, offsets, NEWLINE)
    row = np.searchsorted(offsets, starts, side="right") - 1
    breaks = np.concatenate(([0], np.cumsum(data == 0x0A)))
    number = breaks[starts] - breaks[offsets[row]]
    long = ends - starts >= least
    return data, SpanHasher(data), starts[long], ends[long], row[long], number[long]


def _scan(least: int):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, hasher, starts, ends, row, number = _lines(batch, least)
            size = ends - starts
            keys = []
            # Lines one edit apart differ by four bytes at most, so they share one of two classes of eight lengths.
            # Half of a class's lengths, and a bit less, is cut off: the edit lies outside the one end or the other.
            for other in (size - 4, size + 4):
                cut = np.maximum(4 * (other // 8) - 4, 0)
                keys += [mixed(hasher.spans(starts, starts + cut)), hasher.spans(ends - cut, ends)]
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id").take(pa.array(row)), pa.array(number), pa.array(size), pa.array(hasher.spans(starts, ends).view(np.int64)),
                *(pa.array(k.view(np.int64)) for k in keys)], names=["doc_id", "line", "bytes", "hash", "k0", "k1", "k2", "k3"])
    return scan


def _texts(least: int):
    """The text of every wanted line."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            data, hasher, starts, ends, row, _ = _lines(batch, least)
            hashes = hasher.spans(starts, ends).view(np.int64)
            wanted = batch.column("wanted").to_pylist()
            chosen = np.isin(hashes, np.concatenate([np.array(w, np.int64) for w in wanted]))
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes[chosen]),
                pa.array([data[a:b].tobytes().decode() for a, b in zip(starts[chosen], ends[chosen])], pa.string())],
                names=["hash", "text"])
    return find


def _all_but_an_eighth(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keys of a line's beginning and end around each eighth: one edit leaves one of them as it was."""
    for batch in slices(batches):
        data, offsets = text_bytes(batch.column("text"))
        hasher, starts, ends = SpanHasher(data), offsets[:-1], offsets[1:]
        for nearby, other in enumerate((ends - starts - 4, ends - starts + 4)):
            eighth = other // 8
            for i in range(8):
                tail = np.maximum(0, eighth * (7 - i) - 7) if i < 7 else np.zeros_like(eighth)
                key = mixed(hasher.spans(starts, starts + eighth * i)) + hasher.spans(ends - tail, ends) + eighth.astype(np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(mixed(key).view(np.int64)), batch.column("hash"), pa.array(np.full(len(key), 8 * nearby + i))],
                    names=["k", "hash", "part"])


def _variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key for every line as it is, and one for each character left out: any of a short line's, else those in the
    eighths where it may differ."""
    for batch in slices(batches, max_bytes=1 << 20):
        data, offsets = text_bytes(batch.column("text"))
        hasher, hashes = SpanHasher(data), batch.column("hash").to_numpy()
        at = np.flatnonzero((data & 0xC0) != 0x80)
        owner = np.searchsorted(offsets, at, side="right") - 1
        place = np.arange(len(at)) - np.searchsorted(owner, owner)
        start, end, after = offsets[owner], offsets[owner + 1], np.append(at[1:], len(data))
        parts = np.zeros((len(hashes), 16), bool)
        for line, found in enumerate(batch.column("parts").to_pylist()):
            parts[line, found] = True
        tried = end - start < _SHORT
        for nearby, other in enumerate((end - start - 4, end - start + 4)):
            tried |= parts[owner, 8 * nearby + np.minimum((at - start) // np.maximum(other // 8, 1), 7)]
        at, owner, place, start, end, after = (x[tried] for x in (at, owner, place, start, end, after))
        raw = hasher.raw(start, at) + hasher.shifted(hasher.raw(after, end), at - start)
        keys = mixed(raw + (end - start - (after - at)).astype(np.uint64)).view(np.int64)
        yield pa.RecordBatch.from_arrays([
            pa.array(np.append(hashes, keys)), pa.array(np.append(np.full(len(hashes), _WHOLE), place)),
            pa.array(np.append(hashes, hashes[owner]))], names=["key", "place", "hash"])


def _sharing(rows: DataFrame, key: str) -> DataFrame:
    """Rows whose key also occurs with another line."""
    shared = rows.groupBy(key).agg(F.min("hash").alias("a"), F.max("hash").alias("b")).where("a != b").select(key)
    return rows.join(shared, key, "left_semi")


def _near_lines(docs: DataFrame, first: DataFrame, least: int) -> DataFrame:
    """Hashes of lines that are one edit from a line that comes first earlier."""
    halves = first.where(F.col("bytes") >= _LONG).select("hash", F.explode(F.array("k0", "k1", "k2", "k3")).alias("k"))
    sharing = _sharing(halves, "k").select("hash").union(first.where(F.col("bytes") < _SHORT).select("hash")).distinct()
    suspects = store(first.join(sharing, "hash", "left_semi").select("hash", "at"), "suspect-lines")
    wanted = store(suspects.groupBy(F.col("at.doc_id").alias("wanted_id")).agg(F.collect_list("hash").alias("wanted")), "wanted")
    texts = store(likely_listed(docs, wanted.select("wanted_id")).join(wanted, F.col("doc_id") == F.col("wanted_id")).select("text", "wanted")
                  .mapInArrow(_texts(least), "hash long, text string").dropDuplicates(["hash"]), "line-texts")
    size = F.octet_length("text")
    eighths = texts.where(size >= _LONG).mapInArrow(_all_but_an_eighth, "k long, hash long, part long")
    parts = _sharing(eighths, "k").groupBy("hash").agg(F.collect_set("part").alias("parts"))
    texts = store(texts.join(parts, "hash", "left").where(F.col("parts").isNotNull() | (size < _SHORT))
                  .withColumn("parts", F.coalesce("parts", F.array().cast("array<bigint>"))), "close-texts")
    rows = texts.mapInArrow(_variants, "key long, place long, hash long")
    close = store(_sharing(rows, "key").join(suspects, "hash"), "close-lines")
    # Lines without the same character are all one edit apart, so the earliest stands for all; so it does for a
    # whole line and those that have one character more.
    replaced = close.where(F.col("place") != _WHOLE)
    earliest = F.min(F.struct("at", "hash")).alias("earlier")
    whole = close.where(F.col("place") == _WHOLE)
    pairs = (replaced.join(replaced.groupBy("key", "place").agg(earliest), ["key", "place"]).select("hash", "at", "earlier")
             .union(replaced.join(whole.groupBy("key").agg(earliest), "key").select("hash", "at", "earlier"))
             .union(whole.join(replaced.groupBy("key").agg(earliest), "key").select("hash", "at", "earlier"))
             .where("earlier.at < at").select("hash", F.col("earlier.hash").alias("earlier")).distinct())
    return (pairs.join(texts, "hash").join(texts.select(F.col("hash").alias("earlier"), F.col("text").alias("other")), "earlier")
            .where(F.levenshtein("text", "other", 1) >= 0).select("hash").distinct())


def repeated_lines(docs: DataFrame, least_bytes: int = 1) -> DataFrame:
    """For every document, which of its lines repeat an earlier line of the corpus.

    A line goes if it comes again, or if a line that differs in one character at most comes first earlier; earlier
    means a smaller doc_id, then a smaller line number. Returns doc_id, n_lines (lines of at least `least_bytes`
    bytes), n_repeated and repeated (their numbers, from 0, counting every line break). Empty lines hold no text and
    never repeat; other lines do, however short. Documents that are NULL or empty have none. Rows without an id are left out: they have no place in the order. Rows that repeat
    an id are one document. Other columns are ignored.
    """
    docs = id_and_text(docs).where("doc_id is not null")
    lines = store(docs.mapInArrow(_scan(max(least_bytes, 1)), "doc_id long, line long, bytes long, hash long, k0 long, k1 long, k2 long, k3 long"),
                  "lines")
    keys = [F.min(k).alias(k) for k in ("bytes", "k0", "k1", "k2", "k3")]
    first = store(lines.groupBy("hash").agg(F.min(F.struct("doc_id", "line")).alias("at"), F.count(F.lit(1)).alias("n"), *keys),
                  "first-lines")
    near = _near_lines(docs, first, max(least_bytes, 1)).withColumn("near", F.lit(True))
    judged = store(first.join(near, "hash", "left").where("n > 1 or near").select("hash", "at", "near"), "judged-lines")
    found = lines.select("doc_id", "line", "hash").join(judged, "hash", "left")
    goes = F.col("near").isNotNull() | (F.struct("doc_id", "line") > F.col("at"))
    counts = found.groupBy("doc_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sort_array(F.collect_set(F.when(goes, F.col("line")))).alias("repeated"))
    none = F.array().cast("array<bigint>")
    return docs.select("doc_id").distinct().join(counts, "doc_id", "left").select(
        "doc_id", F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
        F.coalesce(F.size("repeated"), F.lit(0)).cast("long").alias("n_repeated"), F.coalesce("repeated", none).alias("repeated"))


def without_lines(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """The documents without the lines that `repeated` names for them; a document may become empty."""
    marks = repeated.where("n_repeated > 0").select(F.col("doc_id").alias("marked_id"), F.col("repeated").alias("marked"))
    kept = F.filter(F.split("text", "\n", -1), lambda _, i: ~F.array_contains("marked", i.cast("long")))
    return docs.join(marks, F.col("doc_id") == F.col("marked_id"), "left").withColumn(
        "text", F.when(F.col("marked").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))).drop("marked_id", "marked")
