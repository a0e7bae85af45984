"""Vectorised access to text columns inside Arrow tasks, and the shared scratch tables.

Word boundaries and lower-casing touch ASCII bytes only, and no such byte is part of
a longer UTF-8 character, so both work on the raw bytes of a whole batch at once.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.session import scratch_path

#: Text bytes handled at once inside a task; a longer document is one slice of its own.
SLICE_BYTES = 1 << 20

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32
#: Bytes that part words: space, and tab to carriage return.
WHITE = np.zeros(256, dtype=bool)
WHITE[[0x20, *range(0x09, 0x0E)]] = True
NEWLINE = np.zeros(256, dtype=bool)
NEWLINE[0x0A] = True

_BYTE_VALUES = np.random.default_rng(20200101).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def store(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a new folder under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs no more than the tasks it ran.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def share_package(spark: SparkSession) -> None:
    """Let Python workers on this machine import the package from where the driver program did.

    On a cluster, install it on the workers or ship it with `--py-files`.
    """
    root = str(Path(__file__).resolve().parents[2])
    # Large arrays go back to the system once they are free, so that workers don't grow from job to job.
    spark.sparkContext.environment.setdefault("MALLOC_MMAP_THRESHOLD_", str(1 << 20))
    spark.sparkContext.environment.setdefault("MALLOC_TRIM_THRESHOLD_", str(16 << 20))
    known = spark.sparkContext.environment.get("PYTHONPATH", "")
    if root not in known.split(os.pathsep):
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(filter(None, [known, root]))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    share_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def likely_listed(rows: DataFrame, listed: DataFrame, column: str = "doc_id", bits: int = 27) -> DataFrame:
    """The rows whose `column` may be among the values of `listed`, so that a join with these moves few others.

    Hashes of the values set bits of a map of 2 ** `bits` bits, 16 MB at most however many there are. Each task looks its rows up. A
    row can stay by chance, but none is lost.
    """
    def place(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(1 << bits))

    chosen = listed.toDF("listed").select(place("listed").alias("place"))
    # Spark's bitmap functions count from 1 and put 32,768 bits in a bucket.
    part = F.expr("bitmap_bucket_number(place + 1)")
    bitmap = store(chosen.groupBy(part.alias("listed_part")).agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place + 1))").alias("listed_bits")), "bitmap")
    at = f"pmod(xxhash64({column}), {1 << bits}L)"
    bit = f"bitmap_bit_position({at} + 1)"
    held = F.expr(f"getbit(cast(conv(hex(substring(listed_bits, cast({bit} div 8 AS int) + 1, 1)), 16, 10) AS int), cast({bit} % 8 AS int)) = 1")
    return rows.join(F.broadcast(bitmap), (F.expr(f"bitmap_bucket_number({at} + 1)") == F.col("listed_part")) & held, "left_semi")


def unlisted(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of `docs` whose doc_id isn't in the only column of `ids`, whatever other columns `docs` has."""
    name = "listed_id"
    while name in {c.lower() for c in docs.columns}:
        name += "_"
    return docs.join(ids.toDF(name), F.col("doc_id") == F.col(name), "left_anti")


def id_and_text(docs: DataFrame, *more: str) -> DataFrame:
    """Only the columns an operator reads, so that the scan skips the others."""
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), *more)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut Arrow batches so that each holds about `max_bytes` of text, or a single row."""
    for batch in batches:
        if not batch.num_rows:
            continue
        ends = text_bytes(batch.column(column))[1][1:]
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + max_bytes, side="right")))
            yield batch.slice(start, stop - start)
            start = stop


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column, and where each row starts in them; NULL is empty."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    if not len(column) or offsets is None:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return held[starts[0]:starts[-1]], starts - starts[0]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (the finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class SpanHasher:
    """64-bit hashes of any spans of a byte array, each in constant time.

    A span's hash is the sum of its bytes' values times powers of an odd base, so it comes
    from two entries of a running sum, whatever the span's place in the array.
    """

    def __init__(self, data: np.ndarray):
        n = len(data)
        if len(_powers[0]) <= n:
            for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
                steps = np.full(n + 1, base, np.uint64)
                steps[0] = 1
                _powers[i] = np.multiply.accumulate(steps)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[data] * _powers[0][:n], out=self.sums[1:])

    def raw(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Sums that can be joined: the raw value of `ab` is raw(a) + shifted(raw(b), len(a))."""
        return (self.sums[end] - self.sums[start]) * _powers[1][start]

    def shifted(self, raw: np.ndarray, by: np.ndarray) -> np.ndarray:
        return raw * _powers[0][by]

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mixed(self.raw(start, end) + (end - start).astype(np.uint64))


def pieces(data: np.ndarray, offsets: np.ndarray, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Non-empty runs between separator bytes: starts, ends, and per row the index of its first run."""
    n = len(data)
    inside = ~parts[data]
    edge = np.zeros(n + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    starts = np.flatnonzero(after & (~before | edge))
    ends = np.flatnonzero(before & (~after | edge))
    return starts, ends, np.searchsorted(starts, offsets)


def words(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all rows, and per row the index of its first word."""
    data, offsets = text_bytes(column)
    data = LOWER[data]
    starts, ends, first = pieces(data, offsets, WHITE)
    return SpanHasher(data).spans(starts, ends), first


def gathered(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of the concatenated ranges [start, start + length)."""
    ends = np.cumsum(lengths)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - lengths), lengths)
