"""Fail-fast checks over audit results.

An audit frame lists violations and is nearly always empty. Counting it with
one aggregate runs every audit branch in the same job, in parallel, whereas
``limit(n).collect()`` scans the partitions a few at a time and starts a job
per round. Examples are fetched only when something was found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F


def total_rows(frames: list[DataFrame]) -> int:
    """Rows of several frames, counted in one job."""
    counted = [df.select(F.lit(1).alias("_one")) for df in frames]
    union = counted[0]
    for df in counted[1:]:
        union = union.unionByName(df)
    return union.agg(F.count(F.lit(1))).first()[0]


def examples_if_any(frames: list[DataFrame], n: int = 5) -> list[list[Row]] | None:
    """None when every frame is empty, else up to n example rows of each frame."""
    if not total_rows(frames):
        return None
    return [df.limit(n).collect() for df in frames]


def may_repeat(keys: list[tuple[DataFrame, str]]) -> list[bool]:
    """For each column of a frame, whether a value may repeat or is NULL; False is certain.

    Values are grouped by a hash of 8 bytes, which takes far less memory and shuffling than long ids. Equal values
    have equal hashes, so no repeat is missed, and only columns with a repeated hash need a look at their values.
    """
    found = None
    for i, (df, key) in enumerate(keys):
        hashes = df.select(F.xxhash64(key).alias("_hash"), F.col(key).isNull().alias("_null")).groupBy("_hash").agg(
            F.count(F.lit(1)).alias("_n"), F.max("_null").alias("_null"))
        one = hashes.agg(F.lit(i).alias("_key"), F.count_if((F.col("_n") > 1) | F.col("_null")).alias("_found"))
        found = one if found is None else found.unionByName(one)
    suspects = {row["_key"] for row in found.where("_found > 0").collect()}
    return [i in suspects for i in range(len(keys))]
