"""Positions of rows within groups of any size, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks.llm.texts import store


def numbered(rows: DataFrame, group: list[str], order: list[str], name: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add `place`, the position from 0 of each row in its group by the given order; NULLs come first.

    Rows are sorted by ranges, so a large group spreads over many tasks. Each range then only has to know how many rows
    of the group lie in the ranges before it. `ties` order rows within a range that agree so far; rows that are equal in all
    given columns may take each other's place.
    """
    by = [F.col(c) for c in [*group, *order]]
    held = store(rows.repartitionByRange(*by).sortWithinPartitions(*by, *ties).withColumn("at", F.monotonically_increasing_id()), name)
    span = F.shiftright("at", 33)
    counts = held.groupBy(*group, span.alias("span")).agg(F.min("at").alias("first_at"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy(*group).orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*(F.col(g).alias(f"{g}_counted") for g in group), F.col("span").alias("span_counted"), "first_at",
                           F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    same = [F.col(g).eqNullSafe(F.col(f"{g}_counted")) for g in group]
    return held.join(starts, [*same, span == F.col("span_counted")]).select(
        *rows.columns, (F.col("at") - F.col("first_at") + F.col("before")).alias("place"))
