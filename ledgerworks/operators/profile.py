"""Data-quality profiles of a raw ledger, taken before any cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.functions.hashing import row_keys
from ledgerworks.schema import LEDGER_COLUMNS, TEXT_COLUMNS


def amount_moments(column: str = "amount") -> list:
    """Mean and population deviation, to ride along in another aggregate of the same rows."""
    return [F.avg(column).alias("_mu"), F.stddev_pop(column).alias("_sd")]


def null_profile(raw: DataFrame, columns: tuple[str, ...] = LEDGER_COLUMNS,
                 text_columns: tuple[str, ...] = TEXT_COLUMNS, extra: list | None = None) -> DataFrame:
    """One row: `<column>_nulls` per column; blank text (spaces only) also counts as missing."""
    aggs = list(extra or [])
    for c in columns:
        missing = F.col(c).isNull()
        if c in text_columns:
            missing = missing | (F.trim(F.col(c)) == "")
        aggs.append(F.count_if(missing).cast("long").alias(f"{c}_nulls"))
    return raw.agg(*aggs)


def duplicate_profile(raw: DataFrame, columns: tuple[str, ...] = LEDGER_COLUMNS) -> DataFrame:
    """One row: groups of exactly repeated rows and their surplus copies.

    The group-by is pre-aggregated in each task, so a row repeated millions of
    times costs one shuffled row per task.
    """
    groups = raw.groupBy(*columns).count().where(F.col("count") > 1)
    return groups.agg(F.count(F.lit(1)).cast("long").alias("duplicate_groups"),
                      F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def zscore_outliers(raw: DataFrame, column: str = "amount", z: float = 3.0,
                    out: str = "amount_outlier_rows", moments: tuple | None = None) -> DataFrame:
    """One row: rows whose value is more than `z` population deviations from the mean.

    The mean and deviation come from a first aggregate and enter the second as
    literals; with no deviation (or no values) the count is 0.
    """
    if moments is None:
        stats = raw.agg(*amount_moments(column)).first()
        moments = (stats["_mu"], stats["_sd"])
    mu, sd = moments
    if mu is None or sd is None or not sd > 0:
        return raw.agg(F.lit(0).cast("long").alias(out))
    outlier = F.abs(F.col(column) - F.lit(mu)) / F.lit(sd) > z
    return raw.agg(F.count_if(outlier).cast("long").alias(out))


def duplicate_and_outlier_profile(raw: DataFrame, moments: tuple, columns: tuple[str, ...] = LEDGER_COLUMNS,
                                  column: str = "amount", z: float = 3.0,
                                  out: str = "amount_outlier_rows") -> DataFrame:
    """`duplicate_profile` and `zscore_outliers` from one pass over the row groups.

    Rows are grouped by two hashes of their values, so the rows themselves aren't shuffled.
    """
    mu, sd = moments
    outlier = F.lit(False)
    if mu is not None and sd is not None and sd > 0:
        outlier = F.abs(F.col(column) - F.lit(mu)) / F.lit(sd) > z
    groups = (raw.select(*row_keys(columns), outlier.alias("_outlier")).toDF("_key_1", "_key_2", "_outlier")
              .groupBy("_key_1", "_key_2").agg(F.count(F.lit(1)).alias("count"), F.count_if("_outlier").alias("_outliers")))
    outliers = F.coalesce(F.sum("_outliers"), F.lit(0))
    repeated = F.col("count") > 1
    return groups.agg(F.count_if(repeated).cast("long").alias("duplicate_groups"),
                      F.coalesce(F.sum(F.when(repeated, F.col("count") - 1)), F.lit(0)).cast("long")
                      .alias("duplicate_rows"),
                      outliers.cast("long").alias(out))
