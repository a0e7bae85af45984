"""Approximate statistics for tables too large for exact order statistics or distinct counts.

Each uses one streaming sketch per task (a quantile summary or a HyperLogLog)
merged across tasks, so the cost is one pass with no shuffle of the rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.config import LedgerConfig
from ledgerworks.functions.dates import month_start, step_to_date
from ledgerworks.operators.explore import histogram
from ledgerworks.operators.features import tile_start_position

# Quantile sketch accuracy: rank error at most n / ACCURACY.
ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def high_value_threshold_approx(fact: DataFrame, cfg: LedgerConfig, accuracy: int = ACCURACY) -> DataFrame:
    """A fact amount whose rank is within n / accuracy of the tile threshold's position; NULL below 95 rows."""
    stats = fact.agg(F.count("amount").alias("n")).first()
    n = int(stats["n"])
    pos = tile_start_position(n, cfg.hv_tile, cfg.hv_tiles)
    if pos is None:
        return fact.agg(F.lit(None).cast("decimal(18,2)").alias("hv_amount_approx"))
    return fact.agg(F.percentile_approx("amount", pos / n, accuracy).cast("decimal(18,2)").alias("hv_amount_approx"))


def amount_percentiles_approx(fact: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """(pct, amount) for pct 1..99 from one quantile sketch; no rows for an empty table."""
    fractions = [p / 100 for p in range(1, 100)]
    sketch = fact.agg(F.percentile_approx("amount", fractions, accuracy).alias("q"))
    exploded = sketch.select(F.posexplode("q").alias("i", "amount"))
    return exploded.where(F.col("amount").isNotNull()).select(
        (F.col("i") + 1).cast("int").alias("pct"), F.col("amount").cast("decimal(18,2)").alias("amount"))


def distinct_parties_approx(fact: DataFrame, cfg: LedgerConfig, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Approximate distinct origin and destination accounts per month."""
    month = month_start(step_to_date(F.col("step"), cfg.epoch))
    parties = fact.select(month.alias("month_start"),
                          F.explode(F.array("origin_account_id", "destination_account_id")).alias("account"))
    return (parties.groupBy("month_start")
            .agg(F.approx_count_distinct("account", rsd).cast("long").alias("active_parties_approx"))
            .orderBy("month_start"))


def amount_histogram_approx(spark: SparkSession, tx: DataFrame, bins: int = 60, cap: float = 0.99,
                            accuracy: int = ACCURACY) -> DataFrame:
    """The amount histogram with its cap taken from a quantile sketch instead of two exact order statistics."""
    values = tx.select(F.col("amount").cast("double").alias("amount")).where(F.col("amount").isNotNull())
    cap_value = values.agg(F.percentile_approx("amount", cap, accuracy)).first()[0]
    if cap_value is None:
        return histogram(spark, values, "amount", bins, cap_quantile=None)
    return histogram(spark, values, "amount", bins, cap_quantile=None, cap_value=float(cap_value))
