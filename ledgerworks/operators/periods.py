"""Figures of any span of months, from one stored summary per month.

A summary holds exact sums, and sketches of the month's amounts and accounts that merge with those of other months, so a
span never reads its transactions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks.config import LedgerConfig
from ledgerworks.functions.dates import month_start, step_to_date
from ledgerworks.schema import MONEY, TOTAL
from ledgerworks.sources.tables import TableStore

SUMMARIES = "month_summaries"
# Size of the quantile sketch: ranks are off by about 0.3 % of the amounts.
QUANTILE_SIZE = 1000
# Logarithm of the registers of the distinct count: it's off by about 0.8 %.
REGISTERS_LOG2 = 14


def _by_month(fact: DataFrame, cfg: LedgerConfig) -> DataFrame:
    return fact.withColumn("month_start", month_start(step_to_date(F.col("step"), cfg.epoch)))


def month_summaries(fact: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """One row per month with transactions: their count, value, a mark of which they are, and both sketches."""
    accounts = [F.hll_sketch_agg(side, REGISTERS_LOG2) for side in ("origin_account_id", "destination_account_id")]
    return _by_month(fact, cfg).groupBy("month_start").agg(
        F.count(F.lit(1)).alias("txn_count"), F.bit_xor(F.xxhash64("source_hash")).alias("facts_mark"),
        F.sum("amount").cast(TOTAL).alias("txn_value"),
        F.kll_sketch_agg_double(F.col("amount").cast("double"), QUANTILE_SIZE).alias("amounts"),
        F.hll_union(*accounts).alias("accounts"))


def refresh_summaries(store: TableStore, fact: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Store the summaries of new and changed months, leave the others as they are, and return those of all months."""
    def marks(df):
        return {str(month): (n, mark) for month, n, mark in df.collect()}

    now = marks(_by_month(fact, cfg).groupBy("month_start").agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("source_hash"))))
    stored = marks(store.read(SUMMARIES).select("month_start", "txn_count", "facts_mark")) if store.exists(SUMMARIES) else {}
    changed = sorted(month for month, mark in now.items() if stored.get(month) != mark)
    if changed:
        summaries = month_summaries(fact, cfg)
        store.replace_parts(summaries.where(F.col("month_start").isin(changed)), SUMMARIES, "month_start")
    if not now:
        return month_summaries(fact, cfg)
    kept = store.read(SUMMARIES).withColumn("month_start", F.col("month_start").cast("string"))
    return kept.where(F.col("month_start").isin(sorted(now)))


def period_statistics(summaries: DataFrame) -> DataFrame:
    """Every span between two months with transactions: exact count and value, typical and high amount, active accounts.

    A span is the one that ends a month earlier, with one more summary merged into it.
    """
    months = [row[0] for row in summaries.select("month_start").orderBy("month_start").collect()]
    firsts = F.array(*[F.lit(m) for m in months]).cast("array<string>")
    starts = summaries.withColumn("from_month", F.explode(F.filter(firsts, lambda m: m <= F.col("month_start"))))
    span = Window.partitionBy("from_month").orderBy("month_start").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    merged = starts.select(
        "from_month", F.col("month_start").alias("to_month"), F.sum("txn_count").over(span).alias("txn_count"),
        F.sum("txn_value").over(span).cast(TOTAL).alias("txn_value"),
        F.kll_merge_agg_double("amounts", QUANTILE_SIZE).over(span).alias("amounts"), F.hll_union_agg("accounts").over(span).alias("accounts"))

    def amount(fraction):
        return F.kll_sketch_get_quantile_double("amounts", F.lit(fraction)).cast(MONEY)
    return merged.select("from_month", "to_month", "txn_count", "txn_value", amount(0.5).alias("amount_p50"),
                         amount(0.95).alias("amount_p95"), F.hll_sketch_estimate("accounts").alias("active_parties"))
