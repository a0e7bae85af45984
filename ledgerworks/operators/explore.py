"""Exploration statistics: the tables behind the distribution and share charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerworks.config import LedgerConfig
from ledgerworks.functions.rules import is_dormant
from ledgerworks.operators.features import interpolated_quantile, tile_start_position
from ledgerworks.operators.ranking import DEFAULT_ROWS_PER_BUCKET, global_rank, kth_smallest

SEGMENT_ID_SKIP = 3


class MissingColumnError(KeyError):
    """A required column is absent from an exploration input."""


def resolve_columns(df: DataFrame, aliases: dict[str, tuple[str, ...]], required: tuple[str, ...]) -> DataFrame:
    """Rename the first present alias of each column to its name; fail clearly if a column is missing."""
    for name, options in aliases.items():
        if name in df.columns:
            continue
        present = [o for o in options if o in df.columns]
        if not present:
            raise MissingColumnError(f"neither {name} nor any of {options} is a column")
        df = df.withColumnRenamed(present[0], name)
    for name in required:
        if name not in df.columns:
            raise MissingColumnError(f"required column {name} is missing")
    return df


def segment_backfill(segments: DataFrame, features: DataFrame) -> DataFrame:
    """customer_id, segment_label, risk_band and monetary, taking monetary from the features if absent."""
    if "monetary" in segments.columns:
        return segments.select("customer_id", "segment_label", "risk_band", "monetary")
    return (segments.select("customer_id", "segment_label", "risk_band")
            .join(features.select("customer_id", "monetary"), "customer_id", "left"))


# --- histograms -----------------------------------------------------------------------------

def histogram(spark: SparkSession, df: DataFrame, column: str, bins: int = 60,
              cap_quantile: float | None = 0.99, cap_value: float | None = None) -> DataFrame:
    """(bin, lower, upper, n) for `bins` equal-width bins from the smallest to the largest clipped value.

    Values above the cap (the interpolated `cap_quantile`, or `cap_value`) are
    clipped to it and so land in the last bin. The maximum goes to the last bin;
    empty bins are kept with n 0. When every value is equal the range is widened
    by 0.5 on each side.
    """
    values = df.select(F.col(column).cast("double").alias("x")).where(F.col("x").isNotNull())
    cap = cap_value
    if cap is None and cap_quantile is not None:
        cap = interpolated_quantile(values, "x", cap_quantile)
    clipped = values.select(F.least(F.col("x"), F.lit(cap)).alias("x")) if cap is not None else values
    bounds = clipped.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = bounds["lo"], bounds["hi"]
    all_bins = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    if lo is None:
        return all_bins.select("bin", F.lit(None).cast("double").alias("lower"),
                               F.lit(None).cast("double").alias("upper"), F.lit(0).cast("long").alias("n"))
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    raw_bin = F.lit(1) + F.floor(F.lit(float(bins)) * (F.col("x") - F.lit(lo)) / F.lit(hi - lo))
    counts = clipped.groupBy(F.least(raw_bin, F.lit(bins)).cast("int").alias("bin")).count()
    joined = all_bins.join(counts, "bin", "left")
    return joined.select(
        "bin",
        (F.lit(lo) + (F.col("bin") - 1).cast("double") * F.lit(width)).alias("lower"),
        (F.lit(lo) + F.col("bin").cast("double") * F.lit(width)).alias("upper"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("n"),
    ).orderBy("bin")


# --- counts and shares ----------------------------------------------------------------------

def value_counts(df: DataFrame, column: str, out: str = "n") -> DataFrame:
    """Rows per value, NULL as its own value, largest first."""
    return (df.groupBy(column).agg(F.count(F.lit(1)).cast("long").alias(out))
            .orderBy(F.col(out).desc(), F.col(column).asc_nulls_last()))


def fraud_class_counts(tx: DataFrame) -> DataFrame:
    """Rows per fraud flag in flag order: 'Non-Fraud' for 0, 'Fraud' for 1; NULL flags left out."""
    counted = (tx.where(F.col("isFraud").isNotNull())
               .groupBy(F.col("isFraud").alias("_flag")).agg(F.count(F.lit(1)).cast("long").alias("n")))
    label = (F.when(F.col("_flag") == 0, F.lit("Non-Fraud")).when(F.col("_flag") == 1, F.lit("Fraud"))
             .otherwise(F.col("_flag").cast("string")))
    return counted.orderBy("_flag").select(label.alias("fraud_class"), "n")


def fraud_pct(tx: DataFrame) -> DataFrame:
    return tx.agg((F.lit(100.0) * F.avg(F.col("isFraud").cast("double"))).alias("fraud_pct"))


def _pct(num, den):
    return F.when(den != 0, F.lit(100.0) * num.cast("double") / den.cast("double"))


def segment_revenue_pct(backfilled: DataFrame) -> DataFrame:
    per = backfilled.groupBy("segment_label").agg(F.sum("monetary").alias("monetary"))
    total = F.sum("monetary").over(Window.partitionBy(F.lit(1)))
    return (per.select("segment_label", F.col("monetary").cast("decimal(28,2)").alias("monetary"),
                       _pct(F.col("monetary"), total).alias("revenue_pct"))
            .orderBy(F.col("monetary").desc_nulls_last(), F.col("segment_label").asc_nulls_last()))


def rfm_correlation(features: DataFrame, columns: tuple[str, ...] = ("recency_days", "frequency", "monetary")
                    ) -> DataFrame:
    """Pearson correlation of each ordered pair over rows where both are non-NULL; NULL for a constant column."""
    x = features.select(*[F.col(c).cast("double").alias(c) for c in columns])
    aggs = []
    for i, a in enumerate(columns):
        for b in columns[i:]:
            both = F.col(a).isNotNull() & F.col(b).isNotNull()
            xa, xb = F.when(both, F.col(a)), F.when(both, F.col(b))
            aggs += [F.corr(xa, xb).alias(f"c_{a}_{b}"), F.stddev_pop(xa).alias(f"sa_{a}_{b}"),
                     F.stddev_pop(xb).alias(f"sb_{a}_{b}"), F.count(xa).alias(f"n_{a}_{b}")]
    stats = x.agg(*aggs)
    rows = []
    for a in columns:
        for b in columns:
            p, q = (a, b) if columns.index(a) <= columns.index(b) else (b, a)
            ok = (F.col(f"n_{p}_{q}") >= 2) & (F.col(f"sa_{p}_{q}") > 0) & (F.col(f"sb_{p}_{q}") > 0)
            value = F.lit(1.0) if a == b else F.col(f"c_{p}_{q}")
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"),
                                 F.when(ok, value).cast("double").alias("corr")))
    return stats.select(F.inline(F.array(*rows)))


def scatter_sample(features: DataFrame, n: int = 200_000, seed: int = 42,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Up to `n` (frequency, monetary) pairs, every customer equally likely, fixed by `seed`.

    Each customer gets a seeded 64-bit hash of its id; the `n` smallest hashes
    form the sample, so the draw does not depend on partitioning. Finding them
    uses the distributed ranking, never a sort in one task.
    """
    pairs = features.where(F.col("frequency").isNotNull() & F.col("monetary").isNotNull())
    keyed = pairs.select("customer_id", "frequency", "monetary",
                         F.xxhash64(F.lit(seed), F.col("customer_id")).alias("_draw"))
    ranked = global_rank(keyed, "_draw", tiebreak="customer_id", tiebreak_skip=SEGMENT_ID_SKIP,
                         rank_col="_pos", rows_per_bucket=rows_per_bucket)
    return ranked.where(F.col("_pos") <= n).select("frequency", "monetary")


def top_share(features: DataFrame, frac: float = 0.20) -> DataFrame:
    """Share of all value held by the max(1, floor(n * frac)) most valuable customers, in percent.

    The t-th largest value v splits the sum: every value above v, plus v for the
    remaining places, so ties at the cut do not matter.
    """
    values = features.select(F.col("monetary").alias("v")).where(F.col("v").isNotNull())
    n = values.count()
    top_n = max(1, int(n * frac // 1)) if n else 1
    if n == 0:
        return features.agg(F.lit(top_n).cast("long").alias("top_n"), F.lit(None).cast("double").alias("value_pct"))
    cut = kth_smallest(values, "v", [n - top_n + 1])[n - top_n + 1]
    above = F.col("v") > F.lit(cut)
    agg = values.agg(F.sum(F.when(above, F.col("v"))).alias("_above"), F.count_if(above).alias("_k"),
                     F.sum("v").alias("_total"))
    top_sum = F.coalesce(F.col("_above"), F.lit(0)) + (F.lit(top_n) - F.col("_k")) * F.lit(cut)
    return agg.select(F.lit(top_n).cast("long").alias("top_n"), _pct(top_sum, F.col("_total")).alias("value_pct"))


def dormant_pct(features: DataFrame, cfg: LedgerConfig) -> DataFrame:
    return features.agg(_pct(F.count_if(is_dormant(cfg)), F.count(F.lit(1))).alias("dormant_pct"))


def risk_band_pct(segments: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return segments.agg(_pct(F.count_if(F.col("risk_band") == "HIGH"), n).alias("high_pct"),
                        _pct(F.count_if(F.col("risk_band") == "MEDIUM"), n).alias("medium_pct"))


def largest_segment(segments: DataFrame) -> DataFrame:
    """The most common non-NULL segment (ties by label) and its percentage of labelled customers."""
    per = segments.where(F.col("segment_label").isNotNull()).groupBy("segment_label").count()
    ordered = per.withColumn("_r", F.row_number().over(Window.orderBy(F.col("count").desc(), "segment_label")))
    total = F.sum("count").over(Window.partitionBy(F.lit(1)))
    return (ordered.withColumn("pct", _pct(F.col("count"), total))
            .where(F.col("_r") == 1).select("segment_label", "pct"))


def high_value_threshold_frame(spark: SparkSession, fact: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """One-row frame of the tile threshold, derived from the fact amounts."""
    n = fact.count()
    pos = tile_start_position(n, cfg.hv_tile, cfg.hv_tiles)
    value = kth_smallest(fact, "amount", [pos])[pos] if pos is not None else None
    return fact.agg(F.lit(value).cast("decimal(18,2)").alias("hv_amount"))

