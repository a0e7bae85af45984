"""Stage 4 reports over the fact table and the customer marts."""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks.config import LedgerConfig
from ledgerworks.functions.dates import month_start, step_to_date
from ledgerworks.functions.money import count_ratio, quotient
from ledgerworks.functions.rules import dormant_bucket, is_dormant
from ledgerworks.operators.ranking import DEFAULT_ROWS_PER_BUCKET, global_rank
from ledgerworks.operators.selection import smallest_top_group
from ledgerworks.schema import MONEY, RATIO, TOTAL

CUSTOMER_ID_SKIP = 3
SCORE = "decimal(8,7)"


def pareto_ranked(features: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Customers with value_rank, running value `_cum`, and the totals `_rk_total_rows` / `_rk_total_sum`."""
    return global_rank(features.select("customer_id", "monetary"), "monetary", descending=True,
                       tiebreak="customer_id", tiebreak_skip=CUSTOMER_ID_SKIP, rank_col="value_rank",
                       running_of="monetary", running_col="_cum", rows_per_bucket=rows_per_bucket,
                       n=features.count())


def _share_ratio(cfg: LedgerConfig) -> tuple[int, int]:
    return Decimal(cfg.pareto_share).as_integer_ratio()


def pareto_customers(features: DataFrame, cfg: LedgerConfig,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Customers by value, descending (ties by customer_id), with running value and customer shares.

    TOP_80_VALUE_CLUSTER while the unrounded running share is at most the cut,
    so the customer who crosses it is already LONG_TAIL.
    """
    ranked = pareto_ranked(features, rows_per_bucket)
    total, n, cum = F.col("_rk_total_sum"), F.col("_rk_total_rows"), F.col("_cum")
    num, den = _share_ratio(cfg)
    top = (total > 0) & (cum * F.lit(den) <= total * F.lit(num))
    return ranked.select(
        "customer_id",
        F.col("monetary").cast(TOTAL).alias("customer_value"),
        F.col("value_rank").cast("long"),
        F.when(total != 0, quotient(F.col("monetary"), total, 6, 7)).alias("value_share_pct"),
        F.when(total != 0, quotient(cum, total, 6, 7)).alias("cumulative_value_pct"),
        count_ratio(F.col("value_rank"), n).alias("cumulative_customer_pct"),
        F.when(top, F.lit("TOP_80_VALUE_CLUSTER")).otherwise(F.lit("LONG_TAIL")).alias("pareto_band"),
    )


def pareto_cutoff(features: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Smallest top group by value whose running value reaches the share, as percentages of customers and value."""
    top = smallest_top_group(features, "monetary", Fraction(cfg.pareto_share))
    rows = features.sparkSession.range(1 if top else 0)
    customers, value, n, total = top or (0, 0, 1, 1)
    return rows.select(F.lit(float(100 * Fraction(customers, n))).alias("customer_pct"),
                       F.lit(float(100 * Fraction(value) / total)).alias("value_pct"))


def monthly_aggregates(fact: DataFrame, cfg: LedgerConfig) -> DataFrame:
    month = month_start(step_to_date(F.col("step"), cfg.epoch))
    return fact.groupBy(month.alias("month_start")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.sum("amount").cast(TOTAL).alias("txn_value"),
        F.count_if(F.col("isFraud") == 1).alias("_fraud"))


def monthly_trends(fact: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Per month present: count, value, average ticket, fraud rate and growth over the previous month present.

    The lag runs over one row per month, so its single-partition window is tiny.
    """
    months = monthly_aggregates(fact, cfg)
    w = Window.orderBy("month_start")
    prev_count, prev_value = F.lag("txn_count").over(w), F.lag("txn_value").over(w)
    with_prev = months.withColumn("_pc", prev_count).withColumn("_pv", prev_value)
    return with_prev.select(
        "month_start",
        F.col("txn_count").cast("long"),
        "txn_value",
        quotient(F.col("txn_value"), F.col("txn_count"), 2, 18).cast(MONEY).alias("avg_ticket_size"),
        count_ratio(F.col("_fraud"), F.col("txn_count")).alias("fraud_rate"),
        quotient(F.col("txn_count") - F.col("_pc"), F.col("_pc"), 6, 18).alias("mom_txn_count_growth"),
        quotient(F.col("txn_value") - F.col("_pv"), F.col("_pv"), 6, 18).alias("mom_txn_value_growth"),
    )


def segment_contribution(segments: DataFrame) -> DataFrame:
    """Customers, value, average, share of all value and dense value rank per segment."""
    per = segments.groupBy("segment_label").agg(F.count(F.lit(1)).cast("long").alias("customers"),
                                                 F.sum("monetary").cast(TOTAL).alias("segment_value"))
    everything = Window.partitionBy(F.lit(1))
    total = F.sum("segment_value").over(everything)
    return per.select(
        "segment_label", "customers", "segment_value",
        quotient(F.col("segment_value"), F.col("customers"), 2, 18).cast(MONEY).alias("avg_value_per_customer"),
        F.when(total != 0, quotient(F.col("segment_value"), total, 6, 7)).alias("value_contribution_pct"),
        F.dense_rank().over(Window.orderBy(F.col("segment_value").desc())).cast("int").alias("value_rank"),
    )


def composite_risk_score(cfg: LedgerConfig):
    """Weighted sum of the six-place ratios, exact; a NULL velocity counts as 0."""
    wf, wh, wv, wm = (F.lit(Decimal(w)) for w in cfg.risk_weights)
    score = (wf * F.col("fraud_rate") + wh * F.col("high_value_ratio")
             + wv * F.coalesce(F.col("velocity_7d_30d_ratio"), F.lit(Decimal("0"))) + wm * F.col("merchant_exposure_ratio"))
    return score.cast(SCORE)


def composite_risk_scores(segments: DataFrame, cfg: LedgerConfig) -> DataFrame:
    return segments.select("customer_id", "segment_label", "risk_band",
                           composite_risk_score(cfg).alias("composite_risk_score"))


def risk_percentiles(segments: DataFrame, cfg: LedgerConfig,
                     rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Every customer with its unrounded score and risk_percentile: share of customers scoring strictly higher."""
    scored = segments.withColumn("_score", composite_risk_score(cfg))
    ranked = global_rank(scored, "_score", descending=True, tiebreak="customer_id",
                         tiebreak_skip=CUSTOMER_ID_SKIP, rank_col="_pos", min_rank_col="_first",
                         rows_per_bucket=rows_per_bucket, n=segments.count())
    n = F.col("_rk_total_rows")
    pct = F.when(n <= 1, F.lit(Decimal("0")).cast(RATIO)).otherwise(count_ratio(F.col("_first") - 1, n - 1))
    return ranked.withColumn("risk_percentile", pct).drop("_pos", "_first", "_rk_total_rows")


def risk_watchlist(segments: DataFrame, cfg: LedgerConfig,
                   rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """HIGH and MEDIUM bands plus the HIGH_RISK segment, ranked among all customers first."""
    ranked = risk_percentiles(segments, cfg, rows_per_bucket)
    kept = ranked.where(F.col("risk_band").isin("HIGH", "MEDIUM") | (F.col("segment_label") == "HIGH_RISK"))
    out = kept.select(
        "customer_id", "segment_label", "risk_band", "fraud_rate", "high_value_ratio", "merchant_exposure_ratio",
        F.coalesce(F.col("velocity_7d_30d_ratio"), F.lit(Decimal("0"))).cast(RATIO).alias("velocity_7d_30d_ratio"),
        "monetary",
        F.round(F.col("_score"), 6).cast(RATIO).alias("composite_risk_score"),
        "risk_percentile", "_score")
    return out.orderBy(F.col("_score").desc(), "customer_id").drop("_score")


def dormant_customers(segments: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """The DORMANT segment plus anyone idle for 90 days with no 30-day activity, bucketed by recency."""
    kept = segments.where((F.col("segment_label") == "DORMANT") | is_dormant(cfg))
    return kept.select("customer_id", "segment_label", "risk_band", "recency_days", "txns_30d", "monetary",
                       "net_flow", dormant_bucket().alias("dormant_bucket"))


def dormant_summary(dormant: DataFrame) -> DataFrame:
    per = dormant.groupBy("dormant_bucket").agg(
        F.count(F.lit(1)).cast("long").alias("dormant_customers"),
        F.sum("monetary").cast(TOTAL).alias("dormant_value"),
        F.count_if(F.col("risk_band") == "HIGH").alias("_high"))
    return per.select(
        "dormant_bucket", "dormant_customers", "dormant_value",
        quotient(F.col("dormant_value"), F.col("dormant_customers"), 2, 18).cast(MONEY).alias("avg_dormant_value"),
        count_ratio(F.col("_high"), F.col("dormant_customers")).alias("high_risk_ratio"),
    ).orderBy(F.col("dormant_customers").desc(), "dormant_bucket")


# --- summary metrics ------------------------------------------------------------------------

def _pct(num, den):
    return F.when(den != 0, F.lit(100.0) * num.cast("double") / den.cast("double"))


def segment_summary(segments: DataFrame) -> DataFrame:
    per = segments.groupBy("segment_label").agg(F.count(F.lit(1)).cast("long").alias("customers"),
                                                 F.sum("monetary").alias("_value"))
    everything = Window.partitionBy(F.lit(1))
    return per.select(
        "segment_label", "customers",
        _pct(F.col("customers"), F.sum("customers").over(everything)).alias("customer_pct"),
        _pct(F.col("_value"), F.sum("_value").over(everything)).alias("revenue_pct"),
    ).orderBy(F.col("customers").desc(), "segment_label")


def risk_summary(segments: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return segments.agg(
        _pct(F.count_if(F.col("risk_band") == "HIGH"), n).alias("high_pct"),
        _pct(F.count_if(F.col("risk_band") == "MEDIUM"), n).alias("medium_pct"),
        F.avg(F.col("fraud_rate").cast("double")).alias("avg_fraud_rate"),
        F.avg(F.when(F.col("risk_band") == "HIGH", F.col("fraud_rate").cast("double"))).alias("high_band_fraud_rate"))


def dormant_totals(features: DataFrame, cfg: LedgerConfig) -> DataFrame:
    dormant = is_dormant(cfg)
    return features.agg(
        _pct(F.count_if(dormant), F.count(F.lit(1))).alias("dormant_pct"),
        F.coalesce(F.sum(F.when(dormant, F.col("monetary"))), F.lit(Decimal("0"))).cast(TOTAL).alias("dormant_value"))


def transaction_kpis(fact: DataFrame) -> DataFrame:
    agg = fact.agg(F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast(TOTAL).alias("total_value"),
                   F.count_if(F.col("isFraud") == 1).alias("_fraud"))
    return agg.select(
        F.col("txn_count").cast("long"), "total_value",
        quotient(F.col("total_value"), F.col("txn_count"), 4, 22).alias("avg_txn"),
        _pct(F.col("_fraud"), F.col("txn_count")).alias("fraud_pct"))


def fraud_by_type(fact: DataFrame) -> DataFrame:
    fraud = F.col("isFraud") == 1
    per = fact.groupBy("transaction_type").agg(
        F.count(F.lit(1)).cast("long").alias("txn_count"),
        F.count_if(fraud).cast("long").alias("fraud_count"),
        F.sum("amount").cast(TOTAL).alias("txn_value"),
        F.coalesce(F.sum(F.when(fraud, F.col("amount"))), F.lit(Decimal("0"))).cast(TOTAL).alias("fraud_value"))
    return per.select("transaction_type", "txn_count", "fraud_count",
                      count_ratio(F.col("fraud_count"), F.col("txn_count")).alias("fraud_rate"),
                      "txn_value", "fraud_value")


def segment_risk_matrix(segments: DataFrame) -> DataFrame:
    per = segments.groupBy("segment_label", "risk_band").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.sum("monetary").cast(TOTAL).alias("segment_value"),
        F.sum("fraud_rate").alias("_fraud_sum"))
    return per.select("segment_label", "risk_band", "customers", "segment_value",
                      quotient(F.col("_fraud_sum"), F.col("customers"), 6, 7, unit_scale=6).alias("avg_fraud_rate"))


def party_type_summary(customers: DataFrame, features: DataFrame, cfg: LedgerConfig) -> DataFrame:
    joined = customers.select("customer_id", "customer_type").join(features, "customer_id", "left")
    return joined.groupBy("customer_type").agg(
        F.count(F.lit(1)).cast("long").alias("customers"),
        F.coalesce(F.sum("frequency"), F.lit(0)).cast("long").alias("legs"),
        F.sum("monetary").cast(TOTAL).alias("monetary"),
        F.count_if(is_dormant(cfg)).cast("long").alias("dormant_customers"))


def customer_360(customers: DataFrame, accounts: DataFrame, segments: DataFrame, pareto: DataFrame,
                 risk: DataFrame, dormant: DataFrame) -> DataFrame:
    """One wide row per customer of the segment mart; every join is on customer_id."""
    base = segments.select("customer_id", "recency_days", "frequency", "monetary", "fraud_rate", "segment_label",
                           "risk_band")
    out = (base
           .join(customers.select("customer_id", "external_party_ref", "customer_type"), "customer_id", "left")
           .join(accounts.select("customer_id", "open_step"), "customer_id", "left")
           .join(risk.select("customer_id", F.round(F.col("_score"), 6).cast(RATIO).alias("composite_risk_score"),
                             "risk_percentile"), "customer_id", "left")
           .join(pareto.select("customer_id", "value_rank", "pareto_band"), "customer_id", "left")
           .join(dormant.select("customer_id", "dormant_bucket"), "customer_id", "left"))
    return out.select("customer_id", "external_party_ref", "customer_type", "open_step", "recency_days", "frequency",
                      "monetary", "fraud_rate", "segment_label", "risk_band", "composite_risk_score",
                      "risk_percentile", "value_rank", "pareto_band", "dormant_bucket")


# --- monitoring reports ---------------------------------------------------------------------

def merchant_concentration(fact: DataFrame, accounts: DataFrame,
                           rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
    """Merchants by received value, descending (ties by account_id), with value share and running share.

    Facts are summed per destination first, so the hot merchant becomes one
    row before the join with the account dimension.
    """
    received = fact.groupBy(F.col("destination_account_id").alias("account_id")).agg(
        F.count(F.lit(1)).cast("long").alias("txn_count"), F.sum("amount").cast(TOTAL).alias("received_value"))
    merchants = (received.join(accounts.select("account_id", "account_number", "account_type"), "account_id")
                 .where(F.col("account_type") == "MERCHANT").drop("account_type"))
    ranked = global_rank(merchants, "received_value", descending=True, tiebreak="account_id", tiebreak_skip=3,
                         rank_col="value_rank", running_of="received_value", running_col="_cum",
                         rows_per_bucket=rows_per_bucket)
    total = F.col("_rk_total_sum")
    return ranked.select(
        "account_id", "account_number", "txn_count", "received_value", F.col("value_rank").cast("long"),
        F.when(total != 0, quotient(F.col("received_value"), total, 6, 7)).alias("value_share_pct"),
        F.when(total != 0, quotient(F.col("_cum"), total, 6, 7)).alias("cumulative_value_pct"))


def reject_rate_by_day(validated_outcome: DataFrame) -> DataFrame:
    """Per step: distinct normalised rows, accepted and rejected rows, reject rate and the commonest reason."""
    per_reason = validated_outcome.groupBy("step", "reject_reason").agg(F.count(F.lit(1)).alias("_n"))
    rejected_only = per_reason.where(F.col("reject_reason").isNotNull())
    order = Window.partitionBy("step").orderBy(F.col("_n").desc(), F.col("reject_reason"))
    top = (rejected_only.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
           .select("step", F.col("reject_reason").alias("top_reason")))
    per_day = per_reason.groupBy("step").agg(
        F.sum("_n").cast("long").alias("distinct_rows"),
        F.coalesce(F.sum(F.when(F.col("reject_reason").isNull(), F.col("_n"))), F.lit(0)).cast("long")
        .alias("accepted_rows"))
    top = top.withColumnRenamed("step", "_top_step")
    out = (per_day.join(top, per_day["step"].eqNullSafe(top["_top_step"]), "left").drop("_top_step")
           .withColumn("rejected_rows", (F.col("distinct_rows") - F.col("accepted_rows")).cast("long")))
    return out.select("step", "distinct_rows", "accepted_rows", "rejected_rows",
                      count_ratio(F.col("rejected_rows"), F.col("distinct_rows")).alias("reject_rate"),
                      "top_reason")


def customer_cohorts(legs: DataFrame, accounts: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Customers by the month they first appear, with how many are active in each later month.

    Legs are first reduced to one row per customer and month, so the join with
    the accounts and the cohort counts never see more than that.
    """
    active = legs.groupBy("customer_id", month_start(F.col("txn_date")).alias("activity_month")).agg(
        F.count(F.lit(1)).alias("_legs"), F.sum("amount").alias("_value"))
    cohort = accounts.select("customer_id", month_start(step_to_date(F.col("open_step"), cfg.epoch))
                             .alias("cohort_month"))
    sizes = cohort.groupBy("cohort_month").agg(F.count(F.lit(1)).cast("long").alias("cohort_customers"))
    grid = active.join(cohort, "customer_id").groupBy("cohort_month", "activity_month").agg(
        F.count(F.lit(1)).cast("long").alias("active_customers"), F.sum("_legs").cast("long").alias("legs"),
        F.sum("_value").cast(TOTAL).alias("value"))
    out = grid.join(sizes, "cohort_month")
    return out.select("cohort_month", "activity_month", "cohort_customers", "active_customers",
                      count_ratio(F.col("active_customers"), F.col("cohort_customers")).alias("retention_rate"),
                      "legs", "value")


def segment_migration(before: DataFrame, now: DataFrame) -> DataFrame:
    """Customers and their present value per pair of earlier and present segment; NEW had no segment before."""
    earlier = before.select("customer_id", F.col("segment_label").alias("from_segment"))
    moves = (now.select("customer_id", "monetary", F.col("segment_label").alias("to_segment"))
             .join(earlier, "customer_id", "left")
             .groupBy(F.coalesce("from_segment", F.lit("NEW")).alias("from_segment"), "to_segment")
             .agg(F.count(F.lit(1)).alias("customers"), F.sum("monetary").cast(TOTAL).alias("monetary")))
    left = F.sum("customers").over(Window.partitionBy("from_segment"))
    return moves.withColumn("from_share", count_ratio(F.col("customers"), left).cast(RATIO))


def dashboard_cube(fact: DataFrame, accounts: DataFrame, segments: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Volume, fraud and active senders by month, type and sender segment, with every subtotal as ALL.

    Facts are first reduced to one row per sender, month and type, so neither the join nor the cube
    meets a busy sender's single facts. A sender counts once in each subtotal: in the first of its rows there. It has one
    segment, so splitting by segment changes nothing about which row that is.
    """
    month = month_start(step_to_date(F.col("step"), cfg.epoch)).alias("month_start")
    active = fact.groupBy(F.col("origin_account_id").alias("account_id"), month, "transaction_type").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_value"), F.count_if(F.col("isFraud") == 1).alias("_fraud"))
    labels = accounts.select("account_id", "customer_id").join(
        segments.select("customer_id", "segment_label"), "customer_id")
    split = ["month_start", "transaction_type", "segment_label"]

    def first(*within: str) -> Column:
        rows = Window.partitionBy("customer_id", *within).orderBy("month_start", "transaction_type", "account_id")
        return (F.row_number().over(rows) == 1).cast("long")
    rows = active.join(labels, "account_id").withColumns({
        "_first": first(), "_first_in_month": first("month_start"), "_first_in_type": first("transaction_type"),
        "_first_in_both": first("month_start", "transaction_type")})
    all_months, all_types = F.grouping("month_start") == 1, F.grouping("transaction_type") == 1
    cube = rows.cube(*split).agg(
        F.sum("_n").alias("txn_count"), F.sum("_value").cast(TOTAL).alias("txn_value"), F.sum("_fraud").alias("fraud_count"),
        F.when(all_months & all_types, F.sum("_first")).when(all_months, F.sum("_first_in_type"))
        .when(all_types, F.sum("_first_in_month")).otherwise(F.sum("_first_in_both")).alias("active_customers"))
    return cube.select(*[F.coalesce(c, F.lit("ALL")).alias(c) for c in split],
                       "txn_count", "txn_value", "fraud_count", "active_customers")
