"""Supervised scores: fraud per staged transaction and churn per active customer.

Both train gradient-boosted trees with Spark ML on the executors, hold out a
fixed slice chosen by a hash prefix so the split does not depend on
partitioning, and report the hold-out area under the ROC curve.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.config import LedgerConfig
from ledgerworks.operators.features import features_of_sums, leg_sums, window_counts

log = logging.getLogger(__name__)

# Hold-out rows: fingerprints (or customer hex ids) starting with one of these characters.
HOLDOUT_PREFIXES = ("c", "d", "e", "f")
TRANSACTION_TYPES = ("PAYMENT", "TRANSFER", "CASH_OUT", "DEBIT", "CASH_IN")


def _holdout(col) -> F.Column:
    return F.lower(F.substring(col, 1, 1)).isin(*HOLDOUT_PREFIXES)


def fraud_features(staging: DataFrame) -> DataFrame:
    """Model inputs from type, amount, the four balances and step only."""
    amount = F.col("amount").cast("double")
    old_o, new_o = F.col("oldbalanceOrg").cast("double"), F.col("newbalanceOrig").cast("double")
    old_d, new_d = F.col("oldbalanceDest").cast("double"), F.col("newbalanceDest").cast("double")
    cols = [F.when(F.col("type") == t, 1.0).otherwise(0.0).alias(f"is_{t.lower()}") for t in TRANSACTION_TYPES]
    cols += [
        amount.alias("amount_d"), old_o.alias("old_o"), new_o.alias("new_o"), old_d.alias("old_d"),
        new_d.alias("new_d"), F.col("step").cast("double").alias("step_d"),
        (old_o - amount - new_o).alias("sender_gap"),
        (old_d + amount - new_d).alias("receiver_gap"),
        F.when(new_o == 0, 1.0).otherwise(0.0).alias("sender_emptied"),
        F.when(old_o > 0, amount / old_o).otherwise(0.0).alias("amount_share"),
        F.log1p(amount).alias("log_amount"),
    ]
    return staging.select("source_hash", F.col("isFraud").cast("tinyint").alias("is_fraud"), *cols)


FRAUD_INPUTS = [f"is_{t.lower()}" for t in TRANSACTION_TYPES] + [
    "amount_d", "old_o", "new_o", "old_d", "new_d", "step_d", "sender_gap", "receiver_gap", "sender_emptied",
    "amount_share", "log_amount"]


def area_under_roc(scored: DataFrame, label: str, score: str) -> float | None:
    labels = scored.agg(F.countDistinct(label)).first()[0]
    if labels < 2:
        return None
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol=label, metricName="areaUnderROC")
    return evaluator.evaluate(scored.select(F.col(score).cast("double"), F.col(label).cast("double")))


def fraud_classifier(staging: DataFrame, model_path: str | None = None, seed: int = 42,
                     max_iter: int = 40) -> tuple[DataFrame, dict]:
    """Hold-out rows with (source_hash, is_fraud, fraud_score) and a report with the hold-out AUC."""
    data = fraud_features(staging).withColumn("_holdout", _holdout(F.col("source_hash")))
    train = data.where(~F.col("_holdout"))
    counts = {r["is_fraud"]: r["count"] for r in train.groupBy("is_fraud").count().collect()}
    positives, negatives = counts.get(1, 0), counts.get(0, 0)
    weight = float(negatives) / positives if positives else 1.0
    train = train.withColumn("_w", F.when(F.col("is_fraud") == 1, F.lit(weight)).otherwise(F.lit(1.0)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FRAUD_INPUTS, outputCol="_x", handleInvalid="keep"),
        GBTClassifier(featuresCol="_x", labelCol="_y", weightCol="_w", maxIter=max_iter, maxDepth=5,
                      seed=seed, stepSize=0.1),
    ])
    model = pipeline.fit(train.withColumn("_y", F.col("is_fraud").cast("double")))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(data.where(F.col("_holdout")))
    out = scored.select("source_hash", "is_fraud",
                        vector_to_array("probability")[1].cast("double").alias("fraud_score"))
    report = {"train_positives": positives, "train_negatives": negatives,
              "holdout_auc": area_under_roc(out, "is_fraud", "fraud_score"), "model_path": model_path}
    log.info("fraud model: %s", report)
    return out, report


CHURN_INPUTS = ["recency_days", "frequency", "monetary", "avg_txn_amount", "fraud_rate", "high_value_ratio",
                "merchant_exposure_ratio", "txns_7d", "txns_30d", "velocity", "net_flow", "tenure_days", "in_share"]


def churn_dataset(legs: DataFrame, as_of: dt.date, hv_amount, cfg: LedgerConfig, horizon_days: int = 91) -> DataFrame:
    """Customers active at `as_of - horizon`, their features then, and whether they went quiet since.

    The label is 1 when a customer has no leg after the cutoff, which is exactly
    being dormant at `as_of`: its last leg is more than 90 days old. Later legs
    are emptied rather than left out, so one grouping gives features and label.
    """
    cutoff = as_of - dt.timedelta(days=horizon_days)
    known = F.coalesce(F.col("txn_date") <= F.lit(cutoff), F.lit(False))
    history = legs.select("customer_id", *[F.when(known, F.col(c)).alias(c) for c in legs.columns if c != "customer_id"],
                          known.alias("_known"), (F.col("txn_date") > F.lit(cutoff)).alias("_later"))
    sums = history.groupBy("customer_id").agg(
        *leg_sums(hv_amount), *window_counts(cutoff, cfg), F.count_if("_known").alias("_legs"),
        F.count_if("_later").alias("_later_legs"), F.datediff(F.lit(cutoff), F.min("txn_date")).alias("tenure_days"),
        F.count_if(F.col("direction") == "IN").alias("_in_legs"))
    sums = sums.where("_legs > 0").withColumns({"frequency": F.col("_legs"), "in_share": F.col("_in_legs") / F.col("_legs")})
    before = features_of_sums(sums, cutoff, "tenure_days", "in_share", "_later_legs")
    return before.where(F.col("recency_days") <= cfg.dormant_recency_days).select(
        "customer_id",
        F.when(F.col("_later_legs") == 0, 1).otherwise(0).cast("tinyint").alias("churned"),
        *[F.col(c).cast("double").alias(c) for c in CHURN_INPUTS if c != "velocity"],
        F.coalesce(F.col("velocity_7d_30d_ratio").cast("double"), F.lit(0.0)).alias("velocity"))


def churn_classifier(dataset: DataFrame, model_path: str | None = None, seed: int = 42,
                     max_iter: int = 40) -> tuple[DataFrame, dict]:
    """Hold-out customers with (customer_id, churned, churn_score) and a report with the hold-out AUC."""
    data = dataset.withColumn("_holdout", _holdout(F.substring(F.col("customer_id"), 4, 1)))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_INPUTS, outputCol="_x", handleInvalid="keep"),
        GBTClassifier(featuresCol="_x", labelCol="_y", maxIter=max_iter, maxDepth=4, seed=seed),
    ])
    model = pipeline.fit(data.where(~F.col("_holdout")).withColumn("_y", F.col("churned").cast("double")))
    if model_path:
        model.write().overwrite().save(model_path)
    scored = model.transform(data.where(F.col("_holdout")))
    out = scored.select("customer_id", "churned", vector_to_array("probability")[1].cast("double").alias("churn_score"))
    report = {"holdout_auc": area_under_roc(out, "churned", "churn_score"), "model_path": model_path}
    log.info("churn model: %s", report)
    return out, report
