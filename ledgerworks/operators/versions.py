"""Versions of transactions that later lines correct or cancel.

What is known of a transaction is three things: whether any line cancels it, its last correction and its first
original line. Each of them merges in any order and any grouping, so deliveries may come late, twice or all at once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks.config import LedgerConfig
from ledgerworks.functions.dates import month_start, step_to_date
from ledgerworks.functions.hashing import account_id, row_fingerprint
from ledgerworks.functions.rules import first_match, full_validation_rules
from ledgerworks.operators.clean import normalize_fields, typed_outcome
from ledgerworks.schema import LEDGER_COLUMNS

NEW, CORRECTION, CANCEL = "NEW", "CORRECTION", "CANCEL"
LINE_COLUMNS = ("line_id", "delivery_id", "arrived_at", "txn_ref", "entry_kind")
MISSING_REFERENCE = "MISSING_REFERENCE"
UNKNOWN_KIND = "UNKNOWN_KIND"
#: The parts of a stored version, in the order in which they are merged.
VERSION_COLUMNS = ("txn_ref", "cancelled", "correction", "original")


def judged_lines(feed: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Every line normalised and typed, with `source_hash` and the reason why it can't be used, if any.

    Repeats stay, as each line counts by its `line_id`. A cancellation needs no more than its reference.
    """
    extra = F.struct(*(F.upper(F.trim(F.col(c))).alias(c) if c == "entry_kind" else F.col(c) for c in LINE_COLUMNS))
    # The ledger operators select their own columns, so the line's others travel beside them.
    rows = normalize_fields(feed, extra.alias("line"))
    rows = rows.withColumn("source_hash", row_fingerprint()).withColumn("reject_reason", first_match(full_validation_rules(cfg)))
    typed = typed_outcome(rows, "line").select("line.*", *LEDGER_COLUMNS, "source_hash", "reject_reason")
    kind = F.col("entry_kind")
    return typed.withColumn("reject_reason", F.when(F.col("txn_ref").isNull(), MISSING_REFERENCE)
                            .when(kind.isNull() | ~kind.isin(NEW, CORRECTION, CANCEL), UNKNOWN_KIND)
                            .when(kind != CANCEL, F.col("reject_reason")))


def _fact_of_line() -> Column:
    """A line as a fact; its number comes first, so that comparing two facts compares these."""
    return F.struct("line_id", F.col("arrived_at").alias("updated_at"), "source_hash", "step", F.col("type").alias("transaction_type"),
                    "amount", account_id(F.col("nameOrig")).alias("origin_account_id"),
                    account_id(F.col("nameDest")).alias("destination_account_id"), "oldbalanceOrg", "newbalanceOrig",
                    "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud")


def versions_of_lines(usable: DataFrame, *keys: str) -> DataFrame:
    """What usable lines tell about each transaction (and each value of further keys)."""
    kind = F.col("entry_kind")
    return merged_versions(usable.select(
        "txn_ref", *keys, (kind == CANCEL).alias("cancelled"), F.when(kind == CORRECTION, _fact_of_line()).alias("correction"),
        F.when(kind == NEW, _fact_of_line()).alias("original")), *keys)


def merged_versions(versions: DataFrame, *keys: str) -> DataFrame:
    """One version per transaction from any number of partial ones."""
    return versions.groupBy("txn_ref", *keys).agg(F.max("cancelled").alias("cancelled"), F.max("correction").alias("correction"),
                                                  F.min("original").alias("original"))


def valid_fact() -> Column:
    """The fact that a version stands for; NULL if it is cancelled."""
    return F.when(~F.col("cancelled"), F.coalesce("correction", "original"))


def restatements(usable: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """How each delivery changes the count, value and fraud of each month.

    A transaction's version after a delivery merges all it was told up to then. Where it differs from the version before,
    the old fact leaves its month and the new one enters its own; all else is sums of these changes.
    """
    told = Window.partitionBy("txn_ref").orderBy("delivery_id")
    so_far = told.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = versions_of_lines(usable, "delivery_id").select(
        "txn_ref", "delivery_id", *(how(c).over(so_far).alias(c) for how, c in (
            (F.max, "cancelled"), (F.max, "correction"), (F.min, "original"))))
    brief = F.struct("fact.step", "fact.amount", "fact.isFraud")
    facts = after.withColumn("fact", valid_fact()).select("txn_ref", "delivery_id", F.when(F.col("fact").isNotNull(), brief).alias("now"))
    facts = facts.withColumn("before", F.lag("now").over(told)).where(~F.col("now").eqNullSafe(F.col("before")))
    moves = facts.select("delivery_id", F.explode(F.array(
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("fact")), F.struct(F.lit(1).alias("sign"), F.col("now").alias("fact")))).alias("m"))
    month = month_start(step_to_date(F.col("m.fact.step"), cfg.epoch))
    sign = F.col("m.sign")
    changes = moves.where("m.fact is not null").groupBy("delivery_id", month.alias("month_start")).agg(
        F.sum(sign).alias("count_change"), F.sum(sign * F.col("m.fact.amount")).cast("decimal(28,2)").alias("value_change"),
        F.sum(F.when(F.col("m.fact.isFraud") == 1, sign).otherwise(0)).alias("fraud_change")).where(
        "count_change != 0 or value_change != 0 or fraud_change != 0")
    # By now there is at most one row per delivery and month.
    total = Window.partitionBy("month_start").orderBy("delivery_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return changes.select("delivery_id", "month_start", F.sum("count_change").over(total).alias("txn_count"),
                          F.sum("value_change").over(total).cast("decimal(28,2)").alias("txn_value"),
                          F.sum("fraud_change").over(total).alias("fraud_count"), "count_change", "value_change")
