"""Stage 1: normalise, deduplicate, fingerprint, validate and split a ledger delivery."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerworks.config import LedgerConfig
from ledgerworks.functions.hashing import row_fingerprint
from ledgerworks.functions.money import to_money
from ledgerworks.functions.parse import parse_double, parse_whole
from ledgerworks.functions.rules import Rule, first_match, full_validation_rules
from ledgerworks.operators.checks import examples_if_any, may_repeat
from ledgerworks.operators.joins import heavy_keys
from ledgerworks.operators.ranking import DEFAULT_ROWS_PER_BUCKET, MIN_ROWS_PER_TASK, global_rank, prefix_buckets
from ledgerworks.schema import FLAG, FLAG_COLUMNS, LEDGER_COLUMNS, LEDGER_SCHEMA, MONEY_COLUMNS

OUT_OF_RANGE = "OUT_OF_RANGE"
# Money below this fits its type, so only larger amounts are cast to find out.
SAFE_MONEY = 1e15
# Fewest groups of rows with the same start of their fingerprint that a task gets when a large ledger is dealt out.
STARTS_PER_TASK = 16


class DuplicateFingerprintError(RuntimeError):
    """Two accepted rows share a fingerprint, so the staging key would repeat."""


def coerce_ledger_text(text: DataFrame) -> DataFrame:
    """Type a ledger delivered as text; fields that do not parse become NULL."""
    cols = []
    for field in LEDGER_SCHEMA.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, T.StringType):
            cols.append(c.alias(field.name))
        elif isinstance(field.dataType, T.DoubleType):
            cols.append(parse_double(c).alias(field.name))
        else:
            cols.append(parse_whole(c, field.dataType).alias(field.name))
    return text.select(*cols)


def normalize_fields(raw: DataFrame, *more: Column) -> DataFrame:
    """Trim and upper-case `type`, trim both names, read a missing flag as 0; `more` columns are added as they are.

    Trimming removes only the space character, so tabs and no-break spaces stay.
    """
    return raw.select(
        F.col("step"),
        F.upper(F.trim(F.col("type"))).alias("type"),
        F.col("amount"),
        F.trim(F.col("nameOrig")).alias("nameOrig"),
        F.col("oldbalanceOrg"), F.col("newbalanceOrig"),
        F.trim(F.col("nameDest")).alias("nameDest"),
        F.col("oldbalanceDest"), F.col("newbalanceDest"),
        F.col("isFraud"),
        F.coalesce(F.col("isFlaggedFraud"), F.lit(0).cast("long")).alias("isFlaggedFraud"),
        *more,
    )


def dedup_exact(df: DataFrame, columns: Sequence[str] = LEDGER_COLUMNS) -> DataFrame:
    """One row per distinct row; NULLs compare equal and doubles compare by value.

    The distinct is pre-aggregated per task before the shuffle, so a heavily
    repeated row never lands whole on one task.
    """
    return df.select(*columns).distinct()


def normalized_distinct(raw: DataFrame) -> DataFrame:
    return dedup_exact(normalize_fields(raw))


def validate(distinct_rows: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add `reject_reason`: the first rule that applies, or NULL."""
    return distinct_rows.withColumn("reject_reason", first_match(rules))


def validated_ledger(raw: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Distinct normalised rows with `source_hash` and the first matching reject reason."""
    rows = normalized_distinct(raw)
    return (rows.withColumn("source_hash", row_fingerprint())
            .withColumn("reject_reason", first_match(full_validation_rules(cfg))))


def with_outcome(validated: DataFrame) -> DataFrame:
    """Turn the reason of an accepted row whose money or flags do not fit their types into OUT_OF_RANGE."""
    overflow = F.lit(False)
    for c in MONEY_COLUMNS:
        large = F.abs(F.col(c)) >= F.lit(SAFE_MONEY)
        overflow = overflow | (F.col(c).isNotNull() & large & to_money(F.col(c)).isNull())
    for c in FLAG_COLUMNS:
        overflow = overflow | (F.col(c).isNotNull() & F.col(c).try_cast(FLAG).isNull())
    reason = F.when(F.col("reject_reason").isNull() & overflow, F.lit(OUT_OF_RANGE)).otherwise(F.col("reject_reason"))
    return validated.withColumn("reject_reason", reason)


def typed_columns() -> list[Column]:
    """The ledger columns with money as decimal(18,2) and flags as tinyint; values that do not fit are NULL."""
    return [to_money(F.col(c)).alias(c) if c in MONEY_COLUMNS
            else F.col(c).try_cast(FLAG).alias(c) if c in FLAG_COLUMNS
            else F.col(c) for c in LEDGER_COLUMNS]


def typed_outcome(validated: DataFrame, *more: str) -> DataFrame:
    """`typed_columns`, fingerprint and reason, after `with_outcome`."""
    return with_outcome(validated).select(*typed_columns(), "source_hash", "reject_reason", *more)


def placed_by_hash(raw: DataFrame, rules: list[Rule], n: int, rows_per_bucket: int | None = None) -> DataFrame:
    """Distinct normalised rows of the `n` raw ones, with reason and place, from one shuffle.

    Equal rows share their fingerprint, so rows are dealt out by its first characters (`hash_start`) and there made distinct and
    sorted by it. `hash_place` counts the accepted, or the rejected, rows of a start; `hash_repeats` marks those with the same
    fingerprint as another. Rows repeated very often are made distinct before, or all copies would meet in one task.
    """
    rows, columns = normalize_fields(raw), (*LEDGER_COLUMNS, "hash_start")
    per_bucket = rows_per_bucket or DEFAULT_ROWS_PER_BUCKET
    buckets = prefix_buckets(rows, "source_hash", per_bucket, n=n)
    tasks = 0
    if not buckets.single:  # many small starts for each task, so that tasks are alike and none needs much memory
        per_start = min(per_bucket, MIN_ROWS_PER_TASK // STARTS_PER_TASK)
        tasks, buckets = ceil(n / per_start / STARTS_PER_TASK), prefix_buckets(rows, "source_hash", per_start, n=n)
        whole = F.xxhash64(*LEDGER_COLUMNS)
        often = heavy_keys(rows.select(whole.alias("whole")), "whole", total_rows=n)
        if often:
            rows = rows.where(~whole.isin(often)).unionByName(dedup_exact(rows.where(whole.isin(often))))
    rows = rows.withColumn("source_hash", row_fingerprint()).withColumn("hash_start", buckets.bucket).select(*columns)
    distinct = dedup_exact(rows.repartition(tasks, "hash_start") if tasks else rows, columns)
    judged = with_outcome(validate(distinct, rules)).withColumn("source_hash", row_fingerprint())
    order = Window.partitionBy("hash_start", F.col("reject_reason").isNull()).orderBy("source_hash")
    same = [F.coalesce(F.col("source_hash") == near("source_hash").over(order), F.lit(False)) for near in (F.lag, F.lead)]
    return judged.withColumns({"hash_place": F.row_number().over(order), "hash_repeats": same[0] | same[1]}).drop("source_hash")


def number_by_hash(df: DataFrame, id_col: str, rows_per_bucket: int | None = None,
                   n: int | None = None) -> DataFrame:
    """Number rows 1..n in ascending `source_hash` order, spread over hash-prefix buckets.

    Rows of `placed_by_hash` only need the number of rows before their start. Others are sorted: the hash makes up half of a row
    and can't be compressed, so they are dealt out by its first characters without it, and it is computed again on arrival.
    `df` holds the ledger columns as they were hashed.
    """
    if "hash_place" in df.columns:
        before = F.sum("count").over(Window.orderBy("hash_start").rowsBetween(Window.unboundedPreceding, -1))
        starts = df.groupBy("hash_start").count().select("hash_start", F.coalesce(before, F.lit(0)).alias("hash_before"))
        return (df.join(F.broadcast(starts), "hash_start").withColumn(id_col, F.col("hash_before") + F.col("hash_place"))
                .drop("hash_start", "hash_before", "hash_place", "hash_repeats"))
    kwargs = {"rows_per_bucket": rows_per_bucket} if rows_per_bucket else {}
    buckets = prefix_buckets(df, "source_hash", n=n, **kwargs)
    if not buckets.single:
        df = (df.withColumn("hash_start", buckets.bucket).drop("source_hash").repartition("hash_start")
              .withColumn("source_hash", row_fingerprint()))
        buckets = replace(buckets, bucket=F.col("hash_start"))
    ranked = global_rank(df, "source_hash", rank_col=id_col, buckets=buckets, **kwargs)
    return ranked.drop("_rk_total_rows", "hash_start")


def staging_accepted(validated: DataFrame, rows_per_bucket: int | None = None, n: int | None = None) -> DataFrame:
    """Accepted rows of `validated`, typed, with `transaction_id`; none of their columns is NULL."""
    accepted = with_outcome(validated).where(F.col("reject_reason").isNull()).drop("reject_reason")
    numbered = number_by_hash(accepted, "transaction_id", rows_per_bucket, n)
    return numbered.select("transaction_id", *typed_columns(), "source_hash")


def staging_rejects(validated: DataFrame, rows_per_bucket: int | None = None, n: int | None = None) -> DataFrame:
    """Rejected rows of `validated`, typed, with `reject_id`, reason and fingerprint; NULLs are kept."""
    rejected = with_outcome(validated).where(F.col("reject_reason").isNotNull())
    numbered = number_by_hash(rejected, "reject_id", rows_per_bucket, n)
    return numbered.select("reject_id", *typed_columns(), "reject_reason", "source_hash")


def repeated_fingerprints(staging: DataFrame) -> DataFrame:
    """Fingerprints held by more than one accepted row."""
    return staging.groupBy("source_hash").count().where(F.col("count") > 1)


def assert_unique_fingerprints(staging: DataFrame) -> None:
    found = examples_if_any([repeated_fingerprints(staging)]) if any(may_repeat([(staging, "source_hash")])) else None
    if found:
        sample = ", ".join(f"{r['source_hash']} x{r['count']}" for r in found[0])
        raise DuplicateFingerprintError(f"source_hash repeats in staging: {sample}")


def reject_reason_counts(validated: DataFrame) -> DataFrame:
    """Rows and summed double amount per outcome: each reason, OUT_OF_RANGE and ACCEPTED."""
    outcome = with_outcome(validated)
    label = F.coalesce(F.col("reject_reason"), F.lit("ACCEPTED"))
    return (outcome.groupBy(label.alias("outcome"))
            .agg(F.count(F.lit(1)).cast("long").alias("row_count"),
                 F.sum(F.col("amount")).alias("amount_total")))
