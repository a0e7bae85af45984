"""Continuous stage 1 and running reports over a ledger read as a stream.

A file-stream source reads the delivery files in micro-batches. Repeats are
dropped across the whole stream with streaming deduplication, whose seen rows
live in the query's checkpoint, so a late copy is dropped however late it
arrives and a restart resumes without losing or repeating rows. The seen rows
are kept in RocksDB on the executors' disks, as they outgrow memory. Sinks are
written per micro-batch into `batch_id=<n>` folders with overwrite, so a batch
replayed after a failure rewrites the same folder instead of appending twice.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerworks.config import RunContext
from ledgerworks.functions.dates import month_start, step_to_date
from ledgerworks.functions.hashing import account_id, row_fingerprint, row_keys
from ledgerworks.functions.money import count_ratio, quotient
from ledgerworks.functions.rules import first_match, full_validation_rules
from ledgerworks.operators import clean, model
from ledgerworks.schema import LEDGER_COLUMNS, LEDGER_SCHEMA, TOTAL

STAGING_SINK_COLUMNS = ("source_hash",) + LEDGER_COLUMNS

# Every micro-batch opens and commits the state of all partitions, whatever its size. Batches are
# therefore cut by size, so that a delivery in many small files does not pay this once per file.
BATCH_BYTES = 1 << 30

# One executor holds the state of many partitions, so each gets a small write buffer.
STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_ledger_stream(spark: SparkSession, path: str, batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """A ledger delivery (a file, folder or glob of Parquet files) as a stream, whole files up to `batch_bytes` at a time."""
    return (spark.readStream.schema(LEDGER_SCHEMA).option("maxBytesPerTrigger", batch_bytes)
            .parquet(path).select(*LEDGER_COLUMNS))


# A seen row is remembered by two hashes, a fraction of its size.
ROW_KEYS = ("row_key_1", "row_key_2")


def _keyed(normalized: DataFrame) -> DataFrame:
    return normalized.withColumns(dict(zip(ROW_KEYS, row_keys())))


def _once(keyed: DataFrame) -> DataFrame:
    """Each distinct row once over the whole stream."""
    return keyed.dropDuplicates(list(ROW_KEYS)).drop(*ROW_KEYS)


def staged_stream(stream: DataFrame, ctx: RunContext) -> DataFrame:
    """Normalised rows, each distinct row once over the whole stream, fingerprinted, validated and typed."""
    validated = (_once(_keyed(clean.normalize_fields(stream))).withColumn("source_hash", row_fingerprint())
                 .withColumn("reject_reason", first_match(full_validation_rules(ctx.config))))
    return clean.typed_outcome(validated)


def _accepted_rows(stream: DataFrame, ctx: RunContext) -> DataFrame:
    """Typed rows that no rule rejects, with their keys. A rule sees one row, so a rejected one need not be remembered."""
    valid = _keyed(clean.normalize_fields(stream).where(first_match(full_validation_rules(ctx.config)).isNull()))
    typed = clean.typed_outcome(valid.withColumns({"source_hash": row_fingerprint(), "reject_reason": F.lit(None).cast("string")}),
                                *ROW_KEYS)
    return typed.where(F.col("reject_reason").isNull()).drop("reject_reason")


def accepted_stream(stream: DataFrame, ctx: RunContext) -> DataFrame:
    """The accepted rows of `staged_stream`. Typed before repeats are dropped, they travel with only the columns in use."""
    return _once(_accepted_rows(stream, ctx))


def _run_batches(df: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None],
                 mode: str = "append") -> None:
    """Process everything available in micro-batches, then stop."""
    for key, value in STATE_CONFIG.items():
        df.sparkSession.conf.set(key, value)
    query = (df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
             .foreachBatch(handler).trigger(availableNow=True).start())
    query.awaitTermination()


def _batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={batch_id}"


def stream_ledger_staging(spark: SparkSession, source: str, root: str, ctx: RunContext,
                          batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Append accepted rows to `<root>/staging` and rejected ones, with reason, to `<root>/quarantine`."""
    staged = staged_stream(read_ledger_stream(spark, source, batch_bytes), ctx)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        accepted = batch.where(F.col("reject_reason").isNull()).select(*STAGING_SINK_COLUMNS)
        rejected = batch.where(F.col("reject_reason").isNotNull()).select(*LEDGER_COLUMNS, "reject_reason",
                                                                          "source_hash")
        accepted.write.mode("overwrite").parquet(_batch_path(f"{root}/staging", batch_id))
        rejected.write.mode("overwrite").parquet(_batch_path(f"{root}/quarantine", batch_id))
        batch.unpersist()

    _run_batches(staged, f"{root}/_checkpoint/staging", handle)
    return spark.read.parquet(f"{root}/staging").select(*STAGING_SINK_COLUMNS)


def _latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the last micro-batch that updated each key."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def _update_sink(agg: DataFrame, root: str, name: str) -> None:
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(_batch_path(f"{root}/{name}", batch_id))

    _run_batches(agg, f"{root}/_checkpoint/{name}", handle, mode="update")


def stream_monthly_trends(spark: SparkSession, source: str, root: str, ctx: RunContext,
                          batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Monthly count, value and fraud rate, emitted as updated months after each micro-batch."""
    accepted = accepted_stream(read_ledger_stream(spark, source, batch_bytes), ctx)
    month = month_start(step_to_date(F.col("step"), ctx.config.epoch))
    agg = accepted.groupBy(month.alias("month_start")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast(TOTAL).alias("txn_value"),
        F.count_if(F.col("isFraud") == 1).alias("fraud_count"))
    _update_sink(agg, root, "monthly")
    latest = _latest_per_key(spark.read.parquet(f"{root}/monthly"), ["month_start"])
    return latest.select("month_start", F.col("txn_count").cast("long"), "txn_value",
                         count_ratio(F.col("fraud_count"), F.col("txn_count")).alias("fraud_rate"))


def stream_party_first_seen(spark: SparkSession, source: str, root: str, ctx: RunContext,
                            batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Each party's first day, lowered when a late row shows an earlier one."""
    accepted = accepted_stream(read_ledger_stream(spark, source, batch_bytes), ctx)
    parties = accepted.select(F.explode(F.array("nameOrig", "nameDest")).alias("party_ref"), "step")
    agg = parties.groupBy("party_ref").agg(F.min("step").alias("open_step"))
    _update_sink(agg, root, "parties")
    # A first day only ever falls, so the least one is the latest.
    latest = spark.read.parquet(f"{root}/parties").groupBy("party_ref").agg(F.min("open_step").alias("open_step"))
    return latest.select("party_ref", account_id(F.col("party_ref")).alias("account_id"),
                         F.col("open_step").cast("int"))


def stream_transaction_kpis(spark: SparkSession, source: str, root: str, ctx: RunContext,
                            batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Running count, value, average and fraud percentage of accepted transactions."""
    accepted = accepted_stream(read_ledger_stream(spark, source, batch_bytes), ctx)
    agg = accepted.groupBy(F.lit(1).alias("_all")).agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amount").cast(TOTAL).alias("total_value"),
        F.count_if(F.col("isFraud") == 1).alias("fraud_count"))
    _update_sink(agg, root, "kpis")
    latest = _latest_per_key(spark.read.parquet(f"{root}/kpis"), ["_all"])
    return latest.select(
        F.col("txn_count").cast("long"), "total_value",
        quotient(F.col("total_value"), F.col("txn_count"), 4, 22).alias("avg_txn"),
        F.when(F.col("txn_count") != 0,
               F.lit(100.0) * F.col("fraud_count").cast("double") / F.col("txn_count").cast("double"))
        .alias("fraud_pct"))


FACT_SINK_COLUMNS = ("source_hash", "step", "transaction_type", "amount", "origin_account_id",
                     "destination_account_id", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest",
                     "newbalanceDest", "isFraud", "isFlaggedFraud")


def stream_delta_upsert(spark: SparkSession, source: str, root: str, ctx: RunContext,
                        batch_bytes: int = BATCH_BYTES) -> DataFrame:
    """Load a stream of deliveries into a fact sink, each fingerprint once, new parties first.

    Each micro-batch appends the parties that no earlier batch wrote to the customer
    sink and then to the account sink, and its facts last. Comparing only with earlier batches keeps a
    replayed batch identical to its first run.
    """
    # Equal rows have equal fingerprints, so one set of seen fingerprints drops repeated rows too.
    accepted = (_accepted_rows(read_ledger_stream(spark, source, batch_bytes), ctx).drop(*ROW_KEYS)
                .dropDuplicates(["source_hash"]))
    accounts_root, facts_root = f"{root}/dim_account", f"{root}/facts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        parties = model.party_open_step(batch)
        try:
            known = spark.read.parquet(accounts_root).where(F.col("batch_id") < batch_id).select("account_number")
            new = parties.join(known.withColumnRenamed("account_number", "party_ref"), "party_ref", "left_anti")
        except Exception as exc:
            if "PATH_NOT_FOUND" not in str(exc):
                raise
            new = parties
        new = new.persist()
        model.dim_customer_from_parties(new, ctx).write.mode("overwrite").parquet(_batch_path(f"{root}/dim_customer", batch_id))
        model.dim_account_from_parties(new, ctx).write.mode("overwrite").parquet(_batch_path(accounts_root, batch_id))
        facts = batch.select(
            "source_hash", "step", F.col("type").alias("transaction_type"), "amount",
            account_id(F.col("nameOrig")).alias("origin_account_id"),
            account_id(F.col("nameDest")).alias("destination_account_id"),
            "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest", "isFraud", "isFlaggedFraud")
        facts.write.mode("overwrite").parquet(_batch_path(facts_root, batch_id))
        new.unpersist()
        batch.unpersist()

    _run_batches(accepted, f"{root}/_checkpoint/delta_upsert", handle)
    return spark.read.parquet(facts_root).select(*FACT_SINK_COLUMNS)
