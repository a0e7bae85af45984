"""Incremental loads: add a later delivery to an existing star without touching loaded rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.config import RunContext
from ledgerworks.operators import clean, model
from ledgerworks.operators.ranking import global_rank, prefix_buckets
from ledgerworks.plans.customer_sums import CustomerSums, Load
from ledgerworks.plans.stages import STAR_BUILD, LedgerJob, StageOptions, validated_rows
from ledgerworks.schema import DIM_ACCOUNT_COLUMNS, DIM_CUSTOMER_COLUMNS, FACT_COLUMNS, LEDGER_COLUMNS
from ledgerworks.sources.tables import TableStore, fingerprint_of, input_fingerprint
from ledgerworks.version import code_fingerprint

# Largest number of delivery keys broadcast to probe the loaded table; beyond it a shuffle join is used.
BROADCAST_KEYS = 2_000_000


def absent_rows(new: DataFrame, existing: DataFrame, keys: list[str], new_rows: int | None = None) -> DataFrame:
    """Rows of `new` whose key `existing` lacks.

    A delivery is usually far smaller than the loaded table. When its key count
    is under BROADCAST_KEYS, the loaded table is only scanned and probed against
    a broadcast of the delivery's keys, so it is never shuffled.
    """
    n = new.count() if new_rows is None else new_rows
    new_keys = new.select(*keys).distinct()
    if n <= BROADCAST_KEYS:
        present = existing.select(*keys).join(F.broadcast(new_keys), keys, "left_semi").distinct()
        return new.join(F.broadcast(present), keys, "left_anti")
    return new.join(existing.select(*keys).distinct(), keys, "left_anti")


class DeltaLoad:
    """Stage 1 of a later delivery, then idempotent appends to the dimensions and the fact."""

    def __init__(self, spark: SparkSession, store: TableStore, ctx: RunContext, opts: StageOptions | None = None):
        self.spark, self.store, self.ctx = spark, store, ctx
        self.opts = opts or StageOptions()

    def _name(self, base: str) -> str:
        return f"{base}_{fingerprint_of(self.ctx.fingerprint())[:10]}"

    def stage_delivery(self, delta: DataFrame, identity: str | None = None) -> tuple[DataFrame, DataFrame]:
        """The delivery's own accepted rows (money typed, hash kept) and rejects, written once per load."""
        fp = fingerprint_of("delta-clean", code_fingerprint(), identity or input_fingerprint(delta), self.ctx.fingerprint(),
                            self.opts.tag())
        accepted_name, rejected_name = self._name("delta_accepted"), self._name("delta_rejects")
        if self.store.stage_fingerprint(accepted_name) != fp:
            validated = self.store.write(validated_rows(delta, self.ctx, self.opts), self._name("_work_delta_validated"))
            outcome = clean.typed_outcome(validated)
            accepted = outcome.where(F.col("reject_reason").isNull()).drop("reject_reason")
            clean.assert_unique_fingerprints(accepted)
            self.store.write(accepted, accepted_name)
            self.store.write(outcome.where(F.col("reject_reason").isNotNull()), rejected_name)
            self.store.mark_done(accepted_name, fp)
        return self.store.read(accepted_name), self.store.read(rejected_name)

    def append_parties(self, accepted: DataFrame) -> DataFrame:
        """Append parties first seen in the delivery to dim_customer, then dim_account; return the new accounts."""
        accounts = self.store.read("dim_account")
        parties = model.party_open_step(accepted)
        new_parties = absent_rows(parties.withColumnRenamed("party_ref", "account_number"), accounts,
                                  ["account_number"]).withColumnRenamed("account_number", "party_ref")
        new_parties = self.store.write(new_parties, self._name("_work_delta_parties"))
        customers = model.dim_customer_from_parties(new_parties, self.ctx)
        new_customers = absent_rows(customers, self.store.read("dim_customer"), ["customer_id"])
        self.store.append(new_customers.select(*DIM_CUSTOMER_COLUMNS), "dim_customer")
        self.store.append(model.dim_account_from_parties(new_parties, self.ctx).select(*DIM_ACCOUNT_COLUMNS),
                          "dim_account")
        return self.appended_accounts()

    def appended_accounts(self) -> DataFrame:
        ts = model.run_timestamp(self.ctx)
        return self.store.read("dim_account").where(F.col("created_at") == ts).select(*DIM_ACCOUNT_COLUMNS)

    def append_facts(self, accepted: DataFrame) -> DataFrame:
        """Append accepted delivery rows whose fingerprint the fact lacks, numbered after the largest key."""
        fact = self.store.read("fact_transaction")
        fresh = self.store.write(absent_rows(accepted, fact, ["source_hash"]), self._name("_work_delta_facts"))
        start = fact.agg(F.coalesce(F.max("transaction_sk"), F.lit(0))).first()[0]
        numbered = global_rank(fresh, "source_hash", rank_col="_pos", buckets=prefix_buckets(fresh, "source_hash"))
        staged = numbered.select((F.col("_pos") + F.lit(start)).alias("transaction_id"), *LEDGER_COLUMNS,
                                 "source_hash")
        self.store.append(model.fact_transaction(staged, self.ctx).select(*FACT_COLUMNS), "fact_transaction")
        return self.appended_facts()

    def appended_facts(self) -> DataFrame:
        ts = model.run_timestamp(self.ctx)
        return self.store.read("fact_transaction").where(F.col("created_at") == ts).select(*FACT_COLUMNS)

    def append_rejects(self, rejected: DataFrame, load: str) -> None:
        """Add every reject of the delivery to the reject table, numbered after its largest id.

        The numbers are written down before the rows are added, so a restart adds only those still missing.
        """
        existing, name = self.store.read("staging_transactions_rejects"), self._name("delta_numbered_rejects")
        if self.store.stage_fingerprint(name) != load:
            start = existing.agg(F.coalesce(F.max("reject_id"), F.lit(0))).first()[0]
            numbered = global_rank(rejected, "source_hash", rank_col="_pos", buckets=prefix_buckets(rejected, "source_hash"))
            self.store.write(numbered.select((F.col("_pos") + F.lit(start)).alias("reject_id"), *LEDGER_COLUMNS,
                                             "reject_reason", "source_hash"), name)
            self.store.mark_done(name, load)
        missing = absent_rows(self.store.read(name), existing, ["reject_id"])
        self.store.append(missing, "staging_transactions_rejects")

    def run(self, delta: DataFrame, identity: str | None = None) -> dict[str, DataFrame]:
        """Load the delivery once: rerunning it (or restarting after a stop) appends nothing twice.

        `identity` names the delivery; without it, all its rows are read to recognise it.
        """
        identity = identity or input_fingerprint(delta)
        done_fp = fingerprint_of("delta-load", code_fingerprint(), identity, self.ctx.fingerprint(),
                                 self.opts.tag(), str(self.store.stage_fingerprint(STAR_BUILD)))
        marker = self._name("delta_loaded")
        if self.store.stage_fingerprint(marker) != done_fp:
            accepted, rejected = self.stage_delivery(delta, identity)
            self.append_parties(accepted)
            self.append_facts(accepted)
            self.append_rejects(rejected, done_fp)
            self.store.mark_done(marker, done_fp)
        return {"accounts": self.appended_accounts(), "facts": self.appended_facts()}


def refresh_marts(job: LedgerJob, deliveries: list[tuple[RunContext, str]]) -> None:
    """Bring both marts up to date with the star and all `deliveries`, each given by its context and identity, in order.

    The sums of what was loaded before are kept, so only a new delivery's facts are read, and few older ones. A rerun
    finds the marts up to date.
    """
    store, build = job.store, str(job.store.stage_fingerprint(STAR_BUILD))
    upstream = fingerprint_of("merged", build, *(identity for _, identity in deliveries))
    if job.opts.threshold != "tile":  # an interpolated threshold isn't kept with the sums
        job.feature_stage(upstream)
        return

    def features() -> DataFrame:
        sums = CustomerSums(store, job.ctx.config)
        sums.follow([Load(ctx.run_ts, identity) for ctx, identity in [(job.ctx, build), *deliveries]],
                    store.read("fact_transaction"), store.read("dim_account"))
        return sums.features()

    job.feature_stage(upstream, features)
