"""Loads of deliveries that also correct and cancel transactions which earlier ones brought."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.config import RunContext
from ledgerworks.operators import model, versions
from ledgerworks.plans.incremental import absent_rows
from ledgerworks.schema import DIM_ACCOUNT_COLUMNS, DIM_CUSTOMER_COLUMNS
from ledgerworks.sources.tables import TableStore

#: Neighbouring references that share a folder of the stored tables; a delivery rewrites only the folders it touches.
REFS_PER_RANGE = 10_000_000
VERSIONS, FACTS, REJECTS = "transaction_versions", "fact_current", "line_rejects"


def _facts(merged: DataFrame, *more: str) -> DataFrame:
    """A row per transaction, empty but for its reference if it is cancelled."""
    return merged.select("txn_ref", versions.valid_fact().alias("fact"), *more).select("txn_ref", "fact.*", *more)


class CorrectedLoad:
    """Keeps each transaction once, in its valid version, however its lines are spread over deliveries.

    Every step can be repeated: known parties are skipped, a delivery's rejects replace themselves, and versions merge with what
    is stored. So a load that stopped half way is simply run again.
    """

    def __init__(self, spark: SparkSession, store: TableStore, ctx: RunContext, refs_per_range: int = REFS_PER_RANGE):
        self.spark, self.store, self.ctx, self.refs_per_range = spark, store, ctx, refs_per_range

    def load(self, feed: DataFrame) -> DataFrame:
        """Load one or more deliveries and return all valid facts."""
        lines = self.store.write(versions.judged_lines(feed, self.ctx.config), "_work_lines")
        usable, rejected = lines.where("reject_reason is null"), lines.where("reject_reason is not null")
        self._replace(rejected, REJECTS, "delivery_id")
        self._append_parties(usable.where(F.col("entry_kind") != versions.CANCEL))
        told = versions.versions_of_lines(usable)
        self._merge(told)
        return self.facts() if self.store.exists(FACTS) else _facts(told)

    def facts(self) -> DataFrame:
        """The fact table without the rows that mark cancelled transactions."""
        return self.store.read(FACTS).drop("ref_range").where("line_id is not null")

    def rejects(self) -> DataFrame:
        return self.store.read(REJECTS)

    def _replace(self, rows: DataFrame, name: str, by: str) -> None:
        """Replace the parts of a table that `rows` has rows for."""
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(self.store.path(name))

    def _append_parties(self, lines: DataFrame) -> None:
        """Add parties that aren't known yet to dim_customer and then to dim_account."""
        parties = self.store.write(model.party_open_step(lines), "_work_line_parties")
        for name, rows, key, columns in (
                ("dim_customer", model.dim_customer_from_parties(parties, self.ctx), "customer_id", DIM_CUSTOMER_COLUMNS),
                ("dim_account", model.dim_account_from_parties(parties, self.ctx), "account_id", DIM_ACCOUNT_COLUMNS)):
            fresh = absent_rows(rows, self.store.read(name), [key]) if self.store.exists(name) else rows
            self.store.append(self.store.write(fresh.select(*columns), f"_work_line_{name}"), name)

    def _merge(self, told: DataFrame) -> None:
        span = F.floor(F.col("txn_ref") / self.refs_per_range).alias("ref_range")
        told = self.store.write(told.select("*", span), "_work_versions_told")
        touched = [r[0] for r in told.select("ref_range").distinct().collect()]
        if not touched:
            return
        if self.store.exists(VERSIONS):
            known = self.store.read(VERSIONS).where(F.col("ref_range").isin(touched))
            told = known.select(*told.columns).unionByName(told)
        merged = self.store.write(versions.merged_versions(told, "ref_range"), "_work_versions")
        # Cancelled transactions keep a row, so that each touched range is replaced even if no fact is left in it.
        self._replace(_facts(merged, "ref_range"), FACTS, "ref_range")
        self._replace(merged, VERSIONS, "ref_range")
