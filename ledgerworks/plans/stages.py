"""The batch job: stage 1 (clean), stage 2 (star schema) and stage 3 (features, segments).

Each stage reads what the stage before it wrote, writes its own tables
(replacing earlier versions) and then records a completion marker holding a
fingerprint of its inputs and parameters. A restarted run skips every stage
whose marker matches and redoes only the unfinished one.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.config import RunContext
from ledgerworks.functions.rules import Rule, basic_validation_rules, first_match, full_validation_rules
from ledgerworks.functions.hashing import row_fingerprint
from ledgerworks.operators import clean, features, model, profile, segments
from ledgerworks.operators.checks import examples_if_any
from ledgerworks.operators.ranking import DEFAULT_ROWS_PER_BUCKET
from ledgerworks.schema import (DIM_ACCOUNT_COLUMNS, DIM_CUSTOMER_COLUMNS, FACT_COLUMNS, STAGE_TABLES,
                                STAGING_COLUMNS)
from ledgerworks.sources.tables import TableStore, fingerprint_of, input_fingerprint
from ledgerworks.version import code_fingerprint

log = logging.getLogger(__name__)

# Bumped whenever a stage's output would change for the same input.
STAGE_VERSION = "1"


class IntegrityError(RuntimeError):
    """A key repeats or a foreign key has no parent after a load."""


@dataclass
class StageOptions:
    """Variant choices of the job; the defaults are the documented stage rules."""

    validation: str = "full"            # "full": nine rules with reconciliation; "basic": five rules
    threshold: str = "tile"             # "tile": first amount of tile 95 of 100; "quantile": interpolated P95
    scores: str = "ntile"               # "ntile": equal-count tiles, F and M descending; "qcut": conventional
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
    check_integrity: bool = True

    def tag(self) -> str:
        return f"{self.validation}/{self.threshold}/{self.scores}/{self.rows_per_bucket}"


@dataclass
class RunReport:
    """What a run measured along the way: profiles, reject counts and the feature scalars."""

    profiles: dict = field(default_factory=dict)
    reject_counts: dict = field(default_factory=dict)
    scalars: dict = field(default_factory=dict)
    row_counts: dict = field(default_factory=dict)
    ran: list = field(default_factory=list)
    skipped: list = field(default_factory=list)


def _rules(ctx: RunContext, opts: StageOptions) -> list[Rule]:
    if opts.validation == "basic":
        return basic_validation_rules(ctx.config)
    return full_validation_rules(ctx.config)


def validated_rows(raw: DataFrame, ctx: RunContext, opts: StageOptions) -> DataFrame:
    """Distinct normalised rows with fingerprint and first matching reason under the chosen rules."""
    rows = clean.normalized_distinct(raw)
    return (rows.withColumn("source_hash", row_fingerprint())
            .withColumn("reject_reason", first_match(_rules(ctx, opts))))


STAGE_ORDER = ("clean", "star", "features", "segments")
UNFINISHED = "unfinished"
#: Names one build of the star; a later delivery belongs to the build that it was added to.
STAR_BUILD = "star-build"
#: Figures of the raw rows behind the stage tables, and the reports of all runs.
PROFILE_TABLE = "raw_profile"
REPORT_TABLE = "run_reports"


class LedgerJob:
    """Runs the three stages against one warehouse folder."""

    def __init__(self, spark: SparkSession, store: TableStore, ctx: RunContext | None = None,
                 opts: StageOptions | None = None):
        self.spark = spark
        self.store = store
        self.ctx = ctx or RunContext()
        self.opts = opts or StageOptions()
        self.report = RunReport()

    # --- bookkeeping -------------------------------------------------------------------------

    def _fingerprint(self, stage: str, upstream: str) -> str:
        return fingerprint_of(stage, STAGE_VERSION, code_fingerprint(), upstream, self.ctx.fingerprint(),
                              self.opts.tag())

    def _run(self, stage: str, fingerprint: str, build) -> str:
        if self.store.stage_fingerprint(stage) == fingerprint:
            self.report.skipped.append(stage)
            return fingerprint
        # From here on this stage's tables and all later ones no longer match their markers.
        for later in STAGE_ORDER[STAGE_ORDER.index(stage):]:
            if self.store.stage_fingerprint(later) not in (None, UNFINISHED):
                self.store.mark_done(later, UNFINISHED)
        build()
        self.store.mark_done(stage, fingerprint)
        self.report.ran.append(stage)
        return fingerprint

    # --- stage 1 -----------------------------------------------------------------------------

    def clean_stage(self, raw: DataFrame, raw_identity: str | None = None) -> str:
        """Profile the raw ledger, then write staging_transactions and staging_transactions_rejects.

        `raw_identity` tells whether the rows are those of an earlier run. Without it they are all read to find out.
        """
        identity = raw_identity or input_fingerprint(raw)
        fp = self._fingerprint("clean", identity)

        def build():
            self.report.profiles = self.profiles(raw)
            self.store.write(self.spark.createDataFrame(list(self.report.profiles.items()), "metric string, metric_value long"),
                             PROFILE_TABLE)
            # Stored without the fingerprint, which is computed where it's needed: it would double the table.
            placed = clean.placed_by_hash(raw, _rules(self.ctx, self.opts), self.report.profiles["total_rows"], self.opts.rows_per_bucket)
            validated = self.store.write(placed, "_work_validated")
            validated = validated.withColumn("source_hash", row_fingerprint())
            counts = clean.reject_reason_counts(validated).collect()
            self.report.reject_counts = {r["outcome"]: r["row_count"] for r in counts}
            log.info("stage 1 outcomes: %s", self.report.reject_counts)
            n_accepted = self.report.reject_counts.get("ACCEPTED", 0)
            n_rejected = sum(self.report.reject_counts.values()) - n_accepted
            clean.assert_unique_fingerprints(validated.where(F.col("reject_reason").isNull() & F.col("hash_repeats")))
            self.store.write(clean.staging_accepted(validated, self.opts.rows_per_bucket, n_accepted),
                             "staging_transactions")
            self.store.write(clean.staging_rejects(validated, self.opts.rows_per_bucket, n_rejected),
                             "staging_transactions_rejects")

        return self._run("clean", fp, build)

    @staticmethod
    def profiles(raw: DataFrame) -> dict:
        """Null, duplicate and outlier profiles of the raw rows: two passes in all."""
        total = F.count(F.lit(1)).alias("total_rows")
        nulls = profile.null_profile(raw, extra=[total, *profile.amount_moments()]).first().asDict()
        mu, sd = nulls.pop("_mu"), nulls.pop("_sd")
        rest = profile.duplicate_and_outlier_profile(raw, (mu, sd)).first().asDict()
        report = {**nulls, **rest}
        log.info("raw profile: %s", report)
        return report

    # --- stage 2 -----------------------------------------------------------------------------

    def star_stage(self, upstream: str) -> str:
        """Write dim_customer, dim_account and fact_transaction, then audit their keys."""
        fp = self._fingerprint("star", upstream)

        def build():
            self.store.mark_done(STAR_BUILD, uuid.uuid4().hex)
            staging = self.store.read("staging_transactions")
            parties = self.store.write(model.party_open_step(staging), "_work_parties")
            self.store.write(model.dim_customer_from_parties(parties, self.ctx), "dim_customer")
            self.store.write(model.dim_account_from_parties(parties, self.ctx), "dim_account")
            self.store.write(model.fact_transaction(staging, self.ctx), "fact_transaction")
            if self.opts.check_integrity:
                self.check_star()
            self.report.row_counts.update(self.count_tables(("dim_customer", "dim_account", "fact_transaction")))
            log.info("stage 2 row counts: %s", self.report.row_counts)

        return self._run("star", fp, build)

    def count_tables(self, names) -> dict[str, int]:
        """Row counts of several stage tables from one job."""
        parts = [self.store.read(n).agg(F.lit(n).alias("t"), F.count(F.lit(1)).alias("n")) for n in names]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return {r["t"]: r["n"] for r in out.collect()}

    def check_star(self) -> None:
        customers, accounts = self.store.read("dim_customer"), self.store.read("dim_account")
        fact = self.store.read("fact_transaction")
        keys = model.key_uniqueness_audit({
            "dim_customer": (customers, ["customer_id"]),
            "dim_account": (accounts, ["account_id"]),
            "fact_transaction": (fact, ["transaction_sk", "source_hash"]),
        })
        orphans = model.foreign_key_audit(star_relations(customers, accounts, fact))
        found = examples_if_any([keys, orphans])
        if found:
            raise IntegrityError(f"star audit failed: keys={found[0]} orphans={found[1]}")

    # --- stage 3 -----------------------------------------------------------------------------

    def feature_stage(self, upstream: str, stored_sums: Callable[[], DataFrame] | None = None) -> str:
        """Write mart_customer_features and then mart_customer_segments.

        `stored_sums` makes the features without the facts, where their sums are kept.
        """
        fp = self._fingerprint("features", upstream)

        def build():
            if stored_sums is not None:
                self.store.write(stored_sums(), "mart_customer_features")
                return
            fact, accounts = self.store.read("fact_transaction"), self.store.read("dim_account")
            hv = None
            if self.opts.threshold == "quantile":
                hv = features.interpolated_quantile(fact, "amount", self.ctx.config.hv_quantile)
            mart, scalars = features.build_features(fact, accounts, self.ctx.config, hv_amount=hv)
            self.report.scalars = scalars
            self.store.write(mart, "mart_customer_features")

        fp = self._run("features", fp, build)
        seg_fp = self._fingerprint("segments", fp)

        def build_segments():
            feats = self.store.read("mart_customer_features")
            if self.opts.scores == "qcut":
                seg = segments.customer_segments_qcut(feats, self.ctx.config)
            else:
                seg = segments.customer_segments(feats, self.ctx.config)
            self.store.write(seg, "mart_customer_segments")

        return self._run("segments", seg_fp, build_segments)

    # --- whole job ---------------------------------------------------------------------------

    def run(self, raw: DataFrame, raw_identity: str | None = None, upto: str = "segments") -> RunReport:
        """Run the stages in order, up to `clean`, `star` or the last one."""
        fp = self.clean_stage(raw, raw_identity)
        if upto != "clean":
            fp = self.star_stage(fp)
            if upto != "star":
                self.feature_stage(fp)
        return self.report

    def row_counts(self, raw: DataFrame) -> DataFrame:
        """(table_name, row_count) for the raw input and the seven stage tables."""
        parts = [raw.agg(F.lit("ledger_raw").alias("table_name"), F.count(F.lit(1)).alias("row_count"))]
        for name in STAGE_TABLES:
            parts.append(self.store.read(name).agg(F.lit(name).alias("table_name"),
                                                   F.count(F.lit(1)).alias("row_count")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select("table_name", F.col("row_count").cast("long"))

    def add_report(self, source: str, reports: TableStore | None = None) -> DataFrame:
        """Add the figures of the tables as they are to the reports of earlier runs; return (section, metric, metric_value).

        `reports` holds the reports where they should outlast the other tables.

        All figures come from stored tables, so a run that resumed after a stop reports as much as any other.
        """
        reports = reports or self.store
        run_id = uuid.uuid4().hex
        rejects = self.store.read("staging_transactions_rejects").groupBy(F.col("reject_reason").alias("metric"))
        figures = (self.store.read(PROFILE_TABLE).select(F.lit("PROFILE").alias("section"), "metric", "metric_value")
                   .unionByName(rejects.agg(F.count(F.lit(1)).alias("metric_value")).withColumn("section", F.lit("REJECTS"))))
        for name in STAGE_TABLES:
            figures = figures.unionByName(self.store.read(name).agg(F.count(F.lit(1)).alias("metric_value"))
                                          .select(F.lit("TABLES").alias("section"), F.lit(name).alias("metric"), "metric_value"))
        reports.append(figures.select(F.lit(run_id).alias("run_id"), F.current_timestamp().alias("reported_at"),
                                      F.lit(source).alias("source"), "*").coalesce(1), REPORT_TABLE)
        return reports.read(REPORT_TABLE).where(F.col("run_id") == run_id).select("section", "metric", "metric_value")


def star_relations(customers: DataFrame, accounts: DataFrame, fact: DataFrame):
    return [
        ("account_customer", accounts, "customer_id", customers, "customer_id"),
        ("fact_origin_account", fact, "origin_account_id", accounts, "account_id"),
        ("fact_destination_account", fact, "destination_account_id", accounts, "account_id"),
    ]


def star_domain_tables(store: TableStore, ctx: RunContext) -> dict:
    staging_rules, customer_rules, account_rules, fact_rules = model.star_domain_rules(
        ctx.config, STAGING_COLUMNS, DIM_CUSTOMER_COLUMNS, DIM_ACCOUNT_COLUMNS, FACT_COLUMNS)
    return {
        "staging_transactions": (store.read("staging_transactions"), staging_rules),
        "dim_customer": (store.read("dim_customer"), customer_rules),
        "dim_account": (store.read("dim_account"), account_rules),
        "fact_transaction": (store.read("fact_transaction"), fact_rules),
    }
