"""Named jobs over a folder of ledger deliveries.

Each function takes a Spark session and the folder holding `ledger_raw`,
`ledger_text` and `ledger_delta` (one Parquet table each) and returns a
DataFrame. Jobs that need the stage tables build them, or reuse the stages a
previous run already finished, in a workspace under the shared checkpoint
folder keyed by the input folder and the job's parameters.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.config import RunContext
from ledgerworks.functions.hashing import unpacked_id
from ledgerworks.operators import (approx, clean, clusters, explore, features, history, model, network, parties, periods, profile,
                                   reports, segments, versions)
from ledgerworks.plans.corrections import CorrectedLoad
from ledgerworks.plans.incremental import DeltaLoad, refresh_marts
from ledgerworks.plans.stages import LedgerJob, StageOptions, star_domain_tables, star_relations
from ledgerworks.schema import STAGE_TABLES
from ledgerworks.session import apply_job_config, scratch_path, workspace_path
from ledgerworks.sources import export
from ledgerworks.sources.inferred import column_report, csv_load_inferred
from ledgerworks.sources.ledger import csv_load_typed, read_ledger, read_ledger_text, source_fallback, table_path
from ledgerworks.sources.tables import TableStore, files_fingerprint, fingerprint_of
from ledgerworks.streaming import ledger_stream
from ledgerworks.version import code_fingerprint

log = logging.getLogger(__name__)

# The run parameters of the named jobs: a fixed timestamp keeps their output reproducible.
DEFAULT_CONTEXT = RunContext()
# The second load of the incremental jobs.
DELTA_CONTEXT = RunContext(run_ts=dt.datetime(2024, 1, 2, 0, 0, 0))
VARIANT_OPTIONS = StageOptions(validation="basic", threshold="quantile", scores="qcut")


def raw_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_ledger(spark, table_path(data_dir, "ledger_raw"))


def _store(spark: SparkSession, data_dir: str, purpose: str, ctx: RunContext, opts: StageOptions) -> TableStore:
    key = fingerprint_of(data_dir.rstrip("/"), purpose, ctx.fingerprint(), opts.tag(), code_fingerprint())[:20]
    return TableStore(spark, workspace_path(spark, f"{purpose}-{key}"))


def built_store(spark: SparkSession, data_dir: str, purpose: str = "ledger", ctx: RunContext = DEFAULT_CONTEXT,
                opts: StageOptions | None = None, upto: str = "segments") -> TableStore:
    """Run (or resume) the stages for `data_dir`, as far as `upto`, and return the store holding their tables."""
    apply_job_config(spark)
    opts = opts or StageOptions()
    store = _store(spark, data_dir, purpose, ctx, opts)
    identity = files_fingerprint(spark, table_path(data_dir, "ledger_raw"))
    LedgerJob(spark, store, ctx, opts).run(raw_ledger(spark, data_dir), identity, upto)
    return store


def _table(spark, data_dir, name, **kw) -> DataFrame:
    return built_store(spark, data_dir, **kw).read(name)


# --- stage 1 --------------------------------------------------------------------------------

def ledger_text_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text delivery typed with the ledger schema, written as a table that replaces any earlier one."""
    apply_job_config(spark)
    store = _store(spark, data_dir, "text-load", DEFAULT_CONTEXT, StageOptions())
    return store.write(read_ledger_text(spark, table_path(data_dir, "ledger_text")), "ledger_text_typed")


def normalized_distinct_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.normalized_distinct(raw_ledger(spark, data_dir))


def validated_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.validated_ledger(raw_ledger(spark, data_dir), DEFAULT_CONTEXT.config)


def validate_rules_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerworks.functions.rules import basic_validation_rules
    rows = clean.normalized_distinct(raw_ledger(spark, data_dir))
    return clean.validate(rows, basic_validation_rules(DEFAULT_CONTEXT.config))


def ledger_stage_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "staging_transactions", upto="clean")


def staging_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "staging_transactions_rejects", upto="clean")


def reject_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.reject_reason_counts(clean.validated_ledger(raw_ledger(spark, data_dir), DEFAULT_CONTEXT.config))


def text_ledger_stage_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage 1 on the text delivery: parse with the ledger schema, then clean, validate and split."""
    apply_job_config(spark)
    store = _store(spark, data_dir, "text-stage", DEFAULT_CONTEXT, StageOptions())
    typed = read_ledger_text(spark, table_path(data_dir, "ledger_text"))
    job = LedgerJob(spark, store, DEFAULT_CONTEXT, StageOptions())
    job.clean_stage(typed, files_fingerprint(spark, table_path(data_dir, "ledger_text")))
    return store.read("staging_transactions")


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.null_profile(raw_ledger(spark, data_dir))


def duplicate_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.duplicate_profile(raw_ledger(spark, data_dir))


def zscore_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.zscore_outliers(raw_ledger(spark, data_dir))


# --- stage 2 --------------------------------------------------------------------------------

def star_schema_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "fact_transaction", upto="star")


def dim_customer(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "dim_customer", upto="star")


def dim_account(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "dim_account", upto="star")


def key_uniqueness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    store = built_store(spark, data_dir)
    r = store.read
    return model.key_uniqueness_audit({
        "staging_transactions": (r("staging_transactions"), ["transaction_id", "source_hash"]),
        "staging_transactions_rejects": (r("staging_transactions_rejects"), ["reject_id"]),
        "dim_customer": (r("dim_customer"), ["customer_id", "external_party_ref"]),
        "dim_account": (r("dim_account"), ["account_id", "account_number"]),
        "fact_transaction": (r("fact_transaction"), ["transaction_sk", "source_hash"]),
        "mart_customer_features": (r("mart_customer_features"), ["customer_id"]),
        "mart_customer_segments": (r("mart_customer_segments"), ["customer_id"]),
    })


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    store = built_store(spark, data_dir)
    return model.foreign_key_audit(star_relations(store.read("dim_customer"), store.read("dim_account"),
                                                  store.read("fact_transaction")))


def domain_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    store = built_store(spark, data_dir)
    return model.domain_audit(star_domain_tables(store, DEFAULT_CONTEXT))


def _load_delivery(spark: SparkSession, data_dir: str, store: TableStore) -> tuple[dict[str, DataFrame], str]:
    path = table_path(data_dir, "ledger_delta")
    identity = files_fingerprint(spark, path)
    return DeltaLoad(spark, store, DELTA_CONTEXT).run(read_ledger(spark, path), identity), identity


def _incremental(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return _load_delivery(spark, data_dir, built_store(spark, data_dir, purpose="incremental", upto="star"))[0]


def incremental_fact_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return _incremental(spark, data_dir)["facts"]


def incremental_party_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return _incremental(spark, data_dir)["accounts"]


def delivery_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run: load the later delivery into the star, then bring both marts up to date."""
    store = built_store(spark, data_dir, purpose="delivery", upto="star")
    _, identity = _load_delivery(spark, data_dir, store)
    refresh_marts(LedgerJob(spark, store, DEFAULT_CONTEXT), [(DELTA_CONTEXT, identity)])
    return store.read("mart_customer_segments")


def corrected_fact_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts of a feed whose later lines correct and cancel earlier ones, each transaction in its valid version."""
    apply_job_config(spark)
    store, path = _store(spark, data_dir, "corrected", DEFAULT_CONTEXT, StageOptions()), table_path(data_dir, "ledger_feed")
    job, identity = CorrectedLoad(spark, store, DEFAULT_CONTEXT), files_fingerprint(spark, path)
    if store.stage_fingerprint("feed") != identity:
        job.load(spark.read.parquet(path))
        store.mark_done("feed", identity)
    return job.facts()


def monthly_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each delivery of the feed changes the figures of months that were reported before."""
    lines = versions.judged_lines(spark.read.parquet(table_path(data_dir, "ledger_feed")), DEFAULT_CONTEXT.config)
    return versions.restatements(lines.where("reject_reason is null"), DEFAULT_CONTEXT.config)


# --- stage 3 --------------------------------------------------------------------------------

def customer_feature_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "mart_customer_features")


def customer_segment_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "mart_customer_segments")


def customer_activity_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    store = built_store(spark, data_dir)
    return features.activity_legs(store.read("fact_transaction"), store.read("dim_account"),
                                  DEFAULT_CONTEXT.config)


def high_value_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    store = built_store(spark, data_dir)
    return explore.high_value_threshold_frame(spark, store.read("fact_transaction"), DEFAULT_CONTEXT.config)


def high_value_threshold_quantile(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = built_store(spark, data_dir, upto="star").read("fact_transaction")
    value = features.interpolated_quantile(fact, "amount", DEFAULT_CONTEXT.config.hv_quantile)
    return fact.agg(F.lit(value).cast("double").alias("hv_amount_p95"))


def rfm_scores_qcut(spark: SparkSession, data_dir: str) -> DataFrame:
    from ledgerworks.operators.segments import rfm_scores_qcut as qcut
    feats = built_store(spark, data_dir).read("mart_customer_features")
    scored = qcut(feats, DEFAULT_CONTEXT.config)
    return scored.select("customer_id", "r_score", "f_score", "m_score",
                         (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int").alias("rfm_score_total"))


def segment_mart_qcut_variant(spark: SparkSession, data_dir: str) -> DataFrame:
    return _table(spark, data_dir, "mart_customer_segments", purpose="variant", opts=VARIANT_OPTIONS)


def ledger_full_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three stages (resuming finished ones) and report the row count of each table."""
    store = built_store(spark, data_dir)
    return LedgerJob(spark, store, DEFAULT_CONTEXT).row_counts(raw_ledger(spark, data_dir))


def run_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Run the three stages from a CSV file or folder of the ledger; return the customer segments.

    The CSV is parsed once, into a table that the stages read. The run's report holds the number of rows read.
    """
    apply_job_config(spark)
    store = _store(spark, csv_path, "csv", DEFAULT_CONTEXT, StageOptions())
    job = LedgerJob(spark, store, DEFAULT_CONTEXT)
    job.run(store.write(csv_load_typed(spark, csv_path), "ledger_csv_typed"))
    job.add_report(csv_path)
    return store.read("mart_customer_segments")


def load_unknown_csv(spark: SparkSession, csv_path: str) -> DataFrame:
    """Store a CSV file with the types that its values have, and report what each column holds."""
    apply_job_config(spark)
    store = _store(spark, csv_path, "csv-inferred", DEFAULT_CONTEXT, StageOptions())
    return column_report(store.write(csv_load_inferred(spark, csv_path), "csv_typed"))


def ledger_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the three stages and add profile, reject and row counts to the lasting reports of all runs.

    The reports lie beside the stage tables, as an upgrade of the library builds these anew.
    """
    job = LedgerJob(spark, built_store(spark, data_dir), DEFAULT_CONTEXT)
    reports_of = TableStore(spark, workspace_path(spark, f"reports-{fingerprint_of(data_dir.rstrip('/'))[:20]}"))
    return job.add_report(table_path(data_dir, "ledger_raw"), reports_of)


def mart_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    store = built_store(spark, data_dir)
    tables = {name: store.read(name) for name in STAGE_TABLES}
    return export.csv_export(spark, tables, store.path("exports"))


# --- reports --------------------------------------------------------------------------------

def _marts(spark, data_dir):
    store = built_store(spark, data_dir)
    return store, store.read("mart_customer_features"), store.read("mart_customer_segments")


def pareto_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    _, feats, _ = _marts(spark, data_dir)
    return reports.pareto_customers(feats, DEFAULT_CONTEXT.config)


def monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = built_store(spark, data_dir, upto="star").read("fact_transaction")
    return reports.monthly_trends(fact, DEFAULT_CONTEXT.config).orderBy("month_start")


def segment_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, seg = _marts(spark, data_dir)
    return reports.segment_contribution(seg).orderBy("value_rank", "segment_label")


def composite_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, seg = _marts(spark, data_dir)
    return reports.composite_risk_scores(seg, DEFAULT_CONTEXT.config)


def risk_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, seg = _marts(spark, data_dir)
    return reports.risk_watchlist(seg, DEFAULT_CONTEXT.config)


def dormant_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, seg = _marts(spark, data_dir)
    return reports.dormant_customers(seg, DEFAULT_CONTEXT.config)


def dormant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, seg = _marts(spark, data_dir)
    return reports.dormant_summary(reports.dormant_customers(seg, DEFAULT_CONTEXT.config))


def pareto_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    _, feats, _ = _marts(spark, data_dir)
    return reports.pareto_cutoff(feats, DEFAULT_CONTEXT.config)


def segment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, seg = _marts(spark, data_dir)
    return reports.segment_summary(seg)


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, seg = _marts(spark, data_dir)
    return reports.risk_summary(seg)


def dormant_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    _, feats, _ = _marts(spark, data_dir)
    return reports.dormant_totals(feats, DEFAULT_CONTEXT.config)


def transaction_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.transaction_kpis(built_store(spark, data_dir, upto="star").read("fact_transaction"))


def fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_by_type(built_store(spark, data_dir, upto="star").read("fact_transaction")).orderBy("transaction_type")


def segment_risk_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, seg = _marts(spark, data_dir)
    return reports.segment_risk_matrix(seg).orderBy("segment_label", "risk_band")


def party_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    store, feats, _ = _marts(spark, data_dir)
    return reports.party_type_summary(store.read("dim_customer"), feats, DEFAULT_CONTEXT.config)


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    store, feats, seg = _marts(spark, data_dir)
    cfg = DEFAULT_CONTEXT.config
    return reports.customer_360(store.read("dim_customer"), store.read("dim_account"), seg,
                                reports.pareto_customers(feats, cfg), reports.risk_percentiles(seg, cfg),
                                reports.dormant_customers(seg, cfg))


# --- exploration ----------------------------------------------------------------------------

TYPE_ALIASES = {"type": ("transaction_type",)}


def resolved_transactions(spark: SparkSession, store: TableStore) -> DataFrame:
    """Staging if it exists, else the fact table; `type` resolved and `isFraud` required."""
    name, df = source_fallback(spark, [("staging_transactions", lambda: store.read("staging_transactions")),
                                       ("fact_transaction", lambda: store.read("fact_transaction"))])
    log.info("exploration reads %s", name)
    return explore.resolve_columns(df, TYPE_ALIASES, ("isFraud",))


def transaction_source_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolved_transactions(spark, built_store(spark, data_dir, upto="clean"))


def segment_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    _, feats, seg = _marts(spark, data_dir)
    return explore.segment_backfill(seg, feats)


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    cfg = DEFAULT_CONTEXT.config
    tx = resolved_transactions(spark, built_store(spark, data_dir, upto="clean"))
    return explore.histogram(spark, tx, "amount", cfg.histogram_bins, cfg.histogram_cap)


def frequency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    cfg = DEFAULT_CONTEXT.config
    _, feats, _ = _marts(spark, data_dir)
    return explore.histogram(spark, feats, "frequency", cfg.histogram_bins, cfg.histogram_cap)


def monetary_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    cfg = DEFAULT_CONTEXT.config
    _, feats, _ = _marts(spark, data_dir)
    return explore.histogram(spark, feats, "monetary", cfg.histogram_bins, cfg.histogram_cap)


def recency_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    cfg = DEFAULT_CONTEXT.config
    _, feats, _ = _marts(spark, data_dir)
    return explore.histogram(spark, feats, "recency_days", cfg.histogram_bins, None)


def type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.value_counts(resolved_transactions(spark, built_store(spark, data_dir, upto="clean")), "type")


def fraud_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.fraud_class_counts(resolved_transactions(spark, built_store(spark, data_dir, upto="clean")))


def fraud_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return explore.fraud_pct(resolved_transactions(spark, built_store(spark, data_dir, upto="clean")))


def rfm_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    _, feats, _ = _marts(spark, data_dir)
    return explore.rfm_correlation(feats)


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    cfg = DEFAULT_CONTEXT.config
    _, feats, _ = _marts(spark, data_dir)
    return explore.scatter_sample(feats, cfg.sample_size, cfg.sample_seed)


def segment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, seg = _marts(spark, data_dir)
    return explore.value_counts(seg, "segment_label")


def segment_revenue_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    _, feats, seg = _marts(spark, data_dir)
    return explore.segment_revenue_pct(explore.segment_backfill(seg, feats))


def risk_band_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, seg = _marts(spark, data_dir)
    return explore.value_counts(seg, "risk_band")


def top_share(spark: SparkSession, data_dir: str) -> DataFrame:
    _, feats, _ = _marts(spark, data_dir)
    return explore.top_share(feats, DEFAULT_CONTEXT.config.top_fraction)


def dormant_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    _, feats, _ = _marts(spark, data_dir)
    return explore.dormant_pct(feats, DEFAULT_CONTEXT.config)


def risk_band_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, seg = _marts(spark, data_dir)
    return explore.risk_band_pct(seg)


def largest_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    _, _, seg = _marts(spark, data_dir)
    return explore.largest_segment(seg)


# --- approximate statistics -----------------------------------------------------------------

def high_value_threshold_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = built_store(spark, data_dir, upto="star").read("fact_transaction")
    return approx.high_value_threshold_approx(fact, DEFAULT_CONTEXT.config)


def amount_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.amount_percentiles_approx(built_store(spark, data_dir, upto="star").read("fact_transaction"))


def distinct_parties_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    fact = built_store(spark, data_dir, upto="star").read("fact_transaction")
    return approx.distinct_parties_approx(fact, DEFAULT_CONTEXT.config)


def amount_histogram_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    cfg = DEFAULT_CONTEXT.config
    tx = resolved_transactions(spark, built_store(spark, data_dir, upto="clean"))
    return approx.amount_histogram_approx(spark, tx, cfg.histogram_bins, cfg.histogram_cap)


# --- streaming ------------------------------------------------------------------------------

def _stream_source(data_dir: str, *tables: str) -> str:
    """A glob over the delivery files; a file-stream source needs a folder or a pattern, not a file."""
    return f"{data_dir.rstrip('/')}/{{{','.join(tables)}}}.parquet"


def _stream_root(spark: SparkSession, data_dir: str, name: str) -> str:
    apply_job_config(spark)
    return _store(spark, data_dir, f"stream-{name}", DEFAULT_CONTEXT, StageOptions()).root


def stream_ledger_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_stream.stream_ledger_staging(spark, _stream_source(data_dir, "ledger_raw"),
                                               _stream_root(spark, data_dir, "staging"), DEFAULT_CONTEXT)


def stream_monthly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_stream.stream_monthly_trends(spark, _stream_source(data_dir, "ledger_raw"),
                                               _stream_root(spark, data_dir, "monthly"), DEFAULT_CONTEXT)


def stream_party_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_stream.stream_party_first_seen(spark, _stream_source(data_dir, "ledger_raw"),
                                                 _stream_root(spark, data_dir, "parties"), DEFAULT_CONTEXT)


def stream_transaction_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return ledger_stream.stream_transaction_kpis(spark, _stream_source(data_dir, "ledger_raw"),
                                                 _stream_root(spark, data_dir, "kpis"), DEFAULT_CONTEXT)


def stream_delta_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    both = _stream_source(data_dir, "ledger_raw", "ledger_delta")
    return ledger_stream.stream_delta_upsert(spark, both, _stream_root(spark, data_dir, "delta-upsert"),
                                             DEFAULT_CONTEXT)


# --- models ---------------------------------------------------------------------------------

def fraud_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fraud scores of the hold-out staged rows from a model trained on the others; the model is saved."""
    from ledgerworks.operators.learn import fraud_classifier as train
    store = built_store(spark, data_dir, upto="clean")
    scores, report = train(store.read("staging_transactions"), model_path=store.path("models/fraud_gbt"))
    log.info("fraud classifier hold-out AUC: %s", report["holdout_auc"])
    return scores


def churn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn scores of hold-out customers active 90 days before the snapshot; the model is saved."""
    from ledgerworks.operators.learn import churn_classifier as train, churn_dataset
    store = built_store(spark, data_dir)
    cfg = DEFAULT_CONTEXT.config
    fact, accounts = store.read("fact_transaction"), store.read("dim_account")
    last = features.as_of_step(fact)
    as_of = cfg.epoch + dt.timedelta(days=int(last or 0))
    hv = features.high_value_threshold(fact, cfg)
    legs = features.activity_legs(fact, accounts, cfg, packed=True)
    dataset = churn_dataset(legs, as_of, hv, cfg).withColumn("customer_id", unpacked_id(F.col("customer_id")))
    # Training reads its rows many times.
    scores, report = train(store.write(dataset, "_work_churn_dataset"), model_path=store.path("models/churn_lr"))
    log.info("churn classifier hold-out AUC: %s", report["holdout_auc"])
    return scores


# --- monitoring -----------------------------------------------------------------------------

def merchant_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merchants ranked by received value with their share and the running share of all merchant value."""
    store = built_store(spark, data_dir, upto="star")
    return reports.merchant_concentration(store.read("fact_transaction"), store.read("dim_account"))


def reject_rate_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day of the raw ledger: distinct rows, accepted and rejected rows, reject rate, commonest reason."""
    validated = clean.with_outcome(clean.validated_ledger(raw_ledger(spark, data_dir), DEFAULT_CONTEXT.config))
    return reports.reject_rate_by_day(validated).orderBy(F.col("step").asc_nulls_first())


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers by the month of their first activity, and how many of them are active in each month."""
    store = built_store(spark, data_dir)
    cfg = DEFAULT_CONTEXT.config
    legs = features.activity_legs(store.read("fact_transaction"), store.read("dim_account"), cfg)
    return reports.customer_cohorts(legs, store.read("dim_account"), cfg).orderBy("cohort_month", "activity_month")


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many days the lines of each delivery arrive behind the newest day seen, to size the streams' late window."""
    return history.late_arrivals(spark.read.parquet(table_path(data_dir, "ledger_feed")))


def transaction_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """What sender and receiver did before each transaction, to score fraud without looking ahead."""
    return history.transaction_history(built_store(spark, data_dir, upto="star").read("fact_transaction"))


def dashboard_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, fraud and active customers by month, type and sender segment, with every subtotal."""
    store = built_store(spark, data_dir)
    return reports.dashboard_cube(store.read("fact_transaction"), store.read("dim_account"),
                                  store.read("mart_customer_segments"), DEFAULT_CONTEXT.config)


def segment_migration(spark: SparkSession, data_dir: str, days: int = 90) -> DataFrame:
    """How customers moved between segments over the last `days` days."""
    store, cfg = built_store(spark, data_dir), DEFAULT_CONTEXT.config
    fact = store.read("fact_transaction")
    earlier = fact.where(F.col("step") <= (features.as_of_step(fact) or 0) - days)
    mart, _ = features.build_features(earlier, store.read("dim_account"), cfg)
    before = segments.customer_segments(store.write(mart, f"_work_features_{days}_days_ago"), cfg)
    return reports.segment_migration(before, store.read("mart_customer_segments"))


def transfer_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts tied together by transfers, with the fraud in each ring, to find the accounts around a known fraud."""
    fact = built_store(spark, data_dir, upto="star").read("fact_transaction")
    rounds = TableStore(spark, scratch_path(spark, "transfer-rings"))
    return network.transfer_rings(fact, lambda df: rounds.write(df, uuid.uuid4().hex))


def fraud_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that money of known frauds may have reached, and since when."""
    fact = built_store(spark, data_dir, upto="star").read("fact_transaction")
    rounds = TableStore(spark, scratch_path(spark, "fraud-trail"))
    return network.fraud_trail(fact, lambda df: rounds.write(df, uuid.uuid4().hex))


def duplicate_parties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers counted more than once because their name came in different spellings."""
    store = built_store(spark, data_dir)
    return parties.duplicate_parties(store.read("dim_customer"), store.read("mart_customer_features"))


def period_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, typical and high amounts and active accounts of every span of months, from stored monthly summaries."""
    store = built_store(spark, data_dir, upto="star")
    return periods.period_statistics(periods.refresh_summaries(store, store.read("fact_transaction"), DEFAULT_CONTEXT.config))


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Natural groups of customers by recency, frequency and value; two tables beside it profile the groups."""
    store = built_store(spark, data_dir)
    clustered = store.write(clusters.customer_clusters(store.read("mart_customer_segments")), "customer_clusters")
    store.write(clusters.cluster_profiles(clustered), "customer_cluster_profiles")
    store.write(clusters.cluster_segments(clustered), "customer_cluster_segments")
    return clustered.select("customer_id", "segment_label", "cluster")
