"""Laws of the staged job: counts that must agree, restarts, idempotent loads, partition independence."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerworks.config import RunContext
from ledgerworks.functions.hashing import row_fingerprint
from ledgerworks.functions.rules import full_validation_rules
from ledgerworks.operators import clean, reports
from ledgerworks.plans.incremental import DeltaLoad
from ledgerworks.plans.stages import LedgerJob, StageOptions
from ledgerworks.schema import LEDGER_SCHEMA
from ledgerworks.sources.ledger import read_ledger, table_path
from ledgerworks.sources.tables import TableStore


@pytest.fixture(scope="module")
def built(spark, sf0001, tmp_path_factory):
    store = TableStore(spark, str(tmp_path_factory.mktemp("stages")))
    raw = read_ledger(spark, table_path(sf0001, "ledger_raw"))
    job = LedgerJob(spark, store, RunContext(), StageOptions())
    job.run(raw)
    return spark, store, raw, job


def test_row_count_laws(built):
    spark, store, raw, job = built
    counts = {r["table_name"]: r["row_count"] for r in job.row_counts(raw).collect()}
    distinct = clean.normalized_distinct(raw).count()
    assert counts["staging_transactions"] + counts["staging_transactions_rejects"] == distinct
    assert counts["fact_transaction"] == counts["staging_transactions"]
    assert counts["dim_customer"] == counts["dim_account"] == counts["mart_customer_features"] \
        == counts["mart_customer_segments"]
    assert counts["ledger_raw"] == raw.count()


def test_mart_sums_count_both_sides(built):
    spark, store, raw, job = built
    fact_total = store.read("fact_transaction").agg(F.sum("amount"), F.count(F.lit(1))).first()
    mart = store.read("mart_customer_features").agg(F.sum("monetary"), F.sum("frequency"), F.sum("net_flow")).first()
    assert mart[0] == 2 * fact_total[0]
    assert mart[1] == 2 * fact_total[1]
    assert mart[2] == Decimal("0.00")


def test_pareto_ends_at_one(built):
    spark, store, raw, job = built
    pareto = reports.pareto_customers(store.read("mart_customer_features"), RunContext().config)
    last = pareto.orderBy(F.col("value_rank").desc()).first()
    assert last["cumulative_value_pct"] == Decimal("1.000000")
    bands = [r["pareto_band"] for r in pareto.orderBy("value_rank").collect()]
    assert bands == sorted(bands, key=lambda b: b != "TOP_80_VALUE_CLUSTER")


def test_restart_skips_finished_stages(built):
    spark, store, raw, job = built
    again = LedgerJob(spark, store, RunContext(), StageOptions())
    again.run(raw)
    assert again.report.ran == []
    assert again.report.skipped == ["clean", "star", "features", "segments"]


def test_unfinished_stage_is_redone_alone(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path))
    raw = read_ledger(spark, table_path(sf0001, "ledger_raw"))
    first = LedgerJob(spark, store, RunContext(), StageOptions())
    fp = first.clean_stage(raw)
    first.star_stage(fp)
    resumed = LedgerJob(spark, store, RunContext(), StageOptions())
    resumed.run(raw)
    assert resumed.report.skipped == ["clean", "star"]
    assert resumed.report.ran == ["features", "segments"]


def test_results_do_not_depend_on_partition_count(spark, sf0001, tmp_path):
    raw = read_ledger(spark, table_path(sf0001, "ledger_raw"))
    results = []
    for parts, bucket_rows in ((3, 50), (11, 2_000_000)):
        spark.conf.set("spark.sql.shuffle.partitions", str(parts))
        store = TableStore(spark, str(tmp_path / f"p{parts}"))
        LedgerJob(spark, store, RunContext(), StageOptions(rows_per_bucket=bucket_rows)).run(raw.repartition(parts))
        seg = store.read("mart_customer_segments").drop("as_of_date")
        results.append(sorted(tuple(r) for r in seg.collect()))
        ids = sorted(tuple(r) for r in store.read("staging_transactions").select("transaction_id", "source_hash")
                     .collect())
        results.append(ids)
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert results[0] == results[2]
    assert results[1] == results[3]


def test_delta_load_is_idempotent(spark, sf0001, tmp_path):
    store = TableStore(spark, str(tmp_path))
    raw = read_ledger(spark, table_path(sf0001, "ledger_raw"))
    LedgerJob(spark, store, RunContext(), StageOptions()).run(raw)
    delta = read_ledger(spark, table_path(sf0001, "ledger_delta"))
    before = store.read("fact_transaction").count()
    ctx = RunContext(run_ts=RunContext().run_ts.replace(day=2))
    first = DeltaLoad(spark, store, ctx).run(delta)
    appended = first["facts"].count()
    assert store.read("fact_transaction").count() == before + appended
    sks = sorted(r[0] for r in first["facts"].select("transaction_sk").collect())
    assert sks == list(range(before + 1, before + appended + 1))
    # A second load of the same delivery, even with the marker gone, appends nothing new.
    again = DeltaLoad(spark, store, ctx)
    accepted, rejected = again.stage_delivery(delta)
    again.append_parties(accepted)
    again.append_facts(accepted)
    assert store.read("fact_transaction").count() == before + appended
    keys = store.read("fact_transaction").groupBy("source_hash").count().where("count > 1").count()
    assert keys == 0
    accounts = store.read("dim_account").groupBy("account_number").count().where("count > 1").count()
    assert accounts == 0


def test_changed_filtered_and_repeated_input(spark, sf0001, scratch):
    """A store follows its input: other rows at the same path, a filter, and a load stopped half way."""
    from ledgerworks.plans.stages import LedgerJob
    from ledgerworks.sources.tables import TableStore

    whole = spark.read.parquet(f"{sf0001}/ledger_raw.parquet")
    path = f"{scratch}/ledger_raw.parquet"
    whole.write.parquet(path)

    def staged(store, raw):
        LedgerJob(spark, store).run(raw, upto="clean")
        return sorted(map(str, store.read("staging_transactions").collect()))

    store = TableStore(spark, f"{scratch}/kept")
    fresh = staged(TableStore(spark, f"{scratch}/all"), whole)
    part = staged(TableStore(spark, f"{scratch}/part"), whole.where("step < 300"))
    assert staged(store, spark.read.parquet(path)) == fresh
    assert staged(store, spark.read.parquet(path).where("step < 300")) == part
    whole.where("step < 300").write.mode("overwrite").parquet(path)
    assert staged(store, spark.read.parquet(path)) == part

    class Stopped(LedgerJob):
        def profiles(self, raw):
            raise KeyboardInterrupt

    try:
        Stopped(spark, store).clean_stage(whole)
    except KeyboardInterrupt:
        pass
    assert staged(store, spark.read.parquet(path)) == part


def test_delivery_stays_loaded_after_a_rebuild(spark, sf0001, scratch):
    from ledgerworks.plans import jobs
    from ledgerworks.plans.incremental import DeltaLoad
    from ledgerworks.plans.stages import LedgerJob
    from ledgerworks.sources.tables import TableStore

    raw, delta = (spark.read.parquet(f"{sf0001}/{t}.parquet") for t in ("ledger_raw", "ledger_delta"))
    store = TableStore(spark, f"{scratch}/star")

    def load():
        LedgerJob(spark, store, jobs.DEFAULT_CONTEXT).run(raw, upto="star")
        before = store.read("staging_transactions_rejects").count()
        added = DeltaLoad(spark, store, jobs.DELTA_CONTEXT).run(delta)["facts"].count()
        return added, store.read("staging_transactions_rejects").count(), before

    added, rejects, before = load()
    assert added > 0 and rejects > before
    assert load() == (added, rejects, rejects)
    LedgerJob(spark, store, jobs.DEFAULT_CONTEXT).run(raw.where("step < 300"), upto="star")
    assert load() == (added, rejects, before)


def test_fingerprints_do_not_travel_when_rows_are_numbered(spark, sf0001):
    """Rows are dealt out by the start of their hash, without the hash, and still numbered in its order."""
    rows = clean.validated_ledger(spark.read.parquet(f"{sf0001}/ledger_raw.parquet"), RunContext().config)
    for staged, number in ((clean.staging_accepted, "transaction_id"), (clean.staging_rejects, "reject_id")):
        numbered = staged(rows, 50)
        plan = numbered._jdf.queryExecution().optimizedPlan().toString()
        dealt = plan[plan.index("RepartitionByExpression"):].split("\n")[1]
        assert "hash_start" in dealt and "AS source_hash" not in dealt
        found = numbered.orderBy("source_hash").select(number).collect()
        assert [r[0] for r in found] == list(range(1, len(found) + 1)) and len(found) > 50


def test_stage_tables_are_stored_compactly(spark, sf0001, scratch):
    """Hex text takes half the room, and the rows between the steps are stored without a fingerprint."""
    from pathlib import Path

    store = TableStore(spark, f"{scratch}/compact")
    LedgerJob(spark, store).run(spark.read.parquet(f"{sf0001}/ledger_raw.parquet"), upto="clean")
    assert "source_hash" not in store.read("_work_validated").columns
    assert all(".zstd." in file.name for file in Path(store.root.removeprefix("file:")).rglob("part-*.parquet"))


def test_rows_are_dealt_out_once_to_be_made_distinct_and_numbered(spark, sf0001, scratch):
    """Numbers follow the fingerprints as a plain sort would have it, and a row repeated very often is one row."""
    raw = spark.read.parquet(f"{sf0001}/ledger_raw.parquet")
    raw = raw.union(raw.where("amount is not null").limit(1).crossJoin(spark.range(500)).drop("id"))
    rules = full_validation_rules(RunContext().config)
    placed = clean.placed_by_hash(raw, rules, raw.count(), 50)
    plan = placed._jdf.queryExecution().executedPlan().toString()
    often = 1  # the rows repeated very often are made distinct beforehand
    assert plan.count("Exchange hashpartitioning") == 1 + often and "Exchange hashpartitioning(hash_start" in plan
    rows = TableStore(spark, scratch).write(placed, "placed").withColumn("source_hash", row_fingerprint())
    plain = clean.validated_ledger(raw, RunContext().config)
    for staged, number in ((clean.staging_accepted, "transaction_id"), (clean.staging_rejects, "reject_id")):
        numbered = staged(rows)
        assert "Exchange hashpartitioning(step" not in numbered._jdf.queryExecution().executedPlan().toString()
        assert numbered.schema[number].dataType.typeName() == "long"
        found = sorted(map(str, numbered.collect()))
        assert len(found) > 50 and found == sorted(map(str, staged(plain, 50).collect()))


def test_rows_that_share_a_fingerprint_stop_the_load(spark, scratch):
    """Amounts that differ beyond the cents are different rows with one fingerprint; made up for this test."""
    row = (1, "PAYMENT", 10.001, "C1", 30.0, 19.999, "M2", 0.0, 0.0, 0, 0)
    raw = spark.createDataFrame([row, (*row[:2], 10.0010000001, *row[3:]), (2, *row[1:])], LEDGER_SCHEMA)
    with pytest.raises(clean.DuplicateFingerprintError, match="x2"):
        LedgerJob(spark, TableStore(spark, scratch)).run(raw, upto="clean")
