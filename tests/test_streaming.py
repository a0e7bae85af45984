"""The stream jobs equal their batch counterparts whatever the batch sizes, and restarts add nothing."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerworks.config import RunContext
from ledgerworks.operators import clean
from ledgerworks.plans.stages import LedgerJob, StageOptions
from ledgerworks.sources.ledger import read_ledger, table_path
from ledgerworks.sources.tables import TableStore
from ledgerworks.streaming import ledger_stream

ONE_FILE = 1  # a micro-batch takes at least one file, so this cuts the stream into single files


@pytest.fixture(scope="module")
def delivery(spark, sf0001, tmp_path_factory):
    """The small ledger split into four files, with a late copy of early rows in the last file."""
    raw = read_ledger(spark, table_path(sf0001, "ledger_raw"))
    folder = str(tmp_path_factory.mktemp("delivery"))
    parts = raw.withColumn("_part", F.abs(F.xxhash64("step", "amount", "nameOrig")) % 3)
    for i in range(3):
        parts.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{folder}/part{i}")
    raw.where("step < 100").coalesce(1).write.parquet(f"{folder}/part3")
    return raw, f"{folder}/part*"


def batches(root, sink):
    return len(list((Path(root) / sink).glob("batch_id=*")))


def test_stream_staging_equals_batch_staging(spark, delivery, tmp_path):
    raw, files = delivery
    root = str(tmp_path / "stream")
    out = ledger_stream.stream_ledger_staging(spark, files, root, RunContext(), ONE_FILE)
    store = TableStore(spark, str(tmp_path / "batch"))
    LedgerJob(spark, store, RunContext(), StageOptions()).clean_stage(raw)
    batch = store.read("staging_transactions").drop("transaction_id")
    assert sorted(tuple(r) for r in out.select(*batch.columns).collect()) == sorted(tuple(r) for r in batch.collect())
    quarantine = spark.read.parquet(f"{root}/quarantine").count()
    assert quarantine == store.read("staging_transactions_rejects").count()
    # A restart over the same files finds nothing new.
    again = ledger_stream.stream_ledger_staging(spark, files, root, RunContext(), ONE_FILE)
    assert again.count() == out.count()


def test_stream_kpis_and_first_seen(spark, delivery, tmp_path):
    raw, files = delivery
    kpis = ledger_stream.stream_transaction_kpis(spark, files, str(tmp_path / "k"), RunContext(), ONE_FILE).first()
    distinct = clean.typed_outcome(clean.validated_ledger(raw, RunContext().config)).where("reject_reason is null")
    want = distinct.agg(F.count(F.lit(1)), F.sum("amount")).first()
    assert (kpis["txn_count"], kpis["total_value"]) == (want[0], want[1])
    parties = ledger_stream.stream_party_first_seen(spark, files, str(tmp_path / "p"), RunContext(), ONE_FILE)
    sides = distinct.select(F.explode(F.array("nameOrig", "nameDest")).alias("party_ref"), "step")
    first = {r[0]: r[1] for r in sides.groupBy("party_ref").agg(F.min("step")).collect()}
    assert {r["party_ref"]: r["open_step"] for r in parties.collect()} == first


def test_delta_upsert_fills_both_dimensions_once(spark, sf0001, scratch):
    """A second start finds nothing new, and every fact has its accounts and customers."""
    from ledgerworks.config import RunContext
    from ledgerworks.streaming import ledger_stream

    source = f"{sf0001}/{{ledger_raw,ledger_delta}}.parquet"
    first = ledger_stream.stream_delta_upsert(spark, source, scratch, RunContext(), ONE_FILE).count()
    facts = ledger_stream.stream_delta_upsert(spark, source, scratch, RunContext(), ONE_FILE)
    assert facts.count() == facts.select("source_hash").distinct().count() == first
    customers, accounts = (spark.read.parquet(f"{scratch}/{t}") for t in ("dim_customer", "dim_account"))
    assert customers.count() == accounts.count() == accounts.select("account_id").distinct().count()
    assert accounts.join(customers, "customer_id", "left_anti").count() == 0
    for side in ("origin_account_id", "destination_account_id"):
        assert facts.join(accounts.withColumnRenamed("account_id", side), side, "left_anti").count() == 0


def test_small_files_are_staged_in_one_batch(spark, delivery, tmp_path):
    """Batches are cut by size: the four small files share one, with the same rows as one by one."""
    _, files = delivery
    one, four = str(tmp_path / "one"), str(tmp_path / "four")
    together = ledger_stream.stream_ledger_staging(spark, files, one, RunContext())
    single = ledger_stream.stream_ledger_staging(spark, files, four, RunContext(), ONE_FILE)
    assert (batches(one, "staging"), batches(four, "staging")) == (1, 4)
    assert sorted(map(tuple, together.collect())) == sorted(map(tuple, single.collect()))


def test_first_seen_takes_small_files_in_one_batch(spark, delivery, tmp_path):
    _, files = delivery
    one, four = str(tmp_path / "one"), str(tmp_path / "four")
    together = ledger_stream.stream_party_first_seen(spark, files, one, RunContext())
    single = ledger_stream.stream_party_first_seen(spark, files, four, RunContext(), ONE_FILE)
    assert batches(one, "parties") < batches(four, "parties")
    assert sorted(map(tuple, together.collect())) == sorted(map(tuple, single.collect()))


def test_upsert_remembers_fingerprints_only(spark, delivery, tmp_path):
    """One set of seen fingerprints is kept, and small files share a batch."""
    _, files = delivery
    one, four = str(tmp_path / "one"), str(tmp_path / "four")
    together = ledger_stream.stream_delta_upsert(spark, files, one, RunContext())
    single = ledger_stream.stream_delta_upsert(spark, files, four, RunContext(), ONE_FILE)
    assert batches(one, "facts") == 1
    assert [p.name for p in (Path(one) / "_checkpoint/delta_upsert/state").iterdir() if p.name.isdigit()] == ["0"]
    assert sorted(map(tuple, together.collect())) == sorted(map(tuple, single.collect()))


def test_monthly_trends_remember_accepted_rows_only(spark, delivery, tmp_path):
    """Rows that a rule rejects are dropped before the seen rows are looked up."""
    _, files = delivery
    one, four = str(tmp_path / "one"), str(tmp_path / "four")
    together = ledger_stream.stream_monthly_trends(spark, files, one, RunContext())
    single = ledger_stream.stream_monthly_trends(spark, files, four, RunContext(), ONE_FILE)
    assert batches(one, "monthly") < batches(four, "monthly")
    assert sorted(map(tuple, together.collect())) == sorted(map(tuple, single.collect()))


def test_kpis_take_small_files_in_one_batch(spark, delivery, tmp_path):
    _, files = delivery
    one, four = str(tmp_path / "one"), str(tmp_path / "four")
    together = ledger_stream.stream_transaction_kpis(spark, files, one, RunContext())
    single = ledger_stream.stream_transaction_kpis(spark, files, four, RunContext(), ONE_FILE)
    assert batches(one, "kpis") < batches(four, "kpis")
    assert together.first() == single.first()


def test_seen_rows_are_remembered_by_their_keys(spark, delivery):
    """The state holds two hashes of a row, not its eleven columns."""
    _, files = delivery
    stream = ledger_stream.read_ledger_stream(spark, files)
    for staged in (ledger_stream.accepted_stream, ledger_stream.staged_stream):
        plan = staged(stream, RunContext())._jdf.queryExecution().analyzed().toString()
        remembered = plan.split("Deduplicate [")[1].split("]")[0].split(", ")
        assert [name.split("#")[0] for name in remembered] == list(ledger_stream.ROW_KEYS)
