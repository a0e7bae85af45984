"""Stored customer sums: the mart that follows deliveries equals one built from all facts."""

import datetime as dt
import re

import pytest
from pyspark.sql import functions as F

from ledgerworks.config import LedgerConfig, RunContext
from ledgerworks.operators import model
from ledgerworks.operators.features import build_features
from ledgerworks.plans.customer_sums import LOADS, CustomerSums, Load
from ledgerworks.sources.tables import TableStore

CFG = LedgerConfig()
LOADED = [Load(dt.datetime(2024, 1, day), f"delivery {day}") for day in (1, 2, 3, 4)]


@pytest.fixture(scope="module")
def star(spark, tmp_path_factory):
    """Facts made up for the test: 600 in four loads, the third empty; amounts rise, so the threshold moves."""
    load = F.expr("case when id < 300 then 1 when id < 450 then 2 else 4 end")
    rows = spark.range(600).select(
        (F.col("id") + 1).alias("transaction_id"), (F.col("id") % 97 + load * 20).cast("int").alias("step"), F.lit("PAYMENT").alias("type"),
        F.expr("cast(case when id % 10 = 0 then 500 else (id * 7919 % 1000) * (1 + id div 300) + 0.37 end as decimal(18,2))").alias("amount"),
        F.concat(F.lit("C"), F.col("id") % 41).alias("nameOrig"),
        F.when(F.col("id") % 3 == 0, "M1").otherwise(F.concat(F.lit("C"), F.col("id") % 29 + 50)).alias("nameDest"),
        *(F.lit(0).cast("decimal(18,2)").alias(c) for c in ("oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")),
        (F.col("id") % 50 == 0).cast("byte").alias("isFraud"), F.lit(0).cast("byte").alias("isFlaggedFraud"),
        F.sha2(F.col("id").cast("string"), 256).alias("source_hash"), load.alias("load"))
    folder = TableStore(spark, str(tmp_path_factory.mktemp("star")))
    parts = [model.fact_transaction(rows.where(F.col("load") == n), RunContext(run_ts=LOADED[n - 1].run_ts)) for n in (1, 2, 4)]
    fact = folder.write(parts[0].unionByName(parts[1]).unionByName(parts[2]), "fact")
    accounts = folder.write(model.dim_account_from_parties(model.party_open_step(rows), RunContext()), "accounts")
    return fact, accounts


def assert_same_rows(got, expected):
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, expected.collect()))


def _expected(fact, accounts, last):
    return build_features(fact.where(F.col("created_at") <= F.lit(last.run_ts.isoformat()).cast("timestamp_ntz")), accounts, CFG)[0]


def test_following_loads_equals_a_rebuild(spark, star, tmp_path):
    fact, accounts = star
    store = TableStore(spark, str(tmp_path))
    for n in (1, 3, 4):
        sums = CustomerSums(store, CFG)
        sums.follow(LOADED[:n], fact, accounts)
        assert_same_rows(sums.features(), _expected(fact, accounts, LOADED[n - 1]))
    thresholds = [row["threshold"] for row in store.read(LOADS).orderBy("load").collect()]
    assert thresholds[0] != thresholds[1] == thresholds[2] != thresholds[3]


def test_a_stopped_load_is_done_again_and_other_deliveries_start_afresh(spark, star, tmp_path, monkeypatch):
    fact, accounts = star
    sums = CustomerSums(TableStore(spark, str(tmp_path)), CFG)
    sums.follow(LOADED[:1], fact, accounts)
    put = CustomerSums._put

    def stops(self, df, name, load):
        put(self, df, name, load)
        if name == "customer_sums":
            raise RuntimeError("stopped")
    monkeypatch.setattr(CustomerSums, "_put", stops)
    with pytest.raises(RuntimeError, match="stopped"):
        sums.follow(LOADED[:2], fact, accounts)
    monkeypatch.setattr(CustomerSums, "_put", put)
    sums.follow(LOADED[:2], fact, accounts)
    assert_same_rows(sums.features(), _expected(fact, accounts, LOADED[1]))
    other = [Load(LOADED[0].run_ts, "corrected delivery")]
    sums.follow(other, fact, accounts)
    assert_same_rows(sums.features(), _expected(fact, accounts, LOADED[0]))


def test_later_loads_read_few_older_facts(spark, star, tmp_path, monkeypatch):
    fact, accounts = star
    sums = CustomerSums(TableStore(spark, str(tmp_path)), CFG)
    sums.follow(LOADED[:1], fact, accounts)
    read = []
    changed = CustomerSums._changed_sides

    def watched(self, old, accounts, before, now):
        read.append((old.where(F.col("amount").between(min(before, now), max(before, now))).count(), old.count()))
        legs = changed(self, old, accounts, before, now)
        filters = re.findall(r"PushedFilters: \[(.*)", legs._jdf.queryExecution().executedPlan().toString())
        assert any("amount" in f for f in filters), filters
        return legs
    monkeypatch.setattr(CustomerSums, "_changed_sides", watched)
    sums.follow(LOADED[:2], fact, accounts)
    (between, older), = read
    assert 0 < between < older / 5
