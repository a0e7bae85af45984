"""Loads that correct and cancel: any order of deliveries gives the same facts, and unchanged input isn't read again."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerworks.config import RunContext
from ledgerworks.operators import versions
from ledgerworks.plans import jobs
from ledgerworks.plans.corrections import CorrectedLoad
from ledgerworks.sources.tables import TableStore


@pytest.fixture(scope="module")
def feed(spark, sf0001):
    return spark.read.parquet(f"{sf0001}/ledger_feed.parquet")


def rows(df):
    return sorted(map(str, df.select(*sorted(df.columns)).collect()))


def test_deliveries_in_any_order_give_the_same_facts(spark, feed, scratch):
    whole = CorrectedLoad(spark, TableStore(spark, f"{scratch}/whole"), RunContext())
    expected = rows(whole.load(feed))
    assert rows(whole.load(feed)) == expected
    deliveries = [r[0] for r in feed.select("delivery_id").distinct().collect()]
    cuts = [set(random.Random(1).sample(deliveries, len(deliveries) // 2))]
    cuts = [*cuts, set(deliveries) - cuts[0], set(deliveries[:3])]
    parts = CorrectedLoad(spark, TableStore(spark, f"{scratch}/parts"), RunContext(), refs_per_range=40)
    for cut in cuts:
        parts.load(feed.where(F.col("delivery_id").isin(*cut)))
    assert rows(parts.facts()) == expected
    assert rows(parts.rejects()) == rows(whole.rejects())
    for job in (whole, parts):
        accounts = job.store.read("dim_account")
        assert accounts.count() == accounts.select("account_id").distinct().count()
        assert job.facts().join(accounts, F.col("origin_account_id") == F.col("account_id"), "left_anti").count() == 0


def test_cancelling_all_facts_of_a_range_empties_it(spark, feed, scratch):
    job = CorrectedLoad(spark, TableStore(spark, scratch), RunContext(), refs_per_range=40)
    assert job.load(feed.limit(0)).count() == 0
    facts = job.load(feed)
    gone = facts.where("txn_ref < 80").select("txn_ref")
    assert gone.count()
    cancel = gone.select("txn_ref", F.lit(1).cast("long").alias("line_id"), F.lit(1).cast("long").alias("delivery_id"), F.lit(" cancel").alias("entry_kind"))
    left = facts.count() - gone.count()
    job.load(feed.limit(0).unionByName(cancel, allowMissingColumns=True))
    assert job.facts().count() == left and job.facts().where("txn_ref < 80").count() == 0


def test_changes_of_months_add_up_to_the_facts(spark, sf0001):
    changes = jobs.monthly_restatements(spark, sf0001).agg(F.sum("count_change"), F.sum("value_change")).first()
    assert changes == jobs.corrected_fact_load(spark, sf0001).agg(F.count(F.lit(1)), F.sum("amount")).first()


def test_lines_are_refused_for_a_reason(spark, feed):
    counts = {r[0]: r[1] for r in versions.judged_lines(feed, RunContext().config).groupBy("reject_reason").count().collect()}
    assert counts[versions.MISSING_REFERENCE] == feed.where("txn_ref is null").count()
    assert sum(counts.values()) == feed.count()


def test_unchanged_input_is_recognised_without_reading_it(spark, sf0001, scratch):
    """The ledger's bytes are spoilt, but its name, size and time stay: only a job that reads it can notice."""
    path = f"{scratch}/ledger_raw.parquet"
    with open(f"{sf0001}/ledger_raw.parquet", "rb") as source, open(path, "wb") as target:
        held = source.read()
        target.write(held)
    first = jobs.built_store(spark, scratch, upto="star").read("fact_transaction").count()
    state = os.stat(path)
    with open(path, "wb") as target:
        # The schema at the end stays readable.
        target.write(b"\0" * (len(held) // 2) + held[len(held) // 2:])
    os.utime(path, ns=(state.st_atime_ns, state.st_mtime_ns))
    assert jobs.built_store(spark, scratch, upto="star").read("fact_transaction").count() == first
    spark.read.parquet(f"{sf0001}/ledger_raw.parquet").where("step < 300").toPandas().to_parquet(path)
    assert jobs.built_store(spark, scratch, upto="star").read("fact_transaction").count() < first
