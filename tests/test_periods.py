"""Spans of months from stored summaries: exact sums, bounded errors, and months that stay as they are."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from math import ceil

import pytest
from pyspark.sql import functions as F

from ledgerworks.config import RunContext
from ledgerworks.operators import periods
from ledgerworks.plans import jobs
from ledgerworks.sources.tables import TableStore

CFG = RunContext().config


def month(step):
    return f"{CFG.epoch + dt.timedelta(days=step):%Y-%m-01}"


def test_spans_match_their_transactions(spark, sf001):
    facts = [(month(r.step), r.amount, r.origin_account_id, r.destination_account_id) for r in jobs.star_schema_load(spark, sf001).select(
        "step", "amount", "origin_account_id", "destination_account_id").collect()]
    months = sorted({f[0] for f in facts})
    got = jobs.period_statistics(spark, sf001).collect()
    assert sorted((r.from_month, r.to_month) for r in got) == [(a, b) for a in months for b in months if a <= b]
    for row in got:
        inside = [f for f in facts if row.from_month <= f[0] <= row.to_month]
        n, amounts = len(inside), sorted(f[1] for f in inside)
        assert (row.txn_count, row.txn_value) == (n, sum(amounts))
        for p, value in ((50, row.amount_p50), (95, row.amount_p95)):
            at, slack = ceil(p * n / 100), max(1, 0.01 * n)
            assert any(abs(j + 1 - at) <= slack for j, v in enumerate(amounts) if v == value), (row, p)
        active = len({f[2] for f in inside} | {f[3] for f in inside})
        assert abs(row.active_parties - active) <= max(2, 0.05 * active)


@pytest.fixture()
def fact(spark):
    rows = [(f"h{i}", i, Decimal(i + 1), f"A{i % 7}", f"B{i % 5}") for i in range(80)]
    return spark.createDataFrame(rows, "source_hash string, step int, amount decimal(18,2), origin_account_id string, "
                                       "destination_account_id string")


def test_only_changed_months_are_written(spark, scratch, fact):
    store = TableStore(spark, scratch)

    def files():
        return {r.month: r.file for r in store.read(periods.SUMMARIES).select(
            F.col("month_start").cast("string").alias("month"), F.col("_metadata.file_name").alias("file")).collect()}
    periods.refresh_summaries(store, fact.where("step < 60"), CFG)
    first = files()
    assert sorted(first) == ["2020-01-01", "2020-02-01"]
    periods.refresh_summaries(store, fact.where("step != 40"), CFG)
    second = files()
    assert sorted(second) == ["2020-01-01", "2020-02-01", "2020-03-01"]
    assert second["2020-01-01"] == first["2020-01-01"] and second["2020-02-01"] != first["2020-02-01"]
    periods.refresh_summaries(store, fact.where("step != 40"), CFG)
    assert files() == second
    only_march = periods.period_statistics(periods.refresh_summaries(store, fact.where("step >= 60"), CFG)).collect()
    assert [(r.from_month, r.to_month, r.txn_count) for r in only_march] == [("2020-03-01", "2020-03-01", 20)]


def test_no_transactions_give_no_spans(spark, scratch, fact):
    store = TableStore(spark, scratch)
    assert periods.period_statistics(periods.refresh_summaries(store, fact.limit(0), CFG)).collect() == []
    periods.refresh_summaries(store, fact, CFG)
    assert periods.period_statistics(periods.refresh_summaries(store, fact.limit(0), CFG)).collect() == []
