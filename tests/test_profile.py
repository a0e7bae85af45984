"""Profiles of raw rows and the fail-fast audit checks."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ledgerworks.operators import profile
from ledgerworks.operators.clean import DuplicateFingerprintError, assert_unique_fingerprints
from ledgerworks.operators.checks import examples_if_any, total_rows
from ledgerworks.plans.stages import IntegrityError, LedgerJob
from ledgerworks.schema import LEDGER_COLUMNS, LEDGER_SCHEMA
from ledgerworks.sources.ledger import read_ledger, table_path
from ledgerworks.sources.tables import TableStore


def _row(step, amount, name="C1", flag=0):
    return (step, "PAYMENT", amount, name, 10.0, 5.0, "M1", 0.0, 0.0, 0, flag)


def _separate(raw):
    nulls = profile.null_profile(raw, extra=profile.amount_moments()).first().asDict()
    moments = (nulls["_mu"], nulls["_sd"])
    return moments, {**profile.duplicate_profile(raw).first().asDict(),
                     **profile.zscore_outliers(raw, moments=moments).first().asDict()}


def test_one_pass_profile_counts_by_hand(spark):
    # Forty ordinary amounts, one far outlier twice (z about 4.5), a NULL amount twice
    # and a NULL flag row, so repeats, outliers and NULL keys all occur.
    rows = [_row(i, 100.0 + i) for i in range(40)]
    rows += [_row(50, 1_000_000.0)] * 2
    rows += [_row(60, None)] * 2
    rows += [_row(70, 5.0, flag=None)]
    raw = spark.createDataFrame(rows, LEDGER_SCHEMA)
    moments, expected = _separate(raw)
    got = profile.duplicate_and_outlier_profile(raw, moments).first().asDict()
    assert got == expected
    assert got == {"duplicate_groups": 2, "duplicate_rows": 2, "amount_outlier_rows": 2}


def test_one_pass_profile_without_spread(spark):
    raw = spark.createDataFrame([_row(1, 7.0), _row(1, 7.0), _row(2, 7.0)], LEDGER_SCHEMA)
    moments, expected = _separate(raw)
    got = profile.duplicate_and_outlier_profile(raw, moments).first().asDict()
    assert got == expected == {"duplicate_groups": 1, "duplicate_rows": 1, "amount_outlier_rows": 0}


def test_job_profiles_equal_separate_passes(spark, sf001):
    raw = read_ledger(spark, table_path(sf001, "ledger_raw"))
    _, expected = _separate(raw)
    got = LedgerJob.profiles(raw)
    assert {k: got[k] for k in expected} == expected
    assert set(got) == set(expected) | {f"{c}_nulls" for c in LEDGER_COLUMNS} | {"total_rows"}


def test_examples_only_when_rows_exist(spark):
    df = spark.range(100)
    empty = df.where(F.col("id") < 0)
    few = df.where(F.col("id") % 40 == 0)
    assert total_rows([empty, few, df]) == 103
    assert examples_if_any([empty, empty]) is None
    found = examples_if_any([empty, few], n=2)
    assert found[0] == [] and len(found[1]) == 2


def test_repeated_fingerprint_stops_the_load(spark):
    ok = spark.createDataFrame([("a",), ("b",)], "source_hash string")
    assert_unique_fingerprints(ok)
    bad = spark.createDataFrame([("a",), ("b",), ("a",)], "source_hash string")
    with pytest.raises(DuplicateFingerprintError, match="a x2"):
        assert_unique_fingerprints(bad)


def _star(spark, store, fact_rows, account_rows):
    store.write(spark.createDataFrame([("CU_1",), ("CU_2",)], "customer_id string"), "dim_customer")
    store.write(spark.createDataFrame(account_rows, "account_id string, customer_id string"), "dim_account")
    store.write(spark.createDataFrame(fact_rows, "transaction_sk long, source_hash string, "
                                                 "origin_account_id string, destination_account_id string"),
                "fact_transaction")


def test_star_check_passes_a_sound_star(spark, scratch):
    store = TableStore(spark, scratch)
    _star(spark, store, [(1, "h1", "AC_1", "AC_2"), (2, "h2", "AC_2", "AC_1")],
          [("AC_1", "CU_1"), ("AC_2", "CU_2")])
    LedgerJob(spark, store).check_star()


def test_star_check_names_repeats_and_orphans(spark, scratch):
    store = TableStore(spark, scratch)
    # A repeated surrogate key and a destination account that has no dimension row.
    _star(spark, store, [(1, "h1", "AC_1", "AC_9"), (1, "h2", "AC_2", "AC_1")],
          [("AC_1", "CU_1"), ("AC_2", "CU_2")])
    with pytest.raises(IntegrityError) as failure:
        LedgerJob(spark, store).check_star()
    assert "transaction_sk" in str(failure.value) and "AC_9" in str(failure.value)


def test_key_audit_looks_at_values_only_where_one_may_repeat(spark):
    from ledgerworks.operators.model import key_uniqueness_audit
    clean_ids = spark.createDataFrame([(f"CU_{i}", i) for i in range(50)], "id string, n long")
    assert "Exchange" not in key_uniqueness_audit({"t": (clean_ids, ["id", "n"])})._jdf.queryExecution().executedPlan().toString()
    bad = spark.createDataFrame([("a", 1), ("b", 2), ("a", 3), (None, 4)], "id string, n long")
    found = key_uniqueness_audit({"good": (clean_ids, ["id"]), "bad": (bad, ["n", "id"])}).collect()
    assert sorted(map(tuple, found), key=str) == [("bad", "id", "a", 2), ("bad", "id", None, 1)]
