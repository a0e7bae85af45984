"""Hand-computed ledger rows: each validation rule, rule order, and the features of four parties."""

from __future__ import annotations

from decimal import Decimal

import pytest

from ledgerworks.config import RunContext
from ledgerworks.functions.rules import basic_validation_rules
from ledgerworks.operators import clean
from ledgerworks.plans.stages import LedgerJob, StageOptions
from ledgerworks.schema import LEDGER_SCHEMA
from ledgerworks.sources.tables import TableStore

# Rows made up for the test; values in ledger column order.
ROWS = [
    (1, "PAYMENT", 100.0, "C1", 500.0, 400.0, "M1", 0.0, 0.0, 0, 0),
    (1, "PAYMENT", 100.0, "C1", 500.0, 400.0, "M1", 0.0, 0.0, 0, 0),
    (1, " payment ", 100.0, "C1 ", 500.0, 400.0, "M1", 0.0, 0.0, 0, None),
    (2, "TRANSFER", 200.0, "C1", 400.0, 200.0, "C2", 50.0, 250.0, 1, 0),
    (3, "CASH_IN", 50.0, "C2", 250.0, 300.0, "C1", 200.0, 250.0, 0, 0),
    (40, "CASH_OUT", 30.0, "C2", 300.0, 270.0, "X1", 10.0, 999.0, 0, 0),
    (4, "PAYMENT", None, "C1", 100.0, 90.0, "M1", 0.0, 0.0, 0, 0),
    (4, "PAYMENT", 10.0, " ", 100.0, 90.0, "M1", 0.0, 0.0, 0, 0),
    (4, "", 10.0, "C1", 100.0, 90.0, "M1", 0.0, 0.0, 0, 0),
    (4, "REFUND", 0.0, "C1", 100.0, 100.0, "M1", 0.0, 0.0, 0, 0),
    (4, "DEBIT", 0.0, "C1", 100.0, 100.0, "C2", 0.0, 0.0, 0, 0),
    (4, "DEBIT", 10.0, "C1", 100.0, 90.0, "C2", -1.0, 9.0, 0, 0),
    (4, "TRANSFER", 10.0, "C1", 100.0, 90.0, "C1", 0.0, 10.0, 0, 0),
    (4, "CASH_OUT", 200.0, "C1", 100.0, 0.0, "C2", 0.0, 200.0, 0, 0),
    (4, "CASH_IN", 10.0, "C1", 100.0, 90.0, "C2", 0.0, 10.0, 0, 0),
    (4, "PAYMENT", 10.0, "C1", 100.0, 95.0, "M1", 0.0, 0.0, 0, 0),
    (4, "TRANSFER", 10.0, "C1", 100.0, 90.0, "C2", 0.0, 0.0, 0, 0),
    (4, "CASH_IN", 10.0, "C1", 100.0, 110.0, "C2", 50.0, 40.0, 0, 0),
]

FULL = [None, None, None, None, "MISSING_CRITICAL", "MISSING_CRITICAL", "INVALID_TYPE", "INVALID_TYPE",
        "NON_POSITIVE_AMOUNT", "NEGATIVE_BALANCE", "SAME_SENDER_RECEIVER", "INSUFFICIENT_FUNDS",
        "SENDER_BALANCE_MISMATCH", "SENDER_BALANCE_MISMATCH", "RECEIVER_BALANCE_MISMATCH",
        "RECEIVER_BALANCE_MISMATCH"]
BASIC = [None, None, None, None, "MISSING_CRITICAL", "MISSING_CRITICAL", "INVALID_TYPE", "NON_POSITIVE_AMOUNT",
         "NON_POSITIVE_AMOUNT", "NEGATIVE_BALANCE", "SAME_SENDER_RECEIVER", None, None, None, None, None]
DISTINCT_ROWS = [ROWS[0]] + ROWS[3:]


@pytest.fixture(scope="module")
def raw(spark):
    return spark.createDataFrame(ROWS, LEDGER_SCHEMA)


def _key(row):
    return (row["step"], row["type"], row["amount"], row["nameOrig"], row["nameDest"], row["newbalanceDest"],
            row["newbalanceOrig"])


def _expected_key(r):
    return (r[0], r[1].strip().upper(), r[2], r[3].strip(" ") if r[3] else r[3], r[6], r[8], r[5])


def test_full_rules_in_order(spark, raw):
    got = {_key(r): r["reject_reason"] for r in clean.validated_ledger(raw, RunContext().config).collect()}
    assert len(got) == len(DISTINCT_ROWS)
    assert got == {_expected_key(r): reason for r, reason in zip(DISTINCT_ROWS, FULL)}


def test_basic_rules_in_order(spark, raw):
    rows = clean.validate(clean.normalized_distinct(raw), basic_validation_rules(RunContext().config)).collect()
    got = {_key(r): r["reject_reason"] for r in rows}
    assert got == {_expected_key(r): reason for r, reason in zip(DISTINCT_ROWS, BASIC)}


def test_fingerprint_text_of_first_row(spark, raw):
    from ledgerworks.functions.hashing import fingerprint_text, row_fingerprint
    first = clean.normalized_distinct(raw).where("step = 1").select(
        fingerprint_text().alias("t"), row_fingerprint().alias("h")).first()
    assert first["t"] == "1|PAYMENT|100.00|C1|500.00|400.00|M1|0.00|0.00|0|0"
    assert first["h"] == "914f1895589265317f6d81f62d572ae1a689adb50d7fb47c3fba279ce9a7bbce"


def test_features_and_segments_of_four_parties(spark, raw, scratch):
    store = TableStore(spark, scratch)
    job = LedgerJob(spark, store, RunContext(), StageOptions())
    job.run(raw)
    assert job.report.scalars["hv_amount"] is None
    seg = {r["customer_id"]: r for r in store.read("mart_customer_segments").collect()}
    c1, c2 = seg["CU_AB861DC170DC2E43"], seg["CU_9685EB765661EA3B"]
    m1, x1 = seg["CU_2D214CA69B86C255"], seg["CU_AD667B78BA8ED027"]
    assert (c1["recency_days"], c1["frequency"], c1["monetary"], c1["avg_txn_amount"]) == (
        37, 3, Decimal("350.00"), Decimal("116.67"))
    assert (c1["fraud_rate"], c1["merchant_exposure_ratio"], c1["net_flow"]) == (
        Decimal("0.333333"), Decimal("0.333333"), Decimal("-250.00"))
    assert (c1["r_score"], c1["f_score"], c1["m_score"], c1["segment_label"], c1["risk_band"]) == (
        3, 2, 1, "HIGH_RISK", "HIGH")
    assert (c2["recency_days"], c2["frequency"], c2["monetary"], c2["avg_txn_amount"], c2["net_flow"]) == (
        0, 3, Decimal("280.00"), Decimal("93.33"), Decimal("120.00"))
    assert (c2["txns_7d"], c2["txns_30d"], c2["velocity_7d_30d_ratio"]) == (1, 1, Decimal("1.000000"))
    assert (c2["r_score"], c2["f_score"], c2["m_score"], c2["segment_label"]) == (5, 1, 2, "HIGH_RISK")
    assert (m1["recency_days"], m1["monetary"], m1["r_score"], m1["f_score"], m1["m_score"]) == (
        39, Decimal("100.00"), 2, 3, 3)
    assert (m1["segment_label"], m1["risk_band"]) == ("MASS_MARKET", "LOW")
    assert (x1["r_score"], x1["f_score"], x1["m_score"], x1["segment_label"]) == (4, 4, 4, "PREMIER")
    assert all(r["high_value_ratio"] == 0 for r in seg.values())
    assert c1["velocity_7d_30d_ratio"] is None


def test_reports_of_four_parties(spark, raw, scratch):
    from ledgerworks.operators import reports
    store = TableStore(spark, scratch)
    LedgerJob(spark, store, RunContext(), StageOptions()).run(raw)
    cfg = RunContext().config
    pareto = reports.pareto_customers(store.read("mart_customer_features"), cfg).orderBy("value_rank").collect()
    assert [str(r["cumulative_value_pct"]) for r in pareto] == ["0.460526", "0.828947", "0.960526", "1.000000"]
    assert [r["pareto_band"] for r in pareto] == ["TOP_80_VALUE_CLUSTER", "LONG_TAIL", "LONG_TAIL", "LONG_TAIL"]
    months = reports.monthly_trends(store.read("fact_transaction"), cfg).orderBy("month_start").collect()
    assert [(r["txn_count"], str(r["txn_value"])) for r in months] == [(3, "350.00"), (1, "30.00")]
    assert (str(months[1]["mom_txn_count_growth"]), str(months[1]["mom_txn_value_growth"])) == (
        "-0.666667", "-0.914286")
    watch = {r["customer_id"]: r for r in reports.risk_watchlist(store.read("mart_customer_segments"), cfg).collect()}
    assert (str(watch["CU_9685EB765661EA3B"]["composite_risk_score"]),
            str(watch["CU_9685EB765661EA3B"]["risk_percentile"])) == ("0.366667", "0.000000")
    assert (str(watch["CU_AB861DC170DC2E43"]["composite_risk_score"]),
            str(watch["CU_AB861DC170DC2E43"]["risk_percentile"])) == ("0.200000", "0.666667")
    assert "CU_AD667B78BA8ED027" not in watch
