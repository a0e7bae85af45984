"""The jobs on a small copy of the tables with extra NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from ledgerworks.plans import jobs
from tests.compare import duckdb_views

CHECKED = ["ledger_text_load", "validated_ledger", "ledger_stage_split", "staging_rejects", "dim_account",
           "customer_feature_mart", "customer_segment_mart", "risk_watchlist",
           "monthly_trends", "incremental_fact_merge", "null_profile", "duplicate_profile", "reject_reason_counts",
           "key_uniqueness_audit", "foreign_key_audit", "amount_histogram", "segment_mart_qcut_variant",
           "late_arrivals", "transaction_history_features", "dashboard_cube", "segment_migration", "transfer_rings", "fraud_trail",
           "delivery_full_run", "ledger_run_report", "corrected_fact_load", "monthly_restatements"]


@pytest.fixture(scope="module")
def odd_dir(data_root):
    path = f"{data_root}/odd"
    if not os.path.isdir(path):
        pytest.skip("no odd copy of the tables")
    return path


@pytest.fixture(scope="module")
def duck(odd_dir):
    con = duckdb_views(odd_dir)
    yield con
    con.close()


def test_odd_full_run_laws(spark, odd_dir):
    counts = {r["table_name"]: r["row_count"] for r in jobs.ledger_full_run(spark, odd_dir).collect()}
    distinct = jobs.normalized_distinct_ledger(spark, odd_dir).count()
    assert counts["staging_transactions"] + counts["staging_transactions_rejects"] == distinct
    assert counts["fact_transaction"] == counts["staging_transactions"]
    assert counts["dim_customer"] == counts["mart_customer_segments"]
