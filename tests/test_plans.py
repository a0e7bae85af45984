"""Physical plans: no Python in the data path, pruned scans, and rankings partitioned by bucket."""

from __future__ import annotations

import pytest

from ledgerworks.config import RunContext
from ledgerworks.operators import reports
from ledgerworks.plans import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _depth(line: str) -> int:
    stripped = line.lstrip(" :|+-")
    return len(line) - len(stripped)


def _ancestors(lines: list[str], index: int) -> list[str]:
    """Lines of the nodes above `index` in a printed plan tree."""
    out, depth = [], _depth(lines[index])
    for line in reversed(lines[:index]):
        if _depth(line) < depth:
            out.append(line)
            depth = _depth(line)
    return out


@pytest.mark.parametrize("name", ["ledger_stage_split", "customer_segment_mart", "pareto_customers",
                                  "risk_watchlist", "customer_360", "monthly_trends", "validated_ledger",
                                  "amount_histogram", "customer_activity_legs"])
def test_no_python_in_plans(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert not any(node in plan for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, sf0001):
    plan = _plan(jobs.monthly_trends(spark, sf0001))
    scans = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert scans and all("source_hash" not in s and "origin_account_id" not in s for s in scans)


def test_filters_reach_the_scan(spark, sf0001):
    df = jobs.ledger_stage_split(spark, sf0001).where("step > 700")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(step), GreaterThan(step,700)]" in plan


def test_many_bucket_ranking_is_partitioned_by_bucket(spark, sf0001):
    feats = jobs.customer_feature_mart(spark, sf0001)
    plan = _plan(reports.pareto_customers(feats, RunContext().config, rows_per_bucket=20))
    assert "hashpartitioning(_rk_bucket" in plan
    # Single-partition exchanges only feed the small broadcast table of bucket offsets.
    lines = plan.splitlines()
    singles = [i for i, line in enumerate(lines) if "Exchange SinglePartition" in line]
    assert singles
    assert all(any("BroadcastExchange" in a for a in _ancestors(lines, i)) for i in singles)


def test_small_ranking_needs_no_join(spark, sf0001):
    feats = jobs.customer_feature_mart(spark, sf0001)
    plan = _plan(reports.pareto_customers(feats, RunContext().config))
    assert "NestedLoopJoin" not in plan
