"""The value ranking on customers made up for the test, with results worked out by hand."""

from __future__ import annotations

from decimal import Decimal as D

from ledgerworks.config import RunContext
from ledgerworks.operators.reports import pareto_customers

TOP, TAIL = "TOP_80_VALUE_CLUSTER", "LONG_TAIL"


def ranked(spark, values):
    rows = [(name, D(value)) for name, value in values.items()]
    found = pareto_customers(spark.createDataFrame(rows, "customer_id string, monetary decimal(28,2)"), RunContext().config)
    return [tuple(r) for r in found.select("value_rank", "customer_id", "customer_value", "value_share_pct", "cumulative_value_pct",
                                           "cumulative_customer_pct", "pareto_band").orderBy("value_rank").collect()]


def test_shares_add_up_and_ties_follow_the_id(spark):
    assert ranked(spark, {"d": "10.00", "b": "20.00", "c": "10.00", "a": "60.00"}) == [
        (1, "a", D("60.00"), D("0.600000"), D("0.600000"), D("0.250000"), TOP),
        (2, "b", D("20.00"), D("0.200000"), D("0.800000"), D("0.500000"), TOP),
        (3, "c", D("10.00"), D("0.100000"), D("0.900000"), D("0.750000"), TAIL),
        (4, "d", D("10.00"), D("0.100000"), D("1.000000"), D("1.000000"), TAIL)]


def test_a_cent_beyond_the_cut_is_in_the_tail(spark):
    assert [(r[1], r[3], r[4], r[6]) for r in ranked(spark, {"x": "80.01", "y": "19.99"})] == [
        ("x", D("0.800100"), D("0.800100"), TAIL), ("y", D("0.199900"), D("1.000000"), TAIL)]
