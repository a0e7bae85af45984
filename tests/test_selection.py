"""Scores and top groups found by counting equal those of plain windows and loops, with ties, NULLs and coarse quantiles."""

from __future__ import annotations

import math
import random
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerworks.config import RunContext
from ledgerworks.operators import segments, selection

CFG = RunContext().config


def customers(spark, n, seed=1):
    rnd = random.Random(seed)
    rows = [("CU_%016X" % rnd.getrandbits(64), rnd.choice([None, 3, rnd.randint(0, 700)]), rnd.choice([1, 1, 1, 1, 2, rnd.randint(1, 90)]),
             Decimal(rnd.choice([500, rnd.randint(1, 10**15)])) / 100) for _ in range(n)]
    return spark.createDataFrame(rows, "customer_id string, recency_days int, frequency long, monetary decimal(28,2)")


@pytest.fixture(params=[5000, 6])
def accuracy(request, monkeypatch):
    monkeypatch.setattr(selection, "ACCURACY", request.param)


def positions(df):
    orders = {"r": F.asc_nulls_first("recency_days"), "f": F.desc("frequency"), "m": F.desc("monetary"),
              "f_up": F.asc("frequency"), "m_up": F.asc("monetary")}
    return df.withColumns({name: F.row_number().over(Window.orderBy(key, "customer_id")) for name, key in orders.items()}
                          | {f"{name}_tile": F.ntile(5).over(Window.orderBy(key, "customer_id")) for name, key in orders.items()})


@pytest.mark.parametrize("n", [0, 1, 2, 4, 5, 7, 12, 101, 900])
def test_scores_equal_plain_windows(spark, accuracy, n):
    df = customers(spark, n).cache()
    plain = {row.customer_id: row for row in positions(df).collect()}
    got = {row.customer_id: (row.r_score, row.f_score, row.m_score) for row in segments.rfm_scores(df, CFG).collect()}
    assert got == {name: (6 - row.r_tile, row.f_tile, row.m_tile) for name, row in plain.items()}

    def between(position):
        return 1 if n == 1 else max(1, math.ceil(5 * (position - 1) / (n - 1)))
    got = {row.customer_id: (row.r_score, row.f_score, row.m_score) for row in segments.rfm_scores_qcut(df, CFG).collect()}
    assert got == {name: (6 - between(row.r), between(row.f_up), between(row.m_up)) for name, row in plain.items()}
    df.unpersist()


def test_ids_of_uneven_length_part_ties(spark):
    names = ["a", "ab", "abc", "abcd", "abcde", "b", "ba", "c", "ca", "cab"]
    df = spark.createDataFrame([(name, 1) for name in names], "customer_id string, v int")
    for end in range(1, 11):
        cuts = selection.tile_cuts(df, {"v": [end]}, 10)
        first = df.where(selection.tile("v", cuts["v"]) == 1)
        assert sorted(row.customer_id for row in first.collect()) == names[:end]


def test_scoring_neither_sorts_nor_moves_customers(spark):
    plan = segments.rfm_scores(customers(spark, 50), CFG)._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "Exchange" not in plan and "Window" not in plan


@pytest.mark.parametrize("share", ["0.80", "0.01", "1"])
@pytest.mark.parametrize("grid", [64, 3])
def test_smallest_top_group(spark, monkeypatch, share, grid):
    monkeypatch.setattr(selection, "GRID", grid)
    rnd = random.Random(4)
    values = [Decimal(rnd.choice([700, 700, rnd.randint(0, 9000)])) / 100 for _ in range(300)]
    df = spark.createDataFrame([(v,) for v in [*values, None]], "v decimal(28,2)")
    total, held, rows = Fraction(sum(values)), Fraction(0), 0
    for v in sorted(values, reverse=True):
        held, rows = held + Fraction(v), rows + 1
        if held >= total * Fraction(share):
            break
    assert selection.smallest_top_group(df, "v", Fraction(share)) == (rows, held, 301, total)


def test_no_top_group_without_value(spark):
    df = spark.createDataFrame([(Decimal(0),), (None,)], "v decimal(28,2)")
    assert selection.smallest_top_group(df, "v", Fraction(1, 2)) is None
    assert selection.smallest_top_group(df.limit(0), "v", Fraction(1, 2)) is None
