"""The distributed ranking equals plain single-partition windows, also with many buckets, ties and skew."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from ledgerworks.operators.ranking import global_rank, kth_smallest, prefix_buckets, quantile_buckets


def _customers(spark, n=600, seed=3):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        cid = "CU_" + "%016X" % rnd.getrandbits(64)
        # A third of the rows share one value, others are spread, with some repeats and NULLs.
        if i % 3 == 0:
            v = Decimal("100.00")
        elif i % 17 == 0:
            v = None
        else:
            v = Decimal(rnd.randint(1, 400)) / 4
        rows.append((cid, v, rnd.randint(0, 9)))
    return spark.createDataFrame(rows, "customer_id string, v decimal(28,2), k int")


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("rows_per_bucket", [7, 50, 10_000])
def test_rank_and_running_sum_match_plain_window(spark, descending, rows_per_bucket):
    df = _customers(spark)
    ours = global_rank(df, "v", descending=descending, tiebreak="customer_id", tiebreak_skip=3,
                       rank_col="r", running_of="v", running_col="cum", min_rank_col="first",
                       rows_per_bucket=rows_per_bucket, max_buckets=64)
    order = [F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_first(), F.col("customer_id")]
    w = Window.orderBy(*order)
    plain = (df.withColumn("r", F.row_number().over(w))
               .withColumn("cum", F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)))
               .withColumn("first", F.rank().over(Window.orderBy(order[0]))))
    got = {r["customer_id"]: (r["r"], r["cum"], r["first"]) for r in ours.collect()}
    want = {r["customer_id"]: (r["r"], r["cum"], r["first"]) for r in plain.collect()}
    assert got == want
    assert {r["_rk_total_rows"] for r in ours.select("_rk_total_rows").distinct().collect()} == {600}


def test_heavy_value_is_split_by_tiebreak(spark):
    df = _customers(spark)
    buckets = quantile_buckets(df, "v", tiebreak="customer_id", tiebreak_skip=3, rows_per_bucket=20, max_buckets=32)
    assert Decimal("100.00") in buckets.heavy
    sizes = df.groupBy(buckets.bucket.alias("b"), buckets.split.alias("s")).count().collect()
    assert max(r["count"] for r in sizes) < 200


def test_prefix_buckets_number_hashes_densely(spark):
    rows = [(("%064x" % random.Random(i).getrandbits(256)),) for i in range(500)]
    df = spark.createDataFrame(rows, "h string")
    ranked = global_rank(df, "h", rank_col="r", buckets=prefix_buckets(df, "h", rows_per_bucket=20))
    got = sorted((r["h"], r["r"]) for r in ranked.collect())
    assert [r for _, r in got] == list(range(1, 501))


@pytest.mark.parametrize("rows_per_bucket", [5, 40, 10_000])
def test_kth_smallest_matches_sorted_values(spark, rows_per_bucket):
    rnd = random.Random(9)
    values = [float(rnd.choice([3, 3, 3, rnd.randint(0, 1000)])) for _ in range(700)] + [None] * 5
    df = spark.createDataFrame([(v,) for v in values], "x double")
    ordered = sorted(v for v in values if v is not None)
    positions = [1, 2, 100, 350, 699, 700, 701]
    got = kth_smallest(df, "x", positions, rows_per_bucket=rows_per_bucket, max_buckets=16)
    assert got == {p: ordered[p - 1] for p in positions if p <= len(ordered)}
