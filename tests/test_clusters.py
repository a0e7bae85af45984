"""Customer clusters: as good as k-means from many random starts, complete and repeatable."""

import numpy as np
from pyspark.sql import functions as F

from ledgerworks.operators import clusters
from ledgerworks.plans import jobs


def _points(rows):
    raw = np.array([(r["recency_days"], np.log1p(r["frequency"]), np.log1p(float(r["monetary"]))) for r in rows])
    return (raw - raw.mean(axis=0)) / np.where(raw.std(axis=0) > 0, raw.std(axis=0), 1)


def _spread(at, group):
    return sum(((at[group == g] - at[group == g].mean(axis=0)) ** 2).sum() for g in np.unique(group))


def _lloyd(at, k, pick):
    centres = at[pick.choice(len(at), k, replace=False)]
    for _ in range(60):
        group = ((at[:, None] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([at[group == g].mean(axis=0) if (group == g).any() else centres[g] for g in range(k)])
    return _spread(at, group)


def test_split_is_as_good_as_many_random_starts(spark, sf0001, monkeypatch):
    jobs.customer_clusters(spark, sf0001)
    mart = jobs.built_store(spark, sf0001).read("mart_customer_segments")
    rows = jobs.built_store(spark, sf0001).read("customer_clusters").collect()
    assert len(rows) == mart.count()
    at, group = _points(rows), np.array([r["cluster"] for r in rows])
    assert set(group) == set(range(1, 10))
    pick = np.random.default_rng(11)
    least = min(_lloyd(at, 9, pick) for _ in range(20))
    assert _spread(at, group) <= 1.03 * least
    value = [np.mean([float(r["monetary"]) for r in rows if r["cluster"] == g]) for g in range(1, 10)]
    assert value == sorted(value, reverse=True)
    monkeypatch.setattr(clusters, "MOST_POINTS", 100)  # the summary is a grid now
    again = clusters.customer_clusters(mart).collect()
    assert _spread(_points(again), np.array([r["cluster"] for r in again])) <= 1.03 * least


def test_few_different_customers_get_a_group_each(spark):
    rows = spark.range(12).select(F.col("id").cast("string").alias("customer_id"), F.lit("GROWTH").alias("segment_label"), F.lit(5).alias("recency_days"),
                                  F.lit(2).alias("frequency"), (F.col("id") % 3 * 10).cast("decimal(28,2)").alias("monetary"))
    got = {(int(r["monetary"]), r["cluster"]) for r in clusters.customer_clusters(rows).collect()}
    assert got == {(20, 1), (10, 2), (0, 3)}
    assert clusters.customer_clusters(rows.where("false")).collect() == []
