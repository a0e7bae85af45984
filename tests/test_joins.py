"""The skew-safe join equals a plain join and sends a key holding a third of the rows to a broadcast."""

from __future__ import annotations

from pyspark.sql import functions as F

from ledgerworks.operators.joins import heavy_keys, heavy_keys_of_columns, skew_safe_join


def _tables(spark):
    big = spark.range(3000).select(
        F.col("id"),
        F.when(F.col("id") % 3 == 0, F.lit("HOT")).otherwise(F.concat(F.lit("K"), (F.col("id") % 97).cast("string")))
        .alias("k"))
    big = big.unionByName(spark.createDataFrame([(9999, None)], "id long, k string"))
    dim = spark.range(97).select(F.concat(F.lit("K"), F.col("id").cast("string")).alias("key"),
                                 (F.col("id") * 10).alias("attr"))
    dim = dim.unionByName(spark.createDataFrame([("HOT", -1)], "key string, attr long"))
    return big, dim


def test_heavy_key_is_found(spark):
    big, _ = _tables(spark)
    assert heavy_keys(big, "k", share=0.05) == ["HOT"]
    both = heavy_keys_of_columns(big.withColumn("k2", F.col("k")), ["k", "k2"], share=0.05)
    assert both == {"k": ["HOT"], "k2": ["HOT"]}


def test_skew_safe_join_equals_plain_join(spark):
    big, dim = _tables(spark)
    ours = skew_safe_join(big, dim, "k", "key", share=0.05)
    plain = big.join(dim, big["k"] == dim["key"], "inner")
    assert sorted(tuple(r) for r in ours.select("id", "k", "attr").collect()) == \
        sorted(tuple(r) for r in plain.select("id", "k", "attr").collect())
    plan = ours._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan
