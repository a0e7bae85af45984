"""Joins that stay balanced when a few keys hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is heavy when it holds at least this share of the large side.
HEAVY_SHARE = 1e-3
# Rows of the large side sampled to find heavy keys.
SAMPLE_ROWS = 200_000
# Fewest sampled rows a key needs before it can be called heavy.
MIN_SAMPLED = 20


def heavy_keys(big: DataFrame, key: str, share: float = HEAVY_SHARE, sample_rows: int = SAMPLE_ROWS,
               seed: int = 17, total_rows: int | None = None) -> list:
    """Keys of `big` holding about `share` of its rows or more, from a seeded sample.

    At most 1 / share keys qualify, so the list has a fixed size bound.
    """
    n = total_rows if total_rows is not None else big.count()
    if n == 0:
        return []
    fraction = min(1.0, sample_rows / n)
    sample = big.select(key).where(F.col(key).isNotNull())
    if fraction < 1.0:
        sample = sample.sample(withReplacement=False, fraction=fraction, seed=seed)
    sampled = max(1, int(n * fraction))
    floor = max(MIN_SAMPLED, int(share * sampled))
    counts = sample.groupBy(key).count().where(F.col("count") >= floor)
    rows = counts.orderBy(F.col("count").desc()).limit(int(1 / share)).collect()
    return [r[key] for r in rows]


def heavy_keys_of_columns(big: DataFrame, keys: list[str], share: float = HEAVY_SHARE,
                          sample_rows: int = SAMPLE_ROWS, seed: int = 17,
                          total_rows: int | None = None) -> dict[str, list]:
    """`heavy_keys` for several key columns of the same table from one sampled pass."""
    n = total_rows if total_rows is not None else big.count()
    if n == 0:
        return {k: [] for k in keys}
    fraction = min(1.0, sample_rows / n)
    sample = big.select(*keys)
    if fraction < 1.0:
        sample = sample.sample(withReplacement=False, fraction=fraction, seed=seed)
    sampled = max(1, int(n * fraction))
    floor = max(MIN_SAMPLED, int(share * sampled))
    pairs = sample.select(F.explode(F.array(*[F.struct(F.lit(k).alias("column"), F.col(k).cast("string").alias("key"))
                                              for k in keys])).alias("p")).select("p.column", "p.key")
    counts = pairs.where(F.col("key").isNotNull()).groupBy("column", "key").count().where(F.col("count") >= floor)
    found: dict[str, list] = {k: [] for k in keys}
    for row in counts.orderBy(F.col("count").desc()).limit(len(keys) * int(1 / share)).collect():
        found[row["column"]].append(row["key"])
    return found


def skew_safe_join(big: DataFrame, dim: DataFrame, big_key: str, dim_key: str,
                   heavy: list | None = None, share: float = HEAVY_SHARE,
                   total_rows: int | None = None) -> DataFrame:
    """Inner join of `big` with a dimension that is unique on `dim_key`.

    Rows of `big` whose key is heavy meet a broadcast copy of just those
    dimension rows (at most 1 / share of them); the other rows take a regular
    shuffle join. Both parts keep every row, so the result equals a plain join.
    """
    if heavy is None:
        heavy = heavy_keys(big, big_key, share=share, total_rows=total_rows)
    cond_big = F.col(big_key).isin(heavy) if heavy else F.lit(False)
    on = big[big_key] == dim[dim_key] if big_key != dim_key else big_key
    if not heavy:
        return big.join(dim, on, "inner")
    hot_dim = dim.where(F.col(dim_key).isin(heavy))
    hot_on = big[big_key] == hot_dim[dim_key] if big_key != dim_key else big_key
    hot = big.where(cond_big).join(F.broadcast(hot_dim), hot_on, "inner")
    cold_big = big.where(~cond_big | F.col(big_key).isNull())
    cold_dim = dim.where(~F.col(dim_key).isin(heavy))
    cold_on = cold_big[big_key] == cold_dim[dim_key] if big_key != dim_key else big_key
    cold = cold_big.join(cold_dim, cold_on, "inner")
    return hot.unionByName(cold)
