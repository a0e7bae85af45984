"""Natural groups of customers by recency, frequency and value, to hold against the rule-based segments.

k-means needs many starts to find a good split. They run on a summary of all customers: the different points with their
number of customers, or the cells of a fine grid where there are too many points. The best split is then refined on the
customers themselves, one grouped sum a round.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ("recency_days", "frequency", "monetary")
#: Different points up to which the summary holds each of them; beyond, it holds at most GRID ** 3 cells.
MOST_POINTS = 30_000
GRID = 32
STARTS = 20
ROUNDS = 100
#: Decimal places of the centres, so that the order in which Spark adds up doesn't matter.
PLACES = 9


def _standardised(customers: DataFrame) -> DataFrame:
    """Add x, y and z: recency and the logarithms of frequency and value, each less its mean, in standard deviations."""
    raw = {"x": F.col("recency_days").cast("double"), "y": F.log1p(F.col("frequency").cast("double")),
           "z": F.log1p(F.col("monetary").cast("double"))}
    moments = customers.agg(*(f(c).alias(f"{f.__name__}_{axis}") for axis, c in raw.items() for f in (F.avg, F.stddev_pop))).first()

    def scaled(axis: str) -> Column:
        mean, spread = moments[f"avg_{axis}"], moments[f"stddev_pop_{axis}"]
        return F.round((raw[axis] - mean) / spread, PLACES) if spread and spread > 1e-9 else F.lit(0.0)
    return customers.withColumns({axis: scaled(axis) for axis in raw})


def _summary(points: DataFrame) -> np.ndarray:
    """Rows of x, y, z and weight that stand for all customers."""
    each = points.groupBy("x", "y", "z").agg(F.count(F.lit(1)).cast("double").alias("n"))
    if each.count() > MOST_POINTS:
        bounds = points.agg(*(f(axis).alias(f"{f.__name__}_{axis}") for axis in "xyz" for f in (F.min, F.max))).first()
        cell = [F.floor((F.col(a) - bounds[f"min_{a}"]) / max(bounds[f"max_{a}"] - bounds[f"min_{a}"], 1e-9) * (GRID - 1)).alias(f"cell_{a}")
                for a in "xyz"]
        each = points.groupBy(*cell).agg(*(F.round(F.avg(a), PLACES).alias(a) for a in "xyz"), F.count(F.lit(1)).cast("double").alias("n"))
    rows = np.array([tuple(row) for row in each.select("x", "y", "z", "n").collect()], float).reshape(-1, 4)
    return rows[np.lexsort(rows.T)]


def _distances(at: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.maximum((at ** 2).sum(axis=1)[:, None] - 2 * at @ centres.T + (centres ** 2).sum(axis=1), 0)


def best_centres(summary: np.ndarray, k: int, starts: int = STARTS, seed: int = 1) -> np.ndarray:
    """Centres of the split with the least spread among several starts, each from points far from one another."""
    at, weight, pick = summary[:, :3], summary[:, 3], np.random.default_rng(seed)
    best, least = at[:k], np.inf
    for _ in range(starts):
        centres = at[[pick.choice(len(at), p=weight / weight.sum())]]
        while len(centres) < k:
            away = weight * _distances(at, centres).min(axis=1)
            centres = np.vstack((centres, at[pick.choice(len(at), p=away / away.sum())]))
        for _ in range(ROUNDS):
            far = _distances(at, centres)
            group = far.argmin(axis=1)
            size = np.bincount(group, weight, k)
            if not size.all():
                break
            moved = np.stack([np.bincount(group, weight * axis, k) / size for axis in at.T], axis=1)
            if np.allclose(moved, centres, atol=1e-6):
                break
            centres = moved
        spread = (weight * far.min(axis=1)).sum()
        if size.all() and spread < least:
            best, least = centres, spread
    return best


def _nearest(centres: np.ndarray) -> Column:
    """Index of the nearest centre; of equally near ones, the first."""
    def away(centre) -> Column:
        return sum((F.col(axis) - F.lit(float(c))) ** 2 for axis, c in zip("xyz", centre))
    return F.array_min(F.array(*(F.struct(away(c).alias("away"), F.lit(i).alias("at")) for i, c in enumerate(centres))))["at"]


def _groups(points: DataFrame, centres: np.ndarray) -> list:
    """Mean point and mean value of the customers nearest to each centre."""
    means = (F.avg(c).alias(c) for c in ("x", "y", "z", "monetary"))
    return points.groupBy(_nearest(centres).alias("at")).agg(*means).orderBy("at").collect()


def customer_clusters(segments: DataFrame, k: int = 9, refinements: int = 3) -> DataFrame:
    """customer_id, segment_label, the three measures and cluster: 1 is the group with the highest mean value.

    There are k groups, or as many as there are different points if those are fewer. Customers with equal measures share one.
    """
    points = _standardised(segments.select("customer_id", "segment_label", *MEASURES))
    summary = _summary(points)
    if not len(summary):
        return points.select("customer_id", "segment_label", *MEASURES, F.lit(None).cast("int").alias("cluster"))
    k = min(k, len(summary))
    centres = summary[:, :3] if k == len(summary) else best_centres(summary, k)
    groups = _groups(points, centres)
    for _ in range(refinements):
        moved = np.round([[g["x"], g["y"], g["z"]] for g in groups], PLACES)
        regrouped = _groups(points, moved)
        if len(regrouped) < k:  # a group would be lost
            break
        centres, groups = moved, regrouped
    order = sorted(groups, key=lambda g: (-g["monetary"], g["at"]))
    number = F.element_at(F.array(*(F.lit(1 + [g["at"] for g in order].index(i)) for i in range(k))), _nearest(centres) + 1)
    return points.select("customer_id", "segment_label", *MEASURES, number.cast("int").alias("cluster"))


def cluster_profiles(clustered: DataFrame) -> DataFrame:
    """Size and mean recency, frequency and value of each group."""
    return clustered.groupBy("cluster").agg(F.count(F.lit(1)).alias("customers"), *(F.avg(m).alias(f"mean_{m}") for m in MEASURES))


def cluster_segments(clustered: DataFrame) -> DataFrame:
    """Customers per pair of group and rule-based segment."""
    return clustered.groupBy("cluster", "segment_label").agg(F.count(F.lit(1)).alias("customers"))
