"""Stage 3 segments: RFM quintile scores, segment labels and risk bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.config import LedgerConfig
from ledgerworks.functions.rules import risk_band, segment_label
from ledgerworks.operators.selection import tile, tile_cuts
from ledgerworks.schema import SEGMENT_COLUMNS

# Customer ids are 'CU_' plus hex; the hex part parts customers with equal values.
CUSTOMER_ID_SKIP = 3


def ntile_ends(n: int, tiles: int) -> list[int]:
    """Last positions of equal-count tiles of n rows, but for the last tile; the first n mod tiles tiles get one more row."""
    each, more = divmod(n, tiles)
    return [t * each + min(t, more) for t in range(1, tiles)]


def qcut_ends(n: int, tiles: int) -> list[int]:
    """Last positions of the tiles between interpolated quantiles of n positions, but for the last tile."""
    return [1 + t * (n - 1) // tiles for t in range(1, tiles)]


def _scored(features: DataFrame, ends: list[int], n: int, descending: tuple[str, ...]) -> DataFrame:
    keys = {"r_score": "recency_days", "f_score": "frequency", "m_score": "monetary"}
    cuts = tile_cuts(features, dict.fromkeys(keys.values(), ends), n, descending, id_skip=CUSTOMER_ID_SKIP)
    tiles = {score: tile(key, cuts[key], key in descending) for score, key in keys.items()}
    tiles["r_score"] = F.lit(len(ends) + 2) - tiles["r_score"]
    return features.withColumns({score: number.cast("int") for score, number in tiles.items()})


def rfm_scores(features: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Equal-count quintiles; ties by customer_id.

    r_score is 6 minus the tile by recency ascending, so recent customers score
    high. f_score and m_score are the tile by frequency and monetary
    *descending*, so the most active and valuable customers score 1.
    """
    n = features.count()
    return _scored(features, ntile_ends(n, cfg.score_tiles), n, ("frequency", "monetary"))


def rfm_scores_qcut(features: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Interpolated-quantile quintiles in the conventional direction: high frequency and value score 5."""
    n = features.count()
    return _scored(features, qcut_ends(n, cfg.score_tiles), n, ())


def label_segments(scored: DataFrame, cfg: LedgerConfig) -> DataFrame:
    """Add rfm_score_total, segment_label and risk_band, and order the columns of the segment mart."""
    out = (scored.withColumn("rfm_score_total", (F.col("r_score") + F.col("f_score") + F.col("m_score")).cast("int"))
           .withColumn("segment_label", segment_label(cfg))
           .withColumn("risk_band", risk_band(cfg)))
    return out.select(*SEGMENT_COLUMNS)


def customer_segments(features: DataFrame, cfg: LedgerConfig) -> DataFrame:
    return label_segments(rfm_scores(features, cfg), cfg)


def customer_segments_qcut(features: DataFrame, cfg: LedgerConfig) -> DataFrame:
    return label_segments(rfm_scores_qcut(features, cfg), cfg)
