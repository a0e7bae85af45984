"""Stage 3 features: activity legs, the high-value threshold and the per-customer mart."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.config import LedgerConfig
from ledgerworks.functions.dates import step_to_date
from ledgerworks.functions.hashing import packed_id, unpacked_id
from ledgerworks.functions.money import count_ratio, quotient
from ledgerworks.operators.joins import heavy_keys_of_columns, skew_safe_join
from ledgerworks.operators.ranking import kth_smallest
from ledgerworks.schema import FEATURE_COLUMNS, MONEY, RATIO, TOTAL


def tile_start_position(n: int, tile: int, tiles: int) -> int | None:
    """1-based position of the first row of `tile` when n rows are cut into `tiles` equal tiles.

    The first n mod tiles tiles hold one row more. None when the tile is empty.
    """
    q, m = divmod(n, tiles)
    size = q + (1 if tile <= m else 0)
    if size == 0:
        return None
    return (tile - 1) * q + min(tile - 1, m) + 1


def high_value_threshold(fact: DataFrame, cfg: LedgerConfig, n: int | None = None):
    """Smallest amount in tile `hv_tile` of `hv_tiles` ascending tiles (about P94); None if that tile is empty."""
    n = fact.count() if n is None else n
    pos = tile_start_position(n, cfg.hv_tile, cfg.hv_tiles)
    if pos is None:
        return None
    return kth_smallest(fact, "amount", [pos], n=n)[pos]


def interpolated_quantile(df: DataFrame, column: str, q: float, n: int | None = None) -> float | None:
    """Linearly interpolated quantile of the non-NULL values as doubles (two order statistics)."""
    values = df.select(F.col(column).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    n = values.count() if n is None else n
    if n == 0:
        return None
    h = q * (n - 1)
    i = int(h // 1)
    frac = h - i
    wanted = [i + 1] if frac == 0 or i + 1 >= n else [i + 1, i + 2]
    found = kth_smallest(values, "_v", wanted, n=n)
    low = float(found[i + 1])
    if len(wanted) == 1:
        return low
    return low + frac * (float(found[i + 2]) - low)


def as_of_step(fact: DataFrame) -> int | None:
    """Largest step of the fact table; the features are a snapshot at that day."""
    return fact.agg(F.max("step")).first()[0]


def activity_legs(fact: DataFrame, accounts: DataFrame, cfg: LedgerConfig, fact_rows: int | None = None,
                  packed: bool = False) -> DataFrame:
    """Two legs per fact: OUT for the origin's customer, IN for the destination's.

    Each side is joined to the account dimension once; the destination join is
    skew-safe because one merchant can receive a large share of all payments.
    Ids make up most of the rows that are shuffled, so they are packed for it;
    `packed` leaves customer_id so, for a grouping that follows.
    """
    dims = accounts.select(packed_id(F.col("account_id")).alias("account_id"), packed_id(F.col("customer_id")).alias("customer_id"),
                           "account_type")
    origin = dims.select(F.col("account_id").alias("origin_account_id"),
                         F.col("customer_id").alias("origin_customer_id"),
                         F.col("account_type").alias("origin_type"))
    destination = dims.select(F.col("account_id").alias("destination_account_id"),
                              F.col("customer_id").alias("destination_customer_id"),
                              F.col("account_type").alias("destination_type"))
    base = fact.select("source_hash", "step", "amount", "isFraud", "origin_account_id", "destination_account_id")
    heavy = heavy_keys_of_columns(base, ["origin_account_id", "destination_account_id"], total_rows=fact_rows)
    heavy = {side: [packed_id(F.lit(key)) for key in keys] for side, keys in heavy.items()}
    base = base.withColumns({side: packed_id(F.col(side)) for side in heavy})
    with_origin = skew_safe_join(base, origin, "origin_account_id", "origin_account_id",
                                 heavy=heavy["origin_account_id"])
    both = skew_safe_join(with_origin, destination, "destination_account_id", "destination_account_id",
                          heavy=heavy["destination_account_id"])
    legs = F.array(
        F.struct(F.col("origin_customer_id").alias("customer_id"), F.lit("OUT").alias("direction"),
                 F.col("destination_type").alias("counterparty_type")),
        F.struct(F.col("destination_customer_id").alias("customer_id"), F.lit("IN").alias("direction"),
                 F.col("origin_type").alias("counterparty_type")))
    exploded = both.select("source_hash", "step", "amount", "isFraud", F.inline(legs))
    customer = F.col("customer_id") if packed else unpacked_id(F.col("customer_id")).alias("customer_id")
    return exploded.select(customer, "source_hash", step_to_date(F.col("step"), cfg.epoch).alias("txn_date"),
                           "amount", "isFraud", "direction", "counterparty_type")


def leg_sums(hv_amount) -> list[Column]:
    """Sums over a customer's legs that hold whatever the day of the snapshot; sums of parts add up to those of the whole."""
    amount = F.col("amount")
    high_value = F.count_if(amount >= F.lit(hv_amount)) if hv_amount is not None else F.lit(0).cast("long")
    return [
        F.max("txn_date").alias("last_date"),
        F.count(F.lit(1)).alias("frequency"),
        F.sum(amount).alias("value"),
        F.count_if(F.col("isFraud") == 1).alias("fraud_legs"),
        high_value.alias("high_legs"),
        F.count_if(F.col("counterparty_type") == "MERCHANT").alias("merchant_legs"),
        F.sum(F.when(F.col("direction") == "IN", amount).otherwise(F.lit(0))).alias("received"),
        F.sum(F.when(F.col("direction") == "OUT", amount).otherwise(F.lit(0))).alias("sent"),
    ]


def window_counts(as_of: dt.date, cfg: LedgerConfig) -> list[Column]:
    """A customer's legs in the short and the long window that end at the snapshot."""
    return [F.count_if(F.col("txn_date") >= F.date_sub(F.lit(as_of), days)).alias(name)
            for days, name in ((cfg.short_window_days, "txns_7d"), (cfg.long_window_days, "txns_30d"))]


def features_of_sums(sums: DataFrame, as_of: dt.date, *more: str) -> DataFrame:
    """The feature mart from one row of `leg_sums`, txns_7d and txns_30d per customer; `more` columns are added as they are."""
    as_of_lit = F.lit(as_of)
    mart = sums.select(
        "customer_id",
        F.datediff(as_of_lit, F.col("last_date")).cast("int").alias("recency_days"),
        F.col("frequency").cast("long").alias("frequency"),
        F.col("value").cast(TOTAL).alias("monetary"),
        quotient(F.col("value"), F.col("frequency"), 2, 18).cast(MONEY).alias("avg_txn_amount"),
        count_ratio(F.col("fraud_legs"), F.col("frequency")).cast(RATIO).alias("fraud_rate"),
        count_ratio(F.col("high_legs"), F.col("frequency")).cast(RATIO).alias("high_value_ratio"),
        count_ratio(F.col("merchant_legs"), F.col("frequency")).cast(RATIO).alias("merchant_exposure_ratio"),
        F.col("txns_7d").cast("long").alias("txns_7d"),
        F.col("txns_30d").cast("long").alias("txns_30d"),
        count_ratio(F.col("txns_7d"), F.col("txns_30d")).cast(RATIO).alias("velocity_7d_30d_ratio"),
        (F.col("received") - F.col("sent")).cast(TOTAL).alias("net_flow"),
        as_of_lit.alias("as_of_date"),
        *more,
    )
    return mart.select(*FEATURE_COLUMNS, *more)


def customer_features(legs: DataFrame, as_of: dt.date, hv_amount, cfg: LedgerConfig) -> DataFrame:
    """The 13-column feature mart: one grouped aggregate over the legs, pre-aggregated per task."""
    return features_of_sums(legs.groupBy("customer_id").agg(*leg_sums(hv_amount), *window_counts(as_of, cfg)), as_of)


def build_features(fact: DataFrame, accounts: DataFrame, cfg: LedgerConfig,
                   hv_amount=None, use_threshold: bool = True) -> tuple[DataFrame, dict]:
    """Feature mart from the fact and account tables, plus the two scalars it used."""
    stats = fact.agg(F.count(F.lit(1)).alias("n"), F.max("step").alias("last")).first()
    n, last = int(stats["n"]), stats["last"]
    as_of = cfg.epoch + dt.timedelta(days=int(last)) if last is not None else cfg.epoch
    if use_threshold and hv_amount is None:
        hv_amount = high_value_threshold(fact, cfg, n)
    legs = activity_legs(fact, accounts, cfg, fact_rows=n, packed=True)
    mart = customer_features(legs, as_of, hv_amount, cfg).withColumn("customer_id", unpacked_id(F.col("customer_id")))
    return mart, {"as_of_date": as_of, "hv_amount": hv_amount,
                                                           "fact_rows": n}
