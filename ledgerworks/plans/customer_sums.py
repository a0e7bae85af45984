"""Customer features that follow deliveries: sums per customer are stored load by load and merge into the mart.

Most figures of a customer are sums, so those of a new load are simply added. Three depend on all facts:

- The high-value threshold moves. Stored counts per range of amounts tell in which narrow range it lies, so only facts
  of that range are read to find it. Then only older facts between the last threshold and the new one change sides.
- The windows of the last days move with the newest day. It never goes back, so a load keeps only days near its end.
- Recency follows from the last day of each customer.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerworks.config import LedgerConfig
from ledgerworks.operators.features import activity_legs, features_of_sums, leg_sums, tile_start_position
from ledgerworks.operators.ranking import kth_smallest
from ledgerworks.sources.tables import TableStore

SUMS, DAYS, AMOUNTS, LOADS = "customer_sums", "customer_recent_days", "amount_counts", "customer_sum_loads"
SCHEMAS = {
    SUMS: "customer_id string, last_date date, frequency long, value decimal(28,2), fraud_legs long, high_legs long, "
          "merchant_legs long, received decimal(28,2), sent decimal(28,2), load int",
    DAYS: "customer_id string, txn_date date, legs long, load int",
    AMOUNTS: "low long, high long, facts long, load int",
    LOADS: "identity string, last_step int, threshold decimal(18,2), load int",
}
#: Leading binary digits of an amount that its range keeps: a range is at most 1/512 of its amounts wide.
RANGE_DIGITS = 10


@dataclass(frozen=True)
class Load:
    """Facts that were added together: when, as their `created_at` says, and an identity of what was delivered."""

    run_ts: dt.datetime
    identity: str

    @property
    def key(self) -> str:
        return f"{self.run_ts.isoformat()} {self.identity}"


def _amount_counts(facts: DataFrame) -> DataFrame:
    """Facts per range of amounts [low, high) in cents: at most 512 ranges for each power of two."""
    cents = facts.select((F.col("amount") * 100).cast("long").alias("cents"))
    spare = cents.withColumn("spare", F.greatest(F.length(F.bin("cents")) - RANGE_DIGITS, F.lit(0)))
    low = F.expr("shiftleft(shiftright(cents, spare), spare)")
    return spare.groupBy(low.alias("low"), (low + F.expr("shiftleft(1L, spare)")).alias("high")).agg(F.count(F.lit(1)).alias("facts"))


def _from(amount) -> Column:
    """Facts of at least `amount`; without a threshold no fact is high."""
    return F.lit(False) if amount is None else F.col("amount") >= F.lit(amount)


class CustomerSums:
    """The stored sums of one star."""

    def __init__(self, store: TableStore, cfg: LedgerConfig):
        self.store, self.cfg = store, cfg

    def _read(self, name: str) -> DataFrame:
        return self.store.read(name, SCHEMAS[name])

    def _put(self, df: DataFrame, name: str, load: int) -> None:
        """Store a load's part of a table. The first load replaces the table; a repeated one replaces its own part."""
        part = df.withColumn("load", F.lit(load))
        if load:
            self.store.replace_parts(part, name, "load")
        else:
            self.store.write(part, name, by="load")

    def follow(self, loads: list[Load], fact: DataFrame, accounts: DataFrame) -> None:
        """Add the loads that aren't in the sums yet.

        If the stored loads aren't the first of `loads`, the sums start afresh. A load counts once all its parts are stored,
        so one that was stopped halfway is done again.
        """
        known = self._read(LOADS).orderBy("load").collect() if self.store.exists(f"{LOADS}/load=0") else []
        if [row["identity"] for row in known] != [load.key for load in loads[:len(known)]]:
            known = []
        threshold = known[-1]["threshold"] if known else None
        for number, load in list(enumerate(loads))[len(known):]:
            if number == 0:  # from here on the stored loads no longer count
                self.store.write(self.store.spark.createDataFrame([], SCHEMAS[LOADS]), LOADS, by="load")
            threshold = self._add(number, load, threshold, fact, accounts)

    def _add(self, number: int, load: Load, before, fact: DataFrame, accounts: DataFrame):
        """Store the sums of one load and return the high-value threshold after it."""
        loaded_at = F.lit(load.run_ts.isoformat()).cast(fact.schema["created_at"].dataType)
        new, old = fact.where(F.col("created_at") == loaded_at), fact.where(F.col("created_at") < loaded_at)
        self._put(_amount_counts(new), AMOUNTS, number)
        threshold = self._threshold(fact.where(F.col("created_at") <= loaded_at), number)
        legs = activity_legs(new, accounts, self.cfg)
        sums = legs.groupBy("customer_id").agg(*leg_sums(threshold))
        if number and threshold != before:
            sums = sums.unionByName(self._changed_sides(old, accounts, before, threshold), allowMissingColumns=True)
        self._put(sums, SUMS, number)
        last_step = new.agg(F.max("step")).first()[0]
        recent = new.where(F.col("step") >= F.lit(last_step) - self.cfg.long_window_days)
        self._put(activity_legs(recent, accounts, self.cfg).groupBy("customer_id", "txn_date").agg(F.count(F.lit(1)).alias("legs")),
                  DAYS, number)
        done = self.store.spark.createDataFrame([(load.key, last_step, threshold)], "identity string, last_step int, threshold decimal(18,2)")
        self.store.replace_parts(done.withColumn("load", F.lit(number)), LOADS, "load")
        return threshold

    def _date(self, step: int) -> dt.date:
        return self.cfg.epoch + dt.timedelta(days=int(step))

    def _threshold(self, fact: DataFrame, number: int):
        """The high-value threshold over all facts; only those in its range of amounts are read."""
        ranges = self._read(AMOUNTS).where(F.col("load") <= number).groupBy("low", "high").agg(F.sum("facts").alias("facts"))
        counted = sorted(ranges.collect())  # bounded by the ranges that amounts can have, some ten thousand
        place = tile_start_position(sum(row["facts"] for row in counted), self.cfg.hv_tile, self.cfg.hv_tiles)
        if place is None:
            return None
        for low, high, facts in counted:
            if place <= facts:
                break
            place -= facts
        inside = fact.where(F.col("amount").between(*(F.lit(Decimal(cents).scaleb(-2)) for cents in (low, high - 1))))
        return kth_smallest(inside, "amount", [place], n=facts)[place]

    def _changed_sides(self, old: DataFrame, accounts: DataFrame, before, now) -> DataFrame:
        """High-value legs that older facts gain or lose as the threshold moves."""
        falls = before is None or (now is not None and now < before)
        between = _from(now) & ~_from(before) if falls else _from(before) & ~_from(now)
        return activity_legs(old.where(between), accounts, self.cfg).groupBy("customer_id").agg(
            (F.count(F.lit(1)) * (1 if falls else -1)).alias("high_legs"))

    def features(self) -> DataFrame:
        """The feature mart as of the newest day, from one grouping of the stored sums."""
        last_step = self._read(LOADS).agg(F.max("last_step")).first()[0]
        as_of = self._date(last_step or 0)

        def since(days):
            return F.when(F.col("txn_date") >= F.date_sub(F.lit(as_of), days), F.col("legs")).otherwise(0)
        recent = self._read(DAYS).select("customer_id", since(self.cfg.short_window_days).alias("txns_7d"),
                                         since(self.cfg.long_window_days).alias("txns_30d")).where("txns_30d > 0")
        parts = self._read(SUMS).drop("load").unionByName(recent, allowMissingColumns=True)
        added = [c for c in parts.columns if c not in ("customer_id", "last_date")]
        total = parts.groupBy("customer_id").agg(F.max("last_date").alias("last_date"), *(
            F.coalesce(F.sum(c), F.lit(0)).cast(parts.schema[c].dataType).alias(c) for c in added))
        return features_of_sums(total, as_of)
