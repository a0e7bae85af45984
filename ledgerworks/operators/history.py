"""What came before: the history of each transaction's parties, and how late the lines of a delivery arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerworks.functions.money import count_ratio
from ledgerworks.schema import RATIO, TOTAL

#: Lines are compared in order within blocks of 2^20 line numbers. The numbers are unique, which bounds a block.
BLOCK_BITS = 20


def transaction_history(fact: DataFrame, short_days: int = 7, long_days: int = 30) -> DataFrame:
    """Features of each fact from the facts of earlier days only, so a model can't look ahead.

    The windows run over one row per party and day. A party with a large share of all facts thus has no more
    rows in its window than there are days.
    """
    sender, receiver = "origin_account_id", "destination_account_id"

    def earlier(party: str, days: int) -> Window:
        return Window.partitionBy(party).orderBy("step").rangeBetween(-days, -1)

    sent = fact.groupBy(sender, "step").agg(F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_value"))
    sent = sent.select(
        sender, "step",
        F.coalesce(F.sum("_n").over(earlier(sender, short_days)), F.lit(0)).alias("sent_7d"),
        F.coalesce(F.sum("_n").over(earlier(sender, long_days)), F.lit(0)).alias("sent_30d"),
        F.coalesce(F.sum("_value").over(earlier(sender, long_days)), F.lit(0)).cast(TOTAL).alias("sent_value_30d"),
        (F.col("step") - F.lag("step").over(Window.partitionBy(sender).orderBy("step"))).cast("long")
        .alias("days_since_sent"))
    received = fact.groupBy(receiver, "step").agg(F.count(F.lit(1)).alias("_n")).select(
        receiver, "step", F.coalesce(F.sum("_n").over(earlier(receiver, long_days)), F.lit(0)).alias("received_30d"))
    pairs = fact.groupBy(sender, receiver).agg(F.min("step").alias("_first"))
    return (fact.select("source_hash", "isFraud", "step", sender, receiver)
            .join(sent, [sender, "step"]).join(pairs, [sender, receiver]).join(received, [receiver, "step"])
            .select("source_hash", "isFraud", "sent_7d", "sent_30d", "sent_value_30d", "days_since_sent",
                    (F.col("_first") == F.col("step")).alias("new_receiver"), "received_30d"))


def late_arrivals(feed: DataFrame) -> DataFrame:
    """Per delivery and lag: the lines that many days behind the newest day seen, and what a window would lose.

    The newest day before a block of lines comes from the maxima of earlier blocks, so no task
    sorts a whole delivery. Lines without a step are left out.
    """
    lines = feed.where(F.col("step").isNotNull()).select(
        "delivery_id", F.shiftright("line_id", BLOCK_BITS).alias("_block"), "line_id", F.col("step").cast("long"))
    before = Window.partitionBy("delivery_id").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    newest = lines.groupBy("delivery_id", "_block").agg(F.max("step").alias("_top")).select(
        "delivery_id", "_block", F.max("_top").over(before).alias("_earlier"))
    so_far = Window.partitionBy("delivery_id", "_block").orderBy("line_id").rowsBetween(Window.unboundedPreceding, 0)
    lag = F.greatest("_earlier", F.max("step").over(so_far)) - F.col("step")
    lags = (lines.join(newest, ["delivery_id", "_block"]).select("delivery_id", lag.alias("lag_days"))
            .groupBy("delivery_id", "lag_days").agg(F.count(F.lit(1)).alias("row_count")))
    every = F.sum("row_count").over(Window.partitionBy("delivery_id"))
    kept = F.sum("row_count").over(Window.partitionBy("delivery_id").orderBy("lag_days"))
    return lags.select("delivery_id", "lag_days", "row_count", (every - kept).alias("lost_rows"),
                       count_ratio(kept, every).cast(RATIO).alias("kept_share"))
