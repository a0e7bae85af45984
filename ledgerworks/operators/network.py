"""Groups of nodes that links tie together, in graphs too large for one machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.schema import TOTAL


def connected_components(links: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The smallest node that each linked node can reach, as (node, component).

    `links` has two columns of node ids; their order, repeats and loops don't matter. Every round ties each node's
    neighbours to the smallest of them, first the larger neighbours, then the smaller ones, until all hang on
    their component's smallest node. `write` stores a frame on shared storage and reads it back, so that a
    round starts from a table instead of all rounds before it.
    """
    a, b = links.columns
    edges = write(links.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct())
    state = None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "to"))).first()
        if mark == state:
            break
        state = mark
        both = edges.union(edges.select("to", "node"))
        least = both.groupBy("node").agg(F.min("to").alias("low"))
        larger = both.join(least, "node").where(F.col("to") > F.col("node")).select(
            F.col("to").alias("node"), F.least("low", "node").alias("to")).distinct()
        least = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(least, "node").where(F.col("to") != F.col("low")).select(
            F.col("to").alias("node"), F.col("low").alias("to"))
        edges = write(smaller.union(least).distinct())
    return edges.select("node", F.col("to").alias("component")).union(edges.select("to", "to").distinct())


def transfer_rings(fact: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Accounts tied together by transfers, with the size, value and fraud of their ring.

    Transfers are first added up per pair of accounts, so repeated ones cost a single link.
    """
    pairs = write(fact.where(F.col("transaction_type") == "TRANSFER").groupBy(
        F.least("origin_account_id", "destination_account_id").alias("low"),
        F.greatest("origin_account_id", "destination_account_id").alias("high")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("amount").alias("_value"), F.count_if(F.col("isFraud") == 1).alias("_fraud")))
    members = write(connected_components(pairs.select("low", "high"), write))
    totals = pairs.join(members, F.col("low") == F.col("node")).groupBy("component").agg(
        F.sum("_n").alias("ring_transfers"), F.sum("_value").cast(TOTAL).alias("ring_value"),
        F.sum("_fraud").alias("ring_fraud"))
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("ring_accounts"))
    return members.join(sizes.join(totals, "component"), "component").select(
        F.col("node").alias("account_id"), F.col("component").alias("ring_id"), "ring_accounts", "ring_transfers",
        "ring_value", "ring_fraud")


def fraud_trail(fact: DataFrame, write: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Accounts that money of a known fraud may have reached, since when, and what came in and went out.

    A trail starts with a fraud and goes on with whatever its receiver sends on the same day or later. Each round follows
    only accounts that were reached for the first time, or earlier than known, until there are none. Repeated
    payments between two accounts on one day cost a single link.
    """
    links = write(fact.groupBy(F.col("origin_account_id").alias("account_id"), F.col("destination_account_id").alias("to"), "step")
                  .agg(F.count_if(F.col("isFraud") == 1).alias("frauds")))
    reached = write(links.where("frauds > 0").groupBy(F.col("to").alias("account_id")).agg(F.min("step").alias("reached_step"))
                    .withColumn("is_new", F.lit(True)))
    while not reached.where("is_new").isEmpty():
        onward = (links.join(reached.where("is_new"), "account_id").where(F.col("step") >= F.col("reached_step"))
                  .groupBy(F.col("to").alias("account_id")).agg(F.min("step").alias("reached_step")))
        known = F.min(F.when(F.col("known"), F.col("reached_step")))
        reached = write(reached.select("account_id", "reached_step", F.lit(True).alias("known"))
                        .union(onward.withColumn("known", F.lit(False))).groupBy("account_id").agg(
                            F.min("reached_step").alias("reached_step"),
                            (known.isNull() | (F.min("reached_step") < known)).alias("is_new")))
    reached = reached.drop("is_new")
    sent = fact.select(F.col("origin_account_id").alias("account_id"), F.col("destination_account_id").alias("to"), "step", "amount",
                       (F.col("isFraud") == 1).alias("fraud")).join(reached, "account_id", "left")
    sent = sent.withColumn("later", F.coalesce(F.col("step") >= F.col("reached_step"), F.lit(False))).where("fraud or later")
    received = sent.groupBy(F.col("to").alias("account_id")).agg(F.count_if("fraud").alias("fraud_received"),
                                                                  F.sum("amount").cast(TOTAL).alias("traced_in"))
    out = sent.where("later").groupBy("account_id").agg(F.sum("amount").alias("out"))
    return reached.join(received, "account_id").join(out, "account_id", "left").select(
        "account_id", "reached_step", "fraud_received", "traced_in",
        F.coalesce("out", F.lit(0)).cast(TOTAL).alias("traced_out"))
