"""Stage 2: customer and account dimensions, the transaction fact, and integrity audits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerworks.config import LedgerConfig, RunContext
from ledgerworks.functions.hashing import account_id, customer_id
from ledgerworks.functions.rules import party_type
from ledgerworks.operators.checks import may_repeat

ACCOUNT_STATUSES = ("ACTIVE", "INACTIVE")


def run_timestamp(ctx: RunContext):
    return F.lit(ctx.run_ts.isoformat(sep=" ")).cast("timestamp_ntz")


def party_open_step(staging: DataFrame) -> DataFrame:
    """(party_ref, open_step): each sender or receiver with the first step it appears in.

    One explode and one grouped minimum, pre-aggregated per task, so the hot
    merchant contributes one row per task to the shuffle.
    """
    sides = staging.select(F.explode(F.array("nameOrig", "nameDest")).alias("party_ref"), "step")
    return sides.groupBy("party_ref").agg(F.min("step").alias("open_step"))


def party_universe(staging: DataFrame) -> DataFrame:
    """Distinct senders and receivers."""
    return party_open_step(staging).select("party_ref")


def dim_customer_from_parties(parties: DataFrame, ctx: RunContext) -> DataFrame:
    name = F.col("party_ref")
    return parties.select(
        customer_id(name).alias("customer_id"),
        name.alias("external_party_ref"),
        party_type(name, "RETAIL", ctx.config).alias("customer_type"),
        F.lit(ctx.source_system).alias("source_system"),
        run_timestamp(ctx).alias("created_at"),
    )


def dim_account_from_parties(parties: DataFrame, ctx: RunContext) -> DataFrame:
    name = F.col("party_ref")
    return parties.select(
        account_id(name).alias("account_id"),
        name.alias("account_number"),
        customer_id(name).alias("customer_id"),
        party_type(name, "CUSTOMER", ctx.config).alias("account_type"),
        F.lit("ACTIVE").alias("account_status"),
        F.col("open_step").cast("int").alias("open_step"),
        run_timestamp(ctx).alias("created_at"),
    )


def dim_customer(staging: DataFrame, ctx: RunContext) -> DataFrame:
    return dim_customer_from_parties(party_open_step(staging), ctx)


def dim_account(staging: DataFrame, ctx: RunContext) -> DataFrame:
    return dim_account_from_parties(party_open_step(staging), ctx)


def fact_transaction(staging: DataFrame, ctx: RunContext) -> DataFrame:
    """One fact per staged row; party names become account ids computed from the names."""
    return staging.select(
        F.col("transaction_id").alias("transaction_sk"),
        "source_hash", "step",
        F.col("type").alias("transaction_type"),
        "amount",
        account_id(F.col("nameOrig")).alias("origin_account_id"),
        account_id(F.col("nameDest")).alias("destination_account_id"),
        "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest",
        "isFraud", "isFlaggedFraud",
        run_timestamp(ctx).alias("created_at"),
    )


def insert_if_absent(new: DataFrame, existing: DataFrame, key: str | Sequence[str]) -> DataFrame:
    """Rows of `new` whose natural key `existing` lacks: the rows an idempotent load appends."""
    keys = [key] if isinstance(key, str) else list(key)
    return new.join(existing.select(*keys).distinct(), keys, "left_anti")


# --- audits ---------------------------------------------------------------------------------

def key_uniqueness_audit(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """(table_name, key_column, key_value, n) for key values that repeat, plus one row for NULL keys.

    Only columns in which a hash of the values repeats are grouped by the values themselves.
    """
    columns = [(table, df, key) for table, (df, keys) in tables.items() for key in keys]
    parts = []
    for (table, df, key), suspect in zip(columns, may_repeat([(df, key) for _, df, key in columns])):
        counted = df.groupBy(F.col(key).alias("_k")).count()
        bad = counted.where((F.col("count") > 1) | F.col("_k").isNull() if suspect else F.lit(False))
        parts.append(bad.select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                                F.col("_k").cast("string").alias("key_value"),
                                F.col("count").cast("long").alias("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def foreign_key_audit(relations: Sequence[tuple[str, DataFrame, str, DataFrame, str]]) -> DataFrame:
    """(relation, key_value, n) for non-NULL child values with no parent row.

    Child values are counted first, so the anti-join sees each value once.
    """
    parts = []
    for relation, child, child_key, parent, parent_key in relations:
        counted = child.where(F.col(child_key).isNotNull()).groupBy(F.col(child_key).alias("_k")).count()
        parents = parent.select(F.col(parent_key).alias("_k")).distinct()
        orphans = counted.join(parents, "_k", "left_anti")
        parts.append(orphans.select(F.lit(relation).alias("relation"), F.col("_k").cast("string").alias("key_value"),
                                    F.col("count").cast("long").alias("n")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


DomainRule = tuple[str, str, object]


def domain_audit(tables: dict[str, tuple[DataFrame, Sequence[DomainRule]]]) -> DataFrame:
    """(table_name, column_name, rule, violations) per rule; zero counts are kept.

    Rules are ("not_null", col, None), ("in_set", col, values), ("max_length", col, n)
    and ("exact_length", col, n). NULLs break only not_null. One aggregate per table.
    """
    parts = []
    for table, (df, rules) in tables.items():
        aggs, labels = [], []
        for i, (rule, column, arg) in enumerate(rules):
            c = F.col(column)
            if rule == "not_null":
                bad = c.isNull()
            elif rule == "in_set":
                bad = c.isNotNull() & ~c.isin(*arg)
            elif rule == "max_length":
                bad = c.isNotNull() & (F.char_length(c) > arg)
            elif rule == "exact_length":
                bad = c.isNotNull() & (F.char_length(c) != arg)
            else:
                raise ValueError(f"unknown domain rule {rule}")
            aggs.append(F.count_if(bad).cast("long").alias(f"r{i}"))
            labels.append((column, rule))
        counts = df.agg(*aggs)
        stack = ", ".join(f"'{col}', '{rule}', r{i}" for i, (col, rule) in enumerate(labels))
        parts.append(counts.selectExpr(f"stack({len(labels)}, {stack}) as (column_name, rule, violations)")
                     .select(F.lit(table).alias("table_name"), "column_name", "rule", "violations"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def star_domain_rules(cfg: LedgerConfig, staging_cols, customer_cols, account_cols, fact_cols):
    """Domain rules of staging and the star: required columns, label sets, text lengths."""
    types = cfg.debit_types + (cfg.credit_type,)
    staging = [("not_null", c, None) for c in staging_cols] + [
        ("in_set", "type", types), ("in_set", "isFraud", (0, 1)), ("in_set", "isFlaggedFraud", (0, 1)),
        ("max_length", "type", cfg.type_max_length), ("max_length", "nameOrig", cfg.name_max_length),
        ("max_length", "nameDest", cfg.name_max_length)]
    customer = [("not_null", c, None) for c in customer_cols] + [
        ("in_set", "customer_type", ("RETAIL", "MERCHANT", "UNKNOWN")),
        ("max_length", "external_party_ref", cfg.name_max_length), ("exact_length", "customer_id", 19)]
    account = [("not_null", c, None) for c in account_cols if c != "open_step"] + [
        ("in_set", "account_type", ("CUSTOMER", "MERCHANT", "UNKNOWN")),
        ("in_set", "account_status", ACCOUNT_STATUSES),
        ("max_length", "account_number", cfg.name_max_length), ("exact_length", "account_id", 19),
        ("exact_length", "customer_id", 19)]
    fact = [("not_null", c, None) for c in fact_cols] + [("in_set", "transaction_type", types)]
    return staging, customer, account, fact
