"""How much the feature joins, the churn rows and the dashboard's cube move between tasks, and that their figures stay right."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerworks.config import LedgerConfig
from ledgerworks.functions.hashing import account_id, customer_id, packed_id, unpacked_id
from ledgerworks.operators.features import activity_legs
from ledgerworks.operators.learn import churn_dataset
from ledgerworks.operators.reports import dashboard_cube

CFG = LedgerConfig()


def plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def star(spark, facts: list[tuple]):
    """Facts (sender, receiver, step, amount, type) with their accounts; C1 and C1b belong to one customer."""
    rows = spark.createDataFrame(facts, "a string, b string, step int, amount int, transaction_type string")
    fact = rows.select(F.concat("a", "b", "step").alias("source_hash"), "step", F.col("amount").cast("decimal(18,2)").alias("amount"),
                       F.lit(0).alias("isFraud"), account_id(F.col("a")).alias("origin_account_id"),
                       account_id(F.col("b")).alias("destination_account_id"), "transaction_type")
    names = rows.select(F.explode(F.array("a", "b")).alias("name")).distinct()
    accounts = names.select(account_id(F.col("name")).alias("account_id"), customer_id(F.substring("name", 1, 2)).alias("customer_id"),
                            F.when(F.col("name").startswith("M"), "MERCHANT").otherwise("CUSTOMER").alias("account_type"))
    return fact, accounts


def test_packed_ids_are_short_and_come_back(spark):
    texts = ["AC_0123456789ABCDEF", "CU_FFFFFFFFFFFFFFFF", "AC_0123456789abcdef", "éa_01234567890ABC", "C1", " x ", "", None]
    packed = spark.createDataFrame([(t,) for t in texts], "id string").select("id", packed_id(F.col("id")).alias("packed"))
    rows = packed.select("*", unpacked_id(F.col("packed")).alias("back")).collect()
    assert [r["back"] for r in rows] == texts
    assert [len(r["packed"]) for r in rows[:2]] == [11, 11]
    assert len({bytes(r["packed"]) for r in rows[:-1]}) == len(texts) - 1


def test_feature_joins_use_packed_ids(spark):
    fact, accounts = star(spark, [("C1", "M2", 1, 10, "PAYMENT"), ("C3", "C1", 2, 20, "TRANSFER")])
    legs = activity_legs(fact, accounts, CFG, packed=True)
    assert dict(legs.dtypes)["customer_id"] == "binary"
    assert dict(activity_legs(fact, accounts, CFG).dtypes)["customer_id"] == "string"
    assert "unhex" in plan(activity_legs(fact, accounts, CFG)).split("Join", 1)[1]


def test_churn_rows_need_one_pass_over_the_legs(spark):
    legs = spark.createDataFrame(
        [("quiet", dt.date(2020, 1, 1), "IN"), ("quiet", dt.date(2020, 1, 11), "OUT"), ("active", dt.date(2020, 1, 11), "OUT"),
         ("active", dt.date(2020, 3, 1), "IN"), ("later", dt.date(2020, 3, 1), "IN")], "customer_id string, txn_date date, direction string")
    legs = legs.select("*", F.lit(5).cast("decimal(18,2)").alias("amount"), F.lit(0).alias("isFraud"), F.lit("CUSTOMER").alias("counterparty_type"))
    rows = churn_dataset(legs, dt.date(2020, 2, 20), Decimal(9), CFG, horizon_days=30)
    assert "Join" not in plan(rows)
    found = {r["customer_id"]: r for r in rows.collect()}
    assert {c: (r["churned"], r["frequency"], r["monetary"], r["tenure_days"], r["in_share"]) for c, r in found.items()} == {
        "quiet": (1, 2.0, 10.0, 20.0, 0.5), "active": (0, 1.0, 5.0, 10.0, 0.0)}


def test_cube_counts_senders_without_a_copy_of_each_per_subtotal(spark):
    fact, accounts = star(spark, [("C1", "M2", 1, 10, "PAYMENT"), ("C1b", "M2", 2, 10, "PAYMENT"), ("C1", "M2", 40, 10, "PAYMENT"),
                                  ("C1", "C3", 40, 10, "TRANSFER"), ("C3", "C1", 1, 10, "TRANSFER")])
    segments = accounts.select("customer_id", F.lit("LOYAL").alias("segment_label")).distinct()
    cube = dashboard_cube(fact, accounts, segments, CFG)
    expand = next(line for line in plan(cube).splitlines() if "Expand" in line)
    assert "customer_id" not in expand
    counts = {(r["month_start"], r["transaction_type"]): r["active_customers"] for r in cube.where("segment_label = 'ALL'").collect()}
    january, february = sorted({month for month, _ in counts} - {"ALL"})
    assert counts == {(january, "PAYMENT"): 1, (january, "TRANSFER"): 1, (february, "PAYMENT"): 1, (february, "TRANSFER"): 1,
                      (january, "ALL"): 2, (february, "ALL"): 1, ("ALL", "PAYMENT"): 1, ("ALL", "TRANSFER"): 2, ("ALL", "ALL"): 2}
