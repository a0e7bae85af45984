"""Column helpers against brute force: exact half-up quotients, money text, lenient number parsing."""

from __future__ import annotations

import random
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerworks.functions.money import count_ratio, money_text, quotient, to_money
from ledgerworks.functions.parse import parse_double, parse_whole


def _half_up(num: Decimal, den: Decimal, scale: int) -> Decimal:
    q = (abs(num) / abs(den)).quantize(Decimal(1).scaleb(-scale), rounding=ROUND_HALF_UP) if den else None
    if q is None:
        return None
    return -q if (num < 0) != (den < 0) and q != 0 else q


def test_quotient_matches_decimal_rounding(spark):
    rnd = random.Random(5)
    rows = [(Decimal(rnd.randint(-10**9, 10**9)) / 100, Decimal(rnd.randint(-5000, 5000)) / 100) for _ in range(400)]
    rows += [(Decimal("1.00"), Decimal("8.00")), (Decimal("0.05"), Decimal("0.08")), (Decimal("-2.50"), Decimal("4.00"))]
    df = spark.createDataFrame(rows, "a decimal(18,2), b decimal(18,2)")
    got = df.select("a", "b", quotient(F.col("a"), F.col("b"), 6, 18).alias("q"),
                    quotient(F.col("a"), F.col("b"), 2, 18).alias("q2")).collect()
    for r in got:
        with_ctx = Decimal(str(r["a"])), Decimal(str(r["b"]))
        assert r["q"] == _half_up(*with_ctx, 6)
        assert r["q2"] == _half_up(*with_ctx, 2)


def test_count_ratio_half_up(spark):
    rows = [(n, d) for d in range(1, 40) for n in range(0, d + 1)]
    df = spark.createDataFrame(rows, "n long, d long")
    for r in df.select("n", "d", count_ratio(F.col("n"), F.col("d")).alias("q")).collect():
        assert r["q"] == _half_up(Decimal(r["n"]), Decimal(r["d"]), 6)
    zero = spark.createDataFrame([(0, 0)], "n long, d long").select(count_ratio(F.col("n"), F.col("d"))).first()[0]
    assert zero is None


def test_money_rounds_half_up_from_short_text(spark):
    values = [1.005, 2.675, 0.125, -2.675, 1e7, 123456789.125, 5e-7, 0.1 * 3, 1e20, None]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.select(to_money(F.col("x")).alias("m"), money_text(F.col("x")).alias("t")).collect()
    assert [str(r["m"]) if r["m"] is not None else None for r in got] == [
        "1.01", "2.68", "0.13", "-2.68", "10000000.00", "123456789.13", "0.00", "0.30", None, None]
    assert [r["t"] for r in got] == ["1.01", "2.68", "0.13", "-2.68", "10000000.00", "123456789.13", "0.00", "0.30",
                                     "100000000000000000000.00", ""]


def test_money_matches_short_text_rounding_on_ledger(spark, sf001):
    raw = spark.read.parquet(f"{sf001}/ledger_raw.parquet")
    cols = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
    values = raw.select(F.explode(F.array(*cols)).alias("x")).where("x is not null").distinct()
    for r in values.select("x", money_text(F.col("x")).alias("t")).collect():
        want = Decimal(repr(r["x"])).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        assert Decimal(r["t"]) == want, r


@pytest.mark.parametrize("text,double,whole", [
    ("181.0", 181.0, 181), ("0", 0.0, 0), ("1864.28", 1864.28, None), ("17.5", 17.5, None), (" 42 ", 42.0, 42),
    ("1e3", 1000.0, 1000), ("abc", None, None), ("NaN", None, None), ("inf", None, None), ("-Infinity", None, None),
    ("N/A", None, None), ("", None, None), ("   ", None, None), ("1,234.50", None, None), ("12.5.1", None, None),
    ("$250.00", None, None), ("7 500", None, None), ("0x1A", None, None), ("٤٢", None, None),
    ("1e20", 1e20, None), ("1e400", None, None), ("-3", -3.0, -3), (".5", 0.5, None), ("+7.", 7.0, 7),
    (None, None, None),
])
def test_parse_numbers(spark, text, double, whole):
    df = spark.createDataFrame([(text,)], "s string")
    row = df.select(parse_double(F.col("s")).alias("d"), parse_whole(F.col("s"), "int").alias("w")).first()
    assert row["d"] == double
    assert row["w"] == whole


def test_tiny_fractions_are_no_whole_numbers(spark):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from ledgerworks.functions.parse import parse_whole
    want = {"1e-30": None, "17.0000000000000000001": None, "17.000": 17, "1e3": 1000, "1.5e1": 15, "1700e-2": 17, "0.0e-9": 0, "17.5": None}
    rows = spark.createDataFrame([(t,) for t in want], "t string").select("t", parse_whole(F.col("t"), T.IntegerType()).alias("n"))
    assert {r["t"]: r["n"] for r in rows.collect()} == want


def test_row_keys_tell_rows_apart(spark):
    from ledgerworks.functions.hashing import row_keys
    rows = [(1.0, None, "a"), (None, 1.0, "a"), (1.0, 0.0, "a"), (1.0, 0.001, "a"), (1.0, None, None), (1.0, None, ""), (1.0, -0.0, "a")]
    keys = [tuple(r) for r in spark.createDataFrame(rows, "x double, y double, z string").coalesce(1).select(*row_keys(("x", "y", "z"))).collect()]
    assert keys[-1] == keys[2]
    assert len(set(keys)) == len(rows) - 1
    assert all(len({k[i] for k in keys}) == len(rows) - 1 for i in (0, 1))
