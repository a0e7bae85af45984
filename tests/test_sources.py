"""Readers, fallbacks and column resolution: round trips through fresh folders and clear failures."""

from __future__ import annotations

import pytest

from ledgerworks.operators import explore, model
from ledgerworks.plans import jobs
from ledgerworks.schema import LEDGER_COLUMNS
from ledgerworks.sources.inferred import column_report, csv_load_inferred
from ledgerworks.sources.ledger import (csv_load_typed, read_ledger_text, source_fallback,
                                        table_path)
from ledgerworks.sources.tables import TableStore


def test_csv_typed_load_equals_text_table(spark, sf0001, scratch):
    text = spark.read.parquet(table_path(sf0001, "ledger_text")).select(*LEDGER_COLUMNS)
    folder = f"{scratch}/ledger_csv"
    (text.write.option("header", True).option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(folder))
    loaded = csv_load_typed(spark, folder)
    want = read_ledger_text(spark, table_path(sf0001, "ledger_text"))
    assert loaded.schema == want.schema
    assert sorted(map(tuple, loaded.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_csv_inferred_load_types_columns(spark, sf0001, scratch):
    staging = jobs.ledger_stage_split(spark, sf0001).select("transaction_id", "step", "amount", "type")
    folder = f"{scratch}/staging_csv"
    staging.write.option("header", True).csv(folder)
    loaded = csv_load_inferred(spark, folder)
    types = dict(loaded.dtypes)
    assert types["transaction_id"] in ("int", "bigint") and types["amount"] == "double"
    assert loaded.count() == staging.count()


def test_fallback_reads_fact_when_staging_is_missing(spark, sf0001, scratch):
    built = jobs.built_store(spark, sf0001)
    store = TableStore(spark, scratch)
    store.write(built.read("fact_transaction"), "fact_transaction")
    resolved = jobs.resolved_transactions(spark, store)
    assert "type" in resolved.columns and "transaction_type" not in resolved.columns
    assert resolved.count() == built.read("fact_transaction").count()


def test_fallback_raises_other_errors(spark, scratch):
    def broken():
        raise ValueError("not a missing path")
    with pytest.raises(ValueError):
        source_fallback(spark, [("x", broken)])
    with pytest.raises(FileNotFoundError):
        source_fallback(spark, [("x", lambda: spark.read.parquet(f"{scratch}/nothing_here"))])


def test_resolve_columns_fails_clearly(spark):
    df = spark.createDataFrame([(1, "PAYMENT")], "a int, kind string")
    with pytest.raises(explore.MissingColumnError, match="type"):
        explore.resolve_columns(df, jobs.TYPE_ALIASES, ("isFraud",))
    with pytest.raises(explore.MissingColumnError, match="isFraud"):
        explore.resolve_columns(df.withColumnRenamed("kind", "type"), jobs.TYPE_ALIASES, ("isFraud",))


def test_insert_if_absent_keeps_only_new_keys(spark):
    existing = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    new = spark.createDataFrame([("b", 20), ("c", 30), ("c", 31)], "k string, v int")
    assert sorted(tuple(r) for r in model.insert_if_absent(new, existing, "k").collect()) == [("c", 30), ("c", 31)]


def test_segment_backfill_takes_monetary_from_features(spark):
    segments = spark.createDataFrame([("CU_1", "DORMANT", "LOW"), ("CU_2", "PREMIER", "HIGH")],
                                     "customer_id string, segment_label string, risk_band string")
    feats = spark.createDataFrame([("CU_1", 5)], "customer_id string, monetary int")
    got = {r["customer_id"]: r["monetary"] for r in explore.segment_backfill(segments, feats).collect()}
    assert got == {"CU_1": 5, "CU_2": None}


def test_csv_export_round_trip_is_exact(spark, sf0001, scratch):
    from ledgerworks.sources import export
    store = jobs.built_store(spark, sf0001)
    names = ["staging_transactions_rejects", "mart_customer_segments", "dim_account"]
    tables = {n: store.read(n) for n in names}
    counts = {r["table_name"]: r["row_count"] for r in export.csv_export(spark, tables, scratch).collect()}
    for name, df in tables.items():
        back = export.read_csv(spark, f"{scratch}/{name}", df.schema)
        assert counts[name] == df.count()
        assert sorted(map(tuple, back.collect()), key=repr) == sorted(map(tuple, df.collect()), key=repr)


def test_inferred_csv_keeps_quotes_line_breaks_and_backslashes(spark, scratch):
    """Rows made up for the test, written by hand as other programs do."""
    with open(f"{scratch}/odd.csv", "w", encoding="utf-8") as f:
        f.write('id,amount,at,note,none\n1,1.5,2024-01-02 03:04:05,"a ""quoted"", text\nof two lines\\",\n'
                '+2,NaN,2024-01-02 03:04:05.250000,"",\n03,-0.0,,C:\\temp\\,\n4,0.0,2024-01-02 03:04:05, 7é ,\n')
    table = csv_load_inferred(spark, f"{scratch}/odd.csv")
    assert [r["note"] for r in table.orderBy("id").collect()] == ['a "quoted", text\nof two lines\\', "", "C:\\temp\\", " 7é "]
    assert sorted(map(tuple, column_report(table).collect())) == [
        (1, "id", "bigint", 4, 0, 4, None), (2, "amount", "double", 4, 0, 3, None), (3, "at", "timestamp_ntz", 3, 1, 2, None),
        (4, "note", "string", 4, 0, 4, 30), (5, "none", "string", 0, 4, 0, None)]


def test_exported_files_stay_small(spark, scratch, monkeypatch):
    """One task reads a whole CSV file back, so a long partition is written as several files."""
    from pathlib import Path

    from ledgerworks.sources import export
    monkeypatch.setattr(export, "ROWS_PER_FILE", 100)
    rows = spark.range(950).coalesce(1)
    counted = export.csv_export(spark, {"numbers": rows}, scratch).first()
    assert counted["row_count"] == 950
    assert len(list(Path(f"{scratch}/numbers").glob("part-*.csv"))) == 10
