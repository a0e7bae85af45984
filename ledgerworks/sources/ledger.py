"""Readers of ledger deliveries: typed Parquet, text (CSV-typed) tables and CSV files."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from ledgerworks.operators.clean import coerce_ledger_text
from ledgerworks.schema import LEDGER_COLUMNS, LEDGER_SCHEMA, LEDGER_TEXT_SCHEMA
from ledgerworks.sources.export import read_csv


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """A typed ledger delivery, columns in ledger order."""
    return spark.read.parquet(path).select(*LEDGER_COLUMNS)


def read_ledger_text(spark: SparkSession, path: str) -> DataFrame:
    """A ledger whose 11 columns are text, typed with the ledger schema; junk numbers become NULL."""
    text = spark.read.parquet(path).select(*LEDGER_COLUMNS)
    return coerce_ledger_text(text)


def csv_load_typed(spark: SparkSession, path: str) -> DataFrame:
    """An 11-column, comma-separated, double-quoted CSV with one header line, read with the ledger schema.

    Every field is read as text first, as it was written, line breaks included, and then parsed leniently. So a junk
    numeral becomes NULL instead of failing the read, and so do the missing fields of a short line.
    """
    return coerce_ledger_text(read_csv(spark, path, LEDGER_TEXT_SCHEMA, mode="PERMISSIVE"))


def source_fallback(spark: SparkSession, readers) -> tuple[str, DataFrame]:
    """Return (name, frame) of the first source that exists; other read errors are raised.

    `readers` is a sequence of (name, callable returning a DataFrame). Only a
    missing path moves on to the next source.
    """
    last = None
    for name, reader in readers:
        try:
            df = reader()
            df.schema
            return name, df
        except AnalysisException as exc:
            if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
                last = exc
                continue
            raise
    raise FileNotFoundError(f"none of the sources exists: {[n for n, _ in readers]}") from last


__all__ = ["LEDGER_SCHEMA", "read_ledger", "read_ledger_text", "csv_load_typed",
           "source_fallback", "table_path"]
