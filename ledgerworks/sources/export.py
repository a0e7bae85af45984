"""CSV export of the stage tables for notebooks and BI tools, verified by reading each folder back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Spark's CSV writer trims white space around values unless told not to; text must survive as it is.
# NULL is written as an empty field and an empty string as a quoted empty field ("").
CSV_WRITE_OPTIONS = {"header": "true", "quote": '"', "escape": '"', "nullValue": "",
                     "dateFormat": "yyyy-MM-dd", "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
                     "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# On reading, a quoted empty field would otherwise also become NULL; it is read as this marker first.
EMPTY_MARKER = "\u0000\u0001empty\u0001\u0000"
CSV_READ_OPTIONS = {**CSV_WRITE_OPTIONS, "emptyValue": EMPTY_MARKER, "multiLine": "true"}

# A quoted field may hold line breaks, so a file can't be split and one task reads it whole. This keeps files near 100 MB.
ROWS_PER_FILE = 500_000


def write_csv(df: DataFrame, path: str) -> None:
    """One headed CSV folder; NULL is an empty field, an empty string is quoted, decimals keep their scale."""
    writer = df.write.mode("overwrite").option("maxRecordsPerFile", ROWS_PER_FILE)
    for key, value in CSV_WRITE_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(path)


def read_csv(spark: SparkSession, path: str, schema, mode: str = "FAILFAST") -> DataFrame:
    """A folder written by `write_csv`, read with its schema: NULL and empty text come back apart."""
    reader = spark.read.schema(schema)
    for key, value in CSV_READ_OPTIONS.items():
        reader = reader.option(key, value)
    df = reader.option("mode", mode).csv(path)
    return df.select(*[F.when(F.col(f.name) == EMPTY_MARKER, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
                       if f.dataType.typeName() == "string" else F.col(f.name) for f in schema.fields])


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV file or folder with every field as the text it was written as; NULL and empty text come apart."""
    reader = spark.read
    for key, value in CSV_READ_OPTIONS.items():
        reader = reader.option(key, value)
    df = reader.csv(path)
    names = [f"`{c.replace('`', '``')}`" for c in df.columns]
    return df.select(*(F.when(F.col(n) == EMPTY_MARKER, F.lit("")).otherwise(F.col(n)).alias(c) for n, c in zip(names, df.columns)))


def csv_export(spark: SparkSession, tables: dict[str, DataFrame], root: str) -> DataFrame:
    """Write each table to `<root>/<name>`, read it back with its schema and count the rows.

    Returns (table_name, row_count) from the read-back folders; fails if a count isn't the table's own.
    """
    parts, written = [], {}
    for name, df in tables.items():
        path = f"{root.rstrip('/')}/{name}"
        write_csv(df, path)
        written[name] = df.count()
        back = read_csv(spark, path, df.schema)
        parts.append(back.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("long").alias("row_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    read = {r["table_name"]: r["row_count"] for r in out.collect()}
    if read != written:
        raise ValueError(f"rows written and read back differ: {written}, {read}")
    return out
