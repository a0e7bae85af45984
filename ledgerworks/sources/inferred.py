"""CSV files whose columns aren't known beforehand: types follow from all values, text stays as it was written."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerworks.functions.parse import INTEGER_PATTERN, parse_double, stripped
from ledgerworks.sources.export import read_csv_text

TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]{1,6})?$"
SPECIAL_PATTERN = r"(?i)^[+-]?(nan|inf|infinity)$"


def _number(text: Column) -> Column:
    """Text as a double, NaN and infinities included; NULL if it is none."""
    bare = F.lower(stripped(text))
    special = F.when(bare.contains("nan"), float("nan")).when(bare.startswith("-"), float("-inf")).otherwise(float("inf"))
    return F.when(bare.rlike(SPECIAL_PATTERN), special).otherwise(parse_double(text))


#: Types in the order in which they are tried, each with how text becomes it; what fits none stays text.
_PARSERS = {
    "bigint": lambda text: F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint")),
    "double": _number,
    "timestamp_ntz": lambda text: F.when(text.rlike(TIME_PATTERN), text.try_cast("timestamp_ntz")),
}


def _name(column: str) -> Column:
    return F.col(f"`{column.replace('`', '``')}`")


def inferred_types(text: DataFrame) -> list[str]:
    """The first type that all values of each column have, from one pass over the rows; `string` without values."""
    counts = [F.count(_name(c)) for c in text.columns]
    fits = [F.count(parse(_name(c))) for c in text.columns for parse in _PARSERS.values()]
    found = text.agg(*(c.alias(f"c{i}") for i, c in enumerate(counts + fits))).first()
    filled, fitting, kinds = found[:len(counts)], found[len(counts):], list(_PARSERS)
    return [next((kind for k, kind in enumerate(kinds) if n and fitting[i * len(kinds) + k] == n), "string") for i, n in enumerate(filled)]


def csv_load_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV file or folder with the types that its values have; NULL and empty text come apart."""
    text = read_csv_text(spark, path)
    return text.select(*(_PARSERS.get(kind, lambda c: c)(_name(column)).alias(column)
                         for column, kind in zip(text.columns, inferred_types(text))))


def column_report(table: DataFrame) -> DataFrame:
    """(position, column_name, data_type, filled_count, null_count, distinct_count, max_length) per column.

    Values are counted once per task and column before they are shuffled, so a value that fills a column costs no more than another.
    """
    types = [f.dataType.simpleString() for f in table.schema.fields]
    # Adding zero makes both zeros one value.
    texts = [(_name(c) + F.lit(0.0) if t == "double" else _name(c)).cast("string") for c, t in zip(table.columns, types)]
    values = table.select(F.posexplode(F.array(*texts)).alias("at", "value")).groupBy("at", "value").agg(F.count(F.lit(1)).alias("n"))
    filled = F.col("value").isNotNull()
    counts = values.groupBy("at").agg(F.sum(F.when(filled, F.col("n")).otherwise(0)).alias("filled_count"),
                                      F.sum(F.when(filled, 0).otherwise(F.col("n"))).alias("null_count"),
                                      F.count("value").alias("distinct_count"), F.max(F.char_length("value")).alias("longest"))
    columns = table.sparkSession.createDataFrame([(i, c, t) for i, (c, t) in enumerate(zip(table.columns, types))],
                                                 "place int, column_name string, data_type string")
    zero = F.lit(0).cast("bigint")
    return columns.join(counts, F.col("place") == F.col("at"), "left").select(
        (F.col("place") + 1).alias("position"), "column_name", "data_type", *(F.coalesce(c, zero).alias(c) for c in (
            "filled_count", "null_count", "distinct_count")), F.when(F.col("data_type") == "string", F.col("longest")).alias("max_length"))
