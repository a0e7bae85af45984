"""Stage tables under one warehouse folder, with completion markers for restarts."""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

MARKER_FOLDER = "_stage_markers"
# Fingerprints and ids are hex text, which this codec halves and Spark's default leaves as it is.
CODEC = "zstd"


def _missing(exc: AnalysisException) -> bool:
    cls = getattr(exc, "getCondition", lambda: None)()
    return cls == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc)


class TableStore:
    """Parquet tables `<root>/<name>`; writing a table replaces its earlier version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def write(self, df: DataFrame, name: str, by: str | None = None) -> DataFrame:
        """Write `df` as table `name`, stored by column `by` if given, replacing any earlier one, and read it back."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "static").option("compression", CODEC)
        (writer.partitionBy(by) if by else writer).parquet(self.path(name))
        return self.read(name, df.schema if by else None)

    def append(self, df: DataFrame, name: str) -> None:
        df.write.mode("append").option("compression", CODEC).parquet(self.path(name))

    def replace_parts(self, df: DataFrame, name: str, column: str) -> None:
        """Write `df` into table `name`, stored by `column`; only the parts whose values it holds are replaced."""
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("compression", CODEC)
        writer.partitionBy(column).parquet(self.path(name))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Table `name`; a table stored by a column needs its schema if it may be empty."""
        reader = self.spark.read
        return (reader.schema(schema) if schema else reader).parquet(self.path(name))

    def exists(self, name: str) -> bool:
        """True if the table can be read; only a missing path counts as absent."""
        try:
            self.spark.read.parquet(self.path(name)).schema
            return True
        except AnalysisException as exc:
            if _missing(exc):
                return False
            raise

    # --- completion markers ------------------------------------------------------------------

    def _marker(self, stage: str) -> str:
        return f"{self.root}/{MARKER_FOLDER}/{stage}"

    def stage_fingerprint(self, stage: str) -> str | None:
        """Fingerprint recorded when `stage` last finished, or None."""
        try:
            row = self.spark.read.json(self._marker(stage)).first()
        except AnalysisException as exc:
            if _missing(exc):
                return None
            raise
        return row["fingerprint"] if row is not None else None

    def mark_done(self, stage: str, fingerprint: str) -> None:
        marker = self.spark.range(1).select(F.lit(stage).alias("stage"), F.lit(fingerprint).alias("fingerprint"))
        marker.coalesce(1).write.mode("overwrite").json(self._marker(stage))


def fingerprint_of(*parts: str) -> str:
    return hashlib.sha256("\x1f".join(parts).encode("utf-8")).hexdigest()


def files_fingerprint(spark: SparkSession, path: str) -> str:
    """Identity of the files under a path: their names, sizes and times of change. None of them is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    listed = F.xxhash64("path", "length", "modificationTime").cast("decimal(20,0)")
    found = files.agg(F.count(F.lit(1)), F.sum(listed)).first()
    return fingerprint_of("files", str(found[0]), str(found[1]))


def input_fingerprint(df: DataFrame) -> str:
    """Identity of a table's content: the same rows have it wherever they lie, changed or filtered rows don't."""
    values = F.xxhash64(*[c for name in df.columns for c in (F.col(f"`{name}`"), F.col(f"`{name}`").isNull())])
    rows = df.agg(F.count(F.lit(1)), F.sum(values.cast("decimal(20,0)"))).first()
    return fingerprint_of(df.schema.simpleString(), str(rows[0]), str(rows[1]))
