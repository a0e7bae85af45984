"""Spark session settings for the ledger jobs and the shared scratch location."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on: adaptive execution re-plans joins and coalesces
# small shuffle partitions, skew-join splitting guards the hot merchant, and
# UTC keeps dates independent of the machine.
JOB_CONFIG = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "ledgerworks",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session configured for the ledger jobs.

    On a cluster, pass the cluster's master and a shuffle partition count that
    keeps each partition near 128-256 MB at the target scale.
    """
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions)))
    for key, value in {**JOB_CONFIG, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    apply_job_config(spark)
    ensure_checkpoint_dir(spark)
    return spark


def apply_job_config(spark: SparkSession) -> None:
    """Apply the runtime SQL settings the jobs rely on to an existing session."""
    for key, value in JOB_CONFIG.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints, if any."""
    try:
        configured = spark.conf.get("spark.checkpoint.dir")
    except Exception:
        configured = None
    return configured or spark.sparkContext.getCheckpointDir() or None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint folder, choosing a scratch one only in local mode.

    A cluster must name a shared folder in ``spark.checkpoint.dir``; a folder
    on one machine would lose checkpoints with that machine.
    """
    root = checkpoint_root(spark)
    if root:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(root)
        return spark.sparkContext.getCheckpointDir() or root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    scratch = tempfile.mkdtemp(prefix="ledgerworks-ckpt-")
    spark.sparkContext.setCheckpointDir(scratch)
    return spark.sparkContext.getCheckpointDir() or scratch


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared checkpoint folder for one run's tables."""
    ensure_checkpoint_dir(spark)
    root = (checkpoint_root(spark) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    return f"{root}/ledgerworks/{name}-{uuid.uuid4().hex[:12]}"


def workspace_path(spark: SparkSession, key: str) -> str:
    """A stable folder under the shared checkpoint folder, named by ``key``.

    Runs that share a key share their stage tables, so a restarted run finds the
    stages that already finished.
    """
    ensure_checkpoint_dir(spark)
    root = (checkpoint_root(spark) or spark.sparkContext.getCheckpointDir()).rstrip("/")
    return f"{root}/ledgerworks/{key}"
