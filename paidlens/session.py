"""Spark session helpers: session defaults and the shared scratch folder."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.ui.enabled": "false",
}

#: Shuffled data that a task takes on at most, compressed; by default it is 64 MB, which hold several hundred MB of export lines.
TASK_BYTES_CONF, TASK_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes", 16 << 20

WAREHOUSE_CONF = "spark.paidlens.warehouse"
#: Bytes of text that go to Python at a time; numbers of rows say little where texts may be long.
TEXT_BATCH_BYTES = 4 << 20


def build_session(master: str | None = None, app_name: str = "paidlens",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on.

    On a cluster the master and resources come from spark-submit; ``master``
    is only for local runs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_job_conf(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    """Set the session options the jobs need on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    spark.conf.set("spark.sql.parquet.inferTimestampNTZ.enabled", "true")
    if spark.conf.get(TASK_BYTES_CONF, None) is None:
        spark.conf.set(TASK_BYTES_CONF, str(TASK_BYTES))


def limit_text_batches(spark: SparkSession) -> None:
    """Hand columns to Python in batches of a few megabytes.

    By default a batch has 10,000 rows, whatever their texts weigh. Every task holds it several times over, in Spark
    and in Python, so executors need memory for texts that nobody works on yet.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(TEXT_BATCH_BYTES))


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written intermediate tables.

    Taken from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    Only when neither is set, as in local tests, a private folder is made and
    registered, so that ``DataFrame.checkpoint`` works.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return configured
    local = tempfile.mkdtemp(prefix="paidlens-checkpoint-")
    sc.setCheckpointDir(local)
    return local


def warehouse_root(spark: SparkSession) -> str:
    """Root folder for the tables the jobs write.

    ``spark.paidlens.warehouse`` names it; without it, a fresh folder under the
    shared checkpoint folder is used for this session.
    """
    configured = spark.conf.get(WAREHOUSE_CONF, None)
    if configured:
        return configured
    root = os.path.join(checkpoint_root(spark), "paidlens-warehouse-" + uuid.uuid4().hex[:12])
    spark.conf.set(WAREHOUSE_CONF, root)
    return root


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new, unused folder path below the warehouse root."""
    return os.path.join(warehouse_root(spark), f"{name}-{uuid.uuid4().hex[:10]}")
