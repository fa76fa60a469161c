"""Spark session helpers: a session with sensible defaults and run folders.

Jobs that write (sinks, snapshots, streams, checkpoints) write below the
shared folder the cluster names in ``spark.checkpoint.dir``; each run takes a
fresh sub-folder, so nothing written by one run is overwritten or deleted by
another.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def build_session(
    master: str = "local[8]",
    app_name: str = "deskhouse",
    shuffle_partitions: int | None = None,
    driver_memory: str = "16g",
    extra: dict | None = None,
) -> SparkSession:
    """A session configured for the jobs: adaptive execution with skew-join
    splitting, UTC session time, no web UI."""
    builder = (
        SparkSession.builder.master(master)
        .config("spark.driver.memory", driver_memory)
        .appName(app_name)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _configured_root(spark: SparkSession) -> str | None:
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    return root or None


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with
    ``SparkContext.setCheckpointDir``).

    Raises when the session has none: jobs never fall back to a
    machine-local folder."""
    root = _configured_root(spark)
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder shared by the cluster")
    return root


def ensure_checkpoint_dir(spark: SparkSession, default_root: str) -> str:
    """Use the session's checkpoint folder, or set ``default_root`` where the
    session names none (for local runs and tests)."""
    root = _configured_root(spark)
    if not root:
        spark.sparkContext.setCheckpointDir(default_root)
        root = spark.sparkContext.getCheckpointDir()
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "deskhouse", job, uuid.uuid4().hex)
