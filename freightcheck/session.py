"""Spark session defaults for audit jobs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings every audit job relies on: adaptive execution re-plans joins and
# splits skewed partitions at run time, timestamps are handled in UTC, and the
# web UI stays off.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str | None = None, app: str = "freightcheck",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the audit defaults applied."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value
    return spark.sparkContext.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """Folder for job state: the checkpoint folder, else the warehouse folder."""
    root = checkpoint_dir(spark) or spark.conf.get("spark.sql.warehouse.dir")
    return root[len("file:"):] if root.startswith("file:") else root


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for the tables that a job stores for its own run; nothing is created yet."""
    return f"{shared_root(spark)}/freightcheck-{name}-{uuid.uuid4().hex}"
