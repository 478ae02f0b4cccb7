"""Spark session settings the jobs are designed for."""

from __future__ import annotations

import tempfile
from uuid import uuid4

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    # Re-plan at run time: coalesce small shuffle partitions, split skewed ones, and switch joins
    # to broadcast when a side turns out small.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "busline", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared folder the cluster names for checkpoints (`spark.checkpoint.dir`), if any.

    Streaming checkpoints and derived tables belong there, never in a machine-local folder.
    """
    return spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)


def result_folder(spark: SparkSession, name: str) -> str:
    """A new folder for tables that a job writes on its way, on storage that all executors share."""
    root = checkpoint_root(spark)
    if root:
        return f"{root.rstrip('/')}/{name}-{uuid4().hex}"
    if not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return tempfile.mkdtemp(prefix=f"{name}-")
