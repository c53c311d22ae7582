"""Spark session defaults and the shared folder that jobs store their tables in."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile

from pyspark.sql import SparkSession

from tarmac import __version__

# Settings every tarmac session wants. Adaptive execution re-plans joins and coalesces shuffle
# partitions at run time; UTC keeps wall-clock conversions stable; the UI stays off.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str | None = None, app_name: str = "tarmac", conf: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with tarmac's defaults; ``conf`` entries win."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must name a folder of a shared file system. Only a local session without
    it gets a private folder, which tarmac creates and registers.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # Spark appends a random sub-folder to the configured directory; store next to it.
        return os.path.dirname(current.rstrip("/"))
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="tarmac-checkpoints-")
    spark.sparkContext.setCheckpointDir(configured)
    return configured.rstrip("/")


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """A stable folder for one job over one input location.

    Re-running a job over the same input reuses its folder, so stored tables and streaming
    checkpoints resume; a different input gets a folder of its own.
    """
    digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
    # Stream checkpoints and stored layouts belong to one library version; a new version starts
    # in folders of its own instead of resuming state it may not read.
    return f"{checkpoint_root(spark)}/tarmac/{__version__}/{job}/{digest}"
