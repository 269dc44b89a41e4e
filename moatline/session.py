"""Spark session settings and the shared working folder.

Jobs that write tables need a folder every executor can reach.  On a cluster
that is the folder named by ``spark.checkpoint.dir``; this module reads it from
the session and only creates a private one when the session runs in local
mode and none is set (as in tests).
"""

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
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app_name: str = "moatline", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the settings the jobs assume.

    The session time zone is pinned to UTC so ``timestamp`` columns written
    without zone read back unchanged, and adaptive execution is on so join
    strategies, partition counts and skewed partitions are decided at run time.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for lineage cuts and job output.

    Uses ``spark.checkpoint.dir`` when the session names one.  Otherwise, and
    only in local mode, a private folder is created and registered as the
    checkpoint folder; on a cluster an unset setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="moatline-")
    spark.sparkContext.setCheckpointDir(folder)
    return (spark.sparkContext.getCheckpointDir() or folder).rstrip("/")


def run_dir(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the shared folder for one job run."""
    return os.path.join(shared_dir(spark), "runs", f"{label}-{uuid.uuid4().hex[:12]}")
