"""Session settings and shared working folders.

Every job in this package computes in UTC: stored times carry no zone, and
day buckets must not move with the host's clock. Jobs that write tables,
exports or stream checkpoints place them under a shared folder named by the
session, so that executors on any machine can reach them.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "lakeshore.work.dir"


def utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC and return the session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def build_session(master: str = "local[*]", app: str = "lakeshore", **conf: str) -> SparkSession:
    """A session with the settings these jobs expect.

    Adaptive execution stays on so that skewed joins are split and small
    shuffles coalesced at run time; the web UI stays off.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return utc(builder.getOrCreate())


def shared_root(spark: SparkSession) -> str:
    """The shared folder for this package's output.

    Taken, in order, from ``lakeshore.work.dir``, the session's checkpoint
    folder (``spark.checkpoint.dir``), and the SQL warehouse folder. All
    three name storage that the whole cluster sees.
    """
    root = spark.conf.get(WORK_DIR_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            spark.sparkContext.setCheckpointDir(root)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return str(root).rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable, shared target."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    target = spark.conf.get("spark.checkpoint.dir", None) or f"{shared_root(spark)}/_checkpoints"
    spark.sparkContext.setCheckpointDir(target)
    return spark.sparkContext.getCheckpointDir() or target


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/lakeshore_runs/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder that every run of ``job`` over the same ``source`` shares, for results that the next run replaces."""
    return f"{shared_root(spark)}/lakeshore_jobs/{job}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
