"""Spark session settings and the shared working folder.

Every job assumes UTC: event dates, month starts and day windows are UTC
calendar values, so the session time zone is pinned before any plan is built.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC_CONF = {"spark.sql.session.timeZone": "UTC"}


def build_session(master: str = "local[*]", app_name: str = "churnscope", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs rely on."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC (a runtime SQL setting)."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be shared storage that every executor can reach; a
    session without it is refused. Only a local session gets a fresh folder.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not root:
        if context.master != "local" and not context.master.startswith("local["):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="churnscope-ckpt-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/churnscope/{purpose}-{uuid.uuid4().hex[:12]}"
