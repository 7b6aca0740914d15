"""Spark session helpers and the shared folder where jobs write their tables.

Jobs that must persist a table (history, ingested bars, status tables, stream
sinks) write it under one root folder.  On a cluster that root is the folder
named by ``spark.checkpoint.dir``, which every executor can reach.  Only when
the setting is unset (local runs and tests) does the library create a private
folder of its own and register it as the checkpoint folder.
"""

from __future__ import annotations

import hashlib
import os
import tempfile

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC session clock, AQE for runtime re-planning
#: (partition coalescing, skew-join splitting, broadcast conversion by measured size).
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int = 8, shuffle_partitions: int | None = None, app: str = "tickframe") -> SparkSession:
    """A single-machine session for development and tests (UI off, UTC clock)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.driver.memory", "16g")
    )
    for key, value in SESSION_DEFAULTS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_defaults(spark: SparkSession) -> None:
    """Pin the UTC clock; the other defaults are advisory and left to the cluster."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_root(spark: SparkSession) -> str:
    """Root folder for tables written by jobs.

    Uses ``spark.checkpoint.dir`` (or the context's checkpoint folder) when the
    cluster names one; otherwise makes a private folder once per session and
    registers it, as local runs need.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if configured:
        if not current:
            sc.setCheckpointDir(configured)
        return configured
    if current:
        # The context appends a random sub-folder to the folder it was given.
        return os.path.dirname(current.rstrip("/"))
    own = tempfile.mkdtemp(prefix="tickframe-")
    sc.setCheckpointDir(own)
    return own


def table_path(spark: SparkSession, name: str, *scope: str) -> str:
    """A stable folder for table ``name``; ``scope`` strings (such as the input
    folder) give different inputs different tables, so reruns replace in place."""
    root = shared_root(spark)
    if scope:
        digest = hashlib.sha1("\x00".join(scope).encode()).hexdigest()[:12]
        return os.path.join(root, "tables", f"{name}-{digest}")
    return os.path.join(root, "tables", name)
