"""Session settings and the shared folder that jobs write their tables to."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def build_session(master: str = "local[*]", app_name: str = "margenta", **conf: str) -> SparkSession:
    """A session with the settings the reports assume: UTC clock and adaptive execution."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables: the session's checkpoint folder.

    Jobs never invent a machine-local folder.  When no checkpoint folder is
    configured, a local session uses its warehouse folder instead; on a
    cluster, where that may lie on one machine only, this is an error.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if value:
        return value.rstrip("/")
    try:
        value = spark.sparkContext.getCheckpointDir()
    except Exception:
        value = None
    if value:
        return value.rstrip("/")
    master = spark.conf.get("spark.master", "local")
    if master != "local" and not master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines of the cluster share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, under the shared root.

    Each run writes into its own folder, so no run ever removes another's output.
    """
    return f"{shared_root(spark)}/margenta/{job}/{uuid.uuid4().hex}"


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table in a folder that holds one Parquet dataset per table."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"
