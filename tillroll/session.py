"""Session-level helpers: the shared work folder and raw-table access."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_work_dir(spark: SparkSession) -> str:
    """Root folder for intermediate tables that every executor can reach.

    The cluster names a shared folder in ``spark.checkpoint.dir``; it is read
    from the session. Only when it is unset (local runs and tests) a fresh
    local folder is created and registered as the checkpoint directory. The
    executors of a cluster would not share it, so there it is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return (sc.getCheckpointDir() or configured).rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    local = tempfile.mkdtemp(prefix="tillroll-")
    sc.setCheckpointDir(local)
    return (sc.getCheckpointDir() or local).rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared work folder for one run."""
    return f"{shared_work_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def raw_table(spark: SparkSession, raw_dir: str, name: str) -> DataFrame:
    """One raw delivery table stored as ``<raw_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(raw_dir, f"{name}.parquet"))


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write an intermediate result to the shared work folder and return it read back."""
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
