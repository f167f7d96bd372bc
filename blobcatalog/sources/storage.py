"""Snapshots and work folders.

Parquet files are immutable, so every job that changes the catalog writes a *new* snapshot
folder and never overwrites the one it reads (overwriting a path that is being read deletes
the input before it is read).  Work tables -- checkpoints, per-range commits, streaming
state -- live under the shared folder the session names in `spark.checkpoint.dir`, so any
executor can read them back after another one is lost.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

ROW_KEY = "row_key"


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def committed(spark: SparkSession, path: str) -> bool:
    """True when `path` holds the output of a finished Spark write (its `_SUCCESS` marker)."""
    return path_exists(spark, path.rstrip("/") + "/_SUCCESS")


def work_root(spark: SparkSession) -> str:
    """The shared work folder: the session's `spark.checkpoint.dir`.

    On a cluster that setting names shared storage.  Only when it is unset (a local session,
    as in tests) is a fresh local folder made and set as the checkpoint directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master != "local" and not sc.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share; work tables go there")
        root = tempfile.mkdtemp(prefix="blobcatalog-work-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_snapshot(df: DataFrame, path: str, *, sort_by_key: bool = True, num_partitions: int | None = None) -> None:
    """Write a catalog snapshot as Parquet at a new path; an existing path is an error.

    Rows are sorted by row key within each file so Parquet min/max statistics let key-range
    scans skip row groups; `num_partitions` range-partitions by key first, so whole files
    can be skipped as well.
    """
    out = df
    if num_partitions:
        out = out.repartitionByRange(num_partitions, ROW_KEY)
    if sort_by_key and ROW_KEY in df.columns:
        out = out.sortWithinPartitions(ROW_KEY)
    out.write.mode("errorifexists").parquet(path)
