"""Shared pieces of the streaming jobs: table streams and per-batch committed writes."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

from blobcatalog.sources.tables import table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table `name` of a data folder (a file or a folder of files)."""
    path = table_path(data_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if os.path.isfile(path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def write_batch(df: DataFrame, table_dir: str, batch_id: int) -> str:
    """Write one micro-batch into a fresh attempt folder `batch=<id>-<attempt>` of a table."""
    path = f"{table_dir}/batch={batch_id:09d}-{uuid.uuid4().hex[:8]}"
    df.write.mode("errorifexists").parquet(path)
    return path


def run_until_caught_up(writer, checkpoint: str):
    """Start a stream that processes everything available now, and wait for it to finish."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def committed_batches(spark: SparkSession, table_dir: str) -> list[str]:
    """One committed attempt folder per batch id (the first by name), in batch order.

    A batch replayed after a restart may have committed a second attempt; taking one per
    batch id keeps each batch's rows exactly once.
    """
    from blobcatalog.sources.storage import committed, path_exists

    if not path_exists(spark, table_dir):
        return []
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    chosen: dict[str, str] = {}
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if not status.isDirectory() or not name.startswith("batch="):
            continue
        path = status.getPath().toString()
        batch = name.split("-", 1)[0]
        if committed(spark, path) and (batch not in chosen or path < chosen[batch]):
            chosen[batch] = path
    return [chosen[b] for b in sorted(chosen)]


def read_batches(spark: SparkSession, table_dir: str, schema, *, one_attempt_per_batch: bool = False) -> DataFrame:
    """Committed batch attempts of a table (empty when none has been written).

    With `one_attempt_per_batch` only one attempt of each batch id is read, for tables whose
    readers need each batch's rows exactly once (appended rows, not sets or maxima).
    """
    if one_attempt_per_batch:
        paths = committed_batches(spark, table_dir)
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
    try:
        return spark.read.schema(schema).parquet(f"{table_dir}/batch=*")
    except Exception as exc:  # no batch written yet
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise
