"""Streaming jobs: ad index updates, latest cell values, hourly put counts, manifest imports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blobcatalog.operators.collapse import latest_cell_values
from blobcatalog.operators.fetch import fetch_objects, lookup_objects
from blobcatalog.operators.selection import ad_pairs
from blobcatalog.plans.ad_index import group_pairs, index_pairs
from blobcatalog.plans import ad_index as _ad_index
from blobcatalog.plans import manifest as _manifest
from blobcatalog.plans import put_log as _put_log
from blobcatalog.plans.manifest import parse_manifest
from blobcatalog.sources.storage import new_work_dir
from blobcatalog.sources.tables import read_table
from blobcatalog.streaming.common import read_batches, run_until_caught_up, table_stream, write_batch

PAIR_SCHEMA = T.StructType([T.StructField("ads_id", T.StringType()), T.StructField("row_key", T.StringType())])
CELL_SCHEMA = T.StructType([
    T.StructField("row_key", T.StringType()), T.StructField("column_name", T.StringType()),
    T.StructField("value", T.StringType()), T.StructField("cell_ts", T.TimestampType()),
    T.StructField("put_seq", T.LongType()),
])
HOURLY_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("column_name", T.StringType()),
    T.StructField("n_puts", T.LongType()), T.StructField("batch_id", T.LongType()),
])


# ------------------------------------------------------------------ ad index

INDEX_ROW_SCHEMA = T.StructType([
    T.StructField("ads_id", T.StringType()), T.StructField("image_ids", T.ArrayType(T.StringType())),
    T.StructField("batch_id", T.LongType()),
])


def stream_ad_index(spark: SparkSession, data_dir: str, out_dir: str, existing: DataFrame | None = None,
                    max_files_per_trigger: int | None = None):
    """Keep an ad index current while catalog rows arrive as a stream.

    Every micro-batch appends its (ad, image) pairs to `out_dir/pairs` and writes to
    `out_dir/index` the updated rows of the ads it touched -- not the whole index -- tagged
    with the batch id; `current_index_table` reads the latest row of every ad.  The index is
    a set, so a batch replayed after a restart adds nothing new.
    """
    rows = table_stream(spark, data_dir, "images", max_files_per_trigger)
    base = index_pairs(existing) if existing is not None else spark.createDataFrame([], PAIR_SCHEMA)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(ad_pairs(batch), f"{out_dir}/pairs", batch_id)
        streamed = read_batches(spark, f"{out_dir}/pairs", PAIR_SCHEMA)
        touched = ad_pairs(batch).select("ads_id").distinct()
        updated = group_pairs(base.unionByName(streamed).join(touched, "ads_id", "left_semi"))
        write_batch(updated.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{out_dir}/index", batch_id)

    run_until_caught_up(rows.writeStream.foreachBatch(each_batch), f"{out_dir}/_checkpoint")


def current_index_table(spark: SparkSession, out_dir: str, existing: DataFrame | None = None) -> DataFrame:
    """The index table as written: each ad's row from the latest batch that touched it, and
    the existing index's row for ads no batch touched."""
    written = read_batches(spark, f"{out_dir}/index", INDEX_ROW_SCHEMA)
    latest = written.groupBy("ads_id").agg(F.max_by("image_ids", "batch_id").alias("image_ids"))
    if existing is None:
        return latest
    untouched = existing.select("ads_id", "image_ids").join(latest.select("ads_id"), "ads_id", "left_anti")
    return latest.unionByName(untouched)


def streamed_ad_index(spark: SparkSession, out_dir: str, existing: DataFrame | None = None) -> DataFrame:
    """The index as of the last processed batch: existing pairs plus every streamed pair."""
    pairs = read_batches(spark, f"{out_dir}/pairs", PAIR_SCHEMA)
    if existing is not None:
        pairs = index_pairs(existing).unionByName(pairs)
    return group_pairs(pairs)


def ad_index_stream_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the catalog into the existing ad index; the final index equals a batch build."""
    existing = read_table(spark, data_dir, "ads_index")
    out = new_work_dir(spark, "ad_index_stream")
    stream_ad_index(spark, data_dir, out, existing)
    return streamed_ad_index(spark, out, existing)


# ------------------------------------------------------------------ latest cell values

def stream_put_collapse(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None):
    """Maintain the latest value of every cell while the write log arrives as a stream.

    A streaming aggregate keeps, per cell, the greatest (cell_ts, put_seq, value) in the
    state store -- no watermark, so late puts are never dropped -- and each batch appends
    the cells it changed.  Copies and replays cannot change a maximum.
    """
    puts = table_stream(spark, data_dir, "cell_puts", max_files_per_trigger)
    latest = puts.groupBy("row_key", "column_name").agg(F.max(F.struct("cell_ts", "put_seq", "value")).alias("b"))
    cells = latest.select("row_key", "column_name", "b.value", "b.cell_ts", "b.put_seq")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, f"{out_dir}/cells", batch_id)

    run_until_caught_up(cells.writeStream.outputMode("update").foreachBatch(each_batch), f"{out_dir}/_checkpoint")


def streamed_cells(spark: SparkSession, out_dir: str) -> DataFrame:
    """Latest value of every cell over all batches written so far."""
    return latest_cell_values(read_batches(spark, f"{out_dir}/cells", CELL_SCHEMA))


def put_stream_collapse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the write log into latest cell values; the final state equals the batch collapse."""
    out = new_work_dir(spark, "put_stream_collapse")
    stream_put_collapse(spark, data_dir, out)
    return streamed_cells(spark, out)


# ------------------------------------------------------------------ hourly counts

def stream_hourly_counts(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None):
    """Count distinct puts per UTC hour of cell_ts and cell column from the streamed log.

    Copies are dropped by put_seq (state holds the ids seen); there is no watermark, so a
    late put still updates its hour.  Each batch appends the counts it changed.
    """
    puts = table_stream(spark, data_dir, "cell_puts", max_files_per_trigger)
    counts = (
        puts.dropDuplicates(["put_seq"])
        .groupBy(F.window("cell_ts", "1 hour").alias("w"), "column_name")
        .agg(F.count(F.lit(1)).alias("n_puts"))
        .select(F.col("w.start").alias("window_start"), "column_name", "n_puts")
    )

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")), f"{out_dir}/counts", batch_id)

    run_until_caught_up(counts.writeStream.outputMode("update").foreachBatch(each_batch), f"{out_dir}/_checkpoint")


def streamed_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Current count of each (hour, column): the value from the latest batch that updated it."""
    rows = read_batches(spark, f"{out_dir}/counts", HOURLY_SCHEMA)
    best = rows.groupBy("window_start", "column_name").agg(F.max(F.struct("batch_id", "n_puts")).alias("b"))
    return best.select("window_start", "column_name", F.col("b.n_puts").alias("n_puts"))


def put_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct puts per hour of write time and cell column, from the log read as a stream."""
    out = new_work_dir(spark, "put_hourly_counts")
    stream_hourly_counts(spark, data_dir, out)
    return streamed_hourly_counts(spark, out)


PUT_HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', cell_ts) AS window_start, column_name, count(DISTINCT put_seq) AS n_puts
FROM cell_puts GROUP BY 1, 2
"""


# ------------------------------------------------------------------ manifest import

IMPORT_SCHEMA = T.StructType([
    T.StructField("date_time", T.StringType()), T.StructField("object_key", T.StringType()),
    T.StructField("content", T.BinaryType()),
])


def stream_manifest_import(spark: SparkSession, data_dir: str, out_dir: str, store,
                           max_files_per_trigger: int | None = None):
    """Import objects listed by manifest lines arriving as a stream into `out_dir/rows`.

    Each micro-batch first cuts the store down to the keys it names, then attaches the
    objects with the skew-safe join; Spark broadcasts the keys when they are few, which
    filters the store where it lies.  A URI store is read
    directly.  Every batch is written to its own attempt folder and readers take one
    committed attempt per batch, so a restart neither loses nor repeats a line's row;
    repeated lines still give repeated rows.
    """
    lines = table_stream(spark, data_dir, "manifest_lines", max_files_per_trigger)
    ok = parse_manifest(lines).where(F.col("status") == "ok").drop("status")

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.withColumn(_manifest.LINE_ID, F.monotonically_increasing_id()).persist()
        try:
            if isinstance(store, str):
                rows = fetch_objects(batch, store, salt_by=_manifest.LINE_ID).where(F.col("found"))
            else:
                keys = batch.select("object_key").distinct()
                needed = store.join(keys, "object_key", "left_semi")
                rows = lookup_objects(batch, needed, how="inner", salt_by=_manifest.LINE_ID)
            write_batch(rows.select("date_time", "object_key", "content"), f"{out_dir}/rows", batch_id)
        finally:
            batch.unpersist()

    run_until_caught_up(ok.writeStream.foreachBatch(each_batch), f"{out_dir}/_checkpoint")


def streamed_imports(spark: SparkSession, out_dir: str) -> DataFrame:
    """Rows imported so far, each batch's rows exactly once."""
    return read_batches(spark, f"{out_dir}/rows", IMPORT_SCHEMA, one_attempt_per_batch=True)


def manifest_stream_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the manifest into imported objects; the final rows equal the batch manifest import."""
    objects = read_table(spark, data_dir, "bucket_objects")
    out = new_work_dir(spark, "manifest_stream")
    stream_manifest_import(spark, data_dir, out, objects)
    return streamed_imports(spark, out)


# Once the whole input has arrived, each stream's result equals its batch form.
AD_INDEX_STREAM_UPDATE_SQL = _ad_index.AD_INDEX_BUILD_SQL
PUT_STREAM_COLLAPSE_SQL = _put_log.PUT_LOG_COLLAPSE_SQL
MANIFEST_STREAM_IMPORT_SQL = _manifest.MANIFEST_IMPORT_SQL
