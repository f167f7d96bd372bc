"""Merging metadata from a second table (e.g. a fresh scrape) into the catalog.

The source wins: each written cell overwrites the target's value for the same row key and
unknown keys are inserted with only the written cells.  Both tables have unique keys, so the
merge is an upsert (left join plus anti join for new keys) rather than a full outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobcatalog.functions.predicates import any_not_null, non_empty
from blobcatalog.operators.counters import count_outcomes, counts, observed
from blobcatalog.operators.upsert import upsert_columns
from blobcatalog.plans.common import JobRun
from blobcatalog.schema import META_LOCATION, META_MIMETYPE, META_ADS_ID, ROW_KEY
from blobcatalog.sources.families import read_families, read_family, write_families, write_meta_snapshot
from blobcatalog.sources.storage import new_work_dir, write_snapshot
from blobcatalog.sources.tables import read_table

SCRAPED_COLUMNS = (META_MIMETYPE, META_LOCATION, META_ADS_ID)


def _source_meta(source: DataFrame):
    return [c for c in source.columns if c.startswith("meta_")]


def column_writes(source: DataFrame, column: str = META_MIMETYPE) -> DataFrame:
    """`(row_key, column)` for source rows whose value is non-empty (white space counts)."""
    return source.select(ROW_KEY, column).where(non_empty(column))


def merge_column(source: DataFrame, target: DataFrame, column: str = META_MIMETYPE) -> DataFrame:
    """Copy non-empty values of `column` from source to target; new keys are inserted."""
    return upsert_columns(target, column_writes(source, column))


def run_merge_column(source: DataFrame, target: DataFrame, out_path: str, column: str = META_MIMETYPE) -> JobRun:
    """Write the merged snapshot; count source rows scanned, values copied and missing, rows written."""
    scanned, scan_obs = observed(
        source.where(any_not_null(_source_meta(source))), "scan",
        attempts=True, values_copied=non_empty(column), values_missing=~non_empty(column),
    )
    merged, write_obs = observed(upsert_columns(target, column_writes(scanned, column)), "write", rows_written=True)
    write_snapshot(merged, out_path)
    return JobRun(out_path, {"scan": counts(scan_obs), "write": counts(write_obs)})


def metadata_column_merge(spark: SparkSession, data_dir: str, column: str = META_MIMETYPE) -> DataFrame:
    """New snapshot with non-empty MIME types of the scraped table copied into the catalog."""
    source = read_table(spark, data_dir, "scrape_metadata")
    target = read_table(spark, data_dir, "images")
    out = new_work_dir(spark, "column_merge")
    run_merge_column(source, target, out, column)
    return spark.read.parquet(out)


_MERGED_MIME_SQL = """
SELECT coalesce(i.row_key, s.row_key) AS row_key, i.image_orig, i.meta_location,
       coalesce(s.meta_mimetype, i.meta_mimetype) AS meta_mimetype, i.meta_ads_id, i.meta_type, i.meta_size
FROM images i FULL OUTER JOIN (SELECT row_key, meta_mimetype FROM scrape_metadata WHERE length(meta_mimetype) > 0) s
  ON i.row_key = s.row_key
"""
METADATA_COLUMN_MERGE_SQL = _MERGED_MIME_SQL


def merge_meta_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """New snapshot with all three scraped metadata columns upserted; NULL writes nothing."""
    source = read_table(spark, data_dir, "scrape_metadata").select(ROW_KEY, *SCRAPED_COLUMNS)
    target = read_table(spark, data_dir, "images")
    out = new_work_dir(spark, "meta_merge")
    write_snapshot(upsert_columns(target, source), out)
    return spark.read.parquet(out)


MERGE_META_COLUMNS_SQL = """
WITH s AS (SELECT * FROM scrape_metadata
           WHERE meta_mimetype IS NOT NULL OR meta_location IS NOT NULL OR meta_ads_id IS NOT NULL)
SELECT coalesce(i.row_key, s.row_key) AS row_key, i.image_orig,
       coalesce(s.meta_location, i.meta_location) AS meta_location,
       coalesce(s.meta_mimetype, i.meta_mimetype) AS meta_mimetype,
       coalesce(s.meta_ads_id, i.meta_ads_id) AS meta_ads_id, i.meta_type, i.meta_size
FROM images i FULL OUTER JOIN s ON i.row_key = s.row_key
"""


def merge_outcomes(source: DataFrame, target: DataFrame, column: str = META_MIMETYPE) -> DataFrame:
    """One row: attempts, copied, missing, overwritten and inserted for a column merge."""
    scanned = source.where(any_not_null(_source_meta(source))).select(ROW_KEY, column)
    keys = target.select(ROW_KEY).withColumn("_in_target", F.lit(True))
    flagged = scanned.join(keys, ROW_KEY, "left")
    copied = non_empty(column)
    in_target = F.coalesce(F.col("_in_target"), F.lit(False))
    return count_outcomes(
        flagged, attempts=True, copied=copied, missing=~copied,
        overwritten=copied & in_target, inserted=copied & ~in_target,
    )


def merge_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts of the MIME-type merge: scanned, copied, missing, overwritten and inserted."""
    return merge_outcomes(read_table(spark, data_dir, "scrape_metadata"), read_table(spark, data_dir, "images"))


MERGE_OUTCOME_COUNTS_SQL = """
WITH s AS (SELECT s.*, i.row_key IS NOT NULL AS in_target FROM scrape_metadata s
           LEFT JOIN (SELECT row_key FROM images) i ON s.row_key = i.row_key
           WHERE s.meta_mimetype IS NOT NULL OR s.meta_location IS NOT NULL OR s.meta_ads_id IS NOT NULL)
SELECT count(*) AS attempts, count(*) FILTER (WHERE length(meta_mimetype) > 0) AS copied,
       count(*) FILTER (WHERE NOT coalesce(length(meta_mimetype) > 0, false)) AS missing,
       count(*) FILTER (WHERE length(meta_mimetype) > 0 AND in_target) AS overwritten,
       count(*) FILTER (WHERE length(meta_mimetype) > 0 AND NOT in_target) AS inserted
FROM s
"""


def merge_changes(source: DataFrame, target: DataFrame, column: str = META_MIMETYPE) -> DataFrame:
    """Every cell the merge changes: row_key, old_value, new_value, change."""
    writes = column_writes(source, column).withColumnRenamed(column, "new_value")
    old = target.select(ROW_KEY, F.col(column).alias("old_value"), F.lit(True).alias("_in_target"))
    joined = writes.join(old, ROW_KEY, "left")
    return joined.where(~F.col("old_value").eqNullSafe(F.col("new_value"))).select(
        ROW_KEY, "old_value", "new_value",
        F.when(F.col("_in_target"), F.lit("overwritten")).otherwise(F.lit("inserted")).alias("change"),
    )


def merge_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the MIME-type merge changes: overwritten or inserted cells with old and new values."""
    return merge_changes(read_table(spark, data_dir, "scrape_metadata"), read_table(spark, data_dir, "images"))


MERGE_CHANGE_LOG_SQL = """
SELECT s.row_key, i.meta_mimetype AS old_value, s.meta_mimetype AS new_value,
       CASE WHEN i.row_key IS NULL THEN 'inserted' ELSE 'overwritten' END AS change
FROM (SELECT row_key, meta_mimetype FROM scrape_metadata WHERE length(meta_mimetype) > 0) s
LEFT JOIN images i ON s.row_key = i.row_key
WHERE i.meta_mimetype IS DISTINCT FROM s.meta_mimetype
"""


def catalog_family_merge(spark: SparkSession, data_dir: str, column: str = META_MIMETYPE) -> DataFrame:
    """The MIME-type merge run on a per-family copy of the catalog, payloads untouched.

    The catalog is stored once as separate metadata and payload datasets; the merge then
    reads and rewrites only the metadata dataset, and the new snapshot reuses the payload
    dataset as it is.  Reassembled, the result equals the single-table merge.
    """
    images = read_table(spark, data_dir, "images")
    source = read_table(spark, data_dir, "scrape_metadata")
    base = new_work_dir(spark, "families")
    paths = write_families(images, base)
    meta = read_family(spark, base, "meta")
    merged_meta = upsert_columns(meta, column_writes(source, column))
    out = new_work_dir(spark, "families-merged")
    write_meta_snapshot(merged_meta, paths["image"], out)
    return read_families(spark, out)


CATALOG_FAMILY_MERGE_SQL = METADATA_COLUMN_MERGE_SQL
