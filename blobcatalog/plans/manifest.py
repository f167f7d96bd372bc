"""Manifest imports: text lines `location,date_time` listing objects to fetch.

Lines are split at every comma with empty pieces dropped; nothing is trimmed and quotes are
ordinary characters.  Malformed lines (fewer than two pieces) and lines whose location has
no object key are quarantined with their reason instead of failing the job.  Repeated lines
are kept: each line is one fetch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobcatalog.functions.keys import object_key
from blobcatalog.functions.text import manifest_fields
from blobcatalog.operators.counters import counts, observed
from blobcatalog.operators.fetch import fetch_objects, lookup_objects
from blobcatalog.plans.common import JobRun
from blobcatalog.schema import META_LOCATION
from blobcatalog.sources.storage import new_work_dir
from blobcatalog.sources.tables import read_table
from blobcatalog.sources.textio import read_manifest_text

LINE_ID = "_line_id"


def parse_manifest(lines: DataFrame) -> DataFrame:
    """value, location, date_time, object_key and status ('ok', 'no_key', 'malformed') per line."""
    return lines.select("value", manifest_fields("value").alias("f")).select("value", "f.*")


def read_manifest(source, spark: SparkSession | None = None) -> DataFrame:
    """Parse a manifest given as a text file path (read with `spark`) or a DataFrame of lines."""
    if isinstance(source, str):
        if spark is None:
            raise ValueError("reading a manifest path needs a SparkSession")
        source = read_manifest_text(spark, source)
    return parse_manifest(source)


def run_manifest_parse(lines: DataFrame, out_path: str, quarantine_path: str) -> JobRun:
    """Write usable lines to one table and malformed or keyless ones, with their status, to another."""
    parsed = parse_manifest(lines)
    good, good_obs = observed(parsed.where(F.col("status") == "ok"), "parsed", lines=True)
    good.write.mode("errorifexists").parquet(out_path)
    held, held_obs = observed(parsed.where(F.col("status") != "ok"), "quarantine",
                              malformed=F.col("status") == "malformed", no_key=F.col("status") == "no_key")
    held.write.mode("errorifexists").parquet(quarantine_path)
    return JobRun(out_path, {"parsed": counts(good_obs), "quarantine": counts(held_obs)})


def manifest_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every manifest line parsed and classified, read back from the usable and the quarantined lines."""
    out = new_work_dir(spark, "manifest_parse")
    run_manifest_parse(read_table(spark, data_dir, "manifest_lines"), out, out + "-quarantine")
    return spark.read.parquet(out).unionByName(spark.read.parquet(out + "-quarantine"))


_PIECES_SQL = "list_filter(string_split(value, ','), lambda x: x <> '')"
_PARSED_SQL = f"""
SELECT value, location, date_time,
       CASE WHEN n < 2 THEN NULL ELSE k END AS object_key,
       CASE WHEN n < 2 THEN 'malformed' WHEN length(k) = 0 THEN 'no_key' ELSE 'ok' END AS status
FROM (SELECT value, len(p) AS n, p[1] AS location, CASE WHEN len(p) < 2 THEN NULL ELSE p[2] END AS date_time,
             CASE WHEN p[1] IS NULL THEN NULL WHEN strpos(p[1], '/') = 0 THEN '' ELSE regexp_extract(p[1], '[^/]*$') END AS k
      FROM (SELECT value, {_PIECES_SQL} AS p FROM manifest_lines))
"""
MANIFEST_PARSE_SQL = _PARSED_SQL


def import_manifest(lines: DataFrame, store) -> DataFrame:
    """`(date_time, object_key, content)` for every 'ok' line whose object the store has.

    Empty objects are kept; repeated lines give repeated rows.  With a table store the
    lookup spreads lines of a hot object over several tasks; a URI store is read directly.
    """
    parsed = parse_manifest(lines).where(F.col("status") == "ok").withColumn(LINE_ID, F.monotonically_increasing_id())
    if isinstance(store, str):
        fetched = fetch_objects(parsed.drop("status"), store, salt_by=LINE_ID).where(F.col("found"))
    else:
        fetched = lookup_objects(parsed, store, how="inner", salt_by=LINE_ID)
    return fetched.select("date_time", "object_key", "content")


def run_manifest_import(lines: DataFrame, store, out_path: str, quarantine_path: str) -> JobRun:
    """Write fetched objects and the quarantined lines; count lines, fetches, found and not found.

    `store` is a table store `(object_key, content)` or the root URI of an object store.
    """
    parsed, line_obs = observed(parse_manifest(lines), "scan", attempts=True,
                                malformed=F.col("status") == "malformed", no_key=F.col("status") == "no_key")
    parsed.where(F.col("status") != "ok").select("value", "status").write.mode("errorifexists").parquet(quarantine_path)
    ok = parse_manifest(lines).where(F.col("status") == "ok").drop("status") \
        .withColumn(LINE_ID, F.monotonically_increasing_id())
    fetched = fetch_objects(ok, store, salt_by=LINE_ID)
    fetched, fetch_obs = observed(fetched, "fetch", attempts=True, objects_fetched=F.col("found"),
                                  service_error=F.col("status") == "service_error",
                                  client_error=F.col("status") == "client_error",
                                  read_error=F.col("status") == "read_error")
    fetched.where(F.col("found")).select("date_time", "object_key", "content").write.mode("errorifexists").parquet(out_path)
    return JobRun(out_path, {"scan": counts(line_obs), "fetch": counts(fetch_obs)})


def manifest_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects listed by the manifest, fetched from the store and tagged with the line's date."""
    lines = read_table(spark, data_dir, "manifest_lines")
    objects = read_table(spark, data_dir, "bucket_objects")
    out = new_work_dir(spark, "manifest_import")
    run_manifest_import(lines, objects, out, out + "-quarantine")
    return spark.read.parquet(out)


MANIFEST_IMPORT_SQL = f"""
SELECT m.date_time, m.object_key, o.content FROM ({_PARSED_SQL}) m JOIN bucket_objects o ON m.object_key = o.object_key
WHERE m.status = 'ok'
"""


def unknown_manifest_objects(lines: DataFrame, objects: DataFrame, images: DataFrame) -> DataFrame:
    """Keys listed by 'ok' lines that the store has but no catalog row names, with line counts.

    Lines are counted per key first, so a hot key is one row before any join.
    """
    per_key = parse_manifest(lines).where(F.col("status") == "ok").groupBy("object_key").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    in_store = per_key.join(objects.select("object_key"), "object_key", "left_semi")
    named = images.select(object_key(META_LOCATION).alias("object_key")).where(F.col("object_key").isNotNull()).distinct()
    return in_store.join(named, "object_key", "left_anti")


def manifest_unknown_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Objects a manifest lists that exist in the store but no catalog row names yet."""
    return unknown_manifest_objects(
        read_table(spark, data_dir, "manifest_lines"),
        read_table(spark, data_dir, "bucket_objects"),
        read_table(spark, data_dir, "images"),
    )


MANIFEST_UNKNOWN_OBJECTS_SQL = f"""
SELECT m.object_key, count(*) AS n_lines FROM ({_PARSED_SQL}) m
WHERE m.status = 'ok' AND m.object_key IN (SELECT object_key FROM bucket_objects)
  AND m.object_key NOT IN (SELECT regexp_extract(meta_location, '[^/]*$') FROM images
                           WHERE meta_location IS NOT NULL AND strpos(meta_location, '/') > 0
                           UNION ALL SELECT '' FROM images WHERE strpos(meta_location, '/') = 0)
GROUP BY m.object_key
"""


def manifest_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines occurring more than once (exact strings), with their number of occurrences."""
    lines = read_table(spark, data_dir, "manifest_lines")
    return lines.groupBy("value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= 2)


MANIFEST_DUPLICATE_LINES_SQL = "SELECT value, count(*) AS n FROM manifest_lines GROUP BY value HAVING count(*) >= 2"
