"""Payload sizes and formats: size and MIME backfills, format reports and analyzer runs.

Format detection reads the payload's leading bytes (file signatures) with built-in
expressions, so the default MIME backfill is a projection: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobcatalog.functions.payload import base64_line, byte_length, detect_mime, normalized_mime, payload_present
from blobcatalog.functions.predicates import non_blank
from blobcatalog.operators.analyze import SignatureAnalyzer, apply_analyzer
from blobcatalog.operators.counters import counts, observed
from blobcatalog.operators.scans import key_range_condition
from blobcatalog.operators.selection import select_untyped
from blobcatalog.operators.upsert import upsert_columns
from blobcatalog.plans.common import JobRun
from blobcatalog.schema import IMAGE_ORIG, META_MIMETYPE, META_SIZE, ROW_KEY
from blobcatalog.sources.families import read_family, update_meta_family
from blobcatalog.sources.storage import new_work_dir, write_snapshot
from blobcatalog.sources.tables import read_table
from blobcatalog.sources.textio import write_base64_tsv

_DETECT_SQL = """CASE WHEN hex(image_orig) LIKE 'FFD8FF%' THEN 'image/jpeg'
     WHEN hex(image_orig) LIKE '89504E470D0A1A0A%' THEN 'image/png'
     WHEN hex(image_orig) LIKE '474946383761%' OR hex(image_orig) LIKE '474946383961%' THEN 'image/gif'
     ELSE 'application/octet-stream' END"""


def backfill_size(table: DataFrame, column: str = IMAGE_ORIG) -> DataFrame:
    """meta_size := byte length of `column` wherever that cell exists; other rows keep theirs."""
    return table.withColumn(META_SIZE, F.coalesce(byte_length(column), F.col(META_SIZE)))


def size_updates(table: DataFrame, column: str = IMAGE_ORIG) -> DataFrame:
    """Size writes `(row_key, meta_size)` read from only the key and payload columns.

    For catalogs that keep the payload family in its own dataset, these updates can be
    upserted into the metadata dataset without touching payloads.
    """
    return table.select(ROW_KEY, column).where(F.col(column).isNotNull()).select(
        ROW_KEY, byte_length(column).alias(META_SIZE)
    )


def run_size_backfill(table: DataFrame, out_path: str, column: str = IMAGE_ORIG) -> JobRun:
    scanned, obs = observed(table, "scan", attempts=True, sizes_written=F.col(column).isNotNull())
    write_snapshot(backfill_size(scanned, column), out_path)
    return JobRun(out_path, {"scan": counts(obs)})


def size_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """New snapshot where each stored payload's byte length replaces the recorded size."""
    out = new_work_dir(spark, "size_backfill")
    run_size_backfill(read_table(spark, data_dir, "images"), out)
    return spark.read.parquet(out)


SIZE_BACKFILL_SQL = """
SELECT row_key, image_orig, meta_location, meta_mimetype, meta_ads_id, meta_type,
       coalesce(CAST(octet_length(image_orig) AS BIGINT), meta_size) AS meta_size
FROM images
"""


def untyped_payload_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows holding a payload but a blank MIME type, with the payload's length."""
    images = read_table(spark, data_dir, "images")
    return select_untyped(images).select(ROW_KEY, byte_length(IMAGE_ORIG).alias("n_bytes"))


UNTYPED_PAYLOAD_LIST_SQL = """
SELECT row_key, octet_length(image_orig) AS n_bytes FROM images
WHERE octet_length(image_orig) > 0 AND NOT coalesce(regexp_matches(meta_mimetype, '\\S'), false)
"""


def backfill_mimetype(table: DataFrame, analyzer_factory=None, start=None, stop=None) -> DataFrame:
    """Fill blank MIME types of rows with a payload.

    By default the type comes from the payload's file signature, as a projection with no
    shuffle and no Python.  With `analyzer_factory` a user analyzer runs over the selected
    rows instead and its result is upserted.  Only rows in [start, stop) are analyzed; all
    others pass through unchanged, and non-blank values are never replaced, even when wrong.
    """
    if analyzer_factory is not None:
        return upsert_columns(table, analyzer_mimetypes(table, analyzer_factory, start, stop))
    target = payload_present(IMAGE_ORIG) & ~non_blank(META_MIMETYPE) & key_range_condition(start, stop)
    return table.withColumn(
        META_MIMETYPE, F.when(target, detect_mime(IMAGE_ORIG)).otherwise(F.col(META_MIMETYPE))
    )


def run_mimetype_backfill(table: DataFrame, out_path: str, start=None, stop=None) -> JobRun:
    in_range = key_range_condition(start, stop)
    has = payload_present(IMAGE_ORIG)
    blank = ~non_blank(META_MIMETYPE)
    scanned, obs = observed(
        table, "scan",
        attempts=in_range,
        mimetype_missing=in_range & blank,
        mimetype_exists=in_range & ~blank,
        image_missing=in_range & blank & ~has,
        image_analyzed=in_range & blank & has,
    )
    write_snapshot(backfill_mimetype(scanned, None, start, stop), out_path)
    return JobRun(out_path, {"scan": counts(obs)})


def mimetype_backfill(spark: SparkSession, data_dir: str, start=None, stop=None) -> DataFrame:
    """New snapshot with blank MIME types of payload rows filled from the detected format."""
    out = new_work_dir(spark, "mimetype_backfill")
    run_mimetype_backfill(read_table(spark, data_dir, "images"), out, start, stop)
    return spark.read.parquet(out)


MIMETYPE_BACKFILL_SQL = f"""
SELECT row_key, image_orig, meta_location,
       CASE WHEN octet_length(image_orig) > 0 AND NOT coalesce(regexp_matches(meta_mimetype, '\\S'), false)
            THEN {_DETECT_SQL} ELSE meta_mimetype END AS meta_mimetype,
       meta_ads_id, meta_type, meta_size
FROM images
"""


def payload_signature_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each present payload's format detected from its leading bytes."""
    images = read_table(spark, data_dir, "images", [ROW_KEY, IMAGE_ORIG])
    return images.where(payload_present(IMAGE_ORIG)).select(ROW_KEY, detect_mime(IMAGE_ORIG).alias("detected"))


PAYLOAD_SIGNATURE_DETECT_SQL = f"SELECT row_key, {_DETECT_SQL} AS detected FROM images WHERE octet_length(image_orig) > 0"


def mimetype_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose declared type (parameters dropped, trimmed, lower-cased) differs from the detected one."""
    images = read_table(spark, data_dir, "images", [ROW_KEY, IMAGE_ORIG, META_MIMETYPE])
    declared = normalized_mime(META_MIMETYPE)
    detected = detect_mime(IMAGE_ORIG)
    return images.where(payload_present(IMAGE_ORIG) & (F.length(declared) > 0) & (declared != detected)).select(
        ROW_KEY, F.col(META_MIMETYPE).alias("declared"), detected.alias("detected")
    )


_DECLARED_SQL = r"lower(regexp_replace(split_part(meta_mimetype, ';', 1), '^[\s\x0b\p{Z}]+|[\s\x0b\p{Z}]+$', '', 'g'))"

MIMETYPE_MISMATCH_SQL = f"""
SELECT row_key, meta_mimetype AS declared, {_DETECT_SQL} AS detected FROM images
WHERE octet_length(image_orig) > 0
  AND length({_DECLARED_SQL}) > 0
  AND {_DECLARED_SQL} <> {_DETECT_SQL}
"""


def format_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a payload counted by (detected format, declared MIME type as stored)."""
    images = read_table(spark, data_dir, "images", [IMAGE_ORIG, META_MIMETYPE])
    return (
        images.where(payload_present(IMAGE_ORIG))
        .groupBy(detect_mime(IMAGE_ORIG).alias("detected"), F.col(META_MIMETYPE).alias("declared"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


FORMAT_CENSUS_SQL = f"""
SELECT {_DETECT_SQL} AS detected, meta_mimetype AS declared, count(*) AS n
FROM images WHERE octet_length(image_orig) > 0 GROUP BY 1, 2
"""


def size_distribution_by_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total, min, max and mean payload size per detected format."""
    images = read_table(spark, data_dir, "images", [IMAGE_ORIG])
    size = byte_length(IMAGE_ORIG)
    return (
        images.where(payload_present(IMAGE_ORIG))
        .groupBy(detect_mime(IMAGE_ORIG).alias("detected"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(size).cast("bigint").alias("total_bytes"),
            F.min(size).alias("min_bytes"),
            F.max(size).alias("max_bytes"),
        )
        .withColumn("avg_bytes", F.col("total_bytes") / F.col("n"))
    )


SIZE_DISTRIBUTION_BY_FORMAT_SQL = f"""
SELECT {_DETECT_SQL} AS detected, count(*) AS n, sum(octet_length(image_orig)) AS total_bytes,
       min(octet_length(image_orig)) AS min_bytes, max(octet_length(image_orig)) AS max_bytes,
       sum(octet_length(image_orig)) / count(*) AS avg_bytes
FROM images WHERE octet_length(image_orig) > 0 GROUP BY 1
"""


def stale_size_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose recorded size differs from the stored payload's actual length."""
    images = read_table(spark, data_dir, "images", [ROW_KEY, IMAGE_ORIG, META_SIZE])
    actual = byte_length(IMAGE_ORIG)
    return images.where(F.col(META_SIZE).isNotNull() & F.col(IMAGE_ORIG).isNotNull() & (F.col(META_SIZE) != actual)).select(
        ROW_KEY, META_SIZE, actual.alias("actual_size")
    )


STALE_SIZE_REPORT_SQL = """
SELECT row_key, meta_size, CAST(octet_length(image_orig) AS BIGINT) AS actual_size FROM images
WHERE meta_size IS NOT NULL AND image_orig IS NOT NULL AND meta_size <> octet_length(image_orig)
"""


def analyzer_mimetypes(table: DataFrame, analyzer_factory=SignatureAnalyzer, start=None, stop=None) -> DataFrame:
    """MIME updates `(row_key, meta_mimetype)` from a user analyzer run over untyped rows.

    The analyzer's `data` is decoded as UTF-8 and its `col_name` is ignored.  Selection
    happens before the Python step, so only untyped rows cross into Python.
    """
    results = apply_analyzer(select_untyped(table, start, stop), analyzer_factory)
    return results.select(ROW_KEY, F.decode(F.col("data"), "UTF-8").alias(META_MIMETYPE))


def run_analyzer_backfill(table: DataFrame, out_path: str, analyzer_factory=SignatureAnalyzer,
                          start=None, stop=None) -> JobRun:
    updates, obs = observed(analyzer_mimetypes(table, analyzer_factory, start, stop), "analyze", image_analyzed=True)
    write_snapshot(upsert_columns(table, updates), out_path)
    return JobRun(out_path, {"analyze": counts(obs)})


def payload_analyzer_apply(spark: SparkSession, data_dir: str, analyzer_factory=SignatureAnalyzer) -> DataFrame:
    """New snapshot whose untyped payload rows carry the analyzer's result as MIME type.

    The default analyzer reads file signatures; pass any factory of objects with an
    `analyze(bytes) -> (col_name, data) | None` method.
    """
    out = new_work_dir(spark, "analyzer_apply")
    run_analyzer_backfill(read_table(spark, data_dir, "images"), out, analyzer_factory)
    return spark.read.parquet(out)


PAYLOAD_ANALYZER_APPLY_SQL = MIMETYPE_BACKFILL_SQL


def stored_payload_lines(table: DataFrame) -> DataFrame:
    """Export lines `(row_key, line)` of the catalog's own stored payloads."""
    return table.select(ROW_KEY, IMAGE_ORIG).where(payload_present(IMAGE_ORIG)).select(
        ROW_KEY, base64_line(ROW_KEY, IMAGE_ORIG).alias("line")
    )


def export_stored_payloads_tsv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored payloads as `row_key<TAB>base64` text files and return the lines read back."""
    out = new_work_dir(spark, "stored_export")
    write_base64_tsv(stored_payload_lines(read_table(spark, data_dir, "images")), out)
    lines = spark.read.text(out)
    return lines.select(F.substring_index("value", "\t", 1).alias(ROW_KEY), F.col("value").alias("line"))


EXPORT_STORED_PAYLOADS_TSV_SQL = """
SELECT row_key, row_key || chr(9) || to_base64(image_orig) AS line FROM images WHERE octet_length(image_orig) > 0
"""



def run_size_backfill_families(spark: SparkSession, family_dir: str, out_dir: str) -> dict[str, str]:
    """Size backfill on a per-family catalog.

    Reads only the keys and payloads of the payload dataset, plus the metadata dataset;
    only `(row_key, size)` pairs cross the shuffle, and only metadata is rewritten.
    """
    sizes = size_updates(read_family(spark, family_dir, "image"))
    return update_meta_family(spark, family_dir, lambda meta: upsert_columns(meta, sizes), out_dir)
