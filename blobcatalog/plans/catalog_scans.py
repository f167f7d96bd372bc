"""Catalog reads and listings: family and key-range scans, fetch lists and health counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobcatalog.functions.keys import location_origin, object_key
from blobcatalog.functions.payload import payload_present
from blobcatalog.functions.predicates import any_not_null, non_blank, non_empty
from blobcatalog.operators.counters import count_outcomes
from blobcatalog.operators.scans import list_row_keys, scan_cells, scan_columns, scan_families
from blobcatalog.operators.selection import find_missing, resolve_object_keys
from blobcatalog.schema import (
    CATALOG_COLUMNS,
    CELL_COLUMNS,
    IMAGE_ORIG,
    META_ADS_ID,
    META_COLUMNS,
    META_LOCATION,
    META_TYPE,
    ROW_KEY,
)
from blobcatalog.sources.tables import read_table

# Default key range of range-limited trial runs: string bounds, compared in byte order.
SAMPLE_START, SAMPLE_STOP = "1", "20000000"

# SQL fragments (DuckDB dialect) for the oracle queries below.
_KEY_SQL = ("CASE WHEN meta_location IS NULL THEN NULL WHEN strpos(meta_location, '/') = 0 THEN '' "
            "ELSE regexp_extract(meta_location, '[^/]*$') END")
_ANY_META_SQL = ("(meta_location IS NOT NULL OR meta_mimetype IS NOT NULL OR meta_ads_id IS NOT NULL "
                 "OR meta_type IS NOT NULL OR meta_size IS NOT NULL)")
_ANY_CELL_SQL = f"(image_orig IS NOT NULL OR {_ANY_META_SQL})"


def family_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key and metadata columns of every row with a metadata cell; the payload is never read."""
    images = read_table(spark, data_dir, "images")
    return scan_families(images, "meta")


FAMILY_SCAN_SQL = f"""
SELECT row_key, meta_location, meta_mimetype, meta_ads_id, meta_type, meta_size
FROM images WHERE {_ANY_META_SQL}
"""


def key_range_scan(spark: SparkSession, data_dir: str, start=SAMPLE_START, stop=SAMPLE_STOP) -> DataFrame:
    """All columns of rows with a cell whose key lies in [start, stop) in byte order."""
    images = read_table(spark, data_dir, "images")
    return scan_cells(images, CELL_COLUMNS, start, stop).select(*CATALOG_COLUMNS)


KEY_RANGE_SCAN_SQL = f"""
SELECT * FROM images
WHERE row_key >= '1' AND row_key < '20000000' AND {_ANY_CELL_SQL}
"""


def typed_column_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key, payload and image type as typed, renamed columns `id, image, meta`."""
    images = read_table(spark, data_dir, "images")
    return scan_columns(images, {IMAGE_ORIG: ("image", "binary"), META_TYPE: ("meta", "string")})


TYPED_COLUMN_SCAN_SQL = """
SELECT row_key AS id, image_orig AS image, meta_type AS meta FROM images
WHERE image_orig IS NOT NULL OR meta_type IS NOT NULL
"""


def row_key_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys of rows holding a payload or an image-type cell (empty values count)."""
    images = read_table(spark, data_dir, "images")
    return list_row_keys(images, [IMAGE_ORIG, META_TYPE])


ROW_KEY_LISTING_SQL = "SELECT row_key FROM images WHERE image_orig IS NOT NULL OR meta_type IS NOT NULL"


def object_keys_nonblank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The export's fetch list: visible rows whose object key is non-blank."""
    return resolve_object_keys(read_table(spark, data_dir, "images"), "non_blank")


OBJECT_KEYS_NONBLANK_SQL = f"""
SELECT row_key, k AS object_key FROM (SELECT row_key, {_KEY_SQL} AS k FROM images WHERE {_ANY_META_SQL})
WHERE regexp_matches(k, '\\S')
"""


def object_keys_nonempty(spark: SparkSession, data_dir: str) -> DataFrame:
    """The import's fetch list: visible rows whose object key has at least one character."""
    return resolve_object_keys(read_table(spark, data_dir, "images"), "non_empty")


OBJECT_KEYS_NONEMPTY_SQL = f"""
SELECT row_key, k AS object_key FROM (SELECT row_key, {_KEY_SQL} AS k FROM images WHERE {_ANY_META_SQL})
WHERE length(k) > 0
"""


def present_ad_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows carrying an ad id (white space alone counts), with the id as stored."""
    images = read_table(spark, data_dir, "images")
    return images.select(ROW_KEY, META_ADS_ID).where(non_empty(META_ADS_ID))


PRESENT_AD_IDS_SQL = "SELECT row_key, meta_ads_id FROM images WHERE length(meta_ads_id) > 0"


def missing_payload_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows without a payload that name a non-blank object key, with that key."""
    return find_missing(read_table(spark, data_dir, "images"))


MISSING_PAYLOAD_LIST_SQL = f"""
SELECT row_key, k AS object_key FROM (
  SELECT row_key, image_orig, {_KEY_SQL} AS k FROM images WHERE {_ANY_CELL_SQL})
WHERE (image_orig IS NULL OR octet_length(image_orig) = 0) AND regexp_matches(k, '\\S')
"""


def audit_missing(images: DataFrame, start=None, stop=None) -> DataFrame:
    """Counts only -- fetch nothing, write nothing -- of rows with a cell in [start, stop).

    image_exists: a payload with at least one byte; recoverable: no payload but a non-blank
    object key; no_location: neither.  The three add up to attempts.
    """
    cols = [IMAGE_ORIG, *META_COLUMNS]
    rows = scan_cells(images, cols, start, stop)
    has = payload_present(IMAGE_ORIG)
    keyed = non_blank(object_key(META_LOCATION))
    return count_outcomes(
        rows,
        attempts=True,
        image_exists=has,
        recoverable=~has & keyed,
        no_location=~has & ~keyed,
    )


def missing_payload_audit(spark: SparkSession, data_dir: str, start=None, stop=None) -> DataFrame:
    """Counts of rows that have a payload, could recover one, or have no usable location."""
    return audit_missing(read_table(spark, data_dir, "images"), start, stop)


MISSING_PAYLOAD_AUDIT_SQL = f"""
WITH r AS (
  SELECT image_orig IS NOT NULL AND octet_length(image_orig) > 0 AS has,
         coalesce(regexp_matches({_KEY_SQL}, '\\S'), false) AS keyed
  FROM images WHERE {_ANY_CELL_SQL})
SELECT count(*) AS attempts, count(*) FILTER (WHERE has) AS image_exists,
       count(*) FILTER (WHERE NOT has AND keyed) AS recoverable,
       count(*) FILTER (WHERE NOT has AND NOT keyed) AS no_location
FROM r
"""


def catalog_health(images: DataFrame) -> DataFrame:
    """One row of catalog state counts; absent + empty + present payloads = rows."""
    length = F.octet_length(IMAGE_ORIG)
    key = object_key(META_LOCATION)
    return count_outcomes(
        images,
        n_rows=True,
        n_no_cell=~any_not_null(CELL_COLUMNS),
        n_payload_absent=F.col(IMAGE_ORIG).isNull(),
        n_payload_empty=length == 0,
        n_payload_present=length > 0,
        n_no_meta=~any_not_null(META_COLUMNS),
        n_ad_present=non_empty(META_ADS_ID),
        n_key_nonblank=non_blank(key),
    )


def catalog_health_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payload states, missing metadata, usable locations and ad coverage in one row."""
    return catalog_health(read_table(spark, data_dir, "images"))


CATALOG_HEALTH_SUMMARY_SQL = f"""
SELECT count(*) AS n_rows,
       count(*) FILTER (WHERE NOT {_ANY_CELL_SQL}) AS n_no_cell,
       count(*) FILTER (WHERE image_orig IS NULL) AS n_payload_absent,
       count(*) FILTER (WHERE octet_length(image_orig) = 0) AS n_payload_empty,
       count(*) FILTER (WHERE octet_length(image_orig) > 0) AS n_payload_present,
       count(*) FILTER (WHERE NOT {_ANY_META_SQL}) AS n_no_meta,
       count(*) FILTER (WHERE length(meta_ads_id) > 0) AS n_ad_present,
       count(*) FILTER (WHERE regexp_matches({_KEY_SQL}, '\\S')) AS n_key_nonblank
FROM images
"""


def location_origin_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows per location origin (scheme and host or bucket); NULL groups non-URI paths."""
    images = read_table(spark, data_dir, "images", [META_LOCATION])
    return (
        images.where(F.col(META_LOCATION).isNotNull())
        .groupBy(location_origin(META_LOCATION).alias("origin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )


LOCATION_ORIGIN_CENSUS_SQL = """
SELECT CASE WHEN strpos(meta_location, '://') = 0 THEN NULL
            WHEN strpos(substr(meta_location, strpos(meta_location, '://') + 3), '/') = 0 THEN meta_location
            ELSE substr(meta_location, 1, strpos(meta_location, '://') + 1
                        + strpos(substr(meta_location, strpos(meta_location, '://') + 3), '/')) END AS origin,
       count(*) AS n
FROM images WHERE meta_location IS NOT NULL GROUP BY 1
"""
