"""A whole maintenance cycle: merge scraped metadata, fetch missing payloads, fill types and sizes, update the ad index.

The new catalog and the index that belongs to it are published as one release, so no reader
sees one without the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobcatalog.functions.keys import object_key
from blobcatalog.functions.payload import byte_length, detect_mime, payload_present
from blobcatalog.functions.predicates import non_blank, non_empty
from blobcatalog.operators.counters import count_outcomes, counts, observed
from blobcatalog.operators.fetch import lookup_objects
from blobcatalog.operators.upsert import upsert_columns
from blobcatalog.plans.ad_index import run_index_build
from blobcatalog.plans.common import JobRun
from blobcatalog.schema import IMAGE_ORIG, META_LOCATION, META_MIMETYPE, META_SIZE, ROW_KEY
from blobcatalog.sources.releases import current_release, new_release, publish
from blobcatalog.sources.storage import new_work_dir, write_snapshot
from blobcatalog.sources.tables import read_table


def with_missing_payloads(images: DataFrame, objects: DataFrame, **skew):
    """The catalog with payloads fetched for rows that have none, and the fetches' counts.

    Rows that have a payload stay where they are; only the others meet the store's objects.
    An absent or empty object changes nothing.
    """
    missing = images.where(~payload_present(IMAGE_ORIG)).withColumn(
        "_key", F.when(non_blank(object_key(META_LOCATION)), object_key(META_LOCATION)))
    tried, filled = F.col("_key").isNotNull(), F.coalesce(F.col("n_bytes") > 0, F.lit(False))
    fetched, seen = observed(lookup_objects(missing, objects, key="_key", **skew), "fetch", rows_without_payload=True, attempts=tried,
                             objects_fetched=filled, zero_bytes=F.col("n_bytes") == 0, service_error=tried & ~F.col("found"))
    new = fetched.withColumn(IMAGE_ORIG, F.when(filled, F.col("content")).otherwise(F.col(IMAGE_ORIG))).select(*images.columns)
    return images.where(payload_present(IMAGE_ORIG)).unionByName(new), seen


def run_catalog_refresh(images: DataFrame, source: DataFrame, objects: DataFrame, index: DataFrame, root: str, **skew) -> JobRun:
    """Publish a release under `root` with the tables `catalog` and `ads_index`; count every stage's outcomes.

    Non-empty metadata cells of `source` win.  Blank MIME types of rows with a payload are
    detected from it, and sizes are those of the stored payloads.  The index keeps all old pairs.
    """
    spark = images.sparkSession
    columns = [c for c in source.columns if c != ROW_KEY]
    writes = source.select(ROW_KEY, *[F.when(non_empty(c), F.col(c)).alias(c) for c in columns])
    merge = count_outcomes(writes, attempts=True, **{f"{c}_copied": F.col(c).isNotNull() for c in columns}).first().asDict()
    filled, fetch_seen = with_missing_payloads(upsert_columns(images, writes), objects, **skew)
    untyped = payload_present(IMAGE_ORIG) & ~non_blank(META_MIMETYPE)
    size = F.coalesce(byte_length(IMAGE_ORIG), F.col(META_SIZE))
    filled, seen = observed(filled, "write", rows_written=True, types_filled=untyped, sizes_changed=~size.eqNullSafe(F.col(META_SIZE)))
    release = new_release(spark, root)
    write_snapshot(filled.withColumns({META_MIMETYPE: F.when(untyped, detect_mime(IMAGE_ORIG)).otherwise(F.col(META_MIMETYPE)), META_SIZE: size}),
                   f"{release}/catalog")
    run = run_index_build(spark.read.parquet(f"{release}/catalog"), index, f"{release}/ads_index")
    publish(spark, release)
    return JobRun(release, {"merge": merge, "fetch": counts(fetch_seen), "write": counts(seen),
                            **{f"index_{stage}": values for stage, values in run.counters.items()}})


def catalog_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after a maintenance cycle, read from the release that the cycle published."""
    root = new_work_dir(spark, "catalog_refresh")
    run_catalog_refresh(*[read_table(spark, data_dir, t) for t in ("images", "scrape_metadata", "bucket_objects", "ads_index")], root)
    return spark.read.parquet(f"{current_release(spark, root)}/catalog")


CATALOG_REFRESH_SQL = r"""
WITH merged AS (
  SELECT coalesce(i.row_key, s.row_key) AS row_key, image_orig, coalesce(s.l, i.meta_location) AS meta_location,
         coalesce(s.m, i.meta_mimetype) AS meta_mimetype, coalesce(s.a, i.meta_ads_id) AS meta_ads_id, meta_type, meta_size
  FROM images i FULL JOIN (SELECT row_key, nullif(meta_location, '') l, nullif(meta_mimetype, '') m, nullif(meta_ads_id, '') a
                           FROM scrape_metadata WHERE coalesce(l, m, a) IS NOT NULL) s ON i.row_key = s.row_key),
filled AS (
  SELECT m.* REPLACE (CASE WHEN octet_length(image_orig) > 0 OR octet_length(content) = 0 OR content IS NULL
                           THEN image_orig ELSE content END AS image_orig)
  FROM merged m LEFT JOIN bucket_objects o
    ON contains(meta_location, '/') AND object_key = regexp_extract(meta_location, '[^/]*$') AND regexp_matches(object_key, '[^\s\p{Z}\x{85}]')),
typed AS (
  SELECT *, hex(image_orig) AS h, octet_length(image_orig) > 0 AND NOT regexp_matches(coalesce(meta_mimetype, ''), '[^\s\p{Z}\x{85}]') AS untyped
  FROM filled)
SELECT row_key, image_orig, meta_location,
       CASE WHEN NOT coalesce(untyped, false) THEN meta_mimetype WHEN h LIKE 'FFD8FF%' THEN 'image/jpeg' WHEN h LIKE '89504E470D0A1A0A%' THEN 'image/png'
            WHEN h LIKE '474946383761%' OR h LIKE '474946383961%' THEN 'image/gif' ELSE 'application/octet-stream' END AS meta_mimetype,
       meta_ads_id, meta_type, coalesce(octet_length(image_orig), meta_size) AS meta_size
FROM typed
"""
