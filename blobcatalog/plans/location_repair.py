"""Repair locations that miss their object by small faults of spelling, and fetch those payloads.

Only keys that name no object are repaired.  The rules run in a fixed order, and a repair
counts only if its result names an object, so a second run finds nothing to do.  The new
catalog and the log of its repairs are published as one release.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blobcatalog.functions.unicode import nfc
from blobcatalog.operators.skew import salted_join
from blobcatalog.plans.common import JobRun
from blobcatalog.schema import IMAGE_ORIG, META_LOCATION, ROW_KEY
from blobcatalog.sources.releases import current_release, new_release, publish
from blobcatalog.sources.storage import new_work_dir, work_root, write_snapshot
from blobcatalog.sources.tables import read_table

NON_ASCII = r"[^\x00-\x7F]"
#: What a key must hold for any rule to change it: a query, outer white space, or a character with several forms.
REPAIRABLE = rf"(?U)\?|\A\s|\s\z|{NON_ASCII}"


def named_object(location: str) -> Column:
    """The text after the last '/'; NULL if there is no '/'."""
    return F.when(F.contains(F.col(location), F.lit("/")), F.substring_index(location, "/", -1))


def repaired_keys(rows: DataFrame, key: str) -> DataFrame:
    """Add `repaired_key`, and the `rules` that changed the key: 'query', 'space' and 'form', in this order."""
    cut = rows.withColumn("_cut", F.substring_index(key, "?", 1)) \
        .withColumn("_trimmed", F.regexp_replace("_cut", r"(?U)\A\s+|\s+\z", ""))
    # ASCII text has one form only, so just the other keys go through Python.
    other = F.col("_trimmed").rlike(NON_ASCII)
    formed = cut.where(~other).withColumn("repaired_key", F.col("_trimmed")) \
        .unionByName(cut.where(other).withColumn("repaired_key", nfc("_trimmed")))
    steps = [(key, "_cut", "query"), ("_cut", "_trimmed", "space"), ("_trimmed", "repaired_key", "form")]
    return formed.withColumn("rules", F.array_compact(F.array(*[F.when(F.col(a) != F.col(b), name) for a, b, name in steps]))) \
        .drop("_cut", "_trimmed")


def rows_without_object(images: DataFrame, objects: DataFrame, **skew) -> DataFrame:
    """`row_key, meta_location, object_key` of rows whose object key equals none in the store."""
    keyed = images.select(ROW_KEY, META_LOCATION, named_object(META_LOCATION).alias("object_key")).where("object_key IS NOT NULL")
    return salted_join(keyed, objects.select("object_key"), "object_key", how="left_anti", **skew)


def find_repairs(broken: DataFrame, objects: DataFrame, **skew) -> DataFrame:
    """`row_key, old_location, new_location, object_key, rules` of rows whose repaired key names an object."""
    fixed = repaired_keys(broken.where(F.col("object_key").rlike(REPAIRABLE)).withColumnRenamed("object_key", "_old"), "_old") \
        .where("repaired_key != ''").withColumnRenamed("repaired_key", "object_key")
    folder = F.substring(F.col(META_LOCATION), F.lit(1), F.length(META_LOCATION) - F.length("_old"))
    return salted_join(fixed, objects.select("object_key"), "object_key", how="left_semi", **skew).select(
        ROW_KEY, F.col(META_LOCATION).alias("old_location"), F.concat(folder, "object_key").alias("new_location"), "object_key", "rules")


def with_repairs(images: DataFrame, repairs: DataFrame, objects: DataFrame, **skew) -> DataFrame:
    """The catalog with repaired locations and the payloads they name.

    Rows that no rule could change, nearly all, are passed on without a shuffle.
    """
    repairable = F.coalesce(named_object(META_LOCATION).rlike(REPAIRABLE), F.lit(False))
    joined = images.where(repairable).join(repairs.select(ROW_KEY, "new_location", "object_key"), ROW_KEY, "left")
    fetched = salted_join(joined, objects, "object_key", **skew)
    repaired = F.col("new_location").isNotNull()
    new = {META_LOCATION: F.coalesce("new_location", META_LOCATION), IMAGE_ORIG: F.when(repaired, F.col("content")).otherwise(F.col(IMAGE_ORIG))}
    return images.where(~repairable).unionByName(fetched.withColumns(new).select(*images.columns))


def run_location_repair(images: DataFrame, objects: DataFrame, root: str, **skew) -> JobRun:
    """Publish a release under `root` with the tables `catalog` and `repairs`.

    Counts the rows that needed repair, those repaired, and those still without an object.
    """
    spark = images.sparkSession
    work_root(spark)
    broken = rows_without_object(images, objects, **skew).checkpoint()
    release = new_release(spark, root)
    find_repairs(broken, objects, **skew).write.mode("errorifexists").parquet(f"{release}/repairs")
    repairs = spark.read.parquet(f"{release}/repairs")
    write_snapshot(with_repairs(images, repairs, objects, **skew), f"{release}/catalog")
    publish(spark, release)
    needed, repaired = broken.count(), repairs.count()
    return JobRun(release, {"repair": {"rows_needing_repair": needed, "repaired": repaired, "still_without_object": needed - repaired}})


def location_repair_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog after its locations were repaired and their payloads fetched."""
    root = new_work_dir(spark, "location_repair")
    run_location_repair(read_table(spark, data_dir, "images"), read_table(spark, data_dir, "bucket_objects"), root)
    return spark.read.parquet(f"{current_release(spark, root)}/catalog")


LOCATION_REPAIR_IMPORT_SQL = r"""
WITH keyed AS (SELECT *, CASE WHEN contains(meta_location, '/') THEN regexp_extract(meta_location, '[^/]*$') END AS k FROM images),
fixed AS (
  SELECT *, CASE WHEN k NOT IN (SELECT object_key FROM bucket_objects) THEN nfc_normalize(regexp_replace(
              split_part(k, '?', 1), '^[\s\x0B\x{85}\p{Z}]+|[\s\x0B\x{85}\p{Z}]+$', '', 'g')) END AS n
  FROM keyed)
SELECT row_key, CASE WHEN object_key IS NULL THEN image_orig ELSE content END AS image_orig,
       CASE WHEN object_key IS NULL THEN meta_location ELSE left(meta_location, length(meta_location) - length(k)) || n END AS meta_location,
       meta_mimetype, meta_ads_id, meta_type, meta_size
FROM fixed LEFT JOIN bucket_objects ON n = object_key AND n <> ''
"""
