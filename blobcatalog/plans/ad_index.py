"""The inverted ad index: ad id -> sorted set of image row keys, and reports on ads.

The index job scans only the metadata columns, takes every (ad id, row key) pair of rows
whose ad id is non-empty (white space counts; ids are exact strings) and adds them to the
existing index.  Nothing is removed, so stale pairs stay; a rebuild starts from the catalog
alone.  Grouping is a partial aggregate: each task sends one partial set per ad through the
shuffle.  Because one hot ad can hold a tenth of all rows, `ad_index_pairs` (one pair per
row, no grouping) and `ad_index_chunked` (lists cut into chunks, ranked without a
single-task group) are offered as skew-safe forms.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blobcatalog.functions.predicates import non_empty
from blobcatalog.operators.counters import counts, observed
from blobcatalog.operators.ranking import rank_within_groups
from blobcatalog.operators.selection import ad_pairs, visible_meta
from blobcatalog.plans.catalog_scans import SAMPLE_START, SAMPLE_STOP
from blobcatalog.plans.common import JobRun
from blobcatalog.schema import IMAGE_ORIG, META_ADS_ID, ROW_KEY
from blobcatalog.sources.storage import new_work_dir
from blobcatalog.sources.tables import read_table

CHUNK_SIZE = 1000


def index_pairs(index: DataFrame) -> DataFrame:
    """The (ads_id, row_key) pairs an index holds."""
    return index.select("ads_id", F.explode("image_ids").alias(ROW_KEY))


def group_pairs(pairs: DataFrame) -> DataFrame:
    """One row per ad: the sorted (byte order), distinct set of its row keys."""
    return pairs.groupBy("ads_id").agg(F.sort_array(F.collect_set(ROW_KEY)).alias("image_ids"))


def build_inverted_index(images: DataFrame, existing: DataFrame | None = None, start=None, stop=None) -> DataFrame:
    """Existing index pairs plus the catalog's current pairs in [start, stop), grouped by ad."""
    pairs = ad_pairs(images, start, stop)
    if existing is not None:
        pairs = index_pairs(existing).unionByName(pairs)
    return group_pairs(pairs)


def run_index_build(images: DataFrame, existing: DataFrame | None, out_path: str, start=None, stop=None) -> JobRun:
    """Write the updated index as a new table at `out_path`; count the scan and the pairs."""
    scanned, scan_obs = observed(
        visible_meta(images, start=start, stop=stop).select(ROW_KEY, META_ADS_ID),
        "scan",
        attempts=True,
        ads_id_exists=non_empty(META_ADS_ID),
        ads_id_missing=~non_empty(META_ADS_ID),
    )
    pairs = scanned.where(non_empty(META_ADS_ID)).select(F.col(META_ADS_ID).alias("ads_id"), ROW_KEY)
    pairs, write_obs = observed(pairs, "write", pairs_written=True)
    if existing is not None:
        pairs = index_pairs(existing).unionByName(pairs)
    group_pairs(pairs).write.mode("errorifexists").parquet(out_path)
    return JobRun(out_path, {"scan": counts(scan_obs), "write": counts(write_obs)})


def ad_index_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add every current (ad, image) pair to the existing index; return the whole new index."""
    images = read_table(spark, data_dir, "images")
    existing = read_table(spark, data_dir, "ads_index")
    out = new_work_dir(spark, "ad_index")
    run_index_build(images, existing, out)
    return spark.read.parquet(out)


_PAIRS_SQL = "SELECT meta_ads_id AS ads_id, row_key FROM images WHERE length(meta_ads_id) > 0"
_OLD_PAIRS_SQL = "SELECT ads_id, unnest(image_ids) AS row_key FROM ads_index"

AD_INDEX_BUILD_SQL = f"""
SELECT ads_id, list_sort(list_distinct(list(row_key))) AS image_ids
FROM ({_OLD_PAIRS_SQL} UNION ALL {_PAIRS_SQL}) GROUP BY ads_id
"""


def ad_index_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index from the current catalog alone; stale pairs are dropped."""
    images = read_table(spark, data_dir, "images")
    out = new_work_dir(spark, "ad_index_rebuild")
    run_index_build(images, None, out)
    return spark.read.parquet(out)


AD_INDEX_REBUILD_SQL = f"""
SELECT ads_id, list_sort(list_distinct(list(row_key))) AS image_ids FROM ({_PAIRS_SQL}) GROUP BY ads_id
"""


def ad_index_key_range(spark: SparkSession, data_dir: str, start=SAMPLE_START, stop=SAMPLE_STOP) -> DataFrame:
    """Add to the existing index only pairs of rows whose key is in [start, stop) (byte order)."""
    images = read_table(spark, data_dir, "images")
    existing = read_table(spark, data_dir, "ads_index")
    out = new_work_dir(spark, "ad_index_range")
    run_index_build(images, existing, out, start, stop)
    return spark.read.parquet(out)


AD_INDEX_KEY_RANGE_SQL = f"""
SELECT ads_id, list_sort(list_distinct(list(row_key))) AS image_ids
FROM ({_OLD_PAIRS_SQL} UNION ALL
      SELECT meta_ads_id AS ads_id, row_key FROM images
      WHERE length(meta_ads_id) > 0 AND row_key >= '1' AND row_key < '20000000')
GROUP BY ads_id
"""


def ad_index_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog's (ad, image) pairs, one per row: the index without a per-ad group.

    Row keys are unique in the catalog, so the pairs are already distinct and no shuffle
    is needed.
    """
    return ad_pairs(read_table(spark, data_dir, "images"))


AD_INDEX_PAIRS_SQL = _PAIRS_SQL


def chunked_index(pairs: DataFrame, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Each ad's sorted keys cut into consecutive chunks of `chunk_size`: (ads_id, chunk_no, image_ids).

    Ranks come from a segmented scan, so a hot ad is spread over many tasks, and each
    final group holds at most `chunk_size` keys.
    """
    ranked = rank_within_groups(pairs.distinct(), ["ads_id"], [ROW_KEY], rank_col="rank")
    chunked = ranked.withColumn("chunk_no", F.floor(F.col("rank") / F.lit(chunk_size)).cast("int"))
    return chunked.groupBy("ads_id", "chunk_no").agg(F.sort_array(F.collect_list(ROW_KEY)).alias("image_ids"))


def ad_index_chunked(spark: SparkSession, data_dir: str, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """The rebuilt index with each ad's key list cut into chunks of at most 1,000 keys."""
    return chunked_index(ad_pairs(read_table(spark, data_dir, "images")), chunk_size)


AD_INDEX_CHUNKED_SQL = f"""
SELECT ads_id, CAST((rn - 1) // 1000 AS INTEGER) AS chunk_no, list(row_key ORDER BY row_key) AS image_ids
FROM (SELECT ads_id, row_key, row_number() OVER (PARTITION BY ads_id ORDER BY row_key) AS rn
      FROM (SELECT DISTINCT * FROM ({_PAIRS_SQL})))
GROUP BY ads_id, chunk_no
"""


def stale_index_pairs(images: DataFrame, existing: DataFrame) -> DataFrame:
    """Index pairs the catalog no longer supports: 'row_gone' or 'ad_changed'."""
    current = images.select(ROW_KEY, F.col(META_ADS_ID).alias("current_ad"), F.lit(True).alias("_row"))
    joined = index_pairs(existing).join(current, ROW_KEY, "left")
    return joined.where(~F.col("ads_id").eqNullSafe(F.col("current_ad"))).select(
        "ads_id", ROW_KEY,
        F.when(F.col("_row").isNull(), F.lit("row_gone")).otherwise(F.lit("ad_changed")).alias("reason"),
    )


def ad_index_stale_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of the existing index whose row is gone or now belongs to another ad."""
    return stale_index_pairs(read_table(spark, data_dir, "images"), read_table(spark, data_dir, "ads_index"))


AD_INDEX_STALE_PAIRS_SQL = f"""
SELECT p.ads_id, p.row_key, CASE WHEN i.row_key IS NULL THEN 'row_gone' ELSE 'ad_changed' END AS reason
FROM ({_OLD_PAIRS_SQL}) p LEFT JOIN images i ON p.row_key = i.row_key
WHERE i.meta_ads_id IS DISTINCT FROM p.ads_id
"""


def ad_index_missing_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current pairs of the catalog that the existing index lacks."""
    images = read_table(spark, data_dir, "images")
    existing = read_table(spark, data_dir, "ads_index")
    return ad_pairs(images).join(index_pairs(existing), ["ads_id", ROW_KEY], "left_anti")


AD_INDEX_MISSING_PAIRS_SQL = f"""
SELECT ads_id, row_key FROM ({_PAIRS_SQL}) EXCEPT ALL SELECT ads_id, row_key FROM ({_OLD_PAIRS_SQL})
"""


def ad_image_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per ad: its images, those with a stored payload, and their stored bytes."""
    images = read_table(spark, data_dir, "images", [ROW_KEY, META_ADS_ID, IMAGE_ORIG])
    length = F.octet_length(IMAGE_ORIG)
    return (
        images.where(non_empty(META_ADS_ID))
        .groupBy(F.col(META_ADS_ID).alias("ads_id"))
        .agg(
            F.count(F.lit(1)).alias("n_images"),
            F.count_if(length > 0).cast("bigint").alias("n_with_payload"),
            F.coalesce(F.sum(F.when(length > 0, length)), F.lit(0)).cast("bigint").alias("payload_bytes"),
        )
    )


AD_IMAGE_COUNTS_SQL = """
SELECT meta_ads_id AS ads_id, count(*) AS n_images,
       count(*) FILTER (WHERE octet_length(image_orig) > 0) AS n_with_payload,
       coalesce(sum(octet_length(image_orig)) FILTER (WHERE octet_length(image_orig) > 0), 0) AS payload_bytes
FROM images WHERE length(meta_ads_id) > 0 GROUP BY meta_ads_id
"""


def top_ads_by_images(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k ads with most images (ties by ad id), ranked 1..k.

    Counting is a partial aggregate; the top k is a bounded `TakeOrderedAndProject`.
    """
    images = read_table(spark, data_dir, "images", [META_ADS_ID])
    per_ad = images.where(non_empty(META_ADS_ID)).groupBy(F.col(META_ADS_ID).alias("ads_id")).agg(
        F.count(F.lit(1)).alias("n_images")
    )
    top = per_ad.orderBy(F.desc("n_images"), F.asc("ads_id")).limit(k)
    w = Window.orderBy(F.desc("n_images"), F.asc("ads_id"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "ads_id", "n_images")


TOP_ADS_BY_IMAGES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY n_images DESC, ads_id) AS INTEGER) AS rank, ads_id, n_images
FROM (SELECT meta_ads_id AS ads_id, count(*) AS n_images FROM images WHERE length(meta_ads_id) > 0 GROUP BY 1)
ORDER BY n_images DESC, ads_id LIMIT 20
"""
