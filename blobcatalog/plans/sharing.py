"""Sharing between rows and ads: duplicate payloads, shared object keys, linked ads.

Payloads are compared by SHA-256 digest plus length instead of shuffling the bytes
themselves: the shuffle carries 40 bytes per row however large the image.  Ads are the
non-empty ad ids, compared exactly.  Ad groups are connected components over the
(ad, payload) or (ad, object key) bipartite graph, never the quadratic ad-ad pair list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobcatalog.functions.keys import object_key
from blobcatalog.functions.payload import byte_length, payload_present
from blobcatalog.functions.predicates import non_blank, non_empty
from blobcatalog.operators.graph import connected_components
from blobcatalog.operators.similarity import jaccard_pairs
from blobcatalog.operators.skew import salted_join
from blobcatalog.schema import IMAGE_ORIG, META_ADS_ID, META_LOCATION, ROW_KEY
from blobcatalog.sources.tables import read_table

PLACEHOLDER_ROWS = 100


def payload_digest(c=IMAGE_ORIG) -> F.Column:
    """Identity of a payload's bytes: SHA-256 hex digest and length."""
    return F.concat(F.sha2(F.col(c), 256), F.lit(":"), byte_length(c).cast("string"))


def duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of rows holding byte-identical payloads (at least two rows per group)."""
    images = read_table(spark, data_dir, "images", [ROW_KEY, IMAGE_ORIG])
    rows = images.where(payload_present(IMAGE_ORIG)).select(
        ROW_KEY, payload_digest().alias("digest"), byte_length(IMAGE_ORIG).alias("n_bytes")
    )
    groups = rows.groupBy("digest").agg(
        F.count(F.lit(1)).alias("n_rows"), F.first("n_bytes").alias("n_bytes"),
        F.sort_array(F.collect_list(ROW_KEY)).alias("row_keys"),
    ).where(F.col("n_rows") >= 2)
    return groups.select(F.col("row_keys")[0].alias("first_row_key"), "n_rows", "n_bytes", "row_keys")


DUPLICATE_PAYLOADS_SQL = """
SELECT min(row_key) AS first_row_key, count(*) AS n_rows, CAST(any_value(octet_length(image_orig)) AS BIGINT) AS n_bytes,
       list_sort(list(row_key)) AS row_keys
FROM images WHERE octet_length(image_orig) > 0 GROUP BY image_orig HAVING count(*) >= 2
"""


def _usable_keys(images: DataFrame) -> DataFrame:
    return images.select(ROW_KEY, META_ADS_ID, object_key(META_LOCATION).alias("object_key")).where(non_blank("object_key"))


def shared_object_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Object keys named by at least two rows, with how many rows and distinct ads share each."""
    images = read_table(spark, data_dir, "images", [ROW_KEY, META_ADS_ID, META_LOCATION])
    return _usable_keys(images).groupBy("object_key").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct(F.when(non_empty(META_ADS_ID), F.col(META_ADS_ID))).alias("n_ads"),
    ).where(F.col("n_rows") >= 2)


_KEY_SQL = ("CASE WHEN meta_location IS NULL THEN NULL WHEN strpos(meta_location, '/') = 0 THEN '' "
            "ELSE regexp_extract(meta_location, '[^/]*$') END")

SHARED_OBJECT_KEYS_SQL = f"""
SELECT k AS object_key, count(*) AS n_rows, count(DISTINCT CASE WHEN length(meta_ads_id) > 0 THEN meta_ads_id END) AS n_ads
FROM (SELECT meta_ads_id, {_KEY_SQL} AS k FROM images) WHERE regexp_matches(k, '\\S') GROUP BY k HAVING count(*) >= 2
"""


def _ad_payloads(images: DataFrame) -> DataFrame:
    return images.where(non_empty(META_ADS_ID) & payload_present(IMAGE_ORIG)).select(
        F.col(META_ADS_ID).alias("ads_id"), payload_digest().alias("digest")
    ).distinct()


def ads_sharing_payloads(spark: SparkSession, data_dir: str, **skew) -> DataFrame:
    """Pairs of ads (a < b) holding a byte-identical payload, with the number of payloads shared.

    The pair list is the result itself; a payload held by many ads is split over several
    tasks by the salted self-join.
    """
    images = read_table(spark, data_dir, "images", [META_ADS_ID, IMAGE_ORIG])
    pairs = _ad_payloads(images)
    left = pairs.select(F.col("ads_id").alias("ad_a"), "digest")
    right = pairs.select(F.col("ads_id").alias("ad_b"), "digest")
    joined = salted_join(left, right, "digest", how="inner", salt_by="ad_a", **skew)
    return joined.where(F.col("ad_a") < F.col("ad_b")).groupBy("ad_a", "ad_b").agg(
        F.count(F.lit(1)).alias("n_shared")
    )


_AD_PAYLOADS_SQL = "SELECT DISTINCT meta_ads_id AS ads_id, image_orig AS p FROM images WHERE length(meta_ads_id) > 0 AND octet_length(image_orig) > 0"

ADS_SHARING_PAYLOADS_SQL = f"""
SELECT x.ads_id AS ad_a, y.ads_id AS ad_b, count(DISTINCT x.p) AS n_shared
FROM ({_AD_PAYLOADS_SQL}) x JOIN ({_AD_PAYLOADS_SQL}) y ON x.p = y.p AND x.ads_id < y.ads_id GROUP BY 1, 2
"""


def _ads(images: DataFrame) -> DataFrame:
    return images.where(non_empty(META_ADS_ID)).select(F.col(META_ADS_ID).alias("node")).distinct()


def ad_components_shared_payloads(spark: SparkSession, data_dir: str, **skew) -> DataFrame:
    """Ads grouped through byte-identical payloads over any number of hops."""
    images = read_table(spark, data_dir, "images", [META_ADS_ID, IMAGE_ORIG])
    edges = _ad_payloads(images).select(F.col("ads_id").alias("node"), F.col("digest").alias("item"))
    comp = connected_components(_ads(images), edges, **skew)
    return comp.select(F.col("node").alias("ads_id"), "component")


def ad_components_shared_objects(spark: SparkSession, data_dir: str, placeholder_rows: int = PLACEHOLDER_ROWS,
                                 **skew) -> DataFrame:
    """Ads grouped through shared object keys, ignoring keys named by more than `placeholder_rows` rows."""
    images = read_table(spark, data_dir, "images", [ROW_KEY, META_ADS_ID, META_LOCATION])
    keyed = _usable_keys(images)
    per_key = keyed.groupBy("object_key").agg(F.count(F.lit(1)).alias("_rows"))
    kept = per_key.where(F.col("_rows") <= F.lit(placeholder_rows)).select("object_key")
    linked = keyed.where(non_empty(META_ADS_ID)).join(kept, "object_key", "left_semi")
    edges = linked.select(F.col(META_ADS_ID).alias("node"), F.col("object_key").alias("item"))
    comp = connected_components(_ads(images), edges, **skew)
    return comp.select(F.col("node").alias("ads_id"), "component")


def ad_similarity_jaccard(spark: SparkSession, data_dir: str, threshold: float = 0.5, **skew) -> DataFrame:
    """Pairs of ads whose object-key sets have Jaccard similarity >= threshold, exactly."""
    images = read_table(spark, data_dir, "images", [ROW_KEY, META_ADS_ID, META_LOCATION])
    sets = _usable_keys(images).where(non_empty(META_ADS_ID)).select(
        F.col(META_ADS_ID).alias("entity"), F.col("object_key").alias("token")
    )
    pairs = jaccard_pairs(sets, threshold=threshold, **skew)
    return pairs.select(F.col("a").alias("ad_a"), F.col("b").alias("ad_b"), "jaccard")


AD_SIMILARITY_JACCARD_SQL = f"""
WITH s AS (SELECT DISTINCT meta_ads_id AS ad, k FROM (SELECT meta_ads_id, {_KEY_SQL} AS k FROM images)
           WHERE length(meta_ads_id) > 0 AND regexp_matches(k, '\\S')),
n AS (SELECT ad, count(*) AS sz FROM s GROUP BY ad),
i AS (SELECT x.ad AS a, y.ad AS b, count(*) AS inter FROM s x JOIN s y ON x.k = y.k AND x.ad < y.ad GROUP BY 1, 2)
SELECT a AS ad_a, b AS ad_b, inter / (na.sz + nb.sz - inter) AS jaccard
FROM i JOIN n na ON na.ad = a JOIN n nb ON nb.ad = b WHERE inter / (na.sz + nb.sz - inter) >= 0.5
"""
