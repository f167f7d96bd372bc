"""Cheap estimates and partition planning: distinct ads, size quantiles, hot keys, key splits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobcatalog.functions.keys import object_key
from blobcatalog.functions.payload import byte_length, payload_present
from blobcatalog.functions.predicates import non_blank, non_empty
from blobcatalog.operators.ranking import RANK, segmented_scan
from blobcatalog.schema import IMAGE_ORIG, META_ADS_ID, META_LOCATION, ROW_KEY
from blobcatalog.sources.tables import read_table

QUANTILES = (0.5, 0.9, 0.99, 0.999)


def distinct_ads_estimate(spark: SparkSession, data_dir: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of the number of distinct non-empty ad ids (0.5% standard error)."""
    images = read_table(spark, data_dir, "images", [META_ADS_ID])
    return images.where(non_empty(META_ADS_ID)).agg(
        F.approx_count_distinct(META_ADS_ID, rsd).cast("double").alias("n_ads")
    )


def payload_size_quantiles(spark: SparkSession, data_dir: str, quantiles=QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of present payload sizes (rank error at most N / accuracy)."""
    images = read_table(spark, data_dir, "images", [IMAGE_ORIG])
    sizes = images.where(payload_present(IMAGE_ORIG)).select(byte_length(IMAGE_ORIG).alias("size"))
    qs = sizes.agg(F.percentile_approx("size", list(quantiles), accuracy).alias("q"))
    return qs.select(F.posexplode("q").alias("i", "size_bytes")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in quantiles]), F.col("i") + 1).alias("quantile"),
        F.col("size_bytes").cast("bigint"),
    )


def frequent_object_keys(spark: SparkSession, data_dir: str, share: float = 0.005) -> DataFrame:
    """Object keys used by at least `share` of the rows with a usable key, with exact counts.

    Counting is a partial aggregate (one row per key and task crosses the shuffle); the
    threshold is a scalar subquery over the same counts.
    """
    images = read_table(spark, data_dir, "images", [META_LOCATION])
    keys = images.select(object_key(META_LOCATION).alias("object_key")).where(non_blank("object_key"))
    per_key = keys.groupBy("object_key").agg(F.count(F.lit(1)).alias("n_rows"))
    total = per_key.agg(F.sum("n_rows")).scalar()
    return per_key.where(F.col("n_rows") >= F.lit(share) * total)


FREQUENT_OBJECT_KEYS_SQL = """
WITH k AS (SELECT regexp_extract(meta_location, '[^/]*$') AS object_key FROM images
           WHERE strpos(meta_location, '/') > 0 AND regexp_matches(regexp_extract(meta_location, '[^/]*$'), '\\S')),
c AS (SELECT object_key, count(*) AS n_rows FROM k GROUP BY 1)
SELECT * FROM c WHERE n_rows >= 0.005 * (SELECT sum(n_rows) FROM c)
"""


def key_split_points(table: DataFrame, n_ranges: int = 16, key: str = ROW_KEY) -> list[str]:
    """`n_ranges - 1` keys (byte order) cutting the table into ranges of equal size, give or take a row.

    A segmented scan ranks all keys without gathering them in one task, and only the chosen
    keys reach the Spark driver.
    """
    ranked, total = segmented_scan(table.select(key), [], [key])
    if total == 0:
        return []
    targets = sorted({(i * total) // n_ranges for i in range(1, n_ranges)})
    rows = ranked.where(F.col(RANK).isin(targets)).select(key, RANK).collect()
    return [r[key] for r in sorted(rows, key=lambda r: r[RANK])]


def range_split_points(spark: SparkSession, data_dir: str, n_ranges: int = 16) -> DataFrame:
    """15 row keys cutting the catalog into 16 key ranges of about equal size."""
    images = read_table(spark, data_dir, "images", [ROW_KEY])
    points = key_split_points(images, n_ranges)
    return spark.createDataFrame([(i + 1, k) for i, k in enumerate(points)], "split_no int, row_key string")
