"""A catalog whose payloads are stored once each, under their SHA-256 digest.

The catalog keeps the digest in place of the bytes, so reposted images take no extra space
and metadata jobs never touch payloads.  An absent payload has no digest; an empty one has
that of zero bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from blobcatalog.functions.payload import byte_length
from blobcatalog.operators.skew import salted_join
from blobcatalog.plans.common import JobRun
from blobcatalog.schema import IMAGE_ORIG, ROW_KEY
from blobcatalog.sources.storage import new_work_dir, write_snapshot
from blobcatalog.sources.tables import read_table

DIGEST = "payload_sha256"


def with_references(images: DataFrame) -> DataFrame:
    """The catalog with each payload's digest in place of the payload."""
    return images.select(*[F.sha2(IMAGE_ORIG, 256).alias(DIGEST) if c == IMAGE_ORIG else c for c in images.columns])


def distinct_payloads(images: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """`payload_sha256, content` of each distinct payload that `stored` lacks.

    Equal payloads meet within a task first, so a frequent one is sent on once per task.
    """
    payloads = images.where(F.col(IMAGE_ORIG).isNotNull()).select(F.sha2(IMAGE_ORIG, 256).alias(DIGEST), F.col(IMAGE_ORIG).alias("content"))
    if stored is not None:
        payloads = payloads.join(stored.select(DIGEST), DIGEST, "left_anti")
    return payloads.dropDuplicates([DIGEST])


def restored_catalog(catalog: DataFrame, payloads: DataFrame) -> DataFrame:
    """The catalog with its payloads put back by their digests."""
    joined = salted_join(catalog, payloads, DIGEST, how="left")
    return joined.select(*[F.col("content").alias(IMAGE_ORIG) if c == DIGEST else c for c in catalog.columns])


def store_faults(images: DataFrame, catalog: DataFrame, payloads: DataFrame) -> dict[str, int]:
    """What keeps a stored catalog from giving back the input; all counts are 0 if it does.

    No payload is moved: stored bytes are held against their own digest, references against
    the stored digests, and the catalog's rows against digests of the input.
    """
    own = payloads.select(DIGEST, (F.sha2("content", 256) == F.col(DIGEST)).alias("right"))
    totals = own.agg(F.count_if(~F.col("right")).alias("wrong"), (F.count(F.lit(1)) - F.count_distinct(DIGEST)).alias("repeated")).first()
    named = catalog.select(DIGEST).where(F.col(DIGEST).isNotNull()).distinct()
    expected = with_references(images)
    return {"payloads_changed": totals["wrong"], "payloads_repeated": totals["repeated"],
            "references_without_payload": named.join(payloads.select(DIGEST), DIGEST, "left_anti").count(),
            "rows_lost": expected.exceptAll(catalog).count(), "rows_added": catalog.exceptAll(expected).count()}


def _sized(rows: DataFrame, column: str) -> tuple[DataFrame, Observation]:
    seen = Observation()
    return rows.observe(seen, F.count(column).alias("payloads"), F.coalesce(F.sum(byte_length(column)), F.lit(0)).alias("bytes")), seen


def run_payload_store(images: DataFrame, out_path: str) -> JobRun:
    """Write `catalog` and `payloads` under a new path and check that together they give back the input.

    Counts payloads and their bytes before and after.  A result that fails the check raises an error.
    """
    spark = images.sparkSession
    catalog_path, payloads_path = f"{out_path}/catalog", f"{out_path}/payloads"
    after_rows, after = _sized(distinct_payloads(images), "content")
    after_rows.sortWithinPartitions(DIGEST).write.mode("errorifexists").parquet(payloads_path)
    before_rows, before = _sized(images, IMAGE_ORIG)
    write_snapshot(with_references(before_rows), catalog_path)
    faults = store_faults(images, spark.read.parquet(catalog_path), spark.read.parquet(payloads_path))
    if any(faults.values()):
        raise RuntimeError(f"{out_path} doesn't give back the catalog: {faults}")
    return JobRun(out_path, {"before": dict(before.get), "after": dict(after.get), "check": faults})


def payload_store_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog with references to payloads that are stored once each."""
    out = new_work_dir(spark, "payload_store")
    run_payload_store(read_table(spark, data_dir, "images"), out)
    return spark.read.parquet(f"{out}/catalog")


PAYLOAD_STORE_DEDUPE_SQL = """
SELECT row_key, sha256(image_orig) AS payload_sha256, meta_location, meta_mimetype, meta_ads_id, meta_type, meta_size FROM images
"""
