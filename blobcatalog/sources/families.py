"""A catalog stored as one dataset per column family.

Payload bytes dominate a catalog's size, yet most jobs change only metadata.  Stored as one
table, every metadata change rewrites every payload.  Stored per family -- `meta` (row_key
and the metadata cells, one row per catalog row, so it is also the key registry) and
`image` (row_key and the payload, only rows that have one) -- a metadata job reads and
writes the small `meta` dataset and leaves the payloads where they are; a new snapshot
points at the unchanged `image` dataset.  Both are sorted by key within files so key-range
reads skip row groups in either.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobcatalog.schema import CATALOG_COLUMNS, IMAGE_ORIG, META_COLUMNS, ROW_KEY
from blobcatalog.sources.storage import write_snapshot


def write_families(catalog: DataFrame, out_dir: str, *, num_partitions: int | None = None) -> dict[str, str]:
    """Write `catalog` as `out_dir/meta` and `out_dir/image`; returns the two paths."""
    paths = {"meta": f"{out_dir}/meta", "image": f"{out_dir}/image"}
    write_snapshot(catalog.select(ROW_KEY, *META_COLUMNS), paths["meta"], num_partitions=num_partitions)
    payloads = catalog.select(ROW_KEY, IMAGE_ORIG).where(F.col(IMAGE_ORIG).isNotNull())
    write_snapshot(payloads, paths["image"], num_partitions=num_partitions)
    _write_manifest(catalog.sparkSession, out_dir, paths)
    return paths


def write_meta_snapshot(meta: DataFrame, image_path: str, out_dir: str) -> dict[str, str]:
    """A new family snapshot from changed metadata and an existing, unchanged payload dataset."""
    paths = {"meta": f"{out_dir}/meta", "image": image_path}
    write_snapshot(meta.select(ROW_KEY, *META_COLUMNS), paths["meta"])
    _write_manifest(meta.sparkSession, out_dir, paths)
    return paths


def _write_manifest(spark: SparkSession, out_dir: str, paths: dict[str, str]) -> None:
    doc = json.dumps(paths, sort_keys=True)
    spark.createDataFrame([(doc,)], "value string").coalesce(1).write.mode("errorifexists").text(f"{out_dir}/_families")


def family_paths(spark: SparkSession, out_dir: str) -> dict[str, str]:
    return json.loads("".join(r.value for r in spark.read.text(f"{out_dir}/_families").collect()))


def read_family(spark: SparkSession, out_dir: str, family: str) -> DataFrame:
    """One family dataset of a family snapshot: 'meta' (every row) or 'image' (rows with a payload)."""
    return spark.read.parquet(family_paths(spark, out_dir)[family])


def read_families(spark: SparkSession, out_dir: str) -> DataFrame:
    """The whole catalog reassembled: every row of `meta` with its payload, if any."""
    paths = family_paths(spark, out_dir)
    meta = spark.read.parquet(paths["meta"])
    image = spark.read.parquet(paths["image"])
    return meta.join(image, ROW_KEY, "left").select(*CATALOG_COLUMNS)


def update_meta_family(spark: SparkSession, family_dir: str, update, out_dir: str) -> dict[str, str]:
    """Write a new family snapshot whose metadata is `update(meta)`; payloads are reused as they are.

    `update` maps the metadata DataFrame (row_key and meta cells, one row per catalog row)
    to its new version -- any upsert, merge or projection of the metadata jobs.
    """
    paths = family_paths(spark, family_dir)
    meta = spark.read.parquet(paths["meta"])
    return write_meta_snapshot(update(meta), paths["image"], out_dir)
