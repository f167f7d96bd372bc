"""Grouping near-duplicate payloads with MinHash signatures and LSH buckets.

Each payload's byte 4-grams form a set; a MinHash signature of `bands * rows` values
estimates Jaccard similarity between sets.  Payloads whose signatures agree on all values
of some band land in the same bucket.  Instead of listing every pair inside a bucket, the
buckets are treated as items of a bipartite graph and groups are its connected components,
so a bucket holding many images costs linear, not quadratic, work.  Re-encoded or slightly
edited copies share most 4-grams and therefore collide in some band with high probability.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from blobcatalog.functions.payload import payload_present
from blobcatalog.operators.graph import connected_components
from blobcatalog.schema import IMAGE_ORIG, ROW_KEY
from blobcatalog.sources.tables import read_table

_PRIME = (1 << 61) - 1


def _hash_params(n: int, seed: int = 12345):
    rng = np.random.default_rng(seed)
    return rng.integers(1, _PRIME, n, dtype=np.int64), rng.integers(0, _PRIME, n, dtype=np.int64)


def _signature(payload: bytes, a: np.ndarray, b: np.ndarray, skip: int, chunk: int = 1 << 16) -> list[int]:
    data = np.frombuffer(payload, dtype=np.uint8)[skip:]
    if data.size < 4:  # the padding tells the length, so short payloads differ as their bytes do
        data = np.pad(data, (0, 4 - data.size), constant_values=255 - data.size)
    grams = (data[:-3].astype(np.uint64) << 24) | (data[1:-2].astype(np.uint64) << 16) \
        | (data[2:-1].astype(np.uint64) << 8) | data[3:].astype(np.uint64)
    # Repeated 4-grams need no removal: they cannot change a minimum.
    # Multiply-shift hashing (mod 2**64), one row per hash function; grams are taken in
    # chunks so a megabyte payload never builds a hashes-by-grams matrix in one piece.
    au, bu = a.astype(np.uint64)[:, None], b.astype(np.uint64)[:, None]
    best = np.full(a.shape[0], np.iinfo(np.uint64).max, dtype=np.uint64)
    for start in range(0, grams.size, chunk):
        part = grams[None, start:start + chunk]
        best = np.minimum(best, ((au * part + bu) >> np.uint64(29)).min(axis=1))
    return best.astype(np.int64).tolist()


def minhash_column(column, n_hashes: int, skip: int):
    a, b = _hash_params(n_hashes)

    def sig(payloads: pd.Series) -> pd.Series:
        return payloads.map(lambda p: _signature(bytes(p), a, b, skip))

    return pandas_udf(sig, "array<bigint>")(column)


def near_duplicate_groups(images: DataFrame, *, bands: int = 8, rows_per_band: int = 4, skip_header: int = 0) -> DataFrame:
    """`(row_key, group_key, n_in_group)` for payload rows with at least one near duplicate.

    `skip_header` leading bytes (the format signature) are left out of the shingles so all
    JPEGs do not look alike.  group_key is the smallest row key of the group.
    """
    n = bands * rows_per_band
    sigs = images.where(payload_present(IMAGE_ORIG)).select(ROW_KEY, minhash_column(F.col(IMAGE_ORIG), n, skip_header).alias("sig"))
    buckets = sigs.select(
        ROW_KEY,
        F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(bands - 1)),
                                 lambda i: F.xxhash64(F.slice("sig", i * rows_per_band + 1, rows_per_band)))).alias("band", "h"),
    ).select(F.col(ROW_KEY).alias("node"), F.concat_ws(":", "band", "h").alias("item"))
    shared = buckets.groupBy("item").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= 2).select("item")
    edges = buckets.join(shared, "item", "left_semi")
    nodes = edges.select("node").distinct()
    comp = connected_components(nodes, edges)
    sized = comp.groupBy("component").agg(F.count(F.lit(1)).alias("n_in_group"))
    return comp.join(sized, "component").select(F.col("node").alias(ROW_KEY), F.col("component").alias("group_key"), "n_in_group")


def near_duplicate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of images whose payload bytes are near-identical (edited, truncated or re-encoded copies)."""
    return near_duplicate_groups(read_table(spark, data_dir, "images", [ROW_KEY, IMAGE_ORIG]))
