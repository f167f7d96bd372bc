"""Exact top-k search: every query vector against every vector, by integer inner product.

Vectors are cut into blocks, and each pair of a query block and a candidate block is one
unit of work.  Within it, the candidates are held as postings (for each component, which
vectors have it and with what weight); each query scatters its weighted postings into a
dense score array, one component at a time, and the best k are picked by partial selection.
The best of all blocks are then merged per query.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blobcatalog.sources.tables import read_table

QUERY_EVERY = 20
K = 20
SCALE = 64


def quantized(vectors: DataFrame, key: str, vector: str, scale: int = SCALE) -> DataFrame:
    """`id, weights`: floor(scale * x) of each component; vectors with a NULL, NaN or infinite one are left out."""
    x = F.col(vector).cast("array<double>")
    bad = F.exists(x, lambda v: v.isNull() | F.isnan(v) | (F.abs(v) == float("inf")))
    return vectors.where(F.col(key).isNotNull() & F.col(vector).isNotNull() & ~bad).select(
        F.col(key).alias("id"), F.transform(x, lambda v: F.floor(v * F.lit(float(scale)))).alias("weights"))


def _postings(weights: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    width = max(map(len, weights), default=0)
    table = np.zeros((len(weights), width), np.int64)
    for row, w in zip(table, weights, strict=True):
        row[: len(w)] = w
    return [(at, table[at, c]) for c in range(width) for at in [np.flatnonzero(table[:, c])]]


def _search(k: int):
    def block(key: tuple, queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        found = []
        ids = candidates["id"].to_numpy(np.int64)
        postings = _postings(list(candidates["weights"])) if len(queries) else []
        for query, weights in zip(queries["id"], queries["weights"], strict=True):
            scores = np.zeros(len(ids), np.int64)
            for weight, (at, posted) in zip(weights, postings, strict=False):
                if weight:
                    scores[at] += weight * posted
            other = np.flatnonzero(ids != query)
            if len(other) > k:  # all that tie with the k-th score stay until ids decide
                least = np.partition(scores[other], len(other) - k)[len(other) - k]
                other = other[scores[other] >= least]
            best = other[np.lexsort((ids[other], -scores[other]))[:k]]
            found.append(pd.DataFrame({"query_id": query, "vec_id": ids[best], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")

    return block


def top_k(queries: DataFrame, candidates: DataFrame, k: int = K, *, query_block: int = 4096,
          candidate_block: int = 8192) -> DataFrame:
    """`query_id, rank, vec_id, score`: the k best candidates of each query, ties to the smaller id.

    Both sides have `id` (a unique number) and `weights` (whole numbers; missing trailing
    components count as 0; inner products must fit in 64 bits).  A candidate with the
    query's own id is left out.  Fewer than k candidates give fewer rows, and an empty side none.
    """
    n_queries, n_candidates = queries.count(), candidates.count()
    q_blocks, c_blocks = -(-n_queries // query_block) or 1, -(-n_candidates // candidate_block) or 1

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return side.select("id", "weights", F.pmod(F.xxhash64("id"), F.lit(own_blocks)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    left = dealt(queries, "q", q_blocks, "c", c_blocks).groupBy("q", "c")
    right = dealt(candidates, "c", c_blocks, "q", q_blocks).groupBy("q", "c")
    best = left.cogroup(right).applyInPandas(_search(k), "query_id bigint, vec_id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), F.asc("vec_id"))
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every embedding whose id is divisible by 20, among all others."""
    vectors = quantized(read_table(spark, data_dir, "embeddings", ["vec_id", "embedding"]), "vec_id", "embedding")
    return top_k(vectors.where(F.col("id") % QUERY_EVERY == 0), vectors)


NEAREST_EMBEDDINGS_SQL = """
WITH vectors AS (
    SELECT vec_id, list_transform(embedding, lambda x: CAST(floor(64 * CAST(x AS DOUBLE)) AS BIGINT)) AS w
    FROM embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
), scored AS (
    SELECT q.vec_id AS query_id, c.vec_id,
           CAST(list_sum(list_transform(list_zip(q.w, c.w), lambda p: p[1] * p[2])) AS BIGINT) AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS INTEGER) AS rank
    FROM scored
)
SELECT query_id, rank, vec_id, score FROM ranked WHERE rank <= 20
"""
