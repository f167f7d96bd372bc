"""Near-duplicate documents by a chosen-path similarity join.

A document is the set of its word runs (shingles).  Documents with equal sets are treated
as one from the start.  Then several trees branch the rest: at a node every document goes
to the child named by its smallest shingle under an order that the node chooses, so
similar documents tend to stay together.  Nodes with few documents are compared
exhaustively on short signatures, larger ones branch again; each tree is an independent
chance for a pair to meet.  Documents that look alike in some node form a candidate group,
and within it links are confirmed on the full sets.

Within a group, a document that is already connected is not compared again, and only the
resulting groups leave a task, never their pairs.  A group too large for one task is cut
into blocks, and every two blocks are compared in a task of their own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobcatalog.llm.words import hashed_words, mix, shingles, text_chunks
from blobcatalog.operators.graph import connected_components
from blobcatalog.sources.storage import work_root
from blobcatalog.sources.tables import read_table

TREES = 12
SIGNATURE = 48
MAX_DEPTH = 6
NODE_SIZE = 4096
#: Signatures may understate a similarity by this much (five standard deviations).
MARGIN = 0.25


def _signed(texts: DataFrame, n: int) -> DataFrame:
    """`id, n_shingles, set_a, set_b, signature` of rows with `id` and `text`; equal sets have equal `set_a, set_b`."""
    factors = mix(np.arange(1, SIGNATURE + 1, dtype=np.uint64)) | np.uint64(1)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_chunks(batches):
            runs, bounds = shingles(*hashed_words(batch.column(1)), n)
            sets = [np.unique(runs[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            full = np.flatnonzero(np.diff(bounds))
            signature = np.zeros((len(sets), SIGNATURE), np.int32)
            for i, factor in enumerate(factors if len(full) else []):
                least = np.minimum.reduceat(runs * factor, bounds[full])
                signature[full, i] = (least >> np.uint64(32)).astype(np.uint32).view(np.int32)
            a = np.array([s.sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            b = np.array([mix(s).sum(dtype=np.uint64) for s in sets], np.uint64).view(np.int64)
            starts = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * SIGNATURE)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()), pa.array(a), pa.array(b),
                 pa.ListArray.from_arrays(starts, pa.array(signature.ravel()))],
                ["id", "n_shingles", "set_a", "set_b", "signature"])

    return texts.mapInArrow(sign, "id bigint, n_shingles bigint, set_a bigint, set_b bigint, signature array<int>")


def _groups(n: int, alike: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Connected groups of 0..n-1 as the number of each one's first member.

    `alike(i, others)` says which of `others` are linked with i; it is asked only about ones not yet connected.
    """
    group, open_ = np.arange(n), np.ones(n, bool)
    for first in range(n):
        if not open_[first]:
            continue
        open_[first], todo = False, [first]
        while todo and open_.any():
            i = todo.pop()
            others = np.flatnonzero(open_)
            found = others[alike(i, others)]
            group[found], open_[found] = first, False
            todo.extend(found.tolist())
    return group


def _members(block: int, ids: np.ndarray, group: np.ndarray) -> pd.DataFrame:
    """`id, item` of all groups of two or more; an item's number comes from its block and group."""
    again = np.bincount(group, minlength=len(group))[group] > 1
    items = mix(mix(np.array([block], np.int64).view(np.uint64)) + group[again].astype(np.uint64))
    return pd.DataFrame({"id": ids[again], "item": items.view(np.int64)})


def _in_blocks(rows: DataFrame, group: str, size: str) -> DataFrame:
    """Add `block`: the tasks a row takes part in, so that every two rows of a group meet in one of at most 2 * NODE_SIZE."""
    blocks = F.ceil(F.col(size) / NODE_SIZE).cast("int")
    own = F.pmod(F.xxhash64("id"), F.col("_blocks")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("_blocks") - 1),
                        lambda other: F.xxhash64(F.col(group), F.least("_own", other), F.greatest("_own", other)))
    return rows.withColumn("_blocks", blocks).withColumn("_own", own).withColumn("block", F.explode(pairs)).drop("_blocks", "_own")


def candidate_groups(sets: DataFrame, threshold: float) -> DataFrame:
    """`id, item`: documents (`id, signature`) that share an item look alike, directly or through others."""
    least = (threshold - MARGIN) * SIGNATURE

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        signatures = np.stack(rows["signature"].to_numpy())
        group = _groups(len(rows), lambda i, others: (signatures[others] == signatures[i]).sum(axis=1) >= least)
        return _members(key[0], rows["id"].to_numpy(), group)

    nodes = sets.select("id", F.posexplode(F.slice("signature", 1, TREES)).alias("tree", "least")) \
        .select("id", F.xxhash64("tree", "least").alias("node"))
    leaves = None
    for depth in range(MAX_DEPTH + 1):
        sizes = nodes.groupBy("node").agg(F.count("*").alias("size")).where(F.col("size") > 1)
        met = nodes.join(sizes, "node").join(sets, "id").checkpoint()
        small = met if depth == MAX_DEPTH else met.where(F.col("size") <= NODE_SIZE)
        leaves = small if leaves is None else leaves.unionByName(small)
        large = met.where(F.col("size") > NODE_SIZE)
        if depth == MAX_DEPTH or large.isEmpty():
            break
        # The node picks the order to branch by, and now and then a second one, which keeps similar pairs together in some child.
        orders = F.array_compact(F.array(F.pmod(F.xxhash64("node"), F.lit(SIGNATURE)),
                                         F.when(F.pmod("node", F.lit(5)) == 0, F.pmod(F.xxhash64("node", F.lit(1)), F.lit(SIGNATURE)))))
        nodes = large.withColumn("order", F.explode(orders)) \
            .select("id", F.xxhash64("node", "order", F.get("signature", F.col("order").cast("int"))).alias("node"))
    return _in_blocks(leaves, "node", "size").select("block", "id", "signature").groupBy("block") \
        .applyInPandas(compare, "id bigint, item bigint")


def confirmed_groups(texts: DataFrame, n: int, percent: int) -> DataFrame:
    """`id, item`: documents linked on their full sets share an item.  `texts` has `id, text, group, size`."""

    def confirm(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        sets = []
        for batch in text_chunks(iter(pa.Table.from_pandas(rows[["text"]], preserve_index=False).to_batches())):
            runs, bounds = shingles(*hashed_words(batch.column(0)), n)
            sets += [np.unique(runs[a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
        sizes = np.array([len(s) for s in sets])
        starts = np.concatenate([[0], np.cumsum(sizes)])
        codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
        held = np.zeros(codes.max(initial=0) + 1, bool)

        def alike(i: int, others: np.ndarray) -> np.ndarray:
            small, large = np.minimum(sizes[others], sizes[i]), np.maximum(sizes[others], sizes[i])
            out = (100 * small >= percent * large) & (small > 0)
            own = codes[starts[i]:starts[i + 1]]
            held[own] = True
            shared = np.array([np.count_nonzero(held[codes[starts[o]:starts[o + 1]]]) for o in others[out]], np.int64)
            held[own] = False
            out[out] = 100 * shared >= percent * (sizes[others[out]] + sizes[i] - shared)
            return out

        return _members(key[0], rows["id"].to_numpy(), _groups(len(rows), alike))

    return _in_blocks(texts, "group", "size").select("block", "id", "text").groupBy("block").applyInPandas(confirm, "id bigint, item bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", *, words: int = 5, percent: int = 80) -> DataFrame:
    """`key, n_shingles, component_id, kept` for every row of `docs`.

    Two documents are linked when their sets of `words`-word runs share at least `percent`
    percent of their union; a shorter text counts as one run, and one without words is linked
    with nothing.  `component_id` is the smallest key reachable over links, and `kept` says
    whether it is the row's own.  Rows with equal keys count as one document that has the
    links of all its texts; rows with a NULL key are kept and linked with nothing.
    """
    spark = docs.sparkSession
    work_root(spark)
    texts = docs.select(F.col(key).cast("bigint").alias("id"), F.col(text).alias("text"))
    signed = _signed(texts, words).checkpoint()
    same = signed.where((F.col("n_shingles") > 0) & F.col("id").isNotNull()).groupBy("n_shingles", "set_a", "set_b") \
        .agg(F.min("id").alias("first"), F.first("signature").alias("signature")).checkpoint()
    sets = same.select(F.col("first").alias("id"), "signature")
    looks = candidate_groups(sets, percent / 100).checkpoint()
    groups = connected_components(looks.select("id"), looks, node="id", item="item").checkpoint()
    sized = groups.join(groups.groupBy("component").agg(F.count("*").alias("size")), "component")
    linked = confirmed_groups(texts.join(sized.withColumnRenamed("component", "group"), "id"), words, percent).checkpoint()
    components = connected_components(linked.select("id"), linked, node="id", item="item")
    firsts = same.drop("signature").join(components.withColumnRenamed("id", "first"), "first", "left") \
        .select("n_shingles", "set_a", "set_b", F.coalesce("component", "first").alias("component"))
    by_row = signed.drop("signature").join(firsts, ["n_shingles", "set_a", "set_b"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("component", "id"))
    return by_row.select(F.col("id").alias(key), "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 percent of their three-word runs."""
    return near_duplicates(read_table(spark, data_dir, "documents", ["doc_id", "text"]), words=3, percent=85)
