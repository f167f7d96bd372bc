"""A Merkle manifest of a dataset: one root digest, and for each document a witness that leads to it.

Documents are the leaves of one tree for each source, and the trees' roots are the leaves of
the dataset's tree.  Each run of three neighbours becomes one node of the next level.  A node
is appended to the open tree of its block: what its run holds already is the left part of its
witness, and siblings that come later extend the right part of all nodes still open.  Leaves
share the witnesses of the nodes above them, so a block keeps one entry for each node.  The
roots of the blocks are then appended to the next level in the same way, until each tree has
one root, and the witnesses found there are handed back down.

Blocks hold 3^7 nodes, so a source with a third of all documents is spread over many tasks.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blobcatalog.operators.ranking import RANK, segmented_scan
from blobcatalog.sources.storage import work_root

ARITY = 3
BLOCK_LEVELS = 7

_STEPS = "array<struct<left:string,right:string>>"


def _block() -> Column:
    return F.floor(F.col("pos") / ARITY**BLOCK_LEVELS).alias("block")


def leaf_digest(*values: Column) -> Column:
    """Digest of a row: each value as `-` if NULL, else its length in UTF-8 bytes, a colon and the value."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, witness: Column) -> Column:
    """The root that a leaf leads to when its siblings are those of the witness."""
    return F.aggregate(witness, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings_digest(witness: Column) -> Column:
    """Digest of all siblings in a witness, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(witness, lambda step: F.concat(step["left"], step["right"])), ""), 256)


class OpenTree:
    """A tree that grows by appended nodes; `left` and `right` hold each level's witness steps so far."""

    def __init__(self) -> None:
        self.runs: list[list[str]] = []
        self.left: list[list[str]] = []
        self.right: list[list[str]] = []

    def append(self, node: str, level: int = 0) -> None:
        while True:
            if level == len(self.runs):
                for levels in (self.runs, self.left, self.right):
                    levels.append([])
            run, right = self.runs[level], self.right[level]
            for sibling in range(len(right) - len(run), len(right)):
                right[sibling] += node
            self.left[level].append("".join(run))
            right.append("")
            run.append(node)
            if len(run) < ARITY:
                return
            node = self._closed(level)
            level += 1

    def _closed(self, level: int) -> str:
        node = sha256("".join(self.runs[level]).encode()).hexdigest()
        self.runs[level] = []
        return node

    def close(self) -> tuple[str, int]:
        """Close the runs still open; the root and its height."""
        level = 0
        while len(self.left[level]) > 1:
            if self.runs[level]:
                self.append(self._closed(level), level + 1)
            level += 1
        return self.runs[level][0], level


def _appended(nodes: pa.Table) -> OpenTree:
    tree = OpenTree()
    for node in nodes["node"].to_pylist():
        tree.append(node)
    return tree


def _block_root(key: tuple, nodes: pa.Table) -> pa.Table:
    root, height = _appended(nodes.sort_by("pos")).close()
    return pa.table({"tree": [key[0].as_py()], "pos": [key[1].as_py()], "node": [root], "height": pa.array([height], pa.int32())})


def _with_witnesses(key: tuple, nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Nodes of one block with their witnesses (the block's own steps, then those of its root) and the roots above."""
    nodes = nodes.sort_by("pos")
    tree = _appended(nodes)
    height = tree.close()[1]
    left, right = (sum(side[:height], []) for side in (tree.left, tree.right))
    top = above["witness"][0].as_py()
    rest = [("", "")] * above["pads"][0].as_py() + [(step["left"], step["right"]) for step in top]
    steps = pa.StructArray.from_arrays([pa.array(left + [s[0] for s in rest], pa.string()), pa.array(right + [s[1] for s in rest], pa.string())],
                                       ["left", "right"])
    at, first, columns = np.arange(len(nodes)), 0, []
    for level in range(height):
        columns.append(first + at // ARITY**level)
        first += len(tree.left[level])
    columns += [np.full(len(nodes), first + i) for i in range(len(rest))]
    taken = steps.take(pa.array(np.stack(columns, 1).ravel() if columns else np.zeros(0, np.int64)))
    witness = pa.ListArray.from_arrays(pa.array(np.arange(len(nodes) + 1) * len(columns), pa.int32()), taken)
    roots = above["roots"].combine_chunks().take(pa.array(np.zeros(len(nodes), np.int64)))
    return nodes.append_column("witness", witness).append_column("roots", roots)


def _grown(nodes: DataFrame) -> list[DataFrame]:
    """The nodes (`tree, pos, node`), then the roots of their blocks, and so on up to one root for each tree."""
    tables = [nodes]
    while True:
        blocks = tables[-1].select("tree", "pos", "node").groupBy("tree", _block()).applyInArrow(
            _block_root, "tree string, pos bigint, node string, height int").checkpoint()
        sizes = blocks.groupBy("tree").agg(F.count(F.lit(1)).alias("blocks"))
        if (sizes.agg(F.max("blocks")).first()[0] or 1) == 1:
            return [*tables, blocks.withColumn("pads", F.lit(0))]
        # The last block of a longer tree may be lower than the others; its root goes up alone to their level.
        pads = F.when(F.col("blocks") > 1, BLOCK_LEVELS - F.col("height")).otherwise(0)
        lifted = F.aggregate(F.array_repeat(F.lit(0), F.col("pads")), F.col("node"), lambda node, _: F.sha2(node, 256))
        tables.append(blocks.join(sizes, "tree").withColumn("pads", pads).select("tree", "pos", lifted.alias("node"), "pads"))


def _handed_down(tables: list[DataFrame], top: DataFrame) -> DataFrame:
    """The lowest table with `witness` and `roots`, given those of the trees' roots (`tree, pos, pads, witness, roots`)."""
    for nodes in reversed(tables[:-1]):
        schema = T.StructType([*nodes.schema.fields, *top.select("witness", "roots").schema.fields])
        top = nodes.groupBy("tree", _block()).cogroup(
            top.select("tree", "pos", "pads", "witness", "roots").groupBy("tree", "pos")).applyInArrow(_with_witnesses, schema)
    return top


def manifest(leaves: DataFrame) -> DataFrame:
    """Rows of `doc_id, source, leaf` (more columns may follow) with `subroot`, `root` and `witness`.

    Within a source, leaves ascend by doc_id (NULL first, equal ids by their digests); sources
    ascend in byte order, NULL first.  `witness` lists, from the leaf up to the root, the
    siblings to the left and right of the path.  An empty table gives no rows.
    """
    work_root(leaves.sparkSession)
    kind = leaves.schema["doc_id"].dataType
    rest = [c for c in leaves.columns if c not in ("doc_id", "leaf", "source")]
    # The id travels as text, since whole numbers beside NULLs lose digits on their way through pandas.
    sortable = leaves.select(
        F.col("doc_id").cast("string").alias("doc_id"), F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-2**63)).alias("at"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("tree"), F.col("leaf").alias("node"),
        *[F.col(c).alias(f"with_{c}") for c in rest])
    placed = segmented_scan(sortable, ["tree"], ["at", "node"])[0].withColumnRenamed(RANK, "pos").drop("at")
    sources = _grown(placed)
    subroots = segmented_scan(sources[-1].select("node", F.col("tree").alias("name")), [], ["name"])[0].select(
        F.lit("").alias("tree"), F.col(RANK).alias("pos"), "node", "name")
    dataset = _grown(subroots)
    root = dataset[-1].select("tree", "pos", "pads", F.array().cast(_STEPS).alias("witness"), F.array("node").alias("roots"))
    known = _handed_down(dataset, root).select(F.col("name").alias("tree"), F.lit(0).cast("bigint").alias("pos"), F.lit(0).alias("pads"),
                                               "witness", F.concat("roots", F.array("node")).alias("roots"))
    return _handed_down(sources, known).select(
        F.col("doc_id").cast(kind).alias("doc_id"), F.when(F.col("tree") != "", F.substring("tree", 2, 2**31 - 1)).alias("source"),
        F.col("node").alias("leaf"), *[F.col(f"with_{c}").alias(c) for c in rest],
        F.get("roots", 1).alias("subroot"), F.get("roots", 0).alias("root"), "witness")
