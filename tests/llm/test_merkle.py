"""The Merkle manifest against a tree built level by level."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from blobcatalog.llm import merkle


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes):
    """The root, and for each node its (left, right) siblings level by level."""
    steps, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, p in enumerate(place):
            run = p - p % 3
            steps[i].append(("".join(nodes[run:p]), "".join(nodes[p + 1:run + 3])))
        nodes, place = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)], [p // 3 for p in place]
    return nodes[0], steps


def plain_manifest(rows):
    """rows: (doc_id, source, leaf)."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in sources:
        own = sorted((r for r in rows if r[1] == source), key=lambda r: (r[0] is not None, r[0] or 0, r[2]))
        trees[source] = own, *plain_tree([r[2] for r in own])
    root, tops = plain_tree([trees[s][1] for s in sources])
    return sorted(((*r, trees[s][1], root, step + top) for s, top in zip(sources, tops, strict=True)
                   for r, step in zip(trees[s][0], trees[s][2], strict=True)), key=repr)


@pytest.mark.parametrize("block_levels", [1, 7])
def test_manifest_equals_a_tree_built_level_by_level(spark, monkeypatch, block_levels):
    monkeypatch.setattr(merkle, "BLOCK_LEVELS", block_levels)
    sizes = {None: 1, "": 28, "a": 9, "é": 10, "z": 3, "zz": 1, "c": 2}
    rows = [(i * 7 + n, source, digest(str(i), str(source))) for source, n in sizes.items() for i in range(n)]
    rows += [(None, "a", digest("no id")), (2**60 + 1, "a", digest("large")), (2**60 + 1, "a", digest("large")), (2**60 + 1, "a", digest("again"))]
    leaves = spark.createDataFrame(rows, "doc_id bigint, source string, leaf string").withColumns({c: F.lit(5) for c in ("tree", "pos", "node", "pads")})
    got = merkle.manifest(leaves).withColumn("folded", merkle.folded(F.col("leaf"), F.col("witness"))).collect()
    assert sorted(((r.doc_id, r.source, r.leaf, r.subroot, r.root, [(s.left, s.right) for s in r.witness]) for r in got), key=repr) == plain_manifest(rows)
    assert all(r.folded == r.root and r.pads == 5 for r in got)


def test_manifest_of_one_row_and_of_none(spark):
    leaves = spark.createDataFrame([(1, None, digest("x"))], "doc_id bigint, source string, leaf string")
    [row] = merkle.manifest(leaves).collect()
    assert row.root == row.subroot == row.leaf and row.witness == []
    assert merkle.manifest(leaves.limit(0)).collect() == []


def test_leaf_digest_tells_null_from_empty_and_counts_bytes(spark):
    row = spark.sql("SELECT 12L a, CAST(NULL AS STRING) b, '' c, 'é漢' d").select(merkle.leaf_digest(*map(F.col, "abcd"))).first()
    assert row[0] == digest("2:12", "-", "0:", "5:é漢")


def test_a_changed_leaf_leads_elsewhere(spark):
    rows = [(i, "a", digest(str(i))) for i in range(20)]
    found = merkle.manifest(spark.createDataFrame(rows, "doc_id bigint, source string, leaf string"))
    assert found.where(merkle.folded(F.lit(digest("other")), F.col("witness")) == F.col("root")).count() == 0
