"""Grouping pictures that look alike, whatever their format and size.

Two pictures match if the mean difference of their 64 gray cells is at most `limit`, and
groups are connected by matches.  Frequent pictures would match in all pairs, so first each
picture within 1 of another one in its batch is represented by that one: once as the files
are read, and once more with the remaining ones sorted by brightness.  The representatives
are then compared with a limit wide enough for all they stand for (14 where pictures match
at 10).

Comparisons take place within parts of about `PART` pictures.  A tree of splits, each at the
median of one cell drawn at random, deals every picture to one part.  A split parts two
matching pictures rarely, because their cells differ by little on average, whether the
difference is spread over the picture or confined to a few cells.  `TREES` trees are drawn
on their own, and one that keeps two pictures together is enough to link them.  So the work
grows in proportion to the pictures, and a match at the very limit is missed less than once
in a thousand times.  The medians come from a sample; all pictures are dealt.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blobcatalog.functions.pictures import GRID, gray_cells, read_picture
from blobcatalog.operators.graph import connected_components
from blobcatalog.operators.skew import salted_join
from blobcatalog.sources.storage import work_root
from blobcatalog.sources.tables import read_table

LIMIT = 10.0
WITHIN = 1.0
ROUNDS = 2
TREES = 16
PART = 500
SAMPLE = 20_000

_BATCH = 1000
_REPRESENTED = "picture string, leader string, cells array<float>"


def _distances(cells: np.ndarray, one: np.ndarray) -> np.ndarray:
    return np.abs(cells - one).mean(axis=1)


def _represented(names: list[str], cells: np.ndarray) -> pa.RecordBatch:
    """Each picture with the first one at most WITHIN away; only those that represent keep their cells."""
    leader = np.full(len(names), -1)
    for i in range(len(names)):
        if leader[i] < 0:
            rest = np.flatnonzero(leader < 0)
            leader[rest[_distances(cells[rest], cells[i]) <= WITHIN]] = i
    return pa.RecordBatch.from_arrays(
        [pa.array(names, pa.string()), pa.array([names[i] for i in leader], pa.string()),
         pa.array([row if leader[i] == i else None for i, row in enumerate(cells)], pa.list_(pa.float32()))], ["picture", "leader", "cells"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _BATCH):
            part = batch.slice(at, _BATCH)
            found = [(name.as_py(), gray_cells(pixels)) for name, data in zip(*part.columns, strict=True)
                     if (pixels := read_picture(data.as_py())) is not None]
            if found:
                yield _represented([name for name, _ in found], np.array([c for _, c in found], np.float32))


def _cells(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.array(batch["cells"].to_pylist(), np.float32).reshape(-1, GRID**2)


def _thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _BATCH):
            part = batch.slice(at, _BATCH)
            yield _represented(part["picture"].to_pylist(), _cells(part))


def _tree(cells: np.ndarray, limit: float, size: float, rng: np.random.Generator):
    """Nested `(cell, at, below, rest)`; None is a part.

    Pictures that agree in nearly all cells are not split, as that would part many matches.
    """
    if len(cells) <= size:
        return None
    for cell in rng.permutation(GRID**2).tolist():
        at = float(np.median(cells[:, cell]))
        below = cells[:, cell] < at
        if 0.1 < below.mean() < 0.9 and (np.abs(cells[:, cell] - at) <= limit).mean() <= 0.5:
            return cell, at, _tree(cells[below], limit, size, rng), _tree(cells[~below], limit, size, rng)
    return None


def _dealt(tree, cells: np.ndarray, rows: np.ndarray, part: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """`(part, rows)` for the parts of a tree that get any of the rows."""
    if tree is None or not len(rows):
        if len(rows):
            yield part, rows
        return
    cell, at, low, high = tree
    below = cells[rows, cell] < at
    yield from _dealt(low, cells, rows[below], 2 * part)
    yield from _dealt(high, cells, rows[~below], 2 * part + 1)


def _matched(cells: np.ndarray, limit: float) -> np.ndarray:
    """The rows that have another one within the limit."""
    columns, found = np.ascontiguousarray(cells.T), []
    for at in range(0, len(cells), 128):
        total = np.zeros((len(cells[at:at + 128]), len(cells)), np.float32)
        apart = np.empty_like(total)
        for column in columns:
            np.subtract(column[at:at + 128, None], column, out=apart)
            total += np.abs(apart, out=apart)
        found.append(np.count_nonzero(total <= limit * len(columns), axis=1) > 1)
    return np.flatnonzero(np.concatenate(found)) if found else np.zeros(0, np.int64)


def _linked(cells: np.ndarray, limit: float) -> Iterator[np.ndarray]:
    """Groups of two and more rows connected by distances up to the limit."""
    # Means of four cells differ by no more than the cells do, and are quicker to compare.
    rows = _matched(cells.reshape(-1, GRID // 2, 2, GRID // 2, 2).mean(axis=(2, 4)).reshape(len(cells), -1), limit)
    rows = rows[_matched(cells[rows], limit)]
    while len(rows):
        group, rows, at = [rows[0]], rows[1:], 0
        while at < len(group) and len(rows):
            near = _distances(cells[rows], cells[group[at]]) <= limit
            if near.any():
                group += rows[near].tolist()
                rows = rows[~near]
            at += 1
        if len(group) > 1:
            yield np.array(group)


def _links(leaders: DataFrame, limit: float) -> DataFrame:
    """`node, item`: pictures that share an item are connected."""
    n = leaders.count()
    sample = _cells(leaders.where(F.rand(7) < SAMPLE / max(n, 1)).select("cells").limit(2 * SAMPLE).toArrow())
    trees = [_tree(sample, limit, len(sample) * PART / max(n, 1), np.random.default_rng(i)) for i in range(TREES if n > PART else 1)]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = _cells(batch)
            for i, tree in enumerate(trees):
                parts = list(_dealt(tree, cells, np.arange(len(cells))))
                if parts:
                    names = np.repeat([f"{i}.{part}" for part, _ in parts], [len(rows) for _, rows in parts])
                    dealt = batch.select(["picture", "cells"]).take(pa.array(np.concatenate([rows for _, rows in parts])))
                    yield pa.RecordBatch.from_arrays([pa.array(names.tolist(), pa.string()), *dealt.columns], ["part", "picture", "cells"])

    def link(part: pa.Table) -> pa.Table:
        names = part["picture"].to_pylist()
        groups = [[names[i] for i in group] for group in _linked(_cells(part), limit)]
        return pa.table({"node": pa.array([name for group in groups for name in group], pa.string()),
                         "item": pa.array([first for group in groups for first in [min(group)] * len(group)], pa.string())})

    return leaders.mapInArrow(deal, "part string, picture string, cells array<float>").groupBy("part").applyInArrow(
        link, "node string, item string")


def similar_pictures(pictures: DataFrame, limit: float = LIMIT) -> DataFrame:
    """`picture_key, group_key` for every row of `picture_key` (unique) and `content`.

    group_key is the smallest key, in byte order, of all pictures connected by matches; NULL if
    the picture is absent or can't be read whole.  Pictures that differ by more than the limit,
    but by no more than it and four times WITHIN, may count as a match too.
    """
    work_root(pictures.sparkSession)
    found = pictures.select("picture_key", "content").mapInArrow(_read, _REPRESENTED).checkpoint()
    members = found.select("picture", "leader")
    for _ in range(ROUNDS - 1):
        bright = F.aggregate("cells", F.lit(0.0), lambda total, c: total + c)
        found = found.where(F.col("cells").isNotNull()).withColumn("bright", bright).repartitionByRange("bright", "picture") \
            .sortWithinPartitions("bright", "picture").mapInArrow(_thin, _REPRESENTED).checkpoint()
        members = members.join(found.select(F.col("picture").alias("leader"), F.col("leader").alias("next")), "leader") \
            .select("picture", F.col("next").alias("leader"))
    leaders = found.where(F.col("cells").isNotNull())
    groups = connected_components(leaders.select(F.col("picture").alias("node")), _links(leaders, limit + 2 * ROUNDS * WITHIN))
    placed = salted_join(members, groups.withColumnRenamed("node", "leader"), "leader", how="inner", salt_by="picture")
    names = placed.groupBy("component").agg(F.min("picture").alias("group_key"))
    named = salted_join(placed, names, "component", how="inner", salt_by="picture").select(F.col("picture").alias("picture_key"), "group_key")
    return pictures.select("picture_key").join(named, "picture_key", "left")


def near_duplicate_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every picture with the smallest key among those that show the same, despite another format or size or small edits."""
    return similar_pictures(read_table(spark, data_dir, "pictures", ["picture_key", "content"]))
