"""What differs between two snapshots of a catalog, cell by cell.

A job usually changes few rows.  Each snapshot is therefore read once and summed up per
range of keys; only the rows of ranges whose sums differ are held against each other.
Payloads are compared by their SHA-256 digests and never moved.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blobcatalog.operators.counters import count_outcomes
from blobcatalog.plans.common import JobRun
from blobcatalog.schema import ROW_KEY
from blobcatalog.sources.storage import new_work_dir, work_root
from blobcatalog.sources.tables import read_table

#: Keys that start with the same characters lie in one range; no more than this many ranges are told apart.
RANGE_CHARS = 6
RANGES = 65_536


def cells_as_text(snapshot: DataFrame) -> DataFrame:
    """The snapshot with every cell as text (payloads as hex digests), and the `_range` of its key."""
    cells = [F.sha2(f.name, 256) if isinstance(f.dataType, T.BinaryType) else F.col(f.name).cast("string") for f in snapshot.schema]
    text = snapshot.select(*[cell.alias(name) for cell, name in zip(cells, snapshot.columns, strict=True)])
    return text.withColumn("_range", F.pmod(F.xxhash64(F.substring(ROW_KEY, 1, RANGE_CHARS)), F.lit(RANGES)).cast("int"))


def range_sums(cells: DataFrame) -> DataFrame:
    """`_range, _sum`: 120 bits of the rows' digests added up, whatever their order, and the number of rows."""
    # JSON leaves NULL cells out, which tells them from empty ones.
    digest = F.sha2(F.to_json(F.struct(*[c for c in cells.columns if c != "_range"])), 256)
    parts = [F.conv(F.substring(digest, start, 15), 16, 10).cast("decimal(20,0)") for start in (1, 16)]
    return cells.groupBy("_range").agg(F.count("*").alias("rows"), F.struct(F.count("*"), *map(F.sum, parts)).alias("_sum"))


def different_ranges(before: DataFrame, after: DataFrame) -> DataFrame:
    """`_range, differs, before, after` (rows in it) of every range in use; at most `RANGES` rows."""
    old, new = range_sums(before).alias("old"), range_sums(after).alias("new")
    return old.join(new, "_range", "full").select(
        "_range", (~F.col("old._sum").eqNullSafe(F.col("new._sum"))).alias("differs"), F.col("old.rows").alias("before"), F.col("new.rows").alias("after"))


def changed_cells(before: DataFrame, after: DataFrame) -> DataFrame:
    """`row_key, column_name, change, old_value, new_value` of each cell that differs between rows given as text."""
    columns = [c for c in before.columns if c != "_range"]
    old, new = (side.select(F.col(ROW_KEY).alias(ROW_KEY), F.struct(*columns).alias(name)) for side, name in ((before, "_old"), (after, "_new")))
    change = F.when(F.col("_old").isNull(), "added").when(F.col("_new").isNull(), "removed").otherwise("changed")
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_old.{c}").alias("old_value"), F.col(f"_new.{c}").alias("new_value"))
                      for c in columns])
    return old.join(new, ROW_KEY, "full") \
        .select(ROW_KEY, change.alias("change"), F.explode(F.filter(cells, lambda x: ~x["old_value"].eqNullSafe(x["new_value"]))).alias("c")) \
        .select(ROW_KEY, "c.column_name", "change", "c.old_value", "c.new_value")


def run_snapshot_diff(before: DataFrame, after: DataFrame, out_path: str) -> JobRun:
    """Write the differing cells at a new path; count the ranges compared, the rows in them and the cells found.

    Both snapshots need the same columns and unique row keys.
    """
    if sorted(before.columns) != sorted(after.columns):
        raise ValueError(f"the snapshots have different columns: {before.columns} and {after.columns}")
    work_root(before.sparkSession)
    sides = [cells_as_text(side.select(*before.columns)).checkpoint() for side in (before, after)]
    ranges = different_ranges(*sides).checkpoint()
    differing = ranges.where("differs").select("_range")
    changed_cells(*[side.join(F.broadcast(differing), "_range", "left_semi") for side in sides]).write.mode("errorifexists").parquet(out_path)
    totals = count_outcomes(ranges, in_use=True, compared=F.col("differs")).first().asDict()
    rows = ranges.where("differs").agg(*[F.coalesce(F.sum(side), F.lit(0)).alias(side) for side in ("before", "after")]).first().asDict()
    changes = {change: F.col("change") == change for change in ("added", "removed", "changed")}
    cells = count_outcomes(before.sparkSession.read.parquet(out_path), **changes).first().asDict()
    return JobRun(out_path, {"ranges": totals, "rows_compared": rows, "cells": cells})


def catalog_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells that differ between the snapshots before and after a job."""
    out = new_work_dir(spark, "snapshot_diff")
    run_snapshot_diff(read_table(spark, data_dir, "snapshot_before"), read_table(spark, data_dir, "snapshot_after"), out)
    return spark.read.parquet(out)


CATALOG_SNAPSHOT_DIFF_SQL = """
WITH cells AS (
  SELECT coalesce(b.row_key, a.row_key) AS row_key,
         CASE WHEN b.row_key IS NULL THEN 'added' WHEN a.row_key IS NULL THEN 'removed' ELSE 'changed' END AS change,
         unnest([{'n': 'row_key', 'o': b.row_key, 'v': a.row_key}, {'n': 'image_orig', 'o': sha256(b.image_orig), 'v': sha256(a.image_orig)},
                 {'n': 'meta_location', 'o': b.meta_location, 'v': a.meta_location}, {'n': 'meta_mimetype', 'o': b.meta_mimetype, 'v': a.meta_mimetype},
                 {'n': 'meta_ads_id', 'o': b.meta_ads_id, 'v': a.meta_ads_id}, {'n': 'meta_type', 'o': b.meta_type, 'v': a.meta_type},
                 {'n': 'meta_size', 'o': b.meta_size::VARCHAR, 'v': a.meta_size::VARCHAR}]) AS c
  FROM snapshot_before b FULL JOIN snapshot_after a ON b.row_key = a.row_key)
SELECT row_key, c.n AS column_name, change, c.o AS old_value, c.v AS new_value FROM cells WHERE c.o IS DISTINCT FROM c.v
"""
