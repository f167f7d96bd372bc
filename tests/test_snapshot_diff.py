"""Differences between two catalog snapshots."""

import pytest

from blobcatalog.plans import snapshot_diff as q
from blobcatalog.schema import CATALOG_SCHEMA
from conftest import assert_same_rows, data_dir, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_and_reverses(spark, tmp_path, folder):
    before, after = (spark.read.parquet(f"{data_dir(folder)}/snapshot_{t}.parquet") for t in ("before", "after"))
    run = q.run_snapshot_diff(before, after, str(tmp_path / "there"))
    there = spark.read.parquet(run.output)
    assert_same_rows(there, q.CATALOG_SNAPSHOT_DIFF_SQL, data_dir(folder))
    assert sum(run.counters["cells"].values()) == there.count() > 0
    back = spark.read.parquet(q.run_snapshot_diff(after, before, str(tmp_path / "back")).output)
    turned = back.selectExpr("row_key", "column_name", "change", "new_value AS old_value", "old_value AS new_value") \
        .replace({"added": "removed", "removed": "added"}, subset=["change"])
    assert rows_of_spark(turned) == rows_of_spark(there)


def test_only_ranges_that_differ_are_compared(spark, tmp_path):
    rows = [(f"{i:08d}", b"x", "s3://a/b", None, "", None, i) for i in range(2000)]
    before = spark.createDataFrame(rows, CATALOG_SCHEMA)
    same = q.run_snapshot_diff(before, before.orderBy("meta_size", ascending=False), str(tmp_path / "same"))
    assert same.counters["ranges"] == {"in_use": 20, "compared": 0}
    assert same.counters["rows_compared"] == {"before": 0, "after": 0}
    rows[150] = (*rows[150][:3], "", None, None, 150)  # NULL and empty text change places
    del rows[151]
    run = q.run_snapshot_diff(before, spark.createDataFrame(rows, CATALOG_SCHEMA), str(tmp_path / "new"))
    assert run.counters["ranges"]["compared"] == 1
    assert run.counters["rows_compared"] == {"before": 100, "after": 99}
    # The removed row gives its key, payload, location, empty ad id and size.
    assert run.counters["cells"] == {"added": 0, "removed": 5, "changed": 2}


def test_empty_snapshots_and_other_columns(spark, tmp_path):
    empty = spark.createDataFrame([], CATALOG_SCHEMA)
    assert spark.read.parquet(q.run_snapshot_diff(empty, empty, str(tmp_path / "none")).output).count() == 0
    with pytest.raises(ValueError):
        q.run_snapshot_diff(empty, empty.drop("meta_size"), str(tmp_path / "columns"))
