import os

import pytest

from blobcatalog.plans import ad_index, manifest, put_log
from blobcatalog.streaming import jobs as s
from conftest import assert_same_rows, data_dir, rows_of_spark

CASES = [
    (s.ad_index_stream_update, ad_index.AD_INDEX_BUILD_SQL),
    (s.put_stream_collapse, put_log.PUT_LOG_COLLAPSE_SQL),
    (s.put_hourly_counts, s.PUT_HOURLY_COUNTS_SQL),
    (s.manifest_stream_import, manifest.MANIFEST_IMPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, folder):
    d = data_dir(folder)
    assert_same_rows(query(spark, d), sql, d)


def _split_copy(spark, src, dst, table, parts):
    """Copy a table into several files so the stream sees several batches."""
    df = spark.read.parquet(os.path.join(src, f"{table}.parquet"))
    df.repartition(parts).write.parquet(os.path.join(dst, f"{table}.parquet"))


def test_restart_adds_new_files_without_doubling(spark, tmp_path):
    src = data_dir("sf0.01")
    stage = tmp_path / "data"
    stage.mkdir()
    puts = spark.read.parquet(os.path.join(src, "cell_puts.parquet"))
    first, second = puts.randomSplit([0.5, 0.5], seed=3)
    first.repartition(3).write.parquet(str(stage / "cell_puts.parquet"))
    out = str(tmp_path / "out")
    s.stream_hourly_counts(spark, str(stage), out, max_files_per_trigger=1)
    s.stream_put_collapse(spark, str(stage), out + "-cells", max_files_per_trigger=1)
    # More of the log arrives, including copies of puts already counted; then restart.
    second.unionByName(first.limit(50)).repartition(2).write.mode("append").parquet(str(stage / "cell_puts.parquet"))
    s.stream_hourly_counts(spark, str(stage), out, max_files_per_trigger=1)
    s.stream_put_collapse(spark, str(stage), out + "-cells", max_files_per_trigger=1)
    got = rows_of_spark(s.streamed_hourly_counts(spark, out))
    want = rows_of_spark(
        puts.dropDuplicates(["put_seq"]).groupBy(
            s.F.window("cell_ts", "1 hour").start.alias("window_start"), "column_name"
        ).agg(s.F.count(s.F.lit(1)).alias("n_puts")),
        ["window_start", "column_name", "n_puts"],
    )
    assert got == want
    assert rows_of_spark(s.streamed_cells(spark, out + "-cells")) == rows_of_spark(
        put_log.latest_cell_values(puts)
    )


def test_manifest_stream_in_several_batches_equals_batch_import(spark, tmp_path):
    src = data_dir("sf0.01")
    stage = tmp_path / "data"
    stage.mkdir()
    _split_copy(spark, src, str(stage), "manifest_lines", 4)
    objects = spark.read.parquet(os.path.join(src, "bucket_objects.parquet"))
    out = str(tmp_path / "out")
    s.stream_manifest_import(spark, str(stage), out, objects, max_files_per_trigger=1)
    s.stream_manifest_import(spark, str(stage), out, objects, max_files_per_trigger=1)
    got = rows_of_spark(s.streamed_imports(spark, out))
    lines = spark.read.parquet(os.path.join(src, "manifest_lines.parquet"))
    want = rows_of_spark(manifest.import_manifest(lines, objects), ["date_time", "object_key", "content"])
    assert got == want


def test_ad_index_stream_restart_equals_batch_build(spark, tmp_path):
    src = data_dir("sf0.01")
    stage = tmp_path / "data"
    stage.mkdir()
    images = spark.read.parquet(os.path.join(src, "images.parquet"))
    existing = spark.read.parquet(os.path.join(src, "ads_index.parquet"))
    first, second = images.randomSplit([0.6, 0.4], seed=5)
    first.repartition(3).write.parquet(str(stage / "images.parquet"))
    out = str(tmp_path / "idx")
    s.stream_ad_index(spark, str(stage), out, existing, max_files_per_trigger=1)
    # The rest of the catalog arrives after a stop; the stream resumes from its checkpoint.
    second.repartition(2).write.mode("append").parquet(str(stage / "images.parquet"))
    s.stream_ad_index(spark, str(stage), out, existing, max_files_per_trigger=1)
    got = rows_of_spark(s.streamed_ad_index(spark, out, existing))
    want = rows_of_spark(ad_index.build_inverted_index(images, existing), ["ads_id", "image_ids"])
    assert got == want
    # The index table (latest row per ad, existing rows for untouched ads) is the whole index too.
    table = s.current_index_table(spark, out, existing)
    assert rows_of_spark(table, ["ads_id", "image_ids"]) == want
