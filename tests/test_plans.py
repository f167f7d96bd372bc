"""Plan checks on Parquet snapshots: pruning, pushdown and bounded broadcasts."""

import re
from blobcatalog.operators.selection import resolve_object_keys
from blobcatalog.operators.skew import hot_keys
from blobcatalog.plans import ad_index, catalog_scans, store_sync
from conftest import data_dir


def _formatted(df) -> str:
    import contextlib
    import io

    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def _images(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/images.parquet")


def test_key_range_is_pushed_to_parquet(spark):
    text = _formatted(catalog_scans.key_range_scan(spark, data_dir("sf0.01")))
    assert "GreaterThanOrEqual(row_key,1)" in text and "LessThan(row_key,20000000)" in text


def test_metadata_jobs_never_read_the_payload(spark):
    images = _images(spark)
    for df in (
        catalog_scans.family_scan(spark, data_dir("sf0.01")),
        ad_index.build_inverted_index(images),
        resolve_object_keys(images, "non_blank"),
    ):
        schemas = re.findall(r"ReadSchema: (.*)", _formatted(df))
        assert schemas and all("image_orig" not in s for s in schemas)


def test_export_reads_payload_from_the_store_only(spark):
    images = _images(spark)
    objects = spark.read.parquet(f"{data_dir('sf0.01')}/bucket_objects.parquet")
    lines, _ = store_sync.export_lines(resolve_object_keys(images, "non_blank"), objects)
    schemas = re.findall(r"ReadSchema: (.*)", _formatted(lines))
    assert any("content" in s for s in schemas)
    assert all("image_orig" not in s for s in schemas)


def test_hot_key_broadcast_is_bounded(spark):
    # Even when all keys are equally frequent, fewer keys than shares can be hot.
    rows = spark.range(19_800).selectExpr("id % 99 AS k")
    assert hot_keys(rows, "k", shares=100).count() == 99
    assert hot_keys(rows, "k", shares=99).count() == 0


def test_drift_report_ships_digests_not_bytes(spark):
    text = _formatted(store_sync.stored_vs_store_drift(spark, data_dir("sf0.01")))
    exchanges = re.findall(r"\(\d+\) (?:Exchange|BroadcastExchange)\nInput \[\d+\]: \[([^\]]*)\]", text)
    assert exchanges and all("content" not in e and "image_orig" not in e for e in exchanges)


def test_import_leaves_old_payloads_in_place(spark):
    objects = spark.read.parquet(f"{data_dir('sf0.01')}/bucket_objects.parquet")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as for tables too large to broadcast
    try:
        text = _formatted(store_sync.import_payloads(_images(spark), objects))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    exchanges = re.findall(r"\(\d+\) (?:Exchange|BroadcastExchange)\nInput \[\d+\]: \[([^\]]*)\]", text)
    assert any("content" in e for e in exchanges) and all("image_orig" not in e for e in exchanges)


def test_size_report_ships_lengths_not_bytes(spark):
    images = _images(spark)
    objects = spark.read.parquet(f"{data_dir('sf0.01')}/bucket_objects.parquet")
    df = store_sync.fetch_list_status(resolve_object_keys(images, "non_empty"), objects)
    text = _formatted(df)
    exchanges = re.findall(r"\(\d+\) (?:Exchange|BroadcastExchange)\nInput \[\d+\]: \[([^\]]*)\]", text)
    assert exchanges and all("content" not in e for e in exchanges)
