"""A ten-row catalog that separates NULL, empty and blank cells, with hand-derived results."""

import base64

import pytest

from blobcatalog.operators.collapse import collapse_writes
from blobcatalog.operators.scans import list_row_keys, scan_families, scan_key_range
from blobcatalog.operators.selection import find_missing, resolve_object_keys, select_present, select_untyped
from blobcatalog.plans import ad_index, catalog_scans, manifest, merge, payload_formats, store_sync
from blobcatalog.schema import CATALOG_SCHEMA

H = bytes.fromhex

# Made-up rows for the test.
IMAGES = [
    ("1", H("FFD8FFE0"), "s3://b/a.jpg", "image/jpeg", "A", "photo"),
    ("10", None, "s3://b/x/y/b.png", None, "A", None),
    ("100", b"", "s3://b/zero", "", "B", None),
    ("11", None, "s3://b/gone", None, "", None),
    ("2", H("89504E470D0A1A0A"), None, "\t", " ", None),
    ("20", None, "a.jpg", None, None, "thumb"),
    ("3", None, "s3://b/", None, "B", None),
    ("4", None, "s3://b/ ", None, None, None),
    ("5", H("00"), None, None, None, None),
    ("6", None, "s3://other/long", None, "A", None),
]
OBJECTS = [("a.jpg", H("FFD8FFE1")), ("b.png", H("89504E470D0A1A0A")), ("zero", b""), ("long", b"a" * 58), ("orphan", H("01"))]


@pytest.fixture(scope="module")
def images(spark):
    return spark.createDataFrame([(*r, None) for r in IMAGES], CATALOG_SCHEMA)


@pytest.fixture(scope="module")
def objects(spark):
    return spark.createDataFrame(OBJECTS, "object_key string, content binary")


def keys(df, col="row_key"):
    return sorted(r[col] for r in df.collect())


def test_scans(images):
    assert keys(scan_families(images, "meta")) == sorted(k for k, *_ in IMAGES if k != "5")
    assert keys(scan_families(images, "image")) == ["1", "100", "2", "5"]
    assert keys(scan_key_range(images, "10", "20")) == ["10", "100", "11", "2"]
    assert keys(scan_key_range(images, " ", "")) == keys(images)
    assert keys(list_row_keys(images, ["image_orig", "meta_type"])) == ["1", "100", "2", "20", "5"]


def test_selections(images):
    assert keys(resolve_object_keys(images, "non_blank")) == ["1", "10", "100", "11", "6"]
    assert keys(resolve_object_keys(images, "non_empty")) == ["1", "10", "100", "11", "4", "6"]
    assert keys(select_present(images, "meta_ads_id")) == ["1", "10", "100", "2", "3", "6"]
    assert {r.row_key: r.object_key for r in find_missing(images).collect()} == {
        "10": "b.png", "100": "zero", "11": "gone", "6": "long"}
    assert keys(select_untyped(images)) == ["2", "5"]


def test_audit(images):
    r = catalog_scans.audit_missing(images).first()
    assert (r.attempts, r.image_exists, r.recoverable, r.no_location) == (10, 3, 4, 3)


def test_export_and_recovery(spark, images, objects, tmp_path):
    run = store_sync.export_payloads(images, objects, str(tmp_path / "e"))
    lines = dict(l.value.split("\t") for l in spark.read.text(str(tmp_path / "e")).collect())
    assert lines["1"] == "/9j/4Q==" and lines["10"] == "iVBORw0KGgo="
    assert len(lines["6"]) == 80 and base64.b64decode(lines["6"]) == b"a" * 58
    assert sorted(lines) == ["1", "10", "6"]
    assert run.counters["fetch"]["zero_bytes"] == 1 and run.counters["fetch"]["service_error"] == 1
    store_sync.recover_missing(images, objects, str(tmp_path / "r"))
    assert sorted(l.value.split("\t")[0] for l in spark.read.text(str(tmp_path / "r")).collect()) == ["10", "6"]


def test_import(images, objects):
    out = {r.row_key: r.image_orig for r in store_sync.import_payloads(images, objects).collect()}
    assert out["1"] == H("FFD8FFE1") and out["10"] == H("89504E470D0A1A0A")
    assert out["100"] == b"" and out["6"] == b"a" * 58
    assert out["11"] is None and out["4"] is None and out["2"] == H("89504E470D0A1A0A") and out["5"] == H("00")


def test_manifest(spark, objects):
    lines = spark.createDataFrame(
        [("s3://b/a.jpg,2015-01-01",), (",s3://b/b.png,,2015-01-02,extra",), ("s3://b/,2015-01-03",), ("s3://b/zero",)],
        "value string",
    )
    got = sorted((r.date_time, r.object_key, bytes(r.content)) for r in manifest.import_manifest(lines, objects).collect())
    assert got == [("2015-01-01", "a.jpg", H("FFD8FFE1")), ("2015-01-02", "b.png", H("89504E470D0A1A0A"))]


def test_index(images):
    got = {r.ads_id: list(r.image_ids) for r in ad_index.build_inverted_index(images).collect()}
    assert got == {"A": ["1", "10", "6"], "B": ["100", "3"], " ": ["2"]}


def test_merge(spark, images):
    source = spark.createDataFrame([("1", "image/gif"), ("10", ""), ("3", " "), ("99", "image/png")],
                                   "row_key string, meta_mimetype string")
    out = {r.row_key: r.meta_mimetype for r in merge.merge_column(source, images).collect()}
    assert len(out) == 11
    assert out["1"] == "image/gif" and out["3"] == " " and out["99"] == "image/png"
    assert out["10"] is None and out["100"] == "" and out["2"] == "\t"


def test_backfills(images):
    sizes = {r.row_key: r.meta_size for r in payload_formats.backfill_size(images).collect()}
    assert sizes == {"1": 4, "100": 0, "2": 8, "5": 1, **{k: None for k in ["10", "11", "20", "3", "4", "6"]}}
    mimes = {r.row_key: r.meta_mimetype for r in payload_formats.backfill_mimetype(images).collect()}
    assert mimes["2"] == "image/png" and mimes["5"] == "application/octet-stream"
    assert mimes["1"] == "image/jpeg" and mimes["100"] == "" and mimes["10"] is None


def test_collapse_breaks_ties_on_value(spark):
    writes = spark.createDataFrame([("k", 1, "z"), ("k", 2, "a"), ("k", 2, "b")], "row_key string, seq long, value string")
    assert [r.value for r in collapse_writes(writes, "row_key", "seq").collect()] == ["b"]


def test_location_origin(spark):
    from blobcatalog.functions.keys import location_origin

    df = spark.createDataFrame([("s3://b/x",), ("https://h.example/a?b",), ("https://h.example",), ("a/b",), (None,)],
                               "l string")
    assert [r.o for r in df.select(location_origin("l").alias("o")).collect()] == [
        "s3://b", "https://h.example", "https://h.example", None, None]


def test_blank_is_unicode_white_space(spark):
    from blobcatalog.functions.predicates import non_blank

    df = spark.createDataFrame([(" \t",), (" 　",), ("x",), ("",), (None,)], "v string")
    assert [r.b for r in df.select(non_blank("v").alias("b")).collect()] == [False, False, True, False, False]


def test_split_points_cut_equal_ranges_exactly(spark):
    from blobcatalog.plans.estimates import key_split_points

    keys = spark.createDataFrame([(str(i),) for i in range(1, 3001)], "row_key string")
    ordered = sorted(str(i) for i in range(1, 3001))

    def sizes(points):
        bounds = [None, *points, None]
        return [sum(1 for k in ordered if (lo is None or k >= lo) and (hi is None or k < hi))
                for lo, hi in zip(bounds, bounds[1:])]

    exact = key_split_points(keys, 16)
    assert len(exact) == 15 and exact == sorted(exact)
    assert max(sizes(exact)) - min(sizes(exact)) <= 1
