import base64

import pytest

from blobcatalog.plans import store_sync as q
from conftest import assert_same_rows, data_dir

CASES = [
    (q.payload_import, q.PAYLOAD_IMPORT_SQL),
    (q.payload_import_restart, q.PAYLOAD_IMPORT_RESTART_SQL),
    (q.object_fetch_status, q.OBJECT_FETCH_STATUS_SQL),
    (q.fetch_status_counts, q.FETCH_STATUS_COUNTS_SQL),
    (q.payload_export_tsv, q.PAYLOAD_EXPORT_TSV_SQL),
    (q.export_roundtrip_check, q.EXPORT_ROUNDTRIP_CHECK_SQL),
    (q.missing_payload_recovery, q.MISSING_PAYLOAD_RECOVERY_SQL),
    (q.recovery_by_ad, q.RECOVERY_BY_AD_SQL),
    (q.orphan_store_objects, q.ORPHAN_STORE_OBJECTS_SQL),
    (q.dangling_locations, q.DANGLING_LOCATIONS_SQL),
    (q.stored_vs_store_drift, q.STORED_VS_STORE_DRIFT_SQL),
    (q.unicode_key_mismatch, q.UNICODE_KEY_MISMATCH_SQL),
    (q.location_refresh_import, q.LOCATION_REFRESH_IMPORT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, folder):
    d = data_dir(folder)
    assert_same_rows(query(spark, d), sql, d)


def _tables(spark, folder="sf0.01"):
    d = data_dir(folder)
    return spark.read.parquet(f"{d}/images.parquet"), spark.read.parquet(f"{d}/bucket_objects.parquet")


def test_salted_import_equals_plain_import(spark):
    images, objects = _tables(spark)
    salted = q.import_payloads(images, objects, shares=300)
    plain = q.import_payloads(images, objects, shares=1)
    assert salted.count() == images.count()
    assert salted.exceptAll(plain).count() == 0 and plain.exceptAll(salted).count() == 0


def test_import_rerun_gives_same_snapshot_and_counts_add_up(spark, tmp_path):
    images, objects = _tables(spark)
    run = q.run_payload_import(images, objects, str(tmp_path / "a"))
    again = q.import_payloads(images, objects)
    first = spark.read.parquet(str(tmp_path / "a"))
    assert first.exceptAll(again).count() == 0
    c = run.counters["import"]
    assert c["objects_fetched"] + c["service_error"] == c["fetches"]
    assert c["rows_written"] == images.count()


def test_resume_after_stop_equals_uninterrupted(spark, tmp_path):
    images, objects = _tables(spark)
    out = str(tmp_path / "resumable")
    q.run_resumable_import(images, objects, out, n_ranges=6, max_ranges=2)
    assert not q.resumable_complete(spark, out)
    run = q.run_resumable_import(images, objects, out, n_ranges=6)
    assert q.resumable_complete(spark, out)
    final = q.resumable_snapshot(spark, out)
    whole = q.import_payloads(images, objects)
    assert final.count() == images.count()
    assert final.exceptAll(whole).count() == 0 and whole.exceptAll(final).count() == 0
    assert run.counters["import"]["rows_written"] == images.count()


def test_a_resumed_import_reads_the_store_once(spark, tmp_path):
    images, objects = _tables(spark)
    out = str(tmp_path / "resumable")
    q.run_resumable_import(images, objects, out, n_ranges=4, max_ranges=1)
    q.run_resumable_import(images, objects.limit(0), out, n_ranges=4)
    whole = q.import_payloads(images, objects)
    final = q.resumable_snapshot(spark, out)
    assert final.exceptAll(whole).count() == 0 and whole.exceptAll(final).count() == 0


def test_import_with_many_absent_keys_equals_one_with_few(spark, monkeypatch):
    images, objects = _tables(spark, "odd")
    few = q.import_payloads(images, objects)
    monkeypatch.setattr(q, "ABSENT_BYTES", -1)
    many = q.import_payloads(images, objects)
    assert few.exceptAll(many).count() == 0 and many.exceptAll(few).count() == 0


def test_export_lines_decode_and_existing_path_fails(spark, tmp_path):
    images, objects = _tables(spark)
    out = str(tmp_path / "export")
    run = q.export_payloads(images, objects, out, num_partitions=3)
    check = q.roundtrip_check(spark, out, q.resolve_object_keys(images, "non_blank"), objects)
    assert check.where("not matches").count() == 0
    lines = [r.value for r in spark.read.text(out).collect()]
    assert all("\n" not in l and "\r" not in l for l in lines)
    for l in lines[:20]:
        key, b64 = l.split("\t", 1)
        base64.b64decode(b64, validate=True)
    scan, fetch = run.counters["scan"], run.counters["fetch"]
    assert scan["key_present"] + scan["key_blank"] == scan["attempts"]
    assert fetch["objects_fetched"] + fetch["zero_bytes"] + fetch["service_error"] == fetch["attempts"]
    with pytest.raises(Exception):
        q.export_payloads(images, objects, out)


def test_export_refuses_keys_with_line_breaks(spark, tmp_path):
    # Made-up rows for the test: a row key carrying a tab would corrupt the line format.
    images = spark.createDataFrame(
        [("bad\tkey", None, "s3://b/a.jpg", None, None, None, None)],
        "row_key string, image_orig binary, meta_location string, meta_mimetype string, "
        "meta_ads_id string, meta_type string, meta_size bigint",
    )
    objects = spark.createDataFrame([("a.jpg", b"\xff\xd8\xff")], "object_key string, content binary")
    with pytest.raises(Exception):
        q.export_payloads(images, objects, str(tmp_path / "x"))


def test_uri_store_statuses(spark, tmp_path):
    from blobcatalog.operators.fetch import fetch_from_uri

    store = tmp_path / "store"
    store.mkdir()
    (store / "a.jpg").write_bytes(b"\xff\xd8\xff\xe1")
    (store / "zero").write_bytes(b"")
    (store / "x.gz").write_bytes(b"\x1f\x8b not really gzip")
    (store / "_hidden").write_bytes(b"h")
    rows = spark.createDataFrame(
        [("1", "a.jpg"), ("2", "zero"), ("3", "gone"), ("4", "../etc"), ("5", "x.gz"), ("6", "_hidden")],
        "row_key string, object_key string",
    )
    got = {r.row_key: (r.status, None if r.content is None else bytes(r.content))
           for r in fetch_from_uri(rows, f"file://{store}", num_partitions=2).collect()}
    assert got == {
        "1": ("ok", b"\xff\xd8\xff\xe1"),
        "2": ("zero_bytes", b""),
        "3": ("service_error", None),
        "4": ("client_error", None),
        "5": ("ok", b"\x1f\x8b not really gzip"),
        "6": ("ok", b"h"),
    }


def test_jobs_read_a_uri_store_like_a_table_store(spark, tmp_path):
    from blobcatalog.plans.manifest import import_manifest

    images, objects = _tables(spark, "odd")
    root = tmp_path / "bucket"
    root.mkdir()
    for r in objects.collect():
        if "/" in r.object_key or r.object_key in (".", ".."):
            continue
        (root / r.object_key).write_bytes(bytes(r.content))
    uri = f"file://{root}"
    via_uri = q.import_payloads(images, uri)
    via_table = q.import_payloads(images, objects)
    assert via_uri.exceptAll(via_table).count() == 0 and via_table.exceptAll(via_uri).count() == 0
    a = str(tmp_path / "a")
    b = str(tmp_path / "b")
    q.export_payloads(images, uri, a)
    q.export_payloads(images, objects, b)
    assert sorted(r.value for r in spark.read.text(a).collect()) == sorted(r.value for r in spark.read.text(b).collect())
    lines = spark.read.parquet(f"{data_dir('odd')}/manifest_lines.parquet")
    m1 = import_manifest(lines, uri)
    m2 = import_manifest(lines, objects)
    assert m1.exceptAll(m2).count() == 0 and m2.exceptAll(m1).count() == 0


def test_unicode_mismatch_finds_keys_that_normalize_to_ascii(spark):
    from blobcatalog.plans.store_sync import unicode_key_mismatch
    import os

    # Made-up tables: the row names a key spelled with KELVIN SIGN, whose NFC form is ASCII 'K'.
    d = os.path.join(str(spark.conf.get("spark.checkpoint.dir")), "unicode-case")
    spark.createDataFrame(
        [("1", None, "s3://b/K.jpg", None, None, None, None), ("2", None, "s3://b/é.jpg", None, None, None, None)],
        "row_key string, image_orig binary, meta_location string, meta_mimetype string, meta_ads_id string, "
        "meta_type string, meta_size bigint",
    ).write.mode("overwrite").parquet(f"{d}/images.parquet")
    spark.createDataFrame([("K.jpg", b"x"), ("é.jpg", b"y")], "object_key string, content binary") \
        .write.mode("overwrite").parquet(f"{d}/bucket_objects.parquet")
    got = sorted((r.row_key, r.store_key) for r in unicode_key_mismatch(spark, d).collect())
    assert got == [("1", "K.jpg"), ("2", "é.jpg")]


def test_unreachable_store_is_a_client_error(spark):
    from blobcatalog.operators.fetch import fetch_from_uri

    rows = spark.createDataFrame([("1", "a.jpg")], "row_key string, object_key string")
    got = [(r.status, r.content) for r in fetch_from_uri(rows, "nosuchscheme://bucket").collect()]
    assert got == [("client_error", None)]


def test_resume_ignores_a_half_written_attempt(spark, tmp_path):
    images, objects = _tables(spark, "odd")
    out = str(tmp_path / "resumable")
    q.run_resumable_import(images, objects, out, n_ranges=4, max_ranges=1)
    # A made-up leftover of a stopped run: range 2 started writing but never committed.
    stray = f"{out}/range=00002/attempt=000000000000"
    images.limit(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(stray)
    run = q.run_resumable_import(images, objects, out, n_ranges=4)
    final = q.resumable_snapshot(spark, out)
    whole = q.import_payloads(images, objects)
    assert final.count() == images.count()
    assert final.exceptAll(whole).count() == 0 and whole.exceptAll(final).count() == 0
    assert run.counters["import"]["rows_written"] == images.count()


@pytest.mark.parametrize("part", ["_plan/attempt=", "counters="])
def test_resume_after_a_stop_before_a_note_is_written(spark, tmp_path, monkeypatch, part):
    images, objects = _tables(spark, "odd")
    out, write = str(tmp_path / "resumable"), q._write_note

    def stop(session, path, note):
        if part in path:
            # What a stopped write leaves behind: a folder without a commit marker.
            write(session, path + "/_temporary/0", note)
            raise KeyboardInterrupt
        write(session, path, note)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(q, "_write_note", stop)
        q.run_resumable_import(images, objects, out, n_ranges=3)
    run = q.run_resumable_import(images, objects, out, n_ranges=3)
    assert q.resumable_snapshot(spark, out).count() == images.count()
    assert run.counters["import"]["rows_written"] == images.count()


def test_damaged_export_lines_do_not_match(spark, tmp_path):
    # Made-up export: one sound line, one without a tab, one whose rest is not base64.
    lines = ["1\t" + base64.b64encode(b"abc").decode(), "2", "3\t%%%"]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(str(tmp_path / "lines"))
    rows = spark.createDataFrame([(k, "a") for k in "123"], "row_key string, object_key string")
    objects = spark.createDataFrame([("a", b"abc")], "object_key string, content binary")
    got = q.roundtrip_check(spark, str(tmp_path / "lines"), rows, objects).collect()
    assert sorted(map(tuple, got)) == [("1", 3, True), ("2", None, False), ("3", None, False)]
