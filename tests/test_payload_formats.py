import pytest

from blobcatalog.plans import payload_formats as q
from conftest import assert_same_rows, data_dir

CASES = [
    (q.size_backfill, q.SIZE_BACKFILL_SQL),
    (q.untyped_payload_list, q.UNTYPED_PAYLOAD_LIST_SQL),
    (q.mimetype_backfill, q.MIMETYPE_BACKFILL_SQL),
    (q.payload_signature_detect, q.PAYLOAD_SIGNATURE_DETECT_SQL),
    (q.mimetype_mismatch, q.MIMETYPE_MISMATCH_SQL),
    (q.format_census, q.FORMAT_CENSUS_SQL),
    (q.size_distribution_by_format, q.SIZE_DISTRIBUTION_BY_FORMAT_SQL),
    (q.stale_size_report, q.STALE_SIZE_REPORT_SQL),
    (q.payload_analyzer_apply, q.PAYLOAD_ANALYZER_APPLY_SQL),
    (q.export_stored_payloads_tsv, q.EXPORT_STORED_PAYLOADS_TSV_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, folder):
    d = data_dir(folder)
    assert_same_rows(query(spark, d), sql, d)


def test_size_backfill_twice_changes_nothing(spark, tmp_path):
    images = spark.read.parquet(f"{data_dir('sf0.01')}/images.parquet")
    once = q.backfill_size(images)
    twice = q.backfill_size(once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    run = q.run_size_backfill(images, str(tmp_path / "s"))
    assert run.counters["scan"]["attempts"] == images.count()
    assert run.counters["scan"]["sizes_written"] == images.where("image_orig is not null").count()


def test_mimetype_backfill_outside_range_passes_through(spark, tmp_path):
    images = spark.read.parquet(f"{data_dir('sf0.01')}/images.parquet")
    out = q.backfill_mimetype(images, None, "5", "6")
    changed = out.join(images.withColumnRenamed("meta_mimetype", "old"), "row_key").where(
        "not (meta_mimetype <=> old)"
    )
    keys = [r.row_key for r in changed.collect()]
    assert keys and all("5" <= k < "6" for k in keys)
    run = q.run_mimetype_backfill(images, str(tmp_path / "m"))
    c = run.counters["scan"]
    assert c["mimetype_missing"] + c["mimetype_exists"] == c["attempts"]
    assert c["image_missing"] + c["image_analyzed"] == c["mimetype_missing"]


class UpperAnalyzer:
    """A made-up analyzer for the test: labels every payload by its first byte."""

    def analyze(self, payload):
        if payload[:1] == b"\x00":
            return None
        return ("kind", f"x-first/{payload[0]:02x}".encode())


def test_custom_analyzer_skips_none_and_writes_decoded_text(spark, tmp_path):
    images = spark.read.parquet(f"{data_dir('sf0.01')}/images.parquet")
    updates = q.analyzer_mimetypes(images, UpperAnalyzer)
    rows = updates.collect()
    assert rows and all(r.meta_mimetype.startswith("x-first/") for r in rows)
    untyped = q.select_untyped(images).collect()
    expected = {r.row_key for r in untyped if bytes(r.image_orig)[:1] != b"\x00"}
    assert {r.row_key for r in rows} == expected


def test_custom_analyzer_backfill_matches_signature_default(spark):
    images = spark.read.parquet(f"{data_dir('odd')}/images.parquet")
    by_analyzer = q.backfill_mimetype(images, q.SignatureAnalyzer)
    by_default = q.backfill_mimetype(images)
    assert by_analyzer.exceptAll(by_default).count() == 0 and by_default.exceptAll(by_analyzer).count() == 0


def test_size_updates_upserted_equal_the_backfill(spark):
    from blobcatalog.operators.upsert import upsert_columns

    images = spark.read.parquet(f"{data_dir('odd')}/images.parquet")
    via_updates = upsert_columns(images, q.size_updates(images))
    direct = q.backfill_size(images)
    assert via_updates.exceptAll(direct).count() == 0 and direct.exceptAll(via_updates).count() == 0
