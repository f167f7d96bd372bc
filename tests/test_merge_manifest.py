import pytest

from blobcatalog.plans import manifest as m
from blobcatalog.plans import merge as g
from conftest import assert_same_rows, data_dir

CASES = [
    (g.metadata_column_merge, g.METADATA_COLUMN_MERGE_SQL),
    (g.merge_meta_columns, g.MERGE_META_COLUMNS_SQL),
    (g.merge_outcome_counts, g.MERGE_OUTCOME_COUNTS_SQL),
    (g.merge_change_log, g.MERGE_CHANGE_LOG_SQL),
    (m.manifest_parse, m.MANIFEST_PARSE_SQL),
    (m.manifest_import, m.MANIFEST_IMPORT_SQL),
    (m.manifest_unknown_objects, m.MANIFEST_UNKNOWN_OBJECTS_SQL),
    (m.manifest_duplicate_lines, m.MANIFEST_DUPLICATE_LINES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, folder):
    d = data_dir(folder)
    assert_same_rows(query(spark, d), sql, d)


def test_manifest_edge_lines(spark):
    # Made-up manifest lines for the test, one per parsing case.
    lines = spark.createDataFrame(
        [("s3://b/a.jpg,2015-01-01",), (",s3://b/b.png,,2015-01-02,extra",), ("s3://b/,2015-01-03",),
         ("s3://b/zero",), ("",), (",,",), ("x/ ,d",), ('"s3://b/q.jpg",d\r',)],
        "value string",
    )
    got = [(r.location, r.date_time, r.object_key, r.status) for r in m.parse_manifest(lines).collect()]
    assert got == [
        ("s3://b/a.jpg", "2015-01-01", "a.jpg", "ok"),
        ("s3://b/b.png", "2015-01-02", "b.png", "ok"),
        ("s3://b/", "2015-01-03", "", "no_key"),
        ("s3://b/zero", None, None, "malformed"),
        (None, None, None, "malformed"),
        (None, None, None, "malformed"),
        ("x/ ", "d", " ", "ok"),
        ('"s3://b/q.jpg"', "d\r", 'q.jpg"', "ok"),
    ]


def test_merge_twice_changes_nothing_and_counts_add_up(spark, tmp_path):
    d = data_dir("sf0.01")
    source = spark.read.parquet(f"{d}/scrape_metadata.parquet")
    target = spark.read.parquet(f"{d}/images.parquet")
    once = g.merge_column(source, target)
    twice = g.merge_column(source, once)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    c = g.merge_outcomes(source, target).first()
    assert c.overwritten + c.inserted == c.copied and c.copied + c.missing == c.attempts
    run = g.run_merge_column(source, target, str(tmp_path / "m"))
    assert run.counters["scan"]["values_copied"] == c.copied
    assert run.counters["write"]["rows_written"] == target.count() + c.inserted


def test_unusable_manifest_lines_are_kept_apart(spark, tmp_path):
    from blobcatalog.plans.manifest import run_manifest_parse

    # Made-up lines: usable, without an object key, and with one piece only.
    lines = spark.createDataFrame([("s3://b/a.jpg,2015",), ("s3://b/,2015",), ("alone",)], "value string")
    run = run_manifest_parse(lines, str(tmp_path / "ok"), str(tmp_path / "held"))
    assert [r.object_key for r in spark.read.parquet(str(tmp_path / "ok")).collect()] == ["a.jpg"]
    held = spark.read.parquet(str(tmp_path / "held")).collect()
    assert sorted((r.value, r.status) for r in held) == [("alone", "malformed"), ("s3://b/,2015", "no_key")]
    assert run.counters == {"parsed": {"lines": 1}, "quarantine": {"malformed": 1, "no_key": 1}}
