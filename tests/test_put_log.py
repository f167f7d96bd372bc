import datetime as dt

import pytest

from blobcatalog.plans import put_log as q
from conftest import assert_same_rows, data_dir

CASES = [
    (q.put_log_dedupe, q.PUT_LOG_DEDUPE_SQL),
    (q.put_log_validate, q.PUT_LOG_VALIDATE_SQL),
    (q.put_log_collapse, q.PUT_LOG_COLLAPSE_SQL),
    (q.put_log_as_of, q.PUT_LOG_AS_OF_SQL),
    (q.put_log_apply, q.PUT_LOG_APPLY_SQL),
    (q.late_put_report, q.LATE_PUT_REPORT_SQL),
    (q.put_conflicts, q.PUT_CONFLICTS_SQL),
    (q.writer_daily_activity, q.WRITER_DAILY_ACTIVITY_SQL),
    (q.put_log_change_log, q.PUT_LOG_CHANGE_LOG_SQL),
    (q.cell_value_history, q.CELL_VALUE_HISTORY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, folder):
    d = data_dir(folder)
    assert_same_rows(query(spark, d), sql, d)


def _puts(spark, rows):
    schema = "row_key string, column_name string, value string, cell_ts timestamp, put_seq long, writer string"
    return spark.createDataFrame(rows, schema)


def test_late_put_loses_and_copies_do_not_matter(spark):
    t = lambda h: dt.datetime(2015, 1, 1, h, tzinfo=dt.timezone.utc)
    # Made-up puts for the test.
    puts = _puts(spark, [
        ("k", "meta:type", "new", t(5), 1, "a"),
        ("k", "meta:type", "old", t(1), 2, "a"),  # arrives later with an older time
        ("k", "meta:type", "old", t(1), 2, "a"),  # redelivered copy
        ("k", "meta:size", " 12", t(9), 3, None),
    ])
    latest = {(r.row_key, r.column_name): r.value for r in q.latest_cell_values(puts).collect()}
    assert latest == {("k", "meta:type"): "new", ("k", "meta:size"): " 12"}
    late = q.late_puts(puts).collect()
    assert [(r.put_seq, r.max_prior_ts.replace(tzinfo=None)) for r in late] == [(2, dt.datetime(2015, 1, 1, 5))]
    updates, quarantine = q.cell_updates(q.latest_cell_values(puts))
    assert [r.value for r in quarantine.collect()] == [" 12"]
    u = updates.collect()
    assert len(u) == 1 and u[0].meta_type == "new" and u[0].meta_size is None


def test_apply_twice_gives_the_same_snapshot(spark):
    d = data_dir("sf0.01")
    images = spark.read.parquet(f"{d}/images.parquet")
    puts = spark.read.parquet(f"{d}/cell_puts.parquet")
    once = q.apply_put_log(images, puts)
    twice = q.apply_put_log(once, puts)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_change_log_lists_exactly_the_cells_apply_changes(spark):
    d = data_dir("sf0.01")
    images = spark.read.parquet(f"{d}/images.parquet")
    puts = spark.read.parquet(f"{d}/cell_puts.parquet")
    applied = {r.row_key: r for r in q.apply_put_log(images, puts).collect()}
    before = {r.row_key: r for r in images.collect()}
    changed = set()
    for k, row in applied.items():
        for c in ("meta_location", "meta_mimetype", "meta_ads_id", "meta_type", "meta_size"):
            old = before[k][c] if k in before else None
            if old != row[c]:
                changed.add((k, c))
    got = {(r.row_key, r.column_name) for r in q.log_changes(images, puts).collect()}
    assert got == changed


def test_validation_splits_valid_and_quarantined_puts(spark, tmp_path):
    puts = spark.read.parquet(f"{data_dir('odd')}/cell_puts.parquet")
    q.run_put_validation(puts, str(tmp_path / "ok"), str(tmp_path / "bad"))
    ok = spark.read.parquet(str(tmp_path / "ok"))
    bad = spark.read.parquet(str(tmp_path / "bad"))
    statuses = {r.put_seq: r.status for r in q.validate_puts(puts).collect()}
    assert {r.put_seq for r in ok.collect()} == {k for k, v in statuses.items() if v == "ok"}
    assert {(r.put_seq, r.status) for r in bad.collect()} == {(k, v) for k, v in statuses.items() if v != "ok"}
    assert ok.count() + bad.count() == len(statuses)


def test_sizes_too_large_for_the_column_are_quarantined(spark):
    # Made-up cells: both sizes are decimal, the second does not fit in 64 bits.
    cells = spark.createDataFrame([("1", "meta:size", "12"), ("2", "meta:size", "9" * 30)],
                                  "row_key string, column_name string, value string")
    updates, quarantine = q.cell_updates(cells)
    assert [(r.row_key, r.meta_size) for r in updates.collect()] == [("1", 12)]
    assert [(r.row_key, r.status) for r in quarantine.collect()] == [("2", "bad_size")]


def test_history_of_a_cell_with_most_puts_is_spread_over_tasks(spark):
    # Made-up puts: one cell changes its value every third put and takes nine tenths of the log.
    start = dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc)
    rows = [("hot" if i % 10 else f"k{i}", "meta:type", str(i // 3 % 2), start + dt.timedelta(seconds=i * 7 % 3000), i, None) for i in range(3000)]
    found = [r for r in q.cell_history(_puts(spark, rows), num_partitions=8).collect() if r.row_key == "hot"]
    latest = {}
    for r in sorted((r for r in rows if r[0] == "hot"), key=lambda r: (r[3], r[4])):
        latest[r[3]] = r[2]
    want, spans = [], sorted(latest.items())
    for i, (at, value) in enumerate(spans):
        if not i or value != spans[i - 1][1]:
            want.append((at, value))
    found.sort(key=lambda r: r.valid_from)
    assert [r.value for r in found] == [v for _, v in want]
    assert [r.valid_to for r in found] == [*[r.valid_from for r in found[1:]], None]
    assert [r.valid_from - found[0].valid_from for r in found] == [at - want[0][0] for at, _ in want]
