"""Small cases that went wrong once."""

from blobcatalog.functions.payload import normalized_mime
from blobcatalog.operators.ranking import segmented_scan
from blobcatalog.operators.similarity import jaccard_pairs
from blobcatalog.plans.near_duplicates import near_duplicate_groups


def test_any_white_space_around_a_mime_type_is_dropped(spark):
    rows = spark.createDataFrame([("\t",), (" image/PNG\n; a=b",), (" ",)], "m string")
    assert [r[0] for r in rows.select(normalized_mime("m")).collect()] == ["", "image/png", ""]


def test_a_pair_exactly_at_the_threshold_is_found(spark):
    rows = [("a", i) for i in range(11)] + [("b", i) for i in range(20)]
    got = jaccard_pairs(spark.createDataFrame(rows, "entity string, token int"), threshold=0.55).collect()
    assert [(r.a, r.b) for r in got] == [("a", "b")]


def test_ranking_keeps_times_where_clocks_go_back(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.sql("SELECT id, timestamp_seconds(1446354000 + id * 1800) AS t FROM range(8)")
        got, _ = segmented_scan(rows, [], ["id"], value_col="t")
        seen = got.selectExpr("id", "unix_seconds(t)", "unix_seconds(_prior_max)").orderBy("id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    times = [1446354000 + i * 1800 for i in range(8)]
    assert [tuple(r)[1:] for r in seen] == list(zip(times, [None, *times[:-1]], strict=True))


def test_tiny_payloads_are_not_alike(spark):
    rows = [("1", b"\x00"), ("2", bytes.fromhex("89504E470D0A1A0A")), ("3", b"GIF89a"), ("4", bytes.fromhex("FFD8FFE0001000"))]
    assert near_duplicate_groups(spark.createDataFrame(rows, "row_key string, image_orig binary")).collect() == []
