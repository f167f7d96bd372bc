"""Properties over generated catalogs: ranges partition, upserts and index builds are
idempotent, exports decode to the stored bytes, outcome counts add up."""

import base64

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from blobcatalog.operators.scans import scan_key_range
from blobcatalog.operators.upsert import upsert_columns
from blobcatalog.plans import ad_index, catalog_scans, payload_formats
from blobcatalog.schema import CATALOG_SCHEMA

KEYS = st.text(alphabet="0123456789", min_size=1, max_size=6)
CELL = st.one_of(st.none(), st.sampled_from(["", " ", "\t", "a", "B b", "s3://b/k.jpg", "s3://b/", "x/ "]))
PAYLOAD = st.one_of(st.none(), st.binary(max_size=40))
ROW = st.tuples(PAYLOAD, CELL, CELL, CELL, CELL)
CATALOGS = st.dictionaries(KEYS, ROW, max_size=25)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def frame(spark, catalog):
    rows = [(k, p, loc, mime, ad, typ, None) for k, (p, loc, mime, ad, typ) in catalog.items()]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


@SETTINGS
@given(catalog=CATALOGS, cut=KEYS)
def test_adjacent_ranges_partition_the_table(spark, catalog, cut):
    df = frame(spark, catalog)
    left = {r.row_key for r in scan_key_range(df, None, cut).collect()}
    right = {r.row_key for r in scan_key_range(df, cut, None).collect()}
    assert not (left & right)
    assert left | right == set(catalog)
    assert all(k < cut for k in left) and all(k >= cut for k in right)


@SETTINGS
@given(catalog=CATALOGS, updates=st.dictionaries(KEYS, st.tuples(CELL, CELL), max_size=10))
def test_upsert_is_idempotent_and_keeps_keys_unique(spark, catalog, updates):
    df = frame(spark, catalog)
    upd = spark.createDataFrame([(k, a, b) for k, (a, b) in updates.items()],
                                "row_key string, meta_mimetype string, meta_type string")
    once = upsert_columns(df, upd)
    twice = upsert_columns(once, upd)
    got = {r.row_key: tuple(r) for r in once.collect()}
    assert len(got) == once.count()
    assert sorted(map(tuple, once.collect()), key=repr) == sorted(map(tuple, twice.collect()), key=repr)
    for k, (mime, typ) in updates.items():
        if mime is None and typ is None:
            assert (k in got) == (k in catalog)
            continue
        row = got[k]
        if mime is not None:
            assert row[3] == mime
        if typ is not None:
            assert row[5] == typ


@SETTINGS
@given(catalog=CATALOGS)
def test_index_build_is_idempotent(spark, catalog):
    df = frame(spark, catalog)
    first = ad_index.build_inverted_index(df)
    second = ad_index.build_inverted_index(df, first)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


@SETTINGS
@given(catalog=CATALOGS)
def test_stored_export_decodes_to_the_stored_bytes(spark, catalog):
    df = frame(spark, catalog)
    lines = {r.row_key: r.line for r in payload_formats.stored_payload_lines(df).collect()}
    want = {k: p for k, (p, *_) in catalog.items() if p}
    assert set(lines) == set(want)
    for k, line in lines.items():
        key, b64 = line.split("\t")
        assert key == k and base64.b64decode(b64) == want[k]


@SETTINGS
@given(catalog=CATALOGS)
def test_audit_outcomes_add_up(spark, catalog):
    r = catalog_scans.audit_missing(frame(spark, catalog)).first()
    assert r.image_exists + r.recoverable + r.no_location == r.attempts
    h = catalog_scans.catalog_health(frame(spark, catalog)).first()
    assert h.n_payload_absent + h.n_payload_empty + h.n_payload_present == h.n_rows == len(catalog)
