import pytest

from blobcatalog.plans import catalog_scans as q
from conftest import assert_same_rows, data_dir

CASES = [
    (q.family_scan, q.FAMILY_SCAN_SQL),
    (q.key_range_scan, q.KEY_RANGE_SCAN_SQL),
    (q.typed_column_scan, q.TYPED_COLUMN_SCAN_SQL),
    (q.row_key_listing, q.ROW_KEY_LISTING_SQL),
    (q.object_keys_nonblank, q.OBJECT_KEYS_NONBLANK_SQL),
    (q.object_keys_nonempty, q.OBJECT_KEYS_NONEMPTY_SQL),
    (q.present_ad_ids, q.PRESENT_AD_IDS_SQL),
    (q.missing_payload_list, q.MISSING_PAYLOAD_LIST_SQL),
    (q.missing_payload_audit, q.MISSING_PAYLOAD_AUDIT_SQL),
    (q.catalog_health_summary, q.CATALOG_HEALTH_SUMMARY_SQL),
    (q.location_origin_census, q.LOCATION_ORIGIN_CENSUS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, folder):
    d = data_dir(folder)
    assert_same_rows(query(spark, d), sql, d)
