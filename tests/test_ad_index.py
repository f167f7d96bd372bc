import pytest

from blobcatalog.plans import ad_index as q
from conftest import assert_same_rows, data_dir

CASES = [
    (q.ad_index_build, q.AD_INDEX_BUILD_SQL),
    (q.ad_index_rebuild, q.AD_INDEX_REBUILD_SQL),
    (q.ad_index_key_range, q.AD_INDEX_KEY_RANGE_SQL),
    (q.ad_index_pairs, q.AD_INDEX_PAIRS_SQL),
    (q.ad_index_chunked, q.AD_INDEX_CHUNKED_SQL),
    (q.ad_index_stale_pairs, q.AD_INDEX_STALE_PAIRS_SQL),
    (q.ad_index_missing_pairs, q.AD_INDEX_MISSING_PAIRS_SQL),
    (q.ad_image_counts, q.AD_IMAGE_COUNTS_SQL),
    (q.top_ads_by_images, q.TOP_ADS_BY_IMAGES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, folder):
    d = data_dir(folder)
    assert_same_rows(query(spark, d), sql, d)


def test_chunks_are_small_and_concatenate_to_the_rebuild(spark):
    d = data_dir("sf0.01")
    chunked = q.ad_index_chunked(spark, d, chunk_size=7)
    assert chunked.selectExpr("max(size(image_ids))").first()[0] <= 7
    joined = {}
    for r in chunked.orderBy("ads_id", "chunk_no").collect():
        joined.setdefault(r.ads_id, []).extend(r.image_ids)
    rebuilt = {r.ads_id: list(r.image_ids) for r in q.ad_index_rebuild(spark, d).collect()}
    assert joined == rebuilt


def test_rerun_with_result_as_existing_index_changes_nothing(spark, tmp_path):
    d = data_dir("sf0.01")
    images = spark.read.parquet(f"{d}/images.parquet")
    first = q.ad_index_build(spark, d)
    second_path = str(tmp_path / "again")
    run = q.run_index_build(images, first, second_path)
    second = spark.read.parquet(second_path)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))
    scan = run.counters["scan"]
    assert scan["ads_id_exists"] + scan["ads_id_missing"] == scan["attempts"]
    assert run.counters["write"]["pairs_written"] == scan["ads_id_exists"]


def test_index_build_never_reads_the_payload(spark):
    d = data_dir("sf0.01")
    images = spark.read.parquet(f"{d}/images.parquet")
    plan = q.build_inverted_index(images)._jdf.queryExecution().executedPlan().toString()
    assert "image_orig" not in plan
