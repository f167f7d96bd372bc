"""The maintenance cycle and its releases."""

import pytest

from blobcatalog.plans import ad_index, refresh as q
from blobcatalog.sources.releases import current_release
from conftest import assert_same_rows, data_dir

TABLES = ("images", "scrape_metadata", "bucket_objects", "ads_index")


def tables(spark, folder):
    return [spark.read.parquet(f"{data_dir(folder)}/{t}.parquet") for t in TABLES]


def same(a, b):
    return a.exceptAll(b).count() == 0 == b.exceptAll(a).count()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql(spark, folder):
    assert_same_rows(q.catalog_refresh(spark, data_dir(folder)), q.CATALOG_REFRESH_SQL, data_dir(folder))


def test_a_rerun_changes_nothing(spark, tmp_path):
    images, source, objects, index = tables(spark, "odd")
    root = str(tmp_path / "releases")
    first = q.run_catalog_refresh(images, source, objects, index, root)
    catalog, new_index = (spark.read.parquet(f"{first.output}/{t}") for t in ("catalog", "ads_index"))
    assert same(new_index, ad_index.build_inverted_index(catalog, index))
    counts = first.counters
    assert counts["write"]["rows_written"] == catalog.count() and counts["merge"]["attempts"] == source.count()
    assert counts["fetch"]["attempts"] == sum(counts["fetch"][k] for k in ("objects_fetched", "zero_bytes", "service_error")) > 0
    second = q.run_catalog_refresh(catalog, source, objects, new_index, root)
    assert current_release(spark, root) == second.output != first.output
    assert same(catalog, spark.read.parquet(f"{second.output}/catalog")) and same(new_index, spark.read.parquet(f"{second.output}/ads_index"))
    # A scraped type of white space alone blanks the cell again, so types may be filled anew.
    assert second.counters["fetch"]["objects_fetched"] == second.counters["write"]["sizes_changed"] == 0


@pytest.mark.parametrize("stage", ["write_snapshot", "run_index_build", "publish"])
def test_a_stopped_cycle_leaves_the_old_pair(spark, tmp_path, monkeypatch, stage):
    root, old = str(tmp_path / "releases"), q.run_catalog_refresh(*tables(spark, "odd"), str(tmp_path / "releases")).output
    whole = getattr(q, stage)

    def stopped(*args, **options):  # a made-up failure, behind a finished write where there is one
        if stage != "publish":
            whole(*args, **options)
        raise KeyboardInterrupt

    monkeypatch.setattr(q, stage, stopped)
    with pytest.raises(KeyboardInterrupt):
        q.run_catalog_refresh(*tables(spark, "odd"), root)
    assert current_release(spark, root) == old
    monkeypatch.setattr(q, stage, whole)
    new = q.run_catalog_refresh(*tables(spark, "odd"), root).output
    assert current_release(spark, root) == new != old


def test_payloads_in_place_are_not_moved_for_the_fetch(spark):
    images, _, objects, _ = tables(spark, "sf0.01")
    plan = q.with_missing_payloads(images, objects)[0]._jdf.queryExecution().executedPlan().toString()
    kept = plan.split("Union", 1)[1].split("FileScan", 1)[0]
    assert "Exchange" not in kept
