"""Payloads stored once by digest."""

import pytest

from blobcatalog.plans import payload_store as q
from conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_catalog_matches_sql_and_both_tables_give_back_the_input(spark, tmp_path, folder):
    images = spark.read.parquet(f"{data_dir(folder)}/images.parquet")
    run = q.run_payload_store(images, str(tmp_path / "store"))
    catalog, payloads = (spark.read.parquet(str(tmp_path / "store" / t)) for t in ("catalog", "payloads"))
    assert_same_rows(catalog, q.PAYLOAD_STORE_DEDUPE_SQL, data_dir(folder))
    back = q.restored_catalog(catalog, payloads)
    assert back.columns == images.columns
    assert back.exceptAll(images).count() == 0 == images.exceptAll(back).count()
    stored = [bytes(r.image_orig) for r in images.select("image_orig").collect() if r.image_orig is not None]
    assert run.counters["before"] == {"payloads": len(stored), "bytes": sum(map(len, stored))}
    assert run.counters["after"] == {"payloads": len(set(stored)), "bytes": sum(map(len, set(stored)))}


def test_check_finds_damage(spark):
    images = spark.read.parquet(f"{data_dir('odd')}/images.parquet")
    catalog, payloads = q.with_references(images), q.distinct_payloads(images)
    assert not any(q.store_faults(images, catalog, payloads).values())
    assert q.store_faults(images, catalog, payloads.limit(3))["references_without_payload"] > 0
    assert q.store_faults(images, catalog.limit(5), payloads)["rows_lost"] == images.count() - 5
    assert q.store_faults(images, catalog, payloads.selectExpr("payload_sha256", "concat(content, X'00') AS content"))["payloads_changed"] == payloads.count()


def test_stored_payloads_are_not_written_again(spark):
    images = spark.read.parquet(f"{data_dir('odd')}/images.parquet")
    stored = q.distinct_payloads(images.where("row_key < '5'"))
    new = q.distinct_payloads(images, stored)
    assert new.join(stored, "payload_sha256").count() == 0
    assert new.count() + stored.count() == q.distinct_payloads(images).count()
