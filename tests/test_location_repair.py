"""Repair of locations that miss their object."""

import pytest

from blobcatalog.plans import location_repair as q
from blobcatalog.schema import CATALOG_SCHEMA, OBJECTS_SCHEMA
from conftest import assert_same_rows, data_dir


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_sql_and_a_rerun_repairs_nothing(spark, tmp_path, folder):
    images, objects = (spark.read.parquet(f"{data_dir(folder)}/{t}.parquet") for t in ("images", "bucket_objects"))
    run = q.run_location_repair(images, objects, str(tmp_path / "root"))
    catalog = spark.read.parquet(f"{run.output}/catalog")
    assert_same_rows(catalog, q.LOCATION_REPAIR_IMPORT_SQL, data_dir(folder))
    repaired = run.counters["repair"]["repaired"]
    assert spark.read.parquet(f"{run.output}/repairs").count() == repaired > 0
    again = q.run_location_repair(catalog, objects, str(tmp_path / "root"))
    assert again.counters["repair"] == {"rows_needing_repair": run.counters["repair"]["still_without_object"], "repaired": 0,
                                        "still_without_object": run.counters["repair"]["still_without_object"]}
    assert spark.read.parquet(f"{again.output}/catalog").exceptAll(catalog).count() == 0


def test_rules_and_their_order(spark, tmp_path):
    objects = spark.createDataFrame([("a.jpg", b"A"), ("café.png", b""), ("b?c", b"B")], OBJECTS_SCHEMA)
    cases = {
        "s3://x/a.jpg?w=1": ("s3://x/a.jpg", b"A", ["query"]),
        "s3://x/　a.jpg \t?q": ("s3://x/a.jpg", b"A", ["query", "space"]),
        "x/café.png\n": ("x/café.png", b"", ["space", "form"]),
        "x/b?c": None, "x/A.jpg?": None, "x/?a.jpg": None, "x/": None, " a.jpg": None, "x/a.jpg": None, None: None,
    }
    images = spark.createDataFrame([(str(i), b"old", location, None, None, None, 3) for i, location in enumerate(cases)], CATALOG_SCHEMA)
    run = q.run_location_repair(images, objects, str(tmp_path / "root"))
    rules = {r.old_location: r.rules for r in spark.read.parquet(f"{run.output}/repairs").collect()}
    got = {int(r.row_key): (r.meta_location, bytes(r.image_orig)) for r in spark.read.parquet(f"{run.output}/catalog").collect()}
    for i, (location, want) in enumerate(cases.items()):
        assert got[i] == (want[:2] if want else (location, b"old"))
        assert rules.get(location) == (want[2] if want else None)
    assert run.counters["repair"] == {"rows_needing_repair": 6, "repaired": 3, "still_without_object": 3}
