from blobcatalog.plans import merge
from blobcatalog.sources.families import read_families, read_family, write_families
from conftest import assert_same_rows, data_dir


def test_family_round_trip_keeps_every_row(spark, tmp_path):
    images = spark.read.parquet(f"{data_dir('odd')}/images.parquet")
    write_families(images, str(tmp_path / "f"))
    back = read_families(spark, str(tmp_path / "f"))
    assert back.exceptAll(images).count() == 0 and images.exceptAll(back).count() == 0
    assert read_family(spark, str(tmp_path / "f"), "image").where("image_orig is null").count() == 0


def test_family_merge_equals_single_table_merge(spark):
    for folder in ("sf0.01", "odd"):
        d = data_dir(folder)
        assert_same_rows(merge.catalog_family_merge(spark, d), merge.CATALOG_FAMILY_MERGE_SQL, d)


def test_metadata_jobs_on_families_equal_single_table_jobs(spark, tmp_path):
    from blobcatalog.plans import payload_formats, put_log

    d = data_dir("odd")
    images = spark.read.parquet(f"{d}/images.parquet")
    puts = spark.read.parquet(f"{d}/cell_puts.parquet")
    base = str(tmp_path / "base")
    paths = write_families(images, base)
    put_log.run_put_log_apply_families(spark, base, puts, str(tmp_path / "applied"))
    applied = read_families(spark, str(tmp_path / "applied"))
    want = put_log.apply_put_log(images, puts)
    assert applied.exceptAll(want).count() == 0 and want.exceptAll(applied).count() == 0
    sized = payload_formats.run_size_backfill_families(spark, base, str(tmp_path / "sized"))
    assert sized["image"] == paths["image"]
    got = read_families(spark, str(tmp_path / "sized"))
    want = payload_formats.backfill_size(images)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
