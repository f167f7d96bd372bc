import random

from pyspark.sql import functions as F

from blobcatalog.plans import classify, near_duplicates
from conftest import data_dir


def test_classifier_beats_majority_on_held_out_rows(spark):
    images = spark.read.parquet(f"{data_dir('sf0.1')}/images.parquet")
    feats = classify.type_features(images).where(F.col("label").isNotNull())
    train, test = feats.randomSplit([0.8, 0.2], seed=11)
    model = classify.train_type_model(train)
    pred = classify.predict_types(model, test.drop("label").withColumn("label", F.lit(None).cast("string")))
    joined = pred.join(test.select("row_key", "label"), "row_key")
    accuracy = joined.where(F.col("predicted_type") == F.col("label")).count() / joined.count()
    majority = test.groupBy("label").count().agg(F.max("count")).first()[0] / test.count()
    assert joined.count() == test.count()
    assert accuracy >= majority


def test_classifier_predicts_every_unlabeled_row(spark):
    d = data_dir("sf0.01")
    out = classify.image_type_classifier(spark, d)
    images = spark.read.parquet(f"{d}/images.parquet")
    unlabeled = images.where("meta_type is null or trim(meta_type) = ''").count()
    assert out.count() == unlabeled
    assert out.where("predicted_type is null").count() == 0


def test_near_duplicates_group_edited_copies(spark):
    # Made-up payloads: three bases and light edits of each; unrelated random payloads stay alone.
    rnd = random.Random(5)
    rows = []
    for b in range(3):
        base = bytes([0xFF, 0xD8, 0xFF, 0xE0, 0, 0, 0, 0]) + bytes(rnd.randrange(256) for _ in range(600))
        rows.append((f"b{b}-0", base))
        edited = bytearray(base)
        for _ in range(3):
            edited[rnd.randrange(8, len(edited))] = rnd.randrange(256)
        rows.append((f"b{b}-1", bytes(edited)))
        rows.append((f"b{b}-2", base[:-40]))
    for i in range(10):
        rows.append((f"r{i}", bytes([0xFF, 0xD8, 0xFF, 0xE0, 0, 0, 0, 0]) + bytes(rnd.randrange(256) for _ in range(600))))
    images = spark.createDataFrame(rows, "row_key string, image_orig binary")
    groups = {r.row_key: r.group_key for r in near_duplicates.near_duplicate_groups(images).collect()}
    assert groups == {f"b{b}-{i}": f"b{b}-0" for b in range(3) for i in range(3)}
