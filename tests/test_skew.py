"""Skew handling: a key holding a third of the rows is spread over many tasks."""

import contextlib

from pyspark.sql import functions as F

from blobcatalog.operators.ranking import rank_within_groups
from blobcatalog.operators.skew import hot_keys, salted_join


@contextlib.contextmanager
def plain_shuffles(spark):
    """Turn off run-time re-planning and broadcasts so the plan's own partitioning shows."""
    keys = ["spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold", "spark.sql.shuffle.partitions"]
    old = {k: spark.conf.get(k) for k in keys}
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        yield
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def _skewed(spark, n=30_000):
    # Made-up rows: key 'hot' holds a third of them, the rest have their own keys.
    rows = spark.range(n).select(
        F.col("id").cast("string").alias("row_key"),
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise(F.concat(F.lit("k"), F.col("id").cast("string"))).alias("object_key"),
    )
    store = rows.select("object_key").distinct().withColumn("content", F.encode("object_key", "UTF-8"))
    return rows, store


def _largest_task(df, column):
    """Rows in the largest partition; using `column` keeps the optimizer from dropping the join."""
    per_task = df.groupBy(F.spark_partition_id().alias("p")).agg(F.count(F.lit(1)).alias("n"), F.max(column))
    return max(r.n for r in per_task.collect())


def test_salted_join_bounds_the_largest_task(spark):
    rows, store = _skewed(spark)
    with plain_shuffles(spark):
        plain = rows.join(store, "object_key", "left")
        salted = salted_join(rows, store, "object_key", how="left", shares=30)
        assert salted.count() == plain.count() == 30_000
        assert sorted(map(tuple, salted.select("row_key", "content").collect())) == \
            sorted(map(tuple, plain.select("row_key", "content").collect()))
        plain_max, salted_max = _largest_task(plain, "content"), _largest_task(salted, "content")
        # The hot key's 10,000 rows land in one task without salting; with 10 salts they
        # share tasks with ordinary keys, a few thousand rows each.
        assert plain_max >= 10_000
        assert salted_max <= plain_max / 2


def test_every_hot_key_is_split(spark):
    # Made-up rows: 1,500 keys hold ten rows each, next to 15,000 keys of one row.
    rows = spark.range(30_000).selectExpr("if(id < 15000, id % 1500, id) AS k")
    hot = hot_keys(rows, "k", shares=6_000).collect()
    assert sorted(r.k for r in hot) == list(range(1500))
    assert {r["_splits"] for r in hot} == {2}


def test_ranks_of_a_hot_group_are_spread(spark):
    rows, _ = _skewed(spark)
    ranked = rank_within_groups(rows, ["object_key"], ["row_key"], num_partitions=16)
    assert _largest_task(ranked, "rank") <= 4_000
    hot = sorted(r.rank for r in ranked.where("object_key = 'hot'").select("rank").collect())
    assert hot == list(range(10_000))


def test_ranks_treat_null_groups_as_a_group(spark):
    # Made-up rows: NULL is a group of its own next to ordinary groups.
    rows = spark.createDataFrame([(None if i % 4 == 0 else f"g{i % 3}", i) for i in range(400)], "g string, seq long")
    ranked = rank_within_groups(rows, ["g"], ["seq"], num_partitions=5)
    got = {}
    for r in ranked.collect():
        got.setdefault(r.g, []).append((r.seq, r.rank))
    for g, pairs in got.items():
        pairs.sort()
        assert [rank for _, rank in pairs] == list(range(len(pairs)))
