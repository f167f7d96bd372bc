"""Skew-safe equi-joins for lookups whose left side has hot keys.

Many catalog rows can point at one object (a placeholder image may be named by a third of
all rows).  A plain shuffle join sends every row of such a key to one task.  `salted_join`
finds the heaviest keys, spreads each one's left rows over several salt values and
replicates only those keys' right rows once per salt, so every task gets a bounded share.
Rows whose key is NULL never match; their salt is the full hash of `salt_by`, so they spread
over every partition instead of piling up in the one that NULL hashes to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SALT = "_salt"
SPLITS = "_splits"


def key_shares(spark: SparkSession) -> int:
    """How many shares the rows of a skew-safe join are cut into: four for each shuffle partition."""
    return 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def hot_keys(left: DataFrame, key: str, *, shares: int | None = None) -> DataFrame:
    """(key, _splits) for every key that holds more than one of `shares` equal parts of the rows.

    Fewer than `shares` keys can do so, whatever the data, so the result may be broadcast.
    The count is a partial aggregate: each task sends one row per key, not its rows.
    """
    shares = shares or key_shares(left.sparkSession)
    counts = left.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    parts = F.col("_n") * F.lit(shares) / counts.agg(F.sum("_n")).scalar()
    return counts.select(key, F.ceil(parts).cast("int").alias(SPLITS)).where(F.col(SPLITS) > 1)


def salted_join(left: DataFrame, right: DataFrame, key: str, *, how: str = "left",
                salt_by: str = "row_key", shares: int | None = None, hot: DataFrame | None = None) -> DataFrame:
    """Join `left` to `right` on `key`, splitting hot keys of `left` across tasks.

    `right` must hold at most one row per key (a lookup table).  `how` is 'inner', 'left'
    or 'left_anti'.  Output rows and columns are exactly those of the plain join.  `hot`
    may pass a `hot_keys` result computed earlier for the same left side (e.g. in a loop).
    """
    if how not in ("inner", "left", "left_anti", "left_semi"):
        raise ValueError(f"unsupported join type {how!r}")
    if hot is None:
        hot = hot_keys(left, key, shares=shares)
    hot = F.broadcast(hot)
    salt_hash = F.xxhash64(F.col(salt_by))
    salted_left = left.join(hot, key, "left").withColumn(
        SALT,
        F.when(F.col(key).isNull(), salt_hash)
        .when(F.col(SPLITS).isNotNull(), F.pmod(salt_hash, F.col(SPLITS)))
        .otherwise(F.lit(0).cast("bigint")),
    ).drop(SPLITS)
    salted_right = right.join(hot, key, "left").withColumn(
        SALT,
        F.explode(
            F.when(F.col(SPLITS).isNull(), F.array(F.lit(0).cast("bigint")))
            .otherwise(F.sequence(F.lit(0).cast("bigint"), (F.col(SPLITS) - 1).cast("bigint")))
        ),
    ).drop(SPLITS)
    return salted_left.join(salted_right, [key, SALT], how).drop(SALT)
