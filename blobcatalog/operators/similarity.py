"""Exact set-similarity join (Jaccard) with prefix filtering.

For a threshold t, order each set's tokens by global frequency, rarest first.  Two sets
with Jaccard >= t must share a token among the first |A| - ceil(t|A|) + 1 tokens of each
(the prefix-filtering principle of all-pairs similarity search).  Only prefix tokens are
joined, so a token that many sets hold -- a placeholder -- rarely produces candidates, and
each candidate pair is then verified exactly.  No pair is sampled or dropped: recall is
complete and every reported value is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobcatalog.operators.ranking import rank_within_groups
from blobcatalog.operators.skew import salted_join

#: Products and quotients of a threshold may be off by less than this; true values differ by more.
ROUNDING = 1e-9


def jaccard_pairs(sets: DataFrame, *, entity: str = "entity", token: str = "token", threshold: float = 0.5,
                  **skew) -> DataFrame:
    """`(a, b, jaccard)` for entity pairs a < b whose token sets have Jaccard >= threshold."""
    members = sets.select(entity, token).distinct()
    freq = members.groupBy(token).agg(F.count(F.lit(1)).alias("_freq"))
    sizes = members.groupBy(entity).agg(F.count(F.lit(1)).alias("_size"))
    weighted = salted_join(members, freq, token, how="inner", salt_by=entity, **skew)
    weighted = salted_join(weighted, sizes, entity, how="inner", salt_by=token, **skew)
    ranked = rank_within_groups(weighted, [entity], ["_freq", token], rank_col="_pos")
    prefix_len = F.col("_size") - F.ceil(F.col("_size") * F.lit(threshold) - F.lit(ROUNDING)) + F.lit(1)
    prefix = ranked.where(F.col("_pos") < prefix_len).select(entity, token, "_size")

    left = prefix.select(F.col(entity).alias("a"), token, F.col("_size").alias("size_a"))
    right = prefix.select(F.col(entity).alias("b"), token, F.col("_size").alias("size_b"))
    candidates = (
        salted_join(left, right, token, how="inner", salt_by="a", **skew)
        .where(F.col("a") < F.col("b"))
        .where(F.least("size_a", "size_b") >= F.lit(threshold) * F.greatest("size_a", "size_b") - F.lit(ROUNDING))
        .select("a", "b", "size_a", "size_b")
        .distinct()
    )
    # Verify each candidate by expanding the tokens of its smaller set and probing the
    # larger one, so the work per pair is the smaller size (the length filter keeps the two
    # within a factor of 1 / threshold of each other).
    oriented = candidates.select(
        "a", "b", "size_a", "size_b",
        F.when(F.col("size_a") <= F.col("size_b"), F.col("a")).otherwise(F.col("b")).alias("_small"),
        F.when(F.col("size_a") <= F.col("size_b"), F.col("b")).otherwise(F.col("a")).alias("_large"),
    )
    small_tokens = members.select(F.col(entity).alias("_small"), token)
    large_tokens = members.select(F.col(entity).alias("_large"), token)
    expanded = oriented.join(small_tokens, "_small", "inner")
    shared = expanded.join(large_tokens, ["_large", token], "left_semi").groupBy("a", "b", "size_a", "size_b").agg(
        F.count(F.lit(1)).alias("_inter")
    )
    jac = F.col("_inter") / (F.col("size_a") + F.col("size_b") - F.col("_inter"))
    return shared.select("a", "b", jac.cast("double").alias("jaccard")).where(F.col("jaccard") >= F.lit(threshold - ROUNDING))
