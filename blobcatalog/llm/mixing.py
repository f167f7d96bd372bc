"""Mix sources to target weights: how often each document of a corpus is used.

Sources form a tree (domain, language, source).  A token budget is handed down from the
root: at each node the children share it by weight, but none gets more than its own tokens
allow, and what a child cannot use goes to its siblings first.  Only what all siblings
together cannot use was never given to their parent, so it went to the parent's siblings.
Each leaf then reads its documents in whole epochs, and in the last epoch, whose order
comes from a seed, a prefix of about the tokens that are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blobcatalog.llm.words import words
from blobcatalog.operators.skew import hot_keys, salted_join
from blobcatalog.sources.storage import work_root
from blobcatalog.sources.tables import read_table

LEVELS = ["domain", "lang", "source"]
MAX_EPOCHS = 4
SMOOTHING = 0.5
SEED = 17
SLICE_DOCS = 1024
LONG_TEXT = 4000
#: Target weights of nodes, by path; a path of one name is a domain, of two a language in it.
TARGETS = {("long",): 0.6, ("short",): 0.4, ("long", "en"): 0.5, ("long", "de"): 0.2, ("long", "fr"): 0.2, ("long", "es"): 0.1}


def _share_out(nodes: DataFrame, parent: list[str]) -> DataFrame:
    """Add `budget`, each node's part of its parent's `given`: in proportion to `weight`, at most `capacity`."""
    group = Window.partitionBy(*parent)
    need = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(F.lit(float("inf")))
    order = group.orderBy("_need", F.col(LEVELS[len(parent)]))
    left = F.col("given") - F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    # Nodes are taken from the one that fills up first; the first that does not ends the row of full ones.
    full = (F.col("weight") > 0) & (F.col("capacity") * weight_left <= F.col("weight") * left)
    rest = F.col("given") - F.sum(F.when(F.col("_full"), F.col("capacity")).otherwise(0.0)).over(group)
    open_weight = F.sum(F.when(~F.col("_full"), F.col("weight")).otherwise(0.0)).over(group)
    part = F.when(open_weight > 0, F.col("weight") * rest / open_weight).otherwise(0.0)
    return nodes.withColumn("_need", need).withColumn("_full", full) \
        .withColumn("budget", F.when(F.col("_full"), F.col("capacity")).otherwise(F.least("capacity", F.greatest(part, F.lit(0.0))))) \
        .drop("_need", "_full")


def _left_out(targets: dict[tuple[str, ...], float], depth: int) -> Column:
    """Whether a leaf lies in a node below `depth` whose target is 0."""
    out = F.lit(False)
    for path, weight in targets.items():
        if len(path) > depth and not weight:
            out |= F.struct(*LEVELS[:len(path)]) == F.struct(*map(F.lit, path))
    return out


def leaf_budgets(leaves: DataFrame, targets: dict[tuple[str, ...], float], budget: float | None = None,
                 max_epochs: int = MAX_EPOCHS, smoothing: float = SMOOTHING) -> DataFrame:
    """Add `budget`, the tokens to take from each leaf, to `leaves` (`LEVELS` and `tokens`, one row per leaf).

    The whole budget is `budget`, or else all tokens there are.  Siblings are weighted by
    their tokens to the power of `smoothing`, unless `targets` names them.  Beside named ones,
    the others weigh what named ones of their size do on average.  Only a target of 0 leaves
    a node out, and then its tokens do not count as its parent's either.
    """
    spark = leaves.sparkSession
    out = leaves
    named = spark.createDataFrame(
        [(*path, *[None] * (len(LEVELS) - len(path)), len(path), float(w)) for path, w in targets.items()] or [(None,) * 5],
        ", ".join(f"{c} string" for c in LEVELS) + ", depth int, target double")
    given = leaves.agg(F.coalesce(F.sum("tokens"), F.lit(0)).cast("double").alias("all")).select(
        F.least(F.lit(float(budget)) if budget is not None else F.col("all"), F.col("all") * max_epochs).alias("given"))
    parents = None
    for depth in range(1, len(LEVELS) + 1):
        path, parent = LEVELS[:depth], LEVELS[:depth - 1]
        nodes = leaves.groupBy(*path).agg(F.sum("tokens").alias("tokens"), F.sum(
            F.when(_left_out(targets, depth), 0).otherwise(F.col("tokens") * max_epochs)).cast("double").alias("capacity"))
        nodes = nodes.join(F.broadcast(named.where(F.col("depth") == depth).select(*path, "target")), path, "left")
        nodes = nodes.join(F.broadcast(given)) if parents is None else nodes.join(parents, parent)
        siblings = Window.partitionBy(*parent)
        by_size = F.pow(F.col("tokens").cast("double"), F.lit(smoothing))
        named_weight = F.sum("target").over(siblings) / F.sum(F.when(F.col("target").isNotNull(), by_size)).over(siblings)
        nodes = nodes.withColumn("weight", F.coalesce("target", by_size * F.when(named_weight > 0, named_weight).otherwise(1.0)))
        out = _share_out(nodes, parent)
        parents = out.select(*path, F.col("budget").alias("given"))
    return leaves.join(parents.withColumnRenamed("given", "budget"), LEVELS)


def _order(key: Column, epoch: Column, seed: int) -> Column:
    """A document's place in an epoch: 63 bits that depend on seed, epoch and document."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch.cast("int"), key), 1)


def mix(docs: DataFrame, targets: dict[tuple[str, ...], float], *, key: str = "doc_id", tokens: str = "n_tokens",
        budget: float | None = None, max_epochs: int = MAX_EPOCHS, smoothing: float = SMOOTHING, seed: int = SEED) -> DataFrame:
    """Add `copies`: how many times each document is used, from 0 to `max_epochs`.

    `docs` has the columns of `LEVELS`; NULL there counts as an empty name and stays NULL.  The last epoch
    of a leaf takes documents, in seeded order, up to the one that reaches its budget.
    Documents with equal keys are used alike.  An empty table gives an empty one.
    """
    columns = [c for c in docs.columns if c != "copies"]
    plain = docs.drop("copies").withColumn("_given", F.struct(*LEVELS)).withColumns({c: F.coalesce(F.col(c).cast("string"), F.lit("")) for c in LEVELS})
    sizes = plain.groupBy(*LEVELS).agg(F.sum(tokens).alias("tokens"), F.count("*").alias("docs")).where(F.col("tokens") > 0)
    work_root(docs.sparkSession)
    sizes = sizes.checkpoint()
    budgets = leaf_budgets(sizes, targets, budget, max_epochs, smoothing)
    leaves = budgets.select(
        *LEVELS, F.floor(F.col("budget") / F.col("tokens")).cast("int").alias("_epochs"),
        (F.col("budget") % F.col("tokens")).alias("_left"),
        # The order is cut into slices of about SLICE_DOCS documents: only the one in which the prefix ends is sorted.
        F.greatest(F.lit(0), F.ceil(F.log2(F.col("docs") / SLICE_DOCS))).cast("int").alias("_bits")).checkpoint()
    # A leaf may hold a third of all documents, so large ones are split in both joins.
    leaf = F.struct(*LEVELS).alias("_leaf")
    by_leaf = plain.select("*", leaf)
    hot = hot_keys(by_leaf, "_leaf").checkpoint()
    placed = salted_join(by_leaf, leaves.select(leaf, "_epochs", "_left", "_bits"), "_leaf", salt_by=key, hot=hot).withColumn("_order", _order(F.col(key), F.col("_epochs"), seed))
    slice_ = F.call_function("shiftright", F.col("_order"), F.lit(63) - F.col("_bits"))
    sliced = placed.where(F.col("_left") > 0).select(*LEVELS, "_left", "_order", slice_.alias("_slice"), F.col(tokens).alias("_tokens"))
    before = Window.partitionBy(*LEVELS).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    last = sliced.groupBy(*LEVELS, "_left", "_slice").agg(F.sum("_tokens").alias("_sum")) \
        .withColumn("_before", F.coalesce(F.sum("_sum").over(before), F.lit(0))) \
        .where((F.col("_before") < F.col("_left")) & (F.col("_before") + F.col("_sum") >= F.col("_left"))) \
        .select(*LEVELS, "_slice", "_before")
    within = Window.partitionBy(*LEVELS).orderBy("_order").rangeBetween(Window.unboundedPreceding, -1)
    ends = sliced.join(F.broadcast(last), [*LEVELS, "_slice"]) \
        .withColumn("_done", F.col("_before") + F.coalesce(F.sum("_tokens").over(within), F.lit(0))) \
        .where(F.col("_done") < F.col("_left")).groupBy(*LEVELS).agg(F.max("_order").alias("_end"))
    used = F.coalesce(F.col("_epochs"), F.lit(0)) + F.when(F.col("_order") <= F.col("_end"), 1).otherwise(0)
    return salted_join(placed, ends.select(leaf, "_end"), "_leaf", salt_by=key, hot=hot).select(
        *[F.col(f"_given.{c}").alias(c) if c in LEVELS else c for c in columns], used.alias("copies"))


def with_sources(docs: DataFrame) -> DataFrame:
    """Add `domain` (long or short texts) and `n_tokens` (words) to documents."""
    return docs.withColumn("domain", F.when(F.octet_length("text") >= LONG_TEXT, "long").otherwise("short")) \
        .withColumn("n_tokens", F.size(words(F.col("text"))).cast("bigint"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is used when domains and languages are mixed to `TARGETS`."""
    docs = with_sources(read_table(spark, data_dir, "documents", ["doc_id", "text", "lang", "source"]))
    work_root(spark)
    return mix(docs.drop("text").checkpoint(), TARGETS)
