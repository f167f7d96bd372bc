"""Connected components of nodes linked through shared items (a bipartite graph).

Nodes (e.g. ads) are linked when they share an item (a payload, an object key).  Building
the node-node graph would emit every pair within an item, which is quadratic for a hot
item; instead labels propagate over the bipartite (node, item) edges: each round an item
takes the smallest label of its nodes and each node the smallest label of its items.  Both
steps are partial aggregates, and the joins split hot nodes and items across tasks.  Labels
are checkpointed every round to the shared checkpoint folder, which cuts the lineage and
lets a lost executor recompute only the current round.  Each round also lets a node take
its label's label (pointer jumping), so long chains settle in logarithmically many rounds.
The result -- the smallest node id of each component -- does not depend on the number of
rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blobcatalog.operators.counters import counts, observed
from blobcatalog.operators.skew import hot_keys, salted_join
from blobcatalog.sources.storage import work_root


def connected_components(nodes: DataFrame, edges: DataFrame, *, node: str = "node", item: str = "item",
                         shares: int | None = None) -> DataFrame:
    """`(node, component)` for every node; component is the smallest node id of its group.

    `nodes` has a `node` column (every node appears once, linked or not); `edges` has
    `node` and `item`.  Rounds go on until no label changes.
    """
    spark = nodes.sparkSession
    work_root(spark)
    links = edges.select(node, item).distinct().checkpoint(eager=True)
    # Only linked nodes take part in the rounds; a node without links is its own component.
    labels = links.select(node).distinct().withColumn("label", F.col(node)).checkpoint(eager=True)
    # The links never change, so their hot nodes and items are found once, not every round.
    hot_nodes = hot_keys(links, node, shares=shares).checkpoint(eager=True)
    hot_items = hot_keys(links, item, shares=shares).checkpoint(eager=True)
    while True:
        item_label = salted_join(links, labels, node, how="inner", salt_by=item, hot=hot_nodes) \
            .groupBy(item).agg(F.min("label").alias("label"))
        node_label = salted_join(links, item_label, item, how="inner", salt_by=node, hot=hot_items) \
            .groupBy(node).agg(F.min("label").alias("new_label"))
        proposed = labels.join(node_label, node, "left").select(
            node,
            F.least(F.col("label"), F.coalesce(F.col("new_label"), F.col("label"))).alias("label"),
            F.col("label").alias("_old"),
        )
        # Pointer jumping: a node may take its label's own label, which halves the length
        # of label chains each round (labels are node ids of the same component).  A label
        # that a huge component shares is a hot key, which is split like the others.
        grand = proposed.select(F.col(node).alias("label"), F.col("label").alias("_grand"))
        hot_labels = hot_keys(labels, "label", shares=shares)
        updated = salted_join(proposed, grand, "label", salt_by=node, hot=hot_labels).select(
            node,
            F.least(F.col("label"), F.coalesce(F.col("_grand"), F.col("label"))).alias("label"),
            F.col("_old"),
        )
        updated, obs = observed(updated, "components", changed=F.col("label") < F.col("_old"))
        labels = updated.drop("_old").checkpoint(eager=True)
        if counts(obs)["changed"] == 0:
            return nodes.select(node).distinct().join(labels, node, "left").select(
                node, F.coalesce(F.col("label"), F.col(node)).alias("component")
            )
