"""Connected components of a bipartite graph of nodes and shared keys.

Nodes link through keys they share (an e-mail address, a login). Linking
every two nodes of a key would grow with the square of a popular key's
size, so each node links only to its keys, and labels flow node -> key ->
node:

1. every key takes the smallest label among its nodes (a partial aggregate,
   so a key shared by a third of all nodes costs no more than any other);
2. every node takes the smallest label among its keys and its own;
3. every node then takes the label of its label (pointer jumping), which
   halves the remaining distance to the component's smallest node, so the
   loop needs about log2 of the component diameter rounds, not the diameter.

Labels are node keys and only ever decrease within a component, so the fixed
point labels every node with its component's smallest node. The labels are
checkpointed each round, which cuts the lineage and lets a lost executor
recompute from the last round only.

Both sides of every join grow with the graph, so they are merged in sorted order.
A broadcast would pass through the driver, several times a round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label each node with the smallest node of its component.

    ``nodes`` has a ``node`` column (bigint); ``edges`` has ``node, key``
    pairs. Returns ``node, component``. Raises if ``max_rounds`` rounds do
    not reach the fixed point (with pointer jumping that needs a component
    of astronomically large diameter).
    """
    edges = edges.select("node", "key").distinct().checkpoint()
    labels = nodes.select("node").distinct().withColumn("label", F.col("node")).checkpoint()
    for _ in range(max_rounds):
        key_min = edges.join(labels.hint("merge"), "node").groupBy("key").agg(F.min("label").alias("key_label"))
        via_keys = edges.join(key_min.hint("merge"), "key").groupBy("node").agg(F.min("key_label").alias("via"))
        stepped = labels.join(via_keys.hint("merge"), "node", "left").select(
            "node", F.least("label", F.coalesce("via", "label")).alias("label"))
        parent = stepped.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = stepped.join(parent.hint("merge"), "label", "left").select(
            "node", F.least("label", F.coalesce("grand", "label")).alias("label")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old").hint("merge"), "node").filter(
            F.col("label") != F.col("old")).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels.withColumnRenamed("label", "component")
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")
