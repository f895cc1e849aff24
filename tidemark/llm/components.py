"""Connected components of a link table, as rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import settle


def components(links: DataFrame) -> DataFrame:
    """For each end of a link the smallest one it can reach, as ``node, root``.

    ``links`` has columns ``a`` and ``b``. Each round, a node takes the
    smallest label among its neighbours and then the label of that label,
    which shortens long chains by half. Minima are taken before rows are
    shuffled, and joins read written tables, so a node with very many links is
    split over tasks.
    """
    both = settle(links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct())
    labels = settle(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                    .select("node", F.least("node", "b").alias("root")))
    total = _total(labels)
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("near_node"))
                .agg(F.min("root").alias("near_root")))
        stepped = labels.join(near, F.col("node") == F.col("near_node")).select("node", F.least("root", "near_root").alias("root"))
        above = labels.select(F.col("node").alias("above"), F.col("root").alias("above_root"))
        labels = settle(stepped.join(above, F.col("root") == F.col("above")).select("node", F.least("root", "above_root").alias("root")))
        before, total = total, _total(labels)
        if total == before:
            return labels


def _total(labels: DataFrame):
    """Sum of all labels; labels only ever get smaller, so an equal sum means no change."""
    return labels.agg(F.sum(F.col("root").cast("decimal(38,0)"))).first()[0]
