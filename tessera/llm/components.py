"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .steps import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for all nodes in links ``a``, ``b``.

    Labels spread to neighbours, and each round also follows the label of a node's label,
    so chains shorten fast.  Each round is stored; links stay in Spark.
    """
    both = stored(links.select("a", "b").union(links.select(F.col("b"), F.col("a"))).where("a != b").distinct())
    labels = stored(both.groupBy("a").agg(F.min("b").alias("b")).select(F.col("a").alias("node"), F.least("a", "b").alias("component")))
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near")))
        spread = labels.join(near, labels["node"] == near["a"]).select("node", F.least("component", "near").alias("component"), F.col("component").alias("old"))
        jump = labels.select(F.col("node").alias("_at"), F.col("component").alias("_next"))
        spread = stored(spread.join(jump, F.col("component") == F.col("_at"), "left")
                        .select("node", F.least("component", "_next").alias("component"), "old"))
        labels = spread.select("node", "component")
        if spread.where("component != old").isEmpty():
            return labels
