"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adledger.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node that it reaches, for every node of ``edges`` (``a``, ``b``).

    Every round a node takes the smallest label around it and then the label of
    that label, so the rounds grow with the logarithm of the longest path. Each
    round is stored in the shared checkpoint folder.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct())
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")))
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        nearest = labels.join(near, "node").select("node", F.col("component").alias("before"), F.least("component", "near").alias("nearest"))
        jump = labels.select(F.col("node").alias("nearest"), F.col("component").alias("further"))
        step = materialize(nearest.join(jump, "nearest").select("node", "before", F.least("nearest", "further").alias("component")))
        labels = step.select("node", "component")
        if step.where("before <> component").isEmpty():
            return labels
