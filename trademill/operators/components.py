"""Connected components of a graph that is spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trademill.sources.tables import materialize


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node that can be reached, for every node of an edge.

    Each round takes the smallest label among a node's neighbours and then the label of that label,
    so the number of rounds grows with the logarithm of the longest path, not with the path. Nodes are joined by
    merging, so that no table of them is ever gathered on the driver.
    """
    edges = edges.select(F.col(a).alias("a"), F.col(b).alias("b")).where("a IS NOT NULL AND b IS NOT NULL")
    edges = materialize(edges.union(edges.select("b", "a")).distinct())
    labels = materialize(edges.groupBy("a").agg(F.min(F.least("a", "b")).alias("label")))
    while True:
        heard = edges.join(labels.withColumnRenamed("a", "b").hint("merge"), "b").groupBy("a").agg(F.min("label").alias("heard"))
        nearer = labels.join(heard.hint("merge"), "a").select("a", "label", F.least("label", "heard").alias("new"))
        jump = nearer.select(F.col("a").alias("new"), F.col("new").alias("far"))
        moved = materialize(nearer.join(jump.hint("merge"), "new").select("a", "label", F.col("far").alias("new")))
        changed = moved.where(F.col("new") < F.col("label")).limit(1).count()
        labels = moved.select("a", F.col("new").alias("label"))
        if not changed:
            return labels.select(F.col("a").alias("node"), F.col("label").alias("component"))
