"""Connected components of a graph given as an edge table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedsmith.llm.batches import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, for the nodes of ``edges`` (a, b): rows (node, root).

    Each round hangs every node's larger neighbours, then its smaller ones, on the smallest node that it
    knows; the rounds grow with the logarithm of the longest path. Nodes that are their own root are left
    out. Edges with a NULL end and loops join nothing. Every round is stored in the shared work folder.
    """
    rows = stored(
        edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct(),
        "edges",
    )
    while True:
        both = rows.unionByName(rows.select(F.col("root").alias("node"), F.col("node").alias("root")))
        # Stored, so that Spark deals out both sides of the join anew and can split a node with many neighbours.
        least = stored(both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("least")), "least")
        large = both.join(least, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        large = large.distinct()
        lowest = large.groupBy("node").agg(F.min("root").alias("least"))
        small = large.join(lowest, "node").where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
        after = stored(small.unionByName(lowest.withColumnRenamed("least", "root")).distinct(), "edges")
        # Done when no root hangs on another node: every component is then a star around its smallest node.
        if after.select(F.col("root").alias("node")).distinct().join(after, "node", "left_semi").isEmpty() \
                and after.groupBy("node").count().where("count > 1").isEmpty():
            return after
        rows = after
