"""Connected components of a distributed edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chainsentry.llm.store import Workspace


def components(edges: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) of every node with an edge; columns ``a`` and ``b`` link nodes.

    A component is named by its smallest node.  Each pass gives a node the
    smallest label among its neighbours and then follows that label once more,
    so the distance that labels travel doubles and the passes grow with the
    logarithm of the longest path.  All state is distributed; only the number
    of changed labels comes to the driver.
    """
    both = work.save(edges.select("a", "b").union(edges.select("b", "a"))
                     .filter("a <> b").distinct(), "edges")
    labels = work.save(both.groupBy(F.col("a").alias("node"))
                       .agg(F.least(F.col("node"), F.min("b")).alias("label")), "labels")
    while True:
        seen = (both.join(labels, both.b == labels.node)
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        nearer = labels.join(seen, "node").select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("mid"))
        jump = labels.select(F.col("node").alias("mid"), F.col("label").alias("far"))
        moved = work.save(nearer.join(jump, "mid").select(
            "node", "old", F.least("mid", "far").alias("label")), "labels")
        labels = moved.select("node", "label")
        if moved.filter("old <> label").isEmpty():
            return labels.withColumnRenamed("label", "component")
