"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starbuild.llm.tables import written


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node, as ``node`` and ``component``.

    ``edges`` has the columns ``a`` and ``b`` (long) in any direction; a loop
    brings in a node without neighbours. In each round every node takes the
    smallest label around it, then the label of that label, so the number of
    rounds grows with the logarithm of the longest path.
    """
    both = edges.select("a", "b").union(edges.select("b", "a")).distinct()
    both = written(both.toDF("node", "other"), "graph-edges")
    labels = written(both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")), "graph-labels")
    while True:
        around = both.join(labels.toDF("other", "near"), "other").groupBy("node").agg(F.min("near").alias("near"))
        nearer = labels.join(around, "node").select("node", F.least("label", "near").alias("mid"), "label")
        jumps = labels.toDF("mid", "far")
        following = nearer.join(jumps, "mid", "left").select("node", F.least("mid", "far").alias("new"), "label")
        following = written(following, "graph-labels")
        changed = following.where("new < label").limit(1).count()
        labels = following.select("node", F.col("new").alias("label"))
        if not changed:
            return labels.withColumnRenamed("label", "component")
