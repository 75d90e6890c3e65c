"""Connected components of a large graph as repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sigframe.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` (its smallest node) for every node of ``links`` (a, b).

    In each step a node takes the smallest label among its own and its
    neighbours', then the label of the node its label names.  The second half
    halves the distance to the smallest node, so that long chains need few
    steps.  Links with a null end are left out.
    """
    ends = links.where("a IS NOT NULL AND b IS NOT NULL AND a <> b")
    both = stored(ends.select("a", "b").union(ends.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels.node == near.a).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("label"))
        target = labels.select(F.col("node").alias("label"), F.col("component").alias("next"))
        moved = stored(lower.join(target, "label", "left").select(
            "node", "old", F.least("label", "next").alias("component")), "labels")
        labels = moved.drop("old")
        if moved.where("old <> component").isEmpty():
            return labels
