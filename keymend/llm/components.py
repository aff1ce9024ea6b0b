"""Connected components of a large graph by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keymend.llm.batches import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of ``links`` (a, b): the smallest node that it reaches.

    In each round a node takes the smallest label among its neighbours, and then that label's own
    label, so that labels also travel along chains in few rounds.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("component")), "labels")
    while True:
        near = (
            edges.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        nearest = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("label"))
        nearest = stored(nearest, "near-labels")
        jump = nearest.select(F.col("node").alias("label"), F.col("label").alias("far"))
        moved = stored(
            nearest.join(jump, "label").select("node", F.col("far").alias("component"), (F.col("far") != F.col("component")).alias("changed")),
            "labels",
        )
        labels = moved.drop("changed")
        if moved.where("changed").isEmpty():
            return labels
