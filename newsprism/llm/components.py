"""Connected components of a graph held in tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the smallest node it is connected to) for every node of the edges (``a``, ``b``).

    Each pass takes the smallest label among a node's neighbours and then the
    label of that label, so that long chains shrink quickly.  Every pass is
    written as a table; nothing but a count reaches the Spark driver.
    """
    both = materialize(edges.select("a", "b").union(edges.select("b", "a")).distinct(), "edges")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("label")).withColumn("label", F.least("node", "label")), "labels")
    while True:
        near = both.join(labels.toDF("b", "label"), "b").groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near"))
        step = materialize(labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("next")), "labels")
        roots = step.select(F.col("node").alias("next"), F.col("next").alias("root"))
        labels = materialize(step.join(roots, "next").select("node", F.least("next", "root").alias("label"), "old"), "labels")
        moved = labels.where("label <> old").limit(1).count()
        labels = labels.drop("old")
        if not moved:
            return labels
