"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.session import work_folder


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node in ``links`` (``a``, ``b``).

    Each round gives a node the smallest label next to it and then that label's own
    label, so the rounds grow with the logarithm of the longest path.  Every round is
    written to the shared work folder, which cuts the lineage.
    """
    spark = links.sparkSession
    folder = work_folder(spark, "components")
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both.distinct().write.parquet(f"{folder}/links")
    edges = spark.read.parquet(f"{folder}/links")
    labels = edges.groupBy("a").agg(F.min("b").alias("low")).select(
        F.col("a").alias("node"), F.least("a", "low").alias("component"))
    step = 0
    while True:
        labels.write.parquet(f"{folder}/labels-{step}")
        labels = spark.read.parquet(f"{folder}/labels-{step}")
        near = (edges.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy("a").agg(F.min("component").alias("near")))
        nearest = labels.join(near, labels["node"] == near["a"]).select(
            "node", "component", F.least("component", "near").alias("near"))
        further = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        moved = nearest.join(further, "near").select("node", F.col("component").alias("was"),
                                                     F.least("near", "far").alias("component"))
        step += 1
        moved.write.parquet(f"{folder}/labels-{step}")
        moved = spark.read.parquet(f"{folder}/labels-{step}")
        labels = moved.select("node", "component")
        if moved.where("component != was").isEmpty():
            return labels
        step += 1
