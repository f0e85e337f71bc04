"""Finding, per group, how far down a ranking a budget reaches, without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 4096


def budget_cuts(rows: DataFrame, group: str, rank: Column, size: Column, budget: Column,
                bin: Column | None = None) -> DataFrame:
    """Per group, the largest rank up to which the sizes add up to no more than its budget.

    Low ranks come first, and rows of equal rank stand or fall together.  ``budget`` is the
    same in all rows of a group.  ``bin`` never falls as ``rank`` rises; without it, ranks
    lie evenly in [0, 1).  Returns ``group``, ``cut`` (minus infinity if even the first rank
    is too large) and ``filled`` (the sizes up to it).

    Sizes are summed by bin of rank first, so only the one bin in which a group's
    budget runs out is sorted by row.
    """
    ranked = rows.select(F.col(group).alias("g"), rank.alias("r"), size.alias("s"),
                         budget.alias("b"), (F.floor(rank * BINS) if bin is None else bin).alias("bin"))
    order = Window.partitionBy("g").orderBy("bin")
    bins = (ranked.groupBy("g", "bin").agg(F.sum("s").alias("s"), F.max("b").alias("b"),
                                           F.max("r").alias("r"))
            .withColumn("upto", F.sum("s").over(order)))
    fits = F.col("upto") <= F.col("b")
    whole = bins.groupBy("g").agg(
        F.max(F.when(fits, F.struct("bin", "r", "upto"))).alias("full"),
        F.min(F.when(~fits, F.col("bin"))).alias("last"))
    whole = whole.select("g", "last", F.coalesce("full.r", F.lit(float("-inf"))).alias("cut"),
                         F.coalesce("full.upto", F.lit(0)).alias("filled"))
    edges = whole.select(F.col("g").alias("edge_g"), "last", "filled")
    edge = ranked.join(edges, F.col("g").eqNullSafe(F.col("edge_g")) & (F.col("bin") == F.col("last")))
    steps = (edge.groupBy("g", "r").agg(F.sum("s").alias("s"), F.max("b").alias("b"),
                                        F.max("filled").alias("filled"))
             .withColumn("upto", F.col("filled") + F.sum("s").over(Window.partitionBy("g").orderBy("r"))))
    finer = (steps.where(F.col("upto") <= F.col("b"))
             .groupBy("g").agg(F.max("r").alias("cut"), F.max("upto").alias("filled")))
    return (whole.select("g", "cut", "filled").unionByName(finer)
            .groupBy("g").agg(F.max("cut").alias("cut"), F.max("filled").alias("filled"))
            .withColumnRenamed("g", group))
