"""Mixing sources to target weights by Pareto order sampling.

A source that must give more words than it has gives every document a number of
whole copies.  The rest is a sample: each document gets random odds divided by
the odds of its inclusion probability, and the lowest ranks are taken until the
source's target is reached.  Documents that are large beside what a source misses
are decided first, one by one, and the small ones fill what is left.  Everything is
DataFrame expressions; the draw for a document depends only on its id and a seed, so
reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.thresholds import budget_cuts
from shelfwise.session import work_folder

MOST_COPIES = 3
# A document with more than this part of the words its source misses is large.
LARGE_PART = 0.01
# Large documents of a source that are decided one by one, lowest ranks first.  Together
# they have LARGE_PART * LARGE_ROWS = 100 times the missing words, or they are all there are.
LARGE_ROWS = 10_000


def count_words(text: Column) -> Column:
    """Number of runs between white space; 0 for null."""
    spaced = F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "x")
    return F.coalesce(F.length(F.translate(spaced, " \t\n\x0b\x0c\r", "")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3),
                   most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, null last, get the weights in turn, and share all
    words by weight.  A source's target stops at ``most_copies`` times its size; what
    is over goes to the others by weight.  All sources below their limit end at the same
    ``level`` of words per weight, so sorting by limit per weight finds it in one pass.
    One task sees the sources, one short row each.
    """
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    weight = F.element_at(F.array(*map(F.lit, weights)),
                          (F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1).cast("int"))
    limits = (sources.withColumn("weight", weight)
              .withColumn("limit", F.col("source_size") * float(most_copies))
              .withColumn("full_at", F.col("limit") / F.col("weight")))
    everything = Window.partitionBy()
    by_limit = Window.orderBy("full_at", F.col("source").isNull(), "source")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    shared_by = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    levels = (limits.withColumn("level", left / shared_by)
              .withColumn("turn", F.row_number().over(by_limit)))
    first = F.min(F.when(F.col("level") <= F.col("full_at"), F.struct("turn", "level"))).over(everything)
    return (levels.withColumn("final", first["level"])
            .withColumn("target", F.least("limit", F.col("weight") * F.coalesce("final", "full_at")))
            .select("source", "source_size", "target"))


def _pareto_rank(key: Column, chance: Column, seed: int) -> Column:
    """Random odds over inclusion odds, brought to [0, 1) without changing their order."""
    u = (F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12) + 0.5) / float(1 << 52)
    ratio = (u / (1 - u)) / (chance / (1 - chance))
    return F.when(chance > 0, ratio / (1 + ratio)).otherwise(F.lit(1 - 2.0 ** -52))


def _choose_large(units: DataFrame) -> DataFrame:
    """Per source, the ranks of the large documents to take (``chosen``) and their words (``chosen_size``).

    A large document is taken if it fits into what is still missing and either its draw is
    within its chance or the small documents cannot fill the rest.
    """
    # Tables of one row per source are broadcast, so that no task gets all of a large source.
    fitting = units.where(F.col("large") & (F.col("size") <= F.col("missing")))
    first = budget_cuts(fitting, "source", F.col("rank"), F.lit(1), F.lit(LARGE_ROWS))
    listed = F.col("large") & (F.col("size") <= F.col("missing")) & (F.col("rank") <= F.col("cut"))
    lists = (_with_source(units, F.broadcast(first.select("source", "cut")), "left").groupBy("source").agg(
        F.max("missing").alias("missing"),
        F.sum(F.when(F.col("large"), 0).otherwise(F.col("size"))).alias("small_size"),
        F.sort_array(F.collect_list(F.when(listed, F.struct("rank", "size")))).alias("large")))

    def decide(state: Column, unit: Column) -> Column:
        left = F.col("missing") - state["size"]
        # Draw and chance have equal odds at rank 1/2.
        taken = (unit["size"] <= left) & ((unit["rank"] <= 0.5) | (left > F.col("small_size")))
        return F.when(taken, F.struct((state["size"] + unit["size"]).alias("size"),
                                      F.concat(state["ranks"], F.array(unit["rank"])).alias("ranks"))
                      ).otherwise(state)

    nothing = F.struct(F.lit(0).cast("long").alias("size"), F.array().cast("array<double>").alias("ranks"))
    return (lists.withColumn("state", F.aggregate("large", nothing, decide))
            .select("source", F.col("state.ranks").alias("chosen"), F.col("state.size").alias("chosen_size")))


def plan_copies(docs: DataFrame, seed: int = 17) -> DataFrame:
    """Columns of ``docs`` with ``size``, ``source_size``, ``target`` and ``copies``.

    ``docs`` has ``doc_id``, ``text`` and ``source``.  A null source is a source of its own.
    Rows of one id share one draw and so are taken alike.  After the sample, the one
    document whose size is nearest to what is still missing is added if that brings the
    source nearer to its target.  A source without words gets no copies.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "mix-sizes")
    docs.select("doc_id", "source", count_words(F.col("text")).alias("size")).write.parquet(folder)
    sizes = spark.read.parquet(folder)
    targets = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    goals = (targets.withColumn("whole", F.floor(rate + 1e-12))
             .withColumn("chance", F.greatest(rate - F.col("whole"), F.lit(0.0)))
             .withColumn("missing", F.col("target") - F.col("whole") * F.col("source_size")))
    goals_at = f"{folder}-goals"
    goals.write.parquet(goals_at)
    goals = spark.read.parquet(goals_at)

    draw = _pareto_rank(F.col("doc_id"), F.col("chance"), seed)
    # Rows of one id are taken together, so their sizes count together.
    (_with_source(sizes, goals).where("chance > 0 and size > 0").withColumn("rank", draw)
     .groupBy("source", "rank").agg(F.sum("size").alias("size"), F.min("size").alias("least"))
     .write.parquet(f"{folder}-units"))
    bound = F.col("missing") * LARGE_PART
    units = (_with_source(spark.read.parquet(f"{folder}-units"), goals.select("source", "missing"))
             .withColumn("large", F.col("size") > bound))
    _choose_large(units).write.parquet(f"{folder}-large")
    chosen = spark.read.parquet(f"{folder}-large")
    small = _with_source(units.where(~F.col("large")), chosen)
    cuts = budget_cuts(small, "source", F.col("rank"), F.col("size"), F.col("missing") - F.col("chosen_size"))
    filled = (_with_source(chosen, cuts, "left").withColumn("cut", F.coalesce("cut", F.lit(-1.0)))
              .withColumn("filled", F.col("chosen_size") + F.coalesce("filled", F.lit(0))))
    gap = F.col("missing") - F.col("filled")
    below = F.col("rank") <= F.col("cut")
    untaken = (_with_source(units, F.broadcast(filled))
               .where(~F.array_contains("chosen", F.col("rank")) & (F.col("large") | ~below)))
    nearest = F.min(F.struct(F.abs(F.col("size") - gap).alias("off"), "rank", gap.alias("gap")))
    # Large only by their number of rows: the size of one row does not tell.
    repeated = F.collect_list(F.when(below & (F.col("least") <= bound), F.col("rank")))
    last = (untaken.groupBy("source").agg(nearest.alias("n"), repeated.alias("passed"))
            .select("source", "passed", F.when(F.col("n.off") < F.col("n.gap"), F.col("n.rank")).alias("added")))
    # Written first, so that Spark knows the size of this table of one row per source and
    # sends it to the documents rather than sorting all texts by source.
    (_with_source(_with_source(goals, filled, "left"), last, "left")
     .withColumn("passed", F.coalesce("passed", F.array().cast("array<double>"))).write.parquet(f"{folder}-plan"))
    plan = spark.read.parquet(f"{folder}-plan")

    sized = docs.withColumn("size", count_words(F.col("text")))
    taken = (F.array_contains("chosen", F.col("rank")) | (F.col("rank") == F.col("added"))
             | (below & (F.col("size") <= bound) & ~F.array_contains("passed", F.col("rank"))))
    return (_with_source(sized, plan, "left").withColumn("rank", draw)
            .withColumn("copies", (F.col("whole") + F.when(
                (F.col("chance") > 0) & (F.col("size") > 0) & taken, 1).otherwise(0)).cast("int"))
            .select(*sized.columns, "source_size", "target", "copies"))


def _with_source(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``source``, where null equals null."""
    renamed = right.withColumnRenamed("source", "_source")
    return left.join(renamed, F.col("source").eqNullSafe(F.col("_source")), how).drop("_source")


def mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "source")
    return plan_copies(docs).select("doc_id", "source", "size", "source_size", "target",
                                    (F.col("size") * F.col("copies")).alias("taken"))
