"""Choosing documents that resemble good ones, by importance resampling.

Two generative models over hashed words and word pairs are counted: one from target
texts, one from the whole raw corpus.  A document's importance is the ratio of its
likelihoods under the two.  Adding Gumbel noise and taking the highest keys draws
documents without replacement in proportion to their importance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.text_hashes import PUNCTUATED, buffers, mix, word_hashes
from shelfwise.llm.thresholds import budget_cuts
from shelfwise.session import work_folder

BUCKETS = 1 << 16
# A document weighs as much as a typical passage of so many n-grams from it, so
# that long documents are not all certain to be taken or left.
PASSAGE = 512
# Labelled documents that the target model is learned from, at most.
LABELLED_ROWS = 500_000
# Parts of about equal size that the draws are split into to find the last one selected.
DRAW_BINS = 1024


def _features(raws: list[bytes], buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all words and word pairs, and the index of the text each is in."""
    words, offsets = word_hashes(raws, PUNCTUATED)
    text_of = np.repeat(np.arange(len(raws)), np.diff(offsets))
    inside = text_of[1:] == text_of[:-1]
    pairs = mix(words[:-1] * np.uint64(3) + words[1:])[inside]
    size = np.uint64(buckets)
    return (np.concatenate([words % size, pairs % size]).astype(np.int64),
            np.concatenate([text_of, text_of[:-1][inside]]))


def count_ngrams(docs: DataFrame, target: Column, buckets: int = BUCKETS) -> np.ndarray:
    """Counts by bucket over all texts: of target documents (row 0) and of all (row 1)."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, buckets), np.int64)
        for batch in batches:
            wanted, done = batch["wanted"].to_numpy(bool), 0
            for raws in buffers(batch["text"]):
                found, text_of = _features(raws, buckets)
                counts[1] += np.bincount(found, minlength=buckets)
                chosen = wanted[done:done + len(raws)][text_of]
                counts[0] += np.bincount(found[chosen], minlength=buckets)
                done += len(raws)
        used = np.flatnonzero(counts[1])
        yield pd.DataFrame({"bucket": used, "wanted": counts[0][used], "every": counts[1][used]})

    rows = (docs.select("text", F.coalesce(target, F.lit(False)).alias("wanted"))
            .mapInPandas(run, "bucket long, wanted long, every long")
            .groupBy("bucket").agg(F.sum("wanted").alias("wanted"), F.sum("every").alias("every"))
            .toPandas())
    counts = np.zeros((2, buckets))
    counts[:, rows["bucket"]] = rows[["wanted", "every"]].T
    return counts


def importance(docs: DataFrame, counts: np.ndarray, keep: list[str]) -> DataFrame:
    """Columns ``keep`` with ``log_importance`` for every row; a text without words gets null."""
    share = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)
    even = 1 / counts.shape[1]
    # The corpus share, weighted as one unseen occurrence, is what an unseen n-gram gets.
    prior = (share[1] + 0.01 * even) / (1 + 0.01)
    total = max(counts[0].sum(), 1.0)
    wanted = (counts[0] + 0.5 * np.minimum(1.0, prior * total)) / total
    ratios = np.log(np.maximum(wanted, 1e-12) / prior)
    shared = docs.sparkSession.sparkContext.broadcast(ratios)
    chosen = docs.select(*keep, F.col("text").alias("_text"))
    schema = chosen.drop("_text").schema.add("log_importance", "double")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for raws in buffers(batch.pop("_text")):
                found, text_of = _features(raws, len(shared.value))
                n = np.bincount(text_of, minlength=len(raws))
                sums = np.bincount(text_of, shared.value[found], minlength=len(raws))
                out.append(np.where(n > 0, sums / np.maximum(n, 1) * np.minimum(n, PASSAGE), np.nan))
            scores = pd.Series(np.concatenate(out) if out else [], dtype="float64", index=batch.index)
            yield batch.assign(log_importance=scores.astype(object).where(scores.notna(), None))

    return chosen.mapInPandas(run, schema)


def resample(docs: DataFrame, target: Column, share: float, key: str = "doc_id",
             seed: int = 29) -> DataFrame:
    """``key``, ``log_importance``, ``draw`` and ``selected`` for every document.

    ``share`` of the documents are selected, the highest draws.  Texts without words are
    never selected.  Documents of equal key and text have equal draws and fare alike.
    """
    spark = docs.sparkSession
    counts = count_ngrams(docs, target)
    folder = work_folder(spark, "importance")
    noise = -F.log(-F.log((F.shiftrightunsigned(F.xxhash64(key, F.lit(seed)), 12) + 0.5)
                          / float(1 << 52)))
    (importance(docs, counts, [key]).withColumn("draw", F.col("log_importance") + noise)
     .write.parquet(folder))
    scored = spark.read.parquet(folder)
    # The highest draw ranks first.
    ranked = scored.where("draw is not null").select(F.lit(0).alias("all"), (-F.col("draw")).alias("rank"))
    edges = ranked.approxQuantile("rank", [i / DRAW_BINS for i in range(1, DRAW_BINS)], 0.25 / DRAW_BINS)
    splits = [float("-inf"), *sorted(set(edges) or {0.0}), float("inf")]
    ranked = Bucketizer(splits=splits, inputCol="rank", outputCol="bin").transform(ranked)
    wanted = round(share * scored.count())
    cut = budget_cuts(ranked, "all", F.col("rank"), F.lit(1), F.lit(wanted), F.col("bin")).select("cut").first()
    selected = F.coalesce(-F.col("draw") <= (cut[0] if cut else float("-inf")), F.lit(False))
    return scored.withColumn("selected", selected)


def select_quality(spark: SparkSession, data_dir: str, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """Resample all documents towards those labelled good and not toxic.

    The share selected is the share of good ones among the labelled.  About
    ``labelled_rows`` labelled documents at most, chosen by a hash of their id, make up the
    target, so the list of them stays small enough to send to every executor and no text is shuffled.
    """
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    good = (F.col("quality") == 1) & ~F.coalesce(F.col("toxic") == 1, F.lit(False))
    labels = labels.groupBy("doc_id").agg(F.min(F.coalesce(good, F.lit(False))).alias("good"))
    known, share = labels.agg(F.count("good"), F.avg(F.col("good").cast("int"))).first()
    part = int(min(1.0, labelled_rows / max(1, known)) * (1 << 30))
    sample = labels.where("good").where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < part)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return resample(docs.join(F.broadcast(sample), "doc_id", "left"), F.col("good"), share or 0.0)
