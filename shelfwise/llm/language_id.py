"""Language identification: word frequencies first, character n-grams for unseen words.

Each known word scores every language by its log frequency there.  A word no
language knows is scored by its longest character n-grams that any language
knows, then by shorter ones.  A text's language is the one with the best mean
over its words.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

UNDETERMINED = "und"
_WORD = re.compile(r"[^\W\d_]+")
# Unseen words whose scores a task keeps before it starts afresh.
_KEPT_WORDS = 200_000


@dataclass
class LanguageModel:
    """Log frequencies per language: of words, and of character n-grams by length.

    Each table is a dictionary from string to row, and a matrix with a column per language.
    """

    languages: list[str]
    words: tuple[dict[str, int], np.ndarray]
    grams: list[tuple[dict[str, int], np.ndarray]]


def fit(labelled: DataFrame, sample_rows: int = 8_000, vocabulary: int = 120_000,
        longest_gram: int = 4, least_rows: int = 500) -> LanguageModel:
    """Learn from columns ``text`` and ``lang``; rows with a null in either are left out.

    About ``sample_rows`` different texts, chosen by a hash, are read for the model, but
    of each language about ``least_rows`` or all there are.  It keeps the ``vocabulary`` most frequent words, shared equally by the
    languages, so its size does not depend on the corpus.
    """
    known = labelled.where("lang is not null and text is not null").select("text", "lang")
    texts = dict(known.groupBy("lang").agg(F.approx_count_distinct("text")).collect())
    if not texts:
        return LanguageModel([], ({}, np.zeros((0, 0))), [])
    share = sample_rows / sum(texts.values())
    limits = [(lang, int(min(1.0, max(share, least_rows / n)) * (1 << 30)) + 1) for lang, n in texts.items()]
    limit = F.create_map(*[F.lit(x) for pair in limits for x in pair])[F.col("lang")]
    sample = known.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < limit).distinct()
    counts = (sample.select("lang", F.explode(F.split(F.lower("text"), r"[^\p{L}]+")).alias("word"))
              .where("word != ''").groupBy("lang", "word").count())
    languages = sorted(r[0] for r in counts.select("lang").distinct().collect())
    if not languages:
        return LanguageModel([], ({}, np.zeros((0, 0))), [])
    ranked = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    top = (counts.withColumn("rank", F.row_number().over(ranked))
           .where(F.col("rank") <= vocabulary // len(languages)).toPandas())
    number = {lang: i for i, lang in enumerate(languages)}
    words: dict[str, dict[int, int]] = defaultdict(dict)
    grams = [defaultdict(lambda: np.zeros(len(languages))) for _ in range(longest_gram)]
    for lang, word, count in zip(top["lang"], top["word"], top["count"]):
        words[word][number[lang]] = count
        for n in range(1, longest_gram + 1):
            for gram in _grams(word, n):
                grams[n - 1][gram][number[lang]] += count
    dense = {w: np.bincount(list(c), list(c.values()), len(languages)) for w, c in words.items()
             if sum(c.values()) > 1}
    return LanguageModel(languages, _log_frequencies(dense), [_log_frequencies(g) for g in grams])


def _grams(word: str, n: int) -> list[str]:
    padded = f" {word} " if n > 1 else word
    return [padded[i:i + n] for i in range(len(padded) - n + 1)]


def _log_frequencies(counts: dict[str, np.ndarray]) -> tuple[dict[str, int], np.ndarray]:
    if not counts:
        return {}, np.zeros((0, 0))
    matrix = np.array(list(counts.values())) + 0.1
    return ({key: row for row, key in enumerate(counts)},
            np.log(matrix / matrix.sum(axis=0)).astype(np.float32))


class _WordScores(dict):
    """Row of each word in ``table``; scores of unseen words are worked out when first met."""

    def __init__(self, model: LanguageModel):
        super().__init__()
        self.model = model
        self.table = np.zeros((1 << 16, len(model.languages)), np.float32)

    def __missing__(self, word: str) -> int:
        row = len(self)
        if row == len(self.table):
            self.table = np.concatenate([self.table, np.zeros_like(self.table)])
        self.table[row] = self.score(word)
        self[word] = row
        return row

    def score(self, word: str) -> np.ndarray | float:
        rows, table = self.model.words
        if word in rows:
            return table[rows[word]]
        for n in range(len(self.model.grams), 0, -1):
            rows, table = self.model.grams[n - 1]
            found = [rows[g] for g in _grams(word, n) if g in rows]
            if found:
                return np.add.reduce(table[found]) / len(found)
        return 0.0


def predict(docs: DataFrame, model: LanguageModel, text: str = "text",
            carry: dict[str, Column] | None = None) -> DataFrame:
    """Columns of ``carry`` by name, with ``lang_pred`` and ``score`` for every row of ``docs``.

    ``score`` is the probability that a typical word of the text is of that
    language (0 to 1).  A null text or one without letters gives ``und`` and 0;
    so does a model that has seen no language.
    """
    carry = carry or {c: F.col(f"`{c}`") for c in docs.columns if c not in (text, "lang_pred", "score")}
    chosen = docs.select(*[c.alias(n) for n, c in carry.items()], F.col(text).alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = chosen.drop("_text").schema.add("lang_pred", "string").add("score", "double")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        languages, cache = shared.value.languages, _WordScores(shared.value)
        for batch in batches:
            labels, scores = [], []
            for value in batch.pop("_text"):
                found = _WORD.findall(value.lower()) if value and languages else []
                if found and not any(w.isalpha() for w in found):
                    found = [c for w in found for c in w if c.isalpha()]
                if not found:
                    labels.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                rows = np.fromiter(map(cache.__getitem__, found), np.int64, len(found))
                mean = cache.table[rows].mean(axis=0, dtype=np.float64)
                best = int(mean.argmax())
                labels.append(languages[best])
                scores.append(1 / math.fsum(np.exp(mean - mean[best])))
                if len(cache) > _KEPT_WORDS:
                    cache = _WordScores(shared.value)
            yield batch.assign(lang_pred=labels, score=scores)

    return chosen.mapInPandas(run, schema)


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled ones outside a held-out quarter."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    model = fit(docs.where(~held_out))
    return predict(docs, model, carry={"doc_id": F.col("doc_id"), "held_out": held_out})
