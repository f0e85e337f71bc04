"""Toxic passages: the highest-scoring runs of words, and how surprising they are in clean text.

Words get log-odds of toxic against clean texts, drawn towards zero by a Dirichlet prior
in proportion to how frequent each word is anyway.  Less a fixed cost per word, the scores of a
text rise only where toxic words gather, and one linear scan finds all of its maximal segments.
In clean text, the number of segments above a score falls exponentially, as extreme values do.
That gives each segment its surprise, and all surprises of a text together its probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelfwise.llm.text_hashes import ALPHANUMERIC, buffers, word_hashes
from shelfwise.session import work_folder

# Texts that the prior adds to every word, toxic ones and others in the proportion of all counts.
PRIOR_TEXTS = 1.0
# Words whose log-odds are at least so many standard deviations from zero have a score.
LEAST_DEVIATIONS = 3.0
# What each word costs, so that segments end soon after their last toxic word.
WORD_COST = 1.0
# Words that the model keeps, those furthest from zero first.
VOCABULARY = 200_000
# Labelled texts that are read for the model, at most, and of those the ones that calibrate it.
LABELLED_ROWS, CALIBRATION_ROWS = 500_000, 20_000
TOXIC_SCORE = 0.3
# Different words of a task that are counted before they are sent on.
_KEPT_WORDS = 4_000_000
_FLAG_BITS = 20


@dataclass
class ToxicityModel:
    """Words by ascending hash with their log-odds; decay and rate of segments in clean text; the two
    coefficients that turn surprise into a probability."""

    words: np.ndarray
    odds: np.ndarray
    decay: float = 1.0
    rate: float = 1.0
    base: float = 0.0
    slope: float = 1.0

    def __post_init__(self):
        self.flags = np.zeros(1 << _FLAG_BITS, bool)
        self.flags[self.words >> np.uint64(64 - _FLAG_BITS)] = True

    def scored_words(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places of the words that the model knows, and their log-odds."""
        at = np.flatnonzero(self.flags[words >> np.uint64(64 - _FLAG_BITS)])
        row = np.minimum(np.searchsorted(self.words, words[at]), max(len(self.words) - 1, 0))
        known = self.words[row] == words[at] if len(at) else np.zeros(0, bool)
        return at[known], self.odds[row[known]]

    def surprises(self, scores: np.ndarray, n_words: int) -> np.ndarray:
        """Logarithm of how few segments of such a score a clean text of that length has; at least 0."""
        return np.maximum(self.decay * scores - np.log(self.rate * n_words), 0.0)

    def probability(self, surprise: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.base + self.slope * surprise, -30, 30)))


def maximal_segments(places: np.ndarray, odds: np.ndarray) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments (first word, word after the last, score) of one text.

    ``places`` are the words with log-odds, ascending; every word costs ``WORD_COST``.  Each
    segment remembers the last one before it that starts lower, so the scan takes linear time.
    """
    totals = np.cumsum(odds) - WORD_COST * (places + 1)
    rising = np.flatnonzero(odds > WORD_COST)
    found: list[tuple[int, int, float, float, int]] = []  # begin, end, low, high, last that starts lower
    for place, high, gain in zip(places[rising].tolist(), totals[rising].tolist(),
                                 (odds[rising] - WORD_COST).tolist()):
        begin, end, low = place, place + 1, high - gain
        while True:
            lower = len(found) - 1
            while lower >= 0 and found[lower][2] >= low:
                lower = found[lower][4]
            if lower < 0 or found[lower][3] >= high:
                found.append((begin, end, low, high, lower))
                break
            begin, low = found[lower][0], found[lower][2]
            del found[lower:]
    return [(begin, end, high - low) for begin, end, low, high, _ in found]


def _segments(texts: pd.Series, model: ToxicityModel) -> Iterator[tuple[int, list[tuple[int, int, float]]]]:
    """Number of words and maximal segments of each text."""
    for raws in buffers(texts):
        words, offsets = word_hashes(raws, ALPHANUMERIC)
        at, odds = model.scored_words(words)
        bounds = np.searchsorted(at, offsets)
        for i, (start, end) in enumerate(zip(bounds[:-1].tolist(), bounds[1:].tolist())):
            segments = maximal_segments(at[start:end] - offsets[i], odds[start:end]) if end > start else []
            yield int(offsets[i + 1] - offsets[i]), segments


def count_words(labelled: DataFrame) -> DataFrame:
    """Per word hash, in how many ``toxic`` texts and in how many others it stands."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0

        def counted():
            words, toxic = (np.concatenate(x) for x in zip(*held))
            words, which = np.unique(words, return_inverse=True)
            hits = np.bincount(which, toxic, len(words)).astype(np.int64)
            return pd.DataFrame({"word": words.view(np.int64), "toxic": hits,
                                 "clean": np.bincount(which, minlength=len(words)) - hits})

        for batch in batches:
            labels, done = batch["toxic"].to_numpy(bool), 0
            for raws in buffers(batch["text"]):
                words, offsets = word_hashes(raws, ALPHANUMERIC)
                text_of = np.repeat(np.arange(len(raws)), np.diff(offsets))
                order = np.lexsort([text_of, words])
                words, text_of = words[order], text_of[order]
                first = np.append(True, (words[1:] != words[:-1]) | (text_of[1:] != text_of[:-1]))[:len(words)]
                held.append((words[first], labels[done:done + len(raws)][text_of[first]]))
                size, done = size + int(first.sum()), done + len(raws)
                if size > _KEPT_WORDS:
                    yield counted()
                    held, size = [], 0
        if held:
            yield counted()

    return (labelled.select("text", "toxic").mapInPandas(run, "word long, toxic long, clean long")
            .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")))


def word_odds(counts: DataFrame) -> tuple[pd.DataFrame, float]:
    """``word``, ``odds`` and ``clean`` of the words that tell toxic texts from others; all clean counts together."""
    n_toxic, n_clean = counts.agg(F.sum("toxic"), F.sum("clean")).first()
    n_toxic, n_clean = float(n_toxic or 0), float(n_clean or 0)
    share = n_toxic / max(n_toxic + n_clean, 1.0)
    toxic, clean = F.col("toxic") + PRIOR_TEXTS * share, F.col("clean") + PRIOR_TEXTS * (1 - share)
    odds = F.log(toxic / clean) - F.lit(float(np.log(max(n_toxic, 1.0) / max(n_clean, 1.0))))
    scored = counts.select("word", odds.alias("odds"), "clean",
                           F.abs(odds / F.sqrt(1 / toxic + 1 / clean)).alias("deviations"))
    if not n_toxic or not n_clean:
        scored = scored.limit(0)
    return (scored.where(F.col("deviations") >= LEAST_DEVIATIONS).orderBy(F.desc("deviations"), "word")
            .limit(VOCABULARY).toPandas(), n_clean)


def _decay(odds: np.ndarray, share: np.ndarray) -> float:
    """The positive exponent at which a clean word's score has a mean exponential of one."""
    mean = lambda x: (share * np.exp(x * (odds - WORD_COST))).sum() + (1 - share.sum()) * np.exp(-x * WORD_COST)
    low, high = 0.0, 1.0
    while mean(high) < 1 and high < 8:
        high *= 2
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if mean(middle) < 1 else (low, middle)
    return high


def _fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Base and slope by Newton steps; a light penalty keeps them finite on separable labels."""
    features, weights = np.stack([np.ones(len(x)), x], axis=1), np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        slope = features.T @ (y - p) - 0.1 * weights
        curve = (features * (p * (1 - p))[:, None]).T @ features + 0.1 * np.eye(2)
        weights = weights + np.linalg.solve(curve, slope)
    return float(weights[0]), float(weights[1])


def fit(labelled: DataFrame, calibration_rows: int = CALIBRATION_ROWS) -> ToxicityModel:
    """Learn from ``text`` and the boolean ``toxic``; rows with a null in either are left out.

    A fifth of the texts, and about ``calibration_rows`` of them at most, set how scores become
    probabilities; the words come from the others.  Without both kinds of text, every text
    gets the share of toxic ones.
    """
    known = labelled.where("text is not null and toxic is not null").select("text", "toxic")
    part = F.pmod(F.xxhash64("text"), F.lit(5))
    folder = work_folder(labelled.sparkSession, "toxic-words")
    count_words(known.where(part != 0)).write.parquet(folder)
    table, n_clean = word_odds(labelled.sparkSession.read.parquet(folder))
    words = table["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    odds = table["odds"].to_numpy(np.float64)[order]
    model = ToxicityModel(words[order], odds)
    model.decay = _decay(odds, table["clean"].to_numpy(np.float64)[order] / max(n_clean, 1.0))

    held = known.where(part == 0)
    share = min(1.0, calibration_rows / max(1, held.count()))
    held = held.where(F.pmod(F.xxhash64("text", F.lit(7)), F.lit(1 << 30)) <= int(share * (1 << 30)))
    shared = labelled.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = list(_segments(batch["text"], shared.value))
            yield pd.DataFrame({"toxic": batch["toxic"], "n": [n for n, _ in found],
                                "scores": [[s for *_, s in segments] for _, segments in found]})

    seen = held.mapInPandas(run, "toxic boolean, n long, scores array<double>").toPandas()
    if len(seen):
        clean = seen[~seen["toxic"].astype(bool)]
        model.rate = (sum(map(len, clean["scores"])) + 0.5) / (clean["n"].sum() + 1.0)
        surprise = np.array([model.surprises(np.array(s, float), max(n, 1)).sum() for s, n in zip(seen["scores"], seen["n"])])
        model.base, model.slope = _fit_logistic(surprise, seen["toxic"].to_numpy(float))
    return model


def find_passages(docs: DataFrame, model: ToxicityModel, keep: dict[str, Column]) -> DataFrame:
    """Columns ``keep`` by name, with ``score`` and ``passages`` of every text.

    ``score`` is the probability (0 to 1) that the text is toxic; one without words, null
    included, gets that of a text without toxic words.  ``passages`` are the segments that
    surprise in clean text, as first word, word after the last, and surprise.
    """
    chosen = docs.select(*[c.alias(n) for n, c in keep.items()], F.col("text").alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    schema = StructType(chosen.drop("_text").schema.fields + StructType.fromDDL(
        "score double, passages array<struct<begin:long,end:long,surprise:double>>").fields)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums, passages = [], []
            for n, segments in _segments(batch.pop("_text"), shared.value):
                surprise = shared.value.surprises(np.array([s for *_, s in segments]), max(n, 1)).tolist()
                sums.append(sum(surprise))
                passages.append([(b, e, x) for (b, e, _), x in zip(segments, surprise) if x > 0])
            yield batch.assign(score=shared.value.probability(np.array(sums, float)), passages=passages)

    return chosen.mapInPandas(run, schema)


def score_toxicity(spark: SparkSession, data_dir: str, labelled_rows: int = LABELLED_ROWS) -> DataFrame:
    """How likely every document is toxic, learned from the labelled ones outside a held-out quarter.

    About ``labelled_rows`` labelled documents at most, chosen by a hash of their id, are
    read for the model, so their list can be sent to every executor.  A document with several labels
    is toxic if one of them says so.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    labels = (spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out & F.col("toxic").isNotNull())
              .groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic")))
    part = int(min(1.0, labelled_rows / max(1, labels.count())) * (1 << 30))
    sample = labels.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) <= part)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = fit(docs.join(F.broadcast(sample), "doc_id"))
    found = find_passages(docs, model, {"doc_id": F.col("doc_id"), "held_out": held_out})
    return found.select("doc_id", "held_out", "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted"),
                        "passages")
