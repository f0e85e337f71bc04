"""Toxic passages, on texts and insults made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from shelfwise.llm import toxic_passages as T
from tests.llm.samples import words

INSULTS = ["grubble", "snarfwit", "mudhead"]


def best_first(scores, start=0):
    """Maximal segments by their definition: the best of all, then those left and right of it."""
    totals = np.concatenate([[0.0], np.cumsum(scores)])
    ways = [(round(totals[j] - totals[i], 9), -(j - i), -i) for i in range(len(scores)) for j in range(i + 1, len(totals))]
    gain, length, begin = max(ways, default=(0, 0, 0))
    if gain <= 0:
        return []
    begin, end = -begin, -begin - length
    return (best_first(scores[:begin], start) + [(start + begin, start + end, gain)]
            + best_first(scores[end:], start + end))


def test_segments_equal_the_definition():
    rng = random.Random(3)
    for _ in range(300):
        n = rng.randint(1, 25)
        places = np.array(sorted(rng.sample(range(n), rng.randint(1, n))))
        odds = np.array([rng.uniform(-2, 6) for _ in places])
        scores = np.full(n, -T.WORD_COST)
        scores[places] += odds
        got = [(b, e, round(s, 6)) for b, e, s in T.maximal_segments(places, odds)]
        assert got == [(b, e, round(s, 6)) for b, e, s in best_first(scores)]


def text(seed, toxic):
    out, rng = words(80, seed), random.Random(seed)
    for _ in range(3 * toxic):
        out.insert(rng.randrange(len(out)), rng.choice(INSULTS))
    return " ".join(out)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(text(i, i % 5 == 0), i % 5 == 0) for i in range(600)] + [(None, True), ("a text", None)]
    return T.fit(spark.createDataFrame(rows, "text string, toxic boolean"))


def test_held_out_texts_and_their_passages(spark, model):
    rows = [(i, text(i, i % 2 == 0), "s") for i in range(1000, 1100)]
    rows += [(1, None, None), (2, "", None), (2, "", None), (3, "kalo " * 200_000 + "grubble snarfwit mudhead " * 9, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string")
    found = T.find_passages(df, model, {"doc_id": F.col("doc_id"), "text": F.col("text")}).collect()
    assert len(found) == len(rows)
    for r in found:
        toxic = r.doc_id == 3 or (r.doc_id >= 1000 and r.doc_id % 2 == 0)
        assert 0 <= r.score <= 1 and (r.score >= T.TOXIC_SCORE) == toxic
        inside = [w for p in r.passages for w in r.text.split()[p.begin:p.end]]
        assert not toxic or set(inside) & set(INSULTS)
    assert T.find_passages(df.limit(0), model, {"doc_id": F.col("doc_id")}).count() == 0


def test_labels_of_one_kind_or_none(spark):
    df = spark.createDataFrame([("some words", True), ("", True), ("more", True)], "text string, toxic boolean")
    for labelled in (df, df.limit(0), df.withColumn("toxic", F.lit(False))):
        scores = T.find_passages(df, T.fit(labelled), {}).select("score").distinct().collect()
        assert len(scores) == 1 and 0 <= scores[0][0] <= 1
