"""Collocations against plain counting, on texts made up for the test."""

import random
import re
from collections import Counter

import pytest

from shelfwise.llm import collocations as C
from tests.llm.samples import SCHEMA

SMALL = "abcdefghij"


def expected(rows, least, longest, top):
    counts, out = {}, []
    for _, text, lang, *_ in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\n-\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            w = re.findall(r"[^ \t]+", piece)
            own[()] += len(w)
            own.update(tuple(w[i:i + n]) for n in range(1, longest + 1) for i in range(len(w) - n + 1))
    for lang, own in counts.items():
        frequent = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        found = []
        for p, a in frequent.items():
            score, _, l, r = min((10**6 * a * a // (own[p[:k]] * own[p[k:]]), k, own[p[:k]], own[p[k:]])
                                 for k in range(1, len(p)))
            inside = lambda q: len(q) > len(p) and any(q[i:i + len(p)] == p for i in range(len(q)))
            if not any(inside(q) and 100 * n >= 50 * a for q, n in frequent.items()):
                found.append((-score, -a, " ".join(p).encode(), l, r))
        out += [(lang, i + 1, p.decode(), -a, l, r, own[()], -score)
                for i, (score, a, p, l, r) in enumerate(sorted(found)[:top])]
    return sorted(out)


@pytest.mark.parametrize("shard_bytes", [400, C.SHARD_BYTES])
@pytest.mark.parametrize("longest", [3, 4])
def test_collocations_equal_plain_counts(spark, shard_bytes, longest):
    rng = random.Random(11)
    draw = lambda: "".join(rng.choice([*SMALL, "é", "Ä", "of the", "A b c"]) + rng.choice("  \t.\n ,") for _ in range(60))
    rows = [(i, draw(), rng.choice(["xx", "yy", None]), "s", 0.5) for i in range(120)]
    rows += [rows[0], (None, None, "xx", None, None), (1, "", "zz", None, None), (2, " .\t", None, None, None)]
    got = C.find_collocations(spark.createDataFrame(rows, SCHEMA), 4, longest, 40, shard_bytes).collect()
    assert sorted(map(tuple, got)) == expected(rows, 4, longest, 40)


def test_no_texts_and_very_long_ones(spark):
    assert C.find_collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, "deep blue sea. " * 200_000 + "word " * 300_000, "xx", "s", 0.1)]
    got = C.find_collocations(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(map(tuple, got)) == expected(rows, 10, 3, 2000)


def test_scores_of_large_counts_are_exact(spark):
    a, l, r = 3_000_000_017, 5_000_000_029, 7_000_000_001
    counts = spark.createDataFrame([("xx", "p q", a), ("xx", "p", l), ("xx", "q", r)], "lang string, phrase string, n long")
    assert C.score_phrases(counts).collect()[0].score == 10**6 * a * a // (l * r)
