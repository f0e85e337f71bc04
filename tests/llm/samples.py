"""Small made-up documents for the tests, with odd rows among them."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, score double"
SYLLABLES = ["ka", "lo", "mi", "tur", "ven", "sha", "pol", "dri"]


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def edited(text: list[str], places: list[int]) -> str:
    return " ".join("changed" + str(i) if i in places else w for i, w in enumerate(text))


def documents(spark):
    """Copies, near copies, shared passages, nulls, empty, blank, short and long texts."""
    base, other, long = words(120, 1), words(90, 2), words(30_000, 3)
    texts = [" ".join(base), " ".join(base), edited(base, [60]), edited(base, [10, 60, 100]),
             edited(base, list(range(0, 120, 9))), " ".join(other), " ".join(other[:40] + words(40, 4)),
             None, "", " \t\n", "one two", "one two", "ONE two", "one", " ".join(long),
             " ".join(long[:29_000]), "Don't <|endoftext|> stop, we'll go: ½ 日本語 ΑΣ", "1234 !!! 5"]
    rows = [(i, t, "xx", f"s{i % 3}" if i % 5 else None, 0.5) for i, t in enumerate(texts)]
    rows += [rows[0], (None, " ".join(base), None, None, None), (None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA), [(r[0], r[1]) for r in rows]
