"""Corpus operators against brute-force versions on small made-up documents."""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from shelfwise.llm import (decontamination, importance, language_id, mixing, repeated_passages,
                           similarity_join, sketches, token_counts, token_files)
from shelfwise.session import work_folder
from tests.llm.samples import SCHEMA, documents, words

SPACED = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def as_strings(rows):
    return sorted(str(tuple(r)) for r in rows)


def shingles(text):
    w = SPACED.findall((text or "").lower())
    return frozenset(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else frozenset()


def test_similar_documents_equal_all_pairs(docs, nothing):
    df, rows = docs
    sets = [shingles(t) for _, t in rows]
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    low = lambda i: min((rows[j][0] for j in range(len(rows)) if group[j] == group[i]
                         and rows[j][0] is not None), default=None)
    expected = [(rows[i][0], len(sets[i]), low(i) if sets[i] else rows[i][0]) for i in range(len(rows))]
    got = similarity_join.similar_documents(df).drop("text_key").collect()
    assert as_strings(got) == as_strings(expected)
    assert similarity_join.similar_documents(nothing).count() == 0


def test_large_groups_in_blocks_equal_all_pairs(spark, monkeypatch):
    """Copies of one text, made up for the test, with so many changes that only some are linked."""
    monkeypatch.setattr(similarity_join, "LIST_BLOCK", 7)
    monkeypatch.setattr(similarity_join, "CLUSTER_BLOCK", 900)
    rng, base = random.Random(5), [f"w{i}" for i in range(120)]
    texts = [" ".join(w if rng.random() > 0.003 * (i % 9) else f"x{rng.random()}" for w in base) for i in range(80)]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                low, high = sorted([group[i], group[j]])
                group = [low if g == high else g for g in group]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in similarity_join.similar_documents(df).collect()}
    assert 1 < len(set(group)) < len(texts)
    assert got == dict(enumerate(group))


def test_one_of_each_group_stays_once(docs):
    df, _ = docs
    groups = similarity_join.similar_documents(df)
    kept = similarity_join.keep_one_of_each(df)
    wordless = groups.where("n_shingles = 0").count()
    assert kept.columns == df.columns
    assert kept.count() == groups.where("n_shingles > 0").select("component_id").distinct().count() + wordless


def test_boundary_rises_with_the_cost_of_scanning():
    sizes = {n: 10 for n in range(5, 100)}
    assert similarity_join.choose_boundary(sizes, 0.1) <= similarity_join.choose_boundary(sizes, 30.0)


def test_benchmark_passages_equal_word_by_word_search(spark, docs, nothing):
    df, rows = docs
    items = [(1, rows[0][1]), (2, " ".join(words(90, 2)[20:36])), (10, "one two"), (None, "stop we"),
             (3, None), (4, ""), (2, "one")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    low = lambda t: word.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    expected = []
    for doc_id, text in rows:
        w, hit, found = low(text), set(), set()
        for item_id, item in items:
            v = low(item)
            size = min(13, len(v))
            for k in range(len(v) - size + 1 if v else 0):
                for p in range(len(w) - size + 1):
                    if w[p:p + size] == v[k:k + size]:
                        hit |= set(range(p, p + size))
                        found |= {str(item_id)} if item_id is not None else set()
        expected.append((doc_id, len(w), len(hit), sorted(found)))
    for block_bytes in (1, 1_000_000):  # in blocks of one item, and in one
        found = decontamination.find_contamination(df, benchmark, {"doc_id": F.col("doc_id")}, block_bytes)
        got = found.select("doc_id", "n_words", decontamination.hit_words(), "items").collect()
        assert as_strings(got) == as_strings(expected)
    assert decontamination.find_contamination(nothing, benchmark, {"doc_id": F.col("doc_id")}).count() == 0
    for wordless in (benchmark.limit(0), benchmark.where("item_id in (3, 4)")):
        found = decontamination.find_contamination(df, wordless, {"doc_id": F.col("doc_id")}).collect()
        assert len(found) == len(rows) and not any(r.spans or r["items"] for r in found)


def test_windows_in_parts_find_the_same(monkeypatch):
    texts = [" ".join(words(400, 5)).encode(), b"", " ".join(words(60, 6)).encode()]
    benchmark = lambda: decontamination.Benchmark(["a", "b"], [" ".join(words(400, 5)[100:200]), " ".join(words(60, 6)[5:9])])
    whole = decontamination._search(texts, benchmark())
    monkeypatch.setattr(decontamination, "WINDOWS_AT_ONCE", 7)
    parts = decontamination._search(texts, benchmark())
    assert [sorted(map(tuple, x.tolist())) for x in parts[1:]] == [sorted(map(tuple, x.tolist())) for x in whole[1:]]
    assert len(whole[1]) == 89 and whole[2].tolist() == [[0, 0], [2, 1]]


def test_repeated_passages_equal_byte_search(docs, nothing):
    df, rows = docs
    order = lambda i: float("inf") if i is None else i
    first, expected = {}, []
    for doc_id, text in sorted(rows, key=lambda r: order(r[0])):
        raw = (text or "").encode()
        for p in range(len(raw) - 49):
            first.setdefault(raw[p:p + 50], order(doc_id))
    for doc_id, text in rows:
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for p in range(len(raw) - 49):
            if first[raw[p:p + 50]] < order(doc_id):
                gone[p:p + 50] = b"\1" * 50
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        expected.append((doc_id, len(raw), sum(gone), len(re.findall(b"\1+", gone)),
                         hashlib.sha256(kept).hexdigest()))
    got = repeated_passages.remove_repeats(df).withColumn("kept", F.sha2("kept", 256))
    assert as_strings(got.collect()) == as_strings(expected)
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_difference_cover_has_every_distance():
    cover, period = repeated_passages.COVER, repeated_passages.PERIOD
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_token_counts_and_files_equal_the_library(spark, docs, nothing):
    df, rows = docs
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    ids = {t: library.encode(t or "", add_special_tokens=False).ids for _, t in rows}
    definition = token_counts.read_definition()
    got = token_counts.count_tokens(df, definition, ["doc_id"]).collect()
    assert as_strings(got) == as_strings((i, len(ids[t])) for i, t in rows)
    assert token_counts.count_tokens(nothing, definition, ["doc_id"]).count() == 0
    expected, start = [], 0
    for doc_id, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] is not None, r[1] or "")):
        own = np.array(ids[text] + [1], "<u4")
        expected.append((doc_id, start, len(own), zlib.crc32(own.tobytes())))
        start += len(own)
    assert as_strings(token_files.tokenize_to_files(df).collect()) == as_strings(expected)


@pytest.mark.parametrize("ids", [[0], [2**32 - 1], [5, 5, 5], [7] * 99 + [2**32 - 1], list(range(8192))])
def test_packed_block_round_trip(ids):
    ids = np.array(ids, np.uint32)
    assert token_files.unpack_block(b"x" + token_files.pack_block(ids), 1).tolist() == ids.tolist()


def test_sketches_estimate_likeness(spark):
    a, b = words(3000, 7), words(3000, 8)
    rows = [(" ".join(a), " ".join(a[:1500] + b[:1500])), (" ".join(a), " ".join(a)), ("", None), ("a b", "A  b")]
    df = spark.createDataFrame(rows, "x string, y string").select(
        sketches.sketch(F.col("x")).alias("x"), sketches.sketch(F.col("y")).alias("y"))
    got = df.select(sketches.resemblance(F.col("x"), F.col("y")), sketches.containment(F.col("x"), F.col("y")),
                    sketches.distinct_shingles(F.col("x"))).collect()
    assert abs(got[0][0] - 1 / 3) < 0.15 and abs(got[0][1] - 0.5) < 0.2 and abs(got[0][2] / 2996 - 1) < 0.35
    assert [r[0] for r in got[1:]] == [1.0, 1.0, 1.0] and [r[2] for r in got[2:]] == [0.0, 1.0]


def test_merged_sketch_is_the_sketch_of_all(spark):
    parts = spark.range(1).select(
        *[sketches.sketch(F.lit(" ".join(words(400, s)))).alias(f"s{s}") for s in (1, 2)])
    merged = parts.select(sketches.merge(F.col("s1"), F.col("s2")), "s1", "s2").first()
    assert merged[0] == sorted(set(merged[1]) | set(merged[2]))[:sketches.SKETCH_SIZE]


def test_mix_meets_targets(spark, docs, nothing):
    rows = [(i, "w " * (1 + i % 40), None if i % 4 == 3 else "abc"[i % 4] if i % 7 else "a") for i in range(2000)]
    mixed = mixing.plan_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    taken, target, own = Counter(), {}, {}
    for r in mixed:
        assert r["copies"] <= mixing.MOST_COPIES
        taken[r["source"]] += r["size"] * r["copies"]
        target[r["source"]], own[r["source"]] = r["target"], r["source_size"]
    total = sum(own.values())
    assert sum(target.values()) == pytest.approx(total)
    weights = dict(zip(["a", "b", "c", None], [1, 2, 3, 1]))
    level = max(target[s] / weights[s] for s in target)
    for source in target:
        assert target[source] == pytest.approx(min(3 * own[source], weights[source] * level))
        assert abs(taken[source] - target[source]) <= 20
    assert mixing.plan_copies(docs[0]).count() == docs[0].count()
    assert mixing.plan_copies(nothing).count() == 0


def test_mix_meets_targets_beside_one_large_document(spark):
    small = [(i, "w " * (1 + i % 40), "a" if i < 1500 else "b") for i in range(2900)]
    # Source a cannot reach its target without the large text, and b cannot with it.
    # In b, it is the rows of one id that are large together.
    rows = small + [(-1, "w " * 40_000, "a")] + [(-2, "w " * 10, "b")] * 3200
    mixed = mixing.plan_copies(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    got = mixed.groupBy("source").agg(F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("target").alias("target"))
    assert all(abs(r.taken - r.target) <= 20 for r in got.collect())
    assert {r.copies for r in mixed.where("doc_id < 0").select("copies").collect()} == {1}


def test_language_of_held_out_texts(spark, nothing):
    # Two made-up languages with different syllables.
    other = str.maketrans("kltvsp", "bcdfgh")
    rows = [(" ".join(words(30, s)), "one") for s in range(60)]
    rows += [(t.translate(other), "two") for t, _ in rows]
    labelled = spark.createDataFrame(rows, "text string, lang string")
    model = language_id.fit(labelled.limit(100))
    tests = [(" ".join(words(20, 900)), "one"), (" ".join(words(20, 901)).translate(other), "two"),
             (None, "und"), ("", "und"), ("12 !? ²", "und")]
    df = spark.createDataFrame(tests, "text string, expected string")
    assert all(r.expected == r.lang_pred and 0 <= r.score <= 1 for r in language_id.predict(df, model).collect())
    assert {r.lang_pred for r in language_id.predict(df, language_id.fit(nothing)).collect()} == {"und"}


def test_rare_language_is_learned_and_copies_count_once(spark):
    # Made-up languages: one with a text that fills most rows, and one with few rows.
    other = str.maketrans("kltvsp", "bcdfgh")
    rows = [(" ".join(words(30, s)), "one") for s in range(400)] + [("copied", "one")] * 3000
    rows += [(" ".join(words(30, s)).translate(other), "two") for s in range(3)]
    model = language_id.fit(spark.createDataFrame(rows, "text string, lang string"), sample_rows=20)
    assert model.languages == ["one", "two"]
    assert "copied" not in model.words[0]  # words met once are left to the n-grams


def test_importance_prefers_target_like_texts(spark, docs):
    rows = [(i, " ".join(words(60, i)) + (" @@ ## spam" * 20 if i % 2 else ""), i % 4 == 0) for i in range(400)]
    df = spark.createDataFrame(rows + [(400, None, None)], "doc_id long, text string, good boolean")
    chosen = [r.doc_id for r in importance.resample(df, F.col("good"), 0.4).where("selected").collect()]
    assert len(chosen) == round(0.4 * 401) and all(i % 2 == 0 for i in chosen)


def test_share_is_selected_among_very_unlikely_texts(spark):
    rows = [(i, " ".join(words(60, i)) if i % 2 else "@@ ## spam " * 200 + str(i), i % 2 == 1) for i in range(400)]
    df = spark.createDataFrame(rows, "doc_id long, text string, good boolean")
    found = importance.resample(df, F.col("good"), 0.9)
    assert found.where("draw < -150").count() > 100
    assert found.where("selected").count() == 360


def test_pipeline_stages_keep_columns_and_clean_documents(spark, docs):
    df, _ = docs
    benchmark = spark.createDataFrame([(1, " ".join(words(90, 2)[:30]))], "item_id long, text string")
    root = work_folder(spark, "stage-test")
    benchmark.write.parquet(f"{root}/benchmark.parquet")
    clean = corpus_pipeline.drop_benchmark_texts(spark, df, root)
    assert clean.columns == df.columns and clean.count() == df.count() - 2
    mixed = corpus_pipeline.mix_sources(spark, df, root)
    assert mixed.columns == df.columns and mixed.count() > 0
    assert corpus_pipeline.identify_language(spark, df, root).columns == df.columns


def test_texts_stay_when_no_language_is_named(spark):
    rows = [(0, "some words", None), (1, "12 !?", None), (2, None, None), (3, "日本語", None)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.identify_language(spark, df, "").collect()} == {0, 3}
