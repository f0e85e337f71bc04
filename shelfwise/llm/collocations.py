"""Phrases whose words keep company, found by mining shards first (SON partitioning).

A phrase that is frequent in a language is, in at least one shard of its texts, as frequent
as that shard's share of the language.  So every shard is mined completely at a support
lowered in proportion, the phrases found anywhere are joined, and only those are then counted
over all texts.  Shards are small enough for one task.  In a large language a shard's support
comes down to one; its counts are then complete and add up, and phrases whose sum stays too
low are no candidates.

Candidates travel as a table of hash bits of fixed size.  Phrases that share a bit with one
are counted in vain, but counts are kept by text and so are exact.
"""

from __future__ import annotations

import math
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.text_hashes import buffers, mix, word_hashes
from shelfwise.session import work_folder

LEAST_COUNT = 10
LONGEST = 3
# A phrase that makes up this percentage of a shorter one's occurrences stands for it.
STANDS_FOR = 50
TOP = 2000
NO_LANGUAGE = "und"
# Bytes of text that a task mines as one shard.
SHARD_BYTES = 8_000_000
# Bytes hashed at a time, and the least length of a part of a longer text.
HASHED_BYTES = 500_000
TABLE_BITS = 1 << 27
_SEPARATORS = b".,;:!?\n\v\f\r"
_SEPARATOR = re.compile("[" + _SEPARATORS.decode() + "]")
_BYTES = np.arange(256)
_BETWEEN_PIECES = np.isin(_BYTES, list(_SEPARATORS))
_IN_WORDS = (~_BETWEEN_PIECES & ~np.isin(_BYTES, list(b" \t"))).astype(np.uint8)


def _cut(texts: pd.Series) -> Iterator[str]:
    """The texts, very long ones in several parts that end where a piece does."""
    for text in texts:
        begin = 0
        while len(text) - begin > HASHED_BYTES:
            mark = _SEPARATOR.search(text, begin + HASHED_BYTES)
            end = mark.end() if mark else len(text)
            yield text[begin:end]
            begin = end
        yield text[begin:]


class Phrases:
    """The words of some texts of one language, and hashes of the phrases that begin at each."""

    def __init__(self, raws: list[bytes], language: str):
        self.data = b"\n".join([b"", *raws, b""])
        kind = np.frombuffer(self.data, np.uint8)
        inside = _IN_WORDS[kind]
        self.starts = np.flatnonzero(inside[1:] > inside[:-1]) + 1
        self.ends = np.flatnonzero(inside[1:] < inside[:-1]) + 1
        self.pieces = np.searchsorted(np.flatnonzero(_BETWEEN_PIECES[kind]), self.starts)
        self.words = word_hashes(raws, _IN_WORDS)[0]
        self.seed = np.uint64(int.from_bytes(language.encode()[:64], "little") % ((1 << 61) - 1))

    def keys(self, longest: int, table: np.ndarray | None) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """By length, the places where phrases begin and their hashes.

        With a ``table``, a longer phrase needs both parts one word shorter in it.
        """
        keys, whole = mix(self.words + self.seed), np.ones(len(self.words), bool)
        yield 1, np.arange(len(keys)), keys
        for length in range(2, longest + 1):
            if len(keys) < 2:
                return
            last = slice(length - 1, None)
            whole = whole[:-1] & (self.pieces[:1 - length] == self.pieces[last])
            if table is not None:
                known = contains(table, keys)
                whole &= known[:-1] & known[1:]
            keys = mix(keys[:-1] * np.uint64(3) + self.words[last])
            at = np.flatnonzero(whole)
            yield length, at, keys[at]


def contains(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(TABLE_BITS - 1)
    return (table[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _shards(batches: Iterator[pd.DataFrame], shard_bytes: int) -> Iterator[list[tuple[str, list[list[bytes]]]]]:
    """The texts of a task in shards, each as languages with their texts in buffers."""
    held, size = defaultdict(list), 0
    for batch in batches:
        for language, texts in batch.groupby("lang", sort=False)["text"]:
            for raws in buffers(_cut(texts), HASHED_BYTES):
                held[language].append(raws)
                size += sum(map(len, raws))
                if size >= shard_bytes:
                    yield list(held.items())
                    held, size = defaultdict(list), 0
    yield list(held.items())


def mine_shards(docs: DataFrame, lengths: range, table: np.ndarray | None, sizes: dict[str, int],
                least: int, shard_bytes: int = SHARD_BYTES) -> np.ndarray:
    """The table with the bits of all phrases of these lengths that may occur ``least`` times in a language.

    ``sizes`` are the bytes of text by language.
    """
    shared = docs.sparkSession.sparkContext.broadcast((table, sizes))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, sizes = shared.value
        for shard in _shards(batches, shard_bytes):
            for language, held in shard:
                found = [keys for raws in held for length, _, keys in Phrases(raws, language).keys(lengths[-1], table)
                         if length in lengths]
                phrases, counts = np.unique(np.concatenate(found), return_counts=True)
                if sizes[language] < least * shard_bytes:
                    support = math.ceil(least * sum(len(r) for raws in held for r in raws) / max(1, sizes[language]))
                    phrases = phrases[counts >= support]
                    counts = np.full(len(phrases), least)
                yield pd.DataFrame({"phrase": phrases.view(np.int64), "found": np.minimum(counts, least).astype(np.int32)})

    bit = F.col("phrase").bitwiseAND(F.lit(TABLE_BITS - 1)) + 1
    rows = (docs.mapInPandas(run, "phrase long, found int").groupBy("phrase").agg(F.sum("found").alias("found"))
            .where(F.col("found") >= least).groupBy(F.bitmap_bucket_number(bit).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).toPandas())
    out = np.zeros(TABLE_BITS // 8, np.uint8) if table is None else table.copy()
    for part, bits in zip(rows["part"], rows["bits"]):
        begin = (part - 1) * len(bits)
        out[begin:begin + len(bits)] |= np.frombuffer(bits, np.uint8)
    return out


def count_phrases(docs: DataFrame, table: np.ndarray, longest: int, least: int,
                  shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases with ``least`` occurrences; the empty phrase counts all words."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for shard in _shards(batches, shard_bytes):
            for language, held in shard:
                texts, keys, begins, ends, base, n_words = [], [], [], [], 0, 0
                for raws in held:
                    read = Phrases(raws, language)
                    n_words += len(read.words)
                    for length, at, found in read.keys(longest, shared.value):
                        chosen = contains(shared.value, found)
                        keys.append(found[chosen])
                        begins.append((base + read.starts[at[chosen]]).astype(np.int32))
                        ends.append((base + read.ends[at[chosen] + length - 1]).astype(np.int32))
                    texts.append(read.data.lower())
                    base += len(read.data)
                _, first, counts = np.unique(np.concatenate(keys), return_index=True, return_counts=True)
                text, places = b"".join(texts), zip(*[np.concatenate(x)[first].tolist() for x in (begins, ends)])
                phrases = [b" ".join(text[b:e].split()).decode("utf-8") for b, e in places]
                yield pd.DataFrame({"lang": language, "phrase": ["", *phrases], "n": [n_words, *counts.tolist()]})

    return (docs.mapInPandas(run, "lang string, phrase string, n long").groupBy("lang", "phrase")
            .agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == "")))


def score_phrases(counts: DataFrame, stands_for: int = STANDS_FOR) -> DataFrame:
    """Phrases of two words and more by how much they occur beyond their parts.

    ``counts`` holds every phrase's parts too.  ``a`` is a phrase's count, ``l`` and ``r`` those of its two
    parts at the weakest cut, ``score`` a million times a*a / (l*r), rounded down.  A phrase goes if
    a longer one that holds it has ``stands_for`` percent of its count or more.
    """
    words = F.split("phrase", " ")
    phrases = counts.select("lang", "phrase", F.col("n").alias("a"), words.alias("w"), F.size(words).alias("size")).where("size > 1")
    part = lambda begin, length: F.array_join(F.slice("w", begin, length), " ")
    cuts = (phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
            .select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"),
                    part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right")))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Decimals hold 38 digits, so products of counts stay exact.
    wide = cuts.withColumns({c: F.col(c).cast("decimal(38,0)") for c in ("a", "l", "r")})
    scored = wide.withColumn("score", F.expr("(1000000 * a * a) div (l * r)").cast("long"))
    weakest = scored.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("cut"))

    inner = (phrases.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
             .withColumn("begin", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)))
             .groupBy("lang", part(F.col("begin"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer")))
    standing = F.coalesce(100 * F.col("longer").cast("decimal(38,0)") < stands_for * F.col("cut.a"), F.lit(True))
    return (weakest.join(inner, ["lang", "phrase"], "left").where(standing)
            .select("lang", "phrase", *[F.col(f"cut.{c}").cast("long").alias(c) for c in ("a", "l", "r", "score")]))


def find_collocations(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP,
                      shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """The ``top`` phrases of each language: ``lang``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    ``docs`` has ``text`` and ``lang``.  Words stand between blanks and tabs, and no phrase goes beyond
    a punctuation mark or a line's end.  ASCII capitals count as small letters.  Null texts have no words, and
    texts without a language are taken as one.  Phrases have at least ``least`` occurrences, and
    ``n`` counts all words of the language.  Repeated rows count as often as they stand.
    """
    spark = docs.sparkSession
    texts = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text").where("text != ''")
    sizes = dict(texts.groupBy("lang").agg(F.sum(F.octet_length("text"))).collect())
    table = None
    # Nearly all single words are frequent, so they tell little about which pairs to leave out.
    for lengths in [range(1, 3), *[range(n, n + 1) for n in range(3, longest + 1)]]:
        table = mine_shards(texts, lengths, table, sizes, least, shard_bytes)
    folder = work_folder(spark, "phrase-counts")
    count_phrases(texts, table, longest, least, shard_bytes).write.parquet(folder)
    counts = spark.read.parquet(folder)

    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = F.pmod(F.xxhash64("phrase"), F.lit(64))
    best = (score_phrases(counts).withColumn("part", parts)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order)))
            .where(F.col("rank") <= top)
            .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)))
            .where(F.col("rank") <= top))
    totals = counts.where("phrase = ''").select("lang", "n")
    return best.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r",
                                            "n", "score")


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The collocations of all documents, by language."""
    return find_collocations(spark.read.parquet(f"{data_dir}/documents.parquet"))
