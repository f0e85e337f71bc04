"""Finding benchmark passages in training texts with suffix arrays.

Each shard of documents gets a suffix array over its words.  Every window of every
benchmark item is looked up there by binary search, which gives all places where it
occurs word for word.  Overlapping windows join to the longest matches.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.text_hashes import ALPHANUMERIC, buffers, word_hashes

WINDOW = 13
# A larger benchmark is searched for in blocks of this many bytes of text.
BLOCK_BYTES = 32_000_000
# Windows that a task looks up at once.
WINDOWS_AT_ONCE = 100_000
# Words are ordered by the top 21 bits of their hash, so three fit one sort key.
_CODE_BITS = 21
_FINDINGS = "_n_words long, _spans array<array<int>>, _items array<string>"


def _triples(words: np.ndarray) -> np.ndarray:
    """For each word, a key that orders it and the two after it; past the end counts as 0."""
    codes = np.zeros(len(words) + WINDOW + 5, np.int64)
    codes[: len(words)] = (words >> np.uint64(64 - _CODE_BITS)).astype(np.int64)
    return (codes[:-2] << 2 * _CODE_BITS) | (codes[1:-1] << _CODE_BITS) | codes[2:]


class SuffixArray:
    """The suffixes of a word sequence in the order of their first ``WINDOW`` words or more."""

    def __init__(self, words: np.ndarray):
        self.words, self.keys = words, _triples(words)
        first = self.keys[: len(words)]
        order = np.argsort(first)
        ranked = first[order]
        same = ranked[1:] == ranked[:-1]
        tied = np.flatnonzero(np.append(same, False) | np.insert(same, 0, False))
        if len(tied):
            at = order[tied]
            depths = range(3 * ((WINDOW - 1) // 3), -1, -3)
            order[tied] = at[np.lexsort([self.keys[at + d] for d in depths])]
        self.order, self.first = order, ranked

    def find(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of the order whose suffixes lie between two rows of keys, ends included."""
        start = np.searchsorted(self.first, low[:, 0], "left")
        end = np.searchsorted(self.first, high[:, 0], "right")
        for k in range(1, low.shape[1]):
            live = np.flatnonzero(start < end)
            begin, stop = start[live], end[live]
            start[live] = self._bound(begin, stop, 3 * k, low[live, k], False)
            end[live] = self._bound(begin, stop, 3 * k, high[live, k], True)
        return start, end

    def _bound(self, low, high, depth, key, after) -> np.ndarray:
        """Binary search for all keys at once, by the three words at ``depth``."""
        low, high = low.copy(), high.copy()
        while (live := np.flatnonzero(low < high)).size:
            middle = (low[live] + high[live]) // 2
            seen = self.keys[self.order[middle] + depth]
            right = seen <= key[live] if after else seen < key[live]
            low[live[right]] = middle[right] + 1
            high[live[~right]] = middle[~right]
        return low


@dataclass
class Windows:
    """Benchmark windows to look up: bounds of their sort keys, word hashes, lengths, items."""

    low: np.ndarray
    high: np.ndarray
    words: np.ndarray
    length: np.ndarray
    item: np.ndarray


class Benchmark:
    """The words of some benchmark items, a hash each, and where each item's words begin.

    Windows overlap, so only words are sent to tasks, which lay out some windows at a time.
    """

    def __init__(self, names: list[str | None], texts: list[str | None]):
        self.names = names
        self.words, self.offsets = word_hashes([(t or "").encode("utf-8", "replace") for t in texts], ALPHANUMERIC)
        self._only: Windows | None = None

    def windows(self) -> Iterator[Windows]:
        """All windows, ``WINDOWS_AT_ONCE`` at most in each part; a single part is kept."""
        if self._only is None:
            counts = np.diff(self.offsets)
            item = np.repeat(np.arange(len(counts)), counts)
            length = np.minimum(counts, WINDOW)[item]
            at = np.flatnonzero(np.arange(len(item)) + length <= self.offsets[1:][item])
            for begin in range(0, len(at), WINDOWS_AT_ONCE):
                part = at[begin:begin + WINDOWS_AT_ONCE]
                laid = self._lay_out(part, item[part], length[part])
                if len(at) <= WINDOWS_AT_ONCE:
                    self._only = laid
                yield laid
        else:
            yield self._only

    def _lay_out(self, at: np.ndarray, item: np.ndarray, length: np.ndarray) -> Windows:
        steps = np.arange(3 * ((WINDOW + 2) // 3))
        inside = steps < length[:, None]
        padded = np.append(self.words, np.zeros(len(steps), np.uint64))[at[:, None] + steps]
        codes = (padded >> np.uint64(64 - _CODE_BITS)).astype(np.int64)

        def keys(filler: int) -> np.ndarray:
            c = np.where(inside, codes, filler).reshape(len(at), -1, 3)
            return (c[..., 0] << 2 * _CODE_BITS) | (c[..., 1] << _CODE_BITS) | c[..., 2]

        return Windows(keys(0), keys((1 << _CODE_BITS) - 1), np.where(inside, padded, 0)[:, :WINDOW], length, item)


def _find(suffixes: SuffixArray, offsets: np.ndarray, windows: Windows) -> tuple[np.ndarray, np.ndarray]:
    """Where windows occur, as (text, first word, word after), and (text, item) pairs."""
    start, end = suffixes.find(windows.low, windows.high)
    found = np.maximum(end - start, 0)
    window = np.repeat(np.arange(len(found)), found)
    within = np.arange(len(window)) - np.repeat(np.cumsum(found) - found, found)
    at, length = suffixes.order[start[window] + within], windows.length[window]
    text = np.searchsorted(offsets, at, "right") - 1
    # Sort keys hold only part of each hash, and a window must end in its own text.
    exact = at + length <= offsets[text + 1]
    steps = np.arange(WINDOW)
    padded = np.append(suffixes.words, np.zeros(WINDOW, np.uint64))
    same = (padded[at[:, None] + steps] == windows.words[window]) | (steps >= length[:, None])
    keep = exact & same.all(axis=1)
    at, length, text = at[keep], length[keep], text[keep]
    return (np.stack([text, at - offsets[text], at - offsets[text] + length], axis=1),
            np.stack([text, windows.item[window[keep]]], axis=1))


def _search(raws: list[bytes], benchmark: Benchmark):
    """Word counts of the texts, matches as (text, first word, word after), (text, item) pairs."""
    words, offsets = word_hashes(raws, ALPHANUMERIC)
    spans, pairs = [np.zeros((0, 3), np.int64)], [np.zeros((0, 2), np.int64)]
    if len(words) and len(benchmark.words):
        suffixes = SuffixArray(words)
        for windows in benchmark.windows():
            found = _find(suffixes, offsets, windows)
            spans.append(found[0])
            pairs.append(found[1])
    return np.diff(offsets), np.unique(np.concatenate(spans), axis=0), np.unique(np.concatenate(pairs), axis=0)


def _join_spans(spans: list) -> list[list[int]]:
    joined: list[list[int]] = []
    for begin, end in sorted(map(tuple, spans)):
        if joined and begin <= joined[-1][1]:
            joined[-1][1] = max(joined[-1][1], end)
        else:
            joined.append([int(begin), int(end)])
    return joined


def _search_block(docs: DataFrame, benchmark: Benchmark) -> DataFrame:
    """Add what one block of the benchmark finds to the findings columns of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(benchmark)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            spans = [[] if s is None else list(s) for s in batch["_spans"]]
            items = [set() if s is None else set(s) for s in batch["_items"]]
            n_words, done = [], 0
            for raws in buffers(batch["_text"]):
                counts, matches, pairs = _search(raws, shared.value)
                for text, begin, end in matches.tolist():
                    spans[done + text].append((begin, end))
                for text, item in pairs.tolist():
                    if shared.value.names[item] is not None:
                        items[done + text].add(shared.value.names[item])
                n_words.append(counts)
                done += len(raws)
            yield batch.assign(_n_words=np.concatenate(n_words) if n_words else [],
                               _spans=[_join_spans(s) for s in spans],
                               _items=[sorted(i) for i in items])

    return docs.mapInPandas(run, docs.schema)


def find_contamination(docs: DataFrame, benchmark: DataFrame, keep: dict[str, Column],
                       block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Columns ``keep`` by name, and per document what it shares with the benchmark.

    ``n_words``; ``spans``: longest matches as [first word, word after the last];
    ``items``: ids, as strings, of the benchmark items with a window in the text.
    A window is ``WINDOW`` words in a row, or the whole of a shorter item.  A null text
    has no words.  An item without an id marks words but is not listed; repeated ids
    are listed once.
    """
    types = [F.lit(None).cast(t).alias(n) for n, t in
             (x.split(" ", 1) for x in _FINDINGS.split(", "))]
    found = docs.select(*[c.alias(n) for n, c in keep.items()], F.col("text").alias("_text"), *types)
    names, texts, size = [], [], 0
    blocks = 0
    for name, text in benchmark.select(F.col("item_id").cast("string"), "text").toLocalIterator():
        names.append(name)
        texts.append(text)
        size += len(text or "")
        if size >= block_bytes:
            found, blocks = _search_block(found, Benchmark(names, texts)), blocks + 1
            names, texts, size = [], [], 0
    if names or not blocks:
        found = _search_block(found, Benchmark(names, texts))
    return found.select(*keep, F.col("_n_words").alias("n_words"), F.col("_spans").alias("spans"),
                        F.col("_items").alias("items"))


def hit_words() -> Column:
    """Number of words inside ``spans``."""
    return F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s[1] - s[0])


def is_contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least one word in twenty stands in a benchmark passage."""
    return (n_hit > 0) & (20 * n_hit >= n_words)


def find_benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and of which items."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    found = find_contamination(docs, benchmark, {"doc_id": F.col("doc_id")})
    return (found.withColumn("n_hit", hit_words())
            .select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                    F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
                    is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"), "spans"))
