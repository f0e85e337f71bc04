"""Removing passages that repeat across documents, by sorting suffixes bucket by bucket.

Suffixes matter only up to ``LENGTH`` bytes, and only those that may repeat are sorted.
A difference cover finds them: positions whose remainder modulo ``PERIOD`` is in ``COVER``
are sampled, and any two equal passages hold equal samples at the same distance from
their starts.  Three questions are put to all documents, each sorted in buckets of bounded size:

1. Which short strings at sampled positions occur again?  Only suffixes near them can repeat.
2. Which long strings at these positions occur in an earlier document?  They settle all
   suffixes in the inside of a long repeated passage at once.
3. Which of the suffixes that are left start in an earlier document?

Documents go in packs.  A pack asks once for each different string, so a passage that very many
documents share is one row per pack.  Copies of whole texts are settled before all this.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.text_hashes import mix, powers
from shelfwise.session import work_folder

LENGTH = 50
PERIOD = 31
# Every remainder modulo 31 is a difference of two of these.
COVER = (1, 5, 11, 24, 25, 27)
# Any string of LENGTH bytes holds a short string at each of PERIOD positions in a row; a
# long string holds PERIOD strings of LENGTH bytes.
SHORT = LENGTH - PERIOD + 1
LONG = LENGTH + PERIOD - 1
PACK_BYTES = 4_000_000
# Text in one bucket of the table of packs, which Spark joins without moving it.
TABLE_BUCKET_BYTES = 16_000_000
MOST_TABLE_BUCKETS = 100_000
# Strings that a bucket holds on average when sorted.
BUCKET_ROWS = 1_000_000
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LAST = (1 << 63) - 1


def _pack(docs: DataFrame) -> DataFrame:
    """Documents in packs of some megabytes, by id: their bytes in a row, where each ends, and their ids."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def pack() -> pd.DataFrame:
            held.sort(key=lambda h: h[0])
            return pd.DataFrame({"pack": [number], "data": [b"".join(raw for _, raw in held)],
                                 "ends": [np.cumsum([len(raw) for _, raw in held])],
                                 "ids": [[doc_id for doc_id, _ in held]]})

        for batch in batches:
            for doc_id, text in zip(batch["id"], batch["text"]):
                raw = (text or "").encode("utf-8", "replace")
                if held and size + len(raw) > PACK_BYTES:
                    yield pack()
                    number, held, size = number + 1, [], 0
                held.append((int(doc_id), raw))
                size += len(raw)
        if held:
            yield pack()

    return docs.select("id", "text").mapInPandas(run, "pack long, data binary, ends array<long>, ids array<long>")


class _Pack:
    """One pack's text, and what is known of it so far."""

    def __init__(self, row):
        self.data, self.ends, self.ids = row.data, np.asarray(row.ends), np.asarray(row.ids)
        codes = mix(np.arange(1, 257, dtype=np.uint64))[np.frombuffer(self.data, np.uint8)]
        self.sums = np.concatenate([np.zeros(1, np.uint64),
                                    np.cumsum(codes * powers(_BASE, len(codes)), dtype=np.uint64)])
        sizes = np.diff(self.ends, prepend=0)
        self.doc = np.repeat(np.arange(len(sizes)), sizes)
        self.place = np.arange(len(self.data)) - (self.ends - sizes)[self.doc]

    def fitting(self, at: np.ndarray, length: int) -> np.ndarray:
        """Those positions from which ``length`` bytes lie in one document."""
        return at[at + length <= self.ends[self.doc[at]]]

    def strings(self, at: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Different strings at some positions, as hashes in order; first position and number of each."""
        hashes = mix((self.sums[at + length] - self.sums[at]) * powers(_INVERSE, len(self.sums))[at])
        return np.unique(hashes, return_index=True, return_inverse=True)

    def earlier(self, at: np.ndarray, length: int, answers: np.ndarray) -> np.ndarray:
        """Those positions whose string also starts in a document of smaller id, here or in another pack."""
        _, first, number = self.strings(at, length)
        ids = self.ids[self.doc[at]]
        return at[answers[number] | (ids > ids[first][number])]

    def sampled(self) -> np.ndarray:
        return self.fitting(np.flatnonzero(np.isin(np.arange(PERIOD), COVER)[self.place % PERIOD]), SHORT)

    def repeated(self, answers: np.ndarray) -> np.ndarray:
        """Sampled positions whose short string occurs again anywhere."""
        at = self.sampled()
        _, _, number = self.strings(at, SHORT)
        return at[(answers | (np.bincount(number, minlength=len(answers)) > 1))[number]]

    def covered(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Whether each byte lies within ``length`` bytes from one of ``starts``."""
        steps = np.zeros(len(self.data) + 1, np.int32)
        steps[starts] = 1
        np.subtract.at(steps, np.minimum(starts + length, len(self.data)), 1)
        return np.cumsum(steps[:-1]) > 0

    def settled(self, repeated: np.ndarray, answers: np.ndarray) -> np.ndarray:
        """For each byte, whether a long string shows that the suffix there starts in an earlier document."""
        return self.covered(self.earlier(self.fitting(repeated, LONG), LONG, answers), PERIOD)

    def open(self, repeated: np.ndarray, settled: np.ndarray) -> np.ndarray:
        """Suffixes that may repeat and are not settled."""
        marks = np.zeros(len(self.data) + 1, np.int32)
        marks[repeated + 1] = 1
        before = np.cumsum(marks)
        near = before[np.minimum(np.arange(len(self.data)) + PERIOD, len(self.data))] > before[:-1]
        return self.fitting(np.flatnonzero(near & ~settled), LENGTH)


def _answers(row, name: str) -> np.ndarray:
    """The answers to one question of a pack, in the order of its strings."""
    found = getattr(row, name)
    return np.frombuffer(b"".join(a["flags"] for a in (found if found is not None else [])), bool)


def _ask(packs: DataFrame, ask: Callable, length: int, buckets: int, name: str, earlier: bool) -> DataFrame:
    """Column ``name`` per ``pack``: for each of its different strings, whether other packs have it.

    ``ask`` gives the positions of the strings.  With ``earlier``, only smaller document ids count.
    Hashes are dealt to buckets by range.  Without ids four bytes of a hash will do, since a
    false answer then only means that more suffixes are looked at.
    """
    key = np.uint64 if earlier else np.uint32

    def spread(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                pack = _Pack(row)
                at = ask(pack, row)
                hashes, first, _ = pack.strings(at, length)
                ids = pack.ids[pack.doc[at[first]]] if earlier else np.zeros(0, np.int64)
                bucket = ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                starts = np.flatnonzero(np.diff(bucket, prepend=-1))
                parts = [slice(a, b) for a, b in zip(starts, [*starts[1:], len(bucket)])]
                # Ids go byte by byte of equal weight, which compresses well.
                yield pd.DataFrame({"bucket": bucket[starts], "pack": row.pack,
                                    "keys": [hashes[p].astype(key).tobytes() for p in parts],
                                    "ids": [ids[p].view(np.uint8).reshape(-1, 8).T.tobytes() for p in parts]})

    def judge(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = np.frombuffer(b"".join(rows["keys"]), key)
        order = np.argsort(hashes)
        ranked = hashes[order]
        starts = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        sizes = np.diff(np.append(starts, len(ranked)))
        flags = np.empty(len(ranked), bool)
        if earlier:
            ids = np.concatenate([np.frombuffer(i, np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel()
                                  for i in rows["ids"]])[order]
            flags[order] = np.repeat(np.minimum.reduceat(ids, starts), sizes) < ids
        else:
            flags[order] = np.repeat(sizes > 1, sizes)
        ends = np.cumsum([len(k) // hashes.itemsize for k in rows["keys"]])
        return pd.DataFrame({"pack": rows["pack"], "bucket": rows["bucket"],
                             "flags": [flags[a:b].tobytes() for a, b in zip([0, *ends[:-1]], ends)]})

    return (packs.mapInPandas(spread, "bucket long, pack long, keys binary, ids binary")
            .groupBy("bucket").applyInPandas(judge, "pack long, bucket long, flags binary")
            .groupBy("pack").agg(F.sort_array(F.collect_list(F.struct("bucket", "flags"))).alias(name)))


def _cut(packs: DataFrame) -> DataFrame:
    """What stays of every document once all three questions are answered."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                pack = _Pack(row)
                repeated = pack.repeated(_answers(row, "short"))
                settled = pack.settled(repeated, _answers(row, "long"))
                found = pack.earlier(pack.open(repeated, settled), LENGTH, _answers(row, "suffix"))
                gone = pack.covered(np.union1d(np.flatnonzero(settled), found), LENGTH)
                data, rows = np.frombuffer(row.data, np.uint8), []
                for doc_id, start, end in zip(row.ids, [0, *pack.ends[:-1]], pack.ends):
                    part = gone[start:end]
                    runs = int((part & ~np.append(False, part[:-1])).sum()) if len(part) else 0
                    rows.append((doc_id, end - start, int(part.sum()), runs, data[start:end][~part].tobytes()))
                yield pd.DataFrame(rows, columns=["id", "n_bytes", "n_removed", "n_spans", "kept"])

    return packs.mapInPandas(run, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``, ``doc_id`` and what stays of its text without repeated passages.

    A byte goes if a string of ``LENGTH`` bytes over it also starts in a document of
    smaller ``doc_id``.  Returns ``n_bytes``, ``n_removed``, ``n_spans`` (runs removed) and
    ``kept`` (the bytes that stay; a character may be cut).  A null text is empty.  Rows without
    an id count as last, so they never make another's text a repeat.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "passages")
    known = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)).alias("id"),
                        F.coalesce("text", F.lit("")).alias("text"), F.xxhash64("text").alias("key"))
    (known.where(F.octet_length("text") >= LENGTH).groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last"))
     .where("first < last").select("key", "first").write.parquet(f"{folder}/copied"))
    marked = known.join(spark.read.parquet(f"{folder}/copied"), "key", "left")
    is_copy = F.coalesce(F.col("id") > F.col("first"), F.lit(False))
    n_bytes = F.octet_length("text").cast("long")
    copies = marked.where(is_copy).select("id", n_bytes.alias("n_bytes"), n_bytes.alias("n_removed"),
                                          F.lit(1).cast("long").alias("n_spans"), F.lit(b"").alias("kept"))

    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 1 + size * len(COVER) // PERIOD // BUCKET_ROWS
    table = f"passage_packs_{uuid.uuid4().hex}"
    (_pack(marked.where(~is_copy)).write.option("path", f"{folder}/packs").option("compression", "zstd")
     .bucketBy(min(MOST_TABLE_BUCKETS, 1 + size // TABLE_BUCKET_BYTES), "pack").saveAsTable(table))
    packs = spark.table(table)

    def suffixes(pack: _Pack, row) -> np.ndarray:
        repeated = pack.repeated(_answers(row, "short"))
        return pack.open(repeated, pack.settled(repeated, _answers(row, "long")))

    questions = [
        ("short", SHORT, False, lambda pack, row: pack.sampled()),
        ("long", LONG, True, lambda pack, row: pack.fitting(pack.repeated(_answers(row, "short")), LONG)),
        ("suffix", LENGTH, True, suffixes),
    ]
    for name, length, earlier, ask in questions:
        _ask(packs, ask, length, buckets, name, earlier).write.parquet(f"{folder}/{name}")
        packs = packs.join(spark.read.parquet(f"{folder}/{name}"), "pack", "left")
    return _cut(packs).unionByName(copies).select(
        F.nullif("id", F.lit(_LAST)).alias("doc_id"), "n_bytes", "n_removed", "n_spans", "kept")


def remove_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of the rest."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans",
                                       F.sha2("kept", 256).alias("kept_sha256"))
