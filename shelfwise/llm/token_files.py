"""Token ids in binary files, packed by patched frames of reference.

A file is a row of segments.  A segment holds a header, its documents' ids and
lengths, where each block starts, and the blocks.  A block holds up to ``BLOCK`` token
ids less their minimum, packed at a width that most of them fit; the high bits of the
others stand in an exception list after it.  Each segment ends with a line feed.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.token_counts import read_definition
from shelfwise.llm.token_pieces import PieceTokenizer
from shelfwise.session import work_folder

MAGIC = b"PFR1"
BLOCK = 8192
FIT_PERCENTILE = 95
SEGMENT_IDS = 2_000_000
SEGMENTS_PER_FILE = 8
END_OF_TEXT = 1
# Magic, shard, segment within the shard, documents, token ids, blocks, bytes of blocks.
_HEADER = struct.Struct("<4siiqqqq")
# Minimum, width in bits, ids, exceptions.
_BLOCK_HEADER = struct.Struct("<IBHH")


def pack_block(ids: np.ndarray) -> bytes:
    """One block of unsigned 32-bit ids."""
    low = int(ids.min())
    rest = ids - np.uint32(low)
    width = max(1, int(np.percentile(rest, FIT_PERCENTILE, method="higher")).bit_length())
    bits = np.unpackbits(rest.astype(">u4").view(np.uint8).reshape(-1, 4), axis=1)
    packed = np.packbits(bits[:, 32 - width:]).tobytes()
    outliers = np.flatnonzero(rest >> np.uint32(width - 1) > 1).astype("<u2")
    high = (rest[outliers].astype(np.uint64) >> np.uint64(width)).astype("<u4")
    return (_BLOCK_HEADER.pack(low, width, len(ids), len(outliers)) + packed
            + outliers.tobytes() + high.tobytes())


def unpack_block(data: bytes, at: int) -> np.ndarray:
    """The ids of the block that starts at byte ``at``."""
    low, width, n, n_outliers = _BLOCK_HEADER.unpack_from(data, at)
    at += _BLOCK_HEADER.size
    size = -(-n * width // 8)
    bits = np.unpackbits(np.frombuffer(data, np.uint8, size, at), count=n * width).reshape(n, width)
    wide = np.zeros((n, 32), np.uint8)
    wide[:, 32 - width:] = bits
    ids = np.packbits(wide, axis=1).view(">u4").ravel().astype(np.uint32)
    at += size
    outliers = np.frombuffer(data, "<u2", n_outliers, at)
    high = np.frombuffer(data, "<u4", n_outliers, at + 2 * n_outliers)
    ids[outliers] |= (high.astype(np.uint64) << np.uint64(width)).astype(np.uint32)
    return ids + np.uint32(low)


def pack_segment(shard: int, number: int, doc_ids: list[int | None], tokens: list[np.ndarray]) -> bytes:
    """A segment of whole documents, without the line feed after it."""
    ids = np.concatenate([*tokens, np.zeros(0, np.uint32)])
    blocks = [pack_block(ids[i:i + BLOCK]) for i in range(0, len(ids), BLOCK)]
    starts = np.cumsum([0] + [len(b) for b in blocks])
    return b"".join([
        _HEADER.pack(MAGIC, shard, number, len(doc_ids), len(ids), len(blocks), int(starts[-1])),
        np.array([d is not None for d in doc_ids], np.uint8).tobytes(),
        np.array([d or 0 for d in doc_ids], "<i8").tobytes(),
        np.array([len(t) for t in tokens], "<i8").tobytes(),
        starts[:-1].astype("<i8").tobytes(), *blocks])


def read_segments(data: bytes) -> Iterator[tuple[int, int, list[int | None], np.ndarray, np.ndarray]]:
    """Shard, segment number, document ids, their lengths and all token ids, per segment of a file."""
    at = 0
    while at < len(data):
        magic, shard, number, n_docs, _, n_blocks, size = _HEADER.unpack_from(data, at)
        if magic != MAGIC:
            raise ValueError(f"no segment starts at byte {at}")
        at += _HEADER.size
        known = np.frombuffer(data, np.uint8, n_docs, at)
        at += n_docs
        doc_ids = np.frombuffer(data, "<i8", n_docs, at).tolist()
        lengths = np.frombuffer(data, "<i8", n_docs, at + 8 * n_docs)
        starts = np.frombuffer(data, "<i8", n_blocks, at + 16 * n_docs)
        at += 16 * n_docs + 8 * n_blocks
        blocks = [unpack_block(data, at + int(s)) for s in starts]
        yield (shard, number, [d if k else None for d, k in zip(doc_ids, known)], lengths,
               np.concatenate([*blocks, np.zeros(0, np.uint32)]))
        at += size + 1


def write_token_files(docs: DataFrame, definition: str, path: str, end_id: int = END_OF_TEXT) -> None:
    """Write the token ids of every text, ``end_id`` after each, in ascending ``doc_id`` order.

    A null text gives only ``end_id``; null ids come first; rows of one id are ordered by
    text.  Spark's text writer puts the segments into files, so any storage Spark
    knows will do and a lost task leaves nothing behind.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    ordered = (docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, number, tokenizer = TaskContext.get().partitionId(), 0, None
        doc_ids, tokens, size = [], [], 0
        for batch in batches:
            tokenizer = tokenizer or PieceTokenizer(shared.value)
            names = batch["doc_id"].astype(object).where(batch["doc_id"].notna(), None)
            for doc_id, ids in zip(names, tokenizer.encode(iter(batch["text"]))):
                doc_ids.append(None if doc_id is None else int(doc_id))
                tokens.append(np.append(ids, np.uint32(end_id)))
                size += len(ids) + 1
                if size >= SEGMENT_IDS:
                    yield pd.DataFrame({"segment": [pack_segment(shard, number, doc_ids, tokens)]})
                    number, doc_ids, tokens, size = number + 1, [], [], 0
        if doc_ids:
            yield pd.DataFrame({"segment": [pack_segment(shard, number, doc_ids, tokens)]})

    (ordered.mapInPandas(run, "segment binary").select(F.col("segment").cast("string"))
     .write.option("maxRecordsPerFile", SEGMENTS_PER_FILE).text(path))


def read_token_index(spark: SparkSession, path: str) -> DataFrame:
    """Per document in the files: ``doc_id``, ``start``, ``n_tokens`` and ``ids_crc32``.

    ``start`` counts the ids of all documents before it, over all files.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                for shard, number, doc_ids, lengths, ids in read_segments(content):
                    ends = np.cumsum(lengths)
                    raw = ids.astype("<u4").tobytes()
                    sums = [zlib.crc32(raw[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                    yield pd.DataFrame({
                        "doc_id": pd.array(doc_ids, dtype="Int64"), "shard": shard, "number": number,
                        "within": ends - lengths, "n_tokens": lengths, "ids_crc32": sums})

    index_at = work_folder(spark, "token-index")
    (files.select("content").mapInPandas(
        run, "doc_id long, shard int, number int, within long, n_tokens long, ids_crc32 long")
     .write.parquet(index_at))
    index = spark.read.parquet(index_at)
    # One row per segment of two million ids.
    before = Window.orderBy("shard", "number").rowsBetween(Window.unboundedPreceding, -1)
    bases = (index.groupBy("shard", "number").agg(F.sum("n_tokens").alias("total"))
             .select("shard", "number", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("base")))
    return index.join(bases, ["shard", "number"]).select(
        "doc_id", (F.col("base") + F.col("within")).alias("start"), "n_tokens", "ids_crc32")


def tokenize_to_files(docs: DataFrame) -> DataFrame:
    """Write the token files of ``docs`` to a new work folder and index them from there."""
    folder = work_folder(docs.sparkSession, "token-files")
    write_token_files(docs, read_definition(), folder)
    return read_token_index(docs.sparkSession, folder)


def document_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as token files and return what stands in them."""
    return tokenize_to_files(spark.read.parquet(f"{data_dir}/documents.parquet"))
