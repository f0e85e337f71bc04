"""Joining documents whose sets of word shingles have a Jaccard similarity of 0.8 or more.

Tokens (shingle hashes) are ordered by value.  Two similar sets share their smallest
common tokens within a short prefix of each.  A small set enumerates all pairs of
tokens in its prefix, and equal pairs meet; a large set puts its prefix tokens into
inverted lists, which are scanned.  The boundary is the size at which enumerating
becomes dearer than scanning for the corpus at hand.

Equal sets are joined first and take part once.  In a list, odd sketches (parities of
token counts by bucket) estimate how far two sets differ.  Pairs that differ too much are
left out, with a margin of five standard deviations, and a list gives only as many of the
others as it takes to join its members into clusters.  All sets of a cluster are then held
against each other token by token, again giving only links that join sets.  So no step makes
more rows than the lists have entries, however large a group of near copies is.

Long lists and large clusters are cut into blocks, and every two blocks meet in a task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.llm.components import connected_components
from shelfwise.llm.text_hashes import mix, shingle_sets
from shelfwise.session import work_folder

# Similar: 100 * shared >= 80 * all.
PERCENT = 80
# Cost of reading one entry of an inverted list, in enumerated token pairs.
SCAN_COST = 3.0
# Standard deviations by which a sketch must speak against a pair.
MARGIN = 5.0
# Sets of an inverted list, and tokens of a cluster, in one block.
LIST_BLOCK = 5_000
CLUSTER_BLOCK = 500_000


def missing(n):
    """How many tokens of a set of ``n`` a similar set may lack."""
    return n * (100 - PERCENT) // 100


def choose_boundary(sizes: dict[int, int], scan_cost: float = SCAN_COST) -> int:
    """Largest size whose sets enumerate token pairs, by cost over ``sizes`` (sets by size).

    Sets a little smaller than the boundary are in both parts, so that they meet the larger ones.
    """
    best, best_cost = 0, None
    for boundary in range(0, 101, 5):
        cost = 0.0
        for n, sets in sizes.items():
            m = missing(n)
            if n <= boundary:
                cost += sets * (m + 2) * (m + 1) / 2
            if 100 * n > PERCENT * boundary:
                cost += sets * (m + 1) * scan_cost
        if best_cost is None or cost < best_cost:
            best, best_cost = boundary, cost
    return best


def odd_sketch(tokens: np.ndarray) -> bytes:
    """Parities of token counts in buckets, two to four for each token (256 to 8192)."""
    bits = 1 << min(13, max(8, int(2 * len(tokens) - 1).bit_length()))
    return np.packbits(np.bincount((tokens >> np.uint64(40)).astype(np.int64) & (bits - 1),
                                   minlength=bits).astype(np.uint8) & 1, bitorder="little").tobytes()


def _describe(docs: DataFrame) -> DataFrame:
    """Per document its set's size, node (a hash of the whole set), prefix tokens and sketch."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for tokens in shingle_sets(batch.pop("_text")):
                n = len(tokens)
                node = int(np.sum(mix(tokens + np.uint64(n))).astype(np.int64)) if n else None
                rows.append((n, node, tokens[:missing(n) + 2].tobytes(), odd_sketch(tokens) if n else b""))
            made = pd.DataFrame(rows, columns=["n", "node", "prefix", "sketch"], index=batch.index)
            yield pd.concat([batch, made.astype({"node": "Int64"})], axis=1)

    chosen = docs.select("doc_id", F.xxhash64("text").alias("text_key"), F.col("text").alias("_text"))
    return chosen.mapInPandas(run, "doc_id long, text_key long, n long, node long, prefix binary, sketch binary")


def _signatures(sets: DataFrame, boundary: int) -> DataFrame:
    """Token pairs of small sets and prefix tokens of large ones, one row each."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, owners = [], []
            for node, n, prefix in zip(batch["node"], batch["n"], batch["prefix"]):
                tokens = np.frombuffer(prefix, np.uint64)
                if n <= boundary and len(tokens) > 1:
                    i, j = np.triu_indices(len(tokens), 1)
                    found.append(mix(tokens[i] * np.uint64(3) + tokens[j]))
                    owners.append(np.full(len(i), node))
                if 100 * n > PERCENT * boundary:
                    found.append(tokens[:missing(n) + 1])
                    owners.append(np.full(len(found[-1]), node))
            if found:
                yield pd.DataFrame({"signature": np.concatenate(found).view(np.int64),
                                    "node": np.concatenate(owners)})

    return sets.select("node", "n", "prefix").mapInPandas(run, "signature long, node long")


def _fold(bits: np.ndarray, size: int) -> np.ndarray:
    """Sketches of ``size`` bytes from larger ones."""
    while bits.shape[1] > size:
        half = bits.shape[1] // 2
        bits = bits[:, :half] ^ bits[:, half:]
    return bits


def _forest(count: int, similar: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Pairs that join the numbers below ``count`` into the groups that all similar pairs make.

    ``similar`` tells which of some numbers, in ascending order, are similar to one.
    """
    rest, pairs = np.arange(count), []
    while len(rest) > 1:
        reached, rest = [rest[0]], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            near = similar(i, rest)
            found, rest = rest[near], rest[~near]
            pairs.append(np.column_stack([np.full(len(found), i), found]))
            reached.extend(found)
    return np.concatenate(pairs) if pairs else np.zeros((0, 2), np.int64)


def _may_be_similar(a: np.ndarray, b: np.ndarray, na: int, nb: np.ndarray) -> np.ndarray:
    """Whether a sketch and each row of others may be of similar sets."""
    m = 8.0 * b.shape[1]
    odd = np.bitwise_count((a ^ b).view(np.uint64)).sum(axis=1, dtype=np.int64)
    # Mean and variance of odd buckets when the sets differ in as many tokens as they may.
    apart = (na + nb) * (100 - PERCENT) / (100 + PERCENT)
    left = np.exp(-2 * apart / m)
    spread = np.sqrt(np.maximum(m / 4 * (1 - left * left) - apart * left * left, 0))
    return odd <= m / 2 * (1 - left) + MARGIN * spread + 1


def _join_list(nodes: np.ndarray, members: dict[str, np.ndarray]) -> np.ndarray:
    """Pairs of nodes that join an inverted list into clusters of sets that may be similar."""
    order = np.lexsort([nodes, members["n"]])
    nodes, n, sketches = nodes[order], members["n"][order], members["sketch"][order].tolist()
    widths = np.array([len(s) for s in sketches])
    # Similar sets have sketches of one size or the next, so each size also holds the next, folded.
    sized = {}
    for width in np.unique(widths).tolist():
        first, middle = np.searchsorted(widths, [width, width + 1])
        last = np.searchsorted(widths, 2 * width, "right")
        sized[width] = first, np.concatenate([
            _fold(np.frombuffer(b"".join(sketches[s:e]), np.uint8).reshape(e - s, -1), width)
            for s, e in ((first, middle), (middle, last)) if e > s])

    def similar(i: int, rest: np.ndarray) -> np.ndarray:
        near = np.zeros(len(rest), bool)
        within = (100 * n[rest] >= PERCENT * n[i]) & (PERCENT * n[rest] <= 100 * n[i])
        shared = np.minimum(widths[rest], widths[i])
        for width in np.unique(shared[within]).tolist():
            at = np.flatnonzero(within & (shared == width))
            first, rows = sized[width]
            near[at] = _may_be_similar(rows[i - first], rows[rest[at] - first], n[i], n[rest[at]])
        return near

    return nodes[_forest(len(n), similar)]


def _join_sets(nodes: np.ndarray, members: dict[str, np.ndarray]) -> np.ndarray:
    """Pairs of nodes that join the sets of a cluster as all pairs of similar sets would."""
    sets = [np.frombuffer(t, np.uint64) for t in members["tokens"]]
    n = np.array([len(s) for s in sets])
    tokens = np.unique(np.concatenate(sets), return_inverse=True)[1]
    starts = np.cumsum(n) - n
    marked = np.zeros(tokens.max() + 1, bool)
    held, flat, begins = np.arange(len(n)), tokens, starts

    def similar(i: int, rest: np.ndarray) -> np.ndarray:
        nonlocal held, flat, begins
        if 2 * len(rest) < len(held):
            held, begins = rest, np.cumsum(n[rest]) - n[rest]
            flat = np.concatenate([tokens[starts[j]:starts[j] + n[j]] for j in rest])
        own = tokens[starts[i]:starts[i] + n[i]]
        marked[own] = True
        shared = np.add.reduceat(marked[flat], begins, dtype=np.int64)[np.searchsorted(held, rest)]
        marked[own] = False
        return 100 * shared >= PERCENT * (n[i] + n[rest] - shared)

    return nodes[_forest(len(n), similar)]


def _joined(rows: DataFrame, key: str, blocks: Column,
            join: Callable[[np.ndarray, dict[str, np.ndarray]], np.ndarray]) -> DataFrame:
    """Distinct pairs ``a``, ``b`` that ``join`` gives for the rows of every ``key``.

    A key's rows are dealt into ``blocks`` blocks, and each two of them are joined in one task.
    """
    block = F.pmod(F.xxhash64("node"), F.col("_blocks"))
    other = F.explode(F.when(F.col("_blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.array_remove(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1), F.col("_block"))))
    dealt = (rows.withColumn("_blocks", blocks.cast("long")).withColumn("_block", block).withColumn("_other", other)
             .withColumns({"_low": F.least("_block", "_other"), "_high": F.greatest("_block", "_other")})
             .drop("_blocks", "_block", "_other"))
    keys = [key, "_low", "_high"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, seen = [], set()
        for batch in batches:
            ids = batch[keys].to_numpy()
            starts = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]).any(axis=1)))
            if held and (held[-1][keys].iloc[-1].to_numpy() != ids[0]).any():
                yield from pairs(pd.concat(held), [0, sum(map(len, held))], seen)
                held = []
            if len(starts) > 1 and held:
                held.append(batch.iloc[:starts[1]])
                yield from pairs(pd.concat(held), [0, sum(map(len, held))], seen)
                held, starts = [], starts[1:]
            # The last group may go on in the next batch.
            yield from pairs(batch, starts.tolist(), seen)
            held.append(batch.iloc[starts[-1]:])
        if held:
            yield from pairs(pd.concat(held), [0, sum(map(len, held))], seen)

    def pairs(batch: pd.DataFrame, bounds: list[int], seen: set) -> Iterator[pd.DataFrame]:
        columns, found = {c: batch[c].to_numpy() for c in batch.columns.difference(keys)}, []
        nodes = columns.pop("node")
        for start, end in zip(bounds[:-1], bounds[1:]):
            # Near copies meet in many lists; the same few members are joined once.
            members = nodes[start:end].tobytes() if end - start < 100 else None
            if end - start > 1 and members not in seen:
                found.append(join(nodes[start:end], {c: v[start:end] for c, v in columns.items()}))
                if members:
                    seen.add(members)
        if len(seen) > 200_000:
            seen.clear()
        if found:
            ends = np.sort(np.concatenate(found), axis=1)
            yield pd.DataFrame(np.unique(ends, axis=0), columns=["a", "b"])

    return (dealt.repartition(*keys).sortWithinPartitions(*keys, "node")
            .mapInPandas(run, "a long, b long").where("a != b").distinct())


def _tokens(docs: DataFrame, sets: DataFrame) -> DataFrame:
    """``node``, ``cluster``, ``_size`` and the tokens of ``sets``, from one text each."""
    keys = sets.select("node", "cluster", "_size", F.col("doc_id").alias("_id"), "text_key")
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key")).join(keys, "text_key")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch.drop_duplicates("node")
            tokens = [t.tobytes() for t in shingle_sets(batch.pop("text"))]
            yield batch.assign(tokens=tokens)

    return (texts.where(F.col("doc_id").eqNullSafe(F.col("_id"))).select("node", "cluster", "_size", "text")
            .mapInPandas(run, "node long, cluster long, _size long, tokens binary"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles`` and ``component_id`` for every row of ``docs``.

    ``docs`` has ``doc_id`` and ``text``; ``text_key`` is the ``xxhash64`` of the text.

    ``component_id`` is the smallest ``doc_id`` that links of similar texts reach, itself
    included.  A text without words has no shingles and is linked with nothing.  Null
    ids take part but are never a ``component_id`` while the group has another.
    """
    spark = docs.sparkSession
    folder = work_folder(spark, "join")
    _describe(docs).write.parquet(f"{folder}/documents")
    described = spark.read.parquet(f"{folder}/documents")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
    sets = described.where("n > 0").groupBy("node", "n").agg(first.alias("f")).select(
        "node", "n", "f.doc_id", "f.text_key")
    sets.write.parquet(f"{folder}/sets")
    sets = spark.read.parquet(f"{folder}/sets")

    whole = (described.join(sets.select("node", F.col("doc_id").alias("_id"), F.col("text_key").alias("_key")), "node")
             .where(F.col("doc_id").eqNullSafe(F.col("_id")) & F.col("text_key").eqNullSafe(F.col("_key"))))
    sizes = {r["n"]: r["count"] for r in sets.where("n <= 200").groupBy("n").count().collect()}
    signatures = _signatures(whole, choose_boundary(sizes))
    # Most signatures stand alone; the lists that remain carry the sketches.
    alike = Window.partitionBy("signature")
    lists = (signatures.withColumns({"low": F.min("node").over(alike), "high": F.max("node").over(alike),
                                     "_length": F.count("*").over(alike)})
             .where("low < high").select("signature", "node", "_length"))
    sketches = whole.select("node", "n", "sketch").dropDuplicates(["node"])
    _joined(lists.join(sketches, "node"), "signature", F.ceil(F.col("_length") / LIST_BLOCK),
            _join_list).write.parquet(f"{folder}/near")

    clusters = connected_components(spark.read.parquet(f"{folder}/near")).withColumnRenamed("component", "cluster")
    clustered = sets.join(clusters, "node")
    clustered = clustered.join(clustered.groupBy("cluster").agg(F.sum("n").alias("_size")), "cluster")
    _joined(_tokens(docs, clustered), "cluster", F.ceil(F.col("_size") / CLUSTER_BLOCK),
            _join_sets).write.parquet(f"{folder}/links")
    links = spark.read.parquet(f"{folder}/links")

    groups = sets.join(connected_components(links), "node", "left").withColumn(
        "component", F.coalesce("component", "node"))
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = groups.join(smallest, "component").select("node", "component_id")
    rows = described.select("doc_id", "text_key", F.col("n").alias("n_shingles"), "node")
    return rows.join(named, "node", "left").select(
        "doc_id", "text_key", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id"))
        .otherwise(F.col("doc_id")).alias("component_id"))


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of similar documents that every document belongs to."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    return similar_documents(docs).select("doc_id", "n_shingles", "component_id")


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` without those that repeat or resemble another.

    Of each group of similar documents the row with the smallest ``doc_id`` stays, once.
    Texts without words are in no group and all stay.
    """
    groups = similar_documents(docs).where("n_shingles > 0")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "text_key"))
    kept = (groups.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("text_key")).alias("_own"))
            .agg(first.alias("f")).select("f.doc_id", "f.text_key"))
    copies = groups.groupBy("doc_id", "text_key").count()
    same = lambda a, b: (a["text_key"] == b["_key"]) & a["doc_id"].eqNullSafe(b["_id"])
    named = copies.select(F.col("doc_id").alias("_id"), F.col("text_key").alias("_key"), "count")
    kept = kept.join(named, same(kept, named)).select("_id", "_key", "count")
    folder = work_folder(docs.sparkSession, "kept")
    kept.write.parquet(folder)
    kept = docs.sparkSession.read.parquet(folder)
    matches = lambda k: (F.xxhash64(docs["text"]) == k["_key"]) & docs["doc_id"].eqNullSafe(k["_id"])
    once, repeated = kept.where("count = 1"), kept.where("count > 1")
    wordless = ~F.coalesce(docs["text"], F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    return (docs.join(once, matches(once), "left_semi")
            .unionAll(docs.join(repeated, matches(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))
            .unionAll(docs.where(wordless)))
