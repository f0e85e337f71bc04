"""Loading the star schema (dim_category, dim_book, fact_book) from the catalogue.

Dimensions are insert-only: a catalogue row missing from its dimension is
appended with the next key; existing dimension rows never change.  Facts
carry the book's measures for each book-category pair; by default a pair
that already has a fact gets no second one, so reruns add nothing.  The
``append`` mode reproduces the original loader, which appends every bridge
row again on each run.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.operators.keys import assign_dense_keys, max_key
from shelfwise.schemas import DIM_BOOK, DIM_CATEGORY, FACT_BOOK
from shelfwise.sources.tables import TableStore

STAR_TABLES = ("dim_category", "dim_book", "fact_book")
MEASURES = ["price_no_tax", "tax", "stock", "number_of_reviews", "rating"]


def _one_per_id(df: DataFrame, id_col: str, columns: list[str]) -> DataFrame:
    """One deterministic row per id (the smallest by the other columns)."""
    packed = F.min(F.struct(*[F.col(c) for c in columns]))
    return (df.where(F.col(id_col).isNotNull()).groupBy(id_col).agg(packed.alias("_r"))
            .select(id_col, *[F.col(f"_r.{c}").alias(c) for c in columns]))


def load_dim_category(catalog_category: DataFrame, dim_category: DataFrame) -> DataFrame:
    """Catalogue categories missing from the dimension, keyed in category_id order."""
    fresh = (_one_per_id(catalog_category, "category_id", ["name", "url"])
             .join(dim_category.select("category_id"), "category_id", "left_anti"))
    keyed = assign_dense_keys(fresh, "category_key", ["category_id"],
                              start_after=max_key(dim_category, "category_key"))
    return keyed.select(*DIM_CATEGORY.fieldNames())


def load_dim_book(catalog_book: DataFrame, dim_book: DataFrame) -> DataFrame:
    """Catalogue books missing from the dimension, keyed in book_id order."""
    fresh = (_one_per_id(catalog_book, "book_id", ["upc", "title", "description"])
             .join(dim_book.select("book_id"), "book_id", "left_anti"))
    keyed = assign_dense_keys(fresh, "book_key", ["book_id"],
                              start_after=max_key(dim_book, "book_key"))
    return keyed.select(*DIM_BOOK.fieldNames())


def fact_candidates(catalog_book: DataFrame, catalog_book_category: DataFrame,
                    dim_category: DataFrame, dim_book: DataFrame,
                    distinct_pairs: bool = True) -> DataFrame:
    """Bridge rows with the book's measures and both dimension keys (smallest if several).

    Pairs whose book is not in the catalogue, or whose book or category has
    no dimension row, are dropped.
    """
    bridge = catalog_book_category.select("book_id", "category_id")
    if distinct_pairs:
        bridge = bridge.distinct()
    measures = _one_per_id(catalog_book, "book_id", MEASURES)
    book_keys = dim_book.groupBy("book_id").agg(F.min("book_key").alias("book_key"))
    category_keys = (dim_category.groupBy("category_id")
                     .agg(F.min("category_key").alias("category_key")))
    return (bridge.join(measures, "book_id")
            .join(book_keys, "book_id")
            .join(category_keys, "category_id")
            .select("book_id", "category_id", "book_key", "category_key", *MEASURES))


def load_fact(catalog_book: DataFrame, catalog_book_category: DataFrame,
              dim_category: DataFrame, dim_book: DataFrame, fact_book: DataFrame,
              on_rerun: str = "skip") -> DataFrame:
    """New fact rows with ids continuing after the largest fact_id.

    ``on_rerun='skip'`` drops pairs that already have a fact (the default);
    ``'append'`` appends one fact per bridge row, repeats included, every time.
    """
    if on_rerun not in ("skip", "append"):
        raise ValueError("on_rerun must be 'skip' or 'append'")
    candidates = fact_candidates(catalog_book, catalog_book_category, dim_category, dim_book,
                                 distinct_pairs=(on_rerun == "skip"))
    if on_rerun == "skip":
        loaded = fact_book.select("book_key", "category_key")
        candidates = candidates.join(loaded, ["book_key", "category_key"], "left_anti")
    keyed = assign_dense_keys(candidates, "fact_id", ["book_key", "category_key"],
                              start_after=max_key(fact_book, "fact_id"))
    return keyed.select(*FACT_BOOK.fieldNames())


class StarLoad:
    """Everything one star load adds, computed from the catalogue and the star before it."""

    def __init__(self, catalog_category: DataFrame, catalog_book: DataFrame,
                 catalog_book_category: DataFrame, dim_category: DataFrame,
                 dim_book: DataFrame, fact_book: DataFrame, on_rerun: str = "skip"):
        self.dim_category = load_dim_category(catalog_category, dim_category)
        self.dim_book = load_dim_book(catalog_book, dim_book)
        self.fact_book = load_fact(catalog_book, catalog_book_category,
                                   dim_category.unionByName(self.dim_category),
                                   dim_book.unionByName(self.dim_book), fact_book, on_rerun)


def build_star(catalog: TableStore, star: TableStore, load_id: str,
               on_rerun: str = "skip") -> DataFrame:
    """Load the star in ``star`` from the catalogue in ``catalog``; returns every fact after it.

    Both dimensions are written before any fact.  Each write replaces this
    load's own partition and is recorded, so a restart after a stop finishes
    with exactly the rows of one uninterrupted run.
    """
    star.ensure(*STAR_TABLES)
    done = star.completed_steps(load_id)
    if done >= set(STAR_TABLES):
        return star.read("fact_book")
    load = StarLoad(*[catalog.read(t) for t in ("catalog_category", "catalog_book",
                                                "catalog_book_category")],
                    *[star.read(t, exclude_load=load_id) for t in STAR_TABLES],
                    on_rerun=on_rerun)
    for table in STAR_TABLES:
        if table not in done:
            star.mark_done(load_id, table, star.write_load(getattr(load, table), table, load_id))
    return star.read("fact_book")


def rebuild_star_facts(catalog_category: DataFrame, catalog_book: DataFrame,
                       catalog_book_category: DataFrame) -> dict[str, DataFrame]:
    """A complete star from scratch: keys 1, 2, ... by source id, facts by key pair."""
    dim_category = assign_dense_keys(
        _one_per_id(catalog_category, "category_id", ["name", "url"]), "category_key",
        ["category_id"]).select(*DIM_CATEGORY.fieldNames())
    dim_book = assign_dense_keys(
        _one_per_id(catalog_book, "book_id", ["upc", "title", "description"]), "book_key",
        ["book_id"]).select(*DIM_BOOK.fieldNames())
    facts = assign_dense_keys(
        fact_candidates(catalog_book, catalog_book_category, dim_category, dim_book),
        "fact_id", ["book_key", "category_key"])
    return {"dim_category": dim_category, "dim_book": dim_book,
            "fact_book": facts.select("fact_id", "book_key", "category_key", "book_id",
                                      "category_id", *MEASURES)}


def rebuild_star(catalog: TableStore, target_root: str, version: str) -> DataFrame:
    """Write a fresh star under a new ``<target_root>/<version>-<uuid>`` folder, then point at it.

    Readers follow the newest entry of ``current``, which is appended only after
    all three tables are complete, so they never see a half-built star.
    """
    tables = rebuild_star_facts(*[catalog.read(t) for t in ("catalog_category", "catalog_book",
                                                            "catalog_book_category")])
    publish(catalog.spark, target_root, version, tables)
    return catalog.spark.read.parquet(
        f"{current_star_location(catalog.spark, target_root)}/fact_book.parquet")


def publish(spark: SparkSession, target_root: str, version: str, tables: dict[str, DataFrame]) -> None:
    """Write complete tables to a new folder under ``target_root``, then point ``current`` at it."""
    location = f"{target_root.rstrip('/')}/{version}-{uuid.uuid4().hex}"
    for name, df in tables.items():
        df.write.mode("errorifexists").parquet(f"{location}/{name}.parquet")
    pointer = spark.createDataFrame([(location,)], "location STRING").withColumn(
        "written_at", F.current_timestamp())
    pointer.write.mode("append").parquet(f"{target_root.rstrip('/')}/current")


def repair_facts(catalog_book: DataFrame, dim_category: DataFrame, dim_book: DataFrame,
                 fact_book: DataFrame) -> DataFrame:
    """One fact per known book-category pair, with the catalogue's measures.

    The smallest ``fact_id`` of a pair stays.  A fact whose book has left the catalogue keeps its measures.
    """
    first = (fact_book.join(dim_category.select("category_key"), "category_key", "left_semi")
             .groupBy("book_key", "category_key")
             .agg(F.min(F.struct("fact_id", *MEASURES)).alias("_f")))
    books = _one_per_id(catalog_book, "book_id", MEASURES).select(
        "book_id", F.struct(*MEASURES).alias("_now"))
    keys = dim_book.groupBy("book_key").agg(F.min("book_id").alias("book_id"))
    known = first.join(keys, "book_key").join(books, "book_id", "left")
    measure = lambda m: F.when(F.col("_now").isNotNull(), F.col(f"_now.{m}")).otherwise(F.col(f"_f.{m}"))
    return known.select(F.col("_f.fact_id").alias("fact_id"), "book_key", "category_key",
                        *[measure(m).alias(m) for m in MEASURES])


def star_listing(dim_category: DataFrame, dim_book: DataFrame, fact_book: DataFrame) -> DataFrame:
    """The star as one table: a row per fact, and one for each category without any."""
    facts = fact_book.join(dim_book.select("book_key", "upc", "title"), "book_key", "left")
    return dim_category.join(facts, "category_key", "left").select(
        "category_key", F.col("name").alias("category_name"), F.col("url").alias("category_url"),
        "fact_id", "upc", "title", *MEASURES)


def current_star_location(spark, target_root: str) -> str:
    """The folder of the star that ``current`` points at."""
    pointers = spark.read.parquet(f"{target_root.rstrip('/')}/current")
    return pointers.orderBy(F.col("written_at").desc(), F.col("location").desc()).first().location


# Reference SQL (DuckDB dialect) of the repaired fact table.
REPAIR_STAR_SQL = """
WITH first AS (SELECT * FROM fact_book
               WHERE book_key IN (SELECT book_key FROM dim_book)
                 AND category_key IN (SELECT category_key FROM dim_category)
               QUALIFY row_number() OVER (PARTITION BY book_key, category_key ORDER BY fact_id) = 1)
SELECT f.fact_id, f.book_key, f.category_key,
       CASE WHEN b.book_id IS NULL THEN f.price_no_tax ELSE b.price_no_tax END AS price_no_tax,
       CASE WHEN b.book_id IS NULL THEN f.tax ELSE b.tax END AS tax,
       CASE WHEN b.book_id IS NULL THEN f.stock ELSE b.stock END AS stock,
       CASE WHEN b.book_id IS NULL THEN f.number_of_reviews ELSE b.number_of_reviews END AS number_of_reviews,
       CASE WHEN b.book_id IS NULL THEN f.rating ELSE b.rating END AS rating
FROM first f JOIN dim_book d USING (book_key) LEFT JOIN catalog_book b ON b.book_id = d.book_id
"""
