"""Merging cleaned product records into the normalised catalogue.

The catalogue is insert-only: a category or book that already exists never
changes, and the first record in feed order wins for a new one.  New rows
are found with anti joins against the current tables, first records with
a map-side-combined ``min(struct(...))``, and ids with dense keys that continue
after the largest existing id.  Each id depends only on the data, never on
how it is split, so a restarted load assigns the same ids again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.keys import assign_dense_keys, max_key
from shelfwise.operators.ordering import first_by_order
from shelfwise.plans.clean import FEED_ORDER, write_split
from shelfwise.schemas import BOOK, CLEAN_RECORD
from shelfwise.session import work_folder
from shelfwise.sources.tables import TableStore

CATALOG_TABLES = ("catalog_category", "catalog_book", "catalog_book_category")

# What a later record may change of a known book.
UPDATED_FIELDS = ["price_no_tax", "tax", "availability", "stock", "number_of_reviews", "rating"]

_BOOK_FIELDS = [c for c in BOOK.fieldNames() if c not in ("book_id", "upc")]


def _order_keys(order: list[str]) -> list[str]:
    return [f"_order_{c}" for c in order]


def new_categories(clean: DataFrame, catalog_category: DataFrame,
                   order: list[str] = FEED_ORDER) -> DataFrame:
    """Categories named in the records but absent from the catalogue, with new ids.

    The url is that of the first record in feed order (ties: smallest url);
    ids follow the first record, then the name.
    """
    first = first_by_order(clean, ["category_name"], order + ["category_url"],
                           ["category_url"])
    known = catalog_category.where(F.col("name").isNotNull()).select(
        F.col("name").alias("category_name"))
    fresh = first.join(known, "category_name", "left_anti")
    keyed = assign_dense_keys(fresh, "category_id", _order_keys(order) + ["category_name"],
                              start_after=max_key(catalog_category, "category_id"))
    return keyed.select("category_id", F.col("category_name").alias("name"),
                        F.col("category_url").alias("url"))


def first_records_of_new_books(clean: DataFrame, catalog_book: DataFrame,
                               order: list[str] = FEED_ORDER) -> DataFrame:
    """The first record of every upc the catalogue lacks, with its position in ``order``."""
    first = first_by_order(clean, ["upc"], order, _BOOK_FIELDS)
    known = catalog_book.where(F.col("upc").isNotNull()).select("upc")
    return first.join(known, "upc", "left_anti")


def new_books(clean: DataFrame, catalog_book: DataFrame,
              order: list[str] = FEED_ORDER) -> DataFrame:
    """One book per new upc from its first record; ids continue after the largest one."""
    keyed = assign_dense_keys(first_records_of_new_books(clean, catalog_book, order), "book_id",
                              _order_keys(order) + ["upc"],
                              start_after=max_key(catalog_book, "book_id"))
    return keyed.select(*BOOK.fieldNames())


def assign_keys(clean: DataFrame, catalog_book: DataFrame) -> DataFrame:
    """New upcs with the time of their first record and their new book_id."""
    keyed = assign_dense_keys(first_records_of_new_books(clean, catalog_book), "book_id",
                              _order_keys(FEED_ORDER) + ["upc"],
                              start_after=max_key(catalog_book, "book_id"))
    return keyed.select("upc", F.col("_order_scraped_at").alias("first_seen"), "book_id")


def new_pairs(clean: DataFrame, catalog_category: DataFrame, catalog_book: DataFrame,
              catalog_book_category: DataFrame, added_categories: DataFrame,
              added_books: DataFrame) -> DataFrame:
    """Book-category pairs of the records that the bridge lacks.

    A upc held by several books maps to the smallest book_id; a known book
    listed under a new category gains a pair.
    """
    listed = clean.select("upc", "category_name").distinct()
    book_ids = (catalog_book.where(F.col("upc").isNotNull())
                .groupBy("upc").agg(F.min("book_id").alias("book_id"))
                .unionByName(added_books.select("upc", "book_id")))
    category_ids = (catalog_category.where(F.col("name").isNotNull())
                    .groupBy("name").agg(F.min("category_id").alias("category_id"))
                    .unionByName(added_categories.select("name", "category_id"))
                    .withColumnRenamed("name", "category_name"))
    pairs = (listed.join(book_ids, "upc").join(category_ids, "category_name")
             .select("book_id", "category_id").distinct())
    return pairs.join(catalog_book_category, ["book_id", "category_id"], "left_anti")


def update_known_books(clean: DataFrame, catalog_book: DataFrame) -> DataFrame:
    """Every catalogue book, with price, stock, reviews and rating of its newest record, if it has any."""
    newest = clean.groupBy("upc").agg(F.max(F.struct(*FEED_ORDER, *UPDATED_FIELDS)).alias("_new"))
    value = lambda c: F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c))
    return catalog_book.join(newest, "upc", "left").select(
        *[value(c).alias(c) if c in UPDATED_FIELDS else F.col(c) for c in BOOK.fieldNames()])


def load_linked_categories(store: TableStore, links: DataFrame, load_id: str) -> DataFrame:
    """Store every linked category the catalogue lacks, with or without books; returns all categories.

    ``links`` has ``site``, ``link_pos``, ``name`` and ``url``; the first link of a name gives its url.
    """
    store.ensure(*CATALOG_TABLES)
    if "catalog_category" not in store.completed_steps(load_id):
        named = links.select("site", "link_pos", F.col("name").alias("category_name"),
                             F.col("url").alias("category_url"))
        fresh = new_categories(named, store.read("catalog_category", exclude_load=load_id),
                               order=["site", "link_pos"])
        store.mark_done(load_id, "catalog_category", store.write_load(fresh, "catalog_category", load_id))
    return store.read("catalog_category")


class CatalogLoad:
    """Everything one feed batch adds to the catalogue, computed from the tables before it."""

    def __init__(self, records: DataFrame, catalog_category: DataFrame,
                 catalog_book: DataFrame, catalog_book_category: DataFrame,
                 order: list[str] = FEED_ORDER):
        keep = tuple(c for c in order if c not in CLEAN_RECORD.fieldNames())
        self.valid, self.rejects = write_split(
            records, work_folder(records.sparkSession, "typed-records"), keep)
        self.categories = new_categories(self.valid, catalog_category, order)
        self.books = new_books(self.valid, catalog_book, order)
        self.pairs = new_pairs(self.valid, catalog_category, catalog_book,
                               catalog_book_category, self.categories, self.books)


def ingest_records(store: TableStore, records: DataFrame, load_id: str,
                   order: list[str] = FEED_ORDER,
                   extra_rejects: DataFrame | None = None) -> DataFrame:
    """Merge a record feed into the catalogue kept in ``store``; returns every book after it.

    Each write replaces this load's own partition and is recorded as a
    finished step, so a restart skips finished steps and redoes the rest
    with the same ids: the tables end up as after one uninterrupted run.
    New rows are computed against the tables without this load's rows.
    """
    store.ensure(*CATALOG_TABLES, "rejects")
    done = store.completed_steps(load_id)
    if done >= {"rejects", *CATALOG_TABLES}:
        return store.read("catalog_book")
    load = CatalogLoad(records, *[store.read(t, exclude_load=load_id) for t in CATALOG_TABLES],
                       order=order)
    rejects = load.rejects if extra_rejects is None else extra_rejects.unionByName(load.rejects)
    steps = [("rejects", rejects), ("catalog_category", load.categories),
             ("catalog_book", load.books), ("catalog_book_category", load.pairs)]
    for table, rows in steps:
        if table not in done:
            store.mark_done(load_id, table, store.write_load(rows, table, load_id))
    return store.read("catalog_book")


__all__ = ["CATALOG_TABLES", "CatalogLoad", "assign_keys", "ingest_records", "load_linked_categories",
           "new_books", "new_categories", "new_pairs", "update_known_books"]


def _merged(rows: DataFrame, key: str, name: str) -> tuple[DataFrame, DataFrame]:
    """The row with the smallest ``key`` for each ``name``, and for every old key the one that stays.

    Rows without a name are all different and all stay.
    """
    named, others = rows.where(F.col(name).isNotNull()), [c for c in rows.columns if c != key]
    first = named.groupBy(F.col(name).alias("_name")).agg(F.min(F.struct(key, *others)).alias("first"))
    stays = first.select(F.col("_name").alias(name), F.col(f"first.{key}").alias("kept"))
    moved = rows.select(key, name).join(stays, name, "left").select(key, F.coalesce("kept", key).alias("kept"))
    unnamed = rows.where(F.col(name).isNull())
    return first.select("first.*").select(rows.columns).unionByName(unnamed), moved.distinct()


def repair_catalog(catalog_category: DataFrame, catalog_book: DataFrame,
                   catalog_book_category: DataFrame) -> dict[str, DataFrame]:
    """The catalogue's tables with one book per UPC, one category per name and no repeated or orphaned pair.

    A book keeps the categories of all its copies.
    """
    categories, moved_categories = _merged(catalog_category, "category_id", "name")
    books, moved_books = _merged(catalog_book, "book_id", "upc")
    pairs = (catalog_book_category.join(moved_books.withColumnRenamed("kept", "_book"), "book_id")
             .join(moved_categories.withColumnRenamed("kept", "_category"), "category_id")
             .select(F.col("_book").alias("book_id"), F.col("_category").alias("category_id")).distinct())
    return {"catalog_category": categories, "catalog_book": books, "catalog_book_category": pairs}


def books_with_categories(catalog_category: DataFrame, catalog_book: DataFrame,
                          catalog_book_category: DataFrame) -> DataFrame:
    """Every book once per category, and books without one once, with NULL there."""
    names = catalog_category.select("category_id", F.col("name").alias("category_name"))
    listed = catalog_book_category.join(names, "category_id")
    return catalog_book.join(listed, "book_id", "left").select(
        "book_id", "category_id", "category_name", *[c for c in catalog_book.columns if c != "book_id"])


# Reference SQL (DuckDB dialect) of the books and categories after the repair.
REPAIR_CATALOG_SQL = """
WITH books AS (SELECT *, CASE WHEN upc IS NULL THEN book_id ELSE MIN(book_id) OVER (PARTITION BY upc) END AS kept
               FROM catalog_book),
categories AS (SELECT *, CASE WHEN name IS NULL THEN category_id ELSE MIN(category_id) OVER (PARTITION BY name) END
               AS kept FROM catalog_category),
pairs AS (SELECT DISTINCT b.kept AS book_id, c.kept AS category_id
          FROM catalog_book_category p JOIN books b USING (book_id) JOIN categories c USING (category_id))
SELECT b.book_id, p.category_id, c.name AS category_name, b.* EXCLUDE (book_id, kept)
FROM books b LEFT JOIN pairs p USING (book_id) LEFT JOIN categories c ON c.category_id = p.category_id
WHERE b.book_id = b.kept
"""
