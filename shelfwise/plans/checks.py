"""Consistency checks of the catalogue and the star, run before reports or loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.integrity import null_keys, orphans, repeated_values, too_long, union_all
from shelfwise.plans.star import MEASURES


def check_integrity(catalog_category: DataFrame, catalog_book: DataFrame,
                    catalog_book_category: DataFrame) -> DataFrame:
    """Every key, uniqueness, foreign key and length violation of the catalogue."""
    cat, book, bridge = "catalog_category", "catalog_book", "catalog_book_category"
    return union_all([
        null_keys(catalog_category, cat, "category_id"),
        null_keys(catalog_book, book, "book_id"),
        null_keys(catalog_book_category, bridge, "book_id"),
        null_keys(catalog_book_category, bridge, "category_id"),
        repeated_values(catalog_category, cat, ["category_id"], "duplicate_key"),
        repeated_values(catalog_book, book, ["book_id"], "duplicate_key"),
        repeated_values(catalog_book_category, bridge, ["book_id", "category_id"],
                        "duplicate_key"),
        repeated_values(catalog_category, cat, ["name"], "duplicate_unique"),
        repeated_values(catalog_book, book, ["upc"], "duplicate_unique"),
        orphans(catalog_book_category, bridge, "book_id", catalog_book, "book_id"),
        orphans(catalog_book_category, bridge, "category_id", catalog_category, "category_id"),
        too_long(catalog_category, cat, "name"),
        too_long(catalog_book, book, "upc"),
    ])


def check_star_integrity(dim_category: DataFrame, dim_book: DataFrame,
                         fact_book: DataFrame) -> DataFrame:
    """Every key, uniqueness, foreign key and length violation of the star."""
    return union_all([
        null_keys(dim_category, "dim_category", "category_key"),
        null_keys(dim_book, "dim_book", "book_key"),
        null_keys(fact_book, "fact_book", "fact_id"),
        repeated_values(dim_category, "dim_category", ["category_key"], "duplicate_key"),
        repeated_values(dim_book, "dim_book", ["book_key"], "duplicate_key"),
        repeated_values(fact_book, "fact_book", ["fact_id"], "duplicate_key"),
        repeated_values(dim_category, "dim_category", ["category_id"], "duplicate_unique"),
        repeated_values(dim_book, "dim_book", ["book_id"], "duplicate_unique"),
        orphans(fact_book, "fact_book", "book_key", dim_book, "book_key"),
        orphans(fact_book, "fact_book", "category_key", dim_category, "category_key"),
        too_long(dim_category, "dim_category", "name"),
        too_long(dim_book, "dim_book", "upc"),
    ])


def books_without_category(catalog_book: DataFrame,
                           catalog_book_category: DataFrame) -> DataFrame:
    """Catalogue books with no category pair, which the star load leaves without a fact."""
    return (catalog_book.join(catalog_book_category.select("book_id"), "book_id", "left_anti")
            .select("book_id", "upc", "title"))


BOOKS_WITHOUT_CATEGORY_SQL = """
SELECT book_id, upc, title FROM catalog_book b
WHERE NOT EXISTS (SELECT 1 FROM catalog_book_category c WHERE c.book_id = b.book_id)
"""


def title_collisions(catalog_book: DataFrame) -> DataFrame:
    """Titles held by more than one catalogue book, with their ids."""
    return (catalog_book.where(F.col("title").isNotNull()).groupBy("title")
            .agg(F.count(F.lit(1)).cast("long").alias("books"),
                 F.array_sort(F.collect_list("book_id")).alias("book_ids"))
            .where(F.col("books") > 1))


TITLE_COLLISIONS_SQL = """
SELECT title, COUNT(*) AS books, list_sort(list(book_id)) AS book_ids
FROM catalog_book WHERE title IS NOT NULL GROUP BY title HAVING COUNT(*) > 1
"""


def duplicate_facts(fact_book: DataFrame) -> DataFrame:
    """Book-category pairs that hold more than one fact, and whether their measures agree."""
    measures = F.struct(*[F.col(m) for m in MEASURES])
    return (fact_book.where(F.col("book_key").isNotNull() & F.col("category_key").isNotNull())
            .groupBy("book_key", "category_key")
            .agg(F.count(F.lit(1)).cast("long").alias("facts"),
                 F.array_sort(F.collect_list("fact_id")).alias("fact_ids"),
                 F.min(measures).eqNullSafe(F.max(measures)).alias("same_measures"))
            .where(F.col("facts") > 1))


DUPLICATE_FACTS_SQL = """
SELECT book_key, category_key, COUNT(*) AS facts, list_sort(list(fact_id)) AS fact_ids,
       COUNT(DISTINCT (price_no_tax, tax, stock, number_of_reviews, rating)) = 1 AS same_measures
FROM fact_book WHERE book_key IS NOT NULL AND category_key IS NOT NULL
GROUP BY book_key, category_key HAVING COUNT(*) > 1
"""


def stale_star_measures(catalog_book: DataFrame, dim_book: DataFrame,
                        fact_book: DataFrame) -> DataFrame:
    """Facts whose copied measures differ from the catalogue book they came from."""
    book = catalog_book.select("book_id", *[F.col(m).alias(f"catalog_{m}") for m in MEASURES])
    matched = (fact_book.join(dim_book.select("book_key", "book_id"), "book_key")
               .join(book, "book_id"))
    changed = sum(F.when(~F.col(m).eqNullSafe(F.col(f"catalog_{m}")), 1).otherwise(0)
                  for m in MEASURES)
    return (matched.withColumn("changed", changed.cast("int")).where(F.col("changed") > 0)
            .select("fact_id", "book_id", F.col("price_no_tax").alias("star_price"),
                    F.col("catalog_price_no_tax").alias("catalog_price"),
                    F.col("stock").alias("star_stock"),
                    F.col("catalog_stock").alias("catalog_stock"), "changed"))


STALE_STAR_MEASURES_SQL = """
WITH m AS (
  SELECT f.fact_id, b.book_id, f.price_no_tax AS star_price, b.price_no_tax AS catalog_price,
         f.stock AS star_stock, b.stock AS catalog_stock,
         CAST((f.price_no_tax IS DISTINCT FROM b.price_no_tax)::INT
            + (f.tax IS DISTINCT FROM b.tax)::INT
            + (f.stock IS DISTINCT FROM b.stock)::INT
            + (f.number_of_reviews IS DISTINCT FROM b.number_of_reviews)::INT
            + (f.rating IS DISTINCT FROM b.rating)::INT AS INTEGER) AS changed
  FROM fact_book f JOIN dim_book d ON d.book_key = f.book_key
  JOIN catalog_book b ON b.book_id = d.book_id)
SELECT * FROM m WHERE changed > 0
"""


def catalog_star_reconciliation(catalog_category: DataFrame, catalog_book: DataFrame,
                                catalog_book_category: DataFrame, dim_category: DataFrame,
                                dim_book: DataFrame, fact_book: DataFrame) -> DataFrame:
    """Per catalogue category: pairs in the catalogue against facts in the star."""
    pairs = (catalog_book_category.select("book_id", "category_id").distinct()
             .join(catalog_book.select("book_id").distinct(), "book_id", "left_semi"))
    book_keys = dim_book.groupBy("book_id").agg(F.min("book_key").alias("book_key"))
    category_keys = dim_category.groupBy("category_id").agg(
        F.min("category_key").alias("category_key"))
    fact_pairs = fact_book.select("book_key", "category_key").distinct().withColumn(
        "_loaded", F.lit(1))
    catalog_side = (pairs.join(book_keys, "book_id", "left")
                    .join(category_keys, "category_id", "left")
                    .join(fact_pairs, ["book_key", "category_key"], "left")
                    .groupBy("category_id")
                    .agg(F.count(F.lit(1)).alias("catalog_pairs"),
                         F.sum(F.when(F.col("_loaded").isNull(), 1).otherwise(0))
                         .alias("missing")))
    per_key = (fact_book.groupBy("category_key", "book_key")
               .agg(F.count(F.lit(1)).alias("_facts")))
    star_side = (per_key.join(dim_category.select("category_key", "category_id"),
                              "category_key")
                 .groupBy("category_id")
                 .agg(F.sum("_facts").alias("star_facts"),
                      F.count(F.lit(1)).alias("star_pairs")))
    return (catalog_category.select("category_id", "name")
            .join(catalog_side, "category_id", "left")
            .join(star_side, "category_id", "left")
            .select("category_id", "name",
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c)
                      for c in ("catalog_pairs", "star_facts", "star_pairs", "missing")],
                    (F.coalesce("star_facts", F.lit(0)) - F.coalesce("star_pairs", F.lit(0)))
                    .cast("long").alias("repeats")))
