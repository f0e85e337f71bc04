"""Cleaning scraped product records into typed book records, with quarantine.

One narrow pass types every record and names the first reason, if any, that
keeps it out of the catalogue.  Valid records and rejects are two filters of
the same pass, so each record lands in exactly one of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions.parsing import (price_amount, price_is_bad, rating_from_word,
                                         review_count, review_count_is_bad,
                                         stock_from_availability, stock_overflows)
from shelfwise.schemas import CLEAN_RECORD

# Order in which records are read: the first record of a key wins.
FEED_ORDER = ["scraped_at", "category_pos", "page_no", "item_pos"]

# Reject reasons in the order they are checked; the first that applies is kept.
REASONS = ["missing_upc", "missing_title", "missing_availability", "missing_price",
           "missing_tax", "missing_reviews", "bad_price", "bad_tax", "bad_reviews",
           "stock_overflow"]


def reject_reason(upc: Column, title: Column, availability: Column, price_text: Column,
                  tax_text: Column, reviews_text: Column) -> Column:
    """The first reason a record cannot be converted, or NULL when it can."""
    checks = [
        (upc.isNull(), "missing_upc"),
        (title.isNull(), "missing_title"),
        (availability.isNull(), "missing_availability"),
        (price_text.isNull(), "missing_price"),
        (tax_text.isNull(), "missing_tax"),
        (reviews_text.isNull(), "missing_reviews"),
        (price_is_bad(price_text), "bad_price"),
        (price_is_bad(tax_text), "bad_tax"),
        (review_count_is_bad(reviews_text), "bad_reviews"),
        (stock_overflows(availability), "stock_overflow"),
    ]
    reason = F.when(checks[0][0], F.lit(checks[0][1]))
    for condition, name in checks[1:]:
        reason = reason.when(condition, F.lit(name))
    return reason


def typed_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every record with its typed fields and ``reason`` (NULL for a valid record).

    ``keep`` names extra input columns to carry through unchanged.
    """
    return records.select(
        *keep, "url", "category_name", "category_url", "category_pos", "page_no", "item_pos",
        "scraped_at", "upc", "title", "description",
        price_amount(F.col("price_text")).alias("price_no_tax"),
        price_amount(F.col("tax_text")).alias("tax"),
        "availability",
        stock_from_availability(F.col("availability")).alias("stock"),
        review_count(F.col("reviews_text")).alias("number_of_reviews"),
        rating_from_word(F.col("rating_word")).alias("rating"),
        reject_reason(F.col("upc"), F.col("title"), F.col("availability"),
                      F.col("price_text"), F.col("tax_text"), F.col("reviews_text"))
        .alias("reason"))


def clean_products(records: DataFrame) -> DataFrame:
    """Records that convert, typed; repeated records stay repeated."""
    return (typed_records(records).where(F.col("reason").isNull())
            .select(*CLEAN_RECORD.fieldNames()))


def reject_bad_records(records: DataFrame) -> DataFrame:
    """Records that do not convert, with the first reason that applies."""
    return (typed_records(records).where(F.col("reason").isNotNull())
            .select("url", "scraped_at", "upc", "reason"))


def write_split(records: DataFrame, folder: str, keep: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """Type every record once and write it to ``folder``; returns valid records and rejects from there.

    Rejects are ``url`` and ``reason``.  The two lie in folders of their own, ``valid=true`` and ``valid=false``.
    """
    typed = typed_records(records, keep)
    typed.withColumn("valid", F.col("reason").isNull()).write.partitionBy("valid").parquet(folder)
    schema = typed.schema.add("valid", "boolean")
    stored = records.sparkSession.read.schema(schema).parquet(folder)
    return (stored.where("valid").select(*keep, *CLEAN_RECORD.fieldNames()),
            stored.where("not valid").select("url", "reason"))


def reject_reason_summary(records: DataFrame) -> DataFrame:
    """Rejected records per category and reason, with distinct URLs."""
    typed = typed_records(records).where(F.col("reason").isNotNull())
    return (typed.groupBy("category_name", "reason")
            .agg(F.count(F.lit(1)).cast("long").alias("records"),
                 F.count_distinct("url").cast("long").alias("distinct_urls")))


# -- text mappings seen in the feed ---------------------------------------------
def parse_rating_words(records: DataFrame) -> DataFrame:
    return (records.where(F.col("rating_word").isNotNull())
            .groupBy("rating_word").agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
            .select("rating_word", rating_from_word(F.col("rating_word")).alias("rating"),
                    "occurrences"))


def parse_stock_texts(records: DataFrame) -> DataFrame:
    return (records.where(F.col("availability").isNotNull())
            .groupBy("availability").agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
            .select("availability",
                    stock_from_availability(F.col("availability")).alias("stock"),
                    "occurrences"))


def parse_price_texts(records: DataFrame) -> DataFrame:
    texts = (records.select(F.explode(F.array("price_text", "tax_text")).alias("text"))
             .where(F.col("text").isNotNull()))
    return (texts.groupBy("text").agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
            .select("text", price_amount(F.col("text")).alias("amount"), "occurrences"))


def parse_review_counts(records: DataFrame) -> DataFrame:
    return (records.where(F.col("reviews_text").isNotNull())
            .groupBy("reviews_text").agg(F.count(F.lit(1)).cast("long").alias("occurrences"))
            .select("reviews_text", review_count(F.col("reviews_text")).alias("number_of_reviews"),
                    "occurrences"))


# Reference SQL (DuckDB dialect) for the typing pass, used to test the jobs above.
TYPED_RECORDS_SQL = r"""
typed_base AS (
  SELECT *,
         regexp_replace(price_text, '[^0-9.]', '', 'g') AS p_kept,
         regexp_replace(tax_text, '[^0-9.]', '', 'g') AS t_kept,
         regexp_extract(availability, '\((\d+) available\)', 1) AS s_digits,
         regexp_replace(reviews_text, '^\s+|\s+$', '', 'g') AS r_core
  FROM product_records),
typed AS (
  SELECT url, category_name, category_url, category_pos, page_no, item_pos, scraped_at,
         upc, title, description,
         CASE WHEN p_kept = '' THEN CAST(0 AS DECIMAL(18,2))
              ELSE TRY_CAST(p_kept AS DECIMAL(18,2)) END AS price_no_tax,
         CASE WHEN t_kept = '' THEN CAST(0 AS DECIMAL(18,2))
              ELSE TRY_CAST(t_kept AS DECIMAL(18,2)) END AS tax,
         availability,
         CASE WHEN s_digits = '' THEN 0 ELSE TRY_CAST(s_digits AS INTEGER) END AS stock,
         CASE WHEN regexp_full_match(r_core, '[+-]?[0-9]+')
              THEN TRY_CAST(r_core AS INTEGER) END AS number_of_reviews,
         CASE rating_word WHEN 'One' THEN 1 WHEN 'Two' THEN 2 WHEN 'Three' THEN 3
              WHEN 'Four' THEN 4 WHEN 'Five' THEN 5 END AS rating,
         CASE WHEN upc IS NULL THEN 'missing_upc'
              WHEN title IS NULL THEN 'missing_title'
              WHEN availability IS NULL THEN 'missing_availability'
              WHEN price_text IS NULL THEN 'missing_price'
              WHEN tax_text IS NULL THEN 'missing_tax'
              WHEN reviews_text IS NULL THEN 'missing_reviews'
              WHEN length(p_kept) - length(replace(p_kept, '.', '')) > 1 OR p_kept = '.'
                   OR (p_kept <> '' AND TRY_CAST(p_kept AS DECIMAL(18,2)) IS NULL) THEN 'bad_price'
              WHEN length(t_kept) - length(replace(t_kept, '.', '')) > 1 OR t_kept = '.'
                   OR (t_kept <> '' AND TRY_CAST(t_kept AS DECIMAL(18,2)) IS NULL) THEN 'bad_tax'
              WHEN NOT regexp_full_match(r_core, '[+-]?[0-9]+')
                   OR TRY_CAST(r_core AS INTEGER) IS NULL THEN 'bad_reviews'
              WHEN s_digits <> '' AND TRY_CAST(s_digits AS INTEGER) IS NULL THEN 'stock_overflow'
         END AS reason
  FROM typed_base)
"""

CLEAN_PRODUCTS_SQL = "WITH " + TYPED_RECORDS_SQL + """
SELECT url, category_name, category_url, category_pos, page_no, item_pos, scraped_at, upc,
       title, description, price_no_tax, tax, availability, stock, number_of_reviews, rating
FROM typed WHERE reason IS NULL
"""

REJECT_BAD_RECORDS_SQL = "WITH " + TYPED_RECORDS_SQL + """
SELECT url, scraped_at, upc, reason FROM typed WHERE reason IS NOT NULL
"""

REJECT_REASON_SUMMARY_SQL = "WITH " + TYPED_RECORDS_SQL + """
SELECT category_name, reason, COUNT(*) AS records, COUNT(DISTINCT url) AS distinct_urls
FROM typed WHERE reason IS NOT NULL GROUP BY category_name, reason
"""

PARSE_RATING_WORDS_SQL = """
SELECT rating_word,
       CASE rating_word WHEN 'One' THEN 1 WHEN 'Two' THEN 2 WHEN 'Three' THEN 3
            WHEN 'Four' THEN 4 WHEN 'Five' THEN 5 END AS rating,
       COUNT(*) AS occurrences
FROM product_records WHERE rating_word IS NOT NULL GROUP BY rating_word
"""

PARSE_STOCK_TEXTS_SQL = r"""
SELECT availability,
       CASE WHEN regexp_extract(availability, '\((\d+) available\)', 1) = '' THEN 0
            ELSE TRY_CAST(regexp_extract(availability, '\((\d+) available\)', 1) AS INTEGER)
       END AS stock,
       COUNT(*) AS occurrences
FROM product_records WHERE availability IS NOT NULL GROUP BY availability
"""

PARSE_PRICE_TEXTS_SQL = r"""
WITH t AS (SELECT price_text AS text FROM product_records
           UNION ALL SELECT tax_text FROM product_records),
k AS (SELECT text, regexp_replace(text, '[^0-9.]', '', 'g') AS kept FROM t WHERE text IS NOT NULL)
SELECT text,
       CASE WHEN length(kept) - length(replace(kept, '.', '')) > 1 OR kept = '.' THEN NULL
            WHEN kept = '' THEN CAST(0 AS DECIMAL(18,2))
            ELSE TRY_CAST(kept AS DECIMAL(18,2)) END AS amount,
       COUNT(*) AS occurrences
FROM k GROUP BY text, kept
"""

PARSE_REVIEW_COUNTS_SQL = r"""
WITH k AS (SELECT reviews_text, regexp_replace(reviews_text, '^\s+|\s+$', '', 'g') AS core
           FROM product_records WHERE reviews_text IS NOT NULL)
SELECT reviews_text,
       CASE WHEN regexp_full_match(core, '[+-]?[0-9]+') THEN TRY_CAST(core AS INTEGER) END
         AS number_of_reviews,
       COUNT(*) AS occurrences
FROM k GROUP BY reviews_text, core
"""
