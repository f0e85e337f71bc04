"""Explicit schemas of every table the jobs read or write.

Money is DECIMAL(18,2); surrogate and natural ids are BIGINT; counts are INT.
Reading with a declared schema avoids inference and keeps decimal scales
stable across writes and reads.
"""

from pyspark.sql.types import (BinaryType, DecimalType, IntegerType, LongType,
                               StringType, StructField, StructType, TimestampType)

MONEY = DecimalType(18, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


CRAWL_PAGES = _schema(
    ("page_id", LongType()), ("url", StringType()), ("fetched_at", TimestampType()),
    ("http_status", IntegerType()), ("content_type", StringType()), ("body", BinaryType()))

PRODUCT_RECORDS = _schema(
    ("url", StringType()), ("category_name", StringType()), ("category_url", StringType()),
    ("category_pos", IntegerType()), ("page_no", IntegerType()), ("item_pos", IntegerType()),
    ("scraped_at", TimestampType()), ("title", StringType()), ("description", StringType()),
    ("rating_word", StringType()), ("upc", StringType()), ("price_text", StringType()),
    ("tax_text", StringType()), ("availability", StringType()), ("reviews_text", StringType()))

FEED_DELIVERIES = _schema(
    ("delivery_id", LongType()), ("url", StringType()), ("category_name", StringType()),
    ("scraped_at", TimestampType()), ("delivered_at", TimestampType()))

CATEGORY = _schema(("category_id", LongType()), ("name", StringType()), ("url", StringType()))

BOOK = _schema(
    ("book_id", LongType()), ("upc", StringType()), ("title", StringType()),
    ("description", StringType()), ("price_no_tax", MONEY), ("tax", MONEY),
    ("availability", StringType()), ("stock", IntegerType()),
    ("number_of_reviews", IntegerType()), ("rating", IntegerType()))

BOOK_CATEGORY = _schema(("book_id", LongType()), ("category_id", LongType()))

DIM_CATEGORY = _schema(
    ("category_key", LongType()), ("category_id", LongType()), ("name", StringType()),
    ("url", StringType()))

DIM_BOOK = _schema(
    ("book_key", LongType()), ("book_id", LongType()), ("upc", StringType()),
    ("title", StringType()), ("description", StringType()))

FACT_BOOK = _schema(
    ("fact_id", LongType()), ("book_key", LongType()), ("category_key", LongType()),
    ("price_no_tax", MONEY), ("tax", MONEY), ("stock", IntegerType()),
    ("number_of_reviews", IntegerType()), ("rating", IntegerType()))

REJECTS = _schema(("url", StringType()), ("reason", StringType()))

CLEAN_RECORD = _schema(
    ("url", StringType()), ("category_name", StringType()), ("category_url", StringType()),
    ("category_pos", IntegerType()), ("page_no", IntegerType()), ("item_pos", IntegerType()),
    ("scraped_at", TimestampType()), ("upc", StringType()), ("title", StringType()),
    ("description", StringType()), ("price_no_tax", MONEY), ("tax", MONEY),
    ("availability", StringType()), ("stock", IntegerType()),
    ("number_of_reviews", IntegerType()), ("rating", IntegerType()))

# Table name -> schema, for the tables stored as ``<root>/<name>.parquet``.
TABLES = {
    "crawl_pages": CRAWL_PAGES,
    "product_records": PRODUCT_RECORDS,
    "feed_deliveries": FEED_DELIVERIES,
    "catalog_category": CATEGORY,
    "catalog_book": BOOK,
    "catalog_book_category": BOOK_CATEGORY,
    "dim_category": DIM_CATEGORY,
    "dim_book": DIM_BOOK,
    "fact_book": FACT_BOOK,
    "rejects": REJECTS,
}

__all__ = ["MONEY", "TABLES", "CRAWL_PAGES", "PRODUCT_RECORDS", "FEED_DELIVERIES", "CATEGORY", "BOOK",
           "BOOK_CATEGORY", "DIM_CATEGORY", "DIM_BOOK", "FACT_BOOK", "REJECTS", "CLEAN_RECORD"]
