"""Streaming jobs over the product-record feed.

Distinct counts are not a streaming aggregate, so the state kept is one row
per (group, upc) with its running row count.  Each micro-batch emits the
keys it changed (update mode) to an exactly-once folder sink; the result is
the latest count of every key, rolled up per group.  State lives in the
query's checkpoint, so a restart resumes from the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from shelfwise.operators.keys import assign_dense_keys
from shelfwise.plans.clean import FEED_ORDER, clean_products, typed_records
from shelfwise.schemas import BOOK
from shelfwise.session import checkpoint_dir
from shelfwise.streaming.sinks import BATCH_COLUMN, read_batches, run_available, write_batch

BOOK_COUNTS = StructType([StructField("category_name", StringType()),
                          StructField("upc", StringType()), StructField("rows", LongType())])
HOURLY_COUNTS = StructType([StructField("category_name", StringType()),
                            StructField("window_start", TimestampType()),
                            StructField("upc", StringType()), StructField("rows", LongType())])


def _latest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Latest running count per key: counts only grow, so the largest is the latest."""
    return rows.groupBy(*keys).agg(F.max("rows").alias("rows"))


# -- distinct books per category -------------------------------------------------------
def start_books_per_category(records: DataFrame, out: str, checkpoint: str):
    """Keep, per category, the set of upcs seen with their row counts."""
    counts = (records.where(F.col("upc").isNotNull() & F.col("category_name").isNotNull())
              .groupBy("category_name", "upc").agg(F.count(F.lit(1)).alias("rows")))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id)))
    return run_available(writer, checkpoint)


def books_per_category_result(spark: SparkSession, out: str) -> DataFrame:
    latest = _latest(read_batches(spark, out, BOOK_COUNTS), ["category_name", "upc"])
    return latest.groupBy("category_name").agg(
        F.count(F.lit(1)).cast("long").alias("books"), F.sum("rows").cast("long").alias("rows"))


# -- records per category per hour -----------------------------------------------------
def start_hourly_category_counts(records: DataFrame, out: str, checkpoint: str):
    """Rows per category, hour of scrape time and upc; late rows update their own hour.

    No watermark: a row counts in its window however late it arrives, so the
    state keeps one entry per (hour, category, upc) seen.
    """
    counts = (records.groupBy(F.window("scraped_at", "1 hour").start.alias("window_start"),
                              "category_name", "upc")
              .agg(F.count(F.lit(1)).alias("rows")))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, batch_id: write_batch(df, out, batch_id)))
    return run_available(writer, checkpoint)


def hourly_category_counts_result(spark: SparkSession, out: str) -> DataFrame:
    latest = _latest(read_batches(spark, out, HOURLY_COUNTS),
                     ["category_name", "window_start", "upc"])
    return latest.groupBy("category_name", "window_start").agg(
        F.sum("rows").cast("long").alias("records"),
        F.count("upc").cast("long").alias("books"))


# -- keeping the book catalogue current ------------------------------------------------
_ORDER_FIELDS = [f"_order_{c}" for c in FEED_ORDER]
_FIELDS = [c for c in BOOK.fieldNames() if c not in ("book_id", "upc")]
BOOK_LOG = StructType(BOOK.fields + [StructField(c, t, True) for c, t in zip(
    _ORDER_FIELDS, (TimestampType(), IntegerType(), IntegerType(), IntegerType()))])
REJECT_LOG = StructType([StructField("url", StringType()), StructField("reason", StringType())])
# Ids set apart for each micro-batch, so that a batch needs no look at earlier ones.
IDS_PER_BATCH = 1 << 32


def first_records(records: DataFrame) -> DataFrame:
    """Per upc its earliest record in feed order so far; on a stream, the state is one record per upc."""
    order = [F.col(c).alias(o) for c, o in zip(FEED_ORDER, _ORDER_FIELDS)]
    return (clean_products(records).groupBy("upc").agg(F.min(F.struct(*order, *_FIELDS)).alias("_first"))
            .select("upc", "_first.*"))


def write_first_records(changed: DataFrame, batch_id: int, catalog_book: DataFrame, books_out: str) -> None:
    """Log the books that a micro-batch brought or changed, each with an id of this batch.

    Only upcs of the batch are looked at.  A book keeps the id of its first entry, so those of later
    entries go unused.  Replaying a batch after a failure writes the same rows again.
    """
    checkpoint_dir(changed.sparkSession)
    # Later steps read the batch more than once; its state is to be updated only once.
    changed = changed.checkpoint(eager=True)
    known = catalog_book.where(F.col("upc").isNotNull()).select("upc")
    largest = F.coalesce(catalog_book.agg(F.max("book_id")).scalar(), F.lit(0))
    keyed = assign_dense_keys(changed.join(known, "upc", "left_anti"), "book_id", [*_ORDER_FIELDS, "upc"],
                              start_after=largest + F.lit(batch_id * IDS_PER_BATCH))
    write_batch(keyed.select(*BOOK_LOG.fieldNames()), books_out, batch_id)


def start_record_ingest(records: DataFrame, catalog_book: DataFrame, books_out: str,
                        rejects_out: str, checkpoint: str):
    """Log rejects and new books as the feed arrives.  The first record of every upc is kept in keyed state."""
    run_available(typed_records(records).where("reason IS NOT NULL").select("url", "reason").writeStream
                  .foreachBatch(lambda df, batch_id: write_batch(df, rejects_out, batch_id)), f"{checkpoint}/rejects")
    writer = first_records(records).writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_first_records(df, batch_id, catalog_book, books_out))
    return run_available(writer, f"{checkpoint}/books")


def record_ingest_result(spark: SparkSession, catalog_book: DataFrame,
                         books_out: str) -> DataFrame:
    """The catalogue's books plus each new book: its first id, and the fields of its earliest record."""
    log = read_batches(spark, books_out, BOOK_LOG)
    new = log.groupBy("upc").agg(F.min("book_id").alias("book_id"),
                                 F.min(F.struct(*_ORDER_FIELDS, *_FIELDS)).alias("_first"))
    return catalog_book.select(*BOOK.fieldNames()).unionByName(
        new.select("book_id", "upc", *[f"_first.{c}" for c in _FIELDS]))


__all__ = ["BATCH_COLUMN", "books_per_category_result", "hourly_category_counts_result",
           "record_ingest_result", "start_books_per_category", "start_hourly_category_counts",
           "start_record_ingest", "write_first_records"]


# Reference SQL (DuckDB dialect, UTC session) of the final hourly counts.
HOURLY_CATEGORY_COUNTS_SQL = """
SELECT category_name, date_trunc('hour', scraped_at) AS window_start,
       COUNT(*) AS records, COUNT(DISTINCT upc) AS books
FROM product_records GROUP BY 1, 2
"""
