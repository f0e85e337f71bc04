"""Extracting and cleaning product detail pages as fetches arrive on a stream.

Each micro-batch is parsed with the same column expressions as the batch
crawl jobs; good records and rejects go to two exactly-once folder sinks.
Every fetch is its own row, so the result does not depend on batching.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)

from shelfwise.plans.clean import typed_records
from shelfwise.plans.crawl import DETAIL, page_facts
from shelfwise.schemas import MONEY
from shelfwise.streaming.sinks import read_batches, run_available, write_batch

DETAIL_RECORD = StructType([
    StructField("page_id", LongType()), StructField("url", StringType()),
    StructField("fetched_at", TimestampType()), StructField("upc", StringType()),
    StructField("title", StringType()), StructField("price_no_tax", MONEY),
    StructField("tax", MONEY), StructField("stock", IntegerType()),
    StructField("number_of_reviews", IntegerType()), StructField("rating", IntegerType()),
    StructField("reason", StringType())])


def detail_records(fetches: DataFrame) -> DataFrame:
    """Every detail-page fetch as a cleaned record, or with the first reason it fails."""
    facts = page_facts(fetches).where(F.col("kind") == DETAIL)
    page_reason = (F.when(~F.col("ok"), F.lit("failed"))
                   .when(F.col("title").isNull(), F.lit("missing_h1"))
                   .when(~F.coalesce(F.col("has_rating"), F.lit(False))
                         | F.col("rating_word").isNull(), F.lit("missing_rating"))
                   .when(F.col("bad_row"), F.lit("bad_row")))
    as_records = facts.select(
        "page_id", "fetched_at", page_reason.alias("_page_reason"), "url",
        F.lit(None).cast("string").alias("category_name"),
        F.lit(None).cast("string").alias("category_url"),
        F.lit(None).cast("int").alias("category_pos"), F.lit(None).cast("int").alias("page_no"),
        F.lit(None).cast("int").alias("item_pos"), F.col("fetched_at").alias("scraped_at"),
        "title", "description", "rating_word", "upc", "price_text", "tax_text",
        "availability", "reviews_text")
    typed = typed_records(as_records, keep=("page_id", "fetched_at", "_page_reason"))
    reason = F.coalesce("_page_reason", "reason")
    good = reason.isNull()
    return typed.select(
        "page_id", "url", "fetched_at",
        *[F.when(good, F.col(c)).alias(c) for c in
          ("upc", "title", "price_no_tax", "tax", "stock", "number_of_reviews", "rating")],
        reason.alias("reason"))


def write_detail_batch(batch: DataFrame, batch_id: int, good_out: str, rejects_out: str) -> None:
    records = detail_records(batch).persist()
    write_batch(records.where(F.col("reason").isNull()), good_out, batch_id)
    write_batch(records.where(F.col("reason").isNotNull())
                .select("page_id", "url", "fetched_at", "reason"), rejects_out, batch_id)
    records.unpersist()


def start_detail_extraction(fetches: DataFrame, good_out: str, rejects_out: str,
                            checkpoint: str):
    writer = fetches.writeStream.foreachBatch(
        lambda df, batch_id: write_detail_batch(df, batch_id, good_out, rejects_out))
    return run_available(writer, checkpoint)


def detail_extraction_result(spark: SparkSession, good_out: str, rejects_out: str) -> DataFrame:
    good = read_batches(spark, good_out, DETAIL_RECORD).select(*DETAIL_RECORD.fieldNames())
    rejected = read_batches(spark, rejects_out, StructType(
        [DETAIL_RECORD[c] for c in ("page_id", "url", "fetched_at", "reason")]))
    return good.unionByName(rejected, allowMissingColumns=True).select(
        *DETAIL_RECORD.fieldNames())
