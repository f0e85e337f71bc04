"""Analyses of the scraped product-record feed, before and beside loading.

The feed is delivered at least once, so several analyses dedupe or count
distinct values.  Distinct counts group on (category, upc) first, which
combines map-side and keeps the hot catch-all category from landing whole
in one task.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType, TimestampType

from shelfwise.plans.clean import FEED_ORDER, TYPED_RECORDS_SQL, clean_products, reject_reason
from shelfwise.schemas import PRODUCT_RECORDS


def feed_books_per_category(records: DataFrame) -> DataFrame:
    """Exact distinct UPCs and rows per category name (rows with both present)."""
    listed = records.where(F.col("upc").isNotNull() & F.col("category_name").isNotNull())
    per_book = listed.groupBy("category_name", "upc").agg(F.count(F.lit(1)).alias("_n"))
    return (per_book.groupBy("category_name")
            .agg(F.count(F.lit(1)).cast("long").alias("books"),
                 F.sum("_n").cast("long").alias("rows")))


FEED_BOOKS_PER_CATEGORY_SQL = """
SELECT category_name, COUNT(DISTINCT upc) AS books, COUNT(*) AS rows
FROM product_records
WHERE upc IS NOT NULL AND category_name IS NOT NULL
GROUP BY category_name
"""


def approx_books_per_category(records: DataFrame, log_entries: int = 14) -> DataFrame:
    """Distinct UPCs per category from a theta sketch of ``2 ** log_entries`` entries.

    One pass for every category, large or small.  Sketches merge across tasks at a
    fixed size and are exact up to their number of entries.
    """
    listed = records.where(F.col("upc").isNotNull() & F.col("category_name").isNotNull())
    # Sketches skip empty strings, but an empty UPC counts as a value here.
    sketch = F.theta_sketch_agg(F.concat(F.lit("upc:"), "upc"), log_entries)
    return listed.groupBy("category_name").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.theta_sketch_estimate(sketch).cast("long").alias("books_estimate"))


def dedupe_feed_records(records: DataFrame) -> DataFrame:
    """One row per distinct record (every column equal, NULL equal to NULL) with its copies."""
    columns = PRODUCT_RECORDS.fieldNames()
    return (records.groupBy(*columns).agg(F.count(F.lit(1)).cast("long").alias("copies"))
            .select(*columns, "copies"))


DEDUPE_FEED_RECORDS_SQL = """
SELECT url, category_name, category_url, category_pos, page_no, item_pos, scraped_at, title,
       description, rating_word, upc, price_text, tax_text, availability, reviews_text,
       COUNT(*) AS copies
FROM product_records
GROUP BY ALL
"""


def feed_novelty_per_category(records: DataFrame, catalog_book: DataFrame) -> DataFrame:
    """Per category of cleaned records: rows, distinct books, and how many are known."""
    pairs = (clean_products(records).groupBy("category_name", "upc")
             .agg(F.count(F.lit(1)).alias("_n")))
    known = (catalog_book.where(F.col("upc").isNotNull()).select("upc").distinct()
             .withColumn("_known", F.lit(1)))
    return (pairs.join(known, "upc", "left")
            .groupBy("category_name")
            .agg(F.sum("_n").cast("long").alias("records"),
                 F.count(F.lit(1)).cast("long").alias("books"),
                 F.count("_known").cast("long").alias("known"))
            .withColumn("new", F.col("books") - F.col("known")))


def feed_price_history(records: DataFrame) -> DataFrame:
    """Per UPC of cleaned records: how price and stock moved from first to last record."""
    record = F.struct(*FEED_ORDER, "price_no_tax", "stock")
    moved = clean_products(records).groupBy("upc").agg(
        F.count(F.lit(1)).cast("long").alias("records"),
        F.count_distinct("price_no_tax").cast("long").alias("distinct_prices"),
        F.min(record).alias("first"), F.max(record).alias("last"))
    return moved.select("upc", "records", "distinct_prices",
                        *[F.col(f"{end}.{field}").alias(f"{end}_{name}") for end in ("first", "last")
                          for field, name in (("price_no_tax", "price"), ("stock", "stock"))],
                        F.col("first.scraped_at").alias("first_seen"), F.col("last.scraped_at").alias("last_seen"))


def ignored_price_changes(records: DataFrame, catalog_book: DataFrame) -> DataFrame:
    """Cleaned records of known books whose price differs from the stored one."""
    per_price = (clean_products(records).groupBy("upc", "price_no_tax")
                 .agg(F.count(F.lit(1)).cast("long").alias("records"),
                      F.min("scraped_at").alias("first_seen"),
                      F.max("scraped_at").alias("last_seen")))
    books = catalog_book.where(F.col("upc").isNotNull()).select(
        "book_id", "upc", F.col("price_no_tax").alias("catalog_price"))
    return (per_price.join(books, "upc")
            .where(F.col("catalog_price").isNull()
                   | (F.col("catalog_price") != F.col("price_no_tax")))
            .select("book_id", "upc", "catalog_price",
                    F.col("price_no_tax").alias("feed_price"),
                    "records", "first_seen", "last_seen"))


def case_variant_category_names(records: DataFrame, catalog_category: DataFrame) -> DataFrame:
    """Category names that differ only in letter case across the feed and the catalogue."""
    feed = (records.where(F.col("category_name").isNotNull())
            .groupBy(F.col("category_name").alias("name"))
            .agg(F.count(F.lit(1)).alias("_rows"))
            .withColumn("_catalog", F.lit(0)))
    catalog = (catalog_category.where(F.col("name").isNotNull()).select("name").distinct()
               .withColumn("_rows", F.lit(0).cast("long")).withColumn("_catalog", F.lit(1)))
    names = (feed.unionByName(catalog).groupBy("name")
             .agg(F.sum("_rows").alias("_rows"), F.max("_catalog").alias("_catalog")))
    return (names.groupBy(F.lower("name").alias("name_key"))
            .agg(F.array_sort(F.collect_list("name")).alias("names"),
                 F.sum("_catalog").cast("int").alias("in_catalog"),
                 F.sum("_rows").cast("long").alias("feed_rows"))
            .where(F.size("names") >= 2))


class FeedSchemaError(ValueError):
    """The feed does not have the expected record columns and types."""


def check_feed_schema(schema: StructType) -> None:
    """Raise :class:`FeedSchemaError` when a record column is missing or mistyped."""
    found = {f.name: f.dataType for f in schema.fields}
    problems = []
    for field in PRODUCT_RECORDS.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif found[field.name] != field.dataType:
            problems.append(f"column {field.name} is {found[field.name].simpleString()}, "
                            f"expected {field.dataType.simpleString()}")
    if problems:
        raise FeedSchemaError("; ".join(problems))


def check_part_schemas(spark: SparkSession, files: list[str]) -> None:
    """Raise :class:`FeedSchemaError` when a part file lacks a record column or has it mistyped.

    Spark takes a table's schema from one of its files and reads columns that another lacks as NULL, so
    every file's footer is read, by the executors.  No row is.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            problems = []
            for file in batch["file"]:
                source, path = fs.FileSystem.from_uri(file.replace("s3a://", "s3://", 1))
                footer = pq.ParquetFile(path, filesystem=source)
                physical = {c.path: c.physical_type for c in map(footer.schema.column, range(len(footer.schema)))}
                found = StructType([StructField(f.name, TimestampType() if physical.get(f.name) == "INT96"
                                                else from_arrow_type(f.type, prefer_timestamp_ntz=True))
                                    for f in footer.schema_arrow])
                try:
                    check_feed_schema(found)
                except FeedSchemaError as error:
                    problems.append((f"{file}: {error}",))
            yield pd.DataFrame(problems, columns=["problem"])

    parts = spark.createDataFrame([(f,) for f in files], "file string").repartition(min(len(files), 1000), "file")
    bad = [r.problem for r in parts.mapInPandas(run, "problem string").orderBy("problem").limit(5).collect()]
    if bad:
        raise FeedSchemaError("; ".join(bad))


def utc_day(ts):
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def validate_feed_schema(records: DataFrame) -> DataFrame:
    """Fail on a schema mismatch; otherwise count rows per UTC day by validity."""
    check_feed_schema(records.schema)
    columns = PRODUCT_RECORDS.fieldNames()
    valid = reject_reason(F.col("upc"), F.col("title"), F.col("availability"),
                          F.col("price_text"), F.col("tax_text"), F.col("reviews_text")).isNull()
    grouped = (records.select(*columns, valid.alias("_valid"))
               .groupBy(*columns, "_valid").agg(F.count(F.lit(1)).alias("_n")))
    return (grouped.groupBy(utc_day(F.col("scraped_at")).alias("day"))
            .agg(F.sum("_n").cast("long").alias("records"),
                 F.sum(F.when(F.col("_valid"), F.col("_n")).otherwise(0)).cast("long")
                 .alias("valid"),
                 F.sum(F.when(~F.col("_valid"), F.col("_n")).otherwise(0)).cast("long")
                 .alias("rejected"),
                 (F.sum("_n") - F.count(F.lit(1))).cast("long").alias("duplicate_rows")))


FEED_NOVELTY_PER_CATEGORY_SQL = "WITH " + TYPED_RECORDS_SQL + """
, clean AS (SELECT * FROM typed WHERE reason IS NULL)
SELECT category_name, COUNT(*) AS records, COUNT(DISTINCT upc) AS books,
       COUNT(DISTINCT CASE WHEN upc IN (SELECT upc FROM catalog_book WHERE upc IS NOT NULL)
                           THEN upc END) AS known,
       COUNT(DISTINCT upc)
         - COUNT(DISTINCT CASE WHEN upc IN (SELECT upc FROM catalog_book WHERE upc IS NOT NULL)
                               THEN upc END) AS new
FROM clean GROUP BY category_name
"""

IGNORED_PRICE_CHANGES_SQL = "WITH " + TYPED_RECORDS_SQL + """
, clean AS (SELECT * FROM typed WHERE reason IS NULL)
SELECT b.book_id, b.upc, b.price_no_tax AS catalog_price, c.price_no_tax AS feed_price,
       COUNT(*) AS records, MIN(c.scraped_at) AS first_seen, MAX(c.scraped_at) AS last_seen
FROM clean c JOIN catalog_book b ON b.upc = c.upc
WHERE b.price_no_tax IS NULL OR b.price_no_tax <> c.price_no_tax
GROUP BY b.book_id, b.upc, b.price_no_tax, c.price_no_tax
"""

CASE_VARIANT_CATEGORY_NAMES_SQL = """
WITH names AS (
  SELECT name, SUM(rows) AS rows, MAX(in_cat) AS in_cat FROM (
    SELECT category_name AS name, 1 AS rows, 0 AS in_cat FROM product_records
    WHERE category_name IS NOT NULL
    UNION ALL
    SELECT name, 0, 1 FROM catalog_category WHERE name IS NOT NULL) u
  GROUP BY name)
SELECT lower(name) AS name_key, list_sort(list(name)) AS names,
       CAST(SUM(in_cat) AS INTEGER) AS in_catalog, SUM(rows) AS feed_rows
FROM names GROUP BY lower(name) HAVING COUNT(*) >= 2
"""

VALIDATE_FEED_SCHEMA_SQL = "WITH " + TYPED_RECORDS_SQL + """

, per_day AS (
  SELECT CAST(timezone('UTC', scraped_at) AS DATE) AS day, COUNT(*) AS records,
         COUNT(*) FILTER (WHERE reason IS NULL) AS valid,
         COUNT(*) FILTER (WHERE reason IS NOT NULL) AS rejected
  FROM typed GROUP BY 1),
SELECT p.day, p.records, p.valid, p.rejected, d.duplicate_rows
FROM per_day p JOIN (
  SELECT CAST(timezone('UTC', scraped_at) AS DATE) AS day, SUM(n) - COUNT(*) AS duplicate_rows
  FROM (SELECT url, category_name, category_url, category_pos, page_no, item_pos, scraped_at,
               title, description, rating_word, upc, price_text, tax_text, availability,
               reviews_text, COUNT(*) AS n
        FROM product_records GROUP BY ALL) c
  GROUP BY 1) d ON d.day = p.day
"""


def feed_late_records(deliveries: DataFrame) -> DataFrame:
    """Deliveries per category and whole days between scrape and arrival, one day or more."""
    micros = F.unix_micros("delivered_at") - F.unix_micros("scraped_at")
    days = F.floor(micros / F.lit(86_400_000_000).cast("decimal(20,0)")).cast("int")
    return (deliveries.withColumn("delay_days", days).where(F.col("delay_days") >= 1)
            .groupBy("category_name", "delay_days").agg(F.count(F.lit(1)).alias("records")))


# Reference SQL (DuckDB dialect, UTC session) of late deliveries.
FEED_LATE_RECORDS_SQL = """
SELECT category_name, CAST((epoch_us(delivered_at) - epoch_us(scraped_at)) // 86400000000 AS INT) AS delay_days,
       COUNT(*) AS records
FROM feed_deliveries WHERE epoch_us(delivered_at) - epoch_us(scraped_at) >= 86400000000 GROUP BY 1, 2
"""


def category_stock_over_time(records: DataFrame) -> DataFrame:
    """Books and stock value per category at the end of every UTC day, by each book's latest record.

    A book belongs to a category from its first record there on.  Every change of a book is one
    row with the difference it makes to its categories, so no book is repeated for days on which
    nothing happens.
    """
    day = F.date_from_unix_date(F.expr("unix_micros(scraped_at) div 86400000000").cast("int"))
    offers = clean_products(records).withColumn("day", day)
    latest = offers.groupBy("upc", "day").agg(
        F.max(F.struct(*FEED_ORDER, "price_no_tax", "tax", "stock")).alias("last"))
    value = ((F.col("last.price_no_tax") + F.col("last.tax")) * F.col("last.stock")).cast("decimal(38,2)")
    periods = latest.select("upc", "day", value.alias("value"), F.lead("day").over(
        Window.partitionBy("upc").orderBy("day")).alias("until"))
    listed = offers.groupBy("category_name", "upc").agg(F.min("day").alias("since"))
    # A period counts from the day the book is listed, and is taken back when the next one begins.
    held = listed.join(periods, "upc").where("until IS NULL OR until > since")
    begins = F.struct(F.greatest("day", "since").alias("day"), F.col("value"),
                      F.when(F.col("day") <= F.col("since"), 1).otherwise(0).alias("books"))
    ends = F.struct(F.col("until").alias("day"), (-F.col("value")).cast("decimal(38,2)").alias("value"),
                    F.lit(0).alias("books"))
    changes = held.select("category_name", F.inline(F.array(begins, ends))).where("day IS NOT NULL")
    last_day = offers.agg(F.max("day")).scalar()
    quiet = listed.groupBy("category_name").agg(F.min("since").alias("since")).select(
        "category_name", F.explode(F.sequence("since", last_day)).alias("day"),
        F.lit(0).cast("decimal(38,2)").alias("value"), F.lit(0).alias("books"))
    daily = changes.unionByName(quiet).groupBy("category_name", "day").agg(
        F.sum("books").alias("books"), F.sum("value").alias("value"))
    so_far = Window.partitionBy("category_name").orderBy("day")
    return daily.select("category_name", "day", F.sum("books").over(so_far).alias("books"),
                        F.sum("value").over(so_far).cast("decimal(38,2)").alias("stock_value"))


# Reference SQL (DuckDB dialect, UTC session) of the stock value by day.
CATEGORY_STOCK_OVER_TIME_SQL = "WITH " + TYPED_RECORDS_SQL + """
, clean AS (SELECT *, CAST(timezone('UTC', scraped_at) AS DATE) AS seen FROM typed WHERE reason IS NULL),
days AS (SELECT CAST(unnest(generate_series(MIN(seen), MAX(seen), INTERVAL 1 DAY)) AS DATE) AS day FROM clean),
latest AS (SELECT day, upc, (price_no_tax + tax) * stock AS value FROM days JOIN clean ON seen <= day
           QUALIFY row_number() OVER (PARTITION BY day, upc ORDER BY scraped_at DESC, category_pos DESC, page_no DESC,
                                      item_pos DESC, price_no_tax DESC, tax DESC, stock DESC) = 1),
listed AS (SELECT category_name, upc, MIN(seen) AS since FROM clean GROUP BY ALL)
SELECT category_name, day, COUNT(*) AS books, SUM(value) AS stock_value
FROM listed JOIN latest USING (upc) WHERE day >= since GROUP BY ALL
"""
