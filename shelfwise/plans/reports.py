"""Analytical reports over the star schema (dim_category, dim_book, fact_book).

Each report is a function from the star DataFrames to a result DataFrame.
Facts are reduced (aggregated, deduplicated or filtered to winners) before
they meet the dimensions, so joins see one row per group instead of one row
per fact, and no window ever has to hold a whole category.  Totals follow
the catalogue's arithmetic: price with tax = price_no_tax + tax, NULL when
either part is NULL; potential revenue = that total times stock.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.extremes import rank_within_group, rows_at_group_extreme


def total_price(prefix: str = "") -> Column:
    """price_no_tax + tax as DECIMAL(19,2); NULL if either part is NULL."""
    return F.col(f"{prefix}price_no_tax") + F.col(f"{prefix}tax")


def potential_revenue() -> Column:
    """(price_no_tax + tax) * stock as DECIMAL(30,2); NULL if any part is NULL."""
    return total_price() * F.col("stock")


def _mean_as_double(col: str) -> Column:
    """Exact decimal sum divided by the count, as a double; NULL for no values."""
    return F.try_divide(F.sum(col).cast("double"), F.count(col).cast("double"))


# --------------------------------------------------------------------------
def category_count(dim_category: DataFrame) -> DataFrame:
    """Number of categories in the star, empty ones included."""
    return dim_category.agg(F.count(F.lit(1)).cast("long").alias("num_categories"))


CATEGORY_COUNT_SQL = "SELECT COUNT(*) AS num_categories FROM dim_category"


def books_per_category(dim_category: DataFrame, fact_book: DataFrame) -> DataFrame:
    """Fact rows per category name, categories without facts at 0.

    Facts are counted, not books: a pair appended twice counts twice.
    """
    per_key = (fact_book.groupBy("category_key")
               .agg(F.count("book_key").alias("_facts")))
    return (dim_category.select("category_key", "name")
            .join(per_key, "category_key", "left")
            .groupBy("name")
            .agg(F.coalesce(F.sum("_facts"), F.lit(0)).cast("long").alias("num_books"))
            .orderBy(F.col("num_books").desc(), F.col("name").asc_nulls_last()))


def distinct_books_per_category(dim_category: DataFrame, fact_book: DataFrame) -> DataFrame:
    """Distinct books per category name, immune to facts appended twice."""
    pairs = (fact_book.where(F.col("book_key").isNotNull())
             .select("category_key", "book_key").distinct())
    return (dim_category.select("category_key", "name")
            .join(pairs, "category_key", "left")
            .groupBy("name")
            .agg(F.count_distinct("book_key").cast("long").alias("num_books"))
            .orderBy(F.col("num_books").desc(), F.col("name").asc_nulls_last()))


def most_expensive_title(dim_book: DataFrame, fact_book: DataFrame) -> DataFrame:
    """The title with the highest price with tax; a title with only NULL prices ranks first.

    Titles, not books, are compared.  Ties go to the smallest title.
    """
    per_book = (fact_book.groupBy("book_key")
                .agg(F.max(total_price()).alias("_max")))
    return (per_book.join(dim_book.select("book_key", "title"), "book_key")
            .groupBy("title").agg(F.max("_max").alias("max_price"))
            .orderBy(F.col("max_price").desc_nulls_first(), F.col("title").asc_nulls_last())
            .limit(1))


def _distinct_pairs(fact_book: DataFrame) -> DataFrame:
    return (fact_book.where(F.col("category_key").isNotNull())
            .select("book_key", "category_key").distinct())


def multi_category_titles(dim_book: DataFrame, fact_book: DataFrame) -> DataFrame:
    """Titles whose facts fall in more than one category; books sharing a title count together."""
    return (_distinct_pairs(fact_book)
            .join(dim_book.select("book_key", "title"), "book_key")
            .groupBy("title")
            .agg(F.count_distinct("category_key").cast("long").alias("category_count"))
            .where(F.col("category_count") > 1))


def multi_category_books(dim_book: DataFrame, fact_book: DataFrame) -> DataFrame:
    """Books, not titles, whose facts fall in more than one category."""
    per_book = (_distinct_pairs(fact_book).groupBy("book_key")
                .agg(F.count(F.lit(1)).cast("long").alias("category_count"))
                .where(F.col("category_count") > 1))
    return (per_book.join(dim_book.select("book_key", "title"), "book_key")
            .select("book_key", "title", "category_count"))


def _named(facts: DataFrame, dim_category: DataFrame, dim_book: DataFrame) -> DataFrame:
    """Attach category name and book title (inner joins on both dimensions)."""
    return (facts
            .join(dim_category.select("category_key", F.col("name").alias("category_name")),
                  "category_key")
            .join(dim_book.select("book_key", F.col("title").alias("book_title")), "book_key"))


def cheapest_per_category(dim_category: DataFrame, dim_book: DataFrame,
                          fact_book: DataFrame) -> DataFrame:
    """The cheapest books of each category by price with tax, every tie kept."""
    facts = fact_book.select("category_key", "book_key",
                             total_price().alias("total_price"))
    winners = rows_at_group_extreme(facts, "category_key", "total_price", largest=False)
    return (_named(winners, dim_category, dim_book)
            .select("category_name", "book_title", "total_price")
            .orderBy(F.col("category_name").asc_nulls_last(), F.col("total_price").asc(),
                     F.col("book_title").asc_nulls_last()))


def top_revenue_per_category(dim_category: DataFrame, dim_book: DataFrame,
                             fact_book: DataFrame) -> DataFrame:
    """Per category, the books that would earn most if all stock sold; every tie kept."""
    facts = fact_book.select("category_key", "book_key",
                             potential_revenue().alias("potential_revenue"))
    winners = rows_at_group_extreme(facts, "category_key", "potential_revenue", largest=True)
    return (_named(winners, dim_category, dim_book)
            .select("category_name", "book_title", "potential_revenue")
            .orderBy(F.col("category_name").asc_nulls_last(),
                     F.col("potential_revenue").desc(), F.col("book_title").asc_nulls_last()))


def potential_revenue_per_book_category(dim_category: DataFrame, dim_book: DataFrame,
                                        fact_book: DataFrame) -> DataFrame:
    """Potential revenue of every fact, ranked within its category (ties share a rank)."""
    in_star = fact_book.join(dim_category.select("category_key"), "category_key", "left_semi")
    facts = in_star.select("fact_id", "category_key", "book_key",
                           potential_revenue().alias("potential_revenue"))
    ranked = rank_within_group(facts, "category_key", "potential_revenue", "revenue_rank")
    return (_named(ranked, dim_category, dim_book)
            .select("fact_id", "category_name", "book_title", "potential_revenue",
                    "revenue_rank"))


POTENTIAL_REVENUE_PER_BOOK_CATEGORY_SQL = """
WITH f AS (
  SELECT fb.fact_id, fb.category_key, fb.book_key,
         (fb.price_no_tax + fb.tax) * fb.stock AS potential_revenue
  FROM fact_book fb JOIN dim_category dc ON dc.category_key = fb.category_key),
r AS (
  SELECT f.*, CASE WHEN potential_revenue IS NOT NULL THEN
         CAST(RANK() OVER (PARTITION BY category_key ORDER BY potential_revenue DESC) AS INTEGER)
         END AS revenue_rank
  FROM f)
SELECT r.fact_id, dc.name AS category_name, db.title AS book_title,
       r.potential_revenue, r.revenue_rank
FROM r JOIN dim_category dc ON dc.category_key = r.category_key
JOIN dim_book db ON db.book_key = r.book_key
"""


def price_vs_category_avg(dim_category: DataFrame, dim_book: DataFrame,
                          fact_book: DataFrame) -> DataFrame:
    """Each fact's price with tax against the unrounded mean of its category.

    The mean covers the facts that join both dimensions, repeats included.
    It is an aggregate joined back on category_key (one row per category),
    so a large category never has to fit in one window partition.
    """
    facts = fact_book.select("category_key", "book_key", total_price().alias("book_price"))
    joined = _named(facts, dim_category, dim_book)
    means = joined.groupBy("category_key").agg(
        _mean_as_double("book_price").alias("avg_category_price"))
    return (joined.join(means, "category_key")
            .select("category_name", "book_title", "book_price", "avg_category_price",
                    (F.col("book_price").cast("double") - F.col("avg_category_price"))
                    .alias("price_difference"))
            .orderBy(F.col("category_name").asc_nulls_last(),
                     F.col("book_title").asc_nulls_last(), F.col("book_price").asc_nulls_last()))


def category_price_stats(dim_category: DataFrame, fact_book: DataFrame) -> DataFrame:
    """Per category: facts, distinct books, lowest, highest and mean price with tax."""
    stats = (fact_book.select("category_key", "book_key", total_price().alias("_total"))
             .groupBy("category_key")
             .agg(F.count(F.lit(1)).alias("facts"),
                  F.count_distinct("book_key").alias("distinct_books"),
                  F.min("_total").alias("min_price"),
                  F.max("_total").alias("max_price"),
                  _mean_as_double("_total").alias("avg_price")))
    return (dim_category.select("category_key", F.col("name").alias("category_name"))
            .join(stats, "category_key", "left")
            .select("category_key", "category_name",
                    F.coalesce("facts", F.lit(0)).cast("long").alias("facts"),
                    F.coalesce("distinct_books", F.lit(0)).cast("long").alias("distinct_books"),
                    "min_price", "max_price", "avg_price"))


CATEGORY_PRICE_STATS_SQL = """
SELECT dc.category_key, dc.name AS category_name,
       COUNT(fb.fact_id) AS facts,
       COUNT(DISTINCT fb.book_key) AS distinct_books,
       MIN(fb.price_no_tax + fb.tax) AS min_price,
       MAX(fb.price_no_tax + fb.tax) AS max_price,
       CAST(SUM(fb.price_no_tax + fb.tax) AS DOUBLE) / COUNT(fb.price_no_tax + fb.tax) AS avg_price
FROM dim_category dc LEFT JOIN fact_book fb ON dc.category_key = fb.category_key
GROUP BY dc.category_key, dc.name
"""


def approx_price_median_per_category(dim_category: DataFrame, fact_book: DataFrame,
                                     accuracy: int = 10000) -> DataFrame:
    """Approximate lower median of price with tax per category, from a mergeable sketch.

    ``percentile_approx`` keeps a quantile summary per task and merges them,
    so the cost does not depend on how large a category grows.  With the
    default accuracy the returned value's rank is within n/accuracy of the
    median rank; small categories get the exact lower median.
    """
    priced = (fact_book.select("category_key", total_price().alias("_total"))
              .where(F.col("_total").isNotNull()))
    stats = priced.groupBy("category_key").agg(
        F.count(F.lit(1)).cast("long").alias("priced_facts"),
        F.percentile_approx("_total", 0.5, accuracy).cast("decimal(19,2)").alias("median_price"))
    return (dim_category.select("category_key", F.col("name").alias("category_name"))
            .join(stats, "category_key")
            .select("category_key", "category_name", "priced_facts", "median_price"))


def star_reports(dim_category: DataFrame, dim_book: DataFrame,
                 fact_book: DataFrame) -> DataFrame:
    """The seven fixed answers of the report script, in sequence, as one table.

    One row per answer row: ``question`` (1-7), ``position`` inside that answer
    and the answer row as JSON text.
    """
    answers = [
        category_count(dim_category),
        books_per_category(dim_category, fact_book),
        most_expensive_title(dim_book, fact_book),
        multi_category_titles(dim_book, fact_book).orderBy("title"),
        cheapest_per_category(dim_category, dim_book, fact_book),
        price_vs_category_avg(dim_category, dim_book, fact_book),
        top_revenue_per_category(dim_category, dim_book, fact_book),
    ]
    parts = []
    for question, answer in enumerate(answers, start=1):
        row = F.to_json(F.struct(*answer.columns))
        parts.append(answer.select(row.alias("answer"))
                     .withColumn("position", F.monotonically_increasing_id())
                     .select(F.lit(question).alias("question"), "position", "answer"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def price_band_counts_per_category(dim_category: DataFrame, fact_book: DataFrame) -> DataFrame:
    """Facts per category in bands of price with tax, each 10.00 wide; unknown prices apart."""
    band = (F.floor((F.col("price_no_tax") + F.col("tax")) / 10) * 10).cast("long")
    counts = fact_book.groupBy("category_key", band.alias("band_start")).agg(
        F.count(F.lit(1)).alias("facts"))
    names = dim_category.select("category_key", F.col("name").alias("category_name"))
    return names.join(counts, "category_key").select("category_key", "category_name", "band_start", "facts")


def stock_value_per_category(dim_category: DataFrame, fact_book: DataFrame) -> DataFrame:
    """Value of the stock per category, each book once, by its fact loaded last."""
    value = (F.col("price_no_tax") + F.col("tax")) * F.col("stock")
    latest = fact_book.groupBy("category_key", "book_key").agg(
        F.max(F.struct("fact_id", value.alias("value")))["value"].alias("value"))
    totals = latest.groupBy("category_key").agg(F.count("book_key").alias("books"),
                                                F.sum("value").alias("value"))
    return dim_category.join(totals, "category_key", "left").select(
        "category_key", F.col("name").alias("category_name"), F.coalesce("books", F.lit(0)).cast("long").alias("books"),
        F.coalesce("value", F.lit(0)).cast("decimal(38,2)").alias("stock_value"))


# Reference SQL (DuckDB dialect) of the price bands and stock values.
PRICE_BAND_COUNTS_PER_CATEGORY_SQL = """
SELECT d.category_key, d.name AS category_name,
       CAST(FLOOR(CAST(f.price_no_tax + f.tax AS DECIMAL(18, 2)) / 10) * 10 AS BIGINT) AS band_start, COUNT(*) AS facts
FROM dim_category d JOIN fact_book f USING (category_key) GROUP BY 1, 2, 3
"""
STOCK_VALUE_PER_CATEGORY_SQL = """
WITH latest AS (SELECT * FROM fact_book
                QUALIFY row_number() OVER (PARTITION BY category_key, book_key ORDER BY fact_id DESC) = 1)
SELECT d.category_key, d.name AS category_name, COUNT(l.book_key) AS books,
       COALESCE(SUM((l.price_no_tax + l.tax) * l.stock), 0) AS stock_value
FROM dim_category d LEFT JOIN latest l USING (category_key) GROUP BY 1, 2
"""


def category_rating_totals(dim_category: DataFrame, dim_book: DataFrame, fact_book: DataFrame) -> DataFrame:
    """Books, stock, reviews and mean price by category and rating, with subtotals.

    ``level`` tells what a row is grouped by: ``category_rating``, ``category`` (every category,
    also those without books), ``rating`` or ``all``.  A book has the measures of its fact loaded
    last everywhere, and counts once in each row, so categories may add up to more than ``all``.
    """
    facts = (fact_book.join(dim_book.select("book_key"), "book_key", "left_semi")
             .join(dim_category.select("category_key"), "category_key", "left_semi"))
    measures = F.struct("fact_id", "rating", "stock", "number_of_reviews",
                        (F.col("price_no_tax") + F.col("tax")).alias("price"))
    books = facts.groupBy("book_key").agg(F.max(measures).alias("m")).select(
        "book_key", "m.rating", "m.stock", "m.number_of_reviews", "m.price")
    sums = [F.count("book_key").alias("books"), F.sum("stock").alias("stock"),
            F.sum("number_of_reviews").alias("reviews"), F.sum("price").alias("total"), F.count("price").alias("priced")]
    # A book has one rating, so the rows above a rating are sums of its rows.
    added = [F.sum(c).alias(c) for c in ("books", "stock", "reviews", "total", "priced")]
    listed = facts.select("category_key", "book_key").distinct().join(books, "book_key")
    by_both = listed.groupBy("category_key", "rating").agg(*sums)
    by_rating = books.groupBy("rating").agg(*sums)
    names = dim_category.select("category_key", F.col("name").alias("category_name"))
    levels = {"category_rating": names.join(by_both, "category_key"),
              "category": names.join(by_both.groupBy("category_key").agg(*added), "category_key", "left"),
              "rating": by_rating, "all": by_rating.agg(*added)}
    rows = None
    for level, found in levels.items():
        found = found.withColumn("level", F.lit(level))
        rows = found if rows is None else rows.unionByName(found, allowMissingColumns=True)
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long").alias(c)
    return rows.select("level", "category_key", "category_name", "rating", count("books"), count("stock"),
                       count("reviews"), F.try_divide(F.col("total").cast("double"), "priced").alias("avg_price"))


# Reference SQL (DuckDB dialect) of the totals by category and rating.
CATEGORY_RATING_TOTALS_SQL = """
WITH facts AS (SELECT * FROM fact_book WHERE book_key IN (SELECT book_key FROM dim_book)
               AND category_key IN (SELECT category_key FROM dim_category)),
book AS (SELECT book_key, rating, stock, number_of_reviews AS reviews, price_no_tax + tax AS price FROM facts
         QUALIFY row_number() OVER (PARTITION BY book_key ORDER BY fact_id DESC) = 1),
listed AS (SELECT DISTINCT category_key, book_key FROM facts)
SELECT 'category_rating' AS level, category_key, d.name AS category_name, rating, COUNT(*) AS books,
       COALESCE(SUM(stock), 0) AS stock, COALESCE(SUM(reviews), 0) AS reviews, AVG(price) AS avg_price
FROM dim_category d JOIN listed USING (category_key) JOIN book USING (book_key) GROUP BY ALL
UNION ALL
SELECT 'category', category_key, d.name, NULL, COUNT(book_key), COALESCE(SUM(stock), 0), COALESCE(SUM(reviews), 0),
       AVG(price)
FROM dim_category d LEFT JOIN (listed JOIN book USING (book_key)) USING (category_key) GROUP BY category_key, d.name
UNION ALL
SELECT 'rating', NULL, NULL, rating, COUNT(*), COALESCE(SUM(stock), 0), COALESCE(SUM(reviews), 0), AVG(price)
FROM book GROUP BY rating
UNION ALL
SELECT 'all', NULL, NULL, NULL, COUNT(*), COALESCE(SUM(stock), 0), COALESCE(SUM(reviews), 0), AVG(price) FROM book
"""
