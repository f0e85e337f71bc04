"""Record cleaning and feed analyses against reference SQL, on regular and odd tables."""

import pytest
from pyspark.sql import functions as F

from shelfwise.plans import clean, feed
from shelfwise.schemas import PRODUCT_RECORDS
from shelfwise.sources.tables import read_table
from tests.conftest import duck
from tests.helpers import assert_same_rows

CASES = [
    ("clean_products", clean.clean_products, clean.CLEAN_PRODUCTS_SQL, False),
    ("reject_bad_records", clean.reject_bad_records, clean.REJECT_BAD_RECORDS_SQL, False),
    ("reject_reason_summary", clean.reject_reason_summary, clean.REJECT_REASON_SUMMARY_SQL,
     False),
    ("parse_rating_words", clean.parse_rating_words, clean.PARSE_RATING_WORDS_SQL, False),
    ("parse_stock_texts", clean.parse_stock_texts, clean.PARSE_STOCK_TEXTS_SQL, False),
    ("parse_price_texts", clean.parse_price_texts, clean.PARSE_PRICE_TEXTS_SQL, False),
    ("parse_review_counts", clean.parse_review_counts, clean.PARSE_REVIEW_COUNTS_SQL, False),
    ("feed_books_per_category", feed.feed_books_per_category, feed.FEED_BOOKS_PER_CATEGORY_SQL,
     False),
    ("dedupe_feed_records", feed.dedupe_feed_records, feed.DEDUPE_FEED_RECORDS_SQL, False),
    ("validate_feed_schema", feed.validate_feed_schema, feed.VALIDATE_FEED_SCHEMA_SQL, False),
    ("feed_novelty_per_category", feed.feed_novelty_per_category,
     feed.FEED_NOVELTY_PER_CATEGORY_SQL, True),
    ("ignored_price_changes", feed.ignored_price_changes, feed.IGNORED_PRICE_CHANGES_SQL, True),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql,with_books", CASES, ids=[c[0] for c in CASES])
def test_feed_jobs_match_reference_sql(spark, data_root, folder_name, name, job, sql,
                                       with_books):
    folder = f"{data_root}/{folder_name}"
    records = read_table(spark, folder, "product_records")
    args = [records] + ([read_table(spark, folder, "catalog_book")] if with_books else [])
    assert_same_rows(job(*args).collect(), duck(folder).execute(sql).fetchall())


def test_case_variants_match_reference_sql(spark, data_root):
    folder = f"{data_root}/odd"
    got = feed.case_variant_category_names(read_table(spark, folder, "product_records"),
                                           read_table(spark, folder, "catalog_category"))
    expected = duck(folder).execute(feed.CASE_VARIANT_CATEGORY_NAMES_SQL).fetchall()
    assert_same_rows(got.collect(), expected)


def test_every_record_is_either_kept_or_rejected(spark, odd_dir):
    records = read_table(spark, odd_dir, "product_records")
    kept = clean.clean_products(records).count()
    rejected = clean.reject_bad_records(records).count()
    assert kept + rejected == records.count()


def test_approx_books_within_bound_and_exact_when_small(spark, data_root):
    records = read_table(spark, f"{data_root}/sf0.1", "product_records")
    exact = {r.category_name: (r.books, r.rows)
             for r in feed.feed_books_per_category(records).collect()}
    approx = feed.approx_books_per_category(records).collect()
    assert {r.category_name for r in approx} == set(exact)
    for r in approx:
        books, rows = exact[r.category_name]
        assert r.rows == rows
        assert abs(r.books_estimate - books) <= 0.05 * books
        if books <= 100:
            assert r.books_estimate == books


def test_price_history_first_and_last_follow_feed_order(spark):
    # Made-up feed rows for the test: one book seen three times with moving prices.
    rows = [("u", "Cat", "c", 1, 1, 1, "2026-03-05 10:00:00", "T", None, "One", "X1",
             "£10.00", "£0.00", "In stock (5 available)", "1"),
            ("u", "Cat", "c", 1, 2, 1, "2026-03-03 10:00:00", "T", None, "One", "X1",
             "£8.00", "£0.00", "In stock (9 available)", "1"),
            ("u", "Cat", "c", 1, 1, 2, "2026-03-09 10:00:00", "T", None, "One", "X1",
             "£12.50", "£0.00", "In stock (2 available)", "1")]
    schema = ("url string, category_name string, category_url string, category_pos int, "
              "page_no int, item_pos int, scraped_at string, title string, description string, "
              "rating_word string, upc string, price_text string, tax_text string, "
              "availability string, reviews_text string")
    records = spark.createDataFrame(rows, schema).withColumn(
        "scraped_at", F.to_timestamp("scraped_at"))
    got = feed.feed_price_history(records).first()
    assert (got.records, got.distinct_prices) == (3, 3)
    assert (float(got.first_price), got.first_stock) == (8.0, 9)
    assert (float(got.last_price), got.last_stock) == (12.5, 2)


def test_schema_mismatch_fails_before_reading(spark):
    broken = spark.createDataFrame([("x",)], "url string")
    with pytest.raises(feed.FeedSchemaError):
        feed.validate_feed_schema(broken)


def test_approx_books_counts_an_empty_upc(spark):
    blank = [None] * len(PRODUCT_RECORDS)
    at = {n: i for i, n in enumerate(PRODUCT_RECORDS.fieldNames())}
    rows = []
    for upc in ("", "", "a", None):
        row = list(blank)
        row[at["category_name"]], row[at["upc"]] = "Poetry", upc
        rows.append(tuple(row))
    got = feed.approx_books_per_category(spark.createDataFrame(rows, PRODUCT_RECORDS)).collect()
    assert [tuple(r) for r in got] == [("Poetry", 3, 2)]
