"""Loads and checks over a small made-up catalogue, star and feed, with answers worked out by hand."""

import datetime
import random
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.plans import feed
from shelfwise.schemas import PRODUCT_RECORDS, TABLES
from tests.golden import BOOKS, CATEGORIES, PAIRS

DAY = datetime.datetime(2026, 3, 2)


def record(upc, category, minute, title="T"):
    return (f"url-{minute}", category, f"{category}-url", 1, 1, minute, DAY + datetime.timedelta(minutes=minute), title,
            None, "Two", upc, "£5.00", "£0.50", "In stock (4 available)", "0")


FEED = [record("u01", "Travel", 1), record("u04", "Travel", 2), record("n1", "Cooking", 3), record("n1", "Poetry", 4),
        record(None, "Lost", 5)]
# Category and book keys equal their ids here.  One pair stands twice, and one fact's book is gone.
FACTS = [(1, 1, 1, D("10.00"), D("1.00"), 3, 0, 3), (2, 1, 1, D("10.00"), D("1.00"), 3, 0, 3),
         (3, 2, 1, D("9.00"), None, 5, 1, 2), (4, 9, 1, D("1.00"), D("0.00"), 1, 0, 1)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("small"))
    rows = {"catalog_category": CATEGORIES, "catalog_book": BOOKS, "catalog_book_category": PAIRS, "product_records": FEED,
            "dim_category": [(i, i, name, url) for i, name, url in CATEGORIES[:2]],
            "dim_book": [(b[0], b[0], *b[1:4]) for b in BOOKS[:3]], "fact_book": FACTS}
    for name, values in rows.items():
        spark.createDataFrame(values, TABLES[name]).write.parquet(f"{root}/{name}.parquet")
    return root


def test_feed_loads(spark, folder):
    assert {tuple(r) for r in jobs.load_categories(spark, folder).collect()} == {(5, "Cooking", "Cooking-url")}
    assert [(r.book_id, r.upc, r.price_no_tax, r.stock) for r in jobs.load_books(spark, folder).collect()] == [
        (8, "n1", D("5.00"), 4)]
    assert {tuple(r) for r in jobs.load_bridge(spark, folder).collect()} == {(1, 2), (8, 5), (8, 1)}


def test_dimension_loads(spark, folder):
    assert {tuple(r)[:3] for r in jobs.load_dim_category(spark, folder).collect()} == {(3, 3, "Mystery"), (4, 4, "Empty Shelf")}
    assert {tuple(r) for r in jobs.load_dim_book(spark, folder).collect()} == {(b[0], b[0], *b[1:4]) for b in BOOKS[3:]}


def test_refreshed_star_has_every_pair(spark, folder):
    facts = jobs.refresh_catalog_and_star(spark, folder).collect()
    assert {(r.book_key, r.category_key) for r in facts if r.fact_id > 4} == {
        (3, 1), (3, 2), (4, 2), (5, 3), (6, 3), (1, 2), (8, 5), (8, 1)}
    assert sorted(r.fact_id for r in facts) == list(range(1, 13))


def test_checks(spark, folder):
    assert {tuple(r) for r in jobs.check_star_integrity(spark, folder).collect()} == {
        ("fact_book", "orphan", "book_key", "9", 1)}
    assert [r.book_id for r in jobs.books_without_category(spark, folder).collect()] == [7]
    assert [tuple(r) for r in jobs.title_collisions(spark, folder).collect()] == [("Dune Walk", 2, [4, 5])]
    assert [tuple(r) for r in jobs.duplicate_facts(spark, folder).collect()] == [(1, 1, 2, [1, 2], True)]
    assert {(r.fact_id, r.changed) for r in jobs.stale_star_measures(spark, folder).collect()} == {(3, 1)}
    assert {tuple(r) for r in jobs.catalog_star_reconciliation(spark, folder).collect()} == {
        (1, "Poetry", 3, 4, 3, 1, 1), (2, "Travel", 2, 0, 0, 2, 0), (3, "Mystery", 2, 0, 0, 2, 0),
        (4, "Empty Shelf", 0, 0, 0, 0, 0)}
    assert {tuple(r) for r in jobs.distinct_books_per_category(spark, folder).collect()} == {("Poetry", 3), ("Travel", 0)}


@pytest.mark.parametrize("change", [lambda df: df.drop("upc"), lambda df: df.withColumn("page_no", F.lit("one"))])
def test_one_bad_part_fails_the_schema_check(spark, tmp_path, change):
    good = spark.createDataFrame(FEED, PRODUCT_RECORDS)
    path = f"{tmp_path}/product_records.parquet"
    good.repartition(3).write.parquet(path)
    assert jobs.validate_feed_schema(spark, str(tmp_path)).first().records == 5
    change(good).write.mode("append").parquet(path)
    with pytest.raises(feed.FeedSchemaError):
        jobs.validate_feed_schema(spark, str(tmp_path))
