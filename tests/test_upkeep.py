"""Jobs that measure, repair and refresh stored tables, and single loads on a store."""

from __future__ import annotations

import pytest

from shelfwise import jobs
from shelfwise.plans import catalog_load, checks, feed, reports, star
from shelfwise.schemas import BOOK
from shelfwise.sources.tables import TableStore, read_table
from tests.conftest import duck
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (jobs.feed_late_records, feed.FEED_LATE_RECORDS_SQL),
    (jobs.price_band_counts_per_category, reports.PRICE_BAND_COUNTS_PER_CATEGORY_SQL),
    (jobs.stock_value_per_category, reports.STOCK_VALUE_PER_CATEGORY_SQL),
    (jobs.repair_star, star.REPAIR_STAR_SQL),
    (jobs.repair_catalog, catalog_load.REPAIR_CATALOG_SQL),
    (jobs.category_rating_totals, reports.CATEGORY_RATING_TOTALS_SQL),
    (jobs.category_stock_over_time, feed.CATEGORY_STOCK_OVER_TIME_SQL),
])
@pytest.mark.parametrize("folder", ["sf_small", "odd_dir"])
def test_equals_reference_sql(spark, request, job, sql, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(job(spark, path).collect(), duck(path).execute(sql).fetchall())


def test_repaired_star_has_no_repeats_and_no_stale_facts(spark, odd_dir):
    facts = jobs.repair_star(spark, odd_dir)
    books, dim_book = read_table(spark, odd_dir, "catalog_book"), read_table(spark, odd_dir, "dim_book")
    assert checks.duplicate_facts(facts).isEmpty()
    assert checks.stale_star_measures(books, dim_book, facts).isEmpty()
    again = star.repair_facts(books, read_table(spark, odd_dir, "dim_category"), dim_book, facts)
    assert_same_rows(again.collect(), facts.collect())


def test_repaired_catalogue_has_no_violations_and_stays(spark, odd_dir):
    names = ["catalog_category", "catalog_book", "catalog_book_category"]
    repaired = catalog_load.repair_catalog(*[read_table(spark, odd_dir, n) for n in names])
    tables = [repaired[n] for n in names]
    assert {r.violation for r in checks.check_integrity(*tables).collect()} <= {"too_long"}
    again = catalog_load.repair_catalog(*tables)
    for name in names:
        assert_same_rows(again[name].collect(), repaired[name].collect())


def test_known_books_take_the_newest_record(spark):
    rows = spark.sql("""SELECT * FROM VALUES
        (1, 1, 1, timestamp'2026-03-02', 'a', 5.00, 0.00, 'old', 1, 1, 1),
        (1, 1, 1, timestamp'2026-03-03', 'a', 7.00, 1.00, 'new', 2, 3, NULL),
        (1, 1, 1, timestamp'2026-03-03', 'A', 9.00, 1.00, 'other', 2, 3, 4)""").toDF(
        "category_pos", "page_no", "item_pos", "scraped_at", "upc", *catalog_load.UPDATED_FIELDS)
    books = spark.createDataFrame(
        [(1, "a", "t", "d", None, None, "x", 0, 0, 5), (2, None, "n", "d", None, None, "x", 0, 0, 5),
         (3, "a", "u", None, None, None, "x", 0, 0, 5)], BOOK)
    found = {r.book_id: (r.title, r.availability, r.stock, r.rating)
             for r in catalog_load.update_known_books(rows, books).collect()}
    assert found == {1: ("t", "new", 2, None), 2: ("n", "x", 0, 5), 3: ("u", "new", 2, None)}


@pytest.mark.parametrize("load", [jobs.load_categories, jobs.load_books, jobs.load_bridge])
def test_second_load_on_a_store_adds_nothing(spark, odd_dir, tmp_path, load):
    store = TableStore(spark, str(tmp_path / "store"), seed=odd_dir)
    if load is jobs.load_bridge:
        jobs.load_categories(spark, odd_dir, store)
        jobs.load_books(spark, odd_dir, store)
    assert not load(spark, odd_dir, store).isEmpty()
    assert load(spark, odd_dir, store).isEmpty()


def test_linked_categories_without_books_reach_the_star(spark, odd_dir):
    listing = jobs.crawl_to_star(spark, odd_dir).collect()
    linked = {r.name for r in jobs.extract_categories(spark, odd_dir).collect()}
    assert {r.category_name for r in listing} == linked
    assert any(r.fact_id is None for r in listing)
    assert len({(r.category_key, r.upc) for r in listing}) == len(listing)
