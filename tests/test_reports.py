"""Star reports: hand-worked answers on the golden catalogue, and reference SQL at scale."""

from decimal import Decimal as D

import pytest

from shelfwise.plans import reports, star
from shelfwise.sources.tables import read_table
from tests.conftest import duck
from tests.golden import catalogue
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def golden_star(spark):
    cat, book, bridge = catalogue(spark)
    tables = star.rebuild_star_facts(cat, book, bridge)
    facts = tables["fact_book"].drop("book_id", "category_id")
    return tables["dim_category"], tables["dim_book"], facts


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_category_count_keeps_empty_categories(golden_star):
    dim_category, _, _ = golden_star
    assert rows(reports.category_count(dim_category)) == [(4,)]


def test_books_per_category_order_and_zero(golden_star):
    dim_category, _, facts = golden_star
    assert rows(reports.books_per_category(dim_category, facts)) == [
        ("Poetry", 3), ("Mystery", 2), ("Travel", 2), ("Empty Shelf", 0)]


def test_most_expensive_title_ignores_books_without_facts(golden_star):
    _, dim_book, facts = golden_star
    assert rows(reports.most_expensive_title(dim_book, facts)) == [("Dune Walk", D("40.00"))]


def test_multi_category_titles_and_books(golden_star):
    _, dim_book, facts = golden_star
    assert sorted(rows(reports.multi_category_titles(dim_book, facts))) == [
        ("Cold Harbor", 2), ("Dune Walk", 2)]
    assert [r[1:] for r in rows(reports.multi_category_books(dim_book, facts))] == [
        ("Cold Harbor", 2)]


def test_cheapest_keeps_ties_in_order(golden_star):
    assert rows(reports.cheapest_per_category(*golden_star)) == [
        ("Mystery", "Echo", D("0.00")), ("Poetry", "Amber Road", D("11.00")),
        ("Poetry", "Blue Hour", D("11.00")), ("Travel", "Cold Harbor", D("27.50"))]


def test_price_vs_category_avg(golden_star):
    got = [(c, t, p, a, d) for c, t, p, a, d in rows(reports.price_vs_category_avg(*golden_star))]
    assert got == [
        ("Mystery", "Dune Walk", D("15.00"), 7.5, 7.5), ("Mystery", "Echo", D("0.00"), 7.5, -7.5),
        ("Poetry", "Amber Road", D("11.00"), 16.5, -5.5),
        ("Poetry", "Blue Hour", D("11.00"), 16.5, -5.5),
        ("Poetry", "Cold Harbor", D("27.50"), 16.5, 11.0),
        ("Travel", "Cold Harbor", D("27.50"), 33.75, -6.25),
        ("Travel", "Dune Walk", D("40.00"), 33.75, 6.25)]


def test_top_revenue_keeps_ties(golden_star):
    assert rows(reports.top_revenue_per_category(*golden_star)) == [
        ("Mystery", "Dune Walk", D("60.00")), ("Poetry", "Blue Hour", D("55.00")),
        ("Poetry", "Cold Harbor", D("55.00")), ("Travel", "Cold Harbor", D("55.00"))]


def test_books_in_several_categories(golden_star):
    dim_category, dim_book, facts = golden_star
    assert rows(reports.multi_category_books(dim_book, facts)) == [(3, "Cold Harbor", 2)]
    assert dict(rows(reports.distinct_books_per_category(dim_category, facts.unionAll(facts)))) == {
        "Poetry": 3, "Travel": 2, "Mystery": 2, "Empty Shelf": 0}


def test_revenue_rank_one_equals_top_revenue(golden_star):
    ranked = reports.potential_revenue_per_book_category(*golden_star)
    top = reports.top_revenue_per_category(*golden_star)
    winners = [(r.category_name, r.book_title, r.potential_revenue)
               for r in ranked.where("revenue_rank = 1").collect()]
    assert sorted(winners) == sorted(rows(top))


def test_empty_star_gives_empty_answers(spark, golden_star):
    dim_category, dim_book, facts = golden_star
    no_facts = facts.limit(0)
    assert rows(reports.category_count(dim_category)) == [(4,)]
    assert [r[1] for r in rows(reports.books_per_category(dim_category, no_facts))] == [0] * 4
    assert rows(reports.most_expensive_title(dim_book, no_facts)) == []
    assert rows(reports.cheapest_per_category(dim_category, dim_book, no_facts)) == []


def test_reports_count_repeated_facts_and_skip_null_prices(spark, golden_star):
    dim_category, dim_book, facts = golden_star
    poetry = {r.category_key: r.name for r in dim_category.collect()}
    unpriced = spark.createDataFrame([(98, 1, 1, None, None, 1, 0, None)], facts.schema)
    more = facts.unionByName(facts.limit(1)).unionByName(unpriced)
    counts = dict(rows(reports.books_per_category(dim_category, more)))
    assert sum(counts.values()) == 9 and counts["Empty Shelf"] == 0
    cheapest = rows(reports.cheapest_per_category(dim_category, dim_book, more))
    assert all(price is not None for _, _, price in cheapest)
    assert {c for c, _, _ in cheapest} == set(poetry.values()) - {"Empty Shelf"}


def test_null_price_title_ranks_first(spark, golden_star):
    dim_category, dim_book, facts = golden_star
    ghost_book = spark.createDataFrame([(99, 99, "u99", "Ghost", None)], dim_book.schema)
    ghost_fact = spark.createDataFrame([(99, 99, 1, None, None, 1, 0, None)], facts.schema)
    got = rows(reports.most_expensive_title(dim_book.unionByName(ghost_book),
                                            facts.unionByName(ghost_fact)))
    assert got == [("Ghost", None)]


REPORT_SQL = [
    ("category_count", lambda d, b, f: reports.category_count(d)),
    ("potential_revenue_per_book_category", reports.potential_revenue_per_book_category),
    ("category_price_stats", lambda d, b, f: reports.category_price_stats(d, f)),
]


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,report", REPORT_SQL, ids=[n for n, _ in REPORT_SQL])
def test_reports_match_reference_sql(spark, data_root, folder_name, name, report):
    folder = f"{data_root}/{folder_name}"
    star_tables = [read_table(spark, folder, t) for t in ("dim_category", "dim_book",
                                                          "fact_book")]
    expected = duck(folder).execute(getattr(reports, name.upper() + "_SQL")).fetchall()
    assert_same_rows(report(*star_tables).collect(), expected)


def test_approx_median_is_exact_lower_median_for_small_groups(spark, data_root):
    folder = f"{data_root}/sf0.01"
    dim_category, _, facts = [read_table(spark, folder, t) for t in ("dim_category", "dim_book",
                                                                     "fact_book")]
    expected = duck(folder).execute("""
        WITH t AS (SELECT category_key, price_no_tax + tax AS total FROM fact_book
                   WHERE price_no_tax + tax IS NOT NULL),
        r AS (SELECT category_key, total, row_number() OVER (PARTITION BY category_key
                     ORDER BY total) AS rn, COUNT(*) OVER (PARTITION BY category_key) AS n FROM t)
        SELECT r.category_key, d.name, n, total FROM r JOIN dim_category d USING (category_key)
        WHERE rn = CAST(ceil(n / 2.0) AS BIGINT)""").fetchall()
    got = reports.approx_price_median_per_category(dim_category, facts).collect()
    assert_same_rows(got, expected)
