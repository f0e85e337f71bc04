"""Catalogue and star loads: first record wins, dense keys, reruns and restarts."""

import tempfile

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shelfwise.operators.keys import assign_dense_keys
from shelfwise.plans import catalog_load, checks, clean, star
from shelfwise.sources.tables import TableStore, read_table
from tests.conftest import duck
from tests.golden import catalogue
from tests.helpers import as_multiset, assert_same_rows


def _fresh_store(spark, seed=None):
    return TableStore(spark, tempfile.mkdtemp(prefix="shelfwise-store-"), seed=seed)


def test_dense_keys_do_not_depend_on_partitioning(spark):
    rows = spark.range(0, 500).select((F.col("id") * 7 % 500).alias("v"))
    one = assign_dense_keys(rows, "k", ["v"], start_after=10, num_partitions=1)
    many = assign_dense_keys(rows.repartition(7), "k", ["v"], start_after=10, num_partitions=5)
    assert as_multiset(one.collect()) == as_multiset(many.collect())
    keys = sorted(r.k for r in one.collect())
    assert keys == list(range(11, 511))


def test_new_books_match_brute_force(spark, sf_small):
    records = read_table(spark, sf_small, "product_records")
    catalog = read_table(spark, sf_small, "catalog_book")
    got = {r.upc: r for r in catalog_load.new_books(clean.clean_products(records),
                                                   catalog).collect()}
    con = duck(sf_small)
    cleaned = con.execute(clean.CLEAN_PRODUCTS_SQL).df()
    known = set(con.execute("SELECT upc FROM catalog_book WHERE upc IS NOT NULL").df().upc)
    order = ["scraped_at", "category_pos", "page_no", "item_pos"]
    fresh = cleaned[~cleaned.upc.isin(known)].sort_values(order + ["upc"], kind="stable")
    first = fresh.groupby("upc", sort=False).head(1).sort_values(order + ["upc"])
    start = int(con.execute("SELECT MAX(book_id) FROM catalog_book").fetchone()[0])
    expected_ids = {upc: start + i + 1 for i, upc in enumerate(first.upc)}
    assert {u: r.book_id for u, r in got.items()} == expected_ids
    ties = fresh.groupby(["upc"] + order).size()
    untied = {u for (u, *_), n in ties.items() if n == 1}
    for row in first.itertuples():
        if row.upc in untied:
            assert (got[row.upc].title, got[row.upc].stock) == (row.title, row.stock)


def test_new_categories_take_first_url_and_continue_ids(spark, sf_small):
    records = read_table(spark, sf_small, "product_records")
    categories = read_table(spark, sf_small, "catalog_category")
    got = catalog_load.new_categories(clean.clean_products(records), categories).collect()
    top = categories.agg(F.max("category_id")).first()[0]
    assert sorted(r.category_id for r in got) == list(range(top + 1, top + 1 + len(got)))
    existing = {r.name for r in categories.collect()}
    assert not {r.name for r in got} & existing


def _tables(store):
    return {t: as_multiset(store.read(t).collect())
            for t in catalog_load.CATALOG_TABLES + ("rejects",)}


def test_ingest_twice_equals_once(spark, sf_small):
    store = _fresh_store(spark, seed=sf_small)
    records = read_table(spark, sf_small, "product_records")
    catalog_load.ingest_records(store, records, "first")
    once = _tables(store)
    catalog_load.ingest_records(store, records, "second")
    after = _tables(store)
    for table in catalog_load.CATALOG_TABLES:
        assert after[table] == once[table], table
    assert checks.check_integrity(*[store.read(t) for t in catalog_load.CATALOG_TABLES]).where(
        "rule in ('duplicate_key', 'null_key')").count() == 0


def test_restart_after_partial_writes_equals_one_run(spark, sf_small):
    records = read_table(spark, sf_small, "product_records")
    whole = _fresh_store(spark, seed=sf_small)
    catalog_load.ingest_records(whole, records, "load")
    expected = _tables(whole)

    stopped = _fresh_store(spark, seed=sf_small)
    stopped.ensure(*catalog_load.CATALOG_TABLES, "rejects")
    load = catalog_load.CatalogLoad(records, *[stopped.read(t) for t in
                                               catalog_load.CATALOG_TABLES])
    stopped.mark_done("load", "catalog_category",
        stopped.write_load(load.categories, "catalog_category", "load"))
    stopped.write_load(load.books.where(F.col("book_id") % 3 == 0), "catalog_book", "load")
    catalog_load.ingest_records(stopped, records, "load")
    assert _tables(stopped) == expected


def test_star_load_rerun_adds_nothing_and_append_mode_doubles(spark):
    cat, book, bridge = catalogue(spark)
    cat_store = _fresh_store(spark)
    for name, df in (("catalog_category", cat), ("catalog_book", book),
                     ("catalog_book_category", bridge)):
        cat_store.ensure(name)
        cat_store.mark_done("seed", name, cat_store.write_load(df, name, "seed"))
    star_store = _fresh_store(spark)
    first = as_multiset(star.build_star(cat_store, star_store, "a").collect())
    again = as_multiset(star.build_star(cat_store, star_store, "b").collect())
    assert len(first) == 7 and again == first
    appended = _fresh_store(spark)
    star.build_star(cat_store, appended, "a", on_rerun="append")
    twice = star.build_star(cat_store, appended, "b", on_rerun="append")
    assert twice.count() == 14
    assert sorted(r.fact_id for r in twice.collect()) == list(range(1, 15))


def test_star_restart_between_dimensions_and_facts(spark, sf_small):
    catalog = _fresh_store(spark, seed=sf_small)
    whole = _fresh_store(spark, seed=sf_small)
    expected = as_multiset(star.build_star(catalog, whole, "s").collect())
    stopped = _fresh_store(spark, seed=sf_small)
    stopped.ensure(*star.STAR_TABLES)
    load = star.StarLoad(*[catalog.read(t) for t in catalog_load.CATALOG_TABLES],
                         *[stopped.read(t) for t in star.STAR_TABLES])
    stopped.mark_done("s", "dim_category",
        stopped.write_load(load.dim_category, "dim_category", "s"))
    stopped.write_load(load.dim_book, "dim_book", "s")
    stopped.write_load(load.fact_book.where(F.col("fact_id") % 2 == 0), "fact_book", "s")
    assert as_multiset(star.build_star(catalog, stopped, "s").collect()) == expected


def test_load_fact_matches_reference_sql(spark, sf_small):
    tables = {t: read_table(spark, sf_small, t) for t in
              ("catalog_book", "catalog_book_category", "dim_category", "dim_book", "fact_book")}
    got = star.load_fact(tables["catalog_book"], tables["catalog_book_category"],
                         tables["dim_category"], tables["dim_book"], tables["fact_book"])
    expected = duck(sf_small).execute("""
        WITH pairs AS (SELECT DISTINCT book_id, category_id FROM catalog_book_category),
        c AS (SELECT d.book_key, c.category_key, b.price_no_tax, b.tax, b.stock,
                     b.number_of_reviews, b.rating
              FROM pairs p JOIN catalog_book b USING (book_id)
              JOIN (SELECT book_id, MIN(book_key) book_key FROM dim_book GROUP BY 1) d
                USING (book_id)
              JOIN (SELECT category_id, MIN(category_key) category_key FROM dim_category
                    GROUP BY 1) c USING (category_id)
              WHERE NOT EXISTS (SELECT 1 FROM fact_book f WHERE f.book_key = d.book_key
                                AND f.category_key = c.category_key))
        SELECT (SELECT MAX(fact_id) FROM fact_book)
                 + row_number() OVER (ORDER BY book_key, category_key) AS fact_id, *
        FROM c""").fetchall()
    assert_same_rows(got.collect(), expected)


def test_rebuild_star_keys_start_at_one(spark):
    cat, book, bridge = catalogue(spark)
    tables = star.rebuild_star_facts(cat, book, bridge)
    facts = tables["fact_book"].orderBy("fact_id").collect()
    assert [r.fact_id for r in facts] == list(range(1, 8))
    assert [(r.book_key, r.category_key) for r in facts] == sorted(
        (r.book_key, r.category_key) for r in facts)


def test_integrity_finds_seeded_violations(spark):
    cat, book, bridge = catalogue(spark)
    bad_bridge = bridge.unionByName(spark.createDataFrame([(1, 1), (42, 2)], bridge.schema))
    long_name = spark.createDataFrame([(5, "x" * 300, None)], cat.schema)
    found = {(r.table_name, r.rule, r.value) for r in
             checks.check_integrity(cat.unionByName(long_name), book, bad_bridge).collect()}
    assert ("catalog_book_category", "duplicate_key", "1,1") in found
    assert ("catalog_book_category", "orphan", "42") in found
    assert ("catalog_category", "too_long", "x" * 300) in found
    clean_report = checks.check_integrity(cat, book, bridge).collect()
    assert clean_report == []


def test_table_roundtrip_keeps_rows_types_and_nulls(spark, odd_dir):
    from shelfwise.schemas import BOOK
    from shelfwise.sources.tables import write_table
    books = read_table(spark, odd_dir, "catalog_book")
    folder = tempfile.mkdtemp(prefix="shelfwise-roundtrip-") + "/catalog_book.parquet"
    write_table(books, folder, mode="append")
    back = spark.read.schema(BOOK).parquet(folder)
    assert back.schema == BOOK or [f.dataType for f in back.schema] == [f.dataType for f in BOOK]
    assert as_multiset(back.collect()) == as_multiset(books.collect())
    write_table(books, folder, mode="append")
    assert spark.read.schema(BOOK).parquet(folder).count() == 2 * books.count()
