"""Runnable jobs: each reads the tables it needs from a folder and returns its result.

Every function here takes ``(spark, data_dir)``, where ``data_dir`` holds the
tables as ``<name>.parquet``, and returns a lazy DataFrame.  Jobs that write
tables (loads, star builds, streams) write into a fresh folder under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.plans import catalog_load, checks, clean, crawl, feed, reports, star
from shelfwise.schemas import BOOK
from shelfwise.session import work_folder
from shelfwise.streaming import feed_streams, page_streams
from shelfwise.streaming.sinks import stream_table
from shelfwise.sources.tables import TableStore, read_table, table_path, write_table


def _star(spark: SparkSession, data_dir: str):
    return (read_table(spark, data_dir, "dim_category"), read_table(spark, data_dir, "dim_book"),
            read_table(spark, data_dir, "fact_book"))


# -- star reports -----------------------------------------------------------
def category_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_count(read_table(spark, data_dir, "dim_category"))


def books_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    dim_category, _, fact_book = _star(spark, data_dir)
    return reports.books_per_category(dim_category, fact_book)


def distinct_books_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    dim_category, _, fact_book = _star(spark, data_dir)
    return reports.distinct_books_per_category(dim_category, fact_book)


def most_expensive_title(spark: SparkSession, data_dir: str) -> DataFrame:
    _, dim_book, fact_book = _star(spark, data_dir)
    return reports.most_expensive_title(dim_book, fact_book)


def multi_category_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    _, dim_book, fact_book = _star(spark, data_dir)
    return reports.multi_category_titles(dim_book, fact_book)


def multi_category_books(spark: SparkSession, data_dir: str) -> DataFrame:
    _, dim_book, fact_book = _star(spark, data_dir)
    return reports.multi_category_books(dim_book, fact_book)


def cheapest_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cheapest_per_category(*_star(spark, data_dir))


def price_vs_category_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_vs_category_avg(*_star(spark, data_dir))


def top_revenue_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_revenue_per_category(*_star(spark, data_dir))


def potential_revenue_per_book_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.potential_revenue_per_book_category(*_star(spark, data_dir))


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    dim_category, _, fact_book = _star(spark, data_dir)
    return reports.category_price_stats(dim_category, fact_book)


def approx_price_median_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    dim_category, _, fact_book = _star(spark, data_dir)
    return reports.approx_price_median_per_category(dim_category, fact_book)


def price_band_counts_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    dim_category, _, fact_book = _star(spark, data_dir)
    return reports.price_band_counts_per_category(dim_category, fact_book)


def stock_value_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    dim_category, _, fact_book = _star(spark, data_dir)
    return reports.stock_value_per_category(dim_category, fact_book)


def category_rating_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.category_rating_totals(*_star(spark, data_dir))


# -- cleaning and feed analyses ---------------------------------------------------
def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_records")


def clean_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write typed records and rejects to a work folder; returns the typed ones."""
    return clean.write_split(_records(spark, data_dir), work_folder(spark, "clean-records"))[0]


def reject_bad_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.reject_bad_records(_records(spark, data_dir))


def reject_reason_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.reject_reason_summary(_records(spark, data_dir))


def parse_rating_words(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.parse_rating_words(_records(spark, data_dir))


def parse_stock_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.parse_stock_texts(_records(spark, data_dir))


def parse_price_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.parse_price_texts(_records(spark, data_dir))


def parse_review_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean.parse_review_counts(_records(spark, data_dir))


def feed_books_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_books_per_category(_records(spark, data_dir))


def approx_books_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.approx_books_per_category(_records(spark, data_dir))


def dedupe_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.dedupe_feed_records(_records(spark, data_dir))


def feed_novelty_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_novelty_per_category(_records(spark, data_dir),
                                          read_table(spark, data_dir, "catalog_book"))


def feed_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_late_records(read_table(spark, data_dir, "feed_deliveries"))


def category_stock_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.category_stock_over_time(_records(spark, data_dir))


def feed_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.feed_price_history(_records(spark, data_dir))


def ignored_price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.ignored_price_changes(_records(spark, data_dir),
                                      read_table(spark, data_dir, "catalog_book"))


def case_variant_category_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return feed.case_variant_category_names(_records(spark, data_dir),
                                            read_table(spark, data_dir, "catalog_category"))


def validate_feed_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Checks the schema that every file of the feed stores, so a mismatch fails before any row is read."""
    records = spark.read.parquet(table_path(data_dir, "product_records"))
    feed.check_part_schemas(spark, records.inputFiles())
    return feed.validate_feed_schema(records)


# -- catalogue loads ----------------------------------------------------------------
def _catalog_store(spark: SparkSession, data_dir: str) -> TableStore:
    """A new catalogue store layered on the catalogue tables of ``data_dir``."""
    return TableStore(spark, work_folder(spark, "catalog"), seed=data_dir)


def _star_store(spark: SparkSession, data_dir: str) -> TableStore:
    return TableStore(spark, work_folder(spark, "star"), seed=data_dir)


def _write_and_read(store: TableStore, rows: DataFrame, table: str, load_id: str) -> DataFrame:
    store.ensure(table)
    store.mark_done(load_id, table, store.write_load(rows, table, load_id))
    return store.read_load(table, load_id)


def _append(store: TableStore, rows: DataFrame, table: str) -> DataFrame:
    """Append rows worked out against the table as it is, as a load of their own."""
    return _write_and_read(store, rows, table, f"records-{uuid.uuid4().hex}")


def load_categories(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """New categories of the feed, appended to the category table of ``store``.

    Without a store, a new one on top of the tables in ``data_dir`` is used.  The same holds
    for the other two loads.  A second run on one store adds nothing.
    """
    store = store or _catalog_store(spark, data_dir)
    rows = catalog_load.new_categories(clean.clean_products(_records(spark, data_dir)),
                                       store.read("catalog_category"))
    return _append(store, rows, "catalog_category")


def load_books(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """New books of the feed, appended to the book table."""
    store = store or _catalog_store(spark, data_dir)
    rows = catalog_load.new_books(clean.clean_products(_records(spark, data_dir)),
                                  store.read("catalog_book"))
    return _append(store, rows, "catalog_book")


def load_bridge(spark: SparkSession, data_dir: str, store: TableStore | None = None) -> DataFrame:
    """New book-category pairs of the feed, appended to the bridge table."""
    store = store or _catalog_store(spark, data_dir)
    load = catalog_load.CatalogLoad(_records(spark, data_dir),
                                    *[store.read(t) for t in catalog_load.CATALOG_TABLES])
    return _append(store, load.pairs, "catalog_book_category")


def update_known_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book table brought up to date from the feed, written as a new version."""
    books = catalog_load.update_known_books(clean.clean_products(_records(spark, data_dir)),
                                            read_table(spark, data_dir, "catalog_book"))
    return _published(spark, "book-versions", "catalog_book", books)


def _published(spark: SparkSession, purpose: str, table: str, rows: DataFrame) -> DataFrame:
    root = work_folder(spark, purpose)
    star.publish(spark, root, "v1", {table: rows})
    return read_table(spark, star.current_star_location(spark, root), table)


def load_linked_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_load.load_linked_categories(_catalog_store(spark, data_dir),
                                               _crawl(spark, data_dir, ["home_links"]).category_links(), "links")


def assign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_load.assign_keys(clean.clean_products(_records(spark, data_dir)),
                                    read_table(spark, data_dir, "catalog_book"))


def ingest_catalog_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the record feed into a copy-free layer over the given catalogue."""
    store = _catalog_store(spark, data_dir)
    return catalog_load.ingest_records(store, _records(spark, data_dir), "records")


# -- star loads ---------------------------------------------------------------------
def _catalog(spark: SparkSession, data_dir: str):
    return [read_table(spark, data_dir, t) for t in catalog_load.CATALOG_TABLES]


def load_dim_category(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = star.load_dim_category(read_table(spark, data_dir, "catalog_category"),
                                  read_table(spark, data_dir, "dim_category"))
    return _write_and_read(_star_store(spark, data_dir), rows, "dim_category", "star")


def load_dim_book(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = star.load_dim_book(read_table(spark, data_dir, "catalog_book"),
                              read_table(spark, data_dir, "dim_book"))
    return _write_and_read(_star_store(spark, data_dir), rows, "dim_book", "star")


def load_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """New facts against the dimensions as they are (load the dimensions first)."""
    _, book, bridge = _catalog(spark, data_dir)
    dim_category, dim_book, fact_book = _star(spark, data_dir)
    rows = star.load_fact(book, bridge, dim_category, dim_book, fact_book)
    return _write_and_read(_star_store(spark, data_dir), rows, "fact_book", "star")


def build_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_star(_catalog_store(spark, data_dir), _star_store(spark, data_dir), "star")


def build_star_append_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.build_star(_catalog_store(spark, data_dir), _star_store(spark, data_dir), "star",
                           on_rerun="append")


def rebuild_star(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.rebuild_star(_catalog_store(spark, data_dir), work_folder(spark, "star-versions"),
                             "v1")


def repair_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table without repeats and orphans, written whole before it replaces the old one."""
    facts = star.repair_facts(read_table(spark, data_dir, "catalog_book"), *_star(spark, data_dir))
    return _published(spark, "repaired-star", "fact_book", facts)


def repair_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Books and categories of the repaired catalogue, whose tables replace the old ones together."""
    repaired = catalog_load.repair_catalog(*_catalog(spark, data_dir))
    root = work_folder(spark, "repaired-catalog")
    star.publish(spark, root, "v1", repaired)
    current = star.current_star_location(spark, root)
    return catalog_load.books_with_categories(*_catalog(spark, current))


def refresh_catalog_and_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed merge into the catalogue, then the star load from the updated catalogue."""
    catalog = _catalog_store(spark, data_dir)
    catalog_load.ingest_records(catalog, _records(spark, data_dir), "records")
    return star.build_star(catalog, _star_store(spark, data_dir), "star")


# -- checks ---------------------------------------------------------------------------
def check_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_integrity(*_catalog(spark, data_dir))


def check_star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_star_integrity(*_star(spark, data_dir))


def books_without_category(spark: SparkSession, data_dir: str) -> DataFrame:
    _, book, bridge = _catalog(spark, data_dir)
    return checks.books_without_category(book, bridge)


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.title_collisions(read_table(spark, data_dir, "catalog_book"))


def duplicate_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.duplicate_facts(read_table(spark, data_dir, "fact_book"))


def stale_star_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    _, dim_book, fact_book = _star(spark, data_dir)
    return checks.stale_star_measures(read_table(spark, data_dir, "catalog_book"), dim_book,
                                      fact_book)


def catalog_star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.catalog_star_reconciliation(*_catalog(spark, data_dir),
                                              *_star(spark, data_dir))


# -- crawl extraction -----------------------------------------------------------------
def _crawl_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crawl_pages")


def _crawl(spark: SparkSession, data_dir: str, fields: Iterable[str] = crawl.PARSED) -> crawl.Crawl:
    """The stored crawl, with only ``fields`` read from its markup."""
    return crawl.Crawl(_crawl_pages(spark, data_dir), fields)


def page_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.page_decode(_crawl_pages(spark, data_dir))


def page_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return crawl.page_titles(_crawl_pages(spark, data_dir))


def extract_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crawl(spark, data_dir, ["home_links"]).category_links()


def follow_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crawl(spark, data_dir, ["home_links", "next_href"]).follow_pagination()


def pagination_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crawl(spark, data_dir, ["home_links", "next_href"]).pagination_anomalies()


def extract_product_links(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crawl(spark, data_dir, crawl.LINKS).product_links()


def page_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write which page answers each product link, and the links without a good one as rejects."""
    folder = work_folder(spark, "page-lookup")
    _crawl(spark, data_dir, crawl.LINKS).page_lookup().write.parquet(f"{folder}/links")
    found = spark.read.parquet(f"{folder}/links")
    rejects = found.where("status != 'ok'").select("url", F.concat(F.lit("page_"), "status").alias("reason"))
    write_table(rejects, table_path(folder, "rejects"))
    return found


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crawl(spark, data_dir, crawl.LINKS).frontier()


def extract_product_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crawl(spark, data_dir, crawl.PRODUCT).product_fields()


def pivot_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crawl(spark, data_dir, crawl.TABLE).pivot_attributes()


def category_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crawl(spark, data_dir, ["home_links"]).category_name_conflicts()


def crawl_coverage_per_site(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crawl(spark, data_dir, crawl.LINKS).coverage_per_site()


def page_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crawl(spark, data_dir, crawl.LINKS).page_depth()


def unreachable_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return _crawl(spark, data_dir, crawl.LINKS).unreachable_pages(_crawl_pages(spark, data_dir))


def _ingest_pages(store: TableStore, pages: crawl.Crawl) -> DataFrame:
    records = pages.product_records()
    page_rejects = (records.where(F.col("page_reason").isNotNull())
                    .select("url", F.col("page_reason").alias("reason")))
    good = records.where(F.col("page_reason").isNull()).drop("page_reason")
    return catalog_load.ingest_records(store, good, "pages", order=crawl.CRAWL_ORDER,
                                       extra_rejects=page_rejects)


def ingest_catalog_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crawl the stored pages into records and merge them into the catalogue in crawl order."""
    return _ingest_pages(_catalog_store(spark, data_dir), _crawl(spark, data_dir))


def crawl_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """A first run on stored pages: linked categories, their books, then the star, from nothing."""
    pages = _crawl(spark, data_dir)
    catalog = TableStore(spark, work_folder(spark, "first-catalog"))
    tables = TableStore(spark, work_folder(spark, "first-star"))
    catalog_load.load_linked_categories(catalog, pages.category_links(), "links")
    _ingest_pages(catalog, pages)
    star.build_star(catalog, tables, "star")
    return star.star_listing(*[tables.read(t) for t in star.STAR_TABLES])


# -- streams ---------------------------------------------------------------------------
def _feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "product_records")


def stream_books_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    work = work_folder(spark, "stream-books")
    feed_streams.start_books_per_category(_feed_stream(spark, data_dir), f"{work}/out",
                                          f"{work}/checkpoint")
    return feed_streams.books_per_category_result(spark, f"{work}/out")


def stream_hourly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    work = work_folder(spark, "stream-hourly")
    feed_streams.start_hourly_category_counts(_feed_stream(spark, data_dir), f"{work}/out",
                                              f"{work}/checkpoint")
    return feed_streams.hourly_category_counts_result(spark, f"{work}/out")


def stream_record_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    work = work_folder(spark, "stream-ingest")
    catalog_book = read_table(spark, data_dir, "catalog_book")
    feed_streams.start_record_ingest(_feed_stream(spark, data_dir), catalog_book,
                                     f"{work}/books", f"{work}/rejects", f"{work}/checkpoint")
    return feed_streams.record_ingest_result(spark, catalog_book, f"{work}/books")


def stream_detail_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    work = work_folder(spark, "stream-details")
    fetches = stream_table(spark, data_dir, "crawl_pages")
    page_streams.start_detail_extraction(fetches, f"{work}/good", f"{work}/rejects",
                                         f"{work}/checkpoint")
    return page_streams.detail_extraction_result(spark, f"{work}/good", f"{work}/rejects")


def star_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.star_reports(*_star(spark, data_dir))


def table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the book table to an empty folder and read it back with its declared schema."""
    folder = f"{work_folder(spark, 'roundtrip')}/catalog_book.parquet"
    write_table(read_table(spark, data_dir, "catalog_book"), folder, mode="append")
    return spark.read.schema(BOOK).parquet(folder)
