"""Streams over a feed split into several files: batching and restarts change nothing."""

import tempfile

import pytest
from pyspark.sql import functions as F

from shelfwise import jobs
from shelfwise.plans import catalog_load, clean, feed
from shelfwise.schemas import BOOK, PRODUCT_RECORDS
from shelfwise.sources.tables import read_table
from shelfwise.streaming import feed_streams
from shelfwise.streaming.sinks import read_batches, stream_files
from tests.helpers import as_multiset


@pytest.fixture(scope="module")
def feed_folder(spark, sf_small):
    """The feed rewritten as four files, so a stream reads it in four micro-batches."""
    folder = tempfile.mkdtemp(prefix="shelfwise-feed-")
    records = read_table(spark, sf_small, "product_records")
    records.repartition(4).write.mode("overwrite").parquet(folder)
    return folder


def _stream(spark, folder):
    return stream_files(spark, folder, PRODUCT_RECORDS, max_files_per_trigger=1)


def test_books_per_category_stream_equals_batch_and_survives_restart(spark, sf_small,
                                                                     feed_folder):
    work = tempfile.mkdtemp(prefix="shelfwise-stream-")
    out, checkpoint = f"{work}/out", f"{work}/checkpoint"
    query = feed_streams.start_books_per_category(_stream(spark, feed_folder), out, checkpoint)
    assert len(query.recentProgress) >= 4
    expected = as_multiset(feed.feed_books_per_category(
        read_table(spark, sf_small, "product_records")).collect())
    assert as_multiset(feed_streams.books_per_category_result(spark, out).collect()) == expected
    feed_streams.start_books_per_category(_stream(spark, feed_folder), out, checkpoint)
    assert as_multiset(feed_streams.books_per_category_result(spark, out).collect()) == expected


def test_record_ingest_stream_equals_batch_load(spark, sf_small, feed_folder):
    work = tempfile.mkdtemp(prefix="shelfwise-ingest-")
    catalog_book = read_table(spark, sf_small, "catalog_book")
    feed_streams.start_record_ingest(_stream(spark, feed_folder), catalog_book,
                                     f"{work}/books", f"{work}/rejects", f"{work}/checkpoint")
    streamed = feed_streams.record_ingest_result(spark, catalog_book, f"{work}/books")
    batch = catalog_load.new_books(
        clean.clean_products(read_table(spark, sf_small, "product_records")), catalog_book)
    fields = ["upc", "price_no_tax", "tax", "stock"]
    new = streamed.join(catalog_book.select("book_id"), "book_id", "left_anti")
    assert as_multiset(new.select(*fields).collect()) == as_multiset(
        batch.select(*fields).collect())
    top = catalog_book.agg(F.max("book_id")).first()[0]
    ids = [r.book_id for r in new.collect()]
    assert len(ids) == len(set(ids)) and min(ids) > top


def test_stopped_record_ingest_goes_on_where_it_was(spark, sf_small):
    work = tempfile.mkdtemp(prefix="shelfwise-ingest-")
    catalog_book = read_table(spark, sf_small, "catalog_book")
    # The latest records arrive first, so that later files replace what is stored.
    records = read_table(spark, sf_small, "product_records")
    middle = records.agg(F.percentile_approx("scraped_at", 0.5)).first()[0]

    def ingest(part):
        part.coalesce(1).write.mode("append").parquet(f"{work}/feed")
        query = feed_streams.start_record_ingest(_stream(spark, f"{work}/feed"), catalog_book, f"{work}/books",
                                                 f"{work}/rejects", f"{work}/checkpoint")
        rows = feed_streams.record_ingest_result(spark, catalog_book, f"{work}/books").collect()
        return query, {r.upc: r for r in rows if r.upc is not None}

    _, before = ingest(records.where(F.col("scraped_at") > middle))
    _, after = ingest(records.where(F.col("scraped_at") <= middle))
    assert len(after) > len(before) and all(after[upc].book_id == r.book_id for upc, r in before.items())
    assert any(after[upc] != r for upc, r in before.items())
    batch = catalog_load.new_books(clean.clean_products(records), catalog_book).drop("book_id").collect()
    assert as_multiset(after[r.upc][1:] for r in batch) == as_multiset(batch)
    # A repeat and one new book: only their states are touched.
    book = records.where(F.col("upc") == batch[0].upc).limit(1)
    query, again = ingest(book.union(book.withColumn("upc", F.lit("made-up-upc"))))
    assert again[batch[0].upc] == after[batch[0].upc] and len(again) == len(after) + 1
    updated = {p.batchId: p.stateOperators[0].numRowsUpdated for p in query.recentProgress}
    assert max(updated.values()) == 2
    rejects = clean.reject_bad_records(records).count()
    assert read_batches(spark, f"{work}/rejects", feed_streams.REJECT_LOG).count() == rejects


@pytest.fixture(scope="module")
def folder_tables(spark, sf_small):
    """The tables that streams read, as folders of several part files."""
    root = tempfile.mkdtemp(prefix="shelfwise-folders-")
    for name in ("product_records", "catalog_book", "crawl_pages"):
        read_table(spark, sf_small, name).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


@pytest.mark.parametrize("job", [
    jobs.stream_books_per_category, jobs.stream_hourly_category_counts,
    jobs.stream_detail_extraction], ids=lambda job: job.__name__)
def test_streams_read_folder_tables_like_single_files(spark, sf_small, folder_tables, job):
    expected = as_multiset(job(spark, sf_small).collect())
    assert expected and as_multiset(job(spark, folder_tables).collect()) == expected


def test_record_ingest_reads_folder_tables(spark, sf_small, folder_tables):
    upcs = lambda root: sorted(str(r.upc) for r in jobs.stream_record_ingest(spark, root).collect())
    assert upcs(folder_tables) == upcs(sf_small)
