"""Shared fixtures: one local session and the folders of the test tables."""

from __future__ import annotations

import os
import tempfile

import duckdb
import pytest

from shelfwise.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="shelfwise-tests", shuffle_partitions=4,
                            conf={"spark.driver.memory": "4g"})
    session.sparkContext.setLogLevel("ERROR")
    session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="shelfwise-test-checkpoint-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf_small(data_root) -> str:
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(data_root) -> str:
    """Small tables with NULLs, repeated rows and repeated keys."""
    return os.path.join(data_root, "odd")


TABLES = ["dim_category", "dim_book", "fact_book", "catalog_category", "catalog_book",
          "catalog_book_category", "product_records", "crawl_pages",
          "feed_deliveries"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table of ``folder`` as a view, in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con
