"""Scalar conversions of scraped text, including the awkward inputs scrapers produce."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from shelfwise.functions.parsing import (price_amount, price_is_bad, rating_from_word,
                                         review_count, stock_from_availability,
                                         stock_overflows)


def _one(spark, expr, value, dtype="string"):
    return spark.createDataFrame([(value,)], f"v {dtype}").select(expr(F.col("v"))).first()[0]


@pytest.mark.parametrize("word,expected", [("One", 1), ("Two", 2), ("Three", 3), ("Four", 4),
                                           ("Five", 5), ("one", None), ("three", None),
                                           ("Zero", None), (None, None), (" One", None)])
def test_rating_words(spark, word, expected):
    assert _one(spark, rating_from_word, word) == expected


@pytest.mark.parametrize("text,expected", [
    ("In stock (22 available)", 22), ("In stock", 0), ("Out of stock", 0),
    ("(3 Available)", 0), ("(1 available) (9 available)", 1), ("(007 available)", 7),
    ("(99999999999 available)", None)])
def test_stock_texts(spark, text, expected):
    assert _one(spark, stock_from_availability, text) == expected


def test_stock_overflow_flag(spark):
    assert _one(spark, stock_overflows, "(99999999999 available)") is True
    assert _one(spark, stock_overflows, "In stock (2 available)") is False


@pytest.mark.parametrize("text,expected", [
    ("£51.77", Decimal("51.77")), ("Â£51.77", Decimal("51.77")),
    ("£1,234.50", Decimal("1234.50")), ("", Decimal("0.00")), ("free", Decimal("0.00")),
    ("-£5.00", Decimal("5.00")), ("12,50 €", Decimal("1250.00")), ("Rs. 20", Decimal("0.20")),
    ("£٣", Decimal("3.00")), ("£20.055", Decimal("20.06")), ("£1.005", Decimal("1.01")),
    ("1.2.3", None), (".", None), ("5.", Decimal("5.00"))])
def test_price_texts(spark, text, expected):
    assert _one(spark, price_amount, text) == expected


def test_bad_prices_are_flagged(spark):
    assert _one(spark, price_is_bad, "1.2.3") is True
    assert _one(spark, price_is_bad, ".") is True
    assert _one(spark, price_is_bad, "£3.10") is False


@pytest.mark.parametrize("text,expected", [("7", 7), ("+7", 7), ("-3", -3), (" 12 ", 12),
                                           ("7.0", None), ("", None), ("1_000", None),
                                           ("99999999999", None), ("٣", None)])
def test_review_counts(spark, text, expected):
    assert _one(spark, review_count, text) == expected
