"""Typed values from scraped text, as built-in Column expressions.

Every function takes and returns a Column, so the conversions run inside
Spark's generated code with no Python in the row path.
"""

from __future__ import annotations

import sys
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Rating words and their star counts; matching is exact and case-sensitive.
RATING_WORDS = {"One": 1, "Two": 2, "Three": 3, "Four": 4, "Five": 5}

INT_MAX = 2147483647


def _unicode_digit_table() -> tuple[str, str]:
    """Every non-ASCII decimal digit and its ASCII digit, derived from Unicode data."""
    source, target = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        value = unicodedata.decimal(ch, None)
        if value is not None and unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(value))
    return "".join(source), "".join(target)


_DIGITS_FROM, _DIGITS_TO = _unicode_digit_table()


def ascii_digits(col: Column) -> Column:
    """Replace decimal digits of any script by the ASCII digit of the same value."""
    return F.translate(col, _DIGITS_FROM, _DIGITS_TO)


def rating_from_word(word: Column) -> Column:
    """'One'..'Five' give 1..5; any other word, or NULL, gives NULL."""
    mapping = F.create_map(*[x for k, v in RATING_WORDS.items() for x in (F.lit(k), F.lit(v))])
    return F.try_element_at(mapping, word).cast("int")


def stock_digits(availability: Column) -> Column:
    """Digits N of the first '(N available)', '' when there is none."""
    return F.regexp_extract(availability, r"\((\p{Nd}+) available\)", 1)


def stock_from_availability(availability: Column) -> Column:
    """N of the first '(N available)'; 0 when absent; NULL when N does not fit an INT."""
    digits = stock_digits(availability)
    return (F.when(availability.isNull(), F.lit(None).cast("int"))
            .when(digits == "", F.lit(0))
            .otherwise(ascii_digits(digits).try_cast("int")))


def stock_overflows(availability: Column) -> Column:
    """True when the available count is present but above 2147483647."""
    digits = stock_digits(availability)
    return (digits != "") & ascii_digits(digits).try_cast("int").isNull()


def price_digits(text: Column) -> Column:
    """Only the decimal digits (any script, as ASCII) and dots of a price text."""
    return ascii_digits(F.regexp_replace(text, r"[^\p{Nd}.]", ""))


def price_is_bad(text: Column) -> Column:
    """True when the kept characters hold more than one dot or only a dot."""
    kept = price_digits(text)
    dots = F.length(kept) - F.length(F.regexp_replace(kept, r"\.", ""))
    return text.isNotNull() & ((dots > 1) | (kept == ".") | (
        (kept != "") & kept.try_cast("decimal(18,2)").isNull()))


def price_amount(text: Column) -> Column:
    """The amount of a price text, rounded half up to 2 places; '' gives 0.00; bad gives NULL."""
    kept = price_digits(text)
    amount = F.when(kept == "", F.lit(0).cast("decimal(18,2)")).otherwise(
        kept.try_cast("decimal(18,2)"))
    return F.when(price_is_bad(text), F.lit(None).cast("decimal(18,2)")).otherwise(amount)


# White space that ``str.strip`` removes: any Unicode white space character.
_EDGE_SPACE = r"^[\p{IsWhite_Space}]+|[\p{IsWhite_Space}]+$"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing Unicode white space."""
    return F.regexp_replace(col, _EDGE_SPACE, "")


def review_count(text: Column) -> Column:
    """Optional sign then ASCII digits, fitting an INT, after stripping; else NULL."""
    core = strip_space(text)
    return F.when(core.rlike(r"^[+-]?[0-9]+$"), core.try_cast("int"))


def review_count_is_bad(text: Column) -> Column:
    return text.isNotNull() & review_count(text).isNull()
