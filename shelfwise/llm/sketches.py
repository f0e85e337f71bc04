"""Document fingerprints: the smallest hashes of a text's word shingles.

A sketch is the ascending array of the ``SKETCH_SIZE`` smallest distinct shingle
hashes.  Sketches of parts merge to the sketch of the whole, and two of them
estimate resemblance, containment and the number of distinct shingles.  All functions
are DataFrame expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SKETCH_SIZE = 128
SHINGLE_WORDS = 5


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is worked out once, however often ``body`` names it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def sketch(text: Column, size: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> Column:
    """The sketch of a text's runs of ``width`` words between white space, in small letters.

    A text of fewer words gives one shingle of all of them; null or no words, an empty sketch.
    """
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[\x20\x09-\x0D]+"), "")

    def shingles(hashes: Column) -> Column:
        last = F.greatest(F.size(hashes) - width, F.lit(0))
        return F.transform(F.sequence(F.lit(0), last),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(width)]))

    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.when(
        F.size(hashes) == 0, F.array().cast("array<bigint>")).otherwise(
        F.slice(F.sort_array(F.array_distinct(shingles(hashes))), 1, size)))


def merge(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """The sketch of two texts' shingles together."""
    return F.slice(F.sort_array(F.array_union(a, b)), 1, size)


def _shared_and_union(a: Column, b: Column, size: int) -> tuple[Column, Column]:
    """Of the smallest hashes of both together, those that both hold, and all."""
    union = merge(a, b, size)
    return F.size(F.array_intersect(F.array_intersect(a, b), union)), F.size(union)


def resemblance(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated shared shingles over all shingles of two texts; 1 for two empty sketches."""
    shared, union = _shared_and_union(a, b, size)
    return F.when(union == 0, 1.0).otherwise(shared / union)


def distinct_shingles(a: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated number of distinct shingles; exact below ``size``."""
    reach = (F.element_at(a, -1).cast("double") + 2.0 ** 63) / 2.0 ** 64
    return F.when(F.size(a) < size, F.size(a).cast("double")).otherwise((size - 1) / reach)


def containment(a: Column, b: Column, size: int = SKETCH_SIZE) -> Column:
    """Estimated share of the shingles of ``a`` that ``b`` holds too (0 to 1); 1 if ``a`` is empty."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(
        F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def fingerprint(a: Column) -> Column:
    """A sketch as text, for storing and comparing."""
    return F.concat_ws(".", F.transform(a, lambda h: F.hex(h)))
