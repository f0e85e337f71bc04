"""First and last rows per group by an explicit ordering.

``min(struct(order..., payload...))`` is an ordinary aggregate: it combines
map-side before the shuffle, so a group that holds a third of all rows costs
one small buffer per task instead of one huge window partition.  Struct
comparison runs left to right, which makes the pick deterministic once the
payload is part of the struct.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_by_order(df: DataFrame, keys: list[str], order: list[str], payload: list[str],
                   last: bool = False) -> DataFrame:
    """One row per ``keys``: the payload of the first (or last) row in ``order``."""
    packed = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                      *[F.col(c) for c in payload])
    pick = F.max(packed) if last else F.min(packed)
    return (df.groupBy(*keys).agg(pick.alias("_first"))
            .select(*keys, *[F.col(f"_first.{c}").alias(c) for c in payload],
                    *[F.col(f"_first._o{i}").alias(f"_order_{c}") for i, c in enumerate(order)]))
