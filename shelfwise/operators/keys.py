"""Dense surrogate keys that continue after the existing ones.

A global ``row_number`` would pull every row into one task.  Instead the rows
are range-partitioned on the ordering, numbered inside each partition, and
each partition gets an offset from the row counts of the partitions before
it.  The numbered rows are checkpointed first, so the sampled range bounds,
and with them the numbering, stay fixed however often later stages run or
are retried.  The per-partition counts are one row per partition, a table
whose size is set by the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfwise.session import checkpoint_dir

_PART = "_key_part"
_ROW = "_key_row"


def _as_columns(order: list[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def assign_dense_keys(rows: DataFrame, key: str, order: list[str | Column],
                      start_after: Column | int = 0,
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``key`` = start_after + 1, 2, ... in ``order`` (ascending, nulls first).

    ``start_after`` may be a scalar Column, such as the largest existing key
    from ``existing.agg(max(key)).scalar()``; a NULL counts as 0.  Rows that tie on
    ``order`` still get distinct consecutive keys.
    """
    spark = rows.sparkSession
    checkpoint_dir(spark)
    cols = _as_columns(order)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (rows.repartitionByRange(parts, *cols)
                .sortWithinPartitions(*cols)
                .withColumn(_PART, F.spark_partition_id())
                .withColumn(_ROW, F.monotonically_increasing_id()
                            - F.shiftleft(F.col(_PART).cast("long"), 33))
                .checkpoint(eager=True))
    counts = numbered.groupBy(_PART).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        _PART,
        (F.sum("_n").over(Window.orderBy(_PART)) - F.col("_n")).alias("_offset"))
    base = start_after if isinstance(start_after, Column) else F.lit(start_after)
    return (numbered.join(F.broadcast(offsets), _PART)
            .withColumn(key, (F.coalesce(base, F.lit(0)).cast("long")
                              + F.col("_offset") + F.col(_ROW) + F.lit(1)).cast("long"))
            .drop(_PART, _ROW, "_offset"))


def max_key(existing: DataFrame, key: str) -> Column:
    """The largest existing key as a lazy scalar Column (NULL when there is none)."""
    return existing.agg(F.max(key)).scalar()
