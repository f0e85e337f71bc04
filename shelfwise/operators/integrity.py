"""Constraint checks for tables stored without enforced constraints.

Each check returns violations as ``table_name, rule, column_name, value, rows``
so that all checks of a schema union into one report.  Every check is one
aggregation or one anti join; none collects data to the driver.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_TEXT = 255


def _report(df: DataFrame, table: str, rule: str, column: str) -> DataFrame:
    return df.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
                     F.lit(column).alias("column_name"),
                     F.col("value").cast("string").alias("value"),
                     F.col("rows").cast("long").alias("rows"))


def null_keys(df: DataFrame, table: str, column: str) -> DataFrame:
    nulls = (df.where(F.col(column).isNull()).agg(F.count(F.lit(1)).alias("rows"))
             .where(F.col("rows") > 0).select(F.lit(None).cast("string").alias("value"), "rows"))
    return _report(nulls, table, "null_key", column)


def repeated_values(df: DataFrame, table: str, columns: list[str], rule: str) -> DataFrame:
    """Non-NULL values (or value tuples) held by more than one row."""
    present = df.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns]))
    value = F.concat_ws(",", *[F.col(c).cast("string") for c in columns])
    repeated = (present.groupBy(*columns).agg(F.count(F.lit(1)).alias("rows"))
                .where(F.col("rows") > 1).select(value.alias("value"), "rows"))
    return _report(repeated, table, rule, ",".join(columns))


def orphans(child: DataFrame, table: str, column: str, parent: DataFrame,
            parent_column: str) -> DataFrame:
    """Non-NULL foreign key values absent from the parent; rows = child rows."""
    keys = parent.select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
    missing = (child.where(F.col(column).isNotNull()).groupBy(column)
               .agg(F.count(F.lit(1)).alias("rows"))
               .join(keys.distinct(), column, "left_anti")
               .select(F.col(column).alias("value"), "rows"))
    return _report(missing, table, "orphan", column)


def too_long(df: DataFrame, table: str, column: str, limit: int = MAX_TEXT) -> DataFrame:
    long_values = (df.where(F.length(column) > limit).groupBy(column)
                   .agg(F.count(F.lit(1)).alias("rows"))
                   .select(F.col(column).alias("value"), "rows"))
    return _report(long_values, table, "too_long", column)


def union_all(reports: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), reports)
