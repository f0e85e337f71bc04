"""Table scans and append-only table stores.

Input tables live as ``<root>/<name>.parquet`` (a file or a folder of part
files).  A :class:`TableStore` keeps the tables a job writes in the same
layout; every load writes its rows of a table into a new
``load_id=<id>/attempt=<uuid>`` folder and then records that attempt in an
append-only progress log.  Readers see only recorded attempts, so rows of an
attempt cut short by a crash stay invisible and nothing is ever deleted; a
restart writes a new attempt.  A store may sit on top of a read-only *seed*
folder holding the tables as they were before the first load.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.errors import AnalysisException

from shelfwise.schemas import TABLES

LOAD_COLUMN = "load_id"
ATTEMPT_COLUMN = "attempt"
PROGRESS = StructType([StructField(LOAD_COLUMN, StringType(), True),
                       StructField("step", StringType(), True),
                       StructField(ATTEMPT_COLUMN, StringType(), True)])


def is_missing(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing has been written there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str,
               schema: StructType | None = None) -> DataFrame:
    """Scan ``<root>/<name>.parquet`` with its declared schema."""
    schema = schema or TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def write_table(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write a DataFrame as Parquet part files into ``path``."""
    df.write.mode(mode).parquet(path)


class TableStore:
    """Append-only tables under ``root``, optionally layered on a seed folder."""

    def __init__(self, spark: SparkSession, root: str, seed: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seed = seed

    # -- layout -----------------------------------------------------------
    def path(self, name: str) -> str:
        return table_path(self.root, name)

    def _store_schema(self, name: str) -> StructType:
        return StructType(TABLES[name].fields + [StructField(LOAD_COLUMN, StringType(), True),
                                                 StructField(ATTEMPT_COLUMN, StringType(), True)])

    def _readable(self, path: str) -> bool:
        try:
            self.spark.read.parquet(path).schema
            return True
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return False

    def exists(self, name: str) -> bool:
        return self._readable(self.path(name))

    def ensure(self, *names: str) -> None:
        """Create each table, empty, if it does not exist yet."""
        for name in names:
            if not self.exists(name):
                empty = self.spark.createDataFrame([], TABLES[name])
                empty.write.mode("errorifexists").parquet(
                    f"{self.path(name)}/{LOAD_COLUMN}=created/{ATTEMPT_COLUMN}={uuid.uuid4().hex}")

    # -- reads ------------------------------------------------------------
    def read(self, name: str, exclude_load: str | None = None) -> DataFrame:
        """All rows of a table: seed rows plus every load, optionally minus one load."""
        columns = TABLES[name].fieldNames()
        parts = []
        if self.seed is not None and self._readable(table_path(self.seed, name)):
            parts.append(read_table(self.spark, self.seed, name))
        if self.exists(name):
            stored = self._committed_rows(name)
            if exclude_load is not None:
                stored = stored.where(F.col(LOAD_COLUMN) != F.lit(exclude_load))
            parts.append(stored.select(*columns))
        if not parts:
            return self.spark.createDataFrame([], TABLES[name])
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def _committed_rows(self, name: str) -> DataFrame:
        stored = self.spark.read.schema(self._store_schema(name)).parquet(self.path(name))
        attempts = (self._progress().where(F.col("step") == F.lit(name))
                    .select(LOAD_COLUMN, ATTEMPT_COLUMN))
        return stored.join(attempts, [LOAD_COLUMN, ATTEMPT_COLUMN], "left_semi")

    def read_load(self, name: str, load_id: str) -> DataFrame:
        stored = self._committed_rows(name)
        return stored.where(F.col(LOAD_COLUMN) == F.lit(load_id)).select(*TABLES[name].fieldNames())

    # -- writes -----------------------------------------------------------
    def write_load(self, df: DataFrame, name: str, load_id: str) -> str:
        """Write ``df`` as a new attempt of this load's rows of ``name``; returns the attempt."""
        attempt = uuid.uuid4().hex
        df.select(*TABLES[name].fieldNames()).write.mode("errorifexists").parquet(
            f"{self.path(name)}/{LOAD_COLUMN}={load_id}/{ATTEMPT_COLUMN}={attempt}")
        return attempt

    # -- progress ---------------------------------------------------------
    def _progress_path(self) -> str:
        return f"{self.root}/_progress"

    def _progress(self) -> DataFrame:
        """One recorded attempt per (load, step): the first recorded, if a step was redone."""
        try:
            log = self.spark.read.schema(PROGRESS).parquet(self._progress_path())
            log.schema
        except AnalysisException as error:
            if not is_missing(error):
                raise
            log = self.spark.createDataFrame([], PROGRESS)
        return log.groupBy(LOAD_COLUMN, "step").agg(F.min(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN))

    def completed_steps(self, load_id: str) -> set[str]:
        """Steps of a load that finished, as recorded by :meth:`mark_done`."""
        rows = self._progress().where(F.col(LOAD_COLUMN) == F.lit(load_id)).select("step").collect()
        return {row.step for row in rows}

    def mark_done(self, load_id: str, step: str, attempt: str) -> None:
        """Record that ``attempt`` holds the complete rows of ``step`` for this load."""
        marker = self.spark.createDataFrame([(load_id, step, attempt)], PROGRESS)
        marker.write.mode("errorifexists").parquet(
            f"{self._progress_path()}/entry={uuid.uuid4().hex}")
