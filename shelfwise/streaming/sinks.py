"""Stream sources and exactly-once folder sinks.

A micro-batch sink writes batch ``n`` into a new folder
``<folder>/batch_id=n/attempt=<uuid>`` and then records the attempt in an
append-only commit log beside it.  Readers take one recorded attempt per
batch, so a batch that a restarted query replays is still counted once, and
an attempt cut short before its record stays invisible.  Nothing is deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfwise.schemas import TABLES
from shelfwise.sources.tables import is_missing, table_path

BATCH_COLUMN = "batch_id"


def stream_files(spark: SparkSession, folder: str, schema: StructType,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming DataFrame over the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stream over the table ``<root>/<name>.parquet``, be it one file or a folder of files."""
    # A stream takes a single file only when a pattern names it.
    return stream_files(spark, f"{table_path(root, name)[:-1]}[t]", TABLES[name])


COMMITS = StructType([StructField(BATCH_COLUMN, LongType(), True),
                      StructField("attempt", StringType(), True)])


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    folder = folder.rstrip("/")
    attempt = uuid.uuid4().hex
    df.write.mode("errorifexists").parquet(f"{folder}/{BATCH_COLUMN}={batch_id}/attempt={attempt}")
    df.sparkSession.createDataFrame([(batch_id, attempt)], COMMITS).write.mode(
        "errorifexists").parquet(f"{folder}_commits/entry={uuid.uuid4().hex}")


def read_batches(spark: SparkSession, folder: str, schema: StructType,
                 before: int | None = None) -> DataFrame:
    """All rows a folder sink holds (optionally only batches before ``before``)."""
    full = StructType(schema.fields + [StructField(BATCH_COLUMN, LongType(), True),
                                       StructField("attempt", StringType(), True)])
    try:
        rows = spark.read.schema(full).parquet(folder)
        commits = spark.read.schema(COMMITS).parquet(f"{folder.rstrip('/')}_commits")
        rows.schema, commits.schema
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], full).drop("attempt")
    chosen = commits.groupBy(BATCH_COLUMN).agg(F.min("attempt").alias("attempt"))
    rows = rows.join(chosen, [BATCH_COLUMN, "attempt"], "left_semi").drop("attempt")
    if before is not None:
        rows = rows.where(F.col(BATCH_COLUMN) < F.lit(before))
    return rows


def run_available(query_writer, checkpoint: str) -> StreamingQuery:
    """Run a stream over everything available now, then stop; resumable from ``checkpoint``."""
    query = (query_writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return query
