"""Counting the tokens of whole texts with a tokenizer compiled to a transducer."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm.token_pieces import PieceTokenizer

TOKEN_LIMIT = 2048


def read_definition(path: str | None = None) -> str:
    """The text of a tokenizer file; by default the word tokenizer in ``TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
              encoding="utf-8") as file:
        return file.read()


def count_tokens(docs: DataFrame, definition: str, keep: list[str], text: str = "text") -> DataFrame:
    """Columns ``keep`` with ``n_tokens`` of every text; a null text has none."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    chosen = docs.select(*keep, F.col(text).alias("_text"))
    schema = chosen.drop("_text").schema.add("n_tokens", "long")

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = None
        for batch in batches:
            tokenizer = tokenizer or PieceTokenizer(shared.value)
            counts = tokenizer.count(iter(batch.pop("_text")))
            yield batch.assign(n_tokens=counts.astype(np.int64))

    return chosen.mapInPandas(run, schema)


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.withColumn("n_bytes", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long"))
    return (count_tokens(sized, read_definition(), ["doc_id", "n_bytes"])
            .withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT))
