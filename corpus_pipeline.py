"""From raw documents to token files: the stages of a training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and works on all that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfwise.llm import decontamination, language_id, mixing, similarity_join, token_files
from shelfwise.session import work_folder

# Below this, a typical word of the text fits several languages about as well.
LEAST_LANGUAGE_SCORE = 0.4


def _numbered(docs: DataFrame) -> dict[str, Column]:
    """All columns under names that no operator uses."""
    return {f"_{i}": F.col(f"`{c}`") for i, c in enumerate(docs.columns)}


def _restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    return found.select(*[F.col(f"_{i}").alias(c) for i, c in enumerate(docs.columns)])


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those of no clear language.

    If no document names its language, there is nothing to tell languages by, and all texts
    with letters stay.
    """
    model = language_id.fit(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language_id.predict(docs, model, carry=_numbered(docs))
    clear = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)
    return _restored(found.where(clear), docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of similar ones."""
    return similarity_join.keep_one_of_each(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = decontamination.find_contamination(docs, benchmark, _numbered(docs))
    clean = ~decontamination.is_contaminated(decontamination.hit_words(), F.col("n_words"))
    return _restored(found.where(clean), docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take every document as often as its source's target weight asks for."""
    planned = mixing.plan_copies(docs.select("doc_id", "text", "source", *[
        c.alias(n) for n, c in _numbered(docs).items()]))
    taken = planned.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return _restored(taken, docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files and return their index."""
    return token_files.tokenize_to_files(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark", drop_benchmark_texts),
    ("mix", mix_sources),
    ("tokens", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; every stage's result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = work_folder(spark, f"corpus-{name}")
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
