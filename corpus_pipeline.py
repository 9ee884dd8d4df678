"""From raw documents to token ids: the corpus stages in order, each kept on storage.

``run`` writes what a stage returns as Parquet and hands the table read back to
the next one, so a failure costs one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchboard.llm.benchmark_leaks import without_benchmark_leaks
from switchboard.llm.byte_pairs import encoded_documents, vocabulary_file
from switchboard.llm.languages import in_known_languages
from switchboard.llm.near_duplicates import without_near_duplicates
from switchboard.llm.personal_data import without_personal_data
from switchboard.llm.shared import Scratch
from switchboard.sources.tables import read_table


def known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents whose text fits no known language."""
    return in_known_languages(docs)


def one_of_each(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def unseen_benchmark(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that hold an item of the benchmark."""
    return without_benchmark_leaks(docs, read_table(spark, root, "benchmark"))


def redacted(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace personal data in the texts."""
    return without_personal_data(docs)


def tokens(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts, and decode them again as a check."""
    return encoded_documents(docs.select("doc_id", "text"), vocabulary_file("byte_bpe_50k.json"))


STAGES = [
    ("languages", known_languages),
    ("near duplicates", one_of_each),
    ("benchmark", unseen_benchmark),
    ("personal data", redacted),
    ("tokens", tokens),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table below ``root``."""
    docs, scratch = read_table(spark, root, "documents"), Scratch(spark)
    for k, (name, stage) in enumerate(STAGES):
        docs = scratch.store(stage(spark, docs, root), name.replace(" ", "-"))
        if k:
            scratch.drop(STAGES[k - 1][0].replace(" ", "-"))
    return docs
