"""From raw documents to a training corpus in token ids, stage by stage.

Each stage is a function of (spark, docs, tables) that works on all documents the stage before it kept.
``run`` writes what a stage returns as Parquet in the session's shared folder and reads it back as the
next one's documents, so a lost executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripleframe.llm import decontamination, language_id, mixing, simhash, token_files
from tripleframe.llm.storage import stored
from tripleframe.session import read_table, work_dir


def in_known_languages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that are in none of the languages the table labels."""
    return language_id.in_known_languages(docs)


def one_of_each_group(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.one_of_each_group(docs)


def uncontaminated(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Drop documents that repeat passages of the benchmark."""
    return decontamination.uncontaminated(docs, read_table(spark, tables, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take each document as often as its source's target weight asks for."""
    return mixing.mixed_documents(docs)


def as_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Write the documents' token ids and read them back: (doc_id, metadata, start, token_ids)."""
    path = work_dir(spark, "corpus-tokens")
    token_files.write_tokens(docs, path, token_files.default_tokenizer())
    return token_files.read_tokens(spark, path)


STAGES = [
    ("language ID", in_known_languages),
    ("SimHash near-dedup", one_of_each_group),
    ("benchmark decontamination", uncontaminated),
    ("mixing sources to target weights", mixed),
    ("token-ID output", as_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents in ``tables``."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
