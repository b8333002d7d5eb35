"""The stored triple table: one row per triple of a named graph, bag semantics.

Columns are ``graph, subject, predicate, object``, all strings. Rows damaged by old loaders may have
null terms; :func:`valid_triples` keeps only complete rows, which is what every statistic counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.session import read_table

TRIPLE_COLUMNS = ("graph", "subject", "predicate", "object")
TRIPLE_SCHEMA = "graph string, subject string, predicate string, object string"


def valid_triples(t: DataFrame) -> DataFrame:
    """Rows with subject, predicate and object all present; repeated rows are kept."""
    return t.filter(F.col("subject").isNotNull() & F.col("predicate").isNotNull() & F.col("object").isNotNull())


def read_triples(spark: SparkSession, tables: str, complete: bool = True) -> DataFrame:
    """Scan ``triples.parquet`` under ``tables``; with ``complete`` only rows without null terms.

    The filter is a plain column predicate, so it reaches the Parquet scan as ``IsNotNull`` pushdown,
    and later projections prune the columns that a job does not read.
    """
    t = read_table(spark, tables, "triples").select(*TRIPLE_COLUMNS)
    return valid_triples(t) if complete else t


def graph_nodes(t: DataFrame) -> DataFrame:
    """Distinct ``(graph, node)`` over subjects and objects, literals included, predicates excluded."""
    return (
        t.select("graph", F.col("subject").alias("node"))
        .unionByName(t.select("graph", F.col("object").alias("node")))
        .distinct()
    )


def with_predicates(t: DataFrame, predicates: list[str]) -> DataFrame:
    """Only the triples whose predicate is in ``predicates``."""
    return t.filter(F.col("predicate").isin(list(predicates)))
