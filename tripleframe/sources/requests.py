"""The service request log: one row per logged request, parameters in a ``params`` struct.

A retried request is logged twice as an identical row, so answering code keeps one row per
``request_id``. Parameters are used exactly as logged (no trimming or case folding).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.session import read_table


def read_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Scan ``api_requests.parquet`` under ``tables``."""
    return read_table(spark, tables, "api_requests")


def requests_of(log: DataFrame, endpoint: str) -> DataFrame:
    """One row per ``request_id`` of ``endpoint``; retried copies collapse into one."""
    return log.filter(F.col("endpoint") == F.lit(endpoint)).dropDuplicates(["request_id"])


def param(name: str) -> F.Column:
    """A field of the ``params`` struct."""
    return F.col("params").getField(name)


def asked_nodes(log: DataFrame, endpoint: str | None = None, fields: tuple[str, ...] = ("node",)) -> DataFrame:
    """Distinct ``(graph, node)`` named by the given parameter fields, nulls dropped, untrimmed."""
    rows = log if endpoint is None else log.filter(F.col("endpoint") == F.lit(endpoint))
    named = None
    for field in fields:
        part = rows.select("graph", param(field).alias("node"))
        named = part if named is None else named.unionByName(part)
    return named.filter(F.col("node").isNotNull()).distinct()


def connection_pairs(log: DataFrame) -> DataFrame:
    """Distinct ``(graph, start, end)`` of connection requests with both ends given."""
    return (
        log.filter(F.col("endpoint") == F.lit("connViewer"))
        .select("graph", param("start_node").alias("start"), param("end_node").alias("end"))
        .filter(F.col("start").isNotNull() & F.col("end").isNotNull())
        .distinct()
    )
