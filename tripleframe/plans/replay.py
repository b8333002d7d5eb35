"""Replay the whole request log in batch: every endpoint's requests answered by one Spark job each.

``<store>/results`` has exactly one row for each request, also for those without an answer.
``<store>/answers/<endpoint>`` has the answers' rows: by ``request_id``, or, for statistics that don't
depend on the request, once for each graph. :func:`result_of` reads the answer to one request. Tables that
several endpoints need (class edges, top closeness) are computed once.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.operators import schema, search, stats
from tripleframe.plans import answers
from tripleframe.session import work_dir, written
from tripleframe.sources.requests import param, read_requests, requests_of
from tripleframe.sources.triples import read_triples

# Endpoints answered once for each graph.
GRAPH_LEVEL: dict[str, Callable[[DataFrame], DataFrame]] = {
    "countEdges": stats.count_edges,
    "countNodes": stats.count_nodes,
    "countNodesV2": stats.node_breakdown,
    "getClasses": stats.graph_classes,
    "classDistribution": stats.class_distribution,
    "predicateDistribution": stats.predicate_distribution,
    "degreeDistribution": stats.degree_distribution,
    "inDegree": stats.in_degree_stats,
    "outDegree": stats.out_degree_stats,
}


def _answers(spark: SparkSession, tables: str, store: str) -> dict[str, DataFrame]:
    """The stored answers of every endpoint; those without a ``request_id`` hold for a graph, or for all requests."""

    def keep(endpoint: str, rows: DataFrame) -> DataFrame:
        return written(rows, f"{store}/answers/{endpoint}")

    t, log = read_triples(spark, tables), read_requests(spark, tables)
    node_search = requests_of(log, "autoComplete").select(
        "request_id", "graph", param("text").alias("text"), param("kind").alias("kind")
    )
    edges = keep("edgeFinder", schema.class_edges(t))
    collapsed = keep("collapsedGraph", schema.collapsed_schema(edges))
    asked = answers.closeness_asked(log, "suggestedEntryPoints", "calculateCentrality")
    closeness = answers.closeness_for(t, asked, f"{store}/shared/closeness")
    others = {
        **{endpoint: job(t) for endpoint, job in GRAPH_LEVEL.items()},
        "getGraphs": stats.graph_catalog(read_triples(spark, tables, complete=False)).withColumnRenamed("graph", "name"),
        "autoComplete": search.search_predicates(t, node_search.filter(F.col("kind") == "Predicate")).unionByName(
            search.search_nodes(t, node_search.filter(F.col("kind") == "Node")), allowMissingColumns=True
        ),
        "directNeighbors": search.neighbors(t, answers.neighbor_requests(log)),
        "calculateCentrality": answers.centrality_lookup(spark, tables, f"{store}/shared/centrality", closeness),
        "connViewer": answers.find_connections_of(t, log),
        "suggestedEntryPoints": answers.suggest_entry_points(spark, tables, f"{store}/shared/entry-points", closeness=closeness),
        "partialRead": answers.class_drilldown_of(edges, log).unionByName(
            answers.collapsed_drilldown_of(collapsed, log), allowMissingColumns=True
        ),
    }
    return {"edgeFinder": edges, "collapsedGraph": collapsed} | {endpoint: keep(endpoint, rows) for endpoint, rows in others.items()}


def _key(rows: DataFrame) -> list[str]:
    """What an endpoint's answers are found by: the request, its graph, or nothing."""
    return [name for name in ("request_id", "graph") if name in rows.columns][:1]


def replay_requests(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """``(request_id, endpoint, graph, known, n_rows)``: the stored result of every logged request."""
    store = store or work_dir(spark, "replay")
    requests = read_requests(spark, tables).dropDuplicates(["request_id"]).select("request_id", "endpoint", "graph")
    found = _answers(spark, tables, store)
    counts = []
    for endpoint, rows in found.items():
        asked, key = requests.filter(F.col("endpoint") == endpoint), _key(rows)
        if key:
            counted = asked.join(rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n_rows")), key)
        else:
            counted = asked.withColumn("n_rows", F.lit(rows.count()))
        counts.append(counted.select("request_id", "n_rows"))
    results = requests.join(reduce(DataFrame.unionByName, counts), "request_id", "left").select(
        "request_id",
        "endpoint",
        "graph",
        F.coalesce(F.col("endpoint").isin(list(found)), F.lit(False)).alias("known"),
        F.coalesce("n_rows", F.lit(0)).cast("long").alias("n_rows"),
    )
    return written(results, f"{store}/results")


def result_of(spark: SparkSession, store: str, request_id: int) -> DataFrame | None:
    """The rows that answer one replayed request; None if it is not in the log or its endpoint is unknown."""
    request = spark.read.parquet(f"{store}/results").filter(F.col("request_id") == request_id).first()
    if request is None or not request.known:
        return None
    rows = spark.read.parquet(f"{store}/answers/{request.endpoint}")
    for name in _key(rows):
        rows = rows.filter(F.col(name) == F.lit(request[name]))
    return rows
