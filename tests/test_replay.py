"""Replayed requests and kept tables, on a small graph with answers worked out by hand."""

import datetime

import pytest

from tripleframe.plans import answers, ranking, replay

TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"
TRIPLES = [("<a>", "<p>", "<b>"), ("<a>", "<p>", "<c>"), ("<b>", "<p>", "<c>"), ("<a>", TYPE, "<x#K>"), ("<b>", TYPE, "<x#K>"), ("<b>", "<p>", None)]
# Made-up requests: endpoint, graph, parameters and the number of rows that answer them.
REQUESTS = [
    ("countEdges", "g", {}, 1),
    ("countEdges", "g", {}, 1),
    ("countEdges", "unknown", {}, 0),
    ("predicateDistribution", "g", {}, 2),
    ("edgeFinder", "g", {}, 1),
    ("partialRead", "g", {"source": "edgeFinder", "label": "K"}, 1),
    ("partialRead", "g", {"source": "edgeFinder", "label": "L"}, 0),
    ("directNeighbors", "g", {"node": "<b>", "k": 0}, 3),
    ("directNeighbors", "g", {"node": "<b>", "k": 2}, 2),
    ("connViewer", "g", {"start_node": "<a>", "end_node": "<c>", "patterns": [1, 4]}, 2),
    ("suggestedEntryPoints", "g", {"method": "PageRanking", "k": 2}, 2),
    ("getGraphs", None, {}, 1),
    ("madeUp", "g", {}, 0),
    (None, None, {}, 0),
]


@pytest.fixture(scope="module")
def tables(spark, data_dir, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("replay"))
    schema = spark.read.parquet(f"{data_dir}/sf0.001/api_requests.parquet").schema
    at = datetime.datetime(2024, 1, 1)
    values = [{"request_id": i, "endpoint": e, "graph": g, "params": p, "logged_at": at, "requested_at": at} for i, (e, g, p, _) in enumerate(REQUESTS)]
    rows = [tuple(v.get(name) for name in schema.names) for v in values]
    # The first request was logged twice.
    spark.createDataFrame(rows + rows[:1], schema).write.parquet(f"{folder}/api_requests.parquet")
    spark.createDataFrame([("g", *t) for t in TRIPLES], "graph string, subject string, predicate string, object string").write.parquet(f"{folder}/triples.parquet")
    return folder


def test_one_result_for_every_request(spark, tables, tmp_path):
    store = str(tmp_path / "replay")
    results = replay.replay_requests(spark, tables, store).collect()
    assert sorted((r.request_id, r.n_rows) for r in results) == [(i, n) for i, (*_, n) in enumerate(REQUESTS)]
    assert {r.request_id for r in results if not r.known} == {12, 13}
    assert [r.n_edges for r in replay.result_of(spark, store, 1).collect()] == [5]
    assert replay.result_of(spark, store, 2).count() == 0
    assert {tuple(r.nodes) for r in replay.result_of(spark, store, 9).collect()} == {("<a>", "<c>"), ("<a>", "<b>", "<c>")}
    # Most rank flows to the class and to <c>, which have two links each and pass nothing on.
    assert {r.node for r in replay.result_of(spark, store, 10).collect()} == {"<x#K>", "<c>"}
    assert replay.result_of(spark, store, 12) is None


def test_subgraph_reads_kept_paths(spark, tables, tmp_path):
    store = str(tmp_path / "paths")
    answers.find_connections(spark, tables, store)
    found = {(r.subject, r.object) for r in answers.connection_subgraph(spark, f"{tables}/nowhere", store).collect()}
    assert found == {("<a>", "<c>"), ("<a>", "<b>"), ("<b>", "<c>")}


def test_kept_ids_never_change(spark, tables, tmp_path):
    store, more = str(tmp_path / "ids"), str(tmp_path / "more")
    before = {(r.graph, r.node): r.id for r in ranking.node_dictionary(spark, tables, store).collect()}
    triples = spark.read.parquet(f"{tables}/triples.parquet")
    triples.union(spark.createDataFrame([("g", "<new>", "<p>", "<a>"), ("h", "<a>", "<p>", "<b>")], triples.schema)).write.parquet(f"{more}/triples.parquet")
    edges = ranking.encode_edges(spark, more, store).collect()
    after = {(r.graph, r.node): r.id for r in spark.read.parquet(f"{store}/dictionary").collect()}
    assert before.items() <= after.items() and len(after) == len(before) + 3 == len(set(after.values()))
    assert len(edges) == 7 and all((after[r.graph, r.subject], after[r.graph, r.object]) == (r.src, r.dst) for r in edges)
