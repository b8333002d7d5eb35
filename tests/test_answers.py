from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tests.test_plans import physical_plan
from tripleframe.operators import paths
from tripleframe.plans import answers as an

CASES = [
    (an.filter_predicates, an.KEPT_PREDICATES_SQL),
    (an.match_triples, an.NODE_TRIPLES_SQL),
    (an.neighbors, an.NEIGHBOR_EDGES_SQL),
    (an.search_predicates, an.PREDICATE_SEARCH_SQL),
    (an.search_nodes, an.NODE_SEARCH_SQL),
    (an.class_drilldown, an.CLASS_DRILLDOWN_SQL),
    (an.collapsed_drilldown, an.COLLAPSED_DRILLDOWN_SQL),
    (an.centrality_lookup, an.CENTRALITY_VALUES_SQL),
    (an.find_connections, an.FIRST_PATHS_SQL),
    (an.connection_subgraph, an.CONNECTION_TRIPLES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    tables = f"{data_dir}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


@pytest.mark.parametrize("pattern", sorted(an.paths.PATTERNS))
def test_pattern_matches_sql(spark, data_dir, pattern):
    tables = f"{data_dir}/sf0.01"
    assert_same(an.pattern_for_pairs(spark, tables, pattern), duck(tables), an.PATTERN_PATHS_SQL[pattern])


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_connection_counts_match_listed_paths(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    t, log = an.read_triples(spark, tables), an.read_requests(spark, tables)
    listed = Counter((r.request_id, r.pattern) for r in an.find_connections_of(t, log, limit=10**6).select("request_id", "pattern").collect())
    shown = Counter((r.request_id, r.pattern) for r in an.find_connections_of(t, log).select("request_id", "pattern").collect())
    rows = an.connection_counts(spark, tables).collect()
    graphs = {r.graph for r in t.select("graph").distinct().collect()}
    asked = {r.request_id: (r.graph, r.params.patterns) for r in log.filter("endpoint = 'connViewer'").collect()}
    chosen = {(i, p) for i, (g, patterns) in asked.items() if g in graphs for p in patterns or [] if p in an.paths.PATTERNS}
    assert len(rows) == len(chosen)
    assert {(r.request_id, r.pattern): (r.n_paths, r.n_shown) for r in rows} == {k: (listed[k], shown[k]) for k in chosen}


def test_shared_midpoint_does_not_multiply_requests(spark):
    # Forty requests whose starts share one class node; each end has a neighbour of its own in that class.
    n = 40
    rows = [("g", f"<s{i}>", "<type>", "<C>") for i in range(n)] + [("g", f"<x{i}>", "<type>", "<C>") for i in range(n)]
    rows += [("g", f"<x{i}>", "<near>", f"<e{i}>") for i in range(n)]
    t = spark.createDataFrame(rows, "graph string, subject string, predicate string, object string")
    pairs = spark.createDataFrame([("g", f"<s{i}>", f"<e{i}>") for i in range(n)], "graph string, start string, end string")
    edges = an.paths.EndpointEdges(t, pairs, ["graph", "start", "end"])
    assert sum(half.count() for half in an.paths.half_paths(edges, "FBF", an.F.lit(True))) == n
    found = {tuple(r.nodes) for r in an.paths.pattern_paths(edges, 11).collect()}
    assert found == {(f"<s{i}>", "<C>", f"<x{i}>", f"<e{i}>") for i in range(n)}


def test_few_first_hops_meet_the_triples_without_shuffling_them(spark):
    rows = [("g", f"<n{i}>", "<next>", f"<n{i + 1}>") for i in range(50)]
    t = spark.createDataFrame(rows, "graph string, subject string, predicate string, object string")
    pairs = spark.createDataFrame([("g", "<n0>", "<n3>"), ("g", "<n9>", "<n12>")], "graph string, start string, end string")
    edges = an.paths.EndpointEdges(t, pairs, ["graph", "start", "end"])
    assert all("SortMergeJoin" not in physical_plan(half) for half in an.paths.half_paths(edges, "FFF", F.lit(True)))
    found = {tuple(r.nodes) for r in an.paths.pattern_paths(edges, 7).collect()}
    assert found == {("<n0>", "<n1>", "<n2>", "<n3>"), ("<n9>", "<n10>", "<n11>", "<n12>")}


def test_shared_end_is_stored_once_for_all_requests(spark):
    # Thirty requests start at one hub with fifty edges; their ends have one edge each.
    rows = [("g", f"<x{i}>", "<type>", "<hub>") for i in range(50)] + [("g", f"<x{i}>", "<near>", f"<e{i}>") for i in range(30)]
    t = spark.createDataFrame(rows, "graph string, subject string, predicate string, object string")
    pairs = spark.createDataFrame([("g", "<hub>", f"<e{i}>") for i in range(30)], "graph string, start string, end string")
    edges = an.paths.EndpointEdges(t, pairs, ["graph", "start", "end"])
    assert edges.near.count() == 50 + 30
    # The hub's edges are not followed for each request, as every end has fewer.
    assert [side.count() for side in edges.by_side("BF", F.lit(True))] == [0, 30]
    assert {tuple(r.nodes) for r in an.paths.pattern_paths(edges, 6).collect()} == {("<hub>", f"<x{i}>", f"<e{i}>") for i in range(30)}


def test_first_paths_of_many_parallel_triples(spark):
    """S and E are linked to two midpoints by a thousand predicates each: two million paths, of which thirty are asked for."""
    links = [(n, f"<p{i:04}>", m) for i in range(1000) for n, m in [("<S>", "<m1>"), ("<m1>", "<E>"), ("<S>", "<m2>"), ("<m2>", "<E>")]]
    links += [("<S>", "<p0000>", "<m1>"), ("<m1>", "<q>", "<m2>"), ("<m1>", "<q>", "<m2>")]
    t = spark.createDataFrame([("g", *x) for x in links], "graph string, subject string, predicate string, object string")
    kind = "request_id int, graph string, start string, end string, preds array<string>, mode string, patterns array<int>"
    few = [f"<p{i:04}>" for i in range(2)]
    requests = [(1, "g", "<S>", "<E>", [], None, [4]), (2, "g", "<S>", "<E>", [*few, "<q>"], None, [4, 7]), (3, "g", "<S>", "<E>", [], None, [7])]

    def kept(predicate):
        return an.predicate_kept(F.col("preds"), F.col("mode"), predicate)

    found = paths.first_paths(t, spark.createDataFrame(requests, kind), ["request_id"], kept, 30).orderBy("request_id", "rank").collect()
    got = {n: [(r.pattern, r.nodes[1:-1], r.predicates) for r in found if r.request_id == n] for n in (1, 2, 3)}
    second = [f"<p{i:04}>" for i in range(1000)]
    # The first predicate leads from S to m1 twice.
    assert got[1] == [(4, ["<m1>"], ["<p0000>", second[i // 2]]) for i in range(30)]
    twice = ["<p0000>", "<p0000>", "<p0001>"]
    plain = [(4, [m], [a, b]) for m, firsts in (("<m1>", twice), ("<m2>", few)) for a, b in sorted((a, b) for a in firsts for b in few)]
    longer = sorted([a, "<q>", b] for a in twice for b in few for _ in range(2))
    assert got[2] == plain + [(7, ["<m1>", "<m2>"], p) for p in longer]
    assert got[3] == [(7, ["<m1>", "<m2>"], ["<p0000>", "<q>", second[i // 4]]) for i in range(30)]
