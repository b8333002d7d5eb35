import random
from collections import deque

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck, rows_of_spark
from tripleframe.operators import numbering
from tripleframe.plans import ranking as rk
from tripleframe.sources.triples import graph_nodes, read_triples

P = "<http://example.org/p>"


def iri(n) -> str:
    return f"<http://example.org/node{n}>"


def graph(spark, edges, name="g"):
    rows = [(name, iri(s), P, iri(o)) for s, o in edges]
    return spark.createDataFrame(rows, "graph string, subject string, predicate string, object string")


# Made-up graphs: twelve nodes with two or three links each, and a chain of four busy shops.
_RNG = random.Random(41)
LINKS = {n: sorted(_RNG.sample([m for m in range(1, 13) if m != n], _RNG.choice([2, 3]))) for n in range(1, 10)}
SHOPS = {50: [51] + [500] * 4, 51: [52] + [510] * 6, 52: [53] + [520] * 8, 53: [530] * 11, 60: [50], 61: [60], 62: [53]}


def edges_of(adj):
    return [(s, o) for s, outs in adj.items() for o in outs]


def scores(df, col="importance"):
    return {r.node: r[col] for r in df.collect()}


def plain_bfs(adj, s):
    dist, paths = {s: 0}, {s: 1}
    q = deque([s])
    while q:
        u = q.popleft()
        for v in sorted(set(adj.get(u, ()))):
            if v == u:
                continue
            if v not in dist:
                dist[v], paths[v] = dist[u] + 1, paths[u]
                q.append(v)
            elif dist[v] == dist[u] + 1:
                paths[v] += paths[u]
    return dist, paths


CASES = [
    (rk.in_degree, rk.ASKED_IN_DEGREE_SQL),
    (rk.out_degree, rk.ASKED_OUT_DEGREE_SQL),
    (rk.top_hubs, rk.TOP_HUBS_SQL),
    (rk.max_degree_nodes, rk.MAX_DEGREE_NODES_SQL),
    (rk.start_node, rk.START_NODE_SQL),
    (rk.adjacency_lists, rk.ADJACENCY_LISTS_SQL),
    (rk.neighbor_fanout, rk.NEIGHBOR_FANOUT_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    tables = f"{data_dir}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


def test_dictionary_round_trip(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    edges = rk.encode_graph(spark, tables)
    t = rk.read_triples(spark, tables)
    assert edges.count() == t.filter(F.col("subject") != F.col("object")).count()
    dictionary = edges.sparkSession.read.parquet(edges.inputFiles()[0].rsplit("/edges/", 1)[0] + "/dictionary")
    assert dictionary.groupBy("graph", "id").count().filter("count > 1").count() == 0
    decoded = (
        edges.join(dictionary.withColumnRenamed("node", "s2").withColumnRenamed("id", "src"), ["graph", "src"])
        .join(dictionary.withColumnRenamed("node", "o2").withColumnRenamed("id", "dst"), ["graph", "dst"])
        .filter((F.col("s2") != F.col("subject")) | (F.col("o2") != F.col("object")))
    )
    assert decoded.count() == 0
    assert rows_of_spark(dictionary.select("graph", "node")) == rows_of_spark(graph_nodes(t))


def test_nodes_with_one_number_are_numbered_again(spark, monkeypatch):
    monkeypatch.setattr(numbering, "BITS", 14)
    t = graph(spark, [(i, i + 1) for i in range(300)]).unionByName(graph(spark, [(i, i + 1) for i in range(300)], "other"))
    numbers = numbering.NodeNumbers(t)
    assert numbers.shared
    terms = numbers.terms().collect()
    assert len(terms) == len({r.number for r in terms}) == 602
    assert {(r.graph, r.node) for r in numbers.named(numbers.terms().select("graph", F.col("number").alias("node")), "node").collect()} == {
        (r.graph, r.node) for r in terms
    }
