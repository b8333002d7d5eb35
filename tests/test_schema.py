import pytest

from tests.compare import assert_same, duck
from tripleframe.operators import components
from tripleframe.operators.components import connected_components
from tripleframe.plans import schema as sc
from tripleframe.sources.triples import read_triples
from tripleframe.vocab import RDF_TYPE

CASES = [
    (sc.class_edges, sc.CLASS_EDGE_COUNTS_SQL),
    (sc.class_matrix, sc.CLASS_WEIGHTS_SQL),
    (sc.class_matrix_dense, sc.DENSE_CLASS_WEIGHTS_SQL),
    (sc.log_class_matrix, sc.LOG_CLASS_WEIGHTS_SQL),
    (sc.class_shares, sc.CLASS_WEIGHT_SHARES_SQL),
    (sc.collapsed_schema, sc.COLLAPSED_SCHEMA_SQL),
    (sc.collapsed_matrix, sc.COLLAPSED_WEIGHTS_SQL),
    (sc.untyped_nodes, sc.UNTYPED_NODES_SQL),
    (sc.class_properties, sc.CLASS_PROPERTIES_SQL),
    (sc.suggest_classes, sc.SUGGESTED_CLASSES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    tables = f"{data_dir}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


def test_totals_agree(spark, data_dir):
    tables = f"{data_dir}/sf0.01"
    edges = {r.graph: r.s for r in sc.class_edges(spark, tables).groupBy("graph").agg({"nr": "sum"})
             .withColumnRenamed("sum(nr)", "s").collect()}
    matrix = {r.graph: r.s for r in sc.class_matrix(spark, tables).groupBy("graph").agg({"weight": "sum"})
              .withColumnRenamed("sum(weight)", "s").collect()}
    collapsed = {r.graph: r.s for r in sc.collapsed_matrix(spark, tables).groupBy("graph").agg({"weight": "sum"})
                 .withColumnRenamed("sum(weight)", "s").collect()}
    assert edges == matrix == collapsed
    shares = sc.class_shares(spark, tables).groupBy("graph").agg({"share": "sum"}).collect()
    for r in shares:
        assert r["sum(share)"] == pytest.approx(1.0)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_components_match_a_plain_search(spark, data_dir, folder):
    tables = f"{data_dir}/{folder}"
    links, nodes = {}, set()
    for r in read_triples(spark, tables).collect():
        ends = [x for x in (r.subject, r.object) if x.startswith(("<", "_:"))]
        nodes.update((r.graph, x) for x in ends)
        if len(ends) == 2 and r.predicate != RDF_TYPE:
            links.setdefault((r.graph, ends[0]), set()).add((r.graph, ends[1]))
            links.setdefault((r.graph, ends[1]), set()).add((r.graph, ends[0]))
    want = {}
    for start in sorted(nodes, key=lambda x: (x[0], x[1].encode())):
        if start in want:
            continue
        island, waiting = {start}, [start]
        while waiting:
            fresh = links.get(waiting.pop(), set()) - island
            island |= fresh
            waiting.extend(fresh)
        want.update({node: (start[1], len(island)) for node in island})
    rows = sc.connected_components(spark, tables).collect()
    assert len(rows) == len(want)
    assert {(r.graph, r.node): (r.component, r.n_nodes) for r in rows} == want


def test_components_of_a_chain_and_a_loop(spark):
    chain = [("g", f"<n{i * 37 % 101:03}>", "<next>", f"<n{(i + 1) * 37 % 101:03}>") for i in range(100)]
    other = [("h", "<n000>", "<next>", "<n000>"), ("h", "<n001>", RDF_TYPE, "<C>"), ("h", "<n001>", "<name>", '"n"')]
    t = spark.createDataFrame(chain + other, "graph string, subject string, predicate string, object string")
    rows = connected_components(t).collect()
    assert {(r.component, r.n_nodes) for r in rows if r.graph == "g"} == {("<n000>", 101)}
    assert sorted((r.node, r.component, r.n_nodes) for r in rows if r.graph == "h") == [(x, x, 1) for x in ("<C>", "<n000>", "<n001>")]
    assert connected_components(t.limit(0)).collect() == []


def test_components_are_found_by_number(spark, monkeypatch):
    # A node that most others end up linked to has a row for each of them, so rounds must not carry terms.
    seen, stars = [], components.stars
    monkeypatch.setattr(components, "stars", lambda links: seen.append(links.dtypes) or stars(links))
    t = spark.createDataFrame([("g", "<b>", "<p>", "<a>"), ("g", "<c>", "<p>", "<b>"), ("g", "<d>", "<p>", '"x"')], "graph string, subject string, predicate string, object string")
    rows = sorted(tuple(r) for r in connected_components(t).collect())
    assert rows == [("g", "<a>", "<a>", 3), ("g", "<b>", "<a>", 3), ("g", "<c>", "<a>", 3), ("g", "<d>", "<d>", 1)]
    assert dict(seen[0])["a"] == dict(seen[0])["b"] == "bigint"
