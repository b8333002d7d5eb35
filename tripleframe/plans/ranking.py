"""Degree, traversal and ranking jobs over a folder of tables.

Jobs that the service runs for a set of requested nodes take those nodes from the request log;
graph-wide rankings run for every graph. Jobs whose results are reused later write them below a
store folder (by default a fresh folder under the session's checkpoint folder) and return the
written copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.operators import degrees, pagerank as pr, traversal
from tripleframe.plans.sql import VALID_TRIPLES_SQL
from tripleframe.session import path_exists, work_dir, written
from tripleframe.sources.requests import asked_nodes, read_requests
from tripleframe.sources.triples import graph_nodes, read_triples, with_predicates

# Predicates of the person-to-person network used by the social rankings.
KNOWS = "<http://vocab.socnet.test/ns#knows>"
FOLLOWS = "<http://vocab.socnet.test/ns#follows>"
LIKES = "<http://vocab.socnet.test/ns#likes>"
SOCIAL_PREDICATES = (KNOWS, FOLLOWS, LIKES)


def in_degree(spark: SparkSession, tables: str) -> DataFrame:
    """In-degree of every node named in the request log (0 when unknown)."""
    return degrees.in_degree(read_triples(spark, tables), asked_nodes(read_requests(spark, tables)))


ASKED_IN_DEGREE_SQL = f"""
WITH asked AS (SELECT DISTINCT graph, params.node AS node FROM api_requests WHERE params.node IS NOT NULL)
SELECT a.graph, a.node, (SELECT count(*) FROM {VALID_TRIPLES_SQL} t WHERE t.graph = a.graph AND t.object = a.node)
       AS degree
FROM asked a
"""


def out_degree(spark: SparkSession, tables: str) -> DataFrame:
    """Out-degree of every node named in the request log (0 when unknown)."""
    return degrees.out_degree(read_triples(spark, tables), asked_nodes(read_requests(spark, tables)))


ASKED_OUT_DEGREE_SQL = f"""
WITH asked AS (SELECT DISTINCT graph, params.node AS node FROM api_requests WHERE params.node IS NOT NULL)
SELECT a.graph, a.node, (SELECT count(*) FROM {VALID_TRIPLES_SQL} t WHERE t.graph = a.graph AND t.subject = a.node)
       AS degree
FROM asked a
"""


def top_hubs(spark: SparkSession, tables: str) -> DataFrame:
    """The ten subjects of highest out-degree per graph."""
    return degrees.top_hubs(read_triples(spark, tables), 10)


TOP_HUBS_SQL = f"""
SELECT graph, node, degree FROM (
  SELECT graph, subject AS node, count(*) AS degree,
         row_number() OVER (PARTITION BY graph ORDER BY count(*) DESC, subject) AS rn
  FROM {VALID_TRIPLES_SQL} GROUP BY graph, subject) WHERE rn <= 10
"""


def max_degree_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Top in-degree object and top out-degree subject per graph."""
    return degrees.max_degree_nodes(read_triples(spark, tables))


MAX_DEGREE_NODES_SQL = f"""
SELECT graph, direction, node, degree FROM (
  SELECT graph, 'in' AS direction, object AS node, count(*) AS degree,
         row_number() OVER (PARTITION BY graph ORDER BY count(*) DESC, object) AS rn
  FROM {VALID_TRIPLES_SQL} GROUP BY graph, object
  UNION ALL
  SELECT graph, 'out', subject, count(*),
         row_number() OVER (PARTITION BY graph ORDER BY count(*) DESC, subject)
  FROM {VALID_TRIPLES_SQL} GROUP BY graph, subject) WHERE rn = 1
"""


def start_node(spark: SparkSession, tables: str) -> DataFrame:
    """Traversal start per graph: the max-degree node with the larger total degree."""
    return degrees.start_node(read_triples(spark, tables))


START_NODE_SQL = f"""
WITH m AS ({MAX_DEGREE_NODES_SQL}),
s AS (SELECT m.graph, m.direction, m.node,
             (SELECT count(*) FROM {VALID_TRIPLES_SQL} t WHERE t.graph = m.graph AND t.object = m.node)
           + (SELECT count(*) FROM {VALID_TRIPLES_SQL} t WHERE t.graph = m.graph AND t.subject = m.node) AS total_degree
      FROM m)
SELECT graph, node, total_degree FROM (
  SELECT *, row_number() OVER (PARTITION BY graph ORDER BY total_degree DESC, direction = 'out') AS rn FROM s)
WHERE rn = 1
"""


def adjacency_lists(spark: SparkSession, tables: str) -> DataFrame:
    """Sorted out-neighbour list of every node with non-loop out-triples."""
    return degrees.adjacency_lists(read_triples(spark, tables))


ADJACENCY_LISTS_SQL = f"""
SELECT graph, subject AS node, list_sort(list(object)) AS neighbors, count(*) AS degree
FROM {VALID_TRIPLES_SQL} WHERE subject <> object GROUP BY graph, subject
"""


def node_dictionary(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Unique 64-bit id per node, kept in ``<store>/dictionary``.

    Nodes that a kept dictionary lacks are added to it; the ids of the others never change.
    """
    path = f"{store or work_dir(spark, 'dictionary')}/dictionary"
    t = read_triples(spark, tables)
    if not path_exists(spark, path):
        return written(degrees.node_dictionary(t), path)
    degrees.node_dictionary(t, spark.read.parquet(path)).write.mode("append").parquet(path)
    nodes = graph_nodes(t)
    return spark.read.parquet(path).join(nodes, ["graph", "node"], "left_semi")


def encode_edges(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Non-loop triples as id pairs, with the ids that :func:`node_dictionary` keeps in the same ``store``."""
    store = store or work_dir(spark, "encoded")
    t = read_triples(spark, tables)
    dictionary = node_dictionary(spark, tables, store)
    return degrees.encode_edges(t, dictionary)


def encode_graph(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Write the node dictionary and the encoded edges of every graph; return the written edges."""
    store = store or work_dir(spark, "encoded")
    return written(encode_edges(spark, tables, store), f"{store}/edges")


def neighbor_fanout(spark: SparkSession, tables: str) -> DataFrame:
    """Object lists of each requested neighbourhood centre and of its distinct objects."""
    centers = asked_nodes(read_requests(spark, tables), "directNeighbors")
    return degrees.neighbor_fanout(read_triples(spark, tables), centers)


NEIGHBOR_FANOUT_SQL = f"""
WITH t AS {VALID_TRIPLES_SQL},
c AS (SELECT DISTINCT graph, params.node AS center FROM api_requests
      WHERE endpoint = 'directNeighbors' AND params.node IS NOT NULL),
m AS (SELECT graph, center, center AS node FROM c
      UNION SELECT c.graph, c.center, t.object FROM c JOIN t ON t.graph = c.graph AND t.subject = c.center),
f AS (SELECT graph, subject AS node, list_sort(list(object)) AS objects, count(*) AS degree FROM t GROUP BY 1, 2)
SELECT m.graph, m.center, m.node, coalesce(f.objects, []) AS objects, coalesce(f.degree, 0) AS degree
FROM m LEFT JOIN f ON f.graph = m.graph AND f.node = m.node
"""


def _centrality_sources(spark: SparkSession, tables: str) -> DataFrame:
    return asked_nodes(read_requests(spark, tables), "calculateCentrality").withColumnRenamed("node", "source")


def shortest_paths(spark: SparkSession, tables: str) -> DataFrame:
    """BFS distances and shortest-path counts from each requested centrality node."""
    return traversal.shortest_paths(read_triples(spark, tables), _centrality_sources(spark, tables))


def closeness(spark: SparkSession, tables: str) -> DataFrame:
    """Unnormalised closeness of each requested centrality node."""
    return traversal.closeness(read_triples(spark, tables), _centrality_sources(spark, tables))


def bounded_closeness(spark: SparkSession, tables: str) -> DataFrame:
    """Closeness counting only nodes within six hops of each requested node."""
    return traversal.closeness(read_triples(spark, tables), _centrality_sources(spark, tables), max_hops=6)


def betweenness(spark: SparkSession, tables: str) -> DataFrame:
    """The nodes through which the shortest paths from the requested centrality nodes run."""
    return traversal.betweenness(read_triples(spark, tables), _centrality_sources(spark, tables))


def pack_paths(spark: SparkSession, tables: str) -> DataFrame:
    """One row per requested source listing its destinations with distance and path count."""
    return traversal.pack_paths(read_triples(spark, tables), _centrality_sources(spark, tables))


def hub_distances(spark: SparkSession, tables: str) -> DataFrame:
    """Least hops from every node to each of its graph's ten hubs that it reaches."""
    return traversal.hub_distances(read_triples(spark, tables), 10)


def closeness_candidates(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nodes per graph reaching most of its ten hubs."""
    return traversal.closeness_candidates(traversal.hub_distances(read_triples(spark, tables), 10), 10)


def top_closeness_of(t: DataFrame, store: str, n_hubs: int = 10, k: int = 10) -> DataFrame:
    """Heuristic top closeness of ``t``; hub distances, candidates and scores are written to ``store``."""
    distances = written(traversal.hub_distances(t, n_hubs), f"{store}/hub_distances")
    candidates = written(traversal.closeness_candidates(distances, k), f"{store}/candidates")
    return written(traversal.top_closeness(t, candidates), f"{store}/closeness")


def top_closeness(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Closeness of the ten nodes reaching most of the ten highest out-degree hubs, per graph."""
    return top_closeness_of(read_triples(spark, tables), store or work_dir(spark, "closeness"))


def social_closeness(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Top-closeness heuristic on the ``knows`` network of each graph."""
    t = with_predicates(read_triples(spark, tables), [KNOWS])
    return top_closeness_of(t, store or work_dir(spark, "social-closeness"))


def pagerank(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Ten PageRank rounds over every graph; the ranking is written to ``<store>/pagerank``."""
    store = store or work_dir(spark, "pagerank")
    return written(pr.pagerank(read_triples(spark, tables)), f"{store}/pagerank")


def social_pagerank(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """PageRank over the knows, follows and likes triples of each graph."""
    store = store or work_dir(spark, "social-pagerank")
    t = with_predicates(read_triples(spark, tables), list(SOCIAL_PREDICATES))
    return written(pr.pagerank(t), f"{store}/pagerank")


def pagerank_mass_stop(spark: SparkSession, tables: str) -> DataFrame:
    """Eroding PageRank with the total-mass stopping rule, per graph."""
    return pr.pagerank_mass_stop(read_triples(spark, tables))


def social_graph(t: DataFrame) -> DataFrame:
    """The knows, follows and likes triples."""
    return t.filter(F.col("predicate").isin(list(SOCIAL_PREDICATES)))
