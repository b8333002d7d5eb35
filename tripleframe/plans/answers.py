"""Batch answers to the logged service requests, one job per endpoint.

Each job keeps one row per ``request_id`` of its endpoint (retries repeat rows) and answers all of
them in one Spark plan against the graph the request names. A request for an unknown graph finds
no triples and so gets no rows. Parameters are used exactly as logged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripleframe.operators import degrees, paths, schema, search
from tripleframe.operators.pagerank import pagerank
from tripleframe.plans import ranking
from tripleframe.plans.schema import CLASS_EDGE_COUNTS_SQL, COLLAPSED_SCHEMA_SQL, set_name_sql
from tripleframe.plans.sql import label_sql
from tripleframe.session import broadcast_if_small, cut_lineage, path_exists, work_dir, written
from tripleframe.sources.requests import asked_nodes, connection_pairs, param, read_requests, requests_of
from tripleframe.sources.store import GraphStore
from tripleframe.sources.triples import read_triples, valid_triples

MAX_PATHS = 30


def predicate_kept(predicates: Column, mode: Column, predicate: Column) -> Column:
    """Whether a request's include or exclude list keeps ``predicate``.

    An empty list keeps everything in both modes; a null or unknown mode means include.
    """
    listed = F.coalesce(F.array_contains(predicates, predicate), F.lit(False))
    return F.when(F.size(predicates) == 0, F.lit(True)).when(mode == F.lit("Exclude"), ~listed).otherwise(listed)


def _connection_requests(log: DataFrame) -> DataFrame:
    return requests_of(log, "connViewer").select(
        "request_id",
        "graph",
        param("start_node").alias("start"),
        param("end_node").alias("end"),
        F.coalesce(param("predicates"), F.array().cast("array<string>")).alias("preds"),
        param("predicate_mode").alias("mode"),
        F.array_distinct(F.filter(F.coalesce(param("patterns"), F.array().cast("array<int>")),
                                  lambda p: (p >= 1) & (p <= 14))).alias("patterns"),
    )


def filter_predicates(spark: SparkSession, tables: str) -> DataFrame:
    """``(request_id, predicate, n_triples)``: predicates each connection request's filter keeps."""
    t = read_triples(spark, tables)
    counts = t.groupBy("graph", "predicate").agg(F.count(F.lit(1)).alias("n_triples"))
    req = _connection_requests(read_requests(spark, tables)).select("request_id", "graph", "preds", "mode")
    return (
        counts.join(req, "graph")
        .filter(predicate_kept(F.col("preds"), F.col("mode"), F.col("predicate")))
        .select("request_id", "predicate", "n_triples")
    )


KEPT_PREDICATES_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) request_id, graph, coalesce(params.predicates, []) AS preds,
                  params.predicate_mode AS mode FROM api_requests WHERE endpoint = 'connViewer'),
c AS (SELECT graph, predicate, count(*) AS n_triples FROM triples
      WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL GROUP BY 1, 2)
SELECT r.request_id, c.predicate, c.n_triples FROM r JOIN c ON c.graph = r.graph
WHERE len(r.preds) = 0
   OR (r.mode = 'Exclude' AND NOT coalesce(list_contains(r.preds, c.predicate), false))
   OR (coalesce(r.mode, '') <> 'Exclude' AND coalesce(list_contains(r.preds, c.predicate), false))
"""


def match_triples(spark: SparkSession, tables: str) -> DataFrame:
    """Triples having a logged node as subject or as object, per (graph, node) named anywhere."""
    t = read_triples(spark, tables)
    nodes = asked_nodes(read_requests(spark, tables), None, ("node", "start_node", "end_node"))
    seeds = broadcast_if_small(nodes)
    as_subject = t.join(seeds.withColumnRenamed("node", "subject"), ["graph", "subject"]).select(
        "graph", F.col("subject").alias("node"), F.lit("subject").alias("position"), "subject", "predicate", "object"
    )
    as_object = t.join(seeds.withColumnRenamed("node", "object"), ["graph", "object"]).select(
        "graph", F.col("object").alias("node"), F.lit("object").alias("position"), "subject", "predicate", "object"
    )
    return as_subject.unionByName(as_object)


NODE_TRIPLES_SQL = """
WITH n AS (SELECT DISTINCT graph, node FROM (
  SELECT graph, params.node AS node FROM api_requests UNION ALL
  SELECT graph, params.start_node FROM api_requests UNION ALL
  SELECT graph, params.end_node FROM api_requests) WHERE node IS NOT NULL),
t AS (SELECT * FROM triples WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL)
SELECT n.graph, n.node, 'subject' AS position, t.subject, t.predicate, t.object
FROM n JOIN t ON t.graph = n.graph AND t.subject = n.node
UNION ALL
SELECT n.graph, n.node, 'object', t.subject, t.predicate, t.object
FROM n JOIN t ON t.graph = n.graph AND t.object = n.node
"""


def pattern_for_pairs(spark: SparkSession, tables: str, pattern: int) -> DataFrame:
    """Every path of one pattern between the logged connection pairs, without predicate filter."""
    pairs = connection_pairs(read_requests(spark, tables))
    edges = paths.EndpointEdges(read_triples(spark, tables), pairs, ["graph", "start", "end"])
    return paths.pattern_paths(edges, pattern).select("graph", "start", "end", *paths.PATH_COLUMNS)


def path_f(spark: SparkSession, tables: str) -> DataFrame:
    """Paths of shape S->E between the logged connection pairs."""
    return pattern_for_pairs(spark, tables, 1)


def path_b(spark: SparkSession, tables: str) -> DataFrame:
    """Paths of shape S<-E between the logged connection pairs."""
    return pattern_for_pairs(spark, tables, 2)


def path_fb(spark: SparkSession, tables: str) -> DataFrame:
    """Paths of shape S->a<-E between the logged connection pairs."""
    return pattern_for_pairs(spark, tables, 3)


def path_ff(spark: SparkSession, tables: str) -> DataFrame:
    """Paths of shape S->a->E between the logged connection pairs."""
    return pattern_for_pairs(spark, tables, 4)


def path_bb(spark: SparkSession, tables: str) -> DataFrame:
    """Paths of shape S<-a<-E between the logged connection pairs."""
    return pattern_for_pairs(spark, tables, 5)


def path_bf(spark: SparkSession, tables: str) -> DataFrame:
    """Paths of shape S<-a->E between the logged connection pairs."""
    return pattern_for_pairs(spark, tables, 6)


def path_fff(spark: SparkSession, tables: str) -> DataFrame:
    """Paths of shape S->a->b->E between the logged connection pairs."""
    return pattern_for_pairs(spark, tables, 7)


def path_ffb(spark: SparkSession, tables: str) -> DataFrame:
    """Paths of shape S->a->b<-E between the logged connection pairs."""
    return pattern_for_pairs(spark, tables, 8)


def path_bbb(spark: SparkSession, tables: str) -> DataFrame:
    """Paths of shape S<-a<-b<-E between the logged connection pairs."""
    return pattern_for_pairs(spark, tables, 9)


def path_fbb(spark: SparkSession, tables: str) -> DataFrame:
    """Paths of shape S->a<-b<-E between the logged connection pairs."""
    return pattern_for_pairs(spark, tables, 10)


def path_fbf(spark: SparkSession, tables: str) -> DataFrame:
    """Paths of shape S->a<-b->E between the logged connection pairs."""
    return pattern_for_pairs(spark, tables, 11)


def path_bbf(spark: SparkSession, tables: str) -> DataFrame:
    """Paths of shape S<-a<-b->E between the logged connection pairs."""
    return pattern_for_pairs(spark, tables, 12)


def path_bff(spark: SparkSession, tables: str) -> DataFrame:
    """Paths of shape S<-a->b->E between the logged connection pairs."""
    return pattern_for_pairs(spark, tables, 13)


def path_bfb(spark: SparkSession, tables: str) -> DataFrame:
    """Paths of shape S<-a->b<-E between the logged connection pairs."""
    return pattern_for_pairs(spark, tables, 14)


def find_connections_of(t: DataFrame, log: DataFrame, limit: int = MAX_PATHS) -> DataFrame:
    """``(request_id, rank, pattern, hops, nodes, predicates)``: the first ``limit`` paths per request.

    Paths follow each request's chosen patterns under its predicate filter and are ordered by
    pattern, nodes and predicates.
    """
    req = _connection_requests(log).filter(
        F.col("start").isNotNull() & F.col("end").isNotNull() & (F.size("patterns") > 0)
    )

    def allowed(p: Column) -> Column:
        return predicate_kept(F.col("preds"), F.col("mode"), p)

    bindings = req.select("request_id", "graph", "start", "end", "preds", "mode", "patterns")
    found = paths.first_paths(t, bindings, ["request_id"], allowed, limit)
    return found.select("request_id", F.col("rank").cast("int").alias("rank"), *paths.PATH_COLUMNS)


def find_connections(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """First thirty paths of each logged connection request, kept in the new folder ``<store>/paths``."""
    found = find_connections_of(read_triples(spark, tables), read_requests(spark, tables))
    return written(found, f"{store or work_dir(spark, 'connections')}/paths")


def connection_subgraph(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """Distinct stored triples on each connection request's paths.

    The paths are those that :func:`find_connections` kept in ``store``; if there are none, it runs first.
    """
    kept = store is not None and path_exists(spark, f"{store}/paths")
    found = spark.read.parquet(f"{store}/paths") if kept else find_connections(spark, tables, store)
    return paths.connection_edges(found, ["request_id"])


def connection_counts(spark: SparkSession, tables: str) -> DataFrame:
    """``(request_id, pattern, n_paths, n_shown)`` for each chosen pattern of every connection request.

    ``n_paths`` counts all paths, ``n_shown`` those among the first thirty that :func:`find_connections`
    keeps. Requests for a graph without triples have no rows.
    """
    t = read_triples(spark, tables)
    asked = cut_lineage(_connection_requests(read_requests(spark, tables)).join(t.select("graph").distinct(), "graph", "left_semi"))

    def allowed(p: Column) -> Column:
        return predicate_kept(F.col("preds"), F.col("mode"), p)

    edges = paths.EndpointEdges(t, asked.filter(F.col("start").isNotNull() & F.col("end").isNotNull()), ["request_id"], allowed, parallel=False)
    counts = None
    for n in paths.PATTERNS:
        part = paths.pattern_counts(edges, n, F.array_contains("patterns", F.lit(n))).select("request_id", "pattern", "n_paths")
        counts = part if counts is None else counts.unionByName(part)
    chosen = asked.select("request_id", F.explode("patterns").alias("pattern"))
    counted = chosen.join(counts, ["request_id", "pattern"], "left").select("request_id", "pattern", F.coalesce("n_paths", F.lit(0)).alias("n_paths"))
    # At most fourteen rows for each request.
    earlier = Window.partitionBy("request_id").orderBy("pattern").rowsBetween(Window.unboundedPreceding, -1)
    left = F.greatest(F.lit(0), MAX_PATHS - F.coalesce(F.sum("n_paths").over(earlier), F.lit(0)))
    return counted.withColumn("n_shown", F.least(F.col("n_paths"), left).cast("long"))


def _node_search_requests(log: DataFrame, kind: str) -> DataFrame:
    return (
        requests_of(log, "autoComplete")
        .filter(param("kind") == F.lit(kind))
        .select("request_id", "graph", param("text").alias("text"))
    )


def search_predicates(spark: SparkSession, tables: str) -> DataFrame:
    """Exact and prefix hits among predicates for each logged predicate autocomplete request."""
    t = read_triples(spark, tables)
    return search.search_predicates(t, _node_search_requests(read_requests(spark, tables), "Predicate"))


def search_nodes(spark: SparkSession, tables: str, store: GraphStore | None = None) -> DataFrame:
    """Exact and best-connected prefix hits among nodes for each logged node autocomplete request.

    With a ``store`` whose rankings are published, its graphs are searched and its ranking is read.
    """
    t = valid_triples(store.current()) if store else read_triples(spark, tables)
    ranking = store.published("out_degree").select("graph", F.col("node").alias("subject"), F.col("value").cast("long").alias("nr")) if store else None
    return search.search_nodes(t, _node_search_requests(read_requests(spark, tables), "Node"), ranking=ranking)


def neighbor_requests(log: DataFrame) -> DataFrame:
    """``(request_id, graph, center, k)`` of the neighbourhood requests."""
    return requests_of(log, "directNeighbors").select(
        "request_id", "graph", param("node").alias("center"), param("k").alias("k")
    )


def neighbors(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct one-hop edges of each logged neighbourhood request, up to its limit."""
    return search.neighbors(read_triples(spark, tables), neighbor_requests(read_requests(spark, tables)))


def _partial_reads(log: DataFrame, source: str) -> DataFrame:
    return (
        requests_of(log, "partialRead")
        .filter((param("source") == F.lit(source)) & param("label").isNotNull())
        .select("request_id", "graph", param("label").alias("wanted"))
    )


def class_drilldown_of(edges: DataFrame, log: DataFrame) -> DataFrame:
    """The drill-down requests of ``log`` into ``edges``, the class edges of all graphs."""
    return schema.class_drilldown(edges, _partial_reads(log, "edgeFinder")).select(
        "request_id", "subject_class", "predicate", "object_class", "nr"
    )


def class_drilldown(spark: SparkSession, tables: str) -> DataFrame:
    """Class edges touching a class with the requested label, per drill-down request."""
    return class_drilldown_of(schema.class_edges(read_triples(spark, tables)), read_requests(spark, tables))


def collapsed_drilldown_of(rows: DataFrame, log: DataFrame) -> DataFrame:
    """The drill-down requests of ``log`` into ``rows``, the collapsed schema of all graphs."""
    return schema.collapsed_drilldown(rows, _partial_reads(log, "collapsedGraph")).select(
        "request_id", "predicate", "subject_classes", "object_classes", "nr"
    )


def collapsed_drilldown(spark: SparkSession, tables: str) -> DataFrame:
    """Collapsed-schema rows whose domain or range set has the requested name, per request."""
    rows = schema.collapsed_schema(schema.class_edges(read_triples(spark, tables)))
    return collapsed_drilldown_of(rows, read_requests(spark, tables))


def closeness_asked(log: DataFrame, *endpoints: str) -> DataFrame:
    """``(graph)``: graphs whose top closeness some request to ``endpoints`` asks for."""
    asks = F.when(F.col("endpoint") == "suggestedEntryPoints", param("method") == "ClosenessRanking").when(
        F.col("endpoint") == "calculateCentrality", param("metric") == "4"
    )
    return log.filter(F.col("endpoint").isin(*endpoints) & asks).select("graph").distinct()


def closeness_for(t: DataFrame, graphs: DataFrame, store: str) -> DataFrame | None:
    """Top closeness of the given graphs, kept in ``store``; None if there are no graphs."""
    if graphs.isEmpty():
        return None
    return ranking.top_closeness_of(t.join(broadcast_if_small(graphs), "graph", "left_semi"), store)


def suggest_entry_points(
    spark: SparkSession, tables: str, store: str | None = None, graphs_from: GraphStore | None = None, closeness: DataFrame | None = None
) -> DataFrame:
    """Top IRIs by PageRank or by heuristic closeness for each logged entry-point request.

    With ``graphs_from``, a graph store whose rankings are published, its graphs and PageRank are read.
    ``closeness`` may be a ready table of top closeness.
    """
    store = store or work_dir(spark, "entry-points")
    t = valid_triples(graphs_from.current()) if graphs_from else read_triples(spark, tables)
    log = read_requests(spark, tables)
    req = requests_of(log, "suggestedEntryPoints").select(
        "request_id", "graph", param("method").alias("method"), param("k").alias("k")
    )
    if closeness is None:
        closeness = closeness_for(t, closeness_asked(log, "suggestedEntryPoints"), f"{store}/closeness")
    ranked = req.filter(F.col("method") == "PageRanking").select("graph").distinct()
    if graphs_from:
        importance = graphs_from.published("pagerank").withColumnRenamed("value", "importance")
    elif ranked.isEmpty():
        importance = None
    else:
        importance = written(pagerank(t.join(broadcast_if_small(ranked), "graph", "left_semi")), f"{store}/pagerank")
    scores = spark.createDataFrame([], "method string, graph string, node string, importance double")
    for method, part in (("PageRanking", importance), ("ClosenessRanking", closeness)):
        if part is not None:
            scores = scores.unionByName(part.select(F.lit(method).alias("method"), "graph", "node", "importance"))
    return search.suggest_entry_points(req, scores)


def centrality_lookup(spark: SparkSession, tables: str, store: str | None = None, closeness: DataFrame | None = None) -> DataFrame:
    """``(request_id, node, metric, value)`` for each logged centrality request.

    Metric ``1`` is the node's in-degree and ``2`` its out-degree (0 for an unknown or null node); other
    metrics have a null value, and metric ``4`` also keeps the graph's top closeness in ``store``, unless
    ``closeness`` is a table that has it already.
    """
    t, log = read_triples(spark, tables), read_requests(spark, tables)
    graphs = t.select("graph").distinct()
    req = requests_of(log, "calculateCentrality").select(
        "request_id", "graph", param("node").alias("node"), param("metric").alias("metric")
    )
    req = req.join(graphs, "graph", "left_semi")
    nodes = req.filter(F.col("node").isNotNull()).select("graph", "node").distinct()
    ins = degrees.in_degree(t, nodes).withColumnRenamed("degree", "d_in")
    outs = degrees.out_degree(t, nodes).withColumnRenamed("degree", "d_out")
    answered = req.join(ins, ["graph", "node"], "left").join(outs, ["graph", "node"], "left")
    value = (
        F.when(F.col("metric") == "1", F.coalesce("d_in", F.lit(0)))
        .when(F.col("metric") == "2", F.coalesce("d_out", F.lit(0)))
        .cast("long")
    )
    if closeness is None:
        asked = closeness_asked(log, "calculateCentrality").join(graphs, "graph", "left_semi")
        closeness_for(t, asked, f"{store or work_dir(spark, 'centrality')}/closeness")
    return answered.select("request_id", "node", "metric", value.alias("value"))


CENTRALITY_VALUES_SQL = """
WITH t AS (SELECT * FROM triples WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL),
r AS (SELECT DISTINCT ON (request_id) request_id, graph, params.node AS node, params.metric AS metric
      FROM api_requests WHERE endpoint = 'calculateCentrality')
SELECT r.request_id, r.node, r.metric,
       CASE WHEN r.metric = '1' THEN (SELECT count(*) FROM t WHERE t.graph = r.graph AND t.object = r.node)
            WHEN r.metric = '2' THEN (SELECT count(*) FROM t WHERE t.graph = r.graph AND t.subject = r.node)
       END AS value
FROM r WHERE r.graph IN (SELECT graph FROM t)
"""


def _pattern_sql(pattern: int, source: str, keys: str, kept: str | None = None) -> str:
    """SQL for the paths of one pattern over the bindings in ``source`` (with columns s and e)."""
    dirs = paths.PATTERNS[pattern]
    h = len(dirs)
    nodes, joins, conds = ["p.s"], [], []
    for i, d in enumerate(dirs, start=1):
        near = nodes[-1]
        own, far = ("subject", "object") if d == "F" else ("object", "subject")
        on = f"t{i}.graph = p.graph AND t{i}.{own} = {near}"
        if i == h:
            on += f" AND t{i}.{far} = p.e"
        else:
            nodes.append(f"t{i}.{far}")
        if kept:
            on += " AND " + kept.format(pred=f"t{i}.predicate")
        joins.append(f"JOIN t t{i} ON {on}")
    mids = nodes[1:]
    conds += [f"{m} NOT LIKE '\"%'" for m in mids]
    if h == 2:
        conds += ["t1_mid <> p.s", "t1_mid <> p.e"]
    if h == 3:
        conds += ["t1_mid <> p.s", "t2_mid <> p.e", "t2_mid <> p.s" if dirs[1] == "F" else "t1_mid <> p.e"]
    names = {"t1_mid": mids[0] if mids else "", "t2_mid": mids[1] if len(mids) > 1 else ""}
    where = " AND ".join(c.replace("t1_mid", names["t1_mid"]).replace("t2_mid", names["t2_mid"]) for c in conds)
    node_list = ", ".join(nodes + ["p.e"])
    pred_list = ", ".join(f"t{i}.predicate" for i in range(1, h + 1))
    return (
        f"SELECT {keys}, {pattern} AS pattern, {h} AS hops, [{node_list}] AS nodes, [{pred_list}] AS predicates "
        f"FROM {source} p {' '.join(joins)}" + (f" WHERE {where}" if where else "")
    )


_PATH_TRIPLES = (
    "t AS (SELECT * FROM triples WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL)"
)
_PATH_PAIRS = (
    "pairs AS (SELECT DISTINCT graph, params.start_node AS s, params.end_node AS e FROM api_requests "
    "WHERE endpoint = 'connViewer' AND params.start_node IS NOT NULL AND params.end_node IS NOT NULL)"
)

# Reference SQL for each connection pattern over the logged pairs, keyed by pattern number.
PATTERN_PATHS_SQL = {
    n: f"WITH {_PATH_TRIPLES}, {_PATH_PAIRS} "
    + _pattern_sql(n, "pairs", 'p.graph AS graph, p.s AS start, p.e AS "end"')
    for n in paths.PATTERNS
}

_CONNECTION_REQUESTS = (
    "req AS (SELECT DISTINCT ON (request_id) request_id, graph, params.start_node AS s, params.end_node AS e, "
    "coalesce(params.predicates, []) AS preds, params.predicate_mode AS mode, "
    "list_distinct(list_filter(coalesce(params.patterns, []), lambda x: x BETWEEN 1 AND 14)) AS patterns "
    "FROM api_requests WHERE endpoint = 'connViewer')"
)
_KEPT = (
    "(len(p.preds) = 0 OR (p.mode = 'Exclude' AND NOT coalesce(list_contains(p.preds, {pred}), false)) "
    "OR (coalesce(p.mode, '') <> 'Exclude' AND coalesce(list_contains(p.preds, {pred}), false)))"
)

FIRST_PATHS_SQL = (
    f"WITH {_PATH_TRIPLES}, {_CONNECTION_REQUESTS}, bound AS (SELECT * FROM req "
    "WHERE s IS NOT NULL AND e IS NOT NULL), found AS ("
    + " UNION ALL ".join(
        f"SELECT * FROM ({_pattern_sql(n, 'bound', 'p.request_id AS request_id, p.patterns AS chosen', _KEPT)}) "
        f"WHERE list_contains(chosen, {n})"
        for n in paths.PATTERNS
    )
    + ") SELECT request_id, rank, pattern, hops, nodes, predicates FROM ("
    "SELECT *, CAST(row_number() OVER (PARTITION BY request_id ORDER BY pattern, nodes, predicates) AS INTEGER) "
    "AS rank FROM found) WHERE rank <= 30"
)

CONNECTION_TRIPLES_SQL = f"""
WITH f AS ({FIRST_PATHS_SQL}),
h AS (SELECT request_id, pattern, nodes, predicates, unnest(range(1, hops + 1)) AS i FROM f)
SELECT DISTINCT request_id,
       CASE WHEN substr(['F','B','FB','FF','BB','BF','FFF','FFB','BBB','FBB','FBF','BBF','BFF','BFB'][pattern], i, 1) = 'F'
            THEN nodes[i] ELSE nodes[i + 1] END AS subject,
       predicates[i] AS predicate,
       CASE WHEN substr(['F','B','FB','FF','BB','BF','FFF','FFB','BBB','FBB','FBF','BBF','BFF','BFB'][pattern], i, 1) = 'F'
            THEN nodes[i + 1] ELSE nodes[i] END AS object
FROM h
"""

_VALID = "t AS (SELECT * FROM triples WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL)"

NEIGHBOR_EDGES_SQL = f"""
WITH {_VALID},
r AS (SELECT DISTINCT ON (request_id) request_id, graph, params.node AS center, coalesce(params.k, 0) AS k
      FROM api_requests WHERE endpoint = 'directNeighbors'),
e AS (SELECT r.request_id, r.center, t.object AS neighbor, t.predicate, 'out' AS direction, r.k
      FROM r JOIN t ON t.graph = r.graph AND t.subject = r.center WHERE r.k >= 0
      UNION
      SELECT r.request_id, r.center, t.subject, t.predicate, 'in', r.k
      FROM r JOIN t ON t.graph = r.graph AND t.object = r.center WHERE r.k >= 0),
n AS (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY neighbor, predicate, direction) AS rn FROM e)
SELECT request_id, center, neighbor, {label_sql('neighbor')} AS label, predicate,
       {label_sql('predicate')} AS predicate_label, direction
FROM n WHERE k = 0 OR rn <= k
"""


def _search_sql(kind: str) -> str:
    nodes = kind == "Node"
    candidates = (
        "SELECT graph, subject AS term FROM t UNION SELECT graph, object FROM t WHERE object NOT LIKE '\"%'"
        if nodes
        else "SELECT DISTINCT graph, predicate AS term FROM t"
    )
    ranked = "LEFT JOIN (SELECT graph, subject, count(*) AS nr FROM t GROUP BY 1, 2) k ON k.graph = c.graph AND k.subject = c.term"
    order = "nr DESC, term" if nodes else "term"
    prefix_filter = "AND s.nr >= 1" if nodes else ""
    return f"""
WITH {_VALID},
r AS (SELECT DISTINCT ON (request_id) request_id, graph, lower(params.text) AS q FROM api_requests
      WHERE endpoint = 'autoComplete' AND params.kind = '{kind}' AND params.text IS NOT NULL),
c AS ({candidates}),
s AS (SELECT c.graph, c.term, coalesce(k.nr, 0) AS nr, lower(regexp_extract(c.term, '[^/]*$', 0)) AS s1,
             lower(regexp_extract(c.term, '[^#]*$', 0)) AS s2 FROM c {ranked}),
ex AS (SELECT r.request_id, min(s.term) AS term FROM r JOIN s ON s.graph = r.graph
       AND (s.s1 = r.q || '>' OR s.s2 = r.q || '>') GROUP BY 1),
px AS (SELECT DISTINCT r.request_id, s.term, s.nr FROM r JOIN s ON s.graph = r.graph
       AND (starts_with(s.s1, r.q) OR starts_with(s.s2, r.q)) {prefix_filter}),
top AS (SELECT request_id, term FROM (
        SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY {order}) AS rn FROM px) WHERE rn <= 20),
rows AS (SELECT request_id, term, true AS exact FROM ex
         UNION ALL SELECT top.request_id, top.term, false FROM top LEFT JOIN ex ON ex.request_id = top.request_id
         WHERE ex.term IS NULL OR ex.term <> top.term)
SELECT rows.request_id, rows.term, {label_sql('rows.term')} AS label, rows.exact {', coalesce(k.nr, 0) AS nr' if nodes else ''}
FROM rows JOIN r ON r.request_id = rows.request_id
{'LEFT JOIN (SELECT graph, subject, count(*) AS nr FROM t GROUP BY 1, 2) k ON k.graph = r.graph AND k.subject = rows.term' if nodes else ''}
"""


PREDICATE_SEARCH_SQL = _search_sql("Predicate")
NODE_SEARCH_SQL = _search_sql("Node")

CLASS_DRILLDOWN_SQL = f"""
WITH e AS ({CLASS_EDGE_COUNTS_SQL}),
r AS (SELECT DISTINCT ON (request_id) request_id, graph, params.label AS wanted FROM api_requests
      WHERE endpoint = 'partialRead' AND params.source = 'edgeFinder' AND params.label IS NOT NULL)
SELECT r.request_id, e.subject_class, e.predicate, e.object_class, e.nr FROM r JOIN e ON e.graph = r.graph
WHERE {label_sql('e.subject_class')} = r.wanted OR {label_sql('e.object_class')} = r.wanted
"""

COLLAPSED_DRILLDOWN_SQL = f"""
WITH e AS ({COLLAPSED_SCHEMA_SQL}),
r AS (SELECT DISTINCT ON (request_id) request_id, graph, params.label AS wanted FROM api_requests
      WHERE endpoint = 'partialRead' AND params.source = 'collapsedGraph' AND params.label IS NOT NULL)
SELECT r.request_id, e.predicate, e.subject_classes, e.object_classes, e.nr FROM r JOIN e ON e.graph = r.graph
WHERE {set_name_sql('e.subject_classes')} = r.wanted OR {set_name_sql('e.object_classes')} = r.wanted
"""
