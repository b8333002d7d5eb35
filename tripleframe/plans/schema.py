"""Schema-summary jobs: class edges, class matrices and the collapsed (class-set) view."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripleframe.operators import components, schema
from tripleframe.plans.sql import RDF_TYPE_SQL, VALID_TRIPLES_SQL, label_sql
from tripleframe.sources.triples import read_triples


def class_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Triples lifted to (subject class, predicate, object class) with counts."""
    return schema.class_edges(read_triples(spark, tables))


_TYPED = f"(SELECT DISTINCT graph, subject AS node, object AS cls FROM {VALID_TRIPLES_SQL} WHERE predicate = {RDF_TYPE_SQL})"

CLASS_EDGE_COUNTS_SQL = f"""
SELECT t.graph, a.cls AS subject_class, t.predicate, b.cls AS object_class, count(*) AS nr
FROM {VALID_TRIPLES_SQL} t
JOIN {_TYPED} a ON a.graph = t.graph AND a.node = t.subject
JOIN {_TYPED} b ON b.graph = t.graph AND b.node = t.object
GROUP BY 1, 2, 3, 4
"""


def class_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Class-to-class weights summed over predicates, non-zero cells only."""
    return schema.class_matrix(schema.class_edges(read_triples(spark, tables)))


CLASS_WEIGHTS_SQL = f"""
SELECT graph, subject_class AS source, object_class AS target, sum(nr) AS weight
FROM ({CLASS_EDGE_COUNTS_SQL}) GROUP BY 1, 2, 3
"""


def class_matrix_dense(spark: SparkSession, tables: str) -> DataFrame:
    """Every ordered pair of the graph's classes with its weight, zeros included."""
    t = read_triples(spark, tables)
    return schema.class_matrix_dense(t, schema.class_matrix(schema.class_edges(t)))


_CLASSES = f"(SELECT DISTINCT graph, object AS cls FROM {VALID_TRIPLES_SQL} WHERE predicate = {RDF_TYPE_SQL})"

DENSE_CLASS_WEIGHTS_SQL = f"""
SELECT a.graph, a.cls AS source, b.cls AS target, coalesce(m.weight, 0) AS weight
FROM {_CLASSES} a JOIN {_CLASSES} b ON a.graph = b.graph
LEFT JOIN ({CLASS_WEIGHTS_SQL}) m ON m.graph = a.graph AND m.source = a.cls AND m.target = b.cls
"""


def log_class_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Natural logarithm of each non-zero class-matrix cell."""
    return schema.log_matrix(class_matrix(spark, tables))


LOG_CLASS_WEIGHTS_SQL = f"SELECT graph, source, target, ln(weight) AS weight FROM ({CLASS_WEIGHTS_SQL}) WHERE weight <> 0"


def class_shares(spark: SparkSession, tables: str) -> DataFrame:
    """Each class's share of the graph's class-edge weight, with the five-percent major flag."""
    t = read_triples(spark, tables)
    return schema.class_shares(t, schema.class_matrix(schema.class_edges(t)))


CLASS_WEIGHT_SHARES_SQL = f"""
WITH m AS ({CLASS_WEIGHTS_SQL}),
rows AS (SELECT graph, source, sum(weight) AS weight FROM m GROUP BY 1, 2),
tot AS (SELECT graph, sum(weight) AS total FROM m GROUP BY 1),
s AS (SELECT c.graph, c.cls AS source, coalesce(r.weight, 0) AS weight,
             CASE WHEN coalesce(tot.total, 0) <> 0 THEN coalesce(r.weight, 0) / tot.total END AS share
      FROM {_CLASSES} c LEFT JOIN rows r ON r.graph = c.graph AND r.source = c.cls
      LEFT JOIN tot ON tot.graph = c.graph)
SELECT graph, source, CAST(weight AS BIGINT) AS weight, CAST(share AS DOUBLE) AS share,
       coalesce(share >= 0.05, false) AS major FROM s
"""


def collapsed_schema(spark: SparkSession, tables: str) -> DataFrame:
    """Per predicate: sorted domain and range class sets and the summed class-edge count."""
    return schema.collapsed_schema(schema.class_edges(read_triples(spark, tables)))


COLLAPSED_SCHEMA_SQL = f"""
SELECT graph, predicate, list_sort(list(DISTINCT subject_class)) AS subject_classes,
       list_sort(list(DISTINCT object_class)) AS object_classes, sum(nr) AS nr
FROM ({CLASS_EDGE_COUNTS_SQL}) GROUP BY 1, 2
"""


def collapsed_matrix(spark: SparkSession, tables: str) -> DataFrame:
    """Weights between class sets named by their sorted labels."""
    return schema.collapsed_matrix(collapsed_schema(spark, tables))


def set_name_sql(col: str) -> str:
    """SQL for the name of the class set in list column ``col``: sorted labels joined with '-'."""
    return f"array_to_string(list_sort(list_transform({col}, lambda c: {label_sql('c')})), '-')"


COLLAPSED_WEIGHTS_SQL = f"""
SELECT graph, {set_name_sql('subject_classes')} AS source, {set_name_sql('object_classes')} AS target,
       sum(nr) AS weight
FROM ({COLLAPSED_SCHEMA_SQL}) GROUP BY 1, 2, 3
"""


def untyped_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """How many triples of each predicate the class-level summaries leave out, and why."""
    return schema.untyped_nodes(read_triples(spark, tables))


UNTYPED_NODES_SQL = """
WITH t AS (SELECT * FROM triples WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL),
typed AS (SELECT DISTINCT graph, subject AS node FROM t
          WHERE predicate = '<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>')
SELECT t.graph, t.predicate, count(*) AS n_triples,
       count(*) FILTER (s.node IS NULL OR o.node IS NULL) AS n_dropped,
       count(*) FILTER (s.node IS NULL) AS untyped_subject,
       count(*) FILTER (o.node IS NULL AND NOT starts_with(t.object, '"')) AS untyped_object,
       count(*) FILTER (o.node IS NULL AND starts_with(t.object, '"')) AS literal_object
FROM t LEFT JOIN typed s ON s.graph = t.graph AND s.node = t.subject
       LEFT JOIN typed o ON o.graph = t.graph AND o.node = t.object
GROUP BY ALL HAVING n_dropped > 0
"""


def class_properties(spark: SparkSession, tables: str) -> DataFrame:
    """How many instances of each class carry each predicate, and with how many values."""
    return schema.class_properties(read_triples(spark, tables))


CLASS_PROPERTIES_SQL = f"""
WITH used AS (SELECT c.cls, t.graph, t.subject, t.predicate, count(*) AS n, count(DISTINCT t.object) AS n_values,
                     count(*) FILTER (starts_with(t.object, '"')) AS literals
              FROM {VALID_TRIPLES_SQL} t JOIN {_TYPED} c ON c.graph = t.graph AND c.node = t.subject GROUP BY ALL),
sizes AS (SELECT graph, cls, count(*) AS n_instances FROM {_TYPED} GROUP BY ALL)
SELECT u.graph, u.cls AS class, u.predicate, s.n_instances, count(*) AS n_with, count(*) / s.n_instances AS coverage,
       sum(u.n) AS n_triples, sum(u.literals) AS n_literals, max(u.n_values) AS max_values
FROM used u JOIN sizes s ON s.graph = u.graph AND s.cls = u.cls GROUP BY u.graph, u.cls, u.predicate, s.n_instances
"""


def suggest_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Likely classes of resources that have none, by the predicates they use."""
    return schema.suggest_classes(read_triples(spark, tables))


SUGGESTED_CLASSES_SQL = f"""
WITH uses AS (SELECT DISTINCT graph, node, predicate, role FROM (
    SELECT graph, subject AS node, predicate, 's' AS role FROM {VALID_TRIPLES_SQL} UNION ALL
    SELECT graph, object, predicate, 'o' FROM {VALID_TRIPLES_SQL})
  WHERE predicate <> {RDF_TYPE_SQL} AND (starts_with(node, '<') OR starts_with(node, '_:'))),
typed AS (SELECT DISTINCT graph, node FROM {_TYPED}),
users AS (SELECT graph, predicate, role, count(*) AS n FROM uses SEMI JOIN typed USING (graph, node) GROUP BY ALL),
shares AS (SELECT u.graph, u.predicate, u.role, c.cls, count(*) / any_value(k.n) AS share
           FROM uses u JOIN {_TYPED} c USING (graph, node) JOIN users k USING (graph, predicate, role) GROUP BY ALL),
kept AS (SELECT u.* FROM uses u SEMI JOIN users USING (graph, predicate, role) ANTI JOIN typed USING (graph, node)),
n_uses AS (SELECT graph, node, count(*) AS n FROM kept GROUP BY ALL)
SELECT k.graph, k.node, s.cls AS class, sum(s.share) / any_value(n.n) AS score
FROM kept k JOIN shares s USING (graph, predicate, role) JOIN n_uses n USING (graph, node) GROUP BY ALL
"""


def connected_components(spark: SparkSession, tables: str) -> DataFrame:
    """The island of linked resources that each resource belongs to, and its size."""
    return components.connected_components(read_triples(spark, tables))
