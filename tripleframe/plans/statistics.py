"""Statistics jobs over a folder of tables holding ``triples.parquet``.

Each job takes ``(spark, tables)`` and returns a lazy DataFrame; the caller's action runs it. Where
a job's result can be stated in plain SQL, the SQL sits next to it as a constant.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.functions.terms import (
    literal_datatype,
    literal_lang,
    literal_value,
    strip_quote_marks,
    term_kind,
    term_label,
)
from tripleframe.operators import stats
from tripleframe.plans.sql import RDF_TYPE_SQL, VALID_TRIPLES_SQL, label_sql, nodes_sql
from tripleframe.session import work_dir, written
from tripleframe.sources.triples import graph_nodes as _graph_nodes
from tripleframe.sources.triples import read_triples


def count_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Triples per graph, repeats included, damaged rows excluded."""
    return stats.count_edges(read_triples(spark, tables))


EDGE_COUNT_SQL = f"SELECT graph, count(*) AS n_edges FROM {VALID_TRIPLES_SQL} GROUP BY graph"


def graph_catalog(spark: SparkSession, tables: str) -> DataFrame:
    """Stored graphs with their row counts, damaged rows included."""
    return stats.graph_catalog(read_triples(spark, tables, complete=False))


STORED_GRAPHS_SQL = "SELECT graph, count(*) AS n_edges FROM triples GROUP BY graph"


def count_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct subject or object terms per graph."""
    return stats.count_nodes(read_triples(spark, tables))


NODE_COUNT_SQL = f"SELECT graph, count(*) AS n_nodes FROM {nodes_sql()} GROUP BY graph"


def graph_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct nodes (subjects and objects) of each graph."""
    return _graph_nodes(read_triples(spark, tables))


NODE_LIST_SQL = f"SELECT graph, node FROM {nodes_sql()}"


def approx_count_nodes(spark: SparkSession, tables: str) -> DataFrame:
    """Sketch-based distinct node count per graph."""
    return stats.approx_count_nodes(read_triples(spark, tables))


def node_breakdown(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct resources, literal occurrences and their sum per graph."""
    return stats.node_breakdown(read_triples(spark, tables))


NODE_KINDS_SQL = f"""
WITH r AS (
  SELECT graph, count(*) FILTER (WHERE node LIKE '<%' OR node LIKE '\\_:%' ESCAPE '\\') AS resources
  FROM {nodes_sql()} GROUP BY graph),
l AS (SELECT graph, count(*) FILTER (WHERE object LIKE '"%') AS literals FROM {VALID_TRIPLES_SQL} GROUP BY graph)
SELECT l.graph, coalesce(r.resources, 0) AS resources, l.literals,
       coalesce(r.resources, 0) + l.literals AS total
FROM l LEFT JOIN r USING (graph)
"""


def graph_classes(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct classes per graph with their labels."""
    return stats.graph_classes(read_triples(spark, tables))


CLASS_LIST_SQL = f"""
SELECT graph, class, {label_sql('class')} AS label
FROM (SELECT DISTINCT graph, object AS class FROM {VALID_TRIPLES_SQL} WHERE predicate = {RDF_TYPE_SQL})
"""


def class_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Type statements per class."""
    return stats.class_distribution(read_triples(spark, tables))


CLASS_COUNTS_SQL = f"""
SELECT graph, class, {label_sql('class')} AS label, nr
FROM (SELECT graph, object AS class, count(*) AS nr FROM {VALID_TRIPLES_SQL}
      WHERE predicate = {RDF_TYPE_SQL} GROUP BY graph, object)
"""


def predicate_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Triples per predicate."""
    return stats.predicate_distribution(read_triples(spark, tables))


PREDICATE_COUNTS_SQL = f"""
SELECT graph, predicate, {label_sql('predicate')} AS label, nr
FROM (SELECT graph, predicate, count(*) AS nr FROM {VALID_TRIPLES_SQL} GROUP BY graph, predicate)
"""


def in_degree_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Minimum, mean and maximum in-degree over objects."""
    return stats.in_degree_stats(read_triples(spark, tables))


IN_DEGREE_SUMMARY_SQL = f"""
SELECT graph, min(c) AS min_degree, avg(c) AS avg_degree, max(c) AS max_degree
FROM (SELECT graph, object, count(*) AS c FROM {VALID_TRIPLES_SQL} GROUP BY graph, object) GROUP BY graph
"""


def out_degree_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Minimum, mean and maximum out-degree over subjects."""
    return stats.out_degree_stats(read_triples(spark, tables))


OUT_DEGREE_SUMMARY_SQL = f"""
SELECT graph, min(c) AS min_degree, avg(c) AS avg_degree, max(c) AS max_degree
FROM (SELECT graph, subject, count(*) AS c FROM {VALID_TRIPLES_SQL} GROUP BY graph, subject) GROUP BY graph
"""


def degree_distribution(spark: SparkSession, tables: str) -> DataFrame:
    """Histogram of out-degree."""
    return stats.degree_distribution(read_triples(spark, tables))


OUT_DEGREE_HISTOGRAM_SQL = f"""
SELECT graph, c AS degree, count(*) AS instances
FROM (SELECT graph, subject, count(*) AS c FROM {VALID_TRIPLES_SQL} GROUP BY graph, subject) GROUP BY graph, c
"""


def subject_ranking(spark: SparkSession, tables: str) -> DataFrame:
    """Out-degree of every subject."""
    return stats.subject_ranking(read_triples(spark, tables))


SUBJECT_OUT_DEGREE_SQL = f"SELECT graph, subject, count(*) AS nr FROM {VALID_TRIPLES_SQL} GROUP BY graph, subject"


def approx_degree_stats(spark: SparkSession, tables: str) -> DataFrame:
    """Approximate degree percentiles and exact mean degree, both directions."""
    return stats.approx_degree_stats(read_triples(spark, tables))


def graph_profile(spark: SparkSession, tables: str, store: str | None = None) -> DataFrame:
    """The statistics page of every graph, written to ``<store>/profile`` and read back."""
    store = store or work_dir(spark, "profile")
    return written(stats.graph_profile(read_triples(spark, tables)), f"{store}/profile")


GRAPH_PROFILE_SQL = f"""
WITH t AS {VALID_TRIPLES_SQL},
base AS (SELECT graph, count(*) AS n_edges, count(*) FILTER (WHERE object LIKE '"%') AS literals,
                count(DISTINCT CASE WHEN predicate = {RDF_TYPE_SQL} THEN object END) AS n_classes,
                count(DISTINCT predicate) AS n_predicates FROM t GROUP BY graph),
nodes AS (SELECT graph, count(*) AS n_nodes,
                 count(*) FILTER (WHERE node LIKE '<%' OR node LIKE '\\_:%' ESCAPE '\\') AS resources
          FROM {nodes_sql()} GROUP BY graph),
ins AS (SELECT graph, min(c) AS in_min, avg(c) AS in_avg, max(c) AS in_max
        FROM (SELECT graph, object, count(*) AS c FROM t GROUP BY 1, 2) GROUP BY graph),
outs AS (SELECT graph, min(c) AS out_min, avg(c) AS out_avg, max(c) AS out_max
         FROM (SELECT graph, subject, count(*) AS c FROM t GROUP BY 1, 2) GROUP BY graph)
SELECT graph, n_edges, n_nodes, resources, literals, n_classes, n_predicates,
       in_min, in_avg, in_max, out_min, out_avg, out_max
FROM base JOIN nodes USING (graph) JOIN ins USING (graph) JOIN outs USING (graph)
"""


def term_labels(spark: SparkSession, tables: str) -> DataFrame:
    """Kind and label of every distinct term in any position of any stored row."""
    t = read_triples(spark, tables, complete=False)
    terms = t.select(F.explode(F.array("subject", "predicate", "object")).alias("term"))
    return (
        terms.filter(F.col("term").isNotNull())
        .distinct()
        .select("term", term_kind("term").alias("kind"), term_label("term").alias("label"))
    )


TERM_LABELS_SQL = f"""
SELECT term,
       CASE WHEN term LIKE '<%' THEN 'iri' WHEN term LIKE '"%' THEN 'literal'
            WHEN term LIKE '\\_:%' ESCAPE '\\' THEN 'blank' ELSE 'other' END AS kind,
       {label_sql('term')} AS label
FROM (SELECT subject AS term FROM triples UNION SELECT predicate FROM triples UNION SELECT object FROM triples)
WHERE term IS NOT NULL
"""


def literal_values(spark: SparkSession, tables: str) -> DataFrame:
    """Lexical text, datatype and language tag of every literal object."""
    t = read_triples(spark, tables)
    return t.filter(F.col("object").startswith('"')).select(
        "graph",
        "subject",
        "predicate",
        literal_value("object").alias("value"),
        literal_datatype("object").alias("datatype"),
        literal_lang("object").alias("lang"),
    )


def filter_objects(spark: SparkSession, tables: str) -> DataFrame:
    """Triples whose object is an IRI or a blank node."""
    t = read_triples(spark, tables)
    return t.filter(F.col("object").startswith("<") | F.col("object").startswith("_:"))


RESOURCE_OBJECTS_SQL = f"""
SELECT graph, subject, predicate, object FROM {VALID_TRIPLES_SQL}
WHERE object LIKE '<%' OR object LIKE '\\_:%' ESCAPE '\\'
"""


def strip_quotes(spark: SparkSession, tables: str) -> DataFrame:
    """Every stored row with quote characters deleted from its three terms; nulls stay null."""
    t = read_triples(spark, tables, complete=False)
    return t.select(
        "graph",
        strip_quote_marks("subject").alias("subject"),
        strip_quote_marks("predicate").alias("predicate"),
        strip_quote_marks("object").alias("object"),
    )


QUOTES_STRIPPED_SQL = """
SELECT graph, translate(subject, '"''`´', '') AS subject, translate(predicate, '"''`´', '') AS predicate,
       translate(object, '"''`´', '') AS object
FROM triples
"""


def literal_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Literal-valued triples per graph, language tag and datatype."""
    return stats.literal_languages(read_triples(spark, tables))


_LITERAL_SQL_PATTERN = r'(?s)^"((?:[^"\\]|\\.)*)"(.*)$'

LITERAL_LANGUAGES_SQL = f"""
WITH l AS (SELECT graph, object,
                  CASE WHEN regexp_matches(object, '{_LITERAL_SQL_PATTERN}')
                       THEN regexp_extract(object, '{_LITERAL_SQL_PATTERN}', 2) END AS rest
           FROM {VALID_TRIPLES_SQL} WHERE object LIKE '"%')
SELECT graph, nullif(regexp_extract(rest, '^@(.+)$', 1), '') AS lang,
       nullif(regexp_extract(rest, '^\\^\\^(<.*>)$', 1), '') AS datatype, count(*) AS nr
FROM l GROUP BY 1, 2, 3
"""
