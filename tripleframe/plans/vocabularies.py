"""Jobs that hold graphs against a vocabulary: what it implies, and which rules for its classes are broken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tripleframe.operators import inference, shapes
from tripleframe.plans.sql import RDF_TYPE_SQL, VALID_TRIPLES_SQL
from tripleframe.session import read_table
from tripleframe.sources.triples import read_triples


def infer_triples(spark: SparkSession, tables: str) -> DataFrame:
    """The triples that the vocabulary adds to each graph, so that questions about a class find all its members."""
    return inference.infer_triples(read_triples(spark, tables), read_table(spark, tables, "vocabulary"))


_RDFS = "<http://www.w3.org/2000/01/rdf-schema#"

IMPLIED_TRIPLES_SQL = f"""
WITH RECURSIVE known AS (
  SELECT DISTINCT * FROM {VALID_TRIPLES_SQL}
  UNION
  SELECT k.graph,
         CASE WHEN v.predicate = '{_RDFS}range>' THEN k.object ELSE k.subject END,
         CASE WHEN v.predicate = '{_RDFS}subPropertyOf>' THEN v.object ELSE {RDF_TYPE_SQL} END,
         CASE WHEN v.predicate = '{_RDFS}subPropertyOf>' THEN k.object ELSE v.object END
  FROM known k JOIN vocabulary v
    ON (v.predicate IN ('{_RDFS}subPropertyOf>', '{_RDFS}domain>', '{_RDFS}range>') AND v.subject = k.predicate)
    OR (v.predicate = '{_RDFS}subClassOf>' AND k.predicate = {RDF_TYPE_SQL} AND v.subject = k.object)
  WHERE NOT starts_with(CASE WHEN v.predicate = '{_RDFS}range>' THEN k.object ELSE k.subject END, '"')
)
SELECT graph, subject, predicate, object FROM known
EXCEPT SELECT graph, subject, predicate, object FROM {VALID_TRIPLES_SQL}
"""


def validate_shapes(spark: SparkSession, tables: str) -> DataFrame:
    """Every breach of the rules for the properties of classes, so that users can mend a graph first."""
    return shapes.validate_shapes(read_triples(spark, tables), read_table(spark, tables, "shapes"))


BROKEN_RULES_SQL = f"""
WITH t AS (SELECT DISTINCT * FROM {VALID_TRIPLES_SQL}),
types AS (SELECT graph, subject AS node, object AS class FROM t WHERE predicate = {RDF_TYPE_SQL}),
judged AS (SELECT i.graph, i.node, s.* FROM types i JOIN shapes s ON s.target_class = i.class),
held AS (SELECT j.*, t.object AS value FROM judged j JOIN t ON t.graph = j.graph AND t.subject = j.node AND t.predicate = j.path),
counted AS (
  SELECT j.graph, j.shape_id, j.node, j.min_count, j.max_count, count(h.value) AS n
  FROM judged j LEFT JOIN held h USING (graph, shape_id, node) GROUP BY ALL
)
SELECT graph, shape_id, node, 'min_count' AS rule, NULL AS value FROM counted WHERE n < min_count
UNION ALL SELECT graph, shape_id, node, 'max_count', NULL FROM counted WHERE n > max_count
UNION ALL SELECT graph, shape_id, node, 'datatype', value FROM held
WHERE datatype IS NOT NULL AND (NOT starts_with(value, '"') OR datatype <> CASE
  WHEN regexp_matches(value, '"\\^\\^<[^"]*>$') THEN regexp_extract(value, '"\\^\\^(<[^"]*>)$', 1)
  WHEN regexp_matches(value, '"@[^"]+$') THEN '<http://www.w3.org/1999/02/22-rdf-syntax-ns#langString>'
  ELSE '<http://www.w3.org/2001/XMLSchema#string>' END)
UNION ALL SELECT graph, shape_id, node, 'value_class', value FROM held h
WHERE value_class IS NOT NULL AND NOT EXISTS (FROM types i WHERE i.graph = h.graph AND i.node = h.value AND i.class = h.value_class)
UNION ALL SELECT graph, shape_id, node, 'node_kind', value FROM held
WHERE node_kind <> CASE WHEN starts_with(value, '<') THEN 'iri' WHEN starts_with(value, '"') THEN 'literal' WHEN starts_with(value, '_:') THEN 'blank' ELSE 'other' END
"""
