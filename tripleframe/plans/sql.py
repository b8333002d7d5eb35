"""Building blocks for the reference SQL that states what a query returns, in portable SQL.

The query modules keep one SQL constant beside each query they can state this way; tests run the
constant in DuckDB over the same tables and compare it with the Spark result.
"""

from __future__ import annotations

# The complete rows of the triple table: what every per-graph statistic counts.
VALID_TRIPLES_SQL = (
    "(SELECT graph, subject, predicate, object FROM triples "
    "WHERE subject IS NOT NULL AND predicate IS NOT NULL AND object IS NOT NULL)"
)

RDF_TYPE_SQL = "'<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>'"


def label_sql(col: str) -> str:
    """SQL expression for the display label of the term in ``col`` (see ``term_label``)."""
    raw = f"regexp_replace(regexp_extract({col}, '[/#]([^/#]*)$', 1), '>$', '')"
    malformed = f"regexp_matches({raw}, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')"
    decoded = f"CASE WHEN {malformed} THEN {raw} ELSE coalesce(try(url_decode(replace({raw}, '+', ' '))), {raw}) END"
    return (
        f"CASE WHEN {col} LIKE '<%' AND NOT contains({col}, '^^') AND regexp_matches({col}, '[/#]') "
        f"THEN {decoded} ELSE '' END"
    )


def nodes_sql() -> str:
    """Distinct (graph, node) over subjects and objects of the complete triples."""
    return (
        f"(SELECT graph, subject AS node FROM {VALID_TRIPLES_SQL} "
        f"UNION SELECT graph, object AS node FROM {VALID_TRIPLES_SQL})"
    )
