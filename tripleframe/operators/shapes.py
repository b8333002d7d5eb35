"""Rules for the properties of a class, and the resources that break them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleframe.functions.terms import is_literal, literal_datatype, literal_lang, term_kind
from tripleframe.session import broadcast_if_small
from tripleframe.vocab import RDF_LANG_STRING, RDF_TYPE, XSD_STRING


def datatype_of(term: str) -> Column:
    """A literal's datatype, also where its spelling implies it; null for other terms."""
    implied = F.when(literal_lang(term).isNotNull(), F.lit(RDF_LANG_STRING)).otherwise(F.lit(XSD_STRING))
    return F.when(is_literal(term), F.coalesce(literal_datatype(term), implied))


def _broken(rules: dict[str, Column], value: Column) -> Column:
    """An array of (rule, value) for the conditions that hold."""
    found = [F.when(broken, F.struct(F.lit(rule).alias("rule"), value.alias("value"))) for rule, broken in rules.items()]
    return F.array_compact(F.array(*found))


def validate_shapes(t: DataFrame, shapes: DataFrame) -> DataFrame:
    """``(graph, shape_id, node, rule, value)``: one row for each rule that a resource breaks.

    ``shapes`` has (shape_id, target_class, path, min_count, max_count, datatype, value_class, node_kind); a null
    sets no rule. ``min_count`` and ``max_count`` judge the number of distinct values that an instance of the
    target class has for the predicate ``path``, and have no ``value``; the other rules judge each value.

    Values of one resource are counted before they meet the rules, so a resource with very many values
    joins as one row. Joins on values keep the larger side on the left, where adaptive execution can split
    a value that many resources share.
    """
    shapes = broadcast_if_small(shapes)
    classes = shapes.select(F.explode(F.array("target_class", "value_class")).alias("class")).filter("class is not null").distinct()
    types = t.filter(F.col("predicate") == RDF_TYPE).select("graph", F.col("subject").alias("node"), F.col("object").alias("class"))
    types = types.join(broadcast_if_small(classes), "class", "left_semi").distinct()
    paths = broadcast_if_small(shapes.select(F.col("path").alias("predicate")).distinct())
    values = t.join(paths, "predicate", "left_semi").select("graph", F.col("subject").alias("node"), F.col("predicate").alias("path"), F.col("object").alias("value")).distinct()
    judged = types.withColumnRenamed("class", "target_class").join(shapes, "target_class")

    counts = values.groupBy("graph", "node", "path").agg(F.count(F.lit(1)).alias("n"))
    n = F.coalesce("n", F.lit(0))
    counted = judged.filter("min_count is not null or max_count is not null").join(counts, ["graph", "node", "path"], "left")
    by_count = counted.select(
        "graph", "shape_id", "node", F.inline(_broken({"min_count": n < F.col("min_count"), "max_count": n > F.col("max_count")}, F.lit(None).cast("string")))
    )

    limits = judged.filter("datatype is not null or value_class is not null or node_kind is not null").drop("min_count", "max_count", "target_class")
    members = types.select("graph", F.col("node").alias("value"), F.col("class").alias("value_class"), F.lit(True).alias("member"))
    checked = values.join(limits, ["graph", "node", "path"]).join(members, ["graph", "value", "value_class"], "left")
    rules = {
        "datatype": F.col("datatype").isNotNull() & ~F.col("datatype").eqNullSafe(datatype_of("value")),
        "value_class": F.col("value_class").isNotNull() & F.col("member").isNull(),
        "node_kind": F.col("node_kind") != term_kind("value"),
    }
    by_value = checked.select("graph", "shape_id", "node", F.inline(_broken(rules, F.col("value"))))
    return by_count.unionByName(by_value)
