"""Graph statistics: sizes, node kinds, class and predicate distributions and degree summaries.

Every function takes the complete triple table ``t`` (``graph, subject, predicate, object``) and
groups per graph. Counts are over rows, so repeated triples count each time. All aggregates are
hash aggregates with a partial (map-side) step, so a hot predicate or class only costs one partial
row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripleframe.functions.terms import is_literal, is_resource, literal_datatype, literal_lang, term_label
from tripleframe.sources.triples import graph_nodes
from tripleframe.vocab import RDF_TYPE


def count_edges(t: DataFrame) -> DataFrame:
    """``(graph, n_edges)``: triples per graph, repeats included."""
    return t.groupBy("graph").agg(F.count(F.lit(1)).alias("n_edges"))


def graph_catalog(stored: DataFrame) -> DataFrame:
    """``(graph, n_edges)`` over all stored rows, damaged rows with null terms included."""
    return stored.groupBy("graph").agg(F.count(F.lit(1)).alias("n_edges"))


def count_nodes(t: DataFrame) -> DataFrame:
    """``(graph, n_nodes)``: distinct subject or object terms, literals included."""
    return graph_nodes(t).groupBy("graph").agg(F.count(F.lit(1)).alias("n_nodes"))


def approx_count_nodes(t: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``(graph, approx_nodes)`` from a HyperLogLog++ sketch per graph, without a distinct shuffle.

    Each task folds its terms into a fixed-size sketch, so only sketches cross the network. With
    ``rsd=0.01`` the estimate stays well within 5% of the exact count.
    """
    terms = t.select("graph", F.explode(F.array("subject", "object")).alias("node"))
    return terms.groupBy("graph").agg(F.approx_count_distinct("node", rsd=rsd).cast("long").alias("approx_nodes"))


def node_breakdown(t: DataFrame) -> DataFrame:
    """``(graph, resources, literals, total)``: distinct resources and literal occurrences.

    Resources are distinct IRIs or blank nodes among subjects and objects; literals count triples
    whose object is a literal (occurrences, not distinct values).
    """
    resources = (
        graph_nodes(t).filter(is_resource("node")).groupBy("graph").agg(F.count(F.lit(1)).alias("resources"))
    )
    literals = t.groupBy("graph").agg(F.count_if(is_literal("object")).alias("literals"))
    return (
        literals.join(resources, "graph", "left")
        .select(
            "graph",
            F.coalesce("resources", F.lit(0)).alias("resources"),
            "literals",
        )
        .withColumn("total", F.col("resources") + F.col("literals"))
    )


def type_triples(t: DataFrame) -> DataFrame:
    """The ``rdf:type`` slice of ``t``."""
    return t.filter(F.col("predicate") == F.lit(RDF_TYPE))


def graph_classes(t: DataFrame) -> DataFrame:
    """``(graph, class, label)``: distinct objects of ``rdf:type`` triples."""
    return (
        type_triples(t)
        .select("graph", F.col("object").alias("class"))
        .distinct()
        .withColumn("label", term_label("class"))
    )


def class_distribution(t: DataFrame, k: int | None = None) -> DataFrame:
    """``(graph, class, label, nr)``: ``rdf:type`` triples per class, repeats included; the ``k`` largest, or all."""
    counts = type_triples(t).groupBy("graph", F.col("object").alias("class")).agg(F.count(F.lit(1)).alias("nr"))
    return _largest(counts, "nr", "class", k).select("graph", "class", term_label("class").alias("label"), "nr")


def predicate_distribution(t: DataFrame, k: int | None = None) -> DataFrame:
    """``(graph, predicate, label, nr)``: triples per predicate; the ``k`` most used ones, or all."""
    counts = t.groupBy("graph", "predicate").agg(F.count(F.lit(1)).alias("nr"))
    return _largest(counts, "nr", "predicate", k).select("graph", "predicate", term_label("predicate").alias("label"), "nr")


def subject_ranking(t: DataFrame) -> DataFrame:
    """``(graph, subject, nr)``: out-degree of every subject, self-loops and repeats included."""
    return t.groupBy("graph", "subject").agg(F.count(F.lit(1)).alias("nr"))


def object_counts(t: DataFrame) -> DataFrame:
    """``(graph, node, degree)``: in-degree of every object."""
    return t.groupBy("graph", F.col("object").alias("node")).agg(F.count(F.lit(1)).alias("degree"))


def subject_counts(t: DataFrame) -> DataFrame:
    """``(graph, node, degree)``: out-degree of every subject."""
    return t.groupBy("graph", F.col("subject").alias("node")).agg(F.count(F.lit(1)).alias("degree"))


def _degree_summary(counts: DataFrame) -> DataFrame:
    return counts.groupBy("graph").agg(
        F.min("degree").alias("min_degree"),
        F.avg(F.col("degree").cast("double")).alias("avg_degree"),
        F.max("degree").alias("max_degree"),
    )


def in_degree_stats(t: DataFrame) -> DataFrame:
    """``(graph, min_degree, avg_degree, max_degree)`` over the objects of each graph."""
    return _degree_summary(object_counts(t))


def out_degree_stats(t: DataFrame) -> DataFrame:
    """``(graph, min_degree, avg_degree, max_degree)`` over the subjects of each graph."""
    return _degree_summary(subject_counts(t))


def degree_distribution(t: DataFrame, k: int | None = None) -> DataFrame:
    """``(graph, degree, instances)``: how many subjects have each out-degree; the ``k`` most frequent, or all."""
    counts = subject_counts(t).groupBy("graph", "degree").agg(F.count(F.lit(1)).alias("instances"))
    return _largest(counts, "instances", "degree", k)


def top_by(df: DataFrame, partition: list[str], order: list, k: int) -> DataFrame:
    """The first ``k`` rows per ``partition`` in ``order``, with a ``rank`` column from 1.

    ``row_number`` filtered by a literal bound lets Spark insert a partial ``WindowGroupLimit``
    before the shuffle, so no task ever holds more than ``k`` rows per group from each input split.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= k)


def _largest(counts: DataFrame, size: str, name: str, k: int | None) -> DataFrame:
    """The ``k`` rows of each graph with the largest ``size``, ties by ``name``; all rows if ``k`` is None."""
    return counts if k is None else top_by(counts, ["graph"], [F.desc(size), F.asc(name)], k).drop("rank")


def approx_degree_stats(t: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """``(graph, direction, p50, p90, p99, avg_degree)`` for out-degree and in-degree.

    Percentiles come from ``percentile_approx`` sketches (rank error at most ``1/accuracy`` of the
    set size); the average is exact.
    """
    pct = F.percentile_approx("degree", [0.5, 0.9, 0.99], accuracy)

    def summary(counts: DataFrame, direction: str) -> DataFrame:
        return (
            counts.groupBy("graph")
            .agg(pct.alias("p"), F.avg(F.col("degree").cast("double")).alias("avg_degree"))
            .select(
                "graph",
                F.lit(direction).alias("direction"),
                F.col("p")[0].alias("p50"),
                F.col("p")[1].alias("p90"),
                F.col("p")[2].alias("p99"),
                "avg_degree",
            )
        )

    return summary(subject_counts(t), "out").unionByName(summary(object_counts(t), "in"))


def graph_profile(t: DataFrame) -> DataFrame:
    """One row per graph with the figures of its statistics page.

    ``n_edges, n_nodes, resources, literals, n_classes, n_predicates``, then minimum, mean and
    maximum of in-degree and out-degree. The graph-level figures come from one aggregate over ``t``
    and one over its node set; degree figures reuse the per-node counts.
    """
    # Distinct counts are taken from separate de-duplicated projections: two count_distinct in one
    # aggregate would make Spark expand every row once per distinct column before the shuffle.
    base = t.groupBy("graph").agg(
        F.count(F.lit(1)).alias("n_edges"),
        F.count_if(is_literal("object")).alias("literals"),
    )
    classes = graph_classes(t).groupBy("graph").agg(F.count(F.lit(1)).alias("n_classes"))
    predicates = (
        t.select("graph", "predicate").distinct().groupBy("graph").agg(F.count(F.lit(1)).alias("n_predicates"))
    )
    base = (
        base.join(classes, "graph", "left")
        .join(predicates, "graph")
        .withColumn("n_classes", F.coalesce("n_classes", F.lit(0)))
    )
    nodes = graph_nodes(t).groupBy("graph").agg(
        F.count(F.lit(1)).alias("n_nodes"),
        F.count_if(is_resource("node")).alias("resources"),
    )
    ins = _degree_summary(object_counts(t)).select(
        "graph",
        F.col("min_degree").alias("in_min"),
        F.col("avg_degree").alias("in_avg"),
        F.col("max_degree").alias("in_max"),
    )
    outs = _degree_summary(subject_counts(t)).select(
        "graph",
        F.col("min_degree").alias("out_min"),
        F.col("avg_degree").alias("out_avg"),
        F.col("max_degree").alias("out_max"),
    )
    return (
        base.join(nodes, "graph")
        .join(ins, "graph")
        .join(outs, "graph")
        .select(
            "graph",
            "n_edges",
            "n_nodes",
            "resources",
            "literals",
            "n_classes",
            "n_predicates",
            "in_min",
            "in_avg",
            "in_max",
            "out_min",
            "out_avg",
            "out_max",
        )
    )


def literal_languages(t: DataFrame) -> DataFrame:
    """``(graph, lang, datatype, nr)``: literal-valued triples per language tag and datatype.

    A plain literal has both null; a literal without a closing quote is counted with both null too.
    """
    return (
        t.filter(is_literal("object"))
        .groupBy("graph", literal_lang("object").alias("lang"), literal_datatype("object").alias("datatype"))
        .agg(F.count(F.lit(1)).alias("nr"))
    )
