"""What a vocabulary implies about the triples of graphs: superclasses, superproperties, domains and ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleframe.functions.terms import is_literal
from tripleframe.session import broadcast_if_small, checkpoint_counted
from tripleframe.vocab import RDF_TYPE, RDFS_DOMAIN, RDFS_RANGE, RDFS_SUBCLASS, RDFS_SUBPROPERTY

TRIPLE = ["graph", "subject", "predicate", "object"]


def reachable(pairs: DataFrame) -> DataFrame:
    """Every ``(low, high)`` that a chain of ``pairs`` (low, high) connects; cycles are allowed.

    Each round joins the chains found so far with each other, so their length doubles.
    """
    found, n = checkpoint_counted(pairs.select("low", "high").distinct())
    while True:
        longer = found.join(found.select(F.col("low").alias("high"), F.col("high").alias("top")), "high").select("low", F.col("top").alias("high"))
        before = n
        found, n = checkpoint_counted(found.unionByName(longer).distinct())
        if n == before:
            return found


def _pairs(vocabulary: DataFrame, relation: str) -> DataFrame:
    return vocabulary.filter(F.col("predicate") == relation).select(F.col("subject").alias("low"), F.col("object").alias("high"))


class Implications:
    """A vocabulary's rules with all their consequences worked out, ready to be joined with triples."""

    def __init__(self, vocabulary: DataFrame):
        classes, properties = (reachable(_pairs(vocabulary, relation)) for relation in (RDFS_SUBCLASS, RDFS_SUBPROPERTY))
        self.classes = broadcast_if_small(classes.select(F.col("low").alias("object"), F.col("high").alias("superclass")))
        typed = []
        for relation, end in ((RDFS_DOMAIN, "subject"), (RDFS_RANGE, "object")):
            direct = _pairs(vocabulary, relation)
            inherited = properties.join(direct.select(F.col("low").alias("high"), F.col("high").alias("class")), "high").select("low", F.col("class").alias("high"))
            named = direct.unionByName(inherited)
            general = named.withColumnRenamed("high", "class").join(classes.select(F.col("low").alias("class"), "high"), "class").select("low", "high")
            typed.append(named.unionByName(general).withColumn("applies_to", F.lit(end)))
        rules = typed[0].unionByName(typed[1]).unionByName(properties.withColumn("applies_to", F.lit("both"))).distinct()
        rules, _ = checkpoint_counted(rules.withColumnRenamed("low", "predicate"))
        self.rules = broadcast_if_small(rules)
        # Only rules about the type predicate itself can make implied triples imply more than is worked out here.
        about_type = (F.col("predicate") == RDF_TYPE) | ((F.col("applies_to") == "both") & (F.col("high") == RDF_TYPE))
        self.repeat = not rules.filter(about_type).isEmpty()

    def of(self, t: DataFrame) -> DataFrame:
        """The triples that ``t`` implies by one rule each, repeats and triples of ``t`` included."""
        both = F.col("applies_to") == "both"
        by_predicate = t.join(self.rules, "predicate").select(
            "graph",
            F.when(F.col("applies_to") == "object", F.col("object")).otherwise(F.col("subject")).alias("subject"),
            F.when(both, F.col("high")).otherwise(F.lit(RDF_TYPE)).alias("predicate"),
            F.when(both, F.col("object")).otherwise(F.col("high")).alias("object"),
        )
        by_class = t.filter(F.col("predicate") == RDF_TYPE).join(self.classes, "object").select(
            "graph", "subject", "predicate", F.col("superclass").alias("object")
        )
        return by_predicate.unionByName(by_class).filter(~is_literal("subject"))


def _without(new: DataFrame, held: DataFrame) -> DataFrame:
    """Distinct rows of ``new`` that ``held`` lacks.

    One aggregate does both, so that the many copies of an implied triple meet before the shuffle.
    """
    marked = new.select(*TRIPLE, F.lit(False).alias("held")).unionByName(held.select(*TRIPLE, F.lit(True).alias("held")))
    return marked.groupBy(*TRIPLE).agg(F.max("held").alias("held")).filter("not held").select(*TRIPLE)


def infer_triples(t: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Distinct ``(graph, subject, predicate, object)`` that follow from ``t`` and that ``t`` lacks.

    ``vocabulary`` (subject, predicate, object) holds for every graph; statements about the vocabulary in the
    graphs themselves are plain triples. Literals never become subjects.
    """
    implications = Implications(vocabulary)
    new = _without(implications.of(t), t)
    if not implications.repeat:
        return new
    latest, n = checkpoint_counted(new)
    found = latest
    while n:
        latest, n = checkpoint_counted(_without(implications.of(latest), t.select(*TRIPLE).unionByName(found)))
        found = found.unionByName(latest)
    return found
