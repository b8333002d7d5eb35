"""Connected components: the islands of resources that no triple other than a type statement joins.

Links are rewired until each component is a star around its smallest node. In each round a node's larger
neighbours move to its smallest neighbour, and then its smaller neighbours do. Links never become more
than at the start, long chains shrink quickly, and each step is a grouped minimum and one equi-join, so a
node with very many links is an ordinary skewed join for adaptive execution. Rounds are checkpointed. They know
nodes by number (``operators.numbering``), so that the node which most others end up linked to costs a task little memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tripleframe.functions.terms import is_resource
from tripleframe.operators.numbering import NodeNumbers
from tripleframe.session import broadcast_if_small, cut_lineage
from tripleframe.sources.triples import graph_nodes
from tripleframe.vocab import RDF_TYPE


def _to_smallest(links: DataFrame, moved: DataFrame) -> DataFrame:
    """Each node ``b`` of ``moved`` (graph, a, b) linked to the smallest of ``a`` and its neighbours in ``links``."""
    least = links.groupBy("graph", "a").agg(F.min("b").alias("least")).select("graph", "a", F.least("a", "least").alias("least"))
    joined = moved.join(least, ["graph", "a"])
    return joined.filter(F.col("b") != F.col("least")).select("graph", F.col("b").alias("a"), F.col("least").alias("b"))


def stars(links: DataFrame) -> DataFrame:
    """``(graph, a, b)``: every linked node ``a`` with its component's smallest node ``b``, which has no row itself.

    ``links`` is ``(graph, a, b)`` with ``a > b``.
    """
    before = None
    while True:
        both = links.unionByName(links.select("graph", F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both, both.filter("b > a")).distinct().checkpoint()
        least = large.groupBy("graph", "a").agg(F.min("b").alias("b"))
        seen = Observation()
        small = _to_smallest(large, large).unionByName(least).distinct()
        # The links' number and a checksum of them tell when a round changes nothing.
        state = F.bit_xor(F.xxhash64("graph", "a", "b")).alias("sum")
        links = small.observe(seen, F.count(F.lit(1)).alias("n"), state).checkpoint()
        now = (seen.get["n"], seen.get["sum"])
        if now == before:
            return links
        before = now


def connected_components(t: DataFrame) -> DataFrame:
    """``(graph, node, component, n_nodes)`` of every resource; ``component`` is the smallest node by its bytes.

    Direction, repeats and self-loops do not matter; literals are no nodes. A resource without links is a
    component by itself.
    """
    linked = t.filter((F.col("predicate") != F.lit(RDF_TYPE)) & is_resource("subject") & is_resource("object") & (F.col("subject") != F.col("object")))
    # Literals are left out, as nobody asks for their numbers.
    resources = F.when(is_resource("object"), F.col("object")).otherwise(F.col("subject"))
    numbers = NodeNumbers(t.select("graph", "subject", resources.alias("object")))
    ends = F.greatest("subject", "object").alias("a"), F.least("subject", "object").alias("b")
    pairs = linked.select("graph", numbers.of("graph", "subject").alias("subject"), numbers.of("graph", "object").alias("object"))
    heads = stars(pairs.select("graph", *ends).distinct()).select("graph", F.col("a").alias("number"), F.col("b").alias("head"))
    nodes = graph_nodes(t).filter(is_resource("node")).withColumn("number", numbers.of("graph", "node"))
    placed = cut_lineage(nodes.join(heads, ["graph", "number"], "left").select("graph", "node", F.coalesce("head", "number").alias("head")))
    whole = placed.groupBy("graph", "head").agg(F.min("node").alias("component"), F.count(F.lit(1)).alias("n_nodes"))
    # Nodes alone need no join. The others' components are few if one of them is very large.
    joined = broadcast_if_small(cut_lineage(whole.filter("n_nodes > 1")))
    found = placed.join(joined, ["graph", "head"], "left")
    return found.select("graph", "node", F.coalesce("component", "node").alias("component"), F.coalesce("n_nodes", F.lit(1)).cast("long").alias("n_nodes"))
