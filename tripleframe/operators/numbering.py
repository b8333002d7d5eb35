"""Numbers for the nodes of named graphs.

Traversals and rankings join and shuffle nodes in every round. They do so by number, eight bytes for a node
however long its term, and terms are joined back to what they return. A number is a hash of graph and
term, so every task can work it out and no dictionary has to be joined with the triples first. A second
hash tells whether two nodes got the same number; such nodes are numbered again by another hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleframe.sources.triples import graph_nodes

BITS = 64


class NodeNumbers:
    """Numbers for the nodes of ``t`` that are unique over all its graphs."""

    def __init__(self, t: DataFrame):
        self.t = t
        # Numbers that several nodes shared, for each hash tried. Among 10 billion nodes about 3 are to be expected.
        self.shared: list[list[int]] = []
        while found := self._shared():
            self.shared.append(found)

    def _shared(self) -> list[int]:
        nodes = self.t.select("graph", F.explode(F.array("subject", "object")).alias("node"))
        told_apart = nodes.select(self.of("graph", "node").alias("number"), F.xxhash64(F.lit("check"), "graph", "node").alias("check"))
        ends = told_apart.groupBy("number").agg(F.min("check").alias("least"), F.max("check").alias("most"))
        return [r.number for r in ends.filter("least <> most").select("number").collect()]

    def of(self, graph: str, node: str) -> Column:
        """The number of the node whose graph and term are in these columns."""

        def hashed(seed: int) -> Column:
            return F.shiftrightunsigned(F.xxhash64(F.lit(seed), graph, node), 64 - BITS)

        number = hashed(0)
        for seed, shared in enumerate(self.shared, 1):
            number = F.when(number.isin(shared), hashed(seed)).otherwise(number)
        return number

    def triples(self) -> DataFrame:
        """``(graph, subject, object)`` of every triple, subject and object as numbers."""
        return self.t.select("graph", self.of("graph", "subject").alias("subject"), self.of("graph", "object").alias("object"))

    def numbered(self, nodes: DataFrame, column: str) -> DataFrame:
        """``nodes`` (graph, ...) with the terms in ``column`` replaced by numbers."""
        return nodes.withColumn(column, self.of("graph", column))

    def terms(self) -> DataFrame:
        """``(graph, node, number)`` for every node."""
        return graph_nodes(self.t).withColumn("number", self.of("graph", "node"))

    def named(self, rows: DataFrame, column: str, among: DataFrame | None = None) -> DataFrame:
        """``rows`` with the numbers in ``column`` replaced by terms.

        ``among`` has the terms that can occur, ``(graph, <column>)``, if they are few; the default is all nodes.
        """
        if among is None:
            terms = self.terms().select(F.col("node").alias("term"), "number")
        else:
            terms = among.select(F.col(column).alias("term"), self.of("graph", column).alias("number"))
        found = rows.join(terms, F.col(column) == F.col("number"))
        return found.select(*(F.col("term").alias(c) if c == column else F.col(c) for c in rows.columns))
