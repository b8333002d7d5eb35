"""A bucketed edge table for iterated joins, with hot sources spread over several buckets.

BFS levels and PageRank rounds join the same edge table with a small, changing table keyed by the
edge source. Writing the edges once, bucketed by ``(graph, src, salt)``, lets every round shuffle
only the small side. A source with more edges than an even bucket's share is *hot*: its edges are
spread over as many salts as it has such shares, by a hash of the target, and only the small side's rows for hot
sources are repeated once per salt. Since a hot source holds more than ``1 / buckets`` of the edges,
there are fewer hot sources than buckets, so the hot set is small by construction and safe to
broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleframe.session import bucketed, cut_lineage


class SaltedEdges:
    """``(graph, src, dst, ...)`` edges written once for repeated joins on ``(graph, src)``."""

    def __init__(self, edges: DataFrame, name: str):
        spark = edges.sparkSession
        buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
        edges = cut_lineage(edges)
        total = edges.count()
        share = max(total // buckets, 1)
        degree = edges.groupBy("graph", "src").agg(F.count(F.lit(1)).alias("n"))
        self.hot = cut_lineage(degree.filter(F.col("n") > share).select("graph", "src", F.ceil(F.col("n") / share).cast("int").alias("spread")))
        salt = F.when(F.col("spread").isNotNull(), F.pmod(F.xxhash64("dst"), F.col("spread"))).otherwise(F.lit(0))
        flagged = edges.join(F.broadcast(self.hot), ["graph", "src"], "left").withColumn("salt", salt.cast("int"))
        self.table = bucketed(flagged.drop("spread"), ["graph", "src", "salt"], name)

    def salted(self, side: DataFrame) -> DataFrame:
        """``side`` (with ``graph, src``) with a ``salt`` column, repeated over all salts for hot sources."""
        salts = F.when(
            F.col("spread").isNotNull(), F.sequence(F.lit(0), F.col("spread") - 1)
        ).otherwise(F.array(F.lit(0)))
        return (
            side.join(F.broadcast(self.hot), ["graph", "src"], "left")
            .withColumn("salt", F.explode(salts))
            .drop("spread")
        )

    def join(self, side: DataFrame, how: str = "inner", broadcast_side: bool = False) -> DataFrame:
        """Edges joined with ``side`` on ``(graph, src)``; ``how`` is ``inner`` or ``left`` (edges kept).

        A broadcast side needs no salting: the edges are then read where they lie and every edge
        meets its source's row once. Only a shuffled side is repeated over the hot sources' salts.
        """
        if broadcast_side:
            return self.table.join(F.broadcast(side), ["graph", "src"], how).drop("salt")
        return self.table.join(self.salted(side), ["graph", "src", "salt"], how).drop("salt")
