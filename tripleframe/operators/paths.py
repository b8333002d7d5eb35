"""Connections of one to three hops between a start node ``S`` and an end node ``E``.

The fourteen patterns are all ways to orient one, two or three edges, written as a direction string
read from ``S`` (``F`` forward, ``B`` backward). Hop ``i`` is ``F`` when the stored triple is
``(nodes[i], predicates[i], nodes[i+1])`` and ``B`` when it is ``(nodes[i+1], predicates[i],
nodes[i])``. Midpoints are never literals; two-hop paths need ``a != S`` and ``a != E``; three-hop
paths need ``a != S`` and ``b != E`` plus ``b != S`` when the middle hop is forward and ``a != E``
when it is backward. Repeated and parallel triples multiply rows.

Paths are always expanded from a bound end, for each binding from the one with less to follow. The
triples that touch any start or end are stored once for each such node, however many bindings name it.
From there a two-hop path needs only a look at the other end's triples. A three-hop path first follows its
middle edge, from the end whose neighbours have fewer triples: a class node as start, end or midpoint
doesn't multiply the bindings with all of its edges.

A batch is a DataFrame of bindings with key columns (for example ``request_id``), ``graph``,
``start`` and ``end``; an optional predicate test, a Column over the binding columns and a
``predicate`` column, narrows every hop per binding.
"""

from __future__ import annotations

from collections.abc import Callable
from copy import copy
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripleframe.operators.stats import top_by
from tripleframe.session import broadcast_if_small, checkpoint_measured, cut_lineage

# Pattern numbers and their direction strings, shortest first.
PATTERNS = {
    1: "F", 2: "B",
    3: "FB", 4: "FF", 5: "BB", 6: "BF",
    7: "FFF", 8: "FFB", 9: "BBB", 10: "FBB", 11: "FBF", 12: "BBF", 13: "BFF", 14: "BFB",
}

PATH_COLUMNS = ("pattern", "hops", "nodes", "predicates")

PredicateTest = Callable[[Column], Column]


class EndpointEdges:
    """The triples touching the starts and ends of a batch, stored once and shared by all patterns.

    Without ``parallel``, paths along the same nodes are one row with an empty predicate and their number ``n``,
    however many triples lead from node to node.
    """

    def __init__(self, t: DataFrame, bindings: DataFrame, keys: list[str], allowed: PredicateTest | None = None, parallel: bool = True):
        self.keys = keys
        # Join columns: the keys plus the graph, which every key determines.
        self.key_cols = keys + ([] if "graph" in keys else ["graph"])
        self.t = t.select("graph", "subject", "predicate", "object")
        self.bindings, self.allowed, self.parallel = bindings, allowed, parallel
        ends = bindings.select("graph", F.col("start").alias("node")).unionByName(bindings.select("graph", F.col("end").alias("node")))
        ends = broadcast_if_small(ends.distinct())
        # Edges by node: F leads out of it, B into it.
        self.near = cut_lineage(self._edges(self.t, "F").join(ends, ["graph", "node"]).unionByName(self._edges(self.t, "B").join(ends, ["graph", "node"])))
        inner = self.t.filter(_no_literal("subject") & _no_literal("object"))
        self.middle = {way: self._edges(inner, way) for way in "FB"}
        self.costs: dict[int, DataFrame] = {}

    @staticmethod
    def _edges(t: DataFrame, way: str) -> DataFrame:
        here, there = ("subject", "object") if way == "F" else ("object", "subject")
        return t.select("graph", F.col(here).alias("node"), F.lit(way).alias("way"), F.col(there).alias("nbr"), "predicate")

    def narrowed(self, chosen: DataFrame) -> EndpointEdges:
        """The same for the bindings whose keys are in ``chosen``."""
        some = copy(self)
        some.bindings = self.bindings.join(chosen, self.keys, "left_semi")
        return some

    def cost(self, hops: int) -> DataFrame:
        """``(graph, node, cost)``: how many edges one or two hops from each start or end follow, by their ways."""
        if hops not in self.costs:
            near = self.near.filter(_no_literal("nbr"))
            if hops == 1:
                ways = {way: F.count_if(F.col("way") == way) for way in "FB"}
            else:
                ends = F.explode(F.array(F.struct(F.col("subject").alias("nbr"), F.lit("F").alias("d")), F.struct(F.col("object").alias("nbr"), F.lit("B").alias("d"))))
                degrees = self.t.select("graph", ends.alias("end")).select("graph", "end.*").filter(_no_literal("nbr"))
                degrees = degrees.groupBy("graph", "nbr").agg(*(F.count_if(F.col("d") == d).alias(f"n{d}") for d in "FB"))
                near = near.join(degrees, ["graph", "nbr"])
                ways = {way + d: F.sum(F.when(F.col("way") == way, F.col(f"n{d}")).otherwise(0)) for way in "FB" for d in "FB"}
            self.costs[hops] = cut_lineage(near.groupBy("graph", "node").agg(F.struct(*(n.alias(way) for way, n in ways.items())).alias("cost")))
        return self.costs[hops]

    def by_side(self, dirs: str, asked: Column) -> tuple[DataFrame, DataFrame]:
        """The bindings to follow from their start, and those to follow from their end; without those that lead nowhere."""
        hops, back = len(dirs) - 1, dirs[::-1].translate(BACKWARDS)
        costs = [self.cost(hops).select("graph", F.col("node").alias(end), F.col("cost")[ways[:hops]].alias(f"{end}_cost"))
                 for end, ways in (("start", dirs), ("end", back))]
        both = self.bindings.filter(asked).join(costs[0], ["graph", "start"]).join(costs[1], ["graph", "end"]).filter("start_cost > 0 and end_cost > 0")
        carry = self.bindings.columns
        return both.filter("start_cost <= end_cost").select(*carry), both.filter("start_cost > end_cost").select(*carry)

    def kept(self, rows: DataFrame, pred: str) -> DataFrame:
        return rows if self.allowed is None else rows.filter(self.allowed(F.col(pred)))

    def hop(self, rows: DataFrame, end: str, way: str, node: str, pred: str) -> DataFrame:
        """``rows`` joined with the edges of their start or end; ``node``, the neighbour, may already be bound."""
        edges = self.near.filter(F.col("way") == way).select("graph", F.col("node").alias(end), F.col("nbr").alias(node), F.col("predicate").alias(pred))
        return self.kept(rows.join(edges, ["graph", end] + [node] * (node in rows.columns)), pred)

    def gathered(self, rows: DataFrame, *nodes: str) -> DataFrame:
        """Without ``parallel``, ``rows`` with one row for each binding and sequence of nodes."""
        if self.parallel:
            return rows
        preds = {c: F.lit("") for c in rows.columns if c in ("p1", "p2", "p3")}
        return rows.groupBy(*self.bindings.columns, *nodes).agg(F.sum("n").alias("n")).withColumns(preds)


# The ways of hops when they are followed from the end.
BACKWARDS = str.maketrans("FB", "BF")


def _no_literal(col: str) -> Column:
    return ~F.col(col).startswith('"')


def half_paths(edges: EndpointEdges, dirs: str, asked: Column) -> tuple[DataFrame, DataFrame]:
    """Three-hop paths without their last or without their first hop: ``(bindings..., n, a, b, p2, and p1 or p3)``.

    Every binding is in the half where fewer edges are to be followed. Its first hops are stored and measured: if they
    are few, they go to the graph's triples, which then needn't be shuffled to meet them.
    """
    halves, back = [], dirs.translate(BACKWARDS)
    sides = ("start", dirs[0], "a", "p1", dirs[1], "b"), ("end", back[2], "b", "p3", back[1], "a")
    for bindings, (end, way, node, pred, middle, other) in zip(edges.by_side(dirs, asked), sides):
        near = edges.hop(bindings.withColumn("n", F.lit(1).cast("long")), end, way, node, pred)
        near, _, small = checkpoint_measured(edges.gathered(near.filter(_no_literal(node) & (F.col(node) != F.col(end))), node))
        near = F.broadcast(near) if small else near
        step = edges.middle[middle].select("graph", F.col("node").alias(node), F.col("nbr").alias(other), F.col("predicate").alias("p2"))
        half = edges.kept(near.join(step, ["graph", node]), "p2").filter((F.col("a") != F.col("start")) & (F.col("b") != F.col("end")))
        half = half.filter(F.col("b") != F.col("start") if dirs[1] == "F" else F.col("a") != F.col("end"))
        halves.append(edges.gathered(half, "a", "b"))
    return halves[0], halves[1]


def pattern_paths(edges: EndpointEdges, pattern: int, asked: Column | None = None) -> DataFrame:
    """Rows ``(bindings..., pattern, hops, nodes, predicates)`` of one pattern, and ``n`` without ``parallel``.

    ``asked``, over the binding columns, leaves out bindings before any path is followed.
    """
    dirs = PATTERNS[pattern]
    back = dirs.translate(BACKWARDS)
    asked = F.lit(True) if asked is None else asked
    one = F.lit(1).cast("long")
    if len(dirs) == 1:
        rows = edges.hop(edges.bindings.filter(asked).withColumns({"n": one, "a": F.col("end")}), "start", dirs, "a", "p1")
        nodes = ["start", "end"]
    elif len(dirs) == 2:
        from_start, from_end = (bindings.withColumn("n", one) for bindings in edges.by_side(dirs, asked))
        inner = _no_literal("a") & (F.col("a") != F.col("start")) & (F.col("a") != F.col("end"))
        first = edges.gathered(edges.hop(from_start, "start", dirs[0], "a", "p1").filter(inner), "a")
        last = edges.gathered(edges.hop(from_end, "end", back[1], "a", "p2").filter(inner), "a")
        rows = edges.hop(first, "end", back[1], "a", "p2").unionByName(edges.hop(last, "start", dirs[0], "a", "p1"))
        nodes = ["start", "a", "end"]
    else:
        from_start, from_end = half_paths(edges, dirs, asked)
        rows = edges.hop(from_start, "end", back[2], "b", "p3").unionByName(edges.hop(from_end, "start", dirs[0], "a", "p1"))
        nodes = ["start", "a", "b", "end"]
    predicates = F.array(*(f"p{i}" for i in range(1, len(dirs) + 1))).alias("predicates")
    rows = rows.select(*edges.bindings.columns, F.array(*nodes).alias("nodes"), predicates, *([] if edges.parallel else ["n"]))
    return rows.withColumn("pattern", F.lit(pattern)).withColumn("hops", F.lit(len(dirs)))


def pattern_counts(edges: EndpointEdges, pattern: int, asked: Column | None = None) -> DataFrame:
    """``(keys..., pattern, n_paths)``: how many paths :func:`pattern_paths` has, for ``edges`` without ``parallel``.

    Parallel triples are counted before each join, so they multiply numbers and not rows. Bindings without a path
    have no row.
    """
    found = pattern_paths(edges, pattern, asked).groupBy(*edges.key_cols).agg(F.sum("n").alias("n_paths"))
    return found.withColumn("pattern", F.lit(pattern))


def _stored_hops(paths: DataFrame, *others: str) -> DataFrame:
    """``(others..., i, subject, object)``: the ends of each hop of the paths as its triple has them."""
    directions = F.element_at(F.array(*[F.lit(PATTERNS[n]) for n in sorted(PATTERNS)]), F.col("pattern"))
    hops = paths.select("*", directions.alias("dirs"), F.explode(F.sequence(F.lit(0), F.size("nodes") - 2)).alias("i"))
    here, there = F.get(F.col("nodes"), F.col("i")), F.get(F.col("nodes"), F.col("i") + 1)
    forward = F.col("dirs").substr(F.col("i") + 1, F.lit(1)) == "F"
    return hops.select(*others, "i", F.when(forward, here).otherwise(there).alias("subject"), F.when(forward, there).otherwise(here).alias("object"))


def first_paths(t: DataFrame, bindings: DataFrame, keys: list[str], allowed: PredicateTest, limit: int, chosen: str = "patterns") -> DataFrame:
    """``(keys..., rank, pattern, hops, nodes, predicates)``: the first ``limit`` paths of each binding.

    Paths are ordered by pattern, nodes and predicates, and ``chosen`` is the binding column that lists the
    patterns to follow. As every sequence of nodes has a path at least, the first paths are found among the
    first ``limit`` sequences. Only for those are predicates looked up, at most ``limit`` for each hop, so many
    parallel triples never multiply. Three-hop patterns only run for bindings that the shorter ones left
    below ``limit`` sequences.
    """
    bindings = cut_lineage(bindings)
    edges = EndpointEdges(t, bindings, keys, allowed, parallel=False)
    keys = edges.key_cols

    def sequences(edges: EndpointEdges, hops: list[int]) -> DataFrame:
        found = [pattern_paths(edges, n, F.array_contains(chosen, F.lit(n))) for n, dirs in PATTERNS.items() if len(dirs) in hops]
        return reduce(DataFrame.unionByName, found).select(*keys, "pattern", "nodes").distinct()

    order = [F.asc("pattern"), F.asc("nodes")]
    short = cut_lineage(top_by(sequences(edges, [1, 2]), keys, order, limit).drop("rank"))
    full = short.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= limit)
    pending = bindings.select(*keys).join(full, keys, "left_anti")
    both = short.unionByName(sequences(edges.narrowed(pending.select(*edges.keys)), [3]))
    found = cut_lineage(top_by(both, keys, order, limit).drop("rank"))

    others = [c for c in bindings.columns if c not in ("start", "end", *keys)]
    hops = _stored_hops(found, *keys, "pattern", "nodes").join(bindings.select(*keys, *others), keys)
    triples = edges.t.join(broadcast_if_small(hops), ["graph", "subject", "object"]).filter(allowed(F.col("predicate")))
    hop = [*keys, "pattern", "nodes", "i"]
    listed = top_by(triples.select(*hop, "predicate"), hop, [F.asc("predicate")], limit).groupBy(*hop).agg(F.collect_list("predicate").alias("p"))
    steps = listed.groupBy(*keys, "pattern", "nodes").agg(F.array_sort(F.collect_list(F.struct("i", "p"))).alias("steps"))
    # Hop by hop, the first combinations of predicates so far.
    combined = F.expr(f"""aggregate(steps.p, cast(array(array()) as array<array<string>>), (begun, p) ->
        slice(array_sort(flatten(transform(begun, b -> transform(p, x -> concat(b, array(x)))))), 1, {int(limit)}))""")
    rows = steps.select(*keys, "pattern", (F.size("nodes") - 1).alias("hops"), "nodes", F.explode(combined).alias("predicates"))
    return top_by(rows, keys, [*order, F.asc("predicates")], limit)


def connection_edges(paths: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct stored triples used by the paths, per key: ``(keys..., subject, predicate, object)``."""
    hops = _stored_hops(paths, *keys, "predicates")
    return hops.select(*keys, "subject", F.get(F.col("predicates"), F.col("i")).alias("predicate"), "object").distinct()
