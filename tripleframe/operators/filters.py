"""Filters over the triple table: object kinds, predicate lists and triple patterns.

All filters are column predicates or semi joins, so they push down to the Parquet scan where the
values are literals and never shuffle the triple table for a small value set.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleframe.functions.terms import is_literal, is_resource
from tripleframe.session import broadcast_if_small

OBJECT_KINDS = ("resource", "literal")


def filter_objects(t: DataFrame, kinds: Iterable[str] = ("resource",)) -> DataFrame:
    """Triples whose object is of one of ``kinds``: ``resource`` (IRI or blank node) or ``literal``."""
    kinds = set(kinds)
    unknown = kinds - set(OBJECT_KINDS)
    if unknown:
        raise ValueError(f"unknown object kinds: {sorted(unknown)}")
    cond = F.lit(False)
    if "resource" in kinds:
        cond = cond | is_resource("object")
    if "literal" in kinds:
        cond = cond | is_literal("object")
    return t.filter(cond)


def filter_predicates(t: DataFrame, predicates: Iterable[str] | DataFrame, mode: str = "include") -> DataFrame:
    """Keep (``include``) or drop (``exclude``) the listed predicates; an empty list keeps everything.

    ``predicates`` may be a Python list (an ``IN`` filter pushed to the scan) or a DataFrame with a
    ``predicate`` column (a semi or anti join).
    """
    mode = mode.lower()
    if mode not in ("include", "exclude"):
        raise ValueError(f"mode must be include or exclude, not {mode}")
    if isinstance(predicates, DataFrame):
        listed = predicates.select("predicate").distinct()
        if listed.isEmpty():
            return t
        return t.join(broadcast_if_small(listed), "predicate", "left_semi" if mode == "include" else "left_anti")
    values = list(predicates)
    if not values:
        return t
    inside = F.col("predicate").isin(values)
    return t.filter(inside if mode == "include" else ~inside)


def match_triples(
    t: DataFrame,
    subject: str | Iterable[str] | None = None,
    predicate: str | Iterable[str] | None = None,
    object: str | Iterable[str] | None = None,
    self_loops: bool = True,
) -> DataFrame:
    """Triples with the given positions bound to one value or to a set of values."""
    out = t
    for col, value in (("subject", subject), ("predicate", predicate), ("object", object)):
        if value is None:
            continue
        values = [value] if isinstance(value, str) else list(value)
        out = out.filter(F.col(col).isin(values))
    if not self_loops:
        out = out.filter(F.col("subject") != F.col("object"))
    return out
