"""Secrets in texts, found once for each distinct content by way of a ledger.

Every version of a text is addressed by its SHA-256. The ledger is a table of the contents that have
been scanned, with the version of the rules and what was found. A run scans only contents that the
ledger lacks for the current rules, adds them to it, and then joins the findings back to every document,
or path, that has the content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.llm.storage import with_own_names
from tripleframe.session import read_table, work_dir


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int
    least: int


# Patterns are greedy and matches don't overlap, so a run of letters can be asked for at its least length.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
RULE_VERSION = 1
SPANS = "array<struct<start:int,kind:int,end:int>>"


def spans(text: str, number: int, rule: Rule) -> Column:
    """Where ``rule`` matches: start and end in characters, the end exclusive.

    What stands between the matches tells how far apart they are.
    """
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split(F.col(text), rule.pattern, -1), F.length).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), F.length).alias("whole"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), F.length).alias("part"),
    )
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state: Column, x: Column) -> Column:
        start = state["at"] + x["gap"]
        end = start + F.coalesce(x["whole"], F.lit(0))
        span = F.array(F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(x["part"] >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    # Most texts have no match and need no more than this one look.
    return F.when(F.col(text).rlike(rule.pattern), F.aggregate(found, nothing, add)["spans"]).otherwise(F.array().cast(SPANS))


def create_ledger(spark: SparkSession, path: str) -> None:
    """Start a ledger without entries in the new folder ``path``."""
    spark.createDataFrame([], f"blob string, rule_version int, spans {SPANS}").write.parquet(path)


def scan_unseen(docs: DataFrame, ledger: str, path: str = "doc_id", text: str = "text") -> None:
    """Scan the contents of ``docs`` that the ledger lacks for the current rules, each once, and add them to it.

    A run that fails adds nothing. Null texts have no content.
    """
    entries = docs.sparkSession.read.parquet(ledger).where(F.col("rule_version") == RULE_VERSION)
    # An id may be null, so each document of a content is named by a text.
    named = docs.select(F.sha2(text, 256).alias("blob"), F.coalesce(F.col(path).cast("string"), F.lit("")).alias("name"), F.col(text).alias("text"))
    unseen = named.where("text is not null").groupBy("blob").agg(F.min("name").alias("name")).join(entries, "blob", "left_anti")
    read = named.join(unseen, ["blob", "name"], "left_semi")
    found = read.select("blob", F.lit(RULE_VERSION).alias("rule_version"), F.concat(*(spans("text", i, r) for i, r in enumerate(RULES))).alias("spans"))
    found.dropDuplicates(["blob"]).write.mode("append").parquet(ledger)


def findings(docs: DataFrame, ledger: str, text: str = "text") -> DataFrame:
    """``docs`` with ``secrets``: what the ledger has for its content, in order of start and kind.

    A column of ``docs`` that is named ``secrets`` is replaced. Runs that overlapped may have entered a
    content twice; that changes nothing.
    """
    entries = docs.sparkSession.read.parquet(ledger).where((F.col("rule_version") == RULE_VERSION) & (F.size("spans") > 0))
    entries = entries.dropDuplicates(["blob"]).select("blob", F.sort_array("spans").alias("secrets"))
    renamed, own = with_own_names(docs)
    found = renamed.withColumn("blob", F.sha2(own[text], 256)).join(entries, "blob", "left")
    kept = [F.col(own[c]).alias(c) for c in docs.columns if c != "secrets"]
    return found.select(*kept, F.coalesce("secrets", F.array().cast(SPANS)).alias("secrets"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Number and place of the secrets in every document: ``spans`` lists kind:start:end in characters."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    ledger = work_dir(spark, "secrets-ledger")
    create_ledger(spark, ledger)
    scan_unseen(docs, ledger)
    kinds = F.array(*(F.lit(r.kind) for r in RULES))
    listed = F.array_join(F.transform("secrets", lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"], s["end"])), ",")
    found = F.transform("secrets", lambda s: s["kind"])
    count = [(F.size(found) - F.size(F.array_remove(found, i))).cast("long").alias(f"n_{r.kind}") for i, r in enumerate(RULES)]
    return findings(docs, ledger).select("doc_id", *count, F.sha2(listed, 256).alias("base_sha256"), listed.alias("spans"))
