"""Mixing sources to target weights by systematic sampling.

Each source gets a target number of words. Its documents then expect equally many copies each, the
target over the source's size. Counting these expected copies along the source's documents from a
random offset, a document is taken once for every whole number that the running sum crosses. Documents
of similar size stand next to each other, so the words taken come close to the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripleframe.llm.storage import restored, stored, with_own_names
from tripleframe.session import read_table

WEIGHTS = (5, 2, 1)
# The mix takes this many times the words of all sources, and of one source at most MOST_COPIES times its words.
TOTAL = 1.5
MOST_COPIES = 2
SEED = 29
# Documents of a source are counted in this many slots for each class of sizes, so that no source is counted in one task.
SLOTS = 64
CLASSES_PER_DOUBLING = 8


def n_words(text: str) -> Column:
    """The number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, total: float = TOTAL, most: float = MOST_COPIES) -> DataFrame:
    """``sizes`` (source, source_size) with the ``target`` of each source.

    Sources in code-point order, null last, take the weights in turn and share ``total`` times all
    words by weight. What exceeds ``most`` times a source's size is shared anew among the others, until
    nothing exceeds. Empty sources have target 0.
    """
    parts = int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col("source").isNull(), F.col("source")]
    placed = sizes.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    placed = stored(placed.withColumns({"part": F.shiftright("place", 33), "row": F.col("place").bitwiseAND(F.lit((1 << 33) - 1))}), "sources")
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = placed.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    turn = (F.col("before") + F.col("row")) % len(weights) + 1
    ranked = placed.join(before, "part").select(
        "source", "source_size", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")).alias("weight")
    )
    words = F.sum("source_size")
    everything = ranked.agg(words).first()[0] or 0
    level, capped = 0.0, -1
    while True:
        # Sources at their limit stay there; the level is the words for each weight that the others share.
        full = most * F.col("source_size") <= level * F.col("weight")
        limits, shared, n = ranked.agg(
            F.sum(F.when(full, most * F.col("source_size")).otherwise(0)), F.sum(F.when(~full, F.col("weight")).otherwise(0)), F.count_if(full)
        ).first()
        if n == capped or not shared:
            break
        level, capped = (total * everything - limits) / shared, n
    return ranked.withColumn("target", F.least(most * F.col("source_size"), level * F.col("weight")).cast("double"))


def mixed(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", keep: list[str] | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs``, by default all, with ``size``, ``source_size``, ``target`` and ``copies``.

    ``copies`` is how often the mix has the document. A null source is a source of its own. Documents
    without words are counted like others but add nothing. Repeated rows are documents of their own. The
    same rows give the same copies again.
    """
    keep = [c for c in (docs.columns if keep is None else keep) if c not in ("size", "source_size", "target", "copies")]
    size = n_words(text)
    slot = F.struct(
        F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit("")).alias("source"),
        F.floor(F.log2(F.col("size") + 1) * CLASSES_PER_DOUBLING).cast("int").alias("size_class"),
        F.pmod(F.xxhash64(doc_id), F.lit(SLOTS)).cast("int").alias("number"),
    )
    sized = docs.withColumn("size", size).select(*keep, "size", slot.alias("slot"), F.struct(F.col(doc_id), F.xxhash64(text)).alias("order"))
    sized = stored(sized, "sized-documents")
    counts = stored(sized.groupBy("slot").agg(F.count(F.lit(1)).alias("n"), F.sum("size").alias("words")), "mixing-slots")
    sources = counts.groupBy(F.col("slot.source").alias("key")).agg(F.sum("words").alias("source_size"))
    targets = source_targets(sources.select(F.when(F.col("key") != "", F.substring("key", 2, 1 << 30)).alias("source"), "source_size"))
    targets = targets.select(F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("key"), "source_size", "target")
    along = Window.partitionBy("slot.source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(F.col("slot"), F.col("slot.source").alias("key"), F.coalesce(F.sum("n").over(along), F.lit(0)).alias("before"))
    offset = F.xxhash64(F.lit(SEED), "key").bitwiseAND(F.lit((1 << 52) - 1)) / float(1 << 52)
    share = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    places = stored(before.join(targets, "key").select("slot", "before", "source_size", "target", share.alias("share"), offset.alias("offset")), "mixing-places")
    row = F.row_number().over(Window.partitionBy("slot").orderBy("order"))
    end = F.col("before") + F.col("row")
    crossed, crossed_before = (F.floor(F.col("offset") + F.col("share") * place) for place in (end, end - 1))
    copies = F.least(crossed - crossed_before, F.lit(MOST_COPIES)).alias("copies")
    return sized.withColumn("row", row).join(places, "slot").select(*keep, "size", "source_size", "target", copies)


def mixture(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, repeats counted."""
    mix = mixed(read_table(spark, tables, "documents"), keep=["doc_id", "source"])
    return mix.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def mixed_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: each document, with all its columns, as often as the mix has it."""
    renamed, names = with_own_names(docs)
    mix = mixed(renamed, names[doc_id], names[text], names[source]).where("copies > 0")
    return restored(mix.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "copies"))), docs)
