"""Document fingerprints by one-permutation MinHash.

Every run of five words is hashed once. The top bits of a hash name one of ``BINS`` bins, and each bin
keeps its smallest hash. An empty bin borrows from another: it tries bins in an order of its own, the
same for all documents, until one is full (optimal densification). Of each bin's hash the lowest four
bits are stored, so a fingerprint is one hexadecimal digit for each bin. Two fingerprints agree in a
bin if the hashes are equal, or by chance in one of sixteen cases, which the likeness corrects for.

All of it is array functions on a row, so no shingle is ever shuffled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripleframe.session import read_table

SHINGLE_WORDS = 5
BINS = 256
BIN_SHIFT = 63 - 8
KEPT = 16
DIGITS = "0123456789abcdef"
# An empty bin tries this many bins at random before it ranks all full ones.
TRIES = 12
# Where neighbours in the order of ids are needed, ids are cut into this many ranges for each shuffle partition.
RANGES = 4


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.element_at(F.transform(F.array(value), body), 1)


def shingle_hashes(text: Column) -> Column:
    """63-bit hashes of all runs of SHINGLE_WORDS words in lower case; of all words if they are fewer."""
    words = F.array_remove(F.split(F.lower(text), r"\s+"), "")

    def hashes(w: Column) -> Column:
        runs = F.transform(
            F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS), lambda i: F.xxhash64(*(F.get(w, i + k) for k in range(SHINGLE_WORDS)))
        )
        return F.when(F.size(w) >= SHINGLE_WORDS, runs).when(F.size(w) > 0, F.array(F.xxhash64(w))).otherwise(F.array().cast("array<bigint>"))

    return let(words, hashes)


def fingerprint(text: Column) -> Column:
    """The fingerprint of a text as BINS hexadecimal digits; empty for a text without words and for null."""
    largest = [((i + 1) << BIN_SHIFT) - 1 for i in range(BINS)]
    # With the largest possible hash of every bin added, each bin has a first hash in sorted order.
    all_bins = F.array(*map(F.lit, largest))
    positive = F.lit((1 << 63) - 1)
    hashes = F.transform(shingle_hashes(F.coalesce(text, F.lit(""))), lambda h: h.bitwiseAND(positive))

    def smallest(s: Column) -> Column:
        return F.filter(s, lambda h, i: (i == 0) | (F.shiftright(h, BIN_SHIFT) != F.shiftright(F.get(s, i - 1), BIN_SHIFT)))

    empty = F.lit((1 << BIN_SHIFT) - 1)
    digits = F.transform(
        let(F.sort_array(F.concat(hashes, all_bins)), smallest),
        lambda h: F.when(h.bitwiseAND(empty) != empty, h.bitwiseAND(F.lit(KEPT - 1)).cast("int")),
    )

    def densified(d: Column) -> Column:
        def borrowed(own: Column, i: Column) -> Column:
            tries = [F.get(d, F.pmod(F.xxhash64(i, F.lit(t)), F.lit(BINS)).cast("int")) for t in range(TRIES)]
            ranked = F.array_min(F.filter(F.transform(d, lambda v, j: F.struct(F.xxhash64(j, i).alias("rank"), v.alias("v"))), lambda x: x["v"].isNotNull()))
            return F.coalesce(own, *tries, ranked["v"])

        return F.transform(d, borrowed)

    packed = F.array_join(F.transform(let(digits, densified), lambda v: F.substring(F.lit(DIGITS), v + 1, F.lit(1))), "")
    return packed


def likeness(one: Column, other: Column) -> Column:
    """Estimated share of common shingles, 0 to 1: agreement of two fingerprints without that by chance.

    Two texts without words are alike; one without words is unlike any with words.
    """
    same = F.aggregate(
        F.zip_with(F.split(one, ""), F.split(other, ""), lambda a, b: ((a == b) & (a != "")).cast("int")), F.lit(0), lambda n, x: n + x
    )
    corrected = (same / BINS - 1 / KEPT) / (1 - 1 / KEPT)
    return F.when((one == "") | (other == ""), (one == other).cast("double")).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), corrected)))


def with_next(docs: DataFrame, doc_id: str, columns: list[str], derived: dict[str, Column] | None = None) -> DataFrame:
    """``docs`` with ``next``, a struct of ``columns`` of the row that follows by descending ``doc_id``.

    ``derived`` adds costly columns, which may be among ``columns``, once for each row.

    The first row follows the last; rows without an id come last. Ids are cut into ranges of about equal
    numbers of rows, and the first row of each range is also put at the end of the range before it.
    """
    ranges = RANGES * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = docs.withColumn("next_key", F.coalesce(F.col(doc_id), F.lit(-(1 << 63))).cast("long"))
    as_number = F.col("next_key").cast("double")
    cuts = keyed.agg(F.percentile_approx(as_number, [i / ranges for i in range(1, ranges)], 100 * ranges)).first()[0]
    splits = [-float("inf"), *sorted(set(cuts or [])), float("inf")]
    splits = splits if len(splits) > 2 else [-float("inf"), 0.0, float("inf")]
    dealt = Bucketizer(splits=splits, inputCol="next_number", outputCol="next_range").transform(keyed.withColumn("next_number", as_number)).drop("next_number")
    # One row for each range.
    heads = dealt.groupBy("next_range").agg(F.max("next_key").alias("next_key"))
    order = Window.orderBy(F.desc("next_range"))
    before = F.coalesce(F.lag("next_range").over(order), F.min("next_range").over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    guests = dealt.drop("next_range").join(F.broadcast(heads.select("next_key", before.alias("next_range"))), "next_key")
    both = dealt.withColumn("next_guest", F.lit(0)).unionByName(guests.withColumn("next_guest", F.lit(1))).withColumns(derived or {})
    within = Window.partitionBy("next_range").orderBy("next_guest", F.desc("next_key"), F.xxhash64(*columns))
    found = both.withColumn("next", F.lead(F.struct(*columns)).over(within)).where("next_guest = 0")
    return found.drop("next_key", "next_range", "next_guest")


def edited_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy, and how alike they are.

    In the edited copy the last third of the characters gives way to the beginning of the next document
    by descending id, as a test of how fingerprints follow a change of known size.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    prints = with_next(docs, "doc_id", ["text", "fingerprint"], {"fingerprint": fingerprint(F.col("text"))})
    n_chars = F.length("text").cast("long")
    third = F.floor(F.col("n_chars") / 3).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - third), F.substring("next.text", F.lit(1), third))
    texts = prints.withColumn("n_chars", n_chars).withColumn("edited", edited)
    both = texts.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", fingerprint(F.col("edited")).alias("edited_fingerprint"), F.col("next.fingerprint").alias("next_fingerprint")
    )
    return both.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        "fingerprint",
        "edited_fingerprint",
        likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"),
        likeness(F.col("fingerprint"), F.col("next_fingerprint")).alias("near_next"),
    )
