"""Spelling variants in a corpus: words that differ by one letter, and the common form of each rare one.

The letters of a word, counted, are a set: its first a, its second a, its first b and so on. One inserted,
deleted or replaced letter changes at most two members of that set. If all possible members are dealt into
three parts, two words that differ so little agree on one part at least. Each word thus has a signature for
each part, and an equality join of signatures finds every candidate. One letter's change also leaves the
first or the last half of a word as it is, so each signature holds one half too, which keeps candidates
few. Comparing the words themselves then confirms or refutes each pair.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripleframe.llm.storage import portions, stored
from tripleframe.session import checkpoint_counted

LETTERS = "A-Za-zÀ-ÿ"
LEAST_LETTERS = 7
LEAST_COUNT = 2
# A near word is a word's form if it is at least so many times as frequent.
FORM_RATIO = 10
PARTS = 3
# Words that a task counts before it hands the counts on.
COUNTED_AT_ONCE = 200_000
LOWER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def counted_words(docs: DataFrame, text: str = "text", least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """How often each word occurs in all texts: (word, n).

    Words are unbroken runs of letters, A to Z lower-cased. Null and empty texts have none, and repeated
    rows count each time.
    """
    runs = re.compile(f"[{LETTERS}]{{{least_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def result() -> pa.RecordBatch:
            words = pa.array([word.translate(LOWER) for word in counts], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(counts.values(), pa.int64())], ["word", "n"])

        for batch in batches:
            for part in portions(batch, pc.binary_length(batch.column(0))):
                for value in part.column(0).to_pylist():
                    counts.update(runs.findall(value or ""))
                if len(counts) > COUNTED_AT_ONCE:
                    yield result()
                    counts.clear()
        yield result()

    counts = docs.select(text).mapInArrow(run, "word string, n long")
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def signatures(word: str) -> Iterator[tuple[str, bool]]:
    """What ``word`` shares with every word that differs by one letter, for one of the signatures at least.

    Two words of the same length share a signature made for that length, and words of different lengths one
    made for the longer. The second value tells whether the signature is for the word's own length.
    """
    parts, seen = [""] * PARTS, Counter()
    for letter in sorted(word):
        seen[letter] += 1
        parts[(ord(letter) + seen[letter]) % PARTS] += letter
    for length in (len(word), len(word) + 1):
        half = length // 2
        for i, part in enumerate(parts):
            yield f"{i} {length} {part} {word[:half]}-", length == len(word)
            yield f"{i} {length} {part} -{word[len(word) - half :]}", length == len(word)


def near_pairs(words: DataFrame) -> DataFrame:
    """All pairs of distinct words that differ by one inserted, deleted or replaced letter: (a, n_a, b, n_b) with a < b."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(at, *signature) for at, word in enumerate(batch.column(0).to_pylist()) for signature in signatures(word)]
            at, keys, own = zip(*found, strict=True) if found else ((), (), ())
            rows = batch.take(pa.array(at, pa.int64()))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(keys, pa.string()), pa.array(own, pa.bool_())], ["word", "n", "signature", "own"])

    signed = words.select("word", "n").mapInArrow(run, "word string, n long, signature string, own boolean")
    # Another signature with the same hash only adds a candidate.
    signed = signed.select(F.xxhash64("signature").alias("key"), "word", "n", "own")
    a, b = (signed.select("key", F.col("word").alias(x), F.col("n").alias(f"n_{x}"), F.col("own").alias(f"own_{x}")) for x in "ab")
    candidates = a.join(b, "key").where("a < b and (own_a or own_b)")
    return candidates.where(F.levenshtein("a", "b", 1) == 1).select("a", "n_a", "b", "n_b").distinct()


def with_roots(words: DataFrame) -> DataFrame:
    """``words`` with ``root``, the end of the chain of forms that starts at each word.

    A form is always more frequent than its word, so chains end. In each round every word takes its root's
    root, and so chains of any length take few rounds.
    """
    links, _ = checkpoint_counted(words.where("form is not null").select("word", F.col("form").alias("root")))
    longer = 1
    while longer:
        beyond = links.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        moved, _ = checkpoint_counted(links.join(beyond, "root", "left"))
        longer = moved.where("beyond is not null").count()
        links = moved.select("word", F.coalesce("beyond", "root").alias("root"))
    return words.join(links, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(words: DataFrame, ratio: int = FORM_RATIO) -> DataFrame:
    """For each of the counted ``words`` (word, n), its common form: (word, n, n_near, form, form_n, root).

    ``n_near`` counts the words that differ by one letter. The form is the most frequent of them, the first
    in code-point order among equals, if it occurs at least ``ratio`` times as often; else it is null.
    """
    words = stored(words.select("word", "n"), "counted-words")
    pairs = stored(near_pairs(words), "near-words")
    sides = pairs.select("a", "b", "n_b").union(pairs.select("b", "a", "n_a")).toDF("word", "near", "near_n")
    best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
    near = sides.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    common = -F.col("best.less") >= ratio * F.col("n")
    judged = words.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(common, F.col("best.near")).alias("form"),
        F.when(common, -F.col("best.less")).alias("form_n"),
    )
    return with_roots(stored(judged, "word-forms"))
