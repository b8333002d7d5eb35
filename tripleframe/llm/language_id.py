"""Language identification by prediction by partial matching (PPM).

For each language the training texts give a tree of byte contexts of up to ``ORDER`` bytes with the
counts of the bytes that followed. A text's code length under a language is the number of bits that
tree needs for it: each byte is coded in its longest known context, and a byte that never followed
there costs an escape and is tried in the next shorter one. The language with the shortest code wins.

The counts are frozen after training, so the cost of a byte depends only on the byte and the few
before it. All costs are worked out once, for all languages side by side, and scoring is a lookup.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.llm.storage import restored, with_own_names
from tripleframe.session import read_table

ORDER = 3
# Training reads about this many texts of each language, drawn at random, however many there are.
TEXTS_PER_LANGUAGE = 2000
SAMPLE_SEED = 17
UNDETERMINED = "und"
# Texts that no language codes in fewer bits a byte than plain bytes take are in none of them.
MOST_BITS_PER_BYTE = 8.0
# Other languages in the same letters take about 5 to 7 bits a byte, and unseen texts of known languages 2 to 3. The
# limit between them is so many times what all but one in a hundred unseen texts of a language need.
UNSEEN_MARGIN = 1.5
# A text is in another language once it needs so many bits more than that limit allows, whatever its length: as many as
# four bytes that the model has never seen.
BITS_OF_EVIDENCE = 32
# Texts are scored in portions of about this many bytes.
PORTION_BYTES = 256 << 10
START = b"\n" * ORDER


def spaced(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts in lower case as bytes, each after ``ORDER`` new lines; and where each starts and ends."""
    before, nothing = pa.scalar(START.decode(), pa.large_string()), pa.scalar("", pa.large_string())
    padded = pc.binary_join_element_wise(before, pc.utf8_lower(pc.fill_null(texts.cast(pa.large_string()), nothing)), nothing)
    _, offsets, data = padded.buffers()
    bounds = np.frombuffer(offsets, np.int64)[padded.offset : padded.offset + len(padded) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds[:-1] - bounds[0] + ORDER, bounds[1:] - bounds[0]


def grams(text: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every byte with the ``ORDER`` bytes before it as one number, the byte itself on top; and the texts' lengths."""
    codes = np.ndarray(max(0, len(text) - ORDER), "<u4", np.concatenate([text, np.zeros(1, np.uint8)]), strides=(1,))
    lengths = ends - starts
    inside = np.ones(len(text), bool)
    for i in range(ORDER):
        inside[starts - ORDER + i] = False
    return codes[inside[ORDER:]], lengths


def portions(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of ``texts`` of about PORTION_BYTES each, one text at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        limit = PORTION_BYTES + (sizes[start - 1] if start else 0)
        end = max(start + 1, int(np.searchsorted(sizes, limit, "right")))
        yield texts.slice(start, end - start)
        start = end


def gram_counts(labelled: DataFrame, text: str, language: str) -> DataFrame:
    """How often each gram occurs in each language: (language, gram, n)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column(0)
            for name in pc.unique(languages):
                for part in portions(batch.column(1).filter(pc.equal(languages, name))):
                    found, n = np.unique(grams(*spaced(part))[0], return_counts=True)
                    names = pa.array([name.as_py()] * len(found), pa.string())
                    yield pa.RecordBatch.from_arrays([names, pa.array(found.astype(np.int64)), pa.array(n)], ["language", "gram", "n"])

    counted = labelled.select(F.col(language), F.col(text)).mapInArrow(run, "language string, gram long, n long")
    return counted.groupBy("language", "gram").agg(F.sum("n").alias("n"))


class Index:
    """Finds numbers in a sorted array: by a hash table with one place for each hash, else by bisection."""

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self.shift = np.uint32(32 - min(24, max(8, (8 * len(keys)).bit_length())))
        self.places = np.zeros(1 << (32 - int(self.shift)), np.int32)
        self.places[self.hashed(keys)] = np.arange(len(keys))

    def hashed(self, codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint32(0x9E3779B1)) >> self.shift

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The position of each code, and whether it is there at all."""
        at = self.places[self.hashed(codes)]
        known = self.keys[at] == codes
        others = np.flatnonzero(~known)
        if len(others):
            at[others] = np.minimum(np.searchsorted(self.keys, codes[others]), len(self.keys) - 1)
            known[others] = self.keys[at[others]] == codes[others]
        return at, known


@dataclass
class Costs:
    """Bits, one row for each language, for the bytes that followed a context of one length in some language.

    ``escapes`` has the bits that say "none of these" for each context; a context that a language
    lacks costs it nothing there.
    """

    order: int
    grams: Index
    bits: np.ndarray
    contexts: Index
    escapes: np.ndarray


@dataclass
class LanguageModel:
    """The frozen costs of all languages, longest contexts first."""

    languages: list[str]
    levels: list[Costs]

    @classmethod
    def of(cls, counts: list[tuple[str, int, int]]) -> LanguageModel:
        """A model from (language, gram, n), by escape method C: a context seen n times with d different
        bytes after it gives n + d shares, one for each sight and d for the escape."""
        languages = sorted({name for name, _, _ in counts})
        number = {name: i for i, name in enumerate(languages)}
        owner = np.array([number[x[0]] for x in counts], np.int64)
        gram = np.array([x[1] for x in counts], np.uint32)
        n = np.array([x[2] for x in counts], float)
        model = cls(languages, [])
        for order in range(ORDER + 1 if counts else 0):
            # Dropping the lowest bytes drops the oldest bytes of the context.
            found, at = np.unique(gram >> np.uint32(8 * (ORDER - order)), return_inverse=True)
            seen = np.zeros((len(languages), len(found)))
            np.add.at(seen, (owner, at), n)
            contexts, context = np.unique(found & np.uint32((1 << 8 * order) - 1), return_inverse=True)
            total, kinds = np.zeros((2, len(languages), len(contexts)))
            np.add.at(total.T, context, seen.T)
            np.add.at(kinds.T, context, seen.T > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escapes = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
                own = np.log2((total + kinds)[:, context] / seen)
            bits = np.where(seen > 0, own, escapes[:, context] + model.bits(found >> np.uint32(8)))
            model.levels.insert(0, Costs(order, Index(found), bits.astype(np.float32), Index(contexts), escapes.astype(np.float32)))
        return model

    def bits(self, codes: np.ndarray, level: int = 0) -> np.ndarray:
        """Bits of each gram's top byte after the bytes below it, one row for each language."""
        if level == len(self.levels):
            return np.full((len(self.languages), len(codes)), 8, np.float32)
        own = self.levels[level]
        at, known = own.grams.find(codes)
        out = np.take(own.bits, at, axis=1)
        rest = np.flatnonzero(~known)
        if len(rest):
            unseen = codes[rest]
            at, known = own.contexts.find(unseen & np.uint32((1 << 8 * own.order) - 1))
            out[:, rest] = np.where(known, own.escapes[:, at], 0) + self.bits(unseen >> np.uint32(8), level + 1)
        return out

    def code_lengths(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Bits of each text under each language, and the texts' lengths in bytes."""
        codes, lengths = grams(*spaced(texts))
        totals = np.zeros((len(texts), len(self.languages)))
        full = np.flatnonzero(lengths)
        if len(full):
            starts = np.cumsum(lengths[full]) - lengths[full]
            totals[full] = np.add.reduceat(self.bits(codes), starts, axis=1, dtype=np.float64).T
        return totals, lengths


def fit(labelled: DataFrame, text: str = "text", language: str = "lang", texts_per_language: int = TEXTS_PER_LANGUAGE) -> LanguageModel:
    """A model from about ``texts_per_language`` random texts of each language; rows without either are left out."""
    known = labelled.where(F.col(language).isNotNull() & F.col(text).isNotNull()).select(F.col(language).cast("string").alias("language"), F.col(text).alias("text"))
    sizes = known.groupBy("language").count()
    shares = sizes.select("language", (F.lit(texts_per_language) / F.col("count")).alias("share"))
    # One row for each language.
    drawn = known.withColumn("draw", F.rand(SAMPLE_SEED)).join(F.broadcast(shares), "language").where("draw < share")
    # The grams of a bounded sample, at most one for each of its bytes.
    return LanguageModel.of([tuple(r) for r in gram_counts(drawn, "text", "language").collect()])


def with_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """``docs`` without its text, with ``lang_pred``, ``score`` and ``bits_per_byte``.

    ``score`` is the probability of the predicted language if all are equally likely beforehand. A
    null text, or one without a letter, is ``und`` with score 0. Of languages with equal codes the first
    by name is taken. Without any training text every document is ``und``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    others = [c for c in docs.columns if c != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        names = np.array([*own.languages, UNDETERMINED], object)
        for batch in batches:
            start = 0
            for texts in portions(batch.column(len(others))):
                part = batch.slice(start, len(texts))
                start += len(texts)
                lettered = pc.fill_null(part.column(len(others) + 1), False).to_numpy(zero_copy_only=False)
                if own.languages:
                    totals, lengths = own.code_lengths(texts)
                    best, least = totals.argmin(axis=1), totals.min(axis=1)
                    score = 1 / np.exp2(np.maximum(least[:, None] - totals, -1000)).sum(axis=1)
                    rate = least / np.maximum(lengths, 1)
                else:
                    best, score, rate = np.zeros((3, len(texts)))
                    lettered = np.zeros(len(texts), bool)
                best = np.where(lettered, best, len(own.languages)).astype(int)
                added = [pa.array(names[best], pa.string()), pa.array(np.where(lettered, score, 0.0)), pa.array(rate)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(others)], *added], [*others, "lang_pred", "score", "bits_per_byte"])

    number = F.lit(0.0)
    schema = docs.select(*others, F.lit("").alias("lang_pred"), number.alias("score"), number.alias("bits_per_byte")).schema
    return docs.select(*others, text, F.col(text).rlike(r"\p{L}").alias("lettered")).mapInArrow(run, schema)


def held_out_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The predicted language of every document, by a model that never saw the third of them marked ``held_out``."""
    docs = read_table(spark, tables, "documents").withColumn("held_out", F.crc32(F.col("doc_id").cast("string")) % 3 == 1)
    model = fit(docs.where(~F.col("held_out")))
    return with_language(docs.select("doc_id", "held_out", "text"), model)


def unseen_limits(docs: DataFrame, text: str = "text", language: str = "lang") -> dict[str, float]:
    """For each labelled language, the most bits a byte that a text of it should need.

    They come from the fifth of the labelled texts that is kept out of a model of the others. A language
    with no text in that fifth is left out.
    """
    unseen = F.pmod(F.xxhash64(text), F.lit(5)) == 0
    model = fit(docs.where(~unseen), text, language)
    known = docs.where(unseen & F.col(language).isNotNull() & F.col(text).isNotNull())
    scored = with_language(known.select(F.col(language).cast("string").alias("label"), F.col(text).alias("text")), model)
    needed = scored.where(F.col("lang_pred") != UNDETERMINED).groupBy("label").agg(F.percentile_approx("bits_per_byte", 0.99, 1000))
    return {name: min(UNSEEN_MARGIN * bits, MOST_BITS_PER_BYTE) for name, bits in needed.collect()}


def in_known_languages(docs: DataFrame, text: str = "text", language: str = "lang") -> DataFrame:
    """The documents, with all their columns, whose text is in one of the languages that ``language`` labels.

    Texts without letters go, and so do those that no language's model codes in fewer than
    MOST_BITS_PER_BYTE bits a byte. A text without a label also goes if it needs BITS_OF_EVIDENCE more bits
    than unseen texts of its size in the likeliest language do; a text of a word or two may be too short to
    tell. Without any label nothing can be told apart, and all documents stay.
    """
    model = fit(docs, text, language)
    if not model.languages:
        return docs
    renamed, names = with_own_names(docs)
    copied = renamed.withColumn("scored_text", F.col(names[text]))
    scored = with_language(copied, model, "scored_text")
    fits = (F.col("lang_pred") != UNDETERMINED) & (F.col("bits_per_byte") <= MOST_BITS_PER_BYTE)
    unlabelled = F.col(names[language]).isNull()
    if not docs.where(F.col(language).isNull()).isEmpty():
        most = F.lit(MOST_BITS_PER_BYTE)
        for name, bits in unseen_limits(docs, text, language).items():
            most = F.when(F.col("lang_pred") == name, F.lit(bits)).otherwise(most)
        fits &= ~unlabelled | ((F.col("bits_per_byte") - most) * F.octet_length(names[text]) <= BITS_OF_EVIDENCE)
    return restored(scored.where(fits), docs)
