"""Benchmark decontamination: documents that repeat passages of test items, found by Wu-Manber search.

Every run of 13 consecutive words of a test item is a test string; a shorter item is one test string.
The search looks at one block of bytes at a time. A shift table tells how far the block lets it move
on without missing any test string; where the shift is zero, the block's hash names a bucket of test
strings that end their first part with it, and comparing bytes confirms or refutes each. Because
blocks of eight bytes of ordinary text are rarely part of a test string, most positions are skipped.
Many positions of a batch advance together, each over its own stretch of text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.llm.storage import restored, stored, with_own_names
from tripleframe.session import read_table

WINDOW_WORDS = 13
# A document is contaminated when at least one in this many of its words lies in a test string.
WORDS_PER_HIT = 20
# Test items are searched for in blocks of this many bytes of text, one pass over the documents each.
ITEM_BLOCK_BYTES = 16 << 20
# Texts are searched in portions of about this many bytes, so that long ones need little memory.
PORTION_BYTES = 8 << 20
STRETCH = 2048

SPACE, END = 0x20, 0x0A
# Digits, letters and everything beyond ASCII belong to words; A-Z become a-z, the rest separates.
WORD_BYTES = np.array(
    [b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else SPACE for b in range(256)], np.uint8
)
ADDED = "n_words long, hit_spans array<struct<first:long,last:long>>, hit_items array<string>"


def spaced_words(texts: pa.Array) -> np.ndarray:
    """The words of all texts as bytes: one space before, between and after words, END after each text."""
    before, after, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", " \n", ""))
    padded = pc.binary_join_element_wise(before, pc.fill_null(texts.cast(pa.large_string()), nothing), after, nothing)
    _, offsets, data = padded.buffers()
    ends = np.frombuffer(offsets, np.int64)[padded.offset + 1 : padded.offset + len(padded) + 1]
    first = np.frombuffer(offsets, np.int64)[padded.offset]
    out = WORD_BYTES[np.frombuffer(data, np.uint8)[first : ends[-1]]]
    out[ends - first - 1] = END
    keep = np.ones(len(out), bool)
    keep[1:] = (out[1:] != SPACE) | (out[:-1] != SPACE)
    return out[keep]


def same_runs(words: np.ndarray, width: int) -> np.ndarray:
    """For each position a number that equal runs of ``width`` words share; runs are joined from shorter ones."""
    done = 1
    while done < width:
        step = min(done, width - done)
        pairs = words[:-step].astype(np.int64) * (int(words.max(initial=0)) + 1) + words[step:]
        words, done = np.unique(pairs, return_inverse=True)[1], done + step
    return words


@dataclass
class ShiftTable:
    """Wu-Manber tables for test strings that are at least ``least`` bytes long; ``strings`` has their numbers."""

    least: int
    block: int
    bits: int
    shifts: np.ndarray
    suffixes: np.ndarray
    strings: np.ndarray

    @classmethod
    def of(cls, text: np.ndarray, starts: np.ndarray, least: int, numbers: np.ndarray) -> ShiftTable:
        """A table for the strings that begin at ``starts`` in ``text``."""
        least = min(least, 255)  # shifts are kept in one byte each
        block = min(8, least)
        reach = least - block
        bits = min(24, max(12, (len(starts) * (reach + 1) * 8).bit_length()))
        table = cls(least, block, bits, np.full(1 << bits, reach + 1, np.uint8), np.empty(0), np.empty(0))
        for at in range(reach + 1):
            # Later blocks have smaller shifts, so the last one written is the least.
            table.shifts[table.hashed(text, starts + at)] = reach - at
        suffixes = table.hashed(text, starts + reach).astype(np.int32)
        order = np.argsort(suffixes, kind="stable")
        table.suffixes, table.strings = suffixes[order], numbers[order].astype(np.int32)
        return table

    def hashed(self, text: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Hash of the block of bytes that starts at each position; ``text`` has 8 bytes to spare."""
        words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,))[at]
        words = words << np.uint64(64 - 8 * self.block)
        return ((words * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)).astype(np.int64)

    def occurrences(self, text: np.ndarray, items: ItemStrings) -> Iterator[tuple[int, int]]:
        """(position, string's number) of every occurrence of a test string in ``text``."""
        size, reach = len(text) - 8, self.least - self.block
        at = np.arange(0, size, STRETCH) + reach
        stop = np.minimum(np.arange(0, size, STRETCH) + STRETCH, size - self.least + 1) + reach
        raw = text.tobytes()
        while True:
            going = at < stop
            if not going.all():
                at, stop = at[going], stop[going]
            if not len(at):
                return
            hashes = self.hashed(text, at)
            shift = self.shifts[hashes].astype(np.int64)
            found = np.flatnonzero(shift == 0)
            if len(found):
                low = np.searchsorted(self.suffixes, hashes[found], "left").tolist()
                high = np.searchsorted(self.suffixes, hashes[found], "right").tolist()
                for start, a, b in zip((at[found] - reach).tolist(), low, high, strict=True):
                    for number in self.strings[a:b].tolist():
                        if raw.startswith(items.text[items.starts[number] : items.ends[number]], start):
                            yield start, number
            at = at + np.maximum(shift, 1)


@dataclass
class ItemStrings:
    """All test strings of a block of items, in tables by length, so that short ones slow no others down.

    A test string is a stretch of the items' own text, from the space before it to the space after it; of
    equal ones the first is kept. String n occurs in the items ``owners[owned[n] : owned[n + 1]]``.
    """

    text: bytes
    starts: np.ndarray
    ends: np.ndarray
    lengths: np.ndarray
    owners: np.ndarray
    owned: np.ndarray
    names: list[str | None]
    tables: list[ShiftTable]

    @classmethod
    def of(cls, items: list[tuple[str | None, str | None]], window_words: int) -> ItemStrings:
        items = items or [(None, None)]
        text = spaced_words(pa.array([text for _, text in items], pa.large_string()))
        spaces, ends = np.flatnonzero(text == SPACE), np.flatnonzero(text == END)
        until = np.searchsorted(spaces, ends)
        begin = np.concatenate([[0], until[:-1]])
        n_words = until - begin - 1

        def numbered(bounds: np.ndarray) -> np.ndarray:
            """A number for each stretch between neighbouring bounds; equal stretches share it."""
            buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(text)]
            stretches = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
            return stretches.dictionary_encode().indices.to_numpy()

        runs = same_runs(numbered(np.append(spaces, len(text))), window_words)
        # Each item has one test string for every run of words, or one in all if it is shorter.
        n_strings = np.where(n_words > 0, np.maximum(n_words - window_words + 1, 1), 0)
        item = np.repeat(np.arange(len(items)), n_strings)
        first = begin[item] + np.arange(len(item)) - np.repeat(np.cumsum(n_strings) - n_strings, n_strings)
        short = n_words[item] < window_words
        key = np.empty(len(item), np.int64)
        key[~short] = runs[first[~short]]
        key[short] = -1 - numbered(np.append(0, ends + 1))[item[short]]
        _, kept, number = np.unique(key, return_index=True, return_inverse=True)
        pairs = np.unique(number * len(items) + item)
        owned = np.searchsorted(pairs, np.arange(len(kept) + 1) * len(items))
        lengths = np.minimum(n_words[item[kept]], window_words)
        starts, stops = spaces[first[kept]], spaces[first[kept] + lengths] + 1
        kinds = np.searchsorted([4, 8, 16, 32], stops - starts, "right")
        padded, tables = np.append(text, np.zeros(8, np.uint8)), []
        for kind in np.unique(kinds):
            own = np.flatnonzero(kinds == kind)
            tables.append(ShiftTable.of(padded, starts[own], int((stops - starts)[own].min()), own))
        owners = (pairs % len(items)).astype(np.int32)
        return cls(text.tobytes(), starts.astype(np.int32), stops.astype(np.int32), lengths.astype(np.int32), owners, owned.astype(np.int32), [name for name, _ in items], tables)

    def search(self, texts: pa.Array) -> tuple[np.ndarray, list[list[dict[str, int]]], list[list[str]]]:
        """For each text its number of words, the runs of words inside test strings, and the items hit."""
        words = spaced_words(texts)
        text = np.concatenate([words, np.zeros(8, np.uint8)])
        spaces, ends = np.flatnonzero(words == SPACE), np.flatnonzero(words == END)
        until = np.searchsorted(spaces, ends)  # a text has one space more than words
        begin = np.concatenate([[0], until[:-1]])
        hits = [hit for table in self.tables for hit in table.occurrences(text, self)]
        spans: list[list[dict[str, int]]] = [[] for _ in range(len(texts))]
        items: list[list[str]] = [[] for _ in range(len(texts))]
        if hits:
            at, number = np.array(hits).T
            doc, first = np.searchsorted(ends, at), np.searchsorted(spaces, at)
            marks = np.zeros(len(spaces) + 2, np.int64)
            np.add.at(marks, first, 1)
            np.add.at(marks, first + self.lengths[number], -1)
            inside = np.concatenate([[0], np.cumsum(marks) > 0, [0]]).astype(np.int8)
            turns = np.diff(inside)
            for a, b in zip(np.flatnonzero(turns == 1).tolist(), np.flatnonzero(turns == -1).tolist(), strict=True):
                d = int(np.searchsorted(until, a, "right"))
                spans[d].append({"first": a - int(begin[d]), "last": b - 1 - int(begin[d])})
            for d, n in np.unique(np.stack([doc, number]), axis=1).T.tolist():
                items[d] += [self.names[i] for i in self.owners[self.owned[n] : self.owned[n + 1]] if self.names[i] is not None]
        return until - begin - 1, spans, [sorted(set(x)) for x in items]


def portions(texts: pa.Array) -> Iterator[pa.Array]:
    """Slices of ``texts`` of about PORTION_BYTES each, one text at least."""
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        limit = PORTION_BYTES + (sizes[start - 1] if start else 0)
        end = max(start + 1, int(np.searchsorted(sizes, limit, "right")))
        yield texts.slice(start, end - start)
        start = end


def item_blocks(items: DataFrame, item_id: str, text: str) -> Iterator[list[tuple[str | None, str | None]]]:
    """The items in blocks of at most ITEM_BLOCK_BYTES of text, or one item."""
    block, size = [], 0
    for name, words, n_bytes in items.select(F.col(item_id).cast("string"), text, F.coalesce(F.octet_length(text), F.lit(0))).toLocalIterator():
        if block and size + n_bytes > ITEM_BLOCK_BYTES:
            yield block
            block, size = [], 0
        block.append((name, words))
        size += n_bytes
    yield block


def with_overlaps(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", window_words: int = WINDOW_WORDS
) -> DataFrame:
    """``docs`` with ``n_words``, ``hit_spans`` (first and last word of each run inside test strings) and ``hit_items``.

    Null, empty and wordless texts have no words and no hits. Items without words match nothing; an
    item without an id counts for the spans but isn't listed. Repeated rows stay repeated. Columns of
    ``docs`` with the names of the added ones are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "hit_spans", "hit_items")
    found = None
    for block in item_blocks(items, item_id, item_text):
        strings = spark.sparkContext.broadcast(ItemStrings.of(block, window_words))
        source = docs if found is None else stored(found, "searched")
        place = source.columns.index(text)

        def run(batches: Iterator[pa.RecordBatch], strings=strings, place=place, width=len(docs.columns)) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                start = 0
                for texts in portions(batch.column(place)):
                    part = batch.slice(start, len(texts))
                    start += len(texts)
                    n_words, spans, names = strings.value.search(texts)
                    if part.num_columns > width:
                        spans = [merged(a + b) for a, b in zip(part.column(width + 1).to_pylist(), spans, strict=True)]
                        names = [sorted({*a, *b}) for a, b in zip(part.column(width + 2).to_pylist(), names, strict=True)]
                    span_type = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64())]))
                    added = [pa.array(n_words, pa.int64()), pa.array(spans, span_type), pa.array(names, pa.list_(pa.string()))]
                    yield pa.RecordBatch.from_arrays([*part.columns[:width], *added], [*part.schema.names[:width], "n_words", "hit_spans", "hit_items"])

        schema = docs.select("*", *(F.lit(None).cast(kind).alias(name) for name, kind in (x.split(" ", 1) for x in ADDED.split(", ")))).schema
        found = source.mapInArrow(run, schema)
    return found


def merged(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    """Runs of words joined where they overlap or touch."""
    out: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda x: x["first"]):
        if out and span["first"] <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], span["last"])
        else:
            out.append(dict(span))
    return out


def n_hit() -> Column:
    """The number of words inside test strings."""
    return F.aggregate("hit_spans", F.lit(0).cast("long"), lambda n, span: n + span["last"] - span["first"] + 1)


def contamination(spark: SparkSession, tables: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which items.

    ``items_sha256`` is the SHA-256 of the hit items' ids, sorted as strings and joined by commas.
    """
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    overlaps = with_overlaps(docs, read_table(spark, tables, "benchmark")).withColumn("n_hit", n_hit())
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("hit_items").cast("long").alias("n_items"),
        F.sha2(F.array_join("hit_items", ","), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (WORDS_PER_HIT * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
        "hit_spans",
    )


def uncontaminated(docs: DataFrame, items: DataFrame, text: str = "text") -> DataFrame:
    """The documents, with all their columns, of which less than one word in twenty lies in test strings."""
    renamed, names = with_own_names(docs)
    overlaps = with_overlaps(renamed, items, names[text]).withColumn("n_hit", n_hit())
    return restored(overlaps.where((F.col("n_hit") == 0) | (WORDS_PER_HIT * F.col("n_hit") < F.col("n_words"))), docs)
