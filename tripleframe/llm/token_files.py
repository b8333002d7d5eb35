"""Documents as token ids in Parquet: list columns that can be read by column, row group and page.

Documents are dealt into files by ranges of their ids, so the files in order hold them in ascending
order. Each row keeps the document's id, its other columns as ``metadata``, its place in the token
stream and its ids as one list column. Parquet encodes ids by dictionary where that is shorter and by
delta otherwise, row groups have a set size, and page indexes let a reader fetch one document's ids
without the rest.
"""

from __future__ import annotations

import os
import re
import string
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tripleframe.llm.storage import portions
from tripleframe.session import read_table, work_dir

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
ROW_GROUP_BYTES = 32 << 20
PAGE_BYTES = 256 << 10
# Words whose ids a worker keeps; rarer ones are encoded again in each batch.
KEPT_WORDS = 300_000
TEXTS_AT_ONCE = 500

# White space as the tokenizer's split pattern has it.
WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
UNEVEN = re.compile(f"^$|^[{WHITE}]|[{WHITE}]$")
# Marks that form one unit where they end a word; the ids of short runs of them are kept.
MARKS = string.punctuation
KEPT_MARKS = 3


def byte_characters() -> dict[int, int]:
    """The character that byte-level vocabularies use for each byte: itself if printable, else one from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {b: b for b in printable} | {b: 256 + i for i, b in enumerate(others)}


# What byte-level vocabularies write for a space.
SPACE = chr(byte_characters()[ord(" ")])


class WordEncoder:
    """Encodes texts with a byte-level tokenizer, each distinct word once.

    Such a tokenizer never joins a word and the white space after it, so the ids of a text are those of
    its words with the one space or new line before each. Texts with longer white space are encoded whole.
    """

    def __init__(self, tokenizer: str):
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.model = self.tokenizer.model
        self.characters = byte_characters()
        self.newline = self.whole("\n")
        self.marks: dict[str, list[int]] = {"": []}
        # Places of the words kept for good, and of others in the batch at hand.
        self.places: dict[str, int] = {}
        self.passing: dict[str, int] = {}
        self.new: list[str] = []
        self.learnt = 0
        # The ids of the word at place i are ids[first[i]:first[i + 1]].
        self.ids, self.first = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64)
        self.even = np.zeros(1 << 16, bool)

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def unit(self, text: str) -> list[int]:
        """The ids of letters or of digits, with the space before them if there is one, which are one unit to the tokenizer."""
        known = self.places.get(text[1:]) if text[:1] == " " else None
        if known is not None and known < self.learnt:
            return self.ids[self.first[known] : self.first[known + 1]].tolist()
        if text.isascii():
            # Letters and digits stand for themselves.
            spelt = text.replace(" ", SPACE)
        else:
            spelt = text.encode().decode("latin-1").translate(self.characters)
        return [part.id for part in self.model.tokenize(spelt)]

    def piece(self, text: str) -> list[int] | None:
        """The ids of one word, with the space before it if there is one; None if white space begins or ends it.

        Letters are one unit, and so are digits and the marks after either; the tokenizer's own pattern
        splits the rest.
        """
        bare = text[text[:1] == " " :]
        core = bare.rstrip(MARKS)
        if core.isalpha() or (core.isascii() and core.isdigit()):
            found, marks = self.unit(text[: len(text) - len(bare) + len(core)]), bare[len(core) :]
            if len(marks) > KEPT_MARKS:
                return found + self.whole(marks)
            if marks not in self.marks:
                self.marks[marks] = self.whole(marks)
            return found + self.marks[marks]
        return None if UNEVEN.search(bare) else self.whole(text)

    def place(self, word: str) -> int:
        """The place of a word that isn't kept yet."""
        at = self.passing.get(word)
        if at is None:
            at = self.passing[word] = len(self.places) + len(self.new)
            self.new.append(word)
        return at

    def learn(self) -> None:
        """Encode the words that are new in this batch."""
        start, end_place = len(self.places), len(self.places) + len(self.new)
        self.learnt = start
        found = []
        for word in self.new:
            if word[:1] != "\n":
                found.append(self.piece(" " + word))
            elif word[1:2] == " " or (ids := self.piece(word[1:])) is None:
                found.append(None)
            else:
                found.append(self.newline + ids)
        sizes = np.array([len(x or ()) for x in found], np.int64)
        while end_place >= len(self.first):
            self.first, self.even = (np.concatenate([x, np.zeros_like(x)]) for x in (self.first, self.even))
        begin = self.first[start]
        self.first[start + 1 : end_place + 1] = begin + np.cumsum(sizes)
        self.even[start:end_place] = [x is not None for x in found]
        end = int(self.first[end_place])
        while end > len(self.ids):
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        self.ids[begin:end] = np.fromiter(chain.from_iterable(x or () for x in found), np.uint32, end - begin)

    def encode(self, texts: list[str], end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, the end id after each, and the number of ids of each."""
        split = [("\n" + t).replace("\n", " \n").split(" ")[1:] for t in texts]
        counts = np.array([len(words) for words in split])
        known, place = self.places.get, self.place
        at = np.array([place(w) if (i := known(w)) is None else i for words in split for w in words], np.int64)
        if self.new:
            self.learn()
        firsts = np.cumsum(counts) - counts
        even = np.logical_and.reduceat(self.even[at], firsts)
        begin, sizes = self.first[at], self.first[at + 1] - self.first[at]
        ends = np.cumsum(sizes)
        ids = self.ids[np.repeat(begin - ends + sizes, sizes) + np.arange(ends[-1])]
        lengths = np.add.reduceat(sizes, firsts)
        if len(self.places) + len(self.new) <= KEPT_WORDS:
            self.places.update(self.passing)
        self.passing, self.new = {}, []
        if even.all():
            # Each text was read with a new line before it; that id's place serves the end id of the text before.
            ids = np.append(ids, np.uint32(end_id))
            ids[np.cumsum(lengths)] = end_id
            return ids[1:], lengths
        ends = np.cumsum(lengths)
        parts = [ids[e - n + 1 : e] if fine else self.whole(t) for t, fine, e, n in zip(texts, even, ends, lengths, strict=True)]
        parts = [np.append(np.array(x, np.uint32), np.uint32(end_id)) for x in parts]
        return np.concatenate(parts), np.array([len(x) for x in parts])


@cache
def encoder(tokenizer: str) -> WordEncoder:
    """One encoder for each worker process, which serves many tasks."""
    return WordEncoder(tokenizer)


def encoded(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """``docs``, whose last column is a text, with that column replaced by its ids and the end id.

    Adds ``ids_before``, the number of ids of all earlier rows of the partition, and ``n_ids``. A null
    text counts as empty.
    """
    rules = docs.sparkSession.sparkContext.broadcast(Path(tokenizer).read_text(encoding="utf-8"))
    others = docs.columns[:-1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, total = encoder(rules.value), 0
        for batch in batches:
            for part in portions(batch, pc.binary_length(batch.column(len(others)))):
                ids, lengths = own.encode([t or "" for t in part.column(len(others)).to_pylist()], end_id)
                offsets = np.concatenate([[0], np.cumsum(lengths)])
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(ids.view(np.int32)))
                places = [pa.array(total + offsets[:-1], pa.int64()), pa.array(lengths, pa.int64())]
                total += int(offsets[-1])
                yield pa.RecordBatch.from_arrays([*part.columns[: len(others)], *places, lists], [*others, "ids_before", "n_ids", "token_ids"])

    count = F.lit(0).cast("long")
    schema = docs.select(*others, count.alias("ids_before"), count.alias("n_ids"), F.array(F.lit(0)).alias("token_ids")).schema
    return docs.mapInArrow(run, schema)


def encoded_bytes(docs: DataFrame, tokenizer: str, end_id: int = END_ID) -> DataFrame:
    """The ids of each text of ``docs``, its only column, as little-endian two-byte numbers: (ids).

    No end id is added. Where a text itself has the id ``end_id``, the first number after the vocabulary
    stands for it, so that only the ends of documents can carry the end id. That number must fit too.
    """
    text = Path(tokenizer).read_text(encoding="utf-8")
    free = max(Tokenizer.from_str(text).get_vocab().values()) + 1
    if free >= 1 << 16:
        raise ValueError(f"{tokenizer} has too many ids for two bytes each")
    rules = docs.sparkSession.sparkContext.broadcast(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(rules.value)
        for batch in batches:
            for part in portions(batch, pc.binary_length(batch.column(0))):
                ids, lengths = own.encode([t or "" for t in part.column(0).to_pylist()], 0)
                raw, ends = np.where(ids == end_id, free, ids).astype("<u2").tobytes(), (2 * np.cumsum(lengths)).tolist()
                texts = [raw[e - 2 * n : e - 2] for e, n in zip(ends, lengths.tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(texts, pa.binary())], ["ids"])

    return docs.mapInArrow(run, "ids binary")


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """While it lasts, rows go to Python workers in batches of ``rows``, as whole texts take much memory."""
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def write_tokens(docs: DataFrame, path: str, tokenizer: str, doc_id: str = "doc_id", text: str = "text", end_id: int = END_ID) -> None:
    """Write the documents' token ids to the new folder ``path`` in ascending order of ``doc_id``, nulls first.

    Repeated rows stay repeated, next to each other. An empty table leaves an empty set of files.
    """
    others = [F.col(c) for c in docs.columns if c not in (doc_id, text)]
    metadata = F.struct(*others) if others else F.struct(F.lit(None).cast("string").alias("none"))
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), metadata.alias("metadata"), F.col(text).alias("text"))
    ordered = rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    placed = encoded(ordered, tokenizer, end_id).withColumn("part", F.spark_partition_id())
    with batches_of(docs.sparkSession, TEXTS_AT_ONCE):
        (
            placed.write.option("parquet.block.size", ROW_GROUP_BYTES)
            .option("parquet.page.size", PAGE_BYTES)
            .option("parquet.writer.version", "v2")
            .option("compression", "snappy")
            .parquet(path)
        )


def part_starts(tokens: DataFrame) -> DataFrame:
    """The number of ids in all files before each: (part, part_start), one row for each file.

    Only the small columns of the files are read for it.
    """
    totals = tokens.groupBy("part").agg(F.sum("n_ids").alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("part_start"))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The written documents: (doc_id, metadata, start, token_ids)."""
    tokens = spark.read.parquet(path)
    start = (F.col("part_start") + F.col("ids_before")).alias("start")
    return tokens.join(F.broadcast(part_starts(tokens)), "part").select("doc_id", "metadata", start, "token_ids")


def checksums(spark: SparkSession, path: str) -> DataFrame:
    """Of every written document (doc_id, start, n_tokens, ids_crc32), the CRC-32 over its ids' bytes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(3)
            offsets, ids = lists.offsets.to_numpy(), memoryview(lists.values.to_numpy().astype("<u4", copy=False)).cast("B")
            sums = [zlib.crc32(ids[4 * a : 4 * b]) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)]
            counts = pa.array(np.diff(offsets), pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], counts, pa.array(sums, pa.int64())], ["doc_id", "part", "ids_before", "n_tokens", "ids_crc32"])

    tokens = spark.read.parquet(path)
    summed = tokens.select("doc_id", "part", "ids_before", "token_ids").mapInArrow(
        run, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, part int, ids_before long, n_tokens long, ids_crc32 long"
    )
    placed = summed.join(F.broadcast(part_starts(tokens)), "part")
    return placed.select("doc_id", (F.col("part_start") + F.col("ids_before")).alias("start"), "n_tokens", "ids_crc32")


def written_documents(spark: SparkSession, tables: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids, read the files back, and tell where each document lies in them.

    ``tokenizer`` is the path of a tokenizer file; by default one from the folder TOKENIZER_DIR.
    """
    path = work_dir(spark, "tokens")
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    write_tokens(docs, path, tokenizer or default_tokenizer())
    return checksums(spark, path)


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
