"""Documents rearranged for fill-in-the-middle training, and their texts restored.

Two places drawn from a document's id cut its text into prefix, middle and suffix, which are put in a new
order with a mark before each. The text travels in pieces of limited length with the document and the
piece's place in the output as keys: one shuffle by document and a sort within partitions bring the pieces
of each document together in order, and whatever reads them, such as a checksum, sees one piece at a time.
Another sort of the same partitions puts them back into the order of the text.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripleframe.llm.storage import portions
from tripleframe.session import read_table

# Marks of prefix, middle and suffix, in the order of the text.
MARKS = ("<P>", "<M>", "<S>")
# In a hundred documents so many are rearranged, and of those so many have the suffix first.
REARRANGED, SUFFIX_FIRST = 90, 20
PIECE_CHARS = 1 << 16
SEED = 1


def arrangement(text: str, doc_id: str, seed: int = SEED) -> tuple[str, int | None, int | None]:
    """The form a text takes, plain, psm or spm, and how many characters its prefix and its middle have."""
    draws = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    one, two, form, order = (int(draws[i : i + 8], 16) for i in range(0, 32, 8))
    if not text or form % 100 >= REARRANGED or any(mark in text for mark in MARKS):
        return "plain", None, None
    first, second = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    return "spm" if order % 100 < SUFFIX_FIRST else "psm", first, second - first


def pieces_of(text: str, form: str, prefix: int | None, middle: int | None) -> list[str]:
    """The output for one text, in pieces; a mark always begins a piece."""
    if form == "plain":
        return [text[i : i + PIECE_CHARS] for i in range(0, max(1, len(text)), PIECE_CHARS)]
    cuts = {"<P>": (0, prefix), "<M>": (prefix, prefix + middle), "<S>": (prefix + middle, len(text))}
    order = ("<P>", "<S>", "<M>") if form == "psm" else ("<S>", "<P>", "<M>")
    out = []
    for mark in order:
        start, end = cuts[mark]
        chunks = [text[i : min(end, i + PIECE_CHARS)] for i in range(start, end, PIECE_CHARS)] or [""]
        out += [mark + chunks[0], *chunks[1:]]
    return out


def rearranged(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", seed: int = SEED) -> DataFrame:
    """The output texts in pieces, those of a document in one partition and in order.

    One row for each piece: (row, doc_id, n, form, prefix_chars, middle_chars, n_pieces, place, piece), where
    ``row`` tells documents apart that share an id. Null texts count as empty, and an empty text is one
    empty piece. A null id draws like an empty one. Other columns are left out.
    """
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("piece"))
    number = F.lit(0).cast("long")
    schema = rows.select(
        "row", "doc_id", number.alias("n"), F.lit("").alias("form"), F.lit(None).cast("long").alias("prefix_chars"),
        F.lit(None).cast("long").alias("middle_chars"), number.alias("n_pieces"), number.alias("place"), F.lit("").alias("piece"),
    ).schema
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in portions(batch, pc.binary_length(batch.column(2))):
                took, told, placed = [], [], []
                for at, (name, value) in enumerate(zip(part.column(1).to_pylist(), part.column(2).to_pylist(), strict=True)):
                    form = arrangement(value or "", "" if name is None else str(name), seed)
                    pieces = pieces_of(value or "", *form)
                    took += [at] * len(pieces)
                    told += [(len(value or ""), *form, len(pieces))] * len(pieces)
                    placed += enumerate(pieces)
                kinds = pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string()
                columns = [*zip(*told, strict=True), *zip(*placed, strict=True)]
                own = part.select([0, 1]).take(pa.array(took))
                yield pa.RecordBatch.from_arrays([*own.columns, *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))], names)

    return rows.mapInArrow(run, schema).repartition("row").sortWithinPartitions("row", "place")


def restored(pieces: DataFrame) -> DataFrame:
    """The pieces of ``rearranged`` without their marks and in the order of the text, found from the output and its form."""
    names, at = [*pieces.columns, "part"], {c: i for i, c in enumerate(pieces.columns)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current = 0
        for batch in batches:
            for part in portions(batch, pc.binary_length(batch.column(at["piece"]))):
                bare, found = [], []
                for form, piece in zip(part.column(at["form"]).to_pylist(), part.column(at["piece"]).to_pylist(), strict=True):
                    if form == "plain":
                        current = 0
                    elif piece[:3] in MARKS:
                        current, piece = MARKS.index(piece[:3]), piece[3:]
                    bare.append(piece)
                    found.append(current)
                columns = part.columns
                columns[at["piece"]] = pa.array(bare, pa.string())
                yield pa.RecordBatch.from_arrays([*columns, pa.array(found, pa.int32())], names)

    sorted_keys = "row", "part", "place"
    return pieces.mapInArrow(run, pieces.withColumn("part", F.lit(0)).schema).sortWithinPartitions(*sorted_keys).drop("part")


class Checksum:
    """The SHA-256 of a text that is read piece by piece."""

    def __init__(self) -> None:
        self.state = hashlib.sha256()

    def add(self, piece: str) -> None:
        self.state.update(piece.encode())

    def result(self) -> str:
        return self.state.hexdigest()


class Joined(list[str]):
    """A text put together from its pieces."""

    add = list.append

    def result(self) -> str:
        return "".join(self)


def summed_up(pieces: DataFrame, name: str, reader: Callable[[], Checksum | Joined]) -> DataFrame:
    """``pieces`` with a column ``name``: on the last piece of each document what a ``reader`` of all of them gives, else null."""
    names, at = [*pieces.columns, name], {c: i for i, c in enumerate(pieces.columns)}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state, seen = reader(), 0
        for batch in batches:
            for part in portions(batch, pc.binary_length(batch.column(at["piece"]))):
                results = []
                for n_pieces, piece in zip(part.column(at["n_pieces"]).to_pylist(), part.column(at["piece"]).to_pylist(), strict=True):
                    state.add(piece)
                    seen += 1
                    results.append(state.result() if seen == n_pieces else None)
                    if seen == n_pieces:
                        state, seen = reader(), 0
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(results, pa.string())], names)

    return pieces.mapInArrow(run, pieces.withColumn(name, F.lit(None).cast("string")).schema)


def texts(pieces: DataFrame) -> DataFrame:
    """One row for each document with its whole text, as output or restored: (doc_id, form, text)."""
    return summed_up(pieces, "text", Joined).where("text is not null").select("doc_id", "form", "text")


def checked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How every document is rearranged, with checksums of the output and of the text restored from it."""
    output = summed_up(rearranged(read_table(spark, tables, "documents")), "output_sha256", Checksum)
    both = summed_up(restored(output), "restored_sha256", Checksum).where("output_sha256 is not null or restored_sha256 is not null")
    told = ["doc_id", "n", "form", "prefix_chars", "middle_chars"]
    sums = [F.max(c).alias(c) for c in ("output_sha256", "restored_sha256")]
    return both.groupBy("row", *told).agg(*sums).drop("row")
