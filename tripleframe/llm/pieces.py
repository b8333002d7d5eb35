"""Texts as SentencePiece ids and back, for vocabularies whose pieces were merged from pairs.

Encoding starts from single characters and joins adjacent pairs until no pair is a piece. An agenda holds
the pairs in order of their pieces' scores, leftmost first among equals. No piece goes on over a space
that follows other characters, so the words of a text are encoded apart, and frequent ones only once. A
word is cut further between characters that stand together in no piece, such as its end and a comma. What
a worker learns of new words is compared in each batch with the sentencepiece library. A model with other
rules, such as one that rewrites characters, thus stops the job instead of giving other ids.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache, lru_cache
from itertools import pairwise
from operator import add
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tripleframe.llm.storage import portions
from tripleframe.session import read_table

MODEL = "piece_bpe_32k.model"
SPACE = "▁"
# Words, and parts of words, whose ids a worker keeps; rarer ones are encoded again when they return.
KEPT_WORDS = 300_000
# A word of a text after its first space: further spaces, then everything up to the next space.
SPACED_WORDS = re.compile(" ( *[^ ]*)")


class PieceEncoder(dict[str, bytes]):
    """The ids of words, four little-endian bytes each, found when a word is first asked for.

    A word stands for itself and one space before it. Where a text has several spaces in a row, the word
    after them starts with all but one.
    """

    def __init__(self, model: bytes):
        self.library = SentencePieceProcessor(model_proto=model)
        self.byte_ids = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        if self.library.unk_id() in self.byte_ids:
            raise ValueError("the model has no pieces for single bytes")
        lib = self.library
        special = {*self.byte_ids, *(i for i in range(lib.get_piece_size()) if lib.is_control(i) or lib.is_unknown(i) or lib.is_unused(i))}
        self.pieces = {lib.id_to_piece(i): i for i in range(lib.get_piece_size()) if i not in special}
        if any(SPACE in piece.lstrip(SPACE) for piece in self.pieces):
            raise ValueError("the model has pieces that reach over words")
        self.scores = {piece: lib.get_score(i) for piece, i in self.pieces.items()}
        self.pairs = {a + b for piece in self.pieces for a, b in pairwise(piece)}
        self.begin, self.end = (array("i", [i]).tobytes() for i in (lib.bos_id(), lib.eos_id()))
        self.part_ids = lru_cache(KEPT_WORDS)(self.ids_of)
        self.unchecked: list[str] = []

    def merged(self, text: str) -> list[str]:
        """``text`` cut into pieces: neighbours are joined, best score first, while any two make a piece."""
        parts, scores = list(text), self.scores
        before, after = list(range(-1, len(parts) - 1)), list(range(1, len(parts) + 1))
        agenda = [(-scores[pair], i, i + 1, pair) for i, pair in enumerate(map(add, text, text[1:])) if pair in scores]
        heapq.heapify(agenda)
        while agenda:
            _, left, right, pair = heapq.heappop(agenda)
            # Either may have been joined to another part since.
            if not parts[left] or not parts[right] or parts[left] + parts[right] != pair:
                continue
            parts[left], parts[right] = pair, ""
            first, last = before[left], after[right]
            after[left] = last
            if last < len(parts):
                before[last] = left
                if (longer := pair + parts[last]) in scores:
                    heapq.heappush(agenda, (-scores[longer], left, last, longer))
            if first >= 0 and (longer := parts[first] + pair) in scores:
                heapq.heappush(agenda, (-scores[longer], first, left, longer))
        return [part for part in parts if part]

    def ids_of(self, text: str) -> bytes:
        """The ids of a text that no piece reaches into or out of."""
        ids: list[int] = []
        for part in self.merged(text):
            if part in self.pieces:
                ids.append(self.pieces[part])
            else:
                ids += [self.byte_ids[b] for b in part.encode()]
        return array("i", ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        text, pairs = SPACE + word.replace(" ", SPACE), self.pairs
        cuts = [0, *(i for i, pair in enumerate(map(add, text, text[1:]), 1) if pair not in pairs), len(text)]
        self[word] = found = b"".join([self.part_ids(text[a:b]) for a, b in pairwise(cuts)])
        self.unchecked.append(word)
        return found

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` between the begin and the end id."""
        if not text:
            return self.begin + self.end
        spaced = " " + text.replace(SPACE, " ")
        words = SPACED_WORDS.findall(spaced) if "  " in spaced else spaced[1:].split(" ")
        return b"".join([self.begin, *map(self.__getitem__, words), self.end])

    def check(self) -> None:
        """Compare the words learnt since the last check with the library; a difference is an error."""
        # The library has no ids at all for an empty text, so a lone space can't be asked for.
        words = [word for word in self.unchecked if word]
        for word, ids in zip(words, self.library.encode(words, num_threads=1), strict=True):
            if array("i", ids).tobytes() != self[word]:
                raise ValueError(f"the sentencepiece library encodes {word!r} in another way")
        if len(self) > KEPT_WORDS:
            for word in self.unchecked:
                del self[word]
        self.unchecked = []


@cache
def encoder(model: bytes) -> PieceEncoder:
    """One encoder for each worker process, which serves many tasks."""
    return PieceEncoder(model)


def encoded(docs: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids`` in place of the text, and ``ids_sha256`` over their little-endian bytes.

    ``model`` is the path of a model file. A null or empty text has the begin and end ids alone. Repeated
    rows stay repeated; columns of ``docs`` with the names of the added ones are replaced.
    """
    rules = docs.sparkSession.sparkContext.broadcast(Path(model).read_bytes())
    others = [c for c in docs.columns if c not in (text, "token_ids", "ids_sha256")]
    rows, names = docs.select(*others, F.col(text).alias("token_ids")), [*others, "token_ids", "ids_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = encoder(rules.value)
        for batch in batches:
            for part in portions(batch, pc.binary_length(batch.column(len(others)))):
                ids = [own.encode(t or "") for t in part.column(len(others)).to_pylist()]
                own.check()
                offsets = np.cumsum([0, *map(len, ids)]) // 4
                lists = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
                sums = pa.array([hashlib.sha256(x).hexdigest() for x in ids])
                yield pa.RecordBatch.from_arrays([*part.columns[: len(others)], lists, sums], names)

    schema = rows.withColumn("token_ids", F.array(F.lit(0))).withColumn("ids_sha256", F.lit("")).schema
    return rows.mapInArrow(run, schema)


def decoded(tokens: DataFrame, model: str, text: str = "text") -> DataFrame:
    """``tokens``, with the text that the sentencepiece library makes of ``token_ids`` in their place.

    Null ids give an empty text. Columns of ``tokens`` that are named ``text`` are replaced.
    """
    rules = tokens.sparkSession.sparkContext.broadcast(Path(model).read_bytes())
    others = [c for c in tokens.columns if c not in (text, "token_ids")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        library = encoder(rules.value).library
        for batch in batches:
            for part in portions(batch, pc.list_value_length(batch.column(len(others)))):
                texts = [library.decode(ids or []) for ids in part.column(len(others)).to_pylist()]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(others)], pa.array(texts, pa.string())], [*others, text])

    rows = tokens.select(*others, "token_ids")
    return rows.mapInArrow(run, rows.select(*others, F.lit("").alias(text)).schema)


def restored_documents(spark: SparkSession, tables: str, model: str | None = None) -> DataFrame:
    """Encode every document and decode its ids, to show that nothing is lost: lengths and checksums.

    ``model`` is the path of a model file; by default one from the folder TOKENIZER_DIR.
    """
    path = model or default_model()
    tokens = encoded(read_table(spark, tables, "documents").select("doc_id", "text"), path)
    texts = decoded(tokens.withColumn("n_tokens", F.size("token_ids").cast("long")), path)
    return texts.select("doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], MODEL)
