import hashlib
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor

from tripleframe.llm import pieces, storage

# Made-up texts with unusual white space, marks and characters.
ODD_TEXTS = [
    None, "", " ", "  ", "\n", "word", " word", "word ", "a  b", "a   ", "   a \n  b", "tab\tand\x0bmore", "don't", "▁a ▁▁b", "<s> a </s>", "<0x41>",
    "<unk>", "日本 語\r\nx", "ñandú 🙂🙂 é", "x　y", "a\x00b", "0123456789" * 40, "=" * 500, "﻿a", "​", "ﬁ ½ Å",
]


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=pieces.default_model())


def test_agenda_equals_library(library):
    rng = random.Random(3)
    parts = ["the", "tion", "é", " ", "  ", "\n", "'s", "--", "12", "x" * 70, "Wort", "ß", "ing", "▁", "语"]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(2000)]
    own = pieces.PieceEncoder(open(pieces.default_model(), "rb").read())
    for text in texts:
        assert np.frombuffer(own.encode(text), "<i4").tolist() == library.encode(text, add_bos=True, add_eos=True), text
    own.check()


def test_a_difference_from_the_library_is_an_error():
    own = pieces.PieceEncoder(open(pieces.default_model(), "rb").read())
    own.scores = {piece: -score for piece, score in own.scores.items()}
    own.encode("something else entirely")
    with pytest.raises(ValueError, match="in another way"):
        own.check()


@pytest.mark.parametrize("portion", [1, 100, 1 << 20])
def test_documents_are_encoded_and_restored(spark, library, monkeypatch, portion):
    monkeypatch.setattr(storage, "PORTION_BYTES", portion)
    rows = [(i, t, "own") for i, t in enumerate(ODD_TEXTS)] + [(None, "no id", None), (3, "twice", "x"), (3, "twice", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids_sha256 string").withColumnRenamed("text", "body")
    tokens = pieces.encoded(docs, pieces.default_model(), "body")
    got = pieces.decoded(tokens, pieces.default_model()).collect()
    ids = {(r.doc_id, r.ids_sha256): r.token_ids for r in tokens.collect()}
    expected = []
    for doc_id, text, _ in rows:
        own = library.encode(text or "", add_bos=True, add_eos=True)
        digest = hashlib.sha256(np.array(own, "<u4").tobytes()).hexdigest()
        assert ids[doc_id, digest] == own
        expected.append((doc_id, digest, library.decode(own)))
    assert sorted(map(str, got)) == sorted(map(str, (type(got[0])(doc_id=a, ids_sha256=b, text=c) for a, b, c in expected)))


def test_query_gives_lengths_and_checksums(spark, library, tmp_path):
    rows = [(i, t) for i, t in enumerate(ODD_TEXTS)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    for r in pieces.restored_documents(spark, str(tmp_path)).collect():
        ids = library.encode(rows[r.doc_id][1] or "", add_bos=True, add_eos=True)
        assert r.n_tokens == len(ids)
        assert r.ids_sha256 == hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert r.decoded_sha256 == hashlib.sha256(library.decode(ids).encode()).hexdigest()


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.decoded(pieces.encoded(none, pieces.default_model()), pieces.default_model()).count() == 0
