import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from tripleframe.llm import token_files

# Made-up texts with unusual white space and marks.
ODD_TEXTS = [
    None, "", " ", "\n", "word", " word", "word ", "a  b", "a \n b", "a\n\nb", "tab\tand\x0bmore", "don't we'll", "x y  z", "a　b c",
    "end<|endoftext|>start", "<|endoftext|> next", "a <|endoftext|> b", "\x1cfoo \x1c bar\x1f", "1234 ab12, (x)", "línea\nñandú ß", "日本 語\r\nx", "a\r\n b",
    "it's 'tis rock'n'roll' x's'", "wow!!!??? ((nested)) <|end|>", "12345. 3.14 x2 2x ٣٤ ½ a<| b|>", "C++ $$$ été$$$ naïve-- ...", "a_b snake_ _x__ ____",
]


@pytest.fixture(scope="module")
def tokenizer():
    return token_files.default_tokenizer()


@pytest.mark.parametrize("kept_words", [1, 100, 1_000_000])
def test_word_by_word_equals_whole_texts(tokenizer, monkeypatch, kept_words):
    monkeypatch.setattr(token_files, "KEPT_WORDS", kept_words)
    rng = random.Random(1)
    parts = ["the", "a", "Tion.", "é", " ", "\n", "\t", "'s", "--", "12", " ", "x" * 300]
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choice(parts) + rng.choice([" ", " ", "\n", ""]) for _ in range(30)) for _ in range(400)]
    own = token_files.WordEncoder(open(tokenizer, encoding="utf-8").read())
    plain = Tokenizer.from_file(tokenizer)
    expected = [[*plain.encode(text, add_special_tokens=False).ids, 7] for text in texts]
    for at_once in (1, 30, 500):
        for start in range(0, len(texts), at_once):
            ids, lengths = own.encode(texts[start : start + at_once], 7)
            got = [x.tolist() for x in np.split(ids, np.cumsum(lengths)[:-1])]
            assert got == expected[start : start + at_once]


def test_files_hold_every_document_in_order(spark, tmp_path, tokenizer):
    rows = [(i * 37 % 1009, t, f"s{i % 3}") for i, t in enumerate(ODD_TEXTS * 6)]
    docs = spark.createDataFrame(rows + [(5000, "twice", None)] * 2, "doc_id long, text string, start string")
    token_files.write_tokens(docs, f"{tmp_path}/ids", tokenizer)
    tokens = token_files.read_tokens(spark, f"{tmp_path}/ids")
    plain, at = Tokenizer.from_file(tokenizer), 0
    expected = []
    for doc_id, text, source in sorted(docs.collect(), key=lambda r: r[0]):
        ids = [*plain.encode(text or "", add_special_tokens=False).ids, 2]
        expected.append((doc_id, source, at, ids))
        at += len(ids)
    assert [(r.doc_id, r.metadata.start, r.start, r.token_ids) for r in tokens.orderBy("start").collect()] == expected
    sums = {(r.doc_id, r.start): (r.n_tokens, r.ids_crc32) for r in token_files.checksums(spark, f"{tmp_path}/ids").collect()}
    assert sums == {(d, a): (len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for d, _, a, ids in expected}


def test_only_document_ends_carry_the_end_id(spark, tokenizer):
    texts = ["# Title\nSome text\n# Next\nmore", "C# and #", "none", ""]
    docs = spark.createDataFrame([(t,) for t in texts], "text string").coalesce(1)
    got = [np.frombuffer(r.ids, "<u2").tolist() for r in token_files.encoded_bytes(docs, tokenizer).collect()]
    plain = Tokenizer.from_file(tokenizer)
    ids = [plain.encode(t, add_special_tokens=False).ids for t in texts]
    assert sum(x.count(2) for x in ids) == 3
    assert got == [[plain.get_vocab_size() if i == 2 else i for i in x] for x in ids]


def test_empty_table(spark, tmp_path, tokenizer):
    docs = spark.createDataFrame([], "doc_id long, text string")
    token_files.write_tokens(docs, f"{tmp_path}/none", tokenizer)
    assert token_files.checksums(spark, f"{tmp_path}/none").count() == 0
    assert os.listdir(f"{tmp_path}/none")
