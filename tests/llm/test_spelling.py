import random
import re
from collections import Counter

import pytest

from tripleframe.llm import spelling


def differ_by_one(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def variants(counts):
    """Every pair of words compared."""
    out = {}
    for word, n in counts.items():
        near = [w for w in counts if differ_by_one(word, w)]
        best = min(near, key=lambda w: (-counts[w], w), default=None)
        form = best if best is not None and counts[best] >= 10 * n else None
        out[word] = [n, len(near), form, counts.get(form)]
    for word in counts:
        root = word
        while out[root][2] is not None:
            root = out[root][2]
        out[word].append(root)
    return out


@pytest.mark.parametrize("letters", ["ab", "abcdé", "abcdefghijklmnopqrstuvwxyz"])
def test_variants_equal_comparing_all_pairs(spark, letters):
    rng = random.Random(len(letters))
    words = {"".join(rng.choice(letters) for _ in range(rng.randrange(7, 10))) for _ in range(150)}
    for word in list(words):
        at = rng.randrange(len(word))
        words |= {word[:at] + word[at + 1 :], word[:at] + rng.choice(letters) + word[at:], word[:at] + rng.choice(letters) + word[at + 1 :]}
    counts = {word: 10 ** rng.randrange(6) + rng.randrange(2) for word in words if len(word) >= 7}
    got = spelling.spelling_variants(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()
    assert len(got) == len(counts)
    assert {r.word: [r.n, r.n_near, r.form, r.form_n, r.root] for r in got} == variants(counts)


@pytest.mark.parametrize("at_once", [1, 1000])
def test_counted_words(spark, monkeypatch, at_once):
    monkeypatch.setattr(spelling, "COUNTED_AT_ONCE", at_once)
    texts = [None, "", "short", "Anywhere ANYWHERE, anywhere-elsewhere2elsewhere", "École ÉCOLEÉCOLE écoleécole", "anywhere " * 500, "Übermorgen übermorgen"]
    docs = spark.createDataFrame([(t, "x") for t in texts * 2], "body string, word string")
    expected = Counter()
    for text in texts * 2:
        runs = re.findall("[A-Za-zÀ-ÿ]+", text or "")
        expected.update("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in r) for r in runs if len(r) >= 7)
    got = {r.word: r.n for r in spelling.counted_words(docs, "body").collect()}
    assert got == {word: n for word, n in expected.items() if n >= 2}


def test_no_words(spark):
    docs = spark.createDataFrame([(None,), ("a b c",)], "text string")
    assert spelling.spelling_variants(spelling.counted_words(docs)).count() == 0
