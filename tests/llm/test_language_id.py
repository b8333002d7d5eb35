import math
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tripleframe.llm import language_id

# Made-up languages: each has syllables of its own and some that all share.
SYLLABLES = {"aa": ["ka", "ri", "to", "en"], "bb": ["schu", "er", "tü", "en"], "cc": ["ño", "que", "la", "en"]}


def made_up_text(language, rng, n):
    return " ".join("".join(rng.choices(SYLLABLES[language], k=rng.randrange(1, 4))) for _ in range(n))


def slow_bits(training, text, order=3):
    """Code length of ``text`` by walking from the longest context to the shortest, byte by byte."""
    after = defaultdict(Counter)
    for t in training:
        data = b"\n" * order + t.lower().encode()
        for i in range(order, len(data)):
            for k in range(order + 1):
                after[data[i - k : i]][data[i]] += 1
    data, bits = b"\n" * order + text.lower().encode(), 0.0
    for i in range(order, len(data)):
        for k in range(order, -1, -1):
            seen = after.get(data[i - k : i])
            if seen and data[i] in seen:
                bits += math.log2((sum(seen.values()) + len(seen)) / seen[data[i]])
                break
            if seen:
                bits += math.log2((sum(seen.values()) + len(seen)) / len(seen))
        else:
            bits += 8
    return bits


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(2)
    rows = [(i, made_up_text(lang, rng, rng.randrange(3, 60)), lang) for i, lang in enumerate(list(SYLLABLES) * 40)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string")


def test_code_lengths_equal_a_byte_by_byte_model(labelled):
    model = language_id.fit(labelled)
    training = defaultdict(list)
    for r in labelled.collect():
        training[r.lang].append(r.text)
    assert model.languages == sorted(training)
    texts = ["kari toen", "Schuer", "", "ñoque 123 ZZZ", "x", "日本語", "\n\n\n", "en en en"]
    totals, lengths = model.code_lengths(pa.array(texts))
    assert lengths.tolist() == [len(t.encode()) for t in texts]
    for text, row in zip(texts, totals.tolist(), strict=True):
        assert row == pytest.approx([slow_bits(training[name], text) for name in model.languages], rel=1e-4)


def test_held_out_texts_get_their_language(spark, labelled):
    rng = random.Random(9)
    rows = [(i, made_up_text(lang, rng, 6), lang) for i, lang in enumerate(list(SYLLABLES) * 50)]
    rows += [(900, None, "aa"), (901, "", "aa"), (902, "12 !? \n", "bb"), (903, "kari " * 50000, "aa"), (None, "schuer tü", "bb")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, truth string").withColumn("score", F.lit("clash")).drop("score")
    got = language_id.with_language(docs, language_id.fit(labelled)).collect()
    assert len(got) == len(rows)
    assert all(0 <= r.score <= 1 for r in got)
    assert {r.doc_id for r in got if r.lang_pred == "und"} == {900, 901, 902}
    assert sum(r.lang_pred == r.truth for r in got) >= 0.97 * len(rows)


def test_texts_in_no_known_language_go(spark, labelled):
    rng = random.Random(4)
    noise = "".join(chr(rng.randrange(0x4E00, 0x9000)) for _ in range(300))
    odd = spark.createDataFrame([(900, noise, None), (901, "... 12", "aa"), (902, None, "aa")], labelled.schema)
    docs = labelled.union(odd).withColumn("scored_text", F.lit("mine")).withColumn("lang_pred", F.lit(1))
    kept = language_id.in_known_languages(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {r.doc_id for r in labelled.collect()}
    assert language_id.in_known_languages(docs.limit(0)).count() == 0


def test_unlabelled_texts_in_another_language_of_the_same_letters_go(spark, labelled, monkeypatch):
    rng = random.Random(8)
    monkeypatch.setitem(SYLLABLES, "other", ["kan", "rito", "ten", "ir"])
    known = [(1000 + i, made_up_text(lang, rng, 60), None) for i, lang in enumerate(["aa", "bb", "cc"] * 10)]
    short = [(2000, "Kari.", None), (2001, "toen ri", None)]
    # The shorter ones have about 40 bytes: a text is judged by the same measure whatever its length.
    others = [(3000 + i, made_up_text("other", rng, 60 if i % 2 else 8), None) for i in range(30)]
    docs = labelled.union(spark.createDataFrame(known + short + others, labelled.schema))
    kept = {r.doc_id for r in language_id.in_known_languages(docs).collect()}
    assert kept == {r.doc_id for r in labelled.collect()} | {r[0] for r in known + short}
