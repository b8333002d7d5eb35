import random
import re

import pytest
from pyspark.sql import functions as F

from tripleframe.llm import decontamination

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))


def slow_hits(text, items, width=13):
    own = words(text)
    hit, names = set(), set()
    for name, item in items:
        asked = words(item)
        for i in range(max(1, len(asked) - width + 1) if asked else 0):
            window = asked[i : i + width]
            for j in range(len(own) - len(window) + 1):
                if own[j : j + len(window)] == window:
                    hit |= set(range(j, j + len(window)))
                    names |= {str(name)} - {"None"}
    return len(own), len(hit), sorted(names)


def made_up_tables():
    """Invented items, and documents that repeat parts of them with other case, marks and neighbours."""
    rng = random.Random(3)
    vocabulary = ["a", "ab", "the", "of", "über", "x1", "naïve", "tion", "or", "ß", "日本", "long" * 6]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 5, 12, 13, 14, 40])))) for i in range(25)]
    items = [(i, t) for i, t in items if t not in vocabulary[:6]]
    items += [(90, None), (91, ""), (92, "!! ?"), (items[4][0], items[4][1]), (93, items[5][1]), (None, "item without an id")]
    docs = []
    for i in range(120):
        parts = rng.choices(vocabulary, k=rng.randrange(60))
        if i % 2:
            source = rng.choice(items)[1] or ""
            copied = source.split()[rng.randrange(3) :]
            parts[len(parts) // 2 : len(parts) // 2] = [w.upper() if w.isascii() else w for w in copied]
        docs.append((i, rng.choice([" ", ", ", "\n", "--"]).join(parts)))
    docs += [(500, None), (501, ""), (502, " \n!"), (503, "Item, without AN id"), (504, "x" * 5000), (505, " ".join(t or "" for _, t in items) * 20)]
    return docs, items


@pytest.fixture(scope="module")
def tables(spark):
    docs, items = made_up_tables()
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")


@pytest.mark.parametrize("block_bytes", [32 << 20, 400])
def test_hits_equal_brute_force(monkeypatch, tables, block_bytes):
    monkeypatch.setattr(decontamination, "ITEM_BLOCK_BYTES", block_bytes)
    docs, items = tables
    named = [tuple(r) for r in items.collect()]
    got = decontamination.with_overlaps(docs, items).withColumn("n_hit", decontamination.n_hit()).collect()
    assert len(got) == docs.count()
    for row in got:
        assert (row.n_words, row.n_hit, row.hit_items) == slow_hits(row.text, named), row.text


def test_clean_documents_stay_with_all_columns(tables):
    docs, items = tables
    wide = docs.withColumn("n_words", F.lit("mine")).withColumn("N_HIT", F.lit(None).cast("double"))
    kept = decontamination.uncontaminated(wide, items)
    assert kept.columns == wide.columns
    named = [tuple(r) for r in items.collect()]
    expected = [r.doc_id for r in docs.collect() if (h := slow_hits(r.text, named))[1] == 0 or 20 * h[1] < h[0]]
    assert sorted(r.doc_id for r in kept.collect()) == expected
    assert decontamination.uncontaminated(docs.limit(0), items).count() == 0
    assert decontamination.uncontaminated(docs, items.limit(0)).count() == docs.count()
