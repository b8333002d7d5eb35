import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tripleframe.llm import mixing


def slow_targets(sizes, weights=(5, 2, 1), total=1.5, most=2):
    """Share by weight, cut what exceeds, share that anew."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), total * sum(sizes.values()), set(order)
    while left > 1e-9 and free:
        shares = sum(weight[s] for s in free)
        for s in free:
            target[s] += left * weight[s] / shares
        left = sum(max(0, target[s] - most * sizes[s]) for s in free)
        full = {s for s in free if target[s] >= most * sizes[s]}
        for s in full:
            target[s] = most * sizes[s]
        free -= full
    return target


@pytest.mark.parametrize(
    "sizes",
    [
        {"a": 100, "b": 100, "c": 100},
        {"a": 1, "b": 1000, "c": 10, None: 50},
        {"é": 500, "z": 7, "Z": 0, "a": 90, "\U0001f600": 30, "￾": 11},
        {"only": 12},
    ],
)
def test_targets_equal_repeated_sharing(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(rows).collect()}
    assert got == pytest.approx(slow_targets(sizes))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, "w " * (i % 50 + 1), ["a", "b", "c", None, "d"][i % 5 if i % 3 else 0]) for i in range(3000)]
    rows += [(5000, None, "a"), (5001, "", "b"), (5002, "x\x0by\x1cz\x85 ", "b"), (5003, " \n", "empty"), (7, "twice", "d"), (7, "twice", "d"), (None, "no id", "a")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_taken_words_come_near_the_targets(docs):
    rows = mixing.mixed(docs).collect()
    assert len(rows) == docs.count()
    taken, target, sizes = defaultdict(int), {}, defaultdict(int)
    for r in rows:
        assert r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))
        assert 0 <= r.copies <= 2
        taken[r.source] += r.copies * r["size"]
        sizes[r.source] += r["size"]
        target[r.source] = r.target
    assert target == pytest.approx(slow_targets(sizes))
    for source, words in taken.items():
        assert abs(words - target[source]) <= 0.01 * sizes[source] + 50
    again = mixing.mixed(docs.repartition(7)).collect()
    assert sorted((str(r.doc_id), str(r.text), r.copies) for r in again) == sorted((str(r.doc_id), str(r.text), r.copies) for r in rows)


def test_mix_repeats_whole_documents(docs):
    wide = docs.withColumn("size", F.lit("mine")).withColumn("copies", F.lit(None).cast("int"))
    mix = mixing.mixed_documents(wide)
    assert mix.columns == wide.columns
    copies = {(r.doc_id, r.text): r.copies for r in mixing.mixed(docs.where("doc_id <> 7")).collect() if r.doc_id}
    counted = {(r.doc_id, r.text): r["count"] for r in mix.where("doc_id <> 7").groupBy("doc_id", "text").count().collect() if r.doc_id}
    assert set(counted) <= set(copies) and max(counted.values()) == 2
    assert mixing.mixed_documents(wide.limit(0)).count() == 0
