import math
import re
from collections import Counter, defaultdict

import pytest

from tripleframe.functions.terms import unescaped
from tripleframe.sources.triples import read_triples

TRIPLES = "graph string, subject string, predicate string, object string"
REQUESTS = "request_id long, graph string, text string"


def words(text):
    return [w.lower() for w in re.findall(r"[^\W_]+", text or "")]


def plain_text(literal):
    inner = re.match(r'(?s)"((?:[^"\\]|\\.)*)"', literal)
    return re.sub(r"(?s)\\(.)", lambda m: {"n": "\n", "t": "\t", "r": "\r", "b": "\b", "f": "\f"}.get(m[1], m[1]), inner[1]) if inner else ""


def best_by_hand(triples, graph, text, k=20):
    counts = defaultdict(Counter)
    for _, s, _, o in {t for t in triples if t[0] == graph and t[3].startswith('"')}:
        counts[s].update(words(plain_text(o)))
    counts = {s: c for s, c in counts.items() if c}
    lengths = {s: sum(c.values()) for s, c in counts.items()}
    scores = Counter()
    for word in set(words(text)):
        having = [s for s in counts if word in counts[s]]
        for s in having:
            f, mean = counts[s][word], sum(lengths.values()) / len(lengths)
            rarity = math.log(1 + (len(counts) - len(having) + 0.5) / (len(having) + 0.5))
            scores[s] += rarity * 2.2 * f / (f + 0.3 + 0.9 * lengths[s] / mean)
    return sorted(scores.items(), key=lambda x: (-round(x[1], 9), x[0].encode()))[:k]


def test_escapes_are_decoded_from_left_to_right(spark):
    texts = [r"a\nb", r"a\\nb", r"é\U0001F600", r"\"x\"", r"\\u0041", r"\uD800x", "plain", ""]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(texts)], "i int, text string")
    found = [r[0] for r in rows.orderBy("i").select(unescaped("text")).collect()]
    assert found == ["a\nb", "a\\nb", "é😀", '"x"', "\\u0041", "x", "plain", ""]
