import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from tripleframe.llm import secrets

BASE = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]+"), 0, 32),
}


def slow_spans(text):
    found = []
    for number, (kind, (pattern, group, least)) in enumerate(BASE.items()):
        found += [(m.start(), number, m.end(), kind) for m in pattern.finditer(text or "") if len(m[group]) >= least]
    return ",".join(f"{kind}:{a}:{b}" for a, _, b, kind in sorted(found))


def made_up_texts():
    """Made-up credentials, whole and broken, between ordinary words."""
    rng = random.Random(8)
    parts = ["token", "Secret", "API_KEY", "apikey", "passwd", " ", "=", ": ", '"', "'", "abcdefgh", "short", "AKIA", "AKIAABCDEFGHIJKL", "ABCDEFGH12345678", "0123456789abcdef" * 2, "f" * 31, "é", "\U0001f600", "\n", "ſecret=abcdefghijk"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(1, 25))) for _ in range(400)]
    return texts + [None, "", "token=ab secret = longenough", "x" * 100000 + ' password="abcdefgh1"' * 50, texts[0], texts[0]]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t) for i, t in enumerate(made_up_texts())] + [(None, "token=without_an_id"), (None, "token=without_an_id"), (1, "token=second_text_of_1")]
    return spark.createDataFrame(rows, "doc_id long, text string")


def listed(found):
    kinds = [r.kind for r in secrets.RULES]
    return ",".join(f"{kinds[s.kind]}:{s.start}:{s.end}" for s in found)


def test_findings_equal_plain_patterns(docs, tmp_path):
    ledger = f"{tmp_path}/ledger"
    secrets.create_ledger(docs.sparkSession, ledger)
    secrets.scan_unseen(docs, ledger)
    # As if a second run had scanned the same contents at the same time.
    docs.sparkSession.read.parquet(ledger).write.parquet(f"{tmp_path}/copy")
    docs.sparkSession.read.parquet(f"{tmp_path}/copy").write.mode("append").parquet(ledger)
    rows = secrets.findings(docs.withColumn("blob", F.lit("mine")), ledger).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert row.blob == "mine"
        assert listed(row.secrets) == slow_spans(row.text), row.text


def test_documents_list_and_count_their_secrets_by_kind(docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    expected = []
    for row in docs.collect():
        spans = slow_spans(row.text)
        counts = [sum(s.startswith(f"{kind}:") for s in spans.split(",")) for kind in BASE]
        expected.append((row.doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans))
    got = secrets.document_secrets(docs.sparkSession, str(tmp_path)).collect()
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_only_unseen_contents_are_scanned(docs, tmp_path, monkeypatch):
    spark, ledger = docs.sparkSession, f"{tmp_path}/ledger"
    secrets.create_ledger(spark, ledger)
    secrets.scan_unseen(docs.where("doc_id < 100"), ledger)
    first = spark.read.parquet(ledger).count()
    assert first == docs.where("doc_id < 100").select("text").distinct().count()
    secrets.scan_unseen(docs, ledger)
    entries = spark.read.parquet(ledger)
    assert entries.count() == entries.select("blob").distinct().count() == docs.where("text is not null").select("text").distinct().count()
    secrets.scan_unseen(docs, ledger)
    assert spark.read.parquet(ledger).count() == entries.count()
    monkeypatch.setattr(secrets, "RULE_VERSION", 2)
    secrets.scan_unseen(docs.where("doc_id < 100"), ledger)
    assert spark.read.parquet(ledger).where("rule_version = 2").count() == first
