import pytest
from pyspark.sql import functions as F

from tests.compare import  rows_of_spark
from tripleframe.sources import files
from tripleframe.sources.triples import graph_nodes, read_triples

TYPE = "<http://www.w3.org/1999/02/22-rdf-syntax-ns#type>"

# Small Turtle file with a multi-typed node, a duplicate, a self-loop, a blank node, a percent-encoded
# IRI and a repeated literal (made up for the test).
F4_TURTLE = """@prefix ex: <http://example.org/> .
@prefix s: <http://example.org/schema#> .
@prefix xsd: <http://www.w3.org/2001/XMLSchema#> .
ex:ann a s:Person .
ex:ann a s:Author .
ex:anton a s:Person .
ex:Caf%C3%A9 a s:Place .
ex:ann s:knows ex:anton .
ex:ann s:knows ex:anton .
ex:anton s:knows ex:ann .
ex:anton s:knows ex:anton .
ex:ann s:visits ex:Caf%C3%A9 .
ex:anton s:visits ex:annex .
_:b1 s:knows ex:ann .
ex:ann s:name "Ann O'Neil"@en .
ex:ann s:age "41"^^xsd:integer .
ex:anton s:age "41"^^xsd:integer ."""


def expand(line: str) -> str:
    out = line
    for p, ns in (("ex:", "http://example.org/"), ("s:", "http://example.org/schema#"),
                  ("xsd:", "http://www.w3.org/2001/XMLSchema#")):
        parts = []
        for tok in out.split(" "):
            if tok.startswith(p):
                tok = f"<{ns}{tok[len(p):]}>"
            elif f"^^{p}" in tok:
                head, tail = tok.split("^^")
                tok = f"{head}^^<{ns}{tail[len(p):]}>"
            parts.append(tok)
        out = " ".join(parts)
    return out.replace(" a ", f" {TYPE} ")


def lines_df(spark, text, path="f/part-0"):
    rows = [(path, i + 1, v) for i, v in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "path string, line_no long, value string")


def triples_of(df):
    return rows_of_spark(df.select("subject", "predicate", "object"))


STORED = "graph string, subject string, predicate string, object string"


def test_folders_read_like_line_tables(spark, tmp_path):
    # Blocks of 64 bytes, so that each file is read by several tasks.
    texts = {"a.ttl": "@prefix p: <http://one/> .\n" + "".join(f"p:s{i} p:is {i} .\n" for i in range(40)), "b.ttl": "p:s p:is 1 .\n\n# p\n@prefix p: <http://two/> .\np:s p:is 1 .\n"}
    for name, text in texts.items():
        (tmp_path / name).write_text(text)
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "64")
    try:
        lines = {(r.path.rsplit("/", 1)[1], r.line_no): r.value for r in files.numbered_lines(spark, str(tmp_path)).collect()}
        dropped = files.read_folder(spark, str(tmp_path), "turtle", "drop").collect()
        kept = files.read_folder(spark, str(tmp_path), "turtle", "keep").filter("subject is null").collect()
        with pytest.raises(Exception, match="b.ttl line 1"):
            files.read_folder(spark, str(tmp_path), "turtle").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert lines == {(name, i): line for name, text in texts.items() for i, line in enumerate(text.splitlines(), 1)}
    assert {r.subject for r in dropped} == {f"<http://one/s{i}>" for i in range(40)} | {"<http://two/s>"}
    assert [r._corrupt_record for r in kept] == ["p:s p:is 1 ."]
