from tests.compare import rows_of_spark
from tripleframe.operators import filters

ROWS = [
    ("g", "<a>", "<p>", "<b>"),
    ("g", "<a>", "<p>", '"lit"'),
    ("g", "<b>", "<q>", "_:x"),
    ("g", "<b>", "<q>", "<b>"),
]


def frame(spark):
    return spark.createDataFrame(ROWS, "graph string, subject string, predicate string, object string")


def test_filter_objects(spark):
    t = frame(spark)
    assert filters.filter_objects(t).count() == 3
    assert filters.filter_objects(t, ["literal"]).count() == 1
    assert filters.filter_objects(t, ["literal", "resource"]).count() == 4


def test_filter_predicates_empty_list_keeps_all(spark):
    t = frame(spark)
    assert filters.filter_predicates(t, [], "include").count() == 4
    assert filters.filter_predicates(t, [], "exclude").count() == 4
    assert filters.filter_predicates(t, ["<p>"], "include").count() == 2
    assert filters.filter_predicates(t, ["<p>"], "exclude").count() == 2
    listed = spark.createDataFrame([("<q>",)], "predicate string")
    assert filters.filter_predicates(t, listed, "exclude").count() == 2


def test_match_triples(spark):
    t = frame(spark)
    assert filters.match_triples(t, subject="<b>").count() == 2
    assert filters.match_triples(t, subject="<b>", self_loops=False).count() == 1
    got = rows_of_spark(filters.match_triples(t, object=["<b>", "_:x"]).select("subject"))
    assert got == {("<a>",): 1, ("<b>",): 2}
