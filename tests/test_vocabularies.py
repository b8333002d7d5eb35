import pytest

from tests.compare import assert_same, duck
from tripleframe.operators.inference import infer_triples
from tripleframe.operators.shapes import validate_shapes
from tripleframe.plans import vocabularies
from tripleframe.vocab import RDF_TYPE, RDFS_DOMAIN, RDFS_RANGE, RDFS_SUBCLASS, RDFS_SUBPROPERTY, XSD_STRING

TRIPLES = "graph string, subject string, predicate string, object string"
RULES = "shape_id long, target_class string, path string, min_count int, max_count int, datatype string, value_class string, node_kind string"
CASES = [(vocabularies.infer_triples, vocabularies.IMPLIED_TRIPLES_SQL), (vocabularies.validate_shapes, vocabularies.BROKEN_RULES_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, data_dir, folder, job, sql):
    tables = f"{data_dir}/{folder}"
    assert_same(job(spark, tables), duck(tables), sql)


def implied(spark, triples, vocabulary):
    t = spark.createDataFrame([("g", *x) for x in triples], TRIPLES)
    rows = infer_triples(t, spark.createDataFrame(vocabulary, "subject string, predicate string, object string")).collect()
    found = [tuple(r)[1:] for r in rows]
    assert len(found) == len(set(found))
    return set(found)


def test_rules_apply_through_general_properties_and_classes_in_a_cycle(spark):
    vocabulary = [
        ("<knows>", RDFS_SUBPROPERTY, "<linked>"), ("<linked>", RDFS_DOMAIN, "<A>"), ("<linked>", RDFS_RANGE, "<B>"),
        ("<A>", RDFS_SUBCLASS, "<C>"), ("<C>", RDFS_SUBCLASS, "<A>"),
    ]
    found = implied(spark, [("<x>", "<knows>", "<y>"), ("<x>", "<knows>", "<y>"), ("<z>", "<knows>", '"text"'), ("<z>", RDF_TYPE, "<A>")], vocabulary)
    assert found == {
        ("<x>", "<linked>", "<y>"), ("<x>", RDF_TYPE, "<A>"), ("<x>", RDF_TYPE, "<C>"), ("<y>", RDF_TYPE, "<B>"),
        ("<z>", "<linked>", '"text"'), ("<z>", RDF_TYPE, "<C>"),
    }


def test_rules_about_the_type_predicate_repeat_until_nothing_follows(spark):
    vocabulary = [("<is>", RDFS_SUBPROPERTY, RDF_TYPE), ("<Cat>", RDFS_SUBCLASS, "<Animal>"), (RDF_TYPE, RDFS_RANGE, "<Class>")]
    found = implied(spark, [("<tom>", "<is>", "<Cat>")], vocabulary)
    assert found == {
        ("<tom>", RDF_TYPE, "<Cat>"), ("<tom>", RDF_TYPE, "<Animal>"),
        ("<Cat>", RDF_TYPE, "<Class>"), ("<Animal>", RDF_TYPE, "<Class>"), ("<Class>", RDF_TYPE, "<Class>"),
    }


def test_nothing_follows_without_a_vocabulary(spark):
    assert implied(spark, [("<x>", RDF_TYPE, "<A>")], []) == set()


def test_each_broken_rule_has_a_row(spark):
    triples = [
        ("<a>", RDF_TYPE, "<P>"), ("<b>", RDF_TYPE, "<P>"), ("<a>", "<name>", '"A"'), ("<a>", "<name>", '"A"'), ("<a>", "<name>", '"A"@en'),
        ("<a>", "<knows>", "<b>"), ("<a>", "<knows>", "<stranger>"), ("<b>", "<knows>", "_:x"),
    ]
    rules = [(1, "<P>", "<name>", 1, 1, XSD_STRING, None, None), (2, "<P>", "<knows>", None, None, None, "<P>", "iri"), (3, None, "<name>", 9, None, None, None, None)]
    t = spark.createDataFrame([("g", *x) for x in triples], TRIPLES)
    found = {tuple(r)[1:] for r in validate_shapes(t, spark.createDataFrame(rules, RULES)).collect()}
    assert found == {
        (1, "<a>", "max_count", None), (1, "<a>", "datatype", '"A"@en'), (1, "<b>", "min_count", None),
        (2, "<a>", "value_class", "<stranger>"), (2, "<b>", "value_class", "_:x"), (2, "<b>", "node_kind", "_:x"),
    }
