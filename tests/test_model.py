"""The model path (one pandas UDF call per summary) agrees with the native term-table path."""

from newsprism.operators import model
from newsprism.operators.enrich import annotate
from newsprism.plans import inputs
from tests.helpers import rows_of


def test_term_table_model_equals_native_path(spark, data_root):
    folder = f"{data_root}/odd"
    arts = inputs.articles(spark, folder).select("id", "summary")
    terms = inputs.terms(spark, folder)
    native = annotate(arts, terms).select("id", "entity_company", "entity_people", "entity_place", "key_words", "category")
    stand_in = model.term_table_model(terms)
    via_model = model.annotate_with_model(arts, lambda: stand_in)
    assert rows_of(via_model) == rows_of(native)
