"""Filtering operators keep the columns of their input, whatever those are called, and short benchmark items are found."""

import pytest

from newsprism.llm import decontamination, mixing, near_dedup, quality

TEXT = " ".join(f"word{i}" for i in range(80))
DDL = "doc_id long, text string, lang string, source string, n_words string, topic string, draw string, _row string, _input string"


@pytest.mark.parametrize("filtered", [
    quality.keep_good,
    near_dedup.drop_near_duplicates,
    lambda docs: mixing.sample_to_targets(docs, docs.sparkSession.createDataFrame([], "keyword string, category string"), keep=1.0),
])
def test_input_columns_stay_as_they_are(spark, filtered):
    rows = [(i, TEXT.replace("word", f"w{i}x"), "en", "host", "a", "b", "c", "d", "e") for i in range(4)]
    got = filtered(spark.createDataFrame(rows, DDL))
    assert got.columns == ["doc_id", "text", "lang", "source", "n_words", "topic", "draw", "_row", "_input"]
    assert sorted(map(tuple, got.collect())) == rows


def test_short_items_are_found_as_whole_words(spark):
    """The questions are made up for the test."""
    items = spark.createDataFrame([(1, "Name the capital of Peru"), (2, " "), (3, None)], "item_id long, text string")
    texts = ["Quiz: name the  capital of Peru?", "rename the capital of Peruvia", "Name the capitol of Peru", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [tuple(r) for r in decontamination.find_items(docs, items).collect()] == [(0, 1, 0)]
    assert sorted(r.doc_id for r in decontamination.drop_contaminated(docs, items).collect()) == [1, 2, 3, 4]
