"""The edit history grows by new versions and is the same for any split of the batches."""

from newsprism.operators import edits
from tests.helpers import line, lines_df, rows_of


def test_later_batches_do_not_rewrite_saved_versions(spark):
    lexicon = spark.createDataFrame([("space", 1, "mission"), ("weather", 2, "rain")], "category string, priority int, keyword string")
    lines = lines_df(spark, [
        line(1, "rain", batch=1), line(1, "rain", batch=2), line(1, "mission", batch=3), line(1, "rain", batch=4),
        line(2, None, batch=1, line_no=1, authors=()), line(2, None, batch=3, line_no=1, authors=None),
    ])
    first = edits.extend_history(None, lines.where("batch_id < 3"), lexicon)
    second = edits.extend_history(first, lines.where("batch_id >= 3"), lexicon)
    assert set(first.versions.inputFiles()) < set(second.versions.inputFiles())
    rows = rows_of(edits.history_rows(second).select("id", "version", "summary", "category"))
    assert rows == [(1, 1, "rain", "weather"), (1, 2, "mission", "space"), (1, 3, "rain", "weather"), (2, 1, None, ""), (2, 2, None, "")]
    at_once = edits.history_rows(edits.extend_history(None, lines, lexicon))
    assert rows_of(at_once) == rows_of(edits.history_rows(second))
