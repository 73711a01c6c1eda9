"""Properties over generated lines: idempotence, dense keys, independence from partitioning."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from newsprism.operators.dedup import dedup_keep_first, keep_first, merge_latest
from newsprism.operators.numbering import number_rows
from tests.helpers import line, lines_df

names = st.sampled_from(["Ann", "ann", "Ann ", "Bo", "B", "a", "", None])


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(1, 6), st.integers(1, 3), st.integers(0, 5), names), min_size=1, max_size=30))
def test_dedup_is_idempotent_and_partition_independent(spark, rows):
    seen = set()
    lines = []
    for id_, batch, ln, name in rows:
        if (batch, ln) in seen:
            continue
        seen.add((batch, ln))
        lines.append(line(id_, f"text {id_} {batch} {ln}", authors=(name,), batch=batch, line_no=ln))
    df = lines_df(spark, lines)
    once = dedup_keep_first(df)
    want = {}
    for r in sorted(lines, key=lambda r: (r["batch_id"], r["line_no"])):
        want.setdefault(r["id"], (r["batch_id"], r["line_no"]))
    assert {r["id"]: (r["batch_id"], r["line_no"]) for r in once.collect()} == want
    again = keep_first(once, ("id",), ("batch_id", "line_no"))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, once.collect()))
    shuffled = dedup_keep_first(df.repartition(5))
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, once.collect()))


def test_number_rows_is_dense_and_matches_global_window(spark):
    rnd = random.Random(7)
    values = [None] + [rnd.choice(["a", "B", "b", "Á", "", "zz", "é"]) + str(rnd.randint(0, 500)) for _ in range(3000)]
    df = spark.createDataFrame([(v,) for v in set(values)], "m string")
    got = number_rows(df, [F.col("m").asc_nulls_first()], "k", partitions=7)
    rows = sorted(got.collect(), key=lambda r: r["k"])
    assert [r["k"] for r in rows] == list(range(1, len(rows) + 1))
    expected = [None] + sorted(v for v in set(values) if v is not None)
    assert [r["m"] for r in rows] == expected


def test_merge_latest_in_parts_equals_at_once(spark):
    lines = [
        line(1, "v1", batch=1, line_no=0, updated="2024-01-01T00:00:00Z"),
        line(1, "v2", batch=2, line_no=0, updated="2024-01-02T00:00:00Z"),
        line(1, "v0", batch=3, line_no=0, updated="not-a-date"),
        line(2, "w1", batch=1, line_no=1, updated="2024-01-05T00:00:00Z"),
        line(2, "w2", batch=3, line_no=1, updated="2024-01-05T00:00:00Z"),
    ]
    df = lines_df(spark, lines)
    at_once = merge_latest(None, df)
    first = merge_latest(None, df.where("batch_id < 2"))
    parts = merge_latest(merge_latest(first, df.where("batch_id = 2")), df.where("batch_id = 3"))
    twice = merge_latest(parts, df.where("batch_id = 3"))
    got = {r["id"]: r["summary"] for r in at_once.collect()}
    assert got == {1: "v2", 2: "w2"}
    assert sorted(map(tuple, parts.collect())) == sorted(map(tuple, at_once.collect()))
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, at_once.collect()))
