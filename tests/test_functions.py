"""Scalar functions on hand-made odd values."""

import datetime as dt

from pyspark.sql import functions as F

from newsprism.functions.text import fill_blank, join_distinct, tokens
from newsprism.functions.time import parse_timestamp

TIMES = {
    "2024-01-31T23:30:00-02:00": dt.datetime(2024, 2, 1, 1, 30),
    " 2024-02-28T10:00:00Z\n": dt.datetime(2024, 2, 28, 10, 0),
    "2024-02-28": dt.datetime(2024, 2, 28),
    "2024-02-28 10:00": dt.datetime(2024, 2, 28, 10, 0),
    "2024-02-28T10:00:00.5Z": dt.datetime(2024, 2, 28, 10, 0, 0, 500000),
    "2024-02-28T10:00:00.123456+00:00": dt.datetime(2024, 2, 28, 10, 0, 0, 123456),
    "2024-02-28T10:00:00+14:00": dt.datetime(2024, 2, 27, 20, 0),
    "2024-02-30T10:00:00Z": None,
    "2024-13-01T00:00:00Z": None,
    "2024-02-28T24:00:00Z": None,
    "2024-02-28T10:00:00.1234567Z": None,
    "2024-02-28T10Z": None,
    "not-a-date": None,
    "yesterday": None,
    "": None,
    "   ": None,
    None: None,
}


def test_parse_timestamp(spark):
    df = spark.createDataFrame([(k,) for k in TIMES], "s string")
    got = {r["s"]: r["ts"] for r in df.select("s", parse_timestamp("s").alias("ts")).collect()}
    assert got == TIMES


def test_tokens_keep_unicode_letters_and_digits(spark):
    # Made-up text with accents, a ligature, a non-breaking hyphen and curly quotes.
    text = "Zoë’s ﬁnal Wren‑7 “launch” naïve x2 3.5"
    got = spark.createDataFrame([(text,)], "s string").select(tokens("s").alias("t")).first()["t"]
    assert got == ["Zoë", "s", "ﬁnal", "Wren", "7", "launch", "naïve", "x2", "3", "5"]


def test_join_distinct_and_fill_blank(spark):
    df = spark.createDataFrame(
        [(1, ["b", "a", "b", None, "a, c"]), (2, []), (3, None), (4, [None])], "id int, xs array<string>"
    )
    got = {r["id"]: r["j"] for r in df.select("id", join_distinct("xs").alias("j")).collect()}
    assert got == {1: "a, a, c, b", 2: "", 3: "", 4: ""}
    filled = spark.createDataFrame([("",), (None,), (" ",), ("x",)], "s string").select(fill_blank("s").alias("f"))
    assert [r["f"] for r in filled.collect()] == ["None", "None", " ", "x"]


def test_binary_order_puts_upper_case_first(spark):
    df = spark.createDataFrame([(["a", "B", "", "Á"],)], "xs array<string>")
    assert df.select(join_distinct("xs")).first()[0] == ", B, a, Á"
    assert df.select(F.array_sort("xs")).first()[0] == ["", "B", "a", "Á"]
