"""Hand-worked cases: small term tables, lead sentences and a seven-line golden feed.

Every sentence, name and site below is made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from newsprism.operators import reports, topics, warehouse
from newsprism.operators.dedup import dedup_keep_first
from newsprism.operators.enrich import enrich_articles
from newsprism.operators.terms import TermTables
from newsprism.functions.time import parse_timestamp
from tests.helpers import line, lines_df

LEXICON = [
    (1, "paperwork", ["TELESCOPE", "review", "funds", "research"]),
    (2, "motion", ["lit", "rocket", "again", "start"]),
    (3, "people", ["told", "young company"]),
    (4, "lights", ["bright", "star"]),
    (5, "phrases only", ["solar cycle", "seven moons"]),
    (6, "endings", ["surviv", "landing", "MARS"]),
]
GAZETTEER = {
    "ORG": ["NASA", "Orbital Works", "Pacific"],
    "PERSON": ["Ada Moreno", "Ravi Okafor"],
    "LOC": ["Atacama Desert", "Pacific Ocean", "Mars"],
}
WORDS = {
    "NOUN": ["telescope", "research", "rocket", "launch", "investors", "company", "star", "exoplanets",
             "landing", "commission", "review"],
    "ADJ": ["young", "bright", "solar"],
    "VERB": ["funds", "told", "survived"],
}
LEADS = [
    "NASA funds telescope research in the Atacama Desert.",
    "The rocket launch lit up the Pacific Ocean.",
    "Ada Moreno told investors that Orbital Works is a young company.",
    "A bright star outshines two exoplanets.",
    "Climate change and the solar cycle worry Ravi Okafor.",
    "Curiosity survived the landing on Mars.",
    "Mars again.",
    "The commission restarted its review.",
    "Star star star, one launch.",
    "A starstar rocket.",
    "Nothing to report.",
]
# (substring topic, score), (phrase topic, score) per lead.
EXPECTED = [
    (("paperwork", 3), ("paperwork", 3)),
    (("motion", 2), ("motion", 2)),
    (("people", 1), ("people", 2)),
    (("lights", 2), ("lights", 2)),
    (("paperwork", 0), ("phrases only", 1)),
    (("endings", 3), ("endings", 2)),
    (("motion", 1), ("motion", 1)),
    (("paperwork", 1), ("paperwork", 1)),
    (("lights", 3), ("lights", 3)),
    (("motion", 1), ("motion", 1)),
    (("paperwork", 0), ("paperwork", 0)),
]


@pytest.fixture(scope="module")
def terms(spark):
    lex = spark.createDataFrame(
        [(p, c, k) for p, c, ks in LEXICON for k in ks], "priority int, category string, keyword string"
    )
    gaz = spark.createDataFrame([(p, lab) for lab, ps in GAZETTEER.items() for p in ps], "phrase string, label string")
    words = spark.createDataFrame([(w, pos) for pos, ws in WORDS.items() for w in ws], "word string, pos string")
    return TermTables(lex, gaz, words)


def _leads(spark):
    return spark.createDataFrame([(i, t) for i, t in enumerate(LEADS)], "id bigint, summary string")


@pytest.mark.parametrize("rule,slot", [(topics.SUBSTRING, 0), (topics.PHRASE, 1)])
def test_lead_sentences(spark, terms, rule, slot):
    got = {r["id"]: (r["category"], r["best_score"]) for r in topics.classify(_leads(spark), terms.lexicon, rule).collect()}
    assert got == {i: EXPECTED[i][slot] for i in range(len(LEADS))}


def test_default_label_only_for_zero_scores(spark, terms):
    got = {r["id"]: r["category"] for r in topics.classify(_leads(spark), terms.lexicon, default_label="other").collect()}
    assert got[10] == "other" and got[4] == "other" and got[0] == "paperwork"


def _golden_lines(spark):
    rows = [
        line(1, LEADS[1], "A", "2023-01-10T08:00:00Z", ("Ann", "Bo"), line_no=0),
        line(2, LEADS[6], "A", "2024-01-05T00:00:00Z", ("Ann",), line_no=1),
        line(3, LEADS[0], "B", "2024-01-31T23:30:00-02:00", ("Bo",), line_no=2),
        line(1, LEADS[3], "B", "2024-03-01T00:00:00Z", ("Cy",), line_no=3),
        line(4, LEADS[2], "B", "2024-02-02T00:00:00Z", (), line_no=4),
        line(5, LEADS[10], "B", "not-a-date", (None,), line_no=5),
        line(6, "", None, "2024-02-03T00:00:00Z", ("Ann",), line_no=6),
    ]
    return lines_df(spark, rows)


@pytest.fixture(scope="module")
def golden(spark, terms):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    enriched = enrich_articles(dedup_keep_first(_golden_lines(spark)), terms)
    dims = warehouse.build_dimensions(enriched)
    return enriched, dims


def test_golden_rows_and_text_columns(golden):
    enriched, _ = golden
    assert enriched.count() == 6
    text = {r["id"]: tuple(r[1:]) for r in enriched.select(
        "id", "entity_company", "entity_people", "entity_place", "key_words", "category").distinct().collect()}
    assert text[1] == ("None", "None", "Pacific Ocean", "launch, rocket", "motion")
    assert text[3] == ("NASA", "None", "Atacama Desert", "research, telescope", "paperwork")
    assert text[6] == ("None", "None", "None", "None", "")


def test_golden_dimensions(golden):
    _, dims = golden
    assert sorted(dims["author"].collect(), key=lambda r: r[1]) == [(None, 1), ("Ann", 2), ("Bo", 3)]
    assert sorted(dims["site"].collect(), key=lambda r: r[1]) == [(None, 1), ("A", 2), ("B", 3)]
    assert sorted(dims["category"].collect(), key=lambda r: r[1]) == [("", 1), ("motion", 2), ("paperwork", 3)]


@pytest.mark.parametrize(
    "totals,want",
    [
        ("groups", [(2, 2, 2, 2, 2, 2), (3, 2, 2, 1, 2, 2), (3, 3, 3, 1, 1, 1)]),
        ("rows", [(2, 2, 2, 2, 3, 3), (3, 2, 2, 1, 3, 3), (3, 3, 3, 1, 1, 1)]),
    ],
)
def test_golden_fact(golden, totals, want):
    enriched, dims = golden
    fact = warehouse.fact_articles(warehouse.star_join(enriched, dims), totals)
    assert sorted(tuple(r) for r in fact.collect()) == want


def test_golden_reports(golden):
    enriched, _ = golden
    a2 = [tuple(r) for r in reports.trend_month_of_year(enriched).collect()]
    assert sorted(a2, key=str) == sorted([(None, "paperwork", 1), (1, "motion", 3), (2, "", 1), (2, "paperwork", 1)], key=str)
    a6 = [tuple(r)[1:] for r in reports.trend_ordered(reports.trend_calendar_month(enriched)).orderBy("pos").collect()]
    assert a6 == [
        (None, "paperwork", 1),
        (dt.datetime(2023, 1, 1), "motion", 2),
        (dt.datetime(2024, 1, 1), "motion", 1),
        (dt.datetime(2024, 2, 1), "", 1),
        (dt.datetime(2024, 2, 1), "paperwork", 1),
    ]
    a3 = sorted((tuple(r) for r in reports.active_sources(enriched).collect()), key=str)
    assert a3 == sorted([("A", 3), ("B", 2), (None, 1)], key=str)
    a7 = [tuple(r)[1:] for r in reports.sources_ordered(reports.influential_sources(enriched)).orderBy("pos").collect()]
    assert a7 == [("A", 3), ("B", 2)]


def test_offset_moves_article_to_next_month(spark):
    arts = dedup_keep_first(lines_df(spark, [line(3, "x", published="2024-01-31T23:30:00-02:00")]))
    got = arts.select(F.month(parse_timestamp("published_at")).alias("m")).first()["m"]
    assert got == 2


def test_spans_at_text_end_and_nesting(spark, terms):
    from newsprism.operators.entities import entity_column

    # Made-up sentences: a phrase that ends the text, and one nested in a longer phrase.
    df = spark.createDataFrame(
        [(1, "Sailing on to Pacific"), (2, "The Pacific Ocean is calm"), (3, "Pacific"), (4, "Ocean Pacific Ocean")],
        "id bigint, summary string",
    )
    org = {r["id"]: r["entity_company"] for r in entity_column(df, terms.gazetteer, "entity_company", ("ORG",)).collect()}
    loc = {r["id"]: r["entity_place"] for r in entity_column(df, terms.gazetteer, "entity_place", ("LOC",)).collect()}
    assert org == {1: "Pacific", 2: "", 3: "Pacific", 4: ""}
    assert loc == {1: "", 2: "Pacific Ocean", 3: "", 4: "Pacific Ocean"}
