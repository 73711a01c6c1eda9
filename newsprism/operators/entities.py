"""Named entities and keywords of article summaries, found with term tables.

A span is a contiguous run of summary tokens equal, case-sensitively, to the
token sequence of a gazetteer phrase; it carries that phrase's label, and a
phrase listed under two labels gives two spans.  Spans strictly inside a
longer span (of any label) are dropped; partial overlaps are kept.

The term tables find only what they list and ignore context: they stand in
for a language model, which callers can plug in with
:mod:`newsprism.operators.model`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.text import join_distinct, tokens
from newsprism.operators.terms import distinct_lengths, token_rows, token_runs

ORG = "ORG"
PERSON = "PERSON"
LOC = "LOC"
ENTITY_COLUMNS = {"entity_company": (ORG,), "entity_people": (PERSON,), "entity_place": (LOC,)}
KEYWORD_CLASSES = ("NOUN", "ADJ")


def outer_spans(articles: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """(id, start, len, label, phrase) for every span that does not lie strictly inside a longer one."""
    phrases = gazetteer.select("phrase", "label", tokens("phrase").alias("_t")).where(F.size("_t") > 0)
    phrases = phrases.select("phrase", "label", F.array_join("_t", " ").alias("key"), F.size("_t").alias("len")).distinct()
    spans = token_runs(articles, distinct_lengths(phrases, "len"), lower=False).join(phrases, ["key", "len"])
    # A span lies inside another if one that starts earlier ends no sooner, or one with the same start is longer.
    end = F.col("start") + F.col("len")
    earlier = Window.partitionBy("id").orderBy("start").rangeBetween(Window.unboundedPreceding, -1)
    marked = spans.withColumns(
        {"_reach": F.max(end).over(earlier), "_longest": F.max("len").over(Window.partitionBy("id", "start"))}
    )
    outer = (F.col("_reach").isNull() | (F.col("_reach") < end)) & (F.col("_longest") == F.col("len"))
    return marked.where(outer).select("id", "start", "len", "label", "phrase")


def _with_entity_columns(articles: DataFrame, gazetteer: DataFrame, columns: dict[str, tuple[str, ...]]) -> DataFrame:
    """Add, per column, the distinct phrases of its labels joined, '' when none."""
    found = outer_spans(articles, gazetteer).groupBy("id").agg(
        *[F.collect_set(F.when(F.col("label").isin(*labels), F.col("phrase"))).alias(f"_{c}") for c, labels in columns.items()]
    )
    joined = articles.join(found, "id", "left")
    return joined.select(*articles.columns, *[join_distinct(f"_{c}").alias(c) for c in columns])


def keyword_rows(articles: DataFrame, word_classes: DataFrame, classes: tuple[str, ...] = KEYWORD_CLASSES) -> DataFrame:
    """(id, token, lower) for the tokens whose lower case is a word of the given classes."""
    wanted = word_classes.where(F.col("pos").isin(*classes)).select(F.col("word").alias("lower")).distinct()
    return token_rows(articles).join(wanted, "lower").select("id", "token", "lower")


def _with_keywords(articles: DataFrame, word_classes: DataFrame, classes: tuple[str, ...] = KEYWORD_CLASSES) -> DataFrame:
    found = keyword_rows(articles, word_classes, classes).groupBy("id").agg(F.collect_set("token").alias("_words"))
    return articles.join(found, "id", "left").select(*articles.columns, join_distinct("_words").alias("key_words"))


def with_entities_and_keywords(articles: DataFrame, gazetteer: DataFrame, word_classes: DataFrame) -> DataFrame:
    """Add entity_company, entity_people, entity_place and key_words ('' when none)."""
    return _with_keywords(_with_entity_columns(articles, gazetteer, ENTITY_COLUMNS), word_classes)


def entity_column(articles: DataFrame, gazetteer: DataFrame, column: str, labels: tuple[str, ...]) -> DataFrame:
    """(id, <column>) with the distinct phrases of the given labels joined, '' when none."""
    return _with_entity_columns(articles.select("id", "summary"), gazetteer, {column: labels}).select("id", column)


def keywords_column(articles: DataFrame, word_classes: DataFrame, classes: tuple[str, ...] = KEYWORD_CLASSES) -> DataFrame:
    """(id, key_words): distinct keywords joined, spelled as written, '' when none."""
    return _with_keywords(articles.select("id", "summary"), word_classes, classes).select("id", "key_words")


def article_keywords(articles: DataFrame, word_classes: DataFrame, classes: tuple[str, ...] = KEYWORD_CLASSES) -> DataFrame:
    """(id, keyword): each article's keywords in lower case, once per article."""
    return keyword_rows(articles, word_classes, classes).select("id", F.col("lower").alias("keyword")).distinct()


def entity_sets(articles: DataFrame, gazetteer: DataFrame, labels: tuple[str, ...] = (ORG, PERSON, LOC)) -> DataFrame:
    """Articles that name an entity, with ``entities``: distinct (label, phrase) of their outer spans, sorted."""
    spans = outer_spans(articles, gazetteer).where(F.col("label").isin(*labels))
    found = spans.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("label", "phrase"))).alias("entities"))
    return articles.join(found, "id")
