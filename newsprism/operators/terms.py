"""Term tables, and the texts' tokens and token runs as rows to join them with.

Terms and texts are normalised by the same column functions and matched by
equi-joins, so term tables may have any size: Spark broadcasts small ones by
their measured size and shuffles large ones, splitting hot tokens at run time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.functions.text import lower_tokens, tokens


@dataclass(frozen=True)
class TermTables:
    """Topic lexicon (priority, category, keyword), gazetteer (phrase, label) and word classes (word, pos)."""

    lexicon: DataFrame
    gazetteer: DataFrame
    word_classes: DataFrame


def is_blank(text: Column) -> Column:
    return text.isNull() | (text == F.lit(""))


def token_rows(articles: DataFrame) -> DataFrame:
    """(id, token, lower) for every token of every summary."""
    rows = articles.select("id", F.explode(tokens("summary")).alias("token"))
    # No token is NULL.  Unless Spark knows that, a join on ``lower`` tests for it and so lower-cases each token twice.
    return rows.withColumn("lower", F.coalesce(F.lower("token"), F.lit("")))


def distinct_lengths(terms: DataFrame, length: str) -> list[int]:
    """The lengths that occur in a term table, a handful of numbers."""
    return sorted(r[0] for r in terms.select(length).distinct().collect())


def token_runs(articles: DataFrame, lengths: list[int], lower: bool) -> DataFrame:
    """(id, start, len, key): every run of so many tokens, its tokens joined by one space."""
    texts = articles.select("id", (lower_tokens("summary") if lower else tokens("summary")).alias("_tokens"))
    places = texts.select("id", "_tokens", F.posexplode("_tokens").alias("start", "_first"))
    starts = places.select("id", "_tokens", "start", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("len"))
    whole = starts.where(F.col("start") + F.col("len") <= F.size("_tokens"))
    return whole.select("id", "start", "len", F.array_join(F.slice("_tokens", F.col("start") + 1, F.col("len")), " ").alias("key"))
