"""Checks that set rows aside before enrichment, each with a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.functions.text import HAS_TOKEN_PATTERN, tokens
from newsprism.functions.time import parse_timestamp, trim_space


def date_quarantine(articles: DataFrame) -> DataFrame:
    """(id, published_at, reason) for articles whose publication time does not parse.

    reason is 'missing' for NULL, 'blank' for '' or white space only, else 'malformed'.
    """
    text = F.col("published_at")
    reason = (
        F.when(text.isNull(), "missing")
        .when(trim_space(text) == F.lit(""), "blank")
        .otherwise("malformed")
    )
    return articles.where(parse_timestamp(text).isNull()).select("id", "published_at", reason.alias("reason"))


def summary_status(articles: DataFrame) -> DataFrame:
    """(id, status, n_chars, n_tokens) with status missing, empty, blank (no letter or digit) or ok."""
    s = F.col("summary")
    status = (
        F.when(s.isNull(), "missing")
        .when(s == F.lit(""), "empty")
        .when(~s.rlike(HAS_TOKEN_PATTERN), "blank")
        .otherwise("ok")
    )
    return articles.select(
        "id",
        status.alias("status"),
        F.char_length(s).cast("int").alias("n_chars"),
        F.coalesce(F.size(tokens(s)), F.lit(0)).cast("int").alias("n_tokens"),
    )
