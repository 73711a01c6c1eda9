"""Stories that several news sites ran under the same headline."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.text import lower_tokens
from newsprism.functions.time import parse_timestamp


def republished_stories(articles: DataFrame, days: int = 7) -> DataFrame:
    """One row per story that at least two sites ran: who had it first, how far it spread and for how long.

    Headlines are the same if their tokens are, in any case.  Articles of one
    headline belong to one story as long as each follows the one before within
    ``days``.  Articles without a site, a valid date or a token in the title
    are left out.

    Articles of one headline and site within one stretch of ``days`` can only be
    of one story, so they are summed up first; a headline that a large part of
    all articles share is so spread over many tasks.
    """
    length = days * 86_400_000_000
    at = F.unix_micros(parse_timestamp("published_at"))
    dated = articles.select("id", "title", "news_site", at.alias("at"), F.array_join(lower_tokens("title"), " ").alias("words"))
    dated = dated.where("news_site is not null and at is not null and words <> ''")
    first = F.min(F.struct("at", "id", "title", "news_site")).alias("first")
    stretch = F.floor(F.col("at") / length).alias("stretch")
    parts = dated.groupBy("words", stretch, "news_site").agg(first, F.max("at").alias("last"), F.count(F.lit(1)).alias("articles"))

    in_time = Window.partitionBy("words").orderBy("stretch")
    stretches = parts.groupBy("words", "stretch").agg(F.min("first.at").alias("from"), F.max("last").alias("to"))
    starts = F.coalesce(F.col("from") - F.lag("to").over(in_time) > length, F.lit(True)).cast("int")
    numbered = stretches.withColumn("starts", starts).select("words", "stretch", F.sum("starts").over(in_time).alias("story"))

    per_site = parts.join(numbered, ["words", "stretch"]).groupBy("words", "story", "news_site")
    per_site = per_site.agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("articles").alias("articles"))
    stories = per_site.groupBy("words", "story").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.sum("articles").alias("articles"), F.count(F.lit(1)).alias("sites")
    )
    return stories.where("sites > 1").select(
        F.col("first.id").alias("first_id"),
        F.col("first.title").alias("headline"),
        F.col("first.news_site").alias("first_site"),
        F.timestamp_micros("first.at").alias("first_published"),
        F.timestamp_micros("last").alias("last_published"),
        "articles",
        "sites",
    )
