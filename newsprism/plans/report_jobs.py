"""Report jobs: topic trends, source rankings, shares, activity and entity mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.operators import digest, entities, influence, names, reports, stories, suggestions, topics
from newsprism.plans import inputs


def trend_month_of_year(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return reports.trend_month_of_year(inputs.enriched(spark, folder, "published_at", "category"))


def trend_calendar_month(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return reports.trend_calendar_month(inputs.enriched(spark, folder, "published_at", "category"))


def active_sources(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return reports.active_sources(inputs.enriched(spark, folder, "news_site"))


def influential_sources(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return reports.influential_sources(inputs.enriched(spark, folder, "news_site"))


def trend_ordered(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return reports.trend_ordered(reports.trend_calendar_month(inputs.enriched(spark, folder, "published_at", "category")))


def sources_ordered(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return reports.sources_ordered(reports.influential_sources(inputs.enriched(spark, folder, "news_site")))


def top_sources(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    inputs.start(spark)
    return reports.top_k(reports.influential_sources(inputs.enriched(spark, folder, "news_site")), k)


def _articles_with_topic(spark: SparkSession, folder: str) -> DataFrame:
    arts = inputs.articles_by_id(inputs.raw_lines(spark, folder), "id", "summary", "news_site", "published_at")
    return topics.with_topic(arts, inputs.terms(spark, folder).lexicon)


def trend_article_grain(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return reports.trend_article_grain(_articles_with_topic(spark, folder))


def site_topic_mix(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return reports.site_topic_mix(_articles_with_topic(spark, folder))


def category_share_by_year(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return reports.category_share_by_year(inputs.enriched(spark, folder, "published_at", "category"))


def site_monthly_activity(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return reports.site_monthly_activity(inputs.articles(spark, folder))


def approx_articles_per_site_month(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return reports.approx_articles_per_site_month(inputs.raw_lines(spark, folder))


def author_activity(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    arts = inputs.articles(spark, folder)
    authored = arts.select("id", "news_site", "published_at", F.explode("authors").alias("a")).select(
        "id", "news_site", "published_at", F.col("a")["name"].alias("author_name")
    )
    return reports.author_activity(authored)


def late_arrival_report(spark: SparkSession, folder: str, late_days: int = 30) -> DataFrame:
    inputs.start(spark)
    return reports.late_arrival_report(inputs.raw_lines(spark, folder), late_days)


def _article_keywords(spark: SparkSession, folder: str) -> DataFrame:
    return entities.article_keywords(inputs.articles(spark, folder), inputs.terms(spark, folder).word_classes)


def keyword_frequency_top(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    inputs.start(spark)
    return reports.keyword_frequency_top(_article_keywords(spark, folder), k)


def approx_top_keywords(spark: SparkSession, folder: str, support: float = 0.01) -> DataFrame:
    """Keywords in at least ``support`` of the articles that have text."""
    inputs.start(spark)
    arts = inputs.articles(spark, folder)
    with_text = arts.where(F.col("summary").isNotNull() & (F.col("summary") != "")).count()
    return reports.frequent_keywords(_article_keywords(spark, folder), with_text, support)


def _articles_with_entities(spark: SparkSession, folder: str) -> DataFrame:
    arts = inputs.articles(spark, folder).select("id", "summary", "published_at")
    return entities.entity_sets(arts, inputs.terms(spark, folder).gazetteer)


def entity_mentions_by_month(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return reports.entity_mentions_by_month(_articles_with_entities(spark, folder))


def entity_cooccurrence(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return reports.entity_cooccurrence(_articles_with_entities(spark, folder))


def source_influence_rank(spark: SparkSession, folder: str) -> DataFrame:
    """News sites by how often others follow them in naming companies, people and places."""
    inputs.start(spark)
    articles = inputs.written_articles(spark, folder, "id", "summary", "news_site", "published_at")
    named = entities.entity_sets(articles, inputs.terms(spark, folder).gazetteer)
    return influence.source_influence(named, articles)


def monthly_digest(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The leading topics, sites, keywords and names of each month, with the change from the month before."""
    inputs.start(spark)
    terms = inputs.terms(spark, folder)
    articles = inputs.articles_by_id(inputs.raw_lines(spark, folder), "id", "summary", "news_site", "published_at")
    topic = topics.with_topic(articles.select("id", "summary"), terms.lexicon).where("category <> ''")
    named = entities.entity_sets(articles.select("id", "summary"), terms.gazetteer)
    return digest.monthly_digest(
        articles.select("id", F.col("news_site").alias("item")),
        topic.select("id", F.col("category").alias("item")),
        entities.article_keywords(articles, terms.word_classes).withColumnRenamed("keyword", "item"),
        named.select("id", F.explode("entities.phrase").alias("item")),
        articles,
        k,
    )


def unify_names(spark: SparkSession, folder: str) -> DataFrame:
    """One spelling for each author and site that articles write in several ways."""
    inputs.start(spark)
    return names.unify_names(inputs.written_articles(spark, folder, "id", "news_site", "authors"))


def keyword_trend_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Articles per keyword and calendar month; articles without a valid date form the NULL month."""
    inputs.start(spark)
    articles = inputs.written_articles(spark, folder, "id", "summary", "published_at")
    found = entities.article_keywords(articles, inputs.terms(spark, folder).word_classes)
    return reports.keyword_trend_by_month(found, articles)


def site_author_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Authors who write for more than one site, with their articles on each."""
    inputs.start(spark)
    return reports.site_author_overlap(inputs.articles(spark, folder))


def republished_stories(spark: SparkSession, folder: str, days: int = 7) -> DataFrame:
    """Stories that several sites ran under the same headline: who had them first, how far and how long they spread."""
    inputs.start(spark)
    return stories.republished_stories(inputs.articles(spark, folder), days)


def lexicon_suggestions(spark: SparkSession, folder: str, k: int = 20) -> DataFrame:
    """Words that mark the articles of each topic but that its keywords do not cover yet."""
    inputs.start(spark)
    return suggestions.lexicon_suggestions(inputs.texts(spark, folder), inputs.terms(spark, folder).lexicon, k)
