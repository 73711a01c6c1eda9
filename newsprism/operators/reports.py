"""Trend and source reports over enriched rows and articles.

All counts are ``groupBy`` aggregates with map-side partial aggregation, so a
hot site or category costs one partial row per task before the shuffle.
Shares divide by a total computed over the (small) aggregated result.
Ordered reports number their rows with :func:`number_rows`, which spreads the
sort over range partitions instead of one task; top-k reports sort and limit,
which Spark runs as a per-task top-k followed by a merge.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.time import month_start, parse_timestamp
from newsprism.operators.numbering import number_rows


def with_published_ts(rows: DataFrame, out_col: str = "published_ts") -> DataFrame:
    return rows.withColumn(out_col, parse_timestamp("published_at"))


def trend_month_of_year(enriched: DataFrame) -> DataFrame:
    """(month, category, n): rows per month number and category, same month of all years merged."""
    ts = parse_timestamp("published_at")
    return enriched.groupBy(F.month(ts).alias("month"), "category").agg(F.count(F.lit(1)).alias("n"))


def trend_calendar_month(enriched: DataFrame) -> DataFrame:
    """(month, category, n): rows per calendar month and category.

    Rows join the category dimension built from these same rows, so the join
    keeps exactly the rows with a non-NULL category; it is applied as that filter.
    """
    ts = parse_timestamp("published_at")
    return (
        enriched.where(F.col("category").isNotNull())
        .groupBy(month_start(ts).alias("month"), "category")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def active_sources(enriched: DataFrame) -> DataFrame:
    """(news_site, n): rows per site, NULL site as its own group."""
    return enriched.groupBy("news_site").agg(F.count(F.lit(1)).alias("n"))


def influential_sources(enriched: DataFrame) -> DataFrame:
    """(news_site, n) without the NULL site, which the site dimension join drops."""
    return active_sources(enriched.where(F.col("news_site").isNotNull()))


def trend_ordered(trend: DataFrame) -> DataFrame:
    """(pos, month, category, n): month ascending NULL first, n descending, category ascending."""
    order = [F.col("month").asc_nulls_first(), F.col("n").desc(), F.col("category").asc_nulls_first()]
    return number_rows(trend, order, "pos").select("pos", "month", "category", "n")


def sources_ordered(sources: DataFrame) -> DataFrame:
    """(pos, news_site, n): busiest first, then site name in binary order."""
    order = [F.col("n").desc(), F.col("news_site").asc_nulls_first()]
    return number_rows(sources, order, "pos").select("pos", "news_site", "n")


def top_k(sources: DataFrame, k: int = 20) -> DataFrame:
    """The k busiest sites with their 1-based place."""
    order = [F.col("n").desc(), F.col("news_site").asc_nulls_first()]
    top = sources.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("pos"), "news_site", "n")


def trend_article_grain(articles_with_topic: DataFrame) -> DataFrame:
    """(month, category, n): distinct articles per calendar month and category."""
    ts = parse_timestamp("published_at")
    return articles_with_topic.groupBy(month_start(ts).alias("month"), "category").agg(
        F.count_distinct("id").alias("n")
    )


def site_topic_mix(articles_with_topic: DataFrame) -> DataFrame:
    """(news_site, category, articles, share) with shares of each site summing to 1."""
    per = articles_with_topic.groupBy("news_site", "category").agg(F.count_distinct("id").alias("articles"))
    site_total = F.sum("articles").over(Window.partitionBy("news_site"))
    return per.select("news_site", "category", "articles", (F.col("articles") / site_total).alias("share"))


def category_share_by_year(enriched: DataFrame) -> DataFrame:
    """(year, category, n, share): rows per publication year and category, shares per year."""
    ts = parse_timestamp("published_at")
    per = enriched.groupBy(F.year(ts).alias("year"), "category").agg(F.count(F.lit(1)).alias("n"))
    year_total = F.sum("n").over(Window.partitionBy("year"))
    return per.select("year", "category", "n", (F.col("n") / year_total).alias("share"))


def site_monthly_activity(articles: DataFrame) -> DataFrame:
    """(news_site, month, articles): distinct articles per site and calendar month."""
    ts = parse_timestamp("published_at")
    return articles.groupBy("news_site", month_start(ts).alias("month")).agg(F.count_distinct("id").alias("articles"))


def approx_articles_per_site_month(lines: DataFrame, log_buckets: int = 14) -> DataFrame:
    """(news_site, month, articles_est): estimate of distinct ids per group, from a sketch of up to 2^log_buckets registers."""
    ts = parse_timestamp("published_at")
    return lines.groupBy("news_site", month_start(ts).alias("month")).agg(
        F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg("id", log_buckets)), F.lit(0)).cast("double").alias("articles_est")
    )


def author_activity(authored: DataFrame) -> DataFrame:
    """(author_name, articles, sites, first_published, last_published) per non-NULL author name.

    ``authored`` holds one row per article author with id, news_site,
    published_at and author_name.
    """
    rows = authored.where(F.col("author_name").isNotNull()).withColumn("ts", parse_timestamp("published_at"))
    return rows.groupBy("author_name").agg(
        F.count_distinct("id").alias("articles"),
        F.count_distinct("news_site").alias("sites"),
        F.min("ts").alias("first_published"),
        F.max("ts").alias("last_published"),
    )


def late_arrival_report(lines: DataFrame, late_days: int = 30) -> DataFrame:
    """Per batch: lines, lines landed more than ``late_days`` days after publication, unusable dates."""
    ts = parse_timestamp("published_at")
    late = (F.unix_micros("landed_at") - F.unix_micros(ts)) > F.lit(late_days * 86_400 * 1_000_000)
    return lines.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(late, 1)).alias("late"),
        F.count(F.when(ts.isNull(), 1)).alias("bad_date"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def keyword_frequency(article_keywords: DataFrame) -> DataFrame:
    """(keyword, articles): articles per lower-cased keyword, from rows that name each keyword once per article."""
    return article_keywords.groupBy("keyword").agg(F.count("id").alias("articles"))


def keyword_frequency_top(article_keywords: DataFrame, k: int = 20) -> DataFrame:
    """(pos, keyword, articles): the k keywords found in most articles."""
    freq = keyword_frequency(article_keywords)
    order = [F.col("articles").desc(), F.col("keyword").asc()]
    top = freq.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("long").alias("pos"), "keyword", "articles")


def frequent_keywords(article_keywords: DataFrame, articles_with_text: int, support: float = 0.01) -> DataFrame:
    """(keyword, articles_est): keywords in at least ``support`` of the articles with text.

    Keywords are drawn from the bounded word-class table, so the per-keyword
    state of this aggregation is bounded whatever the archive size; counts are
    exact and partial aggregation keeps hot keywords cheap.
    """
    freq = keyword_frequency(article_keywords)
    return freq.where(F.col("articles") >= F.lit(support * articles_with_text)).select(
        "keyword", F.col("articles").cast("double").alias("articles_est")
    )


def entity_mentions_by_month(articles_with_entities: DataFrame) -> DataFrame:
    """(month_start, label, phrase, articles): distinct articles naming each entity per month."""
    ts = parse_timestamp("published_at")
    rows = articles_with_entities.select("id", month_start(ts).alias("month_start"), F.explode("entities").alias("e"))
    return rows.groupBy("month_start", F.col("e")["label"].alias("label"), F.col("e")["phrase"].alias("phrase")).agg(
        F.count_distinct("id").alias("articles")
    )


def entity_cooccurrence(articles_with_entities: DataFrame) -> DataFrame:
    """(label_a, phrase_a, label_b, phrase_b, articles) for entity pairs named together.

    An article's entity list is distinct and bounded by the gazetteer, so its
    pairs are bounded too; pair counts use partial aggregation.
    """
    ents = F.col("entities")
    pairs = F.flatten(
        F.transform(ents, lambda a, i: F.transform(F.slice(ents, i + 2, F.size(ents)), lambda b: F.struct(a.alias("a"), b.alias("b"))))
    )
    rows = articles_with_entities.where(F.size(ents) > 1).select("id", F.explode(pairs).alias("p"))
    return rows.groupBy(
        F.col("p")["a"]["label"].alias("label_a"),
        F.col("p")["a"]["phrase"].alias("phrase_a"),
        F.col("p")["b"]["label"].alias("label_b"),
        F.col("p")["b"]["phrase"].alias("phrase_b"),
    ).agg(F.count_distinct("id").alias("articles"))


def keyword_trend_by_month(article_keywords: DataFrame, articles: DataFrame) -> DataFrame:
    """(month, keyword, articles) from rows that name each keyword once per article."""
    months = articles.select("id", month_start(parse_timestamp("published_at")).alias("month"))
    return article_keywords.join(months, "id").groupBy("month", "keyword").agg(F.count(F.lit(1)).alias("articles"))


def site_author_overlap(articles: DataFrame) -> DataFrame:
    """(author_name, news_site, articles, sites) of every author with articles on two or more sites.

    Names and sites are compared exactly; a name listed twice on an article counts once.
    """
    rows = articles.where(F.col("news_site").isNotNull()).select("id", "news_site", F.explode(F.array_distinct("authors.name")).alias("author_name"))
    per_site = rows.where(F.col("author_name").isNotNull()).groupBy("author_name", "news_site").agg(F.count(F.lit(1)).alias("articles"))
    sites = per_site.groupBy("author_name").agg(F.count(F.lit(1)).alias("sites")).where("sites > 1")
    return per_site.join(sites, "author_name").select("author_name", "news_site", "articles", "sites")
