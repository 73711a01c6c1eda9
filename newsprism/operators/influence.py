"""Influence of news sites: who names companies, people and places first, and which sites follow.

Within a month, the sites of the earliest articles that name an entity lead it,
and every other site that names it links to each of them.  Influence is the
stationary share of a reader who follows links and now and then starts anew at
any site.  Links are never stored as pairs of sites: a site's share flows to the
(entity, month) nodes that it follows, and from there to their leaders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.functions.time import month_start, parse_timestamp
from newsprism.session import materialize

# Share of a site's influence that follows its links; the rest goes to all sites alike.
DAMPING = 0.85
# Largest error of any site's influence, as a part of it.
TOLERANCE = 1e-4


def source_influence(articles_with_entities: DataFrame, articles: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """(news_site, influence, led) for every site with a dated article.

    ``articles_with_entities`` has ``id``, ``news_site``, ``published_at`` and
    ``entities``; ``articles`` the first two columns' sites, named or not.
    Influences add up to 1; ``led`` counts the (entity, month) pairs that a site leads.
    """
    leads, follows = leaders_and_followers(articles_with_entities)
    dated = articles.where(F.col("news_site").isNotNull() & parse_timestamp("published_at").isNotNull())
    n_links = follows.join(leads.groupBy("node").agg(F.count("*").alias("n")), "node").groupBy("news_site").agg(F.sum("n").alias("links"))
    led = leads.groupBy("news_site").agg(F.count("*").alias("led"))
    sites = dated.select("news_site").distinct().join(n_links, "news_site", "left").join(led, "news_site", "left")
    sites = materialize(sites.select("news_site", "links", F.coalesce("led", F.lit(0)).alias("led")), "sites")
    n = sites.count()
    if not n:
        return sites.select("news_site", F.lit(0.0).alias("influence"), "led")

    # What a site receives over links is ``got``; ``base`` comes to every site alike.
    ranks, base = sites.withColumn("got", F.lit(0.0)), 1 / n
    while True:
        given = ranks.where("links > 0").select("news_site", ((F.col("got") + base) / F.col("links")).alias("share"))
        inflow = follows.join(given, "news_site").groupBy("node").agg(F.sum("share").alias("share"))
        received = leads.join(inflow, "node").groupBy("news_site").agg((DAMPING * F.sum("share")).alias("received"))
        step = ranks.join(received, "news_site", "left")
        step = step.select("news_site", "links", "led", F.coalesce("received", F.lit(0.0)).alias("got"), (F.col("got") + base).alias("before"))
        step = materialize(step, "ranks")
        base = (1 - (step.agg(F.sum("got")).first()[0])) / n
        change = step.agg(F.sum(F.abs(F.col("got") + base - F.col("before")))).first()[0]
        ranks = step.drop("before")
        # Later steps change all sites together by no more than this, and no site has less than ``base``.
        if change * DAMPING / (1 - DAMPING) <= tolerance * base:
            return ranks.select("news_site", (F.col("got") + base).alias("influence"), F.col("led").cast("long"))


def leaders_and_followers(articles_with_entities: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(node, news_site) of the sites that name an entity of a month first, and of all others that name it."""
    ts = parse_timestamp("published_at")
    named = articles_with_entities.where(F.col("news_site").isNotNull()).select("news_site", ts.alias("ts"), F.explode("entities").alias("entity"))
    node = F.struct("entity", month_start("ts").alias("month"))
    first = materialize(named.where("ts is not null").groupBy(node.alias("node"), "news_site").agg(F.min("ts").alias("first")), "mentions")
    start = first.groupBy("node").agg(F.min("first").alias("start"))
    both = materialize(first.join(start, "node").select("node", "news_site", (F.col("first") == F.col("start")).alias("leads")), "leaders")
    return both.where("leads").drop("leads"), both.where("not leads").drop("leads")
