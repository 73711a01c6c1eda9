"""One spelling for each author and site that is written in several ways."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_EDGES = " \t\r\n"


def unify_names(articles: DataFrame) -> DataFrame:
    """(dimension, member, unified, articles, name_articles) for every author name and news site.

    Members are one name if they are equal without white space at the ends and
    in lower case.  ``unified`` is the spelling, without that space, found in the
    most articles, ties to the smallest in binary order.  ``articles`` counts the
    articles with exactly this member, ``name_articles`` those with any of the
    name.  Blank members form one name, ''.  Each count starts from distinct
    (name, article) rows, so a name listed twice on an article counts once.
    """
    authors = articles.select(F.lit("author").alias("dimension"), F.explode("authors.name").alias("member"), "id")
    sites = articles.select(F.lit("site").alias("dimension"), F.col("news_site").alias("member"), "id")
    spelling = F.btrim("member", F.lit(_EDGES))
    rows = authors.union(sites).where("member is not null").distinct().withColumn("spelling", spelling).withColumn("name", F.lower("spelling"))

    def counted(*by: str) -> DataFrame:
        return rows.select("dimension", *by, "id").distinct().groupBy("dimension", *by).agg(F.count(F.lit(1)).alias("n"))

    members = counted("name", "member").withColumnRenamed("n", "articles")
    best = counted("name", "spelling").groupBy("dimension", "name").agg(F.min(F.struct(-F.col("n"), "spelling")).getField("spelling").alias("unified"))
    names = counted("name").withColumnRenamed("n", "name_articles").join(best, ["dimension", "name"])
    return members.join(names, ["dimension", "name"]).select("dimension", "member", "unified", "articles", "name_articles")
