"""Monthly digest: the leading topics, sites, keywords and names, with the change from the month before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.time import month_start, parse_timestamp
from newsprism.session import materialize


def monthly_digest(sites: DataFrame, categories: DataFrame, keywords: DataFrame, entities: DataFrame, dates: DataFrame, k: int = 10) -> DataFrame:
    """(month, kind, pos, item, articles, change): the ``k`` items in most articles of each month and kind.

    The first four tables have ``id`` and ``item``; ``dates`` has the ``id`` and
    ``published_at`` of every article, and those without a valid date are left out.
    Ties go to the smaller item in binary order.  ``change`` compares with all
    items of the calendar month before, not only with those that led it.
    """
    kinds = {"site": sites, "category": categories, "keyword": keywords, "entity": entities}
    items = [table.select("id", F.lit(kind).alias("kind"), "item") for kind, table in kinds.items()]
    rows = items[0].union(items[1]).union(items[2]).union(items[3]).where("item is not null").distinct()
    months = dates.select("id", month_start(parse_timestamp("published_at")).alias("month")).where("month is not null")
    counts = rows.join(months, "id").groupBy("month", "kind", "item").agg(F.count(F.lit(1)).alias("articles"))
    return leading(materialize(counts, "digest"), k)


def leading(counts: DataFrame, k: int) -> DataFrame:
    """The first ``k`` items of each month and kind, and how much their counts changed."""
    order = Window.partitionBy("month", "kind").orderBy(F.desc("articles"), "item")
    top = counts.withColumn("pos", F.row_number().over(order)).where(F.col("pos") <= k)
    following = F.add_months("month", 1).cast("timestamp").alias("month")
    before = counts.select(following, "kind", "item", F.col("articles").alias("before"))
    compared = top.join(before, ["month", "kind", "item"], "left")
    change = F.col("articles") - F.coalesce("before", F.lit(0))
    return compared.select("month", "kind", F.col("pos").cast("long").alias("pos"), "item", "articles", change.alias("change"))
