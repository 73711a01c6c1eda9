"""Author lists: one row per entry, names, and distinct-name strings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.functions.text import join_distinct


def explode_authors(articles: DataFrame, keep_authorless: bool = False) -> DataFrame:
    """One row per author entry with its 0-based position ``author_pos`` and the entry ``author``.

    NULL or empty lists give no row unless ``keep_authorless`` is set, in which
    case they give one row with a NULL entry and NULL position.
    """
    gen = F.posexplode_outer if keep_authorless else F.posexplode
    cols = [c for c in articles.columns if c != "authors"]
    return articles.select(*cols, gen("authors").alias("author_pos", "author"))


def author_entries(articles_with_socials: DataFrame) -> DataFrame:
    """Author entries with their social links: id, author_pos, author_name, x, linkedin."""
    rows = explode_authors(articles_with_socials.select("id", "authors"))
    return rows.select(
        "id",
        F.col("author_pos").cast("int").alias("author_pos"),
        F.col("author")["name"].alias("author_name"),
        F.col("author")["socials"]["x"].alias("x"),
        F.col("author")["socials"]["linkedin"].alias("linkedin"),
    )


def author_name(articles: DataFrame) -> DataFrame:
    """id and author_name for every author entry; a NULL entry gives a NULL name."""
    return explode_authors(articles.select("id", "authors")).select(
        "id", F.col("author")["name"].alias("author_name")
    )


def author_names_joined(articles: DataFrame) -> DataFrame:
    """Distinct non-NULL names of each article's list, sorted and joined, with their count."""
    names = F.filter(F.transform("authors", lambda a: a["name"]), lambda n: n.isNotNull())
    distinct = F.array_distinct(F.coalesce(names, F.array().cast("array<string>")))
    return articles.select(
        "id",
        join_distinct(distinct).alias("author_names"),
        F.size(distinct).cast("int").alias("n_names"),
    )
