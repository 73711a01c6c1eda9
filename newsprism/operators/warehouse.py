"""Star schema: dimensions with dense surrogate keys, the keyed rows and the fact table.

Members are ordered by binary comparison with NULL first, so 'B' precedes 'a'
and NULL takes key 1; values are compared exactly.  A NULL member has a key but
never joins, so rows with a NULL author or site are absent from the fact.

Dimensions are written once they are numbered, so Spark knows their size and
broadcasts small ones to the star join.  The per-category and per-site measures
are computed as small aggregates joined back, not as windows over the fact: a
category can hold a large share of the fact rows, and a window would put all of
them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.operators.numbering import number_rows
from newsprism.session import materialize

DIMENSIONS = {
    "author": ("author_name", "author_id"),
    "site": ("news_site", "site_id"),
    "category": ("category", "category_id"),
}

FACT_COLUMNS = ("author_id", "site_id", "category_id", "author_count", "category_count", "site_count")


def distinct_members(rows: DataFrame, column: str) -> DataFrame:
    """Distinct values of one column, NULL as one member, as ``member``."""
    return rows.select(F.col(column).alias("member")).distinct()


def build_dimension(rows: DataFrame, column: str, key: str) -> DataFrame:
    """(column, key): distinct values numbered 1..n in binary order, NULL first."""
    members = rows.select(column).distinct()
    return number_rows(members, [F.col(column).asc_nulls_first()], key)


def build_dimensions(rows: DataFrame) -> dict[str, DataFrame]:
    """All three dimensions from one numbering pass.

    Members of the three columns are tagged with their dimension and numbered
    together in (dimension, member) order; each dimension's keys are then its
    positions minus the count of members before it, read from a three-row
    aggregate.
    """
    parts = [
        rows.select(F.lit(name).alias("dimension"), F.col(col).alias("member"))
        for name, (col, _key) in DIMENSIONS.items()
    ]
    members = parts[0].unionByName(parts[1]).unionByName(parts[2]).distinct()
    numbered = number_rows(members, [F.col("dimension").asc(), F.col("member").asc_nulls_first()], "_pos")
    starts = {r["dimension"]: r["start"] for r in numbered.groupBy("dimension").agg(F.min("_pos").alias("start")).collect()}
    dims = {}
    for name, (col, key) in DIMENSIONS.items():
        offset = starts.get(name, 1) - 1
        dims[name] = numbered.where(F.col("dimension") == name).select(
            F.col("member").alias(col), (F.col("_pos") - F.lit(offset)).cast("long").alias(key)
        )
    return dims


def star_join(enriched: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """(id, author_id, site_id, category_id) per enriched row whose three values match.

    Inner equi-joins: NULL values match nothing, so such rows are dropped.
    """
    out = enriched.select("id", "author_name", "news_site", "category")
    for name, (col, key) in DIMENSIONS.items():
        out = out.join(dims[name], col, "inner")
    return out.select("id", "author_id", "site_id", "category_id")


def dimension_join(enriched: DataFrame, dim: DataFrame, column: str, key: str) -> DataFrame:
    """(id, author_name, member, member_id) for rows whose value has a non-NULL match."""
    joined = enriched.select("id", "author_name", column).join(dim, column, "inner")
    return joined.select("id", "author_name", F.col(column).alias("member"), F.col(key).alias("member_id"))


def fact_groups(keyed: DataFrame) -> DataFrame:
    """(author_id, site_id, category_id, author_count): keyed rows counted per key triple."""
    return keyed.groupBy("author_id", "site_id", "category_id").agg(F.count(F.lit(1)).alias("author_count"))


def fact_articles(keyed: DataFrame, totals: str = "groups") -> DataFrame:
    """The fact table.

    With ``totals="groups"`` the category and site measures count fact rows
    sharing the category or site; with ``totals="rows"`` they sum author_count,
    i.e. count the keyed rows of that category or site.  The groups are written
    once, since the fact reads them three times.
    """
    if totals not in ("groups", "rows"):
        raise ValueError("totals must be 'groups' or 'rows'")
    out = groups = materialize(fact_groups(keyed), "fact-groups")
    measure = F.count(F.lit(1)) if totals == "groups" else F.sum("author_count")
    for key, count in (("category_id", "category_count"), ("site_id", "site_count")):
        out = out.join(groups.groupBy(key).agg(measure.alias(count)), key)
    return out.select(*[F.col(c).cast("long").alias(c) for c in FACT_COLUMNS])


def extend_dimension(prior: DataFrame, current_members: DataFrame, dimension: str) -> DataFrame:
    """Prior members of one dimension plus new members numbered after the prior maximum.

    ``prior`` holds (member, member_id); ``current_members`` holds ``member``.
    Members are compared exactly with NULL equal to NULL; new members are
    ranked in binary order with NULL first.
    """
    prior_d = prior.select("member", "member_id")
    new = current_members.select("member").distinct().join(
        prior_d.select("member"), prior_d["member"].eqNullSafe(current_members["member"]), "left_anti"
    )
    base = prior_d.agg(F.max("member_id")).first()[0] or 0
    ranked = number_rows(new, [F.col("member").asc_nulls_first()], "_rank")
    added = ranked.select("member", (F.lit(base) + F.col("_rank")).cast("long").alias("member_id"))
    return prior_d.unionByName(added).select(F.lit(dimension).alias("dimension"), "member", "member_id")


def upsert_dimensions(prior_dimensions: DataFrame, enriched: DataFrame) -> DataFrame:
    """Extend saved dimensions with the members of the enriched rows."""
    parts = []
    for name, (col, _key) in DIMENSIONS.items():
        prior = prior_dimensions.where(F.col("dimension") == name).select("member", "member_id").distinct()
        current = enriched.select(F.col(col).alias("member"))
        parts.append(extend_dimension(prior, current, name))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
