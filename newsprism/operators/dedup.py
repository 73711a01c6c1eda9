"""Choosing one line per article id.

Both choices are one shuffle on the key.  Keep-first filters on ``row_number``
over the key, which Catalyst turns into a partial ``WindowGroupLimit`` before
the exchange: every map task forwards at most one line per id, so an id that
repeats across a third of the input does not land whole in one task.  The
output stays hash-partitioned by id, which later per-article steps reuse.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.time import parse_timestamp

FEED_ORDER = ("batch_id", "line_no")

ARTICLE_COLUMNS = (
    "id",
    "title",
    "url",
    "image_url",
    "news_site",
    "summary",
    "published_at",
    "updated_at",
    "featured",
    "authors",
    "type",
    "batch_id",
    "line_no",
)

AUTHOR_NAMES_TYPE = "array<struct<name:string>>"


def author_names_only(authors: Column | str) -> Column:
    """Keep only the name of each author entry, in order; NULL entries stay NULL."""
    a = F.col(authors) if isinstance(authors, str) else authors
    return F.transform(
        a,
        lambda e: F.when(e.isNull(), F.lit(None).cast("struct<name:string>")).otherwise(
            F.struct(e["name"].alias("name"))
        ),
    )


def keep_first(df: DataFrame, key: Sequence[str] = ("id",), order: Sequence[str] = FEED_ORDER) -> DataFrame:
    """One row per key: the row that comes first in ``order``.

    NULL keys form one group.  Rows tied in ``order`` must be identical for the
    choice to be unique, which holds for exact copies of landed lines.
    """
    w = Window.partitionBy(*key).orderBy(*[F.col(c).asc_nulls_last() for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def dedup_keep_first(raw: DataFrame) -> DataFrame:
    """The article set: first landed line per id in feed order (batch_id, line_no).

    Later edited versions never replace the first.  Columns are copied
    unchanged, except that author entries keep only their name; the rest of the
    entries is dropped before the lines are shuffled.
    """
    lines = raw.select(*ARTICLE_COLUMNS).withColumn("authors", author_names_only("authors"))
    return keep_first(lines, ("id",), FEED_ORDER)


def latest_version_order(df: DataFrame) -> list[Column]:
    """Sort keys, latest first: updated instant (NULL lowest), then later landing."""
    ts = parse_timestamp("updated_at")
    return [
        ts.isNotNull().desc(),
        ts.desc(),
        F.col("batch_id").desc(),
        F.col("line_no").desc(),
    ]


def keep_latest(lines: DataFrame) -> DataFrame:
    """One row per id: the most recently updated line, ties to the later landing."""
    w = Window.partitionBy("id").orderBy(*latest_version_order(lines))
    return lines.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def _version(alias: str) -> Column:
    """Sortable version of a line: updated instant (NULL lowest), then landing order."""
    ts = parse_timestamp(F.col(f"{alias}.updated_at"))
    return F.struct(
        ts.isNotNull().alias("has_ts"),
        F.coalesce(ts, F.lit(0).cast("timestamp")).alias("ts"),
        F.col(f"{alias}.batch_id").alias("batch_id"),
        F.col(f"{alias}.line_no").alias("line_no"),
    )


def merge_latest(current: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Upsert landed lines into a current-articles table, keeping the latest version per id.

    The incoming lines are first reduced to their latest version per id (a
    shuffle of the incoming lines only); they are then full-outer-joined with
    the current table on id (NULL equal to NULL) and the later version wins.
    Stored bucketed by id, the current table joins without being shuffled.
    The choice is a maximum under a total order, so merging batches one by one
    in any split gives the same table as merging them at once, and merging the
    same batch twice changes nothing.
    """
    lines = incoming.select(*ARTICLE_COLUMNS).withColumn("authors", author_names_only("authors"))
    newest = keep_latest(lines)
    if current is None:
        return newest
    has_id = F.col("id").isNotNull()
    cur = current.where(has_id).select(*ARTICLE_COLUMNS, F.lit(True).alias("_in")).alias("cur")
    new = newest.where(has_id).select(*ARTICLE_COLUMNS, F.lit(True).alias("_in")).alias("new")
    joined = cur.join(new, F.col("cur.id") == F.col("new.id"), "full_outer")
    take_new = F.col("cur._in").isNull() | (F.col("new._in").isNotNull() & (_version("new") >= _version("cur")))
    merged = joined.select(
        *[F.when(take_new, F.col(f"new.{c}")).otherwise(F.col(f"cur.{c}")).alias(c) for c in ARTICLE_COLUMNS]
    )
    # NULL ids are one key; their few lines are merged apart from the id join.
    without_id = keep_latest(current.where(~has_id).select(*ARTICLE_COLUMNS).unionByName(newest.where(~has_id)))
    return merged.unionByName(without_id)


def duplicate_id_report(raw: DataFrame) -> DataFrame:
    """Ids landed more than once, with lines, versions, batch range and exact copies."""
    per_line = raw.groupBy("id", "batch_id", "line_no").agg(F.count(F.lit(1)).alias("n"))
    lines = per_line.groupBy("id").agg(
        F.sum("n").alias("lines"),
        F.min("batch_id").alias("first_batch"),
        F.max("batch_id").alias("last_batch"),
        (F.sum("n") - F.count(F.lit(1))).alias("copies"),
    )
    versions = (
        raw.select("id", "updated_at")
        .distinct()
        .groupBy("id")
        .agg(F.count(F.lit(1)).alias("versions"))
    )
    return (
        lines.where(F.col("lines") > 1)
        .join(versions, "id")
        .select(
            "id",
            F.col("lines").cast("bigint").alias("lines"),
            F.col("versions").cast("bigint").alias("versions"),
            "first_batch",
            "last_batch",
            F.col("copies").cast("bigint").alias("copies"),
        )
    )
