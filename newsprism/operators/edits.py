"""Versions of articles: what was edited, and from when to when each version was current."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsprism.operators.topics import with_topic
from newsprism.session import materialize

# Columns that tell when a line landed, not what it says.
LANDING_COLUMNS = ("batch_id", "line_no", "landed_at")
TEXT_COLUMNS = ("title", "news_site", "summary", "published_at", "updated_at")
HISTORY_COLUMNS = ("id", "version", "valid_from", "valid_to", *TEXT_COLUMNS, "category")


@dataclass(frozen=True)
class EditHistory:
    """Saved versions, which later batches add to but never rewrite.

    ``versions`` has id, version, valid_from, the ``TEXT_COLUMNS`` and ``digest``,
    which stands for all that the version says; ``topics`` has id, version and category.
    """

    versions: DataFrame
    topics: DataFrame


def extend_history(saved: EditHistory | None, lines: DataFrame, lexicon: DataFrame) -> EditHistory:
    """The edit history after the landed ``lines``, all from later batches than those in ``saved``.

    A line starts a version where it differs from the id's line before it in any
    column but ``LANDING_COLUMNS``; NULL equals NULL, and lists are compared in
    order.  Lines are compared by their SHA-256, so of the saved versions only
    the digest of each id's last one meets the new lines, and any split of the
    batches gives the same history.  Topics are found for new versions only.
    """
    content = F.struct(*[c for c in lines.columns if c not in LANDING_COLUMNS])
    digest = F.unhex(F.sha2(F.to_json(content, {"ignoreNullFields": "false"}), 256)).alias("digest")
    landed = lines.select("id", "batch_id", "line_no", F.col("landed_at").alias("valid_from"), digest, *TEXT_COLUMNS)
    if saved is not None:
        last = saved.versions.groupBy("id").agg(F.max(F.struct("version", "valid_from", "digest")).alias("last"))
        landed = landed.unionByName(last.select("id", "last.*"), allowMissingColumns=True)
    else:
        landed = landed.withColumn("version", F.lit(None).cast("long"))
    order = Window.partitionBy("id").orderBy(F.col("batch_id").asc_nulls_first(), "line_no")
    before = landed.withColumns({"_before": F.lag("digest").over(order), "_place": F.row_number().over(order)})
    starts = before.where((F.col("_place") == 1) | (F.col("digest") != F.col("_before")))
    # The last version of the saved history comes first and gives the number from which the others count on.
    number = F.coalesce(F.first("version").over(order), F.lit(1)) + F.row_number().over(order) - 1
    new = starts.withColumn("_number", number.cast("long")).where("version is null").withColumn("version", F.col("_number"))
    versions = materialize(new.select("id", "version", "valid_from", "digest", *TEXT_COLUMNS), "versions")
    found = with_topic(versions.select(F.struct("id", "version").alias("id"), "summary"), lexicon)
    topics = materialize(found.select("id.id", "id.version", "category"), "version-topics")
    if saved is None:
        return EditHistory(versions, topics)
    return EditHistory(saved.versions.unionByName(versions), saved.topics.unionByName(topics))


def history_rows(history: EditHistory) -> DataFrame:
    """Every version with its topic and the period it was current: ``HISTORY_COLUMNS``."""
    following = F.lead("valid_from").over(Window.partitionBy("id").orderBy("version"))
    periods = history.versions.select("id", "version", following.alias("valid_to")).join(history.topics, ["id", "version"])
    return history.versions.join(periods, ["id", "version"]).select(*HISTORY_COLUMNS)
