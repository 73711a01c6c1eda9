"""Stretches of a feed that no saved response delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.sources.feed_pages import usable_pages

# Positions that one task sorts at a time when it joins overlapping responses.
BLOCK_POSITIONS = 1_000_000


def feed_gaps(pages: DataFrame) -> DataFrame:
    """(feed, first_position, last_position, missing): what is left to request, from position 0 to the last one ever asked for.

    A usable response covers as many positions from its offset as it has results,
    whatever they hold.  Responses are joined to unbroken stretches within blocks
    of positions first, and those of all blocks then, so a long feed is not sorted
    in one task and no row stands for a single position.
    """
    delivered = usable_pages(pages).select("feed", F.col("request_offset").cast("long").alias("first"), F.size("results").cast("long").alias("n"))
    delivered = delivered.where("n > 0").select("feed", "first", (F.col("first") + F.col("n") - 1).alias("last"))
    blocks = merged(delivered.withColumn("block", F.floor(F.col("first") / BLOCK_POSITIONS)), "feed", "block")
    stretches = merged(blocks.drop("block"), "feed")
    end = pages.groupBy("feed").agg(F.max(F.col("request_offset") + F.col("request_limit") - 1).cast("long").alias("end"))
    # The end of the scanned range closes the last gap.
    edges = stretches.unionByName(end.select("feed", (F.col("end") + 1).alias("first"), (F.col("end") + 1).alias("last")))
    reached = F.coalesce(F.max("last").over(_before("feed")), F.lit(-1).cast("long"))
    gaps = edges.join(end, "feed").withColumn("first_position", reached + 1)
    gaps = gaps.withColumn("last_position", F.least(F.col("first") - 1, "end")).where("first_position <= last_position")
    return gaps.select("feed", "first_position", "last_position", (F.col("last_position") - F.col("first_position") + 1).alias("missing"))


def merged(intervals: DataFrame, *by: str) -> DataFrame:
    """Intervals (``first``, ``last``, both inclusive) with those that overlap or touch made one, within each group."""
    starts = F.coalesce(F.col("first") > F.max("last").over(_before(*by)) + 1, F.lit(True))
    marked = intervals.withColumn("_starts", starts.cast("int"))
    numbered = marked.withColumn("_stretch", F.sum("_starts").over(Window.partitionBy(*by).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*by, "_stretch").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("_stretch")


def _before(*by: str | Column):
    return Window.partitionBy(*by).orderBy("first", "last").rowsBetween(Window.unboundedPreceding, -1)
