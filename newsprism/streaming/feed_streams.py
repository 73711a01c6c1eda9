"""Streams of feed responses: into the raw zone, or followed record by record.

Pages are read from a landing folder in landing order (the order they were
fetched).  Each page's records are typed as in the batch ingest; a record is
landed only if its id was not landed by an earlier record in feed order
(fetched_at, page_id, position).  Each micro-batch lands as JSON Lines in a
folder of its own, which it replaces if it is run again.

Following a feed hands on every record of every response, without removing
repeats, in the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from newsprism.sinks.raw_zone import write_jsonl
from newsprism.sources import feed_pages as fp
from newsprism.sources import live_feed
from newsprism.streaming.first_seen import new_records


def landed_pages(spark: SparkSession, landing: str, schema: StructType, files_per_trigger: int = 4) -> DataFrame:
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)


def start_raw_zone_ingest(
    spark: SparkSession,
    landing: str,
    raw_zone: str,
    checkpoint: str,
    schema: StructType,
    feed: str = "articles",
    available_now: bool = True,
    files_per_trigger: int = 4,
) -> StreamingQuery:
    pages = landed_pages(spark, landing, schema, files_per_trigger)

    def land(batch: DataFrame, epoch: int) -> None:
        records = fp.feed_records(batch, (feed,)).select("fetched_at", "page_id", "pos", *fp.RAW_ZONE_COLUMNS)
        new = new_records(records, epoch, f"{checkpoint}/seen", "id", ("fetched_at", "page_id", "pos"))
        write_jsonl(new.select(*fp.RAW_ZONE_COLUMNS), f"{raw_zone}/batch={epoch}")

    writer = pages.writeStream.foreachBatch(land).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def start_following(records: DataFrame, output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write a stream of records as Parquet, each exactly once, however often the stream is stopped.

    The read position is saved in ``checkpoint``.  A stop after a micro-batch was
    written but before that was recorded runs it again, and replaces its folder.
    """

    def hand_on(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(f"{output}/batch={epoch}")

    writer = records.writeStream.foreachBatch(hand_on).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def followed_responses(spark: SparkSession, landing: str, schema: StructType, files_per_trigger: int = 4) -> DataFrame:
    """Stream of the records of all usable responses that land in a folder, from all feeds."""
    records = fp.unnest_results(landed_pages(spark, landing, schema, files_per_trigger))
    return records.select("page_id", "feed", "pos", "source_pos", *fp.RECORD_COLUMNS)


def followed_feed(spark: SparkSession, **options: str) -> DataFrame:
    """Stream of the records that a live feed adds; options as in :mod:`newsprism.sources.live_feed`."""
    live_feed.register(spark)
    return spark.readStream.format("newsfeed").options(**options).load()


def read_followed(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """The records handed on so far."""
    return spark.read.schema(schema).parquet(output).select(*schema.names)
