"""Streams over landed article lines: incremental history and the calendar-month trend.

Both read a landing folder of Parquet files with the articles_raw columns, in
landing order, and keep only each id's first line (see :mod:`first_seen`).

* :func:`start_incremental_history` enriches each new article once and
  adds it to Parquet history, in a folder per micro-batch and year; a
  replayed micro-batch replaces its own folder only.
* :func:`start_trend` keeps the calendar-month topic trend.  Each micro-batch
  adds its new articles' counts to the previous totals and writes the whole
  (small) table as the version of that micro-batch; a replayed micro-batch
  rewrites the same version, so restarts neither lose nor double counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from newsprism.functions.time import month_start, parse_timestamp
from newsprism.operators.dedup import FEED_ORDER, author_names_only
from newsprism.operators.enrich import ARTICLE_INPUTS, enrich_articles
from newsprism.operators.terms import TermTables
from newsprism.operators.topics import with_topic
from newsprism.session import materialize, path_exists
from newsprism.sinks.history import history_rows, write_history
from newsprism.streaming.first_seen import new_records

ARTICLE_LINE_COLUMNS = (
    "id", "title", "url", "image_url", "news_site", "summary", "published_at", "updated_at",
    "featured", "authors", "type", "batch_id", "line_no",
)


def landed_lines(spark: SparkSession, landing: str, schema: StructType, files_per_trigger: int = 16) -> DataFrame:
    """Stream of landed lines, oldest files first, ``files_per_trigger`` files per micro-batch."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing)
    )


def new_articles(batch: DataFrame, epoch: int, seen: str) -> DataFrame:
    """Each id's first line in feed order, unless an earlier micro-batch had the id."""
    lines = batch.select(*ARTICLE_LINE_COLUMNS).withColumn("authors", author_names_only("authors"))
    return new_records(lines, epoch, seen, "id", FEED_ORDER)


def start_incremental_history(
    spark: SparkSession,
    landing: str,
    history: str,
    checkpoint: str,
    terms: TermTables,
    schema: StructType,
    available_now: bool = True,
    files_per_trigger: int = 16,
) -> StreamingQuery:
    """Enrich each new article once and add its rows to history, partitioned by micro-batch and year."""
    lines = landed_lines(spark, landing, schema, files_per_trigger)

    def add(batch: DataFrame, epoch: int) -> None:
        # Matching the texts reads the articles several times.
        articles = materialize(new_articles(batch, epoch, f"{checkpoint}/seen").select(*ARTICLE_INPUTS), "articles")
        write_history(history_rows(enrich_articles(articles, terms)), f"{history}/batch={epoch}", replace="all")

    writer = lines.writeStream.foreachBatch(add).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _merge_counts(previous: DataFrame | None, delta: DataFrame) -> DataFrame:
    if previous is None:
        return delta
    both = previous.unionByName(delta)
    return both.groupBy("month", "category").agg(F.sum("n").cast("long").alias("n"))


def latest_trend_version(spark: SparkSession, trend: str, before: int | None = None) -> int | None:
    """Largest committed micro-batch version of the trend table (optionally below ``before``)."""
    if not path_exists(spark, trend):
        return None
    versions = spark.read.parquet(trend)
    if before is not None:
        versions = versions.where(F.col("version") < before)
    return versions.agg(F.max("version")).first()[0]


def read_trend(spark: SparkSession, trend: str) -> DataFrame:
    """The trend table as of the last micro-batch: (month, category, n)."""
    latest = latest_trend_version(spark, trend)
    df = spark.read.parquet(trend)
    if latest is None:
        return df.select("month", "category", "n").limit(0)
    return df.where(F.col("version") == latest).select("month", "category", "n")


def start_trend(
    spark: SparkSession,
    landing: str,
    trend: str,
    checkpoint: str,
    terms: TermTables,
    schema: StructType,
    available_now: bool = True,
    files_per_trigger: int = 16,
) -> StreamingQuery:
    """Maintain (month, category, n) over each id's first line as lines land."""
    lines = landed_lines(spark, landing, schema, files_per_trigger)

    def merge(batch: DataFrame, epoch: int) -> None:
        articles = new_articles(batch, epoch, f"{checkpoint}/seen").select("id", "summary", "published_at", "authors")
        rows = with_topic(materialize(articles, "articles"), terms.lexicon).select(
            month_start(parse_timestamp("published_at")).alias("month"), "category", F.explode("authors")
        )
        delta = rows.groupBy("month", "category").agg(F.count(F.lit(1)).alias("n"))
        prior = latest_trend_version(spark, trend, before=epoch)
        previous = None
        if prior is not None:
            previous = spark.read.parquet(trend).where(F.col("version") == prior).select("month", "category", "n")
        merged = _merge_counts(previous, delta).withColumn("version", F.lit(epoch).cast("long"))
        (
            merged.repartition(1)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("version")
            .parquet(trend)
        )

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
