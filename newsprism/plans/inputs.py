"""Shared inputs of the article jobs: first lines per article and prepared term tables."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from newsprism import tables
from newsprism.operators.dedup import dedup_keep_first, keep_first
from newsprism.operators.enrich import ARTICLE_INPUTS, ENRICHED_COLUMNS, enrich_articles
from newsprism.operators.terms import TermTables
from newsprism.session import materialize, remove_at_exit, run_folder, use_utc

BUCKET_LINES = 50_000
# Spark's own limit for a table.
MOST_BUCKETS = 100_000


def start(spark: SparkSession) -> None:
    use_utc(spark)


def raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    return tables.articles_raw(spark, folder)


def articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article set: first landed line per id."""
    return dedup_keep_first(raw_lines(spark, folder))


def written_articles(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Columns of the article set, written once for jobs that read it several times, as matching its texts does."""
    return materialize(articles(spark, folder).select(*columns), "articles")


def articles_by_id(lines: DataFrame, *columns: str) -> DataFrame:
    """Columns of the article set of some landed lines, written in buckets of ``id``.

    What the texts hold is counted and joined back by ``id``, which then shuffles
    neither texts nor tokens.  More lines make more buckets, not larger ones, and
    as many tasks choose the first lines and write them, so that what a task sorts
    does not grow with the input.
    """
    spark = lines.sparkSession
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    # A multiple of the partitions, so that each task writes buckets of its own.
    times = min(math.ceil(lines.count() / (partitions * BUCKET_LINES)), MOST_BUCKETS // partitions)
    buckets = partitions * max(times, 1)
    path = run_folder(spark, "articles")
    name = f"articles_{path.rsplit('-', 1)[-1]}"
    rows = dedup_keep_first(lines).select(*columns)
    spark.conf.set("spark.sql.shuffle.partitions", buckets)
    try:
        rows.write.option("path", path).option("compression", "zstd").bucketBy(buckets, "id").saveAsTable(name)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
    remove_at_exit(spark, path)
    return spark.table(name)


def texts(spark: SparkSession, folder: str) -> DataFrame:
    return written_articles(spark, folder, "id", "summary")


def first_lines_with_socials(spark: SparkSession, folder: str) -> DataFrame:
    """First landed line per id with author entries unchanged (social links kept)."""
    raw = raw_lines(spark, folder)
    return keep_first(raw.select("id", "authors", "batch_id", "line_no"))


def terms(spark: SparkSession, folder: str) -> TermTables:
    """The term tables of a folder; a job reads those that it matches with."""
    return TermTables(tables.topic_lexicon(spark, folder), tables.gazetteer(spark, folder), tables.word_classes(spark, folder))


def enriched(spark: SparkSession, folder: str, *columns: str, keep_authorless: bool = False) -> DataFrame:
    """The enriched rows, or some of their columns: then no others of the articles are shuffled and written."""
    wanted = columns or ENRICHED_COLUMNS
    read = [c for c in ARTICLE_INPUTS if c in ("id", "summary", "authors", *wanted)]
    rows = enrich_articles(articles_by_id(raw_lines(spark, folder), *read), terms(spark, folder), keep_authorless=keep_authorless)
    return rows.select(*wanted)
