"""Names and readers of the input tables.

A data folder holds one Parquet file (or folder) per table, named
``<table>.parquet``.  Readers return lazy DataFrames; Catalyst prunes columns
and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ARTICLES_RAW = "articles_raw"
FEED_PAGES = "feed_pages"
TOPIC_LEXICON = "topic_lexicon"
GAZETTEER = "gazetteer"
WORD_CLASSES = "word_classes"
PRIOR_DIMENSIONS = "prior_dimensions"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def articles_raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, ARTICLES_RAW)


def feed_pages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED_PAGES)


def topic_lexicon(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TOPIC_LEXICON)


def gazetteer(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, GAZETTEER)


def word_classes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, WORD_CLASSES)


def prior_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, PRIOR_DIMENSIONS)
