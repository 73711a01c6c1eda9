"""Stages of a corpus pipeline: each takes (spark, docs, folder) and returns a table of documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.llm import decontamination, mixing, near_dedup, quality, sharding
from newsprism.llm.jobs import SHARDS, text_bytes
from newsprism.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that break the quality rules or come from a host whose documents mostly do."""
    return quality.keep_good(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near copies, that with the smallest doc_id."""
    return near_dedup.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return decontamination.drop_contaminated(docs, read_table(spark, folder, "benchmark"))


def sample_to_target_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Sample documents so that sources, languages and topics get their target shares."""
    return mixing.sample_to_targets(docs, read_table(spark, folder, "topic_lexicon"))


def assign_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the shard of each document and its place there, laid out by a hash of the text."""
    return sharding.add_shards(docs, SHARDS, text_bytes(), [F.xxhash64("text"), F.col("doc_id")])
