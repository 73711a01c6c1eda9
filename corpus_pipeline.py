"""Corpus pipeline: from raw documents to training shards, one table per stage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsprism.llm import stages
from newsprism.session import materialize
from newsprism.tables import read_table

STAGES = [
    ("quality_rules", stages.keep_good_documents),
    ("near_dedup", stages.keep_one_of_each_group),
    ("decontamination", stages.drop_benchmark_leaks),
    ("mixing", stages.sample_to_target_mix),
    ("sharding", stages.assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to the documents of a data folder; each result is written and read again by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
