"""Sinks: JSON Lines round trip, catalog types, JDBC save modes, run replacement, empty batches."""

import pytest
from pyspark.sql import functions as F

from newsprism.plans import warehouse_jobs
from newsprism import tables
from tests.helpers import rows_of


def test_fact_run_replacement_keeps_one_copy(spark, data_root):
    folder = f"{data_root}/sf0.001"
    got = warehouse_jobs.fact_load_with_run_id(spark, folder)
    fact = warehouse_jobs.fact_articles(spark, folder)
    assert got.count() == fact.count()
    assert rows_of(got.drop("run_id")) == rows_of(fact)


def test_dimension_sink_keeps_null_members(spark, data_root):
    got = warehouse_jobs.jdbc_dimension_sink(spark, f"{data_root}/sf0.001")
    nulls = {r["dimension"]: r["member_id"] for r in got.where(F.col("member").isNull()).collect()}
    assert nulls.get("author") == 1 and nulls.get("site") == 1


def test_dimension_upsert_keeps_prior_keys(spark, data_root):
    folder = f"{data_root}/sf0.01"
    got = warehouse_jobs.dimension_upsert(spark, folder)
    prior = tables.prior_dimensions(spark, folder).distinct()
    assert prior.exceptAll(got).count() == 0
    keys = got.groupBy("dimension").agg(F.count("*").alias("n"), F.max("member_id").alias("mx"), F.countDistinct("member_id").alias("d"))
    for r in keys.collect():
        assert r["n"] == r["mx"] == r["d"]
    again = warehouse_jobs.dimension_upsert(spark, folder)
    assert rows_of(again) == rows_of(got)
