"""History jobs: archive enriched rows by publication year and read years back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.operators.enrich import ARTICLE_INPUTS, enrich_articles
from newsprism.plans import inputs
from newsprism.session import run_folder
from newsprism.sinks.history import history_rows, read_history, write_history


def history_archive_by_year(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Write history over a whole folder, replacing it, and read it back."""
    inputs.start(spark)
    path = path or run_folder(spark, "history")
    write_history(history_rows(inputs.enriched(spark, folder)), path, replace="all")
    return read_history(spark, path)


def history_year_read(spark: SparkSession, folder: str, years: list[int | None] | None = None) -> DataFrame:
    """Archive history, then read only the selected year folders."""
    inputs.start(spark)
    path = run_folder(spark, "history")
    write_history(history_rows(inputs.enriched(spark, folder)), path, replace="all")
    return read_history(spark, path, years if years is not None else [2024])


def lower_median_batch(raw: DataFrame) -> int:
    """Lower median of the distinct batch ids."""
    batches = raw.select("batch_id").distinct()
    return batches.agg(F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY batch_id)")).first()[0]


def history_dynamic_overwrite(spark: SparkSession, folder: str, first_batch: int | None = None) -> DataFrame:
    """Archive earlier batches, then overwrite only the years present in later batches."""
    inputs.start(spark)
    raw = inputs.raw_lines(spark, folder)
    terms = inputs.terms(spark, folder)
    split = first_batch if first_batch is not None else lower_median_batch(raw)
    path = run_folder(spark, "history")
    older = enrich_articles(inputs.articles_by_id(raw.where(F.col("batch_id") < split), *ARTICLE_INPUTS), terms)
    write_history(history_rows(older), path, replace="all")
    newer = enrich_articles(inputs.articles_by_id(raw.where(F.col("batch_id") >= split), *ARTICLE_INPUTS), terms)
    write_history(history_rows(newer), path, replace="years")
    return read_history(spark, path)
