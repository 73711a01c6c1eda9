"""Term tables far larger than usual give the right answers in every job that matches text."""

import os

import pytest
from pyspark.sql import functions as F

from newsprism.plans import article_jobs, reference_sql as ref, report_jobs
from tests.helpers import duck_rows, rows_of

ADDED = 21_000

JOBS = {
    "enriched_articles": (article_jobs.enriched_articles, ref.ENRICHED_ARTICLES),
    "classify_topic_phrase": (article_jobs.classify_topic_phrase, ref.CLASSIFY_TOPIC_PHRASE),
    "topic_scores": (article_jobs.topic_scores, ref.TOPIC_SCORES),
    "site_topic_mix": (report_jobs.site_topic_mix, ref.SITE_TOPIC_MIX),
    "trend_article_grain": (report_jobs.trend_article_grain, ref.TREND_ARTICLE_GRAIN),
    "keyword_frequency_top": (report_jobs.keyword_frequency_top, ref.KEYWORD_FREQUENCY_TOP),
    "entity_mentions_by_month": (report_jobs.entity_mentions_by_month, ref.ENTITY_MENTIONS_BY_MONTH),
    "entity_cooccurrence": (report_jobs.entity_cooccurrence, ref.ENTITY_COOCCURRENCE),
}


@pytest.fixture(scope="module")
def small_and_large(spark, data_root, tmp_path_factory):
    """The small tables, and the same with made-up terms added that no text holds."""
    small, large = f"{data_root}/sf0.001", str(tmp_path_factory.mktemp("large_terms"))
    made_up = spark.range(ADDED).select(F.concat(F.lit("qzxqzx"), "id").alias("term"))
    first = spark.read.parquet(f"{small}/topic_lexicon.parquet").select("category", "priority").first()
    added = {
        "topic_lexicon": {"category": F.lit(first["category"]), "priority": F.lit(first["priority"]), "keyword": F.col("term")},
        "gazetteer": {"phrase": F.concat_ws(" ", "term", "term"), "label": F.lit("ORG")},
        "word_classes": {"word": F.col("term"), "pos": F.lit("NOUN")},
    }
    for name, columns in added.items():
        table = spark.read.parquet(f"{small}/{name}.parquet")
        more = made_up.select(*[columns.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in table.schema])
        table.union(more).coalesce(1).toPandas().to_parquet(f"{large}/{name}.parquet", index=False)
    os.symlink(f"{small}/articles_raw.parquet", f"{large}/articles_raw.parquet")
    return small, large


@pytest.mark.parametrize("name", sorted(JOBS))
def test_terms_that_no_text_holds_change_nothing(spark, small_and_large, name):
    small, large = small_and_large
    job, sql = JOBS[name]
    _, want = duck_rows(small, sql)
    assert rows_of(job(spark, large)) == want


def test_model_with_large_tables(spark, small_and_large):
    small, large = small_and_large
    assert rows_of(article_jobs.annotate_with_model(spark, large)) == rows_of(article_jobs.annotate_with_model(spark, small))
