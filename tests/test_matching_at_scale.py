"""Matching texts with terms moves the terms found in them, not every token of every text."""

from pyspark.sql import DataFrame

from newsprism.operators import suggestions, topics
from newsprism.operators.enrich import ARTICLE_INPUTS, enrich_articles
from newsprism.plans import history_jobs, inputs, report_jobs
from tests.helpers import rows_of

TEXTS = [(1, "A mission to Mars. Another Mission!"), (2, "Commission talks"), (3, None), (4, " "), (5, "Rain")]
LEXICON = [("space", 1, "mission"), ("space", 1, "Mission"), ("weather", 2, "rain")]


def tables(spark) -> tuple[DataFrame, DataFrame]:
    return spark.createDataFrame(TEXTS, "id long, summary string"), spark.createDataFrame(LEXICON, "category string, priority int, keyword string")


def test_tokens_are_not_shuffled_to_find_topics(spark):
    articles, lexicon = tables(spark)
    hits = topics.category_hits(articles, lexicon)
    assert rows_of(hits) == [(1, "space", 4), (2, "space", 2), (5, "weather", 1)]
    keyword_tokens = topics.tokens_with_keywords(articles, lexicon)
    assert keyword_tokens.inputFiles() and rows_of(keyword_tokens) == [("commission", "mission"), ("mission", "mission"), ("rain", "rain")]


def test_tokens_are_lower_cased_once(spark):
    hits = topics.category_hits(*tables(spark))
    assert "isnotnull(lower(token" not in hits._jdf.queryExecution().optimizedPlan().toString()


def test_texts_do_not_pass_the_join_for_topics(spark):
    articles, lexicon = tables(spark)
    found = topics.with_topic(articles, lexicon).select("id", "category")
    assert "summary" not in found._jdf.queryExecution().optimizedPlan().toString().split("LeftOuter")[0]
    assert rows_of(found) == [(1, "space"), (2, "space"), (3, ""), (4, "space"), (5, "weather")]


def test_suggested_words_count_once_per_article(spark):
    articles = spark.createDataFrame([(1, "mission orbit Orbit"), (2, "mission orbit"), (3, "rain wet"), (4, "dry")], "id long, summary string")
    found = suggestions.lexicon_suggestions(articles, tables(spark)[1]).select("category", "word", "articles", "all_articles")
    assert rows_of(found) == [("space", "orbit", 2, 2), ("weather", "wet", 1, 1)]


# Made-up landed lines: a second version, an article without an id, and one without authors.
LINES = [(1, "A mission by Acme", 0), (1, "Rain", 1), (None, "Rain", 2), (2, "Wet talks", 3), (3, None, 4)]


def landed(spark, folder) -> str:
    authors = "CASE WHEN line_no <> 3 THEN array(named_struct('name', 'Ann')) END AS authors"
    texts = [f"'x' AS {c}" for c in ("title", "url", "image_url", "news_site", "updated_at", "type")]
    lines = spark.createDataFrame(LINES, "id long, summary string, line_no int")
    lines = lines.selectExpr("*", *texts, "'2024-05-01T00:00:00Z' AS published_at", "false AS featured", authors, "line_no AS batch_id")
    lines.write.parquet(f"{folder}/articles_raw.parquet")
    tables(spark)[1].write.parquet(f"{folder}/topic_lexicon.parquet")
    spark.createDataFrame([("Acme", "ORG")], "phrase string, label string").write.parquet(f"{folder}/gazetteer.parquet")
    spark.createDataFrame([("talks", "NOUN")], "word string, pos string").write.parquet(f"{folder}/word_classes.parquet")
    return str(folder)


def shuffles_by_id(table: DataFrame) -> int:
    return table._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning(id#")


def test_enriching_does_not_shuffle_texts_again(spark, tmp_path):
    enriched = inputs.enriched(spark, landed(spark, tmp_path))
    assert shuffles_by_id(enriched) <= 1  # the spans of so small a table, without their texts
    assert shuffles_by_id(enriched) < shuffles_by_id(enrich_articles(inputs.written_articles(spark, str(tmp_path), *ARTICLE_INPUTS), inputs.terms(spark, str(tmp_path))))
    found = enriched.select("id", "entity_company", "key_words", "category").collect()
    assert {tuple(r) for r in found} == {(1, "Acme", "None", "space"), (None, "None", "None", "space"), (3, "None", "None", "")}


def test_topics_of_sites_are_found_without_shuffling_texts_again(spark, tmp_path):
    assert shuffles_by_id(report_jobs.site_topic_mix(spark, landed(spark, tmp_path))) == 0


def test_more_lines_make_more_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inputs, "BUCKET_LINES", 0.25)
    folder, before = landed(spark, tmp_path), {t.name for t in spark.catalog.listTables()}
    assert inputs.articles_by_id(inputs.raw_lines(spark, folder), "id", "summary").count() == 4
    (name,) = {t.name for t in spark.catalog.listTables()} - before
    told = {r["col_name"]: r["data_type"] for r in spark.sql(f"DESCRIBE EXTENDED {name}").collect()}
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert int(told["Num Buckets"]) == partitions * -(-len(LINES) * 4 // partitions)


def test_more_lines_are_written_by_more_tasks(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(inputs, "BUCKET_LINES", 0.25)
    partitions = spark.conf.get("spark.sql.shuffle.partitions")
    coalesce = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(coalesce, "false")
    try:
        files = inputs.articles_by_id(inputs.raw_lines(spark, landed(spark, tmp_path)), "id", "summary").inputFiles()
    finally:
        spark.conf.unset(coalesce)
    assert max(int(f.rsplit("/part-", 1)[1].split("-")[0]) for f in files) >= int(partitions)
    assert spark.conf.get("spark.sql.shuffle.partitions") == partitions


def test_author_links_are_dropped_before_first_lines_are_chosen(spark, tmp_path):
    plan = inputs.articles(spark, landed(spark, tmp_path))._jdf.queryExecution().optimizedPlan().toString()
    assert "transform(authors" in plan.split("Window")[-1]


def test_a_trend_writes_only_the_columns_it_reads(spark, tmp_path):
    folder, before = landed(spark, tmp_path), {t.name for t in spark.catalog.listTables()}
    trend = report_jobs.trend_month_of_year(spark, folder)
    (name,) = {t.name for t in spark.catalog.listTables()} - before
    assert set(spark.table(name).columns) == {"id", "summary", "published_at", "authors"}
    assert rows_of(trend) == [(5, "", 1), (5, "space", 2)]


def test_history_keeps_later_batches_of_a_year(spark, tmp_path):
    history = history_jobs.history_dynamic_overwrite(spark, landed(spark, tmp_path), first_batch=2)
    assert {r["id"] for r in history.collect()} == {None, 3}
