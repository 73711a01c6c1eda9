"""Article-level jobs: deduplication, text enrichment, dates and quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.functions.text import tokens
from newsprism.functions.time import parse_timestamp
from newsprism.operators import authors, dedup, edits, entities, model, quality, topics
from newsprism.operators.enrich import annotate, fill_blanks
from newsprism.operators.entities import LOC, ORG, PERSON
from newsprism.plans import inputs
from newsprism.session import run_folder
from newsprism.sinks.quarantine import write_quarantine


def dedup_keep_first(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return inputs.articles(spark, folder)


def raw_zone_upsert_latest(spark: SparkSession, folder: str, splits: int = 2, buckets: int = 8) -> DataFrame:
    """Merge the landed lines, batch range by batch range, into a current-articles table.

    The table is a catalog table bucketed and sorted by id, rewritten as a new
    version after each merge; the last version is returned.  Splitting the
    input into ``splits`` batch ranges gives the same table as one merge.
    """
    inputs.start(spark)
    raw = inputs.raw_lines(spark, folder)
    bounds = raw.agg(F.min("batch_id"), F.max("batch_id")).first()
    if bounds[0] is None:
        return dedup.merge_latest(None, raw)
    lo, hi = bounds
    step = max(1, (hi - lo + splits) // splits)
    root = run_folder(spark, "current_articles")
    prefix = f"current_articles_{root.rsplit('-', 1)[-1]}"
    current = None
    for version, start_batch in enumerate(range(lo, hi + 1, step)):
        part = raw.where((F.col("batch_id") >= start_batch) & (F.col("batch_id") < start_batch + step))
        merged = dedup.merge_latest(current, part)
        name = f"{prefix}_v{version}"
        (
            merged.write.mode("overwrite")
            .option("path", f"{root}/v{version}")
            .bucketBy(buckets, "id")
            .sortBy("id")
            .saveAsTable(name)
        )
        current = spark.table(name)
    return current.select(*dedup.ARTICLE_COLUMNS)


def article_edit_history(spark: SparkSession, folder: str, splits: int = 2) -> DataFrame:
    """Every version of each article with the period it was current and its topic.

    The landed batches are added in ``splits`` ranges, each to the history saved after the last.
    """
    inputs.start(spark)
    raw, lexicon = inputs.raw_lines(spark, folder), inputs.terms(spark, folder).lexicon
    lo, hi = raw.agg(F.min("batch_id"), F.max("batch_id")).first()
    history, start = None, lo
    for i in range(splits if lo is not None else 1):
        end = None if lo is None else lo + (hi + 1 - lo) * (i + 1) // splits
        part = raw if end is None else raw.where((F.col("batch_id") >= start) & (F.col("batch_id") < end))
        history, start = edits.extend_history(history, part, lexicon), end
    return edits.history_rows(history)


def duplicate_id_report(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return dedup.duplicate_id_report(inputs.raw_lines(spark, folder))


def explode_authors(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return authors.author_entries(inputs.first_lines_with_socials(spark, folder))


def author_name(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return authors.author_name(inputs.articles(spark, folder))


def join_distinct(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return authors.author_names_joined(inputs.articles(spark, folder))


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    arts = inputs.articles(spark, folder)
    rows = arts.select("id", F.posexplode(tokens("summary")).alias("pos", "token"))
    return rows.select("id", F.col("pos").cast("int"), "token", F.lower("token").alias("token_lower"))


def topic_scores(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    arts = inputs.texts(spark, folder)
    return topics.topic_scores(arts, inputs.terms(spark, folder).lexicon)


def _classify_job(spark: SparkSession, folder: str, rule: str, default_label: str | None) -> DataFrame:
    inputs.start(spark)
    arts = inputs.texts(spark, folder)
    return topics.classify(arts, inputs.terms(spark, folder).lexicon, rule, default_label)


def classify_topic(spark: SparkSession, folder: str, default_label: str | None = None) -> DataFrame:
    return _classify_job(spark, folder, topics.SUBSTRING, default_label)


def classify_topic_phrase(spark: SparkSession, folder: str, default_label: str | None = None) -> DataFrame:
    return _classify_job(spark, folder, topics.PHRASE, default_label)


def lexicon_coverage(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    arts = inputs.texts(spark, folder)
    return topics.lexicon_coverage(arts, inputs.terms(spark, folder).lexicon)


def _entity_job(spark: SparkSession, folder: str, column: str, labels: tuple[str, ...]) -> DataFrame:
    inputs.start(spark)
    arts = inputs.texts(spark, folder)
    return entities.entity_column(arts, inputs.terms(spark, folder).gazetteer, column, labels)


def entities_org(spark: SparkSession, folder: str) -> DataFrame:
    return _entity_job(spark, folder, "entity_company", (ORG,))


def entities_person(spark: SparkSession, folder: str) -> DataFrame:
    return _entity_job(spark, folder, "entity_people", (PERSON,))


def entities_place(spark: SparkSession, folder: str) -> DataFrame:
    return _entity_job(spark, folder, "entity_place", (LOC,))


def keywords(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    arts = inputs.texts(spark, folder)
    return entities.keywords_column(arts, inputs.terms(spark, folder).word_classes)


def fill_blank(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    arts = inputs.texts(spark, folder)
    filled = fill_blanks(annotate(arts, inputs.terms(spark, folder)))
    return filled.select("id", "entity_company", "entity_people", "entity_place", "key_words", "category")


def enriched_articles(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return inputs.enriched(spark, folder)


def enrich_keep_authorless(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    return inputs.enriched(spark, folder, keep_authorless=True)


def parse_timestamp_job(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    arts = inputs.articles(spark, folder)
    return arts.select("id", "published_at", parse_timestamp("published_at").alias("published_ts"))


def date_parts(spark: SparkSession, folder: str) -> DataFrame:
    inputs.start(spark)
    arts = inputs.articles(spark, folder).select("id", parse_timestamp("published_at").alias("ts"))
    ts = F.col("ts")
    return arts.select(
        "id", F.year(ts).alias("year"), F.month(ts).alias("month"), F.date_trunc("month", ts).alias("month_start")
    )


def date_validation_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Articles whose publication time does not parse, also written to their own folder."""
    inputs.start(spark)
    rows = quality.date_quarantine(inputs.articles(spark, folder))
    path = run_folder(spark, "date_quarantine")
    write_quarantine(rows, path)
    return spark.read.parquet(path).select("id", "published_at", "reason")


def summary_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Summary status per article; unusable ones are written to a quarantine folder."""
    inputs.start(spark)
    arts = inputs.articles(spark, folder)
    status = quality.summary_status(arts)
    write_quarantine(
        status.where(F.col("status") != "ok").join(arts.select("id", "summary"), "id"),
        run_folder(spark, "summary_quarantine"),
    )
    return status


def annotate_with_model(spark: SparkSession, folder: str) -> DataFrame:
    """Annotate every summary once with a model; here the term-table stand-in model."""
    inputs.start(spark)
    stand_in = model.term_table_model(inputs.terms(spark, folder))
    return model.annotate_with_model(inputs.articles(spark, folder), lambda: stand_in)
