"""The enriched table: one row per article author with entities, keywords and topic.

Enrichment runs once per article, before the author explode, so its cost and
its result do not depend on how many authors an article has.  Tokens are
matched to the term tables by joins, and what an article holds is joined back
to it by ``id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.functions.text import fill_blank
from newsprism.operators.authors import explode_authors
from newsprism.operators.entities import with_entities_and_keywords
from newsprism.operators.terms import TermTables
from newsprism.operators.topics import SUBSTRING, with_topic

TEXT_COLUMNS = ("entity_company", "entity_people", "entity_place", "key_words")

# Columns of an article that its enriched rows come from.
ARTICLE_INPUTS = ("id", "summary", "news_site", "published_at", "updated_at", "title", "type", "authors")

ENRICHED_COLUMNS = (
    "id",
    "summary",
    "news_site",
    "published_at",
    "updated_at",
    "title",
    "type",
    "author_name",
    "entity_company",
    "entity_people",
    "entity_place",
    "key_words",
    "category",
)


def annotate(
    articles: DataFrame, terms: TermTables, rule: str = SUBSTRING, default_label: str | None = None
) -> DataFrame:
    """Add the raw text columns (entities, keywords, category) to each article."""
    with_text = with_entities_and_keywords(articles, terms.gazetteer, terms.word_classes)
    return with_topic(with_text, terms.lexicon, rule, default_label=default_label)


def fill_blanks(annotated: DataFrame) -> DataFrame:
    """Replace NULL or '' entity and keyword strings with 'None'; category is left as is."""
    out = annotated
    for c in TEXT_COLUMNS:
        out = out.withColumn(c, fill_blank(c))
    return out


def enrich_articles(
    articles: DataFrame,
    terms: TermTables,
    keep_authorless: bool = False,
    rule: str = SUBSTRING,
    default_label: str | None = None,
) -> DataFrame:
    """Enriched rows from deduplicated articles.

    Each article gives one row per author entry; a NULL or empty list gives no
    row, or one row with a NULL author when ``keep_authorless`` is set.  Columns
    that are only copied may be missing from the articles.
    """
    given = articles.select(*[c for c in ARTICLE_INPUTS if c in articles.columns])
    rows = explode_authors(fill_blanks(annotate(given, terms, rule, default_label)), keep_authorless=keep_authorless)
    rows = rows.withColumn("author_name", F.col("author")["name"])
    return rows.select(*[c for c in ENRICHED_COLUMNS if c in rows.columns])
