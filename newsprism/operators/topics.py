"""Topic scoring and classification of article summaries.

Two matching rules:

* ``substring`` (the default): a token hits a keyword when the lower-cased
  keyword is a substring of the lower-cased token, so 'commission' hits
  'mission'.  A token scores at most once per lexicon row, repeated tokens and
  repeated rows count again, and keywords holding a non-letter, non-digit
  character (phrases) never hit.
* ``phrase``: a keyword hits where its lower-cased token sequence equals a
  contiguous run of the summary's lower-cased tokens; overlapping places
  count separately.

Both rules are equi-joins.  For the substring rule each distinct token is cut
into its pieces of the keywords' lengths, and the pieces are joined to the
keywords.  The tokens that hold a keyword are written before the texts are
matched with them: Spark then knows how few they are and sends them to the
texts, instead of shuffling every token of every text.  The winner is the highest score, ties to the earlier category
(smaller priority, then smaller name).  NULL or '' summaries get category ''
and no score; whitespace-only summaries score 0 everywhere and get the first
category.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.text import lower_tokens
from newsprism.operators.terms import distinct_lengths, is_blank, token_rows, token_runs
from newsprism.session import materialize

SUBSTRING = "substring"
PHRASE = "phrase"
# A keyword made only of letters and digits ('' included) can hit inside a token.
MATCHABLE = r"^[\p{L}\p{N}]*$"


def category_ranks(lexicon: DataFrame) -> DataFrame:
    """(category, rank): categories in tie-break order, the first with rank 0."""
    categories = lexicon.groupBy("category").agg(F.min("priority").alias("priority"))
    return categories.select("category", (F.row_number().over(Window.orderBy("priority", "category")) - 1).alias("rank"))


def _pieces(token: str, length: int) -> Column:
    """All substrings of one length."""
    if length == 0:
        return F.array(F.lit(""))
    last = F.length(token) - length + 1
    starts = F.when(last >= 1, F.sequence(F.lit(1), last)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.substring(F.col(token), i, F.lit(length)))


def tokens_with_keywords(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """(lower, keyword): each distinct token of the texts with each lower-cased keyword it contains, written once."""
    keywords = lexicon.where(F.col("keyword").rlike(MATCHABLE)).select(F.lower("keyword").alias("keyword")).distinct()
    lengths = distinct_lengths(keywords.select(F.length("keyword").alias("len")), "len")
    pieces = F.concat(*[_pieces("lower", n) for n in lengths]) if lengths else F.array().cast("array<string>")
    vocabulary = token_rows(articles).select("lower").distinct()
    found = vocabulary.select("lower", F.explode(F.array_distinct(pieces)).alias("keyword")).join(keywords, "keyword")
    return materialize(found.select("lower", "keyword"), "keyword-tokens")


def category_hits(articles: DataFrame, lexicon: DataFrame, rule: str = SUBSTRING) -> DataFrame:
    """(id, category, score) for the categories that an article hits at all."""
    if rule == SUBSTRING:
        rows = lexicon.where(F.col("keyword").rlike(MATCHABLE)).groupBy("category", F.lower("keyword").alias("keyword"))
        found = token_rows(articles).select("id", "lower").join(tokens_with_keywords(articles, lexicon), "lower")
        hits = found.join(rows.agg(F.count(F.lit(1)).alias("hits")), "keyword")
    elif rule == PHRASE:
        split = lexicon.select("category", lower_tokens("keyword").alias("_t")).where(F.size("_t") > 0)
        rows = split.groupBy("category", F.array_join("_t", " ").alias("key"), F.size("_t").alias("len"))
        phrases = rows.agg(F.count(F.lit(1)).alias("hits"))
        hits = token_runs(articles, distinct_lengths(phrases, "len"), lower=True).join(phrases, ["key", "len"])
    else:
        raise ValueError(f"unknown matching rule {rule!r}")
    return hits.groupBy("id", "category").agg(F.sum("hits").cast("long").alias("score"))


def with_topic(
    articles: DataFrame,
    lexicon: DataFrame,
    rule: str = SUBSTRING,
    default_label: str | None = None,
    score_col: str | None = None,
) -> DataFrame:
    """Add the winning ``category`` (and optionally its score) for each article.

    ``default_label`` replaces the first category where nothing was hit.
    """
    ranks = category_ranks(lexicon)
    first = ranks.where("rank = 0").first()
    unhit = default_label if default_label is not None or first is None else first["category"]
    ranked = category_hits(articles, lexicon, rule).join(ranks, "category")
    best = ranked.groupBy("id").agg(F.max(F.struct("score", -F.col("rank"), "category")).alias("_best"))
    columns = articles.columns
    # Known before the join, so that it need not carry the texts for jobs that do not return them.
    articles, blank = articles.withColumn("_blank", is_blank(F.col("summary"))), F.col("_blank")
    out = [*columns, F.when(blank, "").otherwise(F.coalesce("_best.category", F.lit(unhit))).alias("category")]
    if score_col:
        out.append(F.when(~blank, F.coalesce("_best.score", F.lit(0).cast("long"))).alias(score_col))
    return articles.join(best, "id", "left").select(*out)


def topic_scores(articles: DataFrame, lexicon: DataFrame, rule: str = SUBSTRING) -> DataFrame:
    """One row per article with a non-empty summary and per category: (id, category, score)."""
    names = lexicon.agg(F.collect_set("category")).first()[0]
    texts = articles.select("id", "summary").where(~is_blank(F.col("summary")))
    every = texts.select("id", F.explode(F.array(*map(F.lit, names)).cast("array<string>")).alias("category"))
    scored = every.join(category_hits(texts, lexicon, rule), ["id", "category"], "left")
    return scored.select("id", "category", F.coalesce("score", F.lit(0).cast("long")).alias("score"))


def classify(
    articles: DataFrame, lexicon: DataFrame, rule: str = SUBSTRING, default_label: str | None = None
) -> DataFrame:
    """(id, category, best_score) per article."""
    scored = with_topic(articles.select("id", "summary"), lexicon, rule, default_label, score_col="best_score")
    return scored.select("id", "category", "best_score")


def lexicon_coverage(articles: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per distinct (category, keyword): token hits and articles with a hit over all summaries."""
    held = token_rows(articles).select("id", "lower").join(tokens_with_keywords(articles, lexicon), "lower")
    per_article = held.groupBy("id", "keyword").agg(F.count(F.lit(1)).alias("hits"))
    found = per_article.groupBy(F.col("keyword").alias("_lower")).agg(F.sum("hits").alias("hits"), F.count(F.lit(1)).alias("articles"))
    rows = lexicon.select("category", "keyword", F.lower("keyword").alias("_lower")).distinct()
    zero = F.lit(0).cast("long")
    return rows.join(found, "_lower", "left").select(
        "category", "keyword", F.coalesce("hits", zero).alias("hits"), F.coalesce("articles", zero).alias("articles")
    )
