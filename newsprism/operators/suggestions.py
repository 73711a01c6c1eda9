"""New keywords for the topic lexicon, from the words that mark each topic's articles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.functions.text import lower_tokens
from newsprism.operators.topics import classify, tokens_with_keywords
from newsprism.session import materialize


def _surprise(observed: Column, expected: Column) -> Column:
    return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)


def lexicon_suggestions(articles: DataFrame, lexicon: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words per category that stand out most in its articles and that no keyword hits yet.

    Words are ranked by the log-likelihood ratio of word and category, counted in
    articles that hit their category at all; only words more frequent in the
    category than elsewhere count.  ``articles`` and ``all_articles`` are the
    articles with the word, in the category and in all.
    """
    topics = materialize(classify(articles, lexicon).where("best_score > 0").select("id", "category"), "topics")
    covered = tokens_with_keywords(articles, lexicon).select("lower").distinct()
    # Each article is one row, so its distinct words are known where its text is.
    words = articles.select("id", "summary").join(topics, "id").select("category", F.explode(F.array_distinct(lower_tokens("summary"))).alias("lower"))
    new = words.join(covered, "lower", "left_anti")
    pairs = materialize(new.groupBy("category", "lower").agg(F.count(F.lit(1)).alias("articles")), "pairs")
    totals = pairs.groupBy("lower").agg(F.sum("articles").alias("all_articles"))
    sizes = topics.groupBy("category").agg(F.count(F.lit(1)).alias("size"))
    n = F.lit(float(topics.count()))
    both, word, size = (F.col(c).cast("double") for c in ("articles", "all_articles", "size"))
    cells = [
        (both, word * size / n),
        (word - both, word * (n - size) / n),
        (size - both, (n - word) * size / n),
        (n - word - size + both, (n - word) * (n - size) / n),
    ]
    score = F.round(2 * sum((_surprise(o, e) for o, e in cells), F.lit(0.0)), 6)
    found = pairs.join(totals, "lower").join(sizes, "category").where(both * n > word * size).withColumn("score", score)
    best = Window.partitionBy("category").orderBy(F.desc("score"), "lower")
    placed = found.withColumn("pos", F.row_number().over(best)).where(F.col("pos") <= k)
    return placed.select("category", F.col("pos").cast("long").alias("pos"), F.col("lower").alias("word"), "score", "articles", "all_articles")
