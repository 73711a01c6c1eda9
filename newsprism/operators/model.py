"""Annotation by a caller-supplied language model.

The model is applied once per article summary inside an iterator pandas UDF:
the model factory runs once per task (not per row or per batch), batches move
between the JVM and Python as Arrow, and all five outputs come from one call.

A model is any object with ``annotate(texts: list[str | None]) -> list[dict]``
returning, per text, ``entities`` as (label, text) pairs, ``keywords`` as
(text, part of speech) pairs and ``category``.  :class:`TermTableModel` is a
small stand-in built from the term tables, so that the plumbing can be run and
checked without a trained model.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType, StructField, StructType

from newsprism.functions.text import tokens
from newsprism.operators.terms import TermTables
from newsprism.operators.topics import MATCHABLE, category_ranks
from newsprism.session import ship_package

ANNOTATION_TYPE = StructType(
    [
        StructField("entity_company", ArrayType(StringType())),
        StructField("entity_people", ArrayType(StringType())),
        StructField("entity_place", ArrayType(StringType())),
        StructField("key_words", ArrayType(StringType())),
        StructField("category", StringType()),
    ]
)

_TOKEN = re.compile(r"[^\W_]+")


class TermTableModel:
    """Dictionary model: gazetteer spans, word-class keywords, substring topic scores.

    ``phrases`` maps token sequences to (phrase, label) pairs, ``words`` maps
    words to their classes, ``keywords`` maps lower-cased keywords to (category
    rank, lexicon rows) pairs, and ``categories`` lists names by rank.
    """

    def __init__(self, phrases: dict, words: dict, keywords: dict, categories: list[str]):
        self.phrases, self.words, self.keywords, self.categories = phrases, words, keywords, categories
        self.phrase_lengths = sorted({len(p) for p in phrases}, reverse=True)
        self.keyword_lengths = sorted({len(k) for k in keywords})

    def _entities(self, toks: list[str]) -> list[tuple[str, str]]:
        kept, reach = [], 0
        for start in range(len(toks)):
            # Only the longest phrase at a place counts, and only if it ends beyond all that began earlier.
            for n in self.phrase_lengths:
                pairs = self.phrases.get(tuple(toks[start : start + n])) if start + n <= len(toks) else None
                if pairs:
                    if start + n > reach:
                        kept += [(label, phrase) for phrase, label in pairs]
                        reach = start + n
                    break
        return kept

    def _category(self, toks: list[str]) -> str | None:
        scores = [0] * len(self.categories)
        for token in map(str.lower, toks):
            for piece in {token[i : i + n] for n in self.keyword_lengths for i in range(len(token) - n + 1)}:
                for rank, rows in self.keywords.get(piece, ()):
                    scores[rank] += rows
        return self.categories[scores.index(max(scores))] if scores else None

    def annotate(self, texts: list[str | None]) -> list[dict]:
        out = []
        for text in texts:
            toks = _TOKEN.findall(text or "")
            keywords = [(t, pos) for t in toks for pos in self.words.get(t.lower(), ())]
            out.append({"entities": self._entities(toks), "keywords": keywords, "category": self._category(toks) if text else ""})
        return out


def term_table_model(terms: TermTables) -> TermTableModel:
    """Build the stand-in model; the term tables are its parameters, so each Python worker holds them whole."""
    phrases, words, keywords = defaultdict(list), defaultdict(list), defaultdict(list)
    for r in terms.gazetteer.select("phrase", "label", tokens("phrase").alias("toks")).distinct().collect():
        if r["toks"]:
            phrases[tuple(r["toks"])].append((r["phrase"], r["label"]))
    for r in terms.word_classes.select("word", "pos").distinct().collect():
        words[r["word"]].append(r["pos"])
    ranks = category_ranks(terms.lexicon)
    usable = terms.lexicon.where(F.col("keyword").rlike(MATCHABLE)).groupBy("category", F.lower("keyword").alias("keyword")).count()
    for r in usable.join(ranks, "category").collect():
        keywords[r["keyword"]].append((r["rank"], r["count"]))
    return TermTableModel(dict(phrases), dict(words), dict(keywords), [r["category"] for r in ranks.orderBy("rank").collect()])


def model_annotator(model_factory: Callable[[], object], labels=("ORG", "PERSON", "LOC"), classes=("NOUN", "ADJ")):
    """Build a pandas UDF that annotates a text column with the model made by ``model_factory``."""
    org, person, place = labels

    @F.pandas_udf(ANNOTATION_TYPE)
    def annotate_udf(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = model_factory()
        for texts in batches:
            out = model.annotate([None if pd.isna(t) else t for t in texts])
            yield pd.DataFrame(
                {
                    "entity_company": [sorted({p for lab, p in o["entities"] if lab == org}) for o in out],
                    "entity_people": [sorted({p for lab, p in o["entities"] if lab == person}) for o in out],
                    "entity_place": [sorted({p for lab, p in o["entities"] if lab == place}) for o in out],
                    "key_words": [sorted({t for t, pos in o["keywords"] if pos in classes}) for o in out],
                    "category": [o["category"] for o in out],
                }
            )

    return annotate_udf


def annotate_with_model(articles: DataFrame, model_factory: Callable[[], object]) -> DataFrame:
    """(id, entity_company, entity_people, entity_place, key_words, category) from one model call per summary."""
    ship_package(articles.sparkSession)
    udf = model_annotator(model_factory)
    staged = articles.select("id", udf(F.col("summary")).alias("_a"))
    joined = {c: F.array_join(F.col("_a")[c], ", ") for c in ("entity_company", "entity_people", "entity_place", "key_words")}
    return staged.select("id", *[v.alias(k) for k, v in joined.items()], F.col("_a")["category"].alias("category"))
