"""Sample a corpus so that its sources, languages and topics have target shares of the tokens."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.functions.text import bind
from newsprism.llm.columns import carried, row_key, text_or_empty, without, words
from newsprism.session import materialize

MARGINS = ("source", "lang", "topic")
# A share s of the corpus becomes a target in proportion to s ** TEMPER: small parts gain, large ones lose.
TEMPER = 0.7
# Share of all tokens to keep.
KEEP = 0.7
# Raking ends when every margin is this close to its target.
TOLERANCE = 1e-6
MAX_SWEEPS = 200

_OTHER = "other"


def topic_of(text: Column, lexicon: DataFrame) -> Column:
    """Category of the first lexicon keyword in the text, else 'other'.

    ``lexicon`` needs ``keyword`` and ``category``; it is a word list and read
    whole.  Keywords of one or more words match in any case and with any
    punctuation around or between the words.  Of keywords that start at the same
    word the longest counts, and of several categories the smallest name.
    """
    keyword = _plain_words(F.col("keyword"))
    rows = lexicon.select(F.array_join(keyword, " ").alias("keyword"), F.size(keyword).alias("n"), "category").where("n > 0 and category is not null")
    rows = rows.groupBy("keyword", "n").agg(F.min("category").alias("category")).collect()
    if not rows:
        return F.lit(_OTHER)
    named = F.create_map(*[F.lit(x) for r in rows for x in (r["keyword"], r["category"])])

    def first(found: Column, n: int) -> Column:
        keywords = F.array(*[F.lit(r["keyword"]) for r in rows if r["n"] == n])
        runs = found if n == 1 else F.transform(found, lambda word, i: F.concat_ws(" ", word, *[F.get(found, i + k) for k in range(1, n)]))

        def place(runs: Column, hit: Column) -> Column:
            return F.when(hit.isNotNull(), F.struct(F.array_position(runs, hit).alias("at"), F.lit(-n).alias("n"), hit.alias("keyword")))

        return bind(runs, lambda r: bind(F.get(F.array_intersect(r, keywords), 0), lambda hit: place(r, hit)))

    lengths = sorted({r["n"] for r in rows})
    earliest = bind(_plain_words(text), lambda found: F.array_min(F.array(*[first(found, n) for n in lengths])))
    return bind(earliest, lambda e: F.coalesce(F.try_element_at(named, e["keyword"]), F.lit(_OTHER)))


def _plain_words(text: Column) -> Column:
    """Runs of letters and digits, in lower case."""
    return F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{M}\p{N}]+"), "")


def tempered(cells: DataFrame, margin: str) -> DataFrame:
    """Every value of a margin with its ``target`` share: in proportion to its present one to the power of ``TEMPER``."""
    sums = materialize(cells.groupBy(margin).agg(F.sum("tokens").alias("tokens")), "margin")
    parts = F.pow("tokens", F.lit(TEMPER))
    return sums.select(margin, (parts / sums.agg(F.sum(parts)).first()[0]).alias("target"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Iterative proportional fitting: add ``gain``, with which the sums of tokens * gain over each margin are its targets.

    ``cells`` needs ``tokens``, all above 0, and a column for each margin;
    ``targets`` has, for each margin, a table of its values and their ``target``
    shares.  A cell's gain is the product of one factor per margin.  The factors
    of one margin after another are fitted to the others until none changes by
    more than ``TOLERANCE``.  Targets that contradict each other, as when each
    source has one language, make the same changes come back in every sweep;
    then it ends too, and the last margin meets its targets.
    """
    factors = {m: target.withColumn("factor", F.lit(1.0)) for m, target in targets.items()}
    worst = math.inf
    for _ in range(MAX_SWEEPS):
        before, worst = worst, 0.0
        for m in factors:
            others = _with_gain(cells, {k: f for k, f in factors.items() if k != m})
            sums = others.groupBy(m).agg(F.sum(F.col("tokens") * F.col("gain")).alias("sum"))
            fitted = factors[m].join(sums, m).withColumn("new", F.col("target") / F.col("sum"))
            change = F.abs(F.col("new") / F.col("factor") - 1)
            factors[m] = materialize(fitted.select(m, "target", F.col("new").alias("factor"), change.alias("change")), "factors")
            worst = max(worst, factors[m].agg(F.max("change")).first()[0])
        if min(worst, abs(before - worst)) <= TOLERANCE:
            break
    return _with_gain(cells, factors)


def _with_gain(cells: DataFrame, factors: Mapping[str, DataFrame]) -> DataFrame:
    cells = cells.withColumn("gain", F.lit(1.0))
    for m, table in factors.items():
        cells = cells.join(table.select(m, "factor"), m).withColumn("gain", F.col("gain") * F.col("factor")).drop("factor")
    return cells


def keep_probabilities(cells: DataFrame, keep: float) -> DataFrame:
    """Add ``probability``, in proportion to ``gain``, with which ``keep`` of all tokens are expected to stay.

    None exceeds 1, so a cell that is too small for its target stays whole.
    """
    wanted = keep * cells.agg(F.sum("tokens")).first()[0]
    scale, n_full = 0.0, 0
    # Each pass scales the other cells to what the full ones leave; this can only fill more of them.
    while True:
        whole = F.col("gain") * scale >= 1
        row = cells.agg(
            F.count_if(whole).alias("n_full"),
            F.sum(F.when(whole, F.col("tokens")).otherwise(0)).alias("full"),
            F.sum(F.when(whole, 0.0).otherwise(F.col("tokens") * F.col("gain"))).alias("free"),
        ).first()
        if not row["free"] or (scale and row["n_full"] <= n_full):
            break
        n_full = row["n_full"]
        scale = max(scale, (wanted - row["full"]) / row["free"])
    return cells.withColumn("probability", F.least(F.lit(1.0), F.col("gain") * scale))


def with_probabilities(docs: DataFrame, margins: Sequence[str] = MARGINS, keep: float = KEEP) -> DataFrame:
    """Add ``probability`` and ``kept`` to documents that have the margins, ``n_tokens`` and ``draw`` (0 to 1).

    Every value of a margin has a target of its own, however small it is.  NULL
    counts as ''.  Cells without tokens, such as those of empty texts only, are
    kept whole.
    """
    docs = without(docs, "probability", "kept")
    keys = {f"_{m}": F.coalesce(F.col(m).cast("string"), F.lit("")) for m in margins}
    docs = docs.withColumns(keys)
    cells = materialize(docs.groupBy(*keys).agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0"), "cells")
    if cells.isEmpty():
        return docs.drop(*keys).withColumns({"probability": F.lit(1.0), "kept": F.lit(True)})
    gains = materialize(rake(cells, {m: tempered(cells, m) for m in keys}), "gains")
    found = keep_probabilities(gains, keep).select(*keys, "probability")
    joined = docs.join(found, [*keys], "left").drop(*keys).withColumn("probability", F.coalesce("probability", F.lit(1.0)))
    return joined.withColumn("kept", F.col("draw") < F.col("probability"))


def measured(docs: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add ``topic``, ``n_tokens`` (words) and ``draw``, a number from 0 to 1 that depends on id and text only."""
    draw = F.pmod(F.xxhash64(row_key(), F.lit("draw")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    docs = without(docs, "topic", "n_tokens", "draw")
    n_tokens = F.size(words(text_or_empty())).cast("long")
    return docs.withColumns({"topic": topic_of(text_or_empty(), lexicon), "n_tokens": n_tokens, "draw": draw})


def sample_to_targets(docs: DataFrame, lexicon: DataFrame, keep: float = KEEP) -> DataFrame:
    """A sample of the documents with tempered shares of source, language and topic; columns unchanged.

    The measured documents are written once, since fitting reads them several times.
    """
    needed = {c: F.col(c) for c in ("doc_id", "text", "source", "lang")}
    found = materialize(measured(carried(docs, **needed), lexicon).drop("text"), "measured")
    return with_probabilities(found, keep=keep).where("kept").select("_input.*")
