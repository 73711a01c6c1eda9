"""Quality rules judged per document and per host, all as DataFrame expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm.columns import carried, text_or_empty, without, words
from newsprism.session import materialize

MIN_WORDS = 50
# Largest share of words inside 3-word windows that occur twice or more, in percent.
MAX_REPEAT_PERCENT = 50
# Largest number of markup symbols per 100 words, and of repeated lines per 100 lines.
MAX_SYMBOL_PERCENT = 50
MAX_DUP_LINE_PERCENT = 50
# A host is rejected when a document of it is expected to break a rule more often than this.
MAX_HOST_FAILURE_RATE = 0.5

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines")


def with_measures(docs: DataFrame) -> DataFrame:
    """Add the counts that the rules read, each of type long.

    ``n_words``; ``word_chars``: code points in words; ``n_symbols``: markup
    characters; ``n_lines``: lines with a word; ``n_dup_lines``: those equal to
    an earlier one; ``n_repeat_words``: words in 3-word windows that occur
    twice or more in the text.  NULL and empty texts have 0 of each.
    """
    docs = without(docs, *MEASURES)
    kept = [F.col(f"`{c}`") for c in docs.columns]
    # Each step is a projection of its own that later ones read more than once,
    # so that Catalyst evaluates the arrays once per row.
    split = docs.select(
        *kept,
        words(text_or_empty()).alias("_words"),
        F.filter(F.split(text_or_empty(), "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        (F.length(text_or_empty()) - F.length(F.regexp_replace(text_or_empty(), r"[#*$%&|<>]+", ""))).cast("long").alias("n_symbols"),
    )
    counted = split.select(
        *kept,
        "n_symbols",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _window_hashes(F.col("_words")).alias("_hashes"),
    )
    # Only a text with a repeated window has its windows sorted.
    ordered = counted.withColumn(
        "_windows",
        F.when(F.size(F.array_distinct("_hashes")) < F.size("_hashes"), F.sort_array(_numbered(F.col("_hashes")))).otherwise(
            F.array().cast("array<struct<hash:bigint,at:int>>")
        ),
    )
    repeated = F.filter(
        F.col("_windows"),
        lambda w, i: (w["hash"] == F.get("_windows", i - 1)["hash"]) | (w["hash"] == F.get("_windows", i + 1)["hash"]),
    )
    covered = F.flatten(F.transform(repeated, lambda w: F.array(w["at"], w["at"] + 1, w["at"] + 2)))
    measures = F.struct(*[m for m in MEASURES if m != "n_repeat_words"], F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"))
    # A generator keeps later filters on the measures above it, where they read values instead of computing them anew.
    return ordered.select(*kept, F.inline(F.array(measures)))


def _window_hashes(found: Column) -> Column:
    """A hash of every window of three words, in order."""
    hashes = F.transform(found, lambda w, i: F.xxhash64(w, F.get(found, i + 1), F.get(found, i + 2)))
    return F.slice(hashes, 1, F.greatest(F.size(found) - 2, F.lit(0)))


def _numbered(hashes: Column) -> Column:
    places = F.sequence(F.lit(0), F.size(hashes) - 1)
    return F.arrays_zip(hashes.alias("hash"), places.alias("at")).cast("array<struct<hash:bigint,at:int>>")


def base_failed() -> Column:
    """Too short, or mostly repeated passages."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def rule_failed() -> Column:
    """Breaks any rule: the base rules, too many symbols, or too many repeated lines."""
    return (
        base_failed()
        | (100 * F.col("n_symbols") > MAX_SYMBOL_PERCENT * F.col("n_words"))
        | (100 * F.col("n_dup_lines") > MAX_DUP_LINE_PERCENT * F.col("n_lines"))
    )


def host_verdicts(measured: DataFrame, host: str = "source") -> DataFrame:
    """One row per host: documents, failures, shrunken failure rate and ``host_kept``.

    The rates of all hosts give a beta prior by the method of moments; each
    host's rate is then the posterior mean under it, so a host with few
    documents is judged mostly by what is usual.  With fewer than two hosts,
    or rates that do not vary, the prior weighs as much as one document per
    host on average.  NULL hosts form one host.
    """
    hosts = measured.groupBy(F.col(host).alias("host")).agg(F.count("*").alias("n_docs"), F.count_if(rule_failed()).alias("n_failed"))
    hosts = materialize(hosts, "hosts")
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_samp(rate).alias("variance"), F.avg(1 / F.col("n_docs")).alias("noise")).first()
    alpha, beta = _beta_prior(prior["mean"], prior["variance"], prior["noise"])
    shrunk = (F.col("n_failed") + alpha) / (F.col("n_docs") + alpha + beta)
    return hosts.withColumn("failure_rate", shrunk).withColumn("host_kept", F.col("failure_rate") <= MAX_HOST_FAILURE_RATE)


def _beta_prior(mean: float | None, variance: float | None, noise: float | None) -> tuple[float, float]:
    """Alpha and beta of the prior whose mean and variance are those of the hosts' rates.

    The variance that sampling alone gives the rates is taken off first.
    """
    mean = 0.5 if mean is None else min(max(mean, 1e-3), 1 - 1e-3)
    spread = mean * (1 - mean)
    between = (variance or 0) - spread * (noise or 0)
    weight = max(spread / between - 1, 1.0) if between > 0 else 1.0
    return mean * weight, (1 - mean) * weight


def judge(docs: DataFrame, host: str = "source") -> DataFrame:
    """Measures and verdict of every document, without its text.

    ``base_failed``; ``kept``: false if the document breaks any rule, else the
    verdict on its host.  Rows are neither dropped nor merged; an empty table stays empty.
    """
    measured = materialize(with_measures(docs).drop("text"), "measures")
    return _join_hosts(measured, host_verdicts(measured, host), host)


def keep_good(docs: DataFrame, host: str = "source") -> DataFrame:
    """The documents that pass, with their own columns unchanged.

    A copy with the measures is written, which costs far less than measuring
    the texts once to judge the hosts and once more to filter.
    """
    measured = materialize(with_measures(carried(docs, text=F.col("text"), host=F.col(host))).drop("text"), "measured")
    return _join_hosts(measured, host_verdicts(measured, "host"), "host").where("kept").select("_input.*")


def _join_hosts(measured: DataFrame, hosts: DataFrame, host: str) -> DataFrame:
    measured = without(measured, "base_failed", "kept", "failure_rate")
    joined = measured.join(hosts.select("host", "failure_rate", "host_kept"), measured[host].eqNullSafe(hosts["host"]), "left")
    return joined.select(*[measured[f"`{c}`"] for c in measured.columns], base_failed().alias("base_failed"), "failure_rate", (~rule_failed() & F.col("host_kept")).alias("kept"))
