"""Corpus jobs over a data folder: each reads its tables whole and returns its full result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsprism.llm import quality, sharding, whitening
from newsprism.llm.collocations import mine_phrases
from newsprism.llm.columns import text_or_empty
from newsprism.llm.decontamination import find_items
from newsprism.llm.licenses import known_texts, scan_licenses
from newsprism.llm.line_dedup import drop_repeated_lines
from newsprism.llm.mixing import measured, with_probabilities
from newsprism.llm.near_dedup import near_duplicate_classes
from newsprism.llm.set_join import linked_texts
from newsprism.llm.substring_dedup import drop_repeated_passages
from newsprism.llm.toxicity import add_scores, fit
from newsprism.llm.warc import read_archives, write_archives
from newsprism.session import materialize, remove_at_exit, run_folder
from newsprism.tables import read_table

SHARDS = 16


def text_bytes() -> Column:
    """UTF-8 bytes of the text plus one for the record separator."""
    return (F.octet_length(text_or_empty()) + 1).cast("long")


def shard_by_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Which of 16 shards of nearly equal size each document goes to, and its place there.

    Documents are laid out by the hash of their text, which mixes sources and
    languages in every shard and puts equal texts side by side.
    """
    documents = read_table(spark, folder, "documents")
    sized = documents.select(
        "doc_id", text_bytes().alias("size"), F.crc32(text_or_empty()).alias("text_crc32"), F.xxhash64(text_or_empty()).alias("_text")
    )
    sharded = sharding.add_shards(sized, SHARDS, F.col("size"), [F.col("_text"), F.col("doc_id")])
    return sharded.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def host_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule measures of every document and whether it stays, given its own text and its host's record."""
    judged = quality.judge(read_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "source", "failure_rate"
    )


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines each document keeps once widely repeated lines stay in one document only, and the digest of its new text."""
    cut = drop_repeated_lines(read_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_lines", "n_dropped", F.sha2(text_or_empty(), 256).alias("kept_sha256"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are, or state on a line of their own, a known license."""
    return scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text"), known_texts(spark))


def warc_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Archive every page as a WARC record and report each record as read back from the archives."""
    pages = read_table(spark, folder, "pages")
    captures = pages.select(
        F.concat(F.lit("urn:page:"), F.col("page_id")).alias("record_id"),
        F.col("page_id").alias("rank"),
        F.col("url").alias("target_uri"),
        F.col("html").cast("binary").alias("payload"),
    )
    archive_folder = run_folder(spark, "warc")
    records = read_archives(write_archives(captures, archive_folder), with_payload=False)
    remove_at_exit(spark, archive_folder)
    page = {c: F.substring_index(c, ":", -1).cast("long") for c in ("record_id", "refers_to")}
    return records.select(
        page["record_id"].alias("page_id"), "payload_bytes", "payload_digest", "record_type", page["refers_to"].alias("refers_to"), "target_uri", "digests_match"
    )


def substring_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document loses to passages that smaller documents hold, and the digest of its new text."""
    cut = drop_repeated_passages(read_table(spark, folder, "documents").select("doc_id", "text"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["words"])
    return cut.select("doc_id", "n_words", n_removed.alias("n_removed"), F.sha2(text_or_empty(), 256).alias("kept_sha256"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies that each document belongs to, named by its smallest doc_id."""
    classes = near_duplicate_classes(read_table(spark, folder, "documents").select("doc_id", "text"))
    return classes.select("doc_id", "class_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, and how many characters differ."""
    return find_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def target_mix(spark: SparkSession, folder: str) -> DataFrame:
    """With what probability each document enters a mix with target shares, and whether it does."""
    docs = measured(read_table(spark, folder, "documents"), read_table(spark, folder, "topic_lexicon"))
    narrow = materialize(docs.select("doc_id", "source", "lang", "topic", "n_tokens", "draw"), "tokens")
    return with_probabilities(narrow).drop("draw")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, by a model that never saw the labels of every fourth document.

    ``held_out`` marks the documents whose labels are left for measuring accuracy.
    """
    held_out = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 4 == 2
    documents = read_table(spark, folder, "documents")
    params = fit(documents, read_table(spark, folder, "labels").where(~held_out))
    scored = add_scores(documents, params)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def embedding_whitening(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding along the leading principal components, scaled to unit variance, and how well that worked."""
    vectors = whitening.fixed_point(read_table(spark, folder, "embeddings"))
    found = whitening.fit(vectors)
    shares = [float(v / found.trace) for v in found.values] if found else []
    explained = F.get(F.array(*map(F.lit, shares)).cast("array<double>"), F.col("component") - 1)
    return whitening.whiten(vectors, found).select(
        "vec_id",
        "component",
        F.lit(found.n if found else None).cast("long").alias("n"),
        "deviation",
        "whitened",
        explained.alias("explained"),
        F.lit(found.identity_error if found else None).cast("double").alias("identity_error"),
    )


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return mine_phrases(read_table(spark, folder, "documents"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of documents that each belongs to by links between texts with nearly the same word triples."""
    return linked_texts(read_table(spark, folder, "documents"))
