"""Corpus operators against plain Python on small made-up texts, odd rows included."""

import base64
import gzip
import hashlib
import io
from collections import Counter

import numpy as np
import pytest

from newsprism.llm import decontamination, licenses, line_dedup, mixing, near_dedup, quality, sharding, substring_dedup, toxicity, warc
from newsprism.llm.perfect_hash import PerfectHash

SCHEMA = "doc_id long, text string, lang string, source string, Shard int, n_words string"
LONG = " ".join(f"word{i}" for i in range(3000))
LINE = "this line stands in many documents"
# Made-up documents: copies, a near copy, repeated and NULL ids, NULL and empty texts, one very long text.
ROWS = [
    (1, LONG, "en", "a", 1, "x"),
    (2, LONG, "en", "a", 1, "x"),
    (2, LONG, "en", "a", 1, "x"),
    (3, LONG.replace("word77 ", "other "), "en", None, 1, "x"),
    (4, f"{LINE}\nfour\n{LINE.upper()} ", None, "b", None, None),
    (5, f"five\n{LINE}", "de", "b", 1, "x"),
    (6, f"{LINE}\n{LINE}", "de", "b", 1, "x"),
    (7, None, "de", "b", 1, "x"),
    (8, "", "de", "b", 1, "x"),
    (None, f"{LINE}\nno id", "fr", "b", 1, "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_gapless_and_near_equal(spark, docs, empty):
    from pyspark.sql import functions as F

    rows = spark.range(1000).select("id", (F.col("id") % 7).alias("size"))
    got = sharding.add_shards(rows, 4, F.col("size"), [F.col("id")]).orderBy("id").collect()
    shards = [r["shard"] for r in got]
    assert shards == sorted(shards)
    for s in range(4):
        own = [r for r in got if r["shard"] == s]
        assert [r["slot"] for r in own] == list(range(len(own)))
        assert abs(sum(r["size"] for r in own) - sum(r["size"] for r in got) / 4) <= 7
    assert sharding.add_shards(docs, 3, F.octet_length("text"), [F.col("doc_id")]).count() == len(ROWS)
    assert sharding.add_shards(empty, 3, F.octet_length("text"), [F.col("doc_id")]).count() == 0


def test_quality_measures(spark, docs, empty):
    text = "a b c a b c x\na b c #$\na b c #$\n \n"
    row = quality.with_measures(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"]) == (15, 17, 4, 1, 14)
    kept = {r["doc_id"]: r["kept"] for r in quality.judge(docs).collect()}
    assert kept[1] and kept[3] and not kept[7] and not kept[8]
    assert quality.keep_good(docs).columns == docs.columns
    assert quality.keep_good(empty).count() == 0


def test_noisy_documents_of_good_hosts_are_dropped(spark):
    good = [(i, " ".join(f"word{i}x{j}" for j in range(60)), "good.example") for i in range(20)]
    # Made-up noise: symbols after most words, and one line over and over.
    symbols = " ".join(f"word{j}***" for j in range(60))
    lines = "\n".join(["same line"] * 5 + ["own"] + [" ".join(f"word{j}" for j in range(60))])
    rows = [*good, (100, symbols, "good.example"), (101, lines, "good.example")]
    table = spark.createDataFrame(rows, "doc_id long, text string, source string")
    judged = {r["doc_id"]: r for r in quality.judge(table).collect()}
    assert not judged[100]["base_failed"] and not judged[101]["base_failed"]
    assert {i for i, r in judged.items() if r["kept"]} == set(range(20))
    assert {r["doc_id"] for r in quality.keep_good(table).collect()} == set(range(20))


def test_line_dedup(docs, empty):
    got = {r["doc_id"]: (r["text"], r["n_lines"], r["n_dropped"]) for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert got[4] == ("four", 3, 2)
    assert got[5] == ("five", 2, 1)
    assert got[6] == (f"{LINE}\n{LINE}", 2, 0)
    assert got[7] == (None, 1, 0) and got[8] == ("", 1, 0)
    assert got[None] == ("no id", 2, 1)
    # The long line is in three documents only if a repeated doc_id counts once: 1, 2 and none else.
    assert got[1][2] == 0
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_perfect_hash_is_one_to_one():
    rng = np.random.default_rng(3)
    high, low = (rng.integers(0, 2**63, 5000).astype(np.uint64) for _ in range(2))
    table = PerfectHash.build(high, low)
    assert sorted(table.find(high, low)) == list(range(5000))


def test_substring_dedup_against_all_windows(docs, empty):
    got = {r["doc_id"]: r for r in substring_dedup.drop_repeated_passages(docs).collect()}
    assert got[1]["text"] == LONG and got[1]["removed"] == []
    assert got[2]["text"] == "" and [tuple(r) for r in got[2]["removed"]] == [(0, 3000)]
    assert got[3]["text"] == "other"
    assert got[7]["text"] is None and got[7]["n_words"] == 0
    assert substring_dedup.drop_repeated_passages(empty).count() == 0


def test_near_duplicates_lose_no_link(spark):
    """Many variants of one text, most too far from each other to be alike, against all pairs compared."""
    rng = np.random.default_rng(5)
    base = [f"word{i}" for i in range(200)]
    texts = []
    for _ in range(120):
        own = list(base)
        for at in rng.choice(200, rng.integers(1, 9), replace=False):
            own[at] = f"other{rng.integers(40)}"
        texts.append(own)
    shingles = [Counter(zip(*[t[i:] for i in range(5)], strict=False)) for t in texts]
    classes = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if (shingles[a] & shingles[b]).total() >= 0.8 * (shingles[a] | shingles[b]).total():
                old, new = max(classes[a], classes[b]), min(classes[a], classes[b])
                classes = [new if c == old else c for c in classes]
    assert 10 < len(set(classes)) < len(texts)
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(rows).collect()} == dict(enumerate(classes))


def test_large_classes_are_compared_by_some_members_first(spark, monkeypatch):
    """Made-up shingles: copies of one text, and variants of single members that come last in a class."""
    rng = np.random.default_rng(7)
    copies = [np.append(np.arange(100), 1000 + i) for i in range(820)]
    members = [rng.integers(10_000, 2**31, 100) for _ in range(150)]
    variants = [np.append(m[1:], 5) for m in members]
    texts = [np.sort(t).astype(np.uint32).tobytes() for t in (*copies, *members, *variants)]
    labels = [0] * 800 + list(range(800, 820)) + [820] * 150 + list(range(970, 1120))
    shingles = spark.createDataFrame(list(enumerate(texts)), "node long, shingles binary")
    left = spark.createDataFrame([(i, label, len(t) // 4) for i, (label, t) in enumerate(zip(labels, texts, strict=True))], "node long, label long, size long")
    compared, merge = [], near_dedup._merge
    monkeypatch.setattr(near_dedup, "_merge", lambda pairs, *rest: compared.append(pairs.count()) or merge(pairs, *rest))
    got = near_dedup._settle(left.select("node", "label"), left, shingles).collect()
    assert {r["node"]: r["label"] for r in got} == {i: 0 if i < 820 else 820 for i in range(1120)}
    assert sum(compared) < 4000  # all pairs between the classes of copies are over 16,000


def test_alike_texts_share_a_rare_shingle():
    rng = np.random.default_rng(6)
    counts = rng.integers(0, 50, near_dedup.COUNTERS)
    for _ in range(300):
        a = np.sort(rng.integers(0, 500, rng.integers(1, 200)).astype(np.uint32))
        b = np.sort(np.where(rng.random(len(a)) < 0.08, rng.integers(0, 500, len(a)), a).astype(np.uint32))
        if near_dedup.similarity(a, b) >= near_dedup.MIN_SIMILARITY:
            assert np.intersect1d(near_dedup.rarest(a, counts), near_dedup.rarest(b, counts)).size


def test_near_duplicates(docs, empty):
    got = {r["doc_id"]: r["class_id"] for r in near_dedup.near_duplicate_classes(docs).collect()}
    assert got[1] == got[2] == got[3] == 1
    assert got[4] == 4 and got[5] == 5
    assert got[7] == got[8] == 7
    kept = near_dedup.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sum(r["text"] is not None and len(r["text"]) > 1000 for r in kept.collect()) == 1
    assert near_dedup.near_duplicate_classes(empty).count() == 0


def test_signatures_estimate_multiset_overlap():
    rng = np.random.default_rng(5)
    errors = []
    for _ in range(100):
        items = rng.integers(0, 2**62, 40).astype(np.uint64)
        a = rng.integers(1, 9, 40)
        b = np.maximum(0, a + rng.integers(-2, 3, 40))
        one, two = near_dedup.signatures([np.repeat(items, a), np.repeat(items, b)])
        errors.append((one == two).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum())
    assert abs(np.mean(errors)) < 0.03


def test_benchmark_items_are_found_with_errors(spark, docs, empty):
    item = "Which of the seven rivers runs north past the old glass works?"
    texts = [(1, f"before {item} after"), (2, item.upper().replace("SEVEN", "SEVFN")), (3, "which of the seven hills is highest"), (4, None)]
    found = decontamination.find_items(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame([(9, item), (8, None)], "item_id long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 9, 0), (2, 9, 1)]
    items = spark.createDataFrame([(9, item)], "item_id long, text string")
    assert decontamination.drop_contaminated(docs, items).count() == len(ROWS)
    assert decontamination.find_items(docs, items.limit(0)).count() == 0


def test_myers_distance_equals_the_table():
    rng = np.random.default_rng(7)
    for _ in range(50):
        item, text = ("".join(rng.choice(list("abc"), n)) for n in (8, 20))
        row = [0] * (len(text) + 1)
        for c in item:
            new = [row[0] + 1]
            for j, d in enumerate(text):
                new.append(min(row[j] + (c != d), row[j + 1] + 1, new[j] + 1))
            row = new
        assert decontamination.best_distance(item, text) == min(row)


def test_raking_meets_all_margins(spark, docs, empty):
    rng = np.random.default_rng(11)
    cells = spark.createDataFrame([(i % 4, i // 4, int(n)) for i, n in enumerate(rng.integers(1, 100, 24))], "a int, b int, tokens long")
    targets = {"a": [0.1, 0.2, 0.3, 0.4], "b": [1 / 6] * 6}
    tables = {m: spark.createDataFrame(list(enumerate(t)), f"{m} int, target double") for m, t in targets.items()}
    raked = [r.asDict() for r in mixing.rake(cells, tables).collect()]
    for margin, target in targets.items():
        weights = np.bincount([r[margin] for r in raked], [r["tokens"] * r["gain"] for r in raked])
        assert weights / weights.sum() == pytest.approx(target, abs=1e-4)
    lexicon = spark.createDataFrame([("word5", "numbers")], "keyword string, category string")
    sample = mixing.sample_to_targets(docs, lexicon)
    assert sample.columns == docs.columns and sample.count() <= len(ROWS)
    assert mixing.sample_to_targets(empty, lexicon).count() == 0


def test_topics_come_from_words_and_phrases_in_any_punctuation(spark):
    lexicon = spark.createDataFrame([("Launch", "rockets"), ("launch window", "dates"), ("sea ice", "earth"), ("ice", "cold")], "keyword string, category string")
    texts = {"The (launch), at last": "rockets", "a launch\nwindow; then sea ice": "dates", "Sea-ice and a launch": "earth", "launches": "other", "window, ice": "cold", None: "other"}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    assert {r["text"]: r["topic"] for r in mixing.measured(docs, lexicon).collect()} == texts


def test_every_small_source_has_its_own_target(spark):
    tokens = {"hot": 150_000} | {f"small{i}": 1000 for i in range(300)}
    docs = spark.createDataFrame([(s, "en", "other", n, 0.5) for s, n in tokens.items()], "source string, lang string, topic string, n_tokens long, draw double")
    expected = {r["source"]: r["n_tokens"] * r["probability"] for r in mixing.with_probabilities(docs, keep=0.5).collect()}
    parts = {s: n**mixing.TEMPER for s, n in tokens.items()}
    assert sum(expected.values()) == pytest.approx(0.5 * sum(tokens.values()))
    for source in ("hot", "small7"):
        assert expected[source] / sum(expected.values()) == pytest.approx(parts[source] / sum(parts.values()), rel=1e-4)


def test_warc_round_trip_and_damage(spark, tmp_path):
    # Made-up pages: two with equal content, an empty one, a URL with a line break.
    pages = [("urn:x:1", 1, "http://a.example/\r\nX: y", b"same"), ("urn:x:2", 2, None, b"same"), ("urn:x:3", 3, "http://b.example/", None)]
    captures = spark.createDataFrame(pages, "record_id string, rank long, target_uri string, payload binary")
    got = {r["record_id"]: r for r in warc.read_archives(warc.write_archives(captures, str(tmp_path))).collect()}
    assert got["urn:x:1"]["record_type"] == "revisit" and got["urn:x:1"]["refers_to"] == "urn:x:2"
    assert bytes(got["urn:x:2"]["payload"]) == b"same" and got["urn:x:3"]["payload_bytes"] == 0
    assert {r["payload_digest"] for r in got.values()} == {base64.b32encode(hashlib.sha1(b).digest()).decode() for b in (b"same", b"")}
    assert all(r["digests_match"] for r in got.values())

    record = warc.make_record("urn:x:1", None, "2024-01-01T00:00:00Z", b"payload", False, None)
    assert len(list(warc.gzip_members(io.BytesIO(record * 3), read_bytes=7))) == 3
    with pytest.raises(warc.BadArchive):
        list(warc.gzip_members(io.BytesIO(record[:-9])))
    # Deliberately corrupted content for the test.
    assert not warc.parse_record(gzip.decompress(record).replace(b"payload\r", b"pAyload\r"))["digests_match"]


def test_license_scan(spark, docs):
    texts = [
        (1, "Copyright (c) 2020 Some Body\n\n" + licenses.MIT.upper().replace("\n", " ")),
        (2, "intro\n  released under the MIT licence\nend"),
        (3, "nothing"),
        (4, None),
    ]
    found = licenses.scan_licenses(spark.createDataFrame(texts, "doc_id long, text string"), licenses.known_texts(spark)).collect()
    assert sorted((r["doc_id"], r["license"], r["scope"]) for r in found) == [(1, "MIT", "document"), (2, "MIT", "line")]
    assert licenses.scan_licenses(docs, licenses.known_texts(spark)).count() == 0


def test_whole_license_texts_and_their_notices_are_found(spark):
    texts = licenses.license_texts()
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "MPL-2.0", "BSD-2-Clause", "BSD-3-Clause", "CC0-1.0"} <= {name for name, _ in texts}
    texts += [("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."), ("GPL-2.0", "Released under the GNU GPL v2"), ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause")]
    # In upper case and below a made-up copyright line.
    docs = [(i, "Copyright (c) 2020 Some Body\n" + text.upper()) for i, (_, text) in enumerate(texts)]
    found = licenses.scan_licenses(spark.createDataFrame(docs, "doc_id long, text string"), licenses.known_texts(spark)).where("scope = 'document'")
    assert sorted((r["doc_id"], r["license"]) for r in found.collect()) == [(i, name) for i, (name, _) in enumerate(texts)]


def test_toxicity_learns_and_scores_whole_texts(spark, docs):
    rng = np.random.default_rng(13)
    plain = [" ".join(rng.choice(["stone", "river", "cloud", "grass", "lamp"], 30)) for _ in range(400)]
    texts = [t + (f" grumblefoo{i % 9} " if i % 4 == 0 else "") for i, t in enumerate(plain)]
    params = toxicity.train(texts, [int(i % 4 == 0) for i in range(400)])
    scores = toxicity.Scorer(params).score([" ".join(plain[:50]) + " grumblefoo99", " ".join(plain[:50]), "", None])
    assert scores[0] > 0.5 > scores[1]
    assert ((scores >= 0) & (scores <= 1)).all()
    assert toxicity.add_scores(docs, params).count() == len(ROWS)
