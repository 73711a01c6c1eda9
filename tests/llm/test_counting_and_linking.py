"""Phrase counts, whitened embeddings and linked texts against brute force on made-up rows."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from newsprism.llm import collocations, jobs, phrase_trie, set_join, whitening
from newsprism.llm.word_arrays import word_hashes

UPPER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
DDL = "doc_id long, text string, lang string, word string, n long"


def _texts(seed=0, n=60):
    """Made-up texts over few words, so that phrases repeat, with copies, near copies and odd rows."""
    random = np.random.default_rng(seed)
    vocabulary = ["Red", "moon", "of", "the", "old", "café", "sky", "it\x00is"]
    rows = []
    for i in range(n):
        words = [vocabulary[min(int(x), 7)] for x in random.exponential(2.5, random.integers(1, 120))]
        text = "".join(w + str(random.choice([" ", " ", " ", "  ", "\t", ", ", ".\n"])) for w in words)
        rows.append((i, text, ["en", "fr", None][i % 3], "x", 1))
    long = " ".join(f"w{i}" for i in range(200))
    rows += [(n, long, "en", None, None), (n + 1, long.upper(), "en", None, None), (n + 2, long.replace("w7 ", "other "), "en", None, None)]
    return [*rows, (n + 3, None, "en", "x", 1), (n + 4, "", None, "x", 1), (n + 5, " \n", "en", "x", 1), (None, rows[0][1], "en", "x", 1), (n + 6, "two words", "en", "x", 1)]


def phrases_by_force(rows, min_count, top):
    counts, n_words = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", (text or "").translate(UPPER)):
            words = re.findall("[^ \t]+", piece)
            n_words[lang] += len(words)
            counts[lang].update(tuple(words[i : i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    found = []
    for lang, f in counts.items():
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        listed = []
        for p, a in candidates.items():
            if any(100 * b >= 50 * a for q, b in candidates.items() if len(q) > len(p) and p in (q[:2], q[1:])):
                continue
            score, k = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            listed.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        found += [(lang, i, p.decode(), -a, left, right, n_words[lang], -s) for i, (s, a, p, left, right) in enumerate(sorted(listed)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("limits", [{}, {"MAX_PHRASES": 20, "_BLOCK_WORDS": 50}, {"MAX_IDS": 60, "_BLOCK_WORDS": 50}])
def test_phrases_against_brute_force(spark, monkeypatch, limits):
    """Also with so little memory that tries burst, spill and start anew."""
    for name, value in limits.items():
        monkeypatch.setattr(collocations, name, value)
    monkeypatch.setattr(phrase_trie, "BURST", 10)
    rows = _texts()
    batches = spark.createDataFrame([(lang or "und", (text or "").encode()) for _, text, lang, *_ in rows], "lang string, text binary").toArrow().to_batches()
    runs = [row | {"part": 0} for batch in collocations._runs(iter(batches), 3) for row in batch.to_pylist()]
    import pyarrow as pa

    merged = collocations._merge(pa.Table.from_pylist(runs, collocations._ARROW_RUN), 1).to_pylist()
    got = {(r["lang"], r["word"]): r["n"] for r in merged if r["word"]}
    want = Counter()
    for _, text, lang, *_ in rows:
        want.update((lang or "und", w) for w in re.findall("[^ \t.,;:!?\n\x0b\x0c\r]+", (text or "").translate(UPPER)))
    assert got == want
    if not limits:
        found = collocations.mine_phrases(spark.createDataFrame(rows, DDL), min_count=3, top=25)
        assert sorted(map(tuple, found.collect())) == phrases_by_force(rows, 3, 25)


def test_no_phrases_in_an_empty_table(spark):
    assert collocations.mine_phrases(spark.createDataFrame([], DDL)).count() == 0


def test_word_hashes_depend_on_words_only():
    text = "Aé b\x00 b  longer\nAé\tb".encode()
    a, b0, b, longer, a2, b2 = word_hashes(text).tolist()
    assert (a, b) == (a2, b2) and len({a, b0, b, longer}) == 4
    assert word_hashes(b"AB x", lower=True).tolist() == word_hashes(b" ab\tx").tolist()
    assert word_hashes(None).size == word_hashes(b" \n").size == 0
    words = [f"word{i}".encode() for i in range(250_000)]
    assert np.array_equal(word_hashes(b" ".join(words)), np.concatenate([word_hashes(w) for w in words[:9]] + [word_hashes(b" ".join(words[9:]))]))


def links_by_force(rows):
    sets = []
    for doc_id, text, *_ in rows:
        words = re.findall("[^ \t\n\x0b\x0c\r]+", (text or "").translate(UPPER))
        sets.append((doc_id, {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))}))
    label = list(range(len(sets)))
    for i, (_, a) in enumerate(sets):
        for j, (_, b) in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 90 * len(a | b):
                label = [label[j] if x == label[i] else x for x in label]
    ids = defaultdict(list)
    for (doc_id, _), x in zip(sets, label, strict=True):
        ids[x].append(doc_id)
    smallest = {x: min((i for i in found if i is not None), default=None) for x, found in ids.items()}
    return sorted(((doc_id, len(s), smallest[x]) for (doc_id, s), x in zip(sets, label, strict=True)), key=str)


def test_links_against_all_pairs(spark):
    """With a group of near copies whose original is missing, so that some are linked only through others."""
    words = [f"w{i}" for i in range(150)]
    copies = [(1000 + i, " ".join([*words[: 3 * i], f"edit{i}", *words[3 * i + 1 :]]), "en", "x", 1) for i in range(40)]
    further = [(2000 + i, " ".join(words[i : 140 + i // 2]), "en", "x", 1) for i in range(0, 20, 2)]
    rows = [*_texts(), *copies, *further]
    got = set_join.linked_texts(spark.createDataFrame(rows, DDL))
    assert got.columns == ["doc_id", "n_shingles", "component_id"]
    assert sorted(map(tuple, got.collect()), key=str) == links_by_force(rows)
    assert set_join.linked_texts(spark.createDataFrame([], DDL)).count() == 0


def test_whitening_against_all_eigenvectors(spark, tmp_path, monkeypatch):
    """Made-up vectors with NULL, empty and broken ones; parts of tasks are also added up by other tasks."""
    monkeypatch.setattr(whitening, "FAN_IN", 1)
    random = np.random.default_rng(1)
    vectors = (random.standard_normal((300, 50)) * np.linspace(2, 0.5, 50)).round(3)
    odd = [(None, None), (900, []), (901, [None] + [0.0] * 49), (902, [float("nan")] + [0.0] * 49), (903, [float("inf")] + [0.0] * 49), (904, [1.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    spark.createDataFrame(rows, "vec_id long, embedding array<double>").repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = sorted(jobs.embedding_whitening(spark, str(tmp_path)).collect())
    assert len(got) == 300 * 8 and got[0].n == 300 and got[0].identity_error < 1e-9
    x = np.floor(1024 * vectors) + 100_000
    centred = x - x.mean(axis=0)
    values, components = np.linalg.eigh(centred.T @ centred / 300)
    want = (centred @ components / np.sqrt(values))[:, ::-1][:, :8]
    white = np.array([r.whitened for r in got]).reshape(-1, 8)
    assert np.allclose(white * np.sign((white * want).sum(axis=0)), want, atol=1e-7)
    assert np.allclose([r.explained for r in got[:8]], values[::-1][:8] / values.sum())
    sums = [int(s) for s in x.sum(axis=0)]
    assert [r.deviation for r in got[::8]] == [sum((300 * int(a) - s) ** 2 for a, s in zip(row, sums, strict=True)) for row in x]


def test_whitening_of_vectors_that_do_not_vary(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    for table in (same, same.limit(0)):
        vectors = whitening.fixed_point(table)
        assert whitening.whiten(vectors, whitening.fit(vectors)).count() == 0
