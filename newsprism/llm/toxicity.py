"""Toxicity scores from a small recurrent network over words and their characters, trained with numpy."""

from __future__ import annotations

import functools
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.session import ship_package

# Labelled documents to learn from, at most: those with the smallest hashes of their ids.
MAX_TRAINING_DOCS = 6000
# Windows of so many words, each starting half a window after the last.
WINDOW = 24
STEP = WINDOW // 2

_BUCKETS = 1 << 15  # for hashed words, and as many for hashed character runs
_INPUTS, _HIDDEN = 6, 8  # values for each word, and units in each direction
_UPDATES, _BATCH, _RATE = 150, 512, 0.01
_CHUNK = 4096  # windows scored at a time
_KNOWN_WORDS = 400_000  # kept from one batch to the next

Params = dict[str, np.ndarray]


def word_buckets(word: str) -> list[int]:
    """Buckets of a word: its own, then those of its runs of 4 characters with ends marked."""
    marked = f"<{word.lower()}>"
    runs = {marked[i : i + 4] for i in range(len(marked) - 3)} or {marked}
    return [crc32(marked.encode()) % _BUCKETS, *sorted(_BUCKETS + crc32(r.encode()) % _BUCKETS for r in runs)]


class Vocabulary:
    """Words by number, with the buckets of all of them in one array."""

    def __init__(self, words: list[str]) -> None:
        found = [word_buckets(w) for w in words]
        self.counts = np.array([len(f) for f in found], np.int64)
        self.buckets = np.fromiter(chain.from_iterable(found), np.int64)
        self.starts = np.cumsum(self.counts) - self.counts

    def of(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Buckets of some words, one word after another, and how many each has."""
        counts = self.counts[words]
        ends = np.cumsum(counts)
        return self.buckets[np.repeat(self.starts[words] - (ends - counts), counts) + np.arange(ends[-1] if len(ends) else 0)], counts


def embed(table: np.ndarray, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Inputs of words: their own vectors plus those of their character runs, scaled by the root of the runs' number."""
    return np.add.reduceat(table[buckets] * _scales(counts)[:, None], np.cumsum(counts) - counts) if len(counts) else np.zeros((0, table.shape[1]))


def _scales(counts: np.ndarray) -> np.ndarray:
    scales = np.repeat(1 / np.sqrt(np.maximum(counts - 1, 1)), counts)
    scales[np.cumsum(counts) - counts] = 1
    return scales


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _gru(x: np.ndarray, u: np.ndarray, tape: list | None = None) -> np.ndarray:
    """States of a gated recurrent layer; ``x`` holds the gates' inputs as (time, window, 3 * units)."""
    n, h = _HIDDEN, np.zeros((x.shape[1], _HIDDEN), x.dtype)
    states = np.empty((x.shape[0], x.shape[1], n), x.dtype)
    for t in range(x.shape[0]):
        own = h @ u
        gates = sigmoid(x[t, :, : 2 * n] + own[:, : 2 * n])
        keep, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(x[t, :, 2 * n :] + reset * own[:, 2 * n :])
        if tape is not None:
            tape.append((h, keep, reset, new, own[:, 2 * n :]))
        h = new + keep * (h - new)
        states[t] = h
    return states


def _gru_back(d_states: np.ndarray, u: np.ndarray, tape: list) -> tuple[np.ndarray, np.ndarray]:
    """Gradients for the gates' inputs and the recurrent weights."""
    d_u, d_h = np.zeros_like(u), np.zeros_like(d_states[0])
    d_x = np.empty((*d_states.shape[:2], 3 * _HIDDEN), u.dtype)
    for t in reversed(range(len(tape))):
        h, keep, reset, new, own = tape[t]
        d_h = d_h + d_states[t]
        d_new = d_h * (1 - keep) * (1 - new**2)
        d_keep = d_h * (h - new) * keep * (1 - keep)
        d_reset = d_new * own * reset * (1 - reset)
        d_x[t] = np.concatenate([d_keep, d_reset, d_new], axis=1)
        d_own = np.concatenate([d_keep, d_reset, d_new * reset], axis=1)
        d_u += h.T @ d_own
        d_h = d_h * keep + d_own @ u.T
    return d_x, d_u


def forward(p: Params, forth: np.ndarray, back: np.ndarray, mask: np.ndarray, tape: dict | None = None) -> np.ndarray:
    """Logit of each window from both directions' states, pooled by attention over its words."""
    tapes = ([], []) if tape is not None else (None, None)
    states = np.concatenate([_gru(forth, p["u_forth"], tapes[0]), _gru(back[::-1], p["u_back"], tapes[1])[::-1]], axis=2)
    hidden = np.tanh(states @ p["attend"])
    weight = np.where(mask, np.exp(hidden @ p["query"]), 0)
    weight = weight / weight.sum(0)
    pooled = np.einsum("tb,tbh->bh", weight, states)
    if tape is not None:
        tape |= {"tapes": tapes, "states": states, "hidden": hidden, "weight": weight, "pooled": pooled}
    return pooled @ p["out"] + p["bias"]


def _gradients(p: Params, x: np.ndarray, mask: np.ndarray, label: np.ndarray) -> tuple[Params, np.ndarray]:
    """Gradients of the mean log loss for the parameters and for the words' inputs."""
    tape: dict = {}
    logit = forward(p, x @ p["w_forth"] + p["b_forth"], x @ p["w_back"] + p["b_back"], mask, tape)
    d_logit = (sigmoid(logit) - label) / len(label)
    states, hidden, weight = tape["states"], tape["hidden"], tape["weight"]
    d_pooled = d_logit[:, None] * p["out"]
    d_weight = np.einsum("tbh,bh->tb", states, d_pooled)
    d_score = weight * (d_weight - (weight * d_weight).sum(0))
    d_hidden = d_score[:, :, None] * p["query"] * (1 - hidden**2)
    d_states = weight[:, :, None] * d_pooled + d_hidden @ p["attend"].T
    g = {
        "out": tape["pooled"].T @ d_logit,
        "bias": d_logit.sum(keepdims=True),
        "query": np.einsum("tb,tbk->k", d_score, hidden),
        "attend": np.einsum("tbh,tbk->hk", states, d_hidden),
    }
    d_forth, g["u_forth"] = _gru_back(d_states[:, :, :_HIDDEN], p["u_forth"], tape["tapes"][0])
    d_back, g["u_back"] = _gru_back(d_states[::-1, :, _HIDDEN:], p["u_back"], tape["tapes"][1])
    d_input = np.zeros_like(x)
    for name, d in (("forth", d_forth), ("back", d_back[::-1])):
        g[f"w_{name}"], g[f"b_{name}"] = np.einsum("tbi,tbg->ig", x, d), d.sum((0, 1))
        d_input += d @ p[f"w_{name}"].T
    return g, d_input


def window_starts(n_words: int) -> np.ndarray:
    """Starts of overlapping windows that cover all words; a text without words has one empty window."""
    return np.arange(0, max(n_words - STEP, 1), STEP)


def train(texts: list[str], labels: list[int], seed: int = 0) -> Params:
    """Fit the network to labelled texts.

    The vectors of words and character runs start from their log odds in the
    two classes.  They also choose the windows to learn from: the most telling
    ones of each text, and for texts with label 0 one more at random.
    """
    rng = np.random.default_rng(seed)
    label = np.array(labels, float)
    numbers: dict[str, int] = {}
    words = [np.array([numbers.setdefault(w, len(numbers)) for w in t.split()], np.int64) for t in texts]
    vocabulary = Vocabulary(list(numbers))
    present = np.zeros((2, 2 * _BUCKETS))
    for found, y in zip(words, labels, strict=True):
        present[int(y), np.unique(vocabulary.of(np.unique(found))[0])] += 1
    rate = (present + 0.5) / (np.array([[(label == 0).sum()], [(label == 1).sum()]]) + 1)
    # Rare features tell little, however one-sided they are.
    odds = np.log(rate[1] / rate[0]) * present.sum(0) / (present.sum(0) + 5)

    size = {"u": (_HIDDEN, 3 * _HIDDEN), "w": (_INPUTS, 3 * _HIDDEN)}
    p = {f"{k}_{way}": rng.normal(0, 0.3, s) for k, s in size.items() for way in ("forth", "back")}
    p |= {f"b_{way}": np.zeros(3 * _HIDDEN) for way in ("forth", "back")}
    p |= {"attend": rng.normal(0, 0.3, (2 * _HIDDEN, _HIDDEN)), "query": rng.normal(0, 0.3, _HIDDEN), "out": rng.normal(0, 0.3, 2 * _HIDDEN), "bias": np.zeros(1)}
    table = p["embedding"] = rng.normal(0, 0.05, (2 * _BUCKETS, _INPUTS))
    table[:_BUCKETS, 0] += odds[:_BUCKETS]
    table[_BUCKETS:, 1] += odds[_BUCKETS:]

    telling = embed(table[:, :2], vocabulary.buckets, vocabulary.counts).sum(1)
    windows, targets = [], []
    for found, y in zip(words, labels, strict=True):
        if not len(found):
            continue
        starts = window_starts(len(found))
        best = int(np.argmax(telling[found])) // STEP
        chosen = {int(starts[min(best, len(starts) - 1)])} | ({int(rng.choice(starts))} if not y else set())
        for s in chosen:
            own = found[s : s + WINDOW]
            windows.append(np.pad(own, (0, WINDOW - len(own)), constant_values=-1))
            targets.append(float(y))
    windows, targets = np.array(windows).reshape(-1, WINDOW), np.array(targets)
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in p.items()}
    turn = 0
    while turn < _UPDATES and len(windows):
        for batch in np.array_split(rng.permutation(len(windows)), -(-len(windows) // _BATCH)):
            mask = windows[batch].T >= 0
            used, place = np.unique(windows[batch].T[mask], return_inverse=True)
            buckets, counts = vocabulary.of(used)
            x = np.zeros((*mask.shape, _INPUTS))
            x[mask] = embed(table, buckets, counts)[place]
            g, d_input = _gradients(p, x, mask, targets[batch])
            turn += 1
            for k, grad in g.items():
                first, second = moments[k]
                first += 0.1 * (grad - first)
                second += 0.001 * (grad**2 - second)
                p[k] -= _RATE * (first / (1 - 0.9**turn)) / (np.sqrt(second / (1 - 0.999**turn)) + 1e-8)
            d_words = np.zeros((len(used), _INPUTS))
            np.add.at(d_words, place, d_input[mask])
            np.subtract.at(table, buckets, np.repeat(d_words, counts, axis=0) * _scales(counts)[:, None])
    return {k: v.astype(np.float32) for k, v in p.items()}


class Scorer:
    """Scores texts by the highest of their windows."""

    def __init__(self, params: Params) -> None:
        self.params = params
        self._forget()

    def _forget(self) -> None:
        """Start over with no words known: row 0 of the gates' inputs is for no word."""
        self.rows: dict[str, int] = {}
        self.inputs = np.zeros((1, 6 * _HIDDEN), np.float32)

    def _learn(self, words: set[str]) -> None:
        """Put the gates' inputs of new words for both directions into rows of their own."""
        new = [w for w in words if w not in self.rows]
        if not new:
            return
        self.rows.update(zip(new, range(len(self.inputs), len(self.inputs) + len(new)), strict=True))
        vocabulary, p = Vocabulary(new), self.params
        x = embed(p["embedding"], vocabulary.buckets, vocabulary.counts)
        added = np.concatenate([x @ p["w_forth"] + p["b_forth"], x @ p["w_back"] + p["b_back"]], axis=1)
        self.inputs = np.concatenate([self.inputs, added.astype(np.float32)])

    def score(self, texts: list[str | None]) -> np.ndarray:
        if len(self.rows) > _KNOWN_WORDS:
            self._forget()
        found = [(text or "").split() for text in texts]
        self._learn(set(chain.from_iterable(found)))
        best, pending, size = np.full(len(texts), -np.inf), [], 0
        for i, own in enumerate(found):
            ids = np.fromiter(map(self.rows.__getitem__, own), np.int64, len(own))
            starts = window_starts(len(ids))
            ids = np.concatenate([ids, np.zeros(WINDOW, np.int64)])
            pending.append((np.full(len(starts), i), ids[starts[:, None] + np.arange(WINDOW)]))
            size += len(starts)
            if size >= _CHUNK or i == len(texts) - 1:
                owner, windows = (np.concatenate(x) for x in zip(*pending, strict=True))
                for at in range(0, len(owner), _CHUNK):
                    np.maximum.at(best, owner[at : at + _CHUNK], self._logits(windows[at : at + _CHUNK]))
                pending, size = [], 0
        return sigmoid(best)

    def _logits(self, windows: np.ndarray) -> np.ndarray:
        x, mask = self.inputs[windows.T], windows.T > 0
        mask[0] = True
        return forward(self.params, x[:, :, : 3 * _HIDDEN], x[:, :, 3 * _HIDDEN :], mask)


def fit(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> Params:
    """Train on at most ``max_docs`` documents (``doc_id``, ``text``) that have a label (``doc_id``, ``toxic``)."""
    chosen = labels.where("toxic is not null").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs)
    rows = docs.select("doc_id", "text").where("text is not null").join(chosen, "doc_id").orderBy("doc_id").collect()
    return train([r["text"] for r in rows], [r["toxic"] for r in rows])


def add_scores(docs: DataFrame, params: Params) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document, from all windows of its whole text.

    NULL and empty texts get the score of an empty window.
    """
    ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(params)
    return docs.select("doc_id", "text").mapInArrow(functools.partial(_score, shared=shared), "doc_id long, score double")


def _score(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    scorer = Scorer(shared.value)
    for batch in batches:
        for part in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
            scores = scorer.score(part.column("text").to_pylist())
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(scores.astype(np.float64))], names=["doc_id", "score"])
