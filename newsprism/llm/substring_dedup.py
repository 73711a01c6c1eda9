"""Remove passages that a smaller document already holds: seeds are joined, then extended to maximal repeats."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.columns import text_or_empty, without
from newsprism.llm.perfect_hash import mix
from newsprism.llm.word_arrays import BASE, ranges, run_hashes, smallest_at, word_hashes
from newsprism.session import ship_package

# Repeats of at least this many words are removed.
MIN_WORDS = 13
# A seed is a run of so many words; every repeat holds one that is chosen in both places.
SEED_WORDS = 7
# Words that a task hashes at a time, and windows that meet in one group; each takes some 100 bytes.
BLOCK_WORDS = 1_000_000
GROUP_WINDOWS = 4_000_000
# Bytes of text per word, a little less than usual.
WORD_BYTES = 6

# A span is one number: its first window, and below so many bits the number of its windows.
_LENGTH_BITS = 31
_NO_ID = -(2**63)  # stands for a NULL doc_id, which is below all others


def drop_repeated_passages(docs: DataFrame) -> DataFrame:
    """Remove each word in a run of ``MIN_WORDS`` words that also starts in a document with a smaller doc_id.

    Needs ``doc_id`` and ``text``.  Runs are judged on the texts as given, not
    on what is left of them, and lie within one document.  ``text`` becomes the
    kept words joined by single spaces; ``n_words`` (before) and ``removed``
    (maximal repeats, as first word and number of words) are added.  NULL and
    empty texts have no words; rows that share a doc_id never remove each
    other's words, and a NULL doc_id is below all others.

    Each window of ``MIN_WORDS`` words holds a seed: of the ``SEED_WORDS``-word
    runs in it, the one with the smallest hash.  Equal windows have equal seeds,
    and neighbouring windows mostly share one, so only seeds are shuffled, each
    with 32-bit hashes of the windows that extend it to the left and right.
    Documents meet at a seed, and the extensions found in a smaller document
    chain up to maximal repeats.  A passage that many documents share costs a
    seed's group one entry per block of text, since each block first settles
    repeats within itself.  Groups grow in number, not in size, with the corpus.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = without(docs, "n_words", "removed")
    keyed = docs.withColumns({
        "_doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)),
        "_variant": F.xxhash64(text_or_empty()).bitwiseAND(F.lit(0xFFFFFFFF)),
    })
    texts = keyed.select("_doc", "_variant", F.col("text").cast("binary").alias("text"))
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = max(1, size // (WORD_BYTES * GROUP_WINDOWS), int(spark.conf.get("spark.sql.shuffle.partitions")))
    seeds = texts.mapInArrow(functools.partial(_seeds, groups=groups), "seed_group int, random binary, regular binary, known binary")
    seeds = seeds.repartition(groups, "seed_group")

    def extend(table: pa.Table) -> pa.Table:
        return _extend(table)

    spans = seeds.groupBy("seed_group").applyInArrow(extend, "_doc long, _variant long, span long")
    spans = spans.groupBy("_doc", "_variant").agg(F.collect_list("span").alias("_spans"))
    rest = [c for c in docs.columns if c != "text"]
    found = keyed.join(spans, ["_doc", "_variant"], "left")
    found = found.select(F.struct(*[F.col(f"`{c}`") for c in rest]).alias("_rest"), F.col("text").cast("binary").alias("text"), "_spans")
    schema = f"_rest {found.schema['_rest'].dataType.simpleString()}, text string, n_words long, removed array<struct<first:int,words:int>>"
    cut = found.mapInArrow(_cut, schema).select("_rest.*", "text", "n_words", "removed")
    return cut.select(*[F.col(f"`{c}`") for c in docs.columns], "n_words", "removed")


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Documents, variants, words per text and word hashes of some texts, in the order of documents."""
    texts, words = [], 0
    for batch in batches:
        for doc, variant, text in zip(*[batch.column(c).to_pylist() for c in ("_doc", "_variant", "text")], strict=True):
            found = word_hashes(text)
            if len(found) < MIN_WORDS:
                continue
            texts.append((doc, variant, found))
            words += len(found)
            if words >= BLOCK_WORDS:
                yield _block(texts)
                texts, words = [], 0
    if texts:
        yield _block(texts)


def _block(texts: list[tuple[int, int, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    texts.sort(key=lambda t: t[:2])
    docs, variants, hashes = zip(*texts, strict=True)
    return np.array(docs, np.int64), np.array(variants, np.int64), np.array([len(h) for h in hashes]), np.concatenate(hashes)


def _seeds(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """For each group of seeds, what a block has of it, as packed arrays."""
    for docs, variants, counts, words in _blocks(batches):
        first = np.cumsum(counts) - counts
        text = np.repeat(np.arange(len(docs)), counts)
        start = np.flatnonzero(text[: len(text) - MIN_WORDS + 1] == text[MIN_WORDS - 1 :])
        windows, runs = run_hashes(words, MIN_WORDS)[start], run_hashes(words, SEED_WORDS)
        seed = smallest_at(runs, MIN_WORDS - SEED_WORDS + 1)[start]
        text, place = text[start], start - first[text[start]]

        # Within the block, all but the smallest document lose a window at once.
        lost = _in_smaller(windows, docs[text])
        known = _spans(text[lost], place[lost])
        start, windows, seed, text, place = (x[~lost] for x in (start, windows, seed, text, place))
        if not start.size:
            head = np.empty(0, np.int64)
        else:
            head = np.flatnonzero(np.r_[True, (seed[1:] != seed[:-1]) | (start[1:] != start[:-1] + 1)])
        length = np.diff(np.r_[head, len(start)])
        anchor = runs[seed[head]]
        group = ((anchor >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)

        order = np.argsort(group, kind="stable")
        cuts = np.searchsorted(group[order], np.arange(groups + 1))
        own = np.searchsorted(known[0], np.arange(len(docs) + 1))
        for g in np.flatnonzero(np.diff(cuts)):
            chosen = order[cuts[g] : cuts[g + 1]]
            inside = ranges(head[chosen], length[chosen])
            here, per_text = np.unique(text[head[chosen]], return_counts=True)
            regular = [[len(here), len(chosen)], np.diff(docs[here], prepend=0), variants[here], per_text, place[head[chosen]], length[chosen]]
            random = anchor[chosen].tobytes() + (windows[inside] & np.uint64(0xFFFFFFFF)).astype(np.uint32).tobytes()
            yield _message(int(g), random, _pack(regular), None)
        if known[0].size:
            there = np.flatnonzero(np.diff(own))
            settled = [[len(there), len(known[0])], docs[there], variants[there], np.diff(own)[there], known[1], known[2]]
            yield _message(int(mix(docs[:1].view(np.uint64))[0] % np.uint64(groups)), None, None, _pack(settled))


def _message(group: int, random: bytes | None, regular: bytes | None, known: bytes | None) -> pa.RecordBatch:
    columns = {"seed_group": pa.array([group], pa.int32())} | {k: pa.array([v], pa.binary()) for k, v in (("random", random), ("regular", regular), ("known", known))}
    return pa.RecordBatch.from_pydict(columns)


def _pack(arrays: list) -> bytes:
    """Arrays of integers in few bytes: by the place of each byte, then compressed."""
    flat = np.concatenate([np.asarray(a, np.int64) for a in arrays])
    planes = np.ascontiguousarray(flat.view(np.uint8).reshape(-1, 8).T).tobytes()
    return len(flat).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(data: bytes) -> tuple[np.ndarray, ...]:
    """What ``_pack`` was given, without the two leading lengths."""
    n = int.from_bytes(data[:8], "little")
    planes = np.frombuffer(pa.decompress(data[8:], decompressed_size=8 * n, codec="zstd", asbytes=True), np.uint8)
    flat = np.ascontiguousarray(planes.reshape(8, n).T).view(np.int64).ravel()
    texts, runs = flat[:2]
    return tuple(np.split(flat[2:], np.cumsum([texts, texts, texts, runs])))


def _in_smaller(windows: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """Whether an equal window lies in a smaller document."""
    if not windows.size:
        return np.empty(0, bool)
    order = np.argsort(windows)
    new = np.r_[True, windows[order[1:]] != windows[order[:-1]]]
    smallest = np.minimum.reduceat(docs[order], np.flatnonzero(new))
    smaller = np.empty(len(windows), bool)
    smaller[order] = docs[order] > smallest[np.cumsum(new) - 1]
    return smaller


def _spans(text: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, first window and length of each run of neighbouring windows; both inputs ascend together."""
    if not text.size:
        return text, place, place
    head = np.flatnonzero(np.r_[True, (text[1:] != text[:-1]) | (place[1:] != place[:-1] + 1)])
    return text[head], place[head], np.diff(np.r_[head, len(text)])


def _extend(table: pa.Table) -> pa.Table:
    """The windows around the seeds of one group that a smaller document has too, by text."""
    parts, settled = [], []
    for random, regular, known in zip(*[table.column(c).to_pylist() for c in ("random", "regular", "known")], strict=True):
        if known:
            settled.append(_unpack(known))
            continue
        docs, variants, per_text, place, length = _unpack(regular)
        anchors = np.frombuffer(random, np.uint64, len(place))
        extensions = np.frombuffer(random, np.uint32, offset=8 * len(place)).astype(np.uint64)
        run_of = np.repeat(np.arange(len(place)), length)
        windows = mix(anchors[run_of] + extensions * np.uint64(BASE))
        parts.append((np.cumsum(docs), variants, np.repeat(np.arange(len(docs)), per_text)[run_of], ranges(place, length), windows))

    found = []

    def add(docs: np.ndarray, variants: np.ndarray, text: np.ndarray, place: np.ndarray, length: np.ndarray) -> None:
        found.append((docs[text], variants[text], place << _LENGTH_BITS | length))

    for docs, variants, per_text, place, length in settled:
        add(docs, variants, np.repeat(np.arange(len(docs)), per_text), place, length)
    if parts:
        smaller = _in_smaller(np.concatenate([p[4] for p in parts]), np.concatenate([p[0][p[2]] for p in parts]))
        for (docs, variants, text, place, _), lost in zip(parts, np.split(smaller, np.cumsum([len(p[4]) for p in parts])[:-1]), strict=True):
            add(docs, variants, *_spans(text[lost], place[lost]))
    columns = [np.concatenate([np.empty(0, np.int64), *values]) for values in zip(*found, strict=True)] if found else [np.empty(0, np.int64)] * 3
    return pa.table(dict(zip(("_doc", "_variant", "span"), columns, strict=True)))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text without the words of its repeated windows."""
    removed_type = pa.list_(pa.struct([("first", pa.int32()), ("words", pa.int32())]))
    for batch in batches:
        texts, counts, removed = [], [], []
        for text, found in zip(batch.column("text").to_pylist(), batch.column("_spans"), strict=True):
            words, own = (text or b"").split(), []
            counts.append(len(words))
            if found.is_valid and len(found):
                spans = found.values.to_numpy()
                first, length = spans >> _LENGTH_BITS, spans & ((1 << _LENGTH_BITS) - 1)
                change = np.zeros(len(words) + 1, np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, first + length + MIN_WORDS - 1, -1)
                covered = np.cumsum(change) > 0
                edges = np.flatnonzero(np.diff(covered, prepend=False))
                own = [{"first": int(a), "words": int(b - a)} for a, b in edges.reshape(-1, 2)]
                words = [w for w, lost in zip(words, covered, strict=False) if not lost]
            texts.append(None if text is None else b" ".join(words))
            removed.append(own)
        arrays = [batch.column("_rest"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, removed_type)]
        yield pa.RecordBatch.from_arrays(arrays, names=["_rest", "text", "n_words", "removed"])
