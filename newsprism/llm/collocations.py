"""Mine phrases of two or three words that occur together more often than their parts suggest."""

from __future__ import annotations

import functools
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from newsprism.llm.columns import text_or_empty
from newsprism.llm.perfect_hash import mix
from newsprism.llm.phrase_trie import MAX_IDS, MAX_PHRASES, MAX_WORDS, WORD_BITS, PhraseTrie, pack
from newsprism.llm.word_arrays import ranges
from newsprism.session import materialize, ship_package

# A phrase that occurs less often is no candidate.
MIN_COUNT = 10
# Phrases listed for each language.
TOP = 2000
# A phrase is left out if a longer candidate around it has at least this share of its occurrences, in percent.
COVERED_PERCENT = 50
SCORE_SCALE = 1_000_000

_BLOCK_WORDS = 500_000
_GROUP_PHRASES = 2_000_000
_PHRASE_BYTES = 4  # bytes of text for each different phrase of a task, a little less than usual
_BREAK = b"\xff"  # between pieces; never a part of a text in UTF-8
# Breaks become line feeds, tabs become spaces, and A-Z become lower case.
_PLAIN = bytes(10 if chr(c) in ".,;:!?\n\v\f\r" else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c for c in range(256))

_RUN = {
    "firsts": np.uint64, "first_sizes": np.uint32,
    "seconds": np.uint64, "second_counts": np.uint32, "second_sizes": np.uint32,
    "thirds": np.uint64, "third_counts": np.uint32,
}
_RUN_SCHEMA = "part int, lang string, names binary, " + ", ".join(f"{c} binary" for c in _RUN)
_COUNT_SCHEMA = "lang string, first long, second long, third long, n long, word string"


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Needs ``text`` and ``lang``; NULL texts are empty, and a NULL language is
    'und'.  Texts are cut into pieces at punctuation and line breaks, and pieces
    into words at spaces and tabs; A-Z count as lower case.  ``a`` is how often
    the phrase occurs within pieces, ``n`` the number of words of the language.
    ``l`` and ``r`` are the counts of the two parts at the cut where
    ``score`` = floor(10^6 a a / (l r)) is lowest, the first of such cuts.
    Phrases that mostly occur inside a longer candidate are left out.  Ties go
    to the higher ``a``, then to the phrase that is smaller byte by byte.
    """
    counted = phrase_counts(docs, min_count)
    words = counted.where("first <> 0 and second = 0").select("lang", F.col("first").alias("w"), F.col("n").alias("n_w"), "word")
    pairs = counted.where("second <> 0 and third = 0").select("lang", "first", "second", F.col("n").alias("a"))
    triples = counted.where("third <> 0").select("lang", "first", "second", "third", F.col("n").alias("a"))

    def word(at: str, count: str) -> DataFrame:
        return words.select("lang", F.col("w").alias(at), F.col("n_w").alias(count))

    def pair(a: str, b: str, count: str) -> DataFrame:
        return pairs.select("lang", F.col("first").alias(a), F.col("second").alias(b), F.col("a").alias(count))

    inside = triples.select("lang", "first", "second", "a").union(triples.select("lang", "second", "third", "a"))
    inside = inside.groupBy("lang", "first", "second").agg(F.max("a").alias("longer"))
    free = pairs.join(inside, ["lang", "first", "second"], "left").where(F.expr(f"longer is null or 100 * longer < {COVERED_PERCENT} * a"))
    two = free.join(word("first", "l1"), ["lang", "first"]).join(word("second", "r1"), ["lang", "second"])
    two = two.select("lang", "first", "second", F.lit(0).cast("long").alias("third"), "a", F.array(_cut(1, "l1", "r1")).alias("cuts"))
    three = triples.join(word("first", "l1"), ["lang", "first"]).join(pair("second", "third", "r1"), ["lang", "second", "third"])
    three = three.join(pair("first", "second", "l2"), ["lang", "first", "second"]).join(word("third", "r2"), ["lang", "third"])
    three = three.select("lang", "first", "second", "third", "a", F.array(_cut(1, "l1", "r1"), _cut(2, "l2", "r2")).alias("cuts"))
    scored = two.union(three).withColumn("cut", F.array_min("cuts")).select("lang", "first", "second", "third", "a", "cut.*")

    # Phrases are spelled out only for those that can be listed.
    order = [F.desc("score"), F.desc("a")]
    found = scored.withColumn("rank", F.rank().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top).drop("rank")
    for at in ("first", "second", "third"):
        found = found.join(words.select("lang", F.col("w").alias(at), F.col("word").alias(f"{at}_word")), ["lang", at], "left")
    found = found.withColumn("phrase", F.concat_ws(" ", "first_word", "second_word", "third_word"))
    found = found.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order, "phrase"))).where(F.col("rank") <= top)
    totals = counted.where("first = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return found.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def _cut(k: int, left: str, right: str) -> Column:
    """Score of the phrase cut after ``k`` words, in whole numbers of up to 38 digits."""
    a, left_n, right_n = (f"cast({c} as decimal(19,0))" for c in ("a", left, right))
    score = F.expr(f"(cast({SCORE_SCALE} as decimal(7,0)) * {a} * {a}) div ({left_n} * {right_n})")
    return F.struct(score.cast("long").alias("score"), F.lit(k).alias("k"), F.col(left).alias("l"), F.col(right).alias("r"))


def phrase_counts(docs: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """How often every phrase of one to three words occurs in each language, for those that occur ``min_count`` times.

    Words stand as 64-bit hashes ``first``, ``second`` and ``third`` (0: none);
    ``word`` spells out single words.  Rows with ``first`` 0 add up to the
    number of all words of a language.

    Each task counts its phrases in a trie and writes whole subtrees as sorted
    runs, dealt to parts by the hash of their first two words, when the trie
    outgrows its memory and at the end.  The runs of a part are merged in one
    place; a very frequent first word is spread over many parts.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // (_PHRASE_BYTES * _GROUP_PHRASES))
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), text_or_empty().cast("binary").alias("text"))
    runs = texts.mapInArrow(functools.partial(_runs, parts=parts), _RUN_SCHEMA).repartition(parts, "part")

    def merge(table: pa.Table) -> pa.Table:
        return _merge(table, min_count)

    return materialize(runs.groupBy("part").applyInArrow(merge, _COUNT_SCHEMA), "phrases")


class _Ids(dict):
    """Numbers words from 1 as they come; a break between pieces is 0."""

    def __init__(self) -> None:
        super().__init__({_BREAK: 0})
        self.names = [_BREAK]

    def __missing__(self, word: bytes) -> int:
        value = self[word] = len(self.names)
        self.names.append(word)
        return value


def _runs(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    ids, tries, waiting, n_waiting = _Ids(), {}, {}, Counter()

    def count(lang: str) -> None:
        found = np.concatenate(waiting.pop(lang, [np.empty(0, np.int64)]))
        tries.setdefault(lang, PhraseTrie()).add(pack(found, len(found)))
        n_waiting[lang] = 0

    def write(leave: int) -> Iterator[pa.RecordBatch]:
        names = np.array([*map(xxhash.xxh3_64_intdigest, ids.names)], np.uint64)
        for lang, trie in tries.items():
            yield from _messages(lang, *trie.take(leave), np.maximum(names, 1), ids.names, parts)

    for batch in batches:
        for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text"), strict=True):
            words = text.as_py().translate(_PLAIN).replace(b"\n", b" " + _BREAK + b" ").split()
            # A very long text is taken in blocks, each with the words that its last phrases run into.
            for start in range(0, len(words), _BLOCK_WORDS):
                block = words[start : start + _BLOCK_WORDS + MAX_WORDS - 1]
                if len(ids) + len(block) > MAX_IDS:
                    for other in list(waiting):
                        count(other)
                    yield from write(0)
                    ids = _Ids()
                found = np.fromiter(map(ids.__getitem__, block), np.int64, len(block))
                if start + _BLOCK_WORDS < len(words):
                    tries.setdefault(lang, PhraseTrie()).add(pack(found, _BLOCK_WORDS))
                else:
                    waiting.setdefault(lang, []).append(np.append(found, 0))
                    n_waiting[lang] += len(found)
            if n_waiting[lang] >= _BLOCK_WORDS:
                count(lang)
                if sum(map(len, tries.values())) > MAX_PHRASES:
                    yield from write(MAX_PHRASES // (2 * len(tries)))
    for lang in list(waiting):
        count(lang)
    yield from write(0)


def _messages(lang: str, keys: np.ndarray, counts: np.ndarray, hashes: np.ndarray, names: list[bytes], parts: int) -> Iterator[pa.RecordBatch]:
    """Sorted phrases as one run for each part: first words, the second words of each, and the third words of each pair."""
    if not keys.size:
        return
    mask = (1 << WORD_BITS) - 1
    pair, third = keys >> WORD_BITS, keys & mask
    heads = np.flatnonzero(np.r_[True, pair[1:] != pair[:-1]])
    first, second = pair[heads] >> WORD_BITS, pair[heads] & mask
    own = np.where(third[heads] == 0, counts[heads], 0)
    below = heads + (third[heads] == 0)
    sizes = np.r_[heads[1:], len(keys)] - below
    first_hash, second_hash = hashes[first], np.where(second > 0, hashes[second], np.uint64(0))
    part = (mix(first_hash ^ mix(second_hash)) % np.uint64(parts)).astype(np.int32)
    order = np.argsort(part, kind="stable")
    edges = np.flatnonzero(np.r_[True, np.diff(part[order]) != 0, True])
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        at = order[a:b]
        new = np.flatnonzero(np.r_[True, np.diff(first[at]) != 0])
        inside = ranges(below[at], sizes[at])
        run = {
            "firsts": first_hash[at[new]], "first_sizes": np.diff(np.r_[new, len(at)]),
            "seconds": second_hash[at], "second_counts": own[at], "second_sizes": sizes[at],
            "thirds": hashes[third[inside]], "third_counts": counts[inside],
        }
        row = {"part": int(part[at[0]]), "lang": lang, "names": b"\n".join(names[i] for i in first[at[second[at] == 0]])}
        row |= {c: run[c].astype(kind).tobytes() for c, kind in _RUN.items()}
        yield pa.RecordBatch.from_pylist([row], _ARROW_RUN)


_ARROW_RUN = pa.schema([("part", pa.int32()), ("lang", pa.string()), ("names", pa.binary()), *[(c, pa.binary()) for c in _RUN]])


def _merge(table: pa.Table, min_count: int) -> pa.Table:
    """Add up the runs of one part."""
    by_lang: dict[str, list[dict]] = {}
    for batch in table.to_batches():
        for row in batch.to_pylist():
            by_lang.setdefault(row["lang"], []).append(row)
    found = {c: [] for c in ("lang", "first", "second", "third", "n", "word")}
    for lang, rows in by_lang.items():
        names = [name for row in rows if row["names"] for name in row["names"].split(b"\n")]
        entries = [np.concatenate(x) for x in zip(*map(_entries, rows), strict=True)]
        name = np.cumsum(entries[1] == 0) - 1
        order = np.lexsort(entries[2::-1])
        first, second, third, n = (x[order] for x in entries)
        heads = np.flatnonzero(np.r_[True, (np.diff(first) != 0) | (np.diff(second) != 0) | (np.diff(third) != 0)])
        total = np.add.reduceat(n, heads)
        often = total >= min_count
        kept = heads[often]
        spelled = [names[name[order[i]]].decode() if second[i] == 0 else None for i in kept]
        total_words = int(n[second == 0].sum())
        for column, values in zip(found, ([lang] * (len(kept) + 1), *[np.r_[x[kept].view(np.int64), 0] for x in (first, second, third)], np.r_[total[often], total_words], [*spelled, None]), strict=True):
            found[column].append(pa.array(values))
    types = dict(zip(found, (pa.string(), *[pa.int64()] * 4, pa.string()), strict=True))
    return pa.table({c: pa.chunked_array([v.cast(types[c]) for v in values], types[c]) for c, values in found.items()})


def _entries(row: dict) -> tuple[np.ndarray, ...]:
    """First, second and third words and counts of a run; single words come in the order of their names."""
    run = {c: np.frombuffer(row[c], kind) for c, kind in _RUN.items()}
    first, second = np.repeat(run["firsts"], run["first_sizes"]), run["seconds"]
    counted = run["second_counts"] > 0
    return (
        np.concatenate([first[counted], np.repeat(first, run["second_sizes"])]),
        np.concatenate([second[counted], np.repeat(second, run["second_sizes"])]),
        np.concatenate([np.zeros(counted.sum(), np.uint64), run["thirds"]]),
        np.concatenate([run["second_counts"][counted], run["third_counts"]]).astype(np.int64),
    )
