"""Groups of near-duplicate documents by weighted MinHash signatures and exact overlap."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm.columns import carried, row_key
from newsprism.llm.components import connected_components
from newsprism.llm.perfect_hash import mix
from newsprism.llm.word_arrays import run_hashes, word_hashes
from newsprism.session import materialize, ship_package

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Of the shingles of two alike texts, counted together, the share that each text has in common with the other.
MIN_SHARED = MIN_SIMILARITY / (1 + MIN_SIMILARITY)
# 16 bands of 4 registers miss about 2 in 10,000 pairs at a similarity of 0.8.
BANDS, BAND_REGISTERS = 16, 4
REGISTERS = BANDS * BAND_REGISTERS
# Rounds over the bands' buckets; what they leave open is settled by shared rare shingles.
BAND_ROUNDS = 2
# Members of a class that are compared first there, and how many times as many each further turn takes in.
FIRST_MEMBERS, MORE_MEMBERS = 64, 16
# Counters that tell frequent shingles from rare ones.
COUNTERS = 1 << 20

# Whether each of 1024 hash ranges holds an odd number of a text's shingles, as bits of so many columns.
ODD = tuple(f"odd{i}" for i in range(16))

_BLOCK_SHINGLES = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)
_MASK = np.uint64(0xFFFFFFFF)


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """The class of every document: ``doc_id``, ``_row`` (see ``row_key``), ``class_id``, ``first``.

    Documents are alike if the multisets of their runs of ``SHINGLE_WORDS``
    words overlap by ``MIN_SIMILARITY`` or more (sum of smaller counts over sum
    of larger ones); classes are the connected components.  ``class_id`` is the
    smallest doc_id in the class (NULL if all are NULL), and ``first`` marks one
    row of each class, of the smallest doc_id.  A shorter text is one run; texts
    without words, NULL included, are equal.

    Equal texts are merged first.  The others meet in the buckets of their
    signature's bands, where each is compared with one other text: that with
    most company in all its buckets, as the original of many copies has.  The
    classes so found are compared with one more text each.  Buckets whose members
    are in one class by then are settled, so a large group of copies costs about
    one comparison for each.  Classes of the other buckets meet again wherever
    members share one of their rarest shingles, which alike texts always do
    (see ``rarest``), and all pairs are compared that can be alike by the
    places that the shingle has among the rarest of both.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", row_key().alias("_row"), F.col("text").cast("binary").alias("text"))
    signed = texts.mapInArrow(_sign, "doc_id long, _row long, high long, low long, size long, bands array<long>")
    signed = materialize(signed.withColumn("at", F.monotonically_increasing_id()), "signatures")
    equal = materialize(signed.groupBy("high", "low").agg(F.min("at").alias("node")), "equal-texts")
    nodes = signed.join(equal.select(F.col("node").alias("at")), "at", "left_semi")

    member = nodes.select(F.col("at").alias("node"), "size", F.explode("bands").alias("bucket"))
    shared = materialize(member.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1"), "buckets")
    member = materialize(member.join(shared, "bucket"), "members")
    # How much company a text has in all its buckets: the original of many copies has the most.
    company = materialize(member.groupBy("node").agg(F.sum("members").alias("company")), "company")
    open_ = materialize(member.join(company, "node").select("bucket", "node", F.col("node").alias("label"), "size", "company"), "members")
    wanted = open_.select(F.col("node").alias("at")).distinct().join(signed.select("at", "doc_id", "_row"), "at")
    found = texts.join(wanted.withColumnRenamed("doc_id", "_id"), "_row").where(F.col("doc_id").eqNullSafe(F.col("_id"))).select(F.col("at").alias("doc_id"), "_row", "text")
    shingles = materialize(found.mapInArrow(_shingles, "node long, shingles binary"), "shingles")

    labels = equal.select("node", F.col("node").alias("label"))
    for turn in range(BAND_ROUNDS):
        labels, open_ = _compare(labels, open_, shingles, turn)
    left = materialize(open_.join(_unsettled(open_), "bucket", "left_semi").select("node", "label", "size").distinct(), "left")
    if not left.isEmpty():
        labels = _settle(labels, left, shingles)

    rows = signed.select("doc_id", "_row", "high", "low", "at").join(equal, ["high", "low"]).join(labels, "node")
    rows = materialize(rows.select("doc_id", "_row", "at", "label"), "classes")
    order = F.struct(F.coalesce("doc_id", F.lit(2**63 - 1)), "at")
    firsts = rows.groupBy("label").agg(F.min("doc_id").alias("class_id"), F.min(order).getField("at").alias("_first"))
    return rows.join(materialize(firsts, "firsts"), "label").select("doc_id", "_row", "class_id", (F.col("at") == F.col("_first")).alias("first"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class of near duplicates, with its columns unchanged.

    Rows equal in id and text are told apart only here, where one of them stays.
    """
    firsts = near_duplicate_classes(docs).where("first").select("_row")
    kept = carried(docs, _row=row_key()).join(materialize(firsts, "kept"), "_row", "left_semi")
    return kept.dropDuplicates(["_row"]).select("_input.*")


def _compare(labels: DataFrame, open_: DataFrame, shingles: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """Compare each class of the unsettled buckets with another one and merge those alike; returns labels and open members."""
    open_ = materialize(open_.join(_unsettled(open_), "bucket", "left_semi"), "members")
    return _merge(_next_pairs(open_, turn), shingles, labels, open_)


def _settle(labels: DataFrame, left: DataFrame, shingles: DataFrame) -> DataFrame:
    """Merge all classes that have alike members among those left.

    Of two texts of n and m shingles whose rarest shared one has i and j rarer
    ones before it, no more than the smaller of n - i and m - j are shared.
    Alike texts share ``MIN_SHARED`` * (n + m) at least.  Among many copies of a
    text that is not there itself, most pairs fall a little short of that; a few
    bits on which hash ranges hold an odd number of shingles rule them out.

    A text may be like hundreds in a large class, and one of them is enough to
    merge the two.  So some members of each class are compared first, and more of
    them only for classes that are still apart, until all have been.
    """
    members = _by_rare_shingles(materialize(_with_turns(left), "turns"), shingles).withColumn("room", F.col("size") - F.col("place") - MIN_SHARED * F.col("size") + 1e-6)
    # A class of one text is known as well as the text; a larger one only by what its members allow at most.
    known = [F.when(F.count("*") == 1, F.max(c)).alias(c) for c in ODD]
    classes = members.groupBy("bucket", "label").agg(F.max("room").alias("room"), F.min("size").alias("size"), *known)
    classes = materialize(classes, "classes")
    pairs = _ends(classes, "a").join(_ends(classes, "b"), "bucket").where(F.col("label_a") < F.col("label_b")).where(_room_allows() & _odd_allow())
    pairs = materialize(pairs.select("bucket", "label_a", *[f"{c}_b" for c in ("label", "room", "size", *ODD)]), "class-pairs")

    now = materialize(members.select("label", F.col("label").alias("was")).distinct(), "labels")
    for turn in range((members.agg(F.max("turn")).first()[0] or 0) + 1):
        apart = pairs.join(now.toDF("now_a", "label_a"), "label_a").join(now.toDF("now_b", "label_b"), "label_b").where("now_a <> now_b")
        apart = materialize(apart, "class-pairs")
        if apart.isEmpty():
            break
        met = materialize(_meet(members.where(F.col("turn") <= turn), apart, turn), "pairs")
        labels, now = _merge(met, shingles, labels, now)
    return labels


def _with_turns(left: DataFrame) -> DataFrame:
    """The texts with the ``turn`` in which each is compared: some ``FIRST_MEMBERS`` of each class first, then ``MORE_MEMBERS`` times as many."""
    sizes = left.groupBy("label").agg(F.count("*").alias("members"))
    place = F.pmod(F.xxhash64("node"), F.col("members")) / FIRST_MEMBERS
    turn = F.when(place < 1, 0).otherwise(F.floor(F.log(float(MORE_MEMBERS), place)) + 1)
    return left.join(sizes, "label").select("node", "label", "size", turn.cast("int").alias("turn"))


def _meet(members: DataFrame, pairs: DataFrame, turn: int) -> DataFrame:
    """Members of the paired classes that can be alike, where one of the two has its first turn now."""
    members = members.select("bucket", "label", "node", "size", "room", "turn", *ODD)
    # Members of one class are held against what is known of the other class, before they meet its members.
    met = _ends(members, "a").join(pairs, ["bucket", "label_a"]).where(_room_allows() & _odd_allow())
    met = met.drop("room_b", "size_b", *[f"{c}_b" for c in ODD]).join(_ends(members, "b"), ["bucket", "label_b"])
    met = met.where((F.greatest("turn_a", "turn_b") == turn) & _room_allows() & _sizes_allow("size_a", "size_b") & _odd_allow())
    return met.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), F.col("now_a").alias("label_a"), F.col("now_b").alias("label_b")).distinct()


def _ends(table: DataFrame, end: str) -> DataFrame:
    return table.select("bucket", *[F.col(c).alias(f"{c}_{end}") for c in table.columns if c != "bucket"])


def _room_allows() -> Column:
    return (F.col("room_a") >= MIN_SHARED * F.col("size_b")) & (F.col("room_b") >= MIN_SHARED * F.col("size_a"))


def _odd_allow() -> Column:
    """Whether texts differ in few enough hash ranges by an odd number of shingles; each such range holds one that is not shared."""
    apart = sum((F.bit_count(F.col(f"{c}_a").bitwiseXOR(F.col(f"{c}_b"))) for c in ODD), F.lit(0))
    return F.coalesce(apart <= (1 - 2 * MIN_SHARED) * (F.col("size_a") + F.col("size_b")) + 1e-6, F.lit(True))


def _sizes_allow(a: str, b: str) -> Column:
    return F.least(a, b) >= MIN_SIMILARITY * F.greatest(a, b)


def _merge(pairs: DataFrame, shingles: DataFrame, *tables: DataFrame) -> tuple[DataFrame, ...]:
    """The tables with one label for all classes that the pairs show to have alike members."""
    for end in ("a", "b"):
        pairs = pairs.join(shingles.toDF(end, f"shingles_{end}"), end)
    alike = pairs.select("label_a", "label_b", "shingles_a", "shingles_b").mapInArrow(_alike, "a long, b long")
    alike = materialize(alike.distinct(), "alike")
    if alike.isEmpty():
        return tables
    merged = connected_components(alike).toDF("label", "root")
    return tuple(materialize(_relabel(t, merged), "labels") for t in tables)


def _relabel(table: DataFrame, merged: DataFrame) -> DataFrame:
    joined = table.join(merged, "label", "left").withColumn("label", F.coalesce("root", "label"))
    return joined.select(table.columns)


def _unsettled(open_: DataFrame) -> DataFrame:
    """Buckets that hold members of several classes."""
    return open_.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("bucket")


def _next_pairs(open_: DataFrame, turn: int) -> DataFrame:
    """For each class in an unsettled bucket, one pair of a member with a text of another class.

    In the first round, that text is the one with most company in the buckets of
    the class, later any.  So there are no more pairs than classes.
    """
    rank = F.col("company") if turn == 0 else F.xxhash64("node", F.lit(turn))
    leaders = open_.groupBy("bucket").agg(F.max(F.struct(rank.alias("rank"), "node", "label", "size")).alias("leader"))
    met = open_.join(leaders, "bucket").where((F.col("label") != F.col("leader.label")) & _sizes_allow("size", "leader.size"))
    best = met.groupBy("label").agg(F.max(F.struct("leader", "node")).alias("best"))
    ends = F.array_sort(F.array(F.struct("best.node", "label"), F.struct("best.leader.node", "best.leader.label")))
    pairs = best.select(ends.alias("ends")).select(*[F.col("ends")[i][k].alias(n) for i, k, n in ((0, "node", "a"), (1, "node", "b"), (0, "label", "label_a"), (1, "label", "label_b"))])
    return materialize(pairs.distinct(), "pairs")


def _by_rare_shingles(left: DataFrame, shingles: DataFrame) -> DataFrame:
    """Buckets of the texts that share one of their rarest shingles, where they hold several classes.

    ``place`` is the number of rarer shingles in the text.

    How often shingles occur is counted in ``COUNTERS`` counters, whatever the
    number of texts; those that share a counter only count as less rare.
    """
    own = materialize(shingles.join(left.select("node"), "node"), "left-shingles")
    counted = own.mapInArrow(_count, "counter int, n long").groupBy("counter").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(COUNTERS, np.int64)
    counts[counted["counter"].to_numpy()] = counted["n"].to_numpy()
    shared = left.sparkSession.sparkContext.broadcast(counts)
    buckets = own.mapInArrow(lambda batches: _rarest(batches, shared.value), "node long, bucket long, place long, " + ", ".join(f"{c} long" for c in ODD))
    open_ = materialize(buckets.join(left, "node").select("bucket", "node", "label", "size", "turn", "place", *ODD), "members")
    return materialize(open_.join(_unsettled(open_), "bucket", "left_semi"), "members")


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list, list[np.ndarray], list[bytes]]]:
    """Id and row key, shingle hashes, and word hashes, for some texts at a time."""
    ids, found, plain, size = [], [], [], 0
    for batch in batches:
        for doc_id, row, text in zip(*[batch.column(c).to_pylist() for c in ("doc_id", "_row", "text")], strict=True):
            words = word_hashes(text)
            ids.append((doc_id, row))
            found.append(run_hashes(words, min(SHINGLE_WORDS, len(words)) or 1))
            plain.append(words.tobytes())
            size += len(words)
            if size >= _BLOCK_SHINGLES:
                yield ids, found, plain
                ids, found, plain, size = [], [], [], 0
    if ids:
        yield ids, found, plain


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted shingle hashes of each text, repeats included."""
    for ids, found, _ in _texts(batches):
        packed = [np.sort(f & _MASK).astype(np.uint32).tobytes() for f in found]
        yield pa.RecordBatch.from_arrays([pa.array([i for i, _ in ids], pa.int64()), pa.array(packed, pa.binary())], names=["node", "shingles"])


def numbered(values: np.ndarray) -> np.ndarray:
    """A sorted multiset as a set: each value with the number of equal ones before it."""
    first = np.searchsorted(values, values)
    return (values.astype(np.uint64) << np.uint64(32)) | (np.arange(len(values)) - first).astype(np.uint64)


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two sorted arrays that stand for multisets."""
    common = len(np.intersect1d(numbered(a), numbered(b), assume_unique=True))
    return common / max(len(a) + len(b) - common, 1)


def _alike(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        both = zip(batch.column("shingles_a"), batch.column("shingles_b"), strict=True)
        keep = [similarity(*[np.frombuffer(x.as_buffer(), np.uint32) for x in pair]) >= MIN_SIMILARITY for pair in both]
        kept = batch.select(["label_a", "label_b"]).filter(pa.array(keep, pa.bool_()))
        yield kept.rename_columns(["a", "b"])


def _counters(keys: np.ndarray) -> np.ndarray:
    return (keys % np.uint64(COUNTERS)).astype(np.int64)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many shingles of these texts fall to each counter."""
    counts = np.zeros(COUNTERS, np.int64)
    for batch in batches:
        for packed in batch.column("shingles"):
            np.add.at(counts, _counters(mix(numbered(np.frombuffer(packed.as_buffer(), np.uint32)))), 1)
    used = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), pa.array(counts[used])], names=["counter", "n"])


def rarest(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Keys of so many of the rarest members of a sorted multiset that any alike multiset has one of them.

    Alike multisets share at least ``MIN_SIMILARITY`` of the members of either.
    With all members in one order, the rarest shared one so lies among the
    first of both: no more than the other members can come before it.
    """
    keys = mix(numbered(values))
    needed = int(np.ceil(MIN_SIMILARITY * len(keys) - 1e-9))
    return keys[np.lexsort((keys, counts[_counters(keys)]))[: len(keys) - needed + 1]]


def _rarest(batches: Iterator[pa.RecordBatch], counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for node, packed in zip(batch.column("node").to_pylist(), batch.column("shingles"), strict=True):
            values = np.frombuffer(packed.as_buffer(), np.uint32)
            keys = rarest(values, counts)
            odd = np.bincount((mix(numbered(values)) >> np.uint64(54)).astype(np.int64), minlength=64 * len(ODD)) % 2
            bits = [pa.array(np.full(len(keys), b)) for b in np.packbits(odd.astype(bool)).view(np.int64)]
            columns = [pa.array(np.full(len(keys), node)), pa.array(keys.view(np.int64)), pa.array(np.arange(len(keys))), *bits]
            yield pa.RecordBatch.from_arrays(columns, names=["node", "bucket", "place", *ODD])


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for ids, found, plain in _texts(batches):
        bands = band_keys(signatures(found))
        digests = np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, plain)), np.int64).reshape(-1, 2)
        columns = [
            pa.array([i for i, _ in ids], pa.int64()),
            pa.array([r for _, r in ids], pa.int64()),
            *[pa.array(np.ascontiguousarray(digests[:, i])) for i in (0, 1)],
            pa.array([len(f) for f in found], pa.int64()),
            pa.ListArray.from_arrays(pa.array(np.arange(0, bands.size + 1, BANDS), pa.int32()), pa.array(bands.ravel())),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "_row", "high", "low", "size", "bands"])


def _uniform(seeds: np.ndarray) -> np.ndarray:
    """Numbers over 0 and up to 1."""
    return ((mix(seeds) >> np.uint64(11)).astype(np.float64) + 1) / 2**53


def signatures(found: list[np.ndarray]) -> np.ndarray:
    """Weighted MinHash signatures (BagMinHash): one row of ``REGISTERS`` values for each multiset.

    Every element has random points in time and weight, the same wherever it
    occurs.  A multiset sees those below its own count of the element, and each
    register keeps the earliest of the points dealt to it; two registers are
    equal as often as the multisets overlap.  Weights are split into levels
    0-1, 1-2, 2-4, 4-8, ..., each a Poisson process with a rate of its width,
    so high counts need no more processes than their number of binary digits.
    Points are drawn in order of time and only until all registers are full.

    Empty multisets share one signature.
    """
    n = len(found)
    unique = [np.unique(f, return_counts=True) for f in found]
    owner = np.repeat(np.arange(n), [len(u) for u, _ in unique])
    element, count = (np.concatenate([u[i] for u in unique]).astype(t) if n else np.empty(0, t) for i, t in ((0, np.uint64), (1, np.int64)))
    total = np.array([max(len(f), 1) for f in found], np.float64)

    parts, low = [], 0
    while (more := np.flatnonzero(count > low)).size:
        width = max(low, 1)
        seed = mix(element[more] ^ mix(np.array([low], np.uint64)))
        parts.append((owner[more], seed, np.full(more.size, low), np.full(more.size, width), count[more]))
        low += width
    if not parts:
        return np.zeros((n, REGISTERS), np.uint64)
    owner, seed, low, width, count = (np.concatenate(p) for p in zip(*parts, strict=True))

    earliest = np.full(n * REGISTERS, np.inf)
    value = np.zeros(n * REGISTERS, np.uint64)
    until = REGISTERS / total * (np.log(REGISTERS) + 3)
    time = -np.log(_uniform(seed)) / width
    while True:
        now = np.flatnonzero(time <= until[owner])
        while now.size:
            point = mix(seed[now] ^ _STEP)
            weight = low[now] + width[now] * _uniform(point + _STEP)
            seen = weight < count[now]
            register = owner[now] * REGISTERS + (point % np.uint64(REGISTERS)).astype(np.int64)
            register, at, point = register[seen], time[now][seen], point[seen]
            np.minimum.at(earliest, register, at)
            first = at == earliest[register]
            value[register[first]] = point[first]
            seed[now] = mix(seed[now] + _STEP)
            time[now] -= np.log(_uniform(seed[now])) / width[now]
            now = now[time[now] <= until[owner[now]]]
        unfilled = np.isinf(earliest.reshape(n, -1)).any(axis=1) & np.array([len(f) > 0 for f in found])
        if not unfilled.any():
            return value.reshape(n, -1)
        until[unfilled] *= 1.5


def band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bands = signature.reshape(-1, BANDS, BAND_REGISTERS)
    key = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_REGISTERS):
        key = mix(key * _STEP + bands[:, :, i])
    return key.view(np.int64)
