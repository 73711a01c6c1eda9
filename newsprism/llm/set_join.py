"""Link texts that share most of their word n-grams, by an exact similarity join on the rarest of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.llm.components import connected_components
from newsprism.llm.perfect_hash import mix
from newsprism.llm.word_arrays import run_hashes, word_hashes
from newsprism.session import materialize, ship_package

SHINGLE_WORDS = 3
# Two texts are linked if they share at least this part of all n-grams that either has, in percent.
MIN_PERCENT = 90
# Counters that tell frequent n-grams from rare ones, whatever the number of texts; one byte each when sent to the tasks.
COUNTERS = 1 << 22

_SLICES = 64
_LEVELS = 12  # for each doubling of a counter
_TAIL_PARTS = 8
_SET_BITS = 40


def linked_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (smallest doc_id reachable by links) of every document.

    Needs ``doc_id`` and ``text``.  A text stands for the set of its runs of
    ``SHINGLE_WORDS`` words, with A-Z in lower case; a shorter text is one run.
    Texts without words, NULL included, have no set and no links.  Rows that
    share a doc_id are told apart; NULL ids are passed over as component_id
    unless a component has no other.

    Equal sets are one node of the graph.  All sets are put in one order, rarest
    n-grams first.  Linked sets then share one of the first few (see
    ``prefix_length``), so only those are joined, and the lengths of both sets,
    the places of the shared n-gram and the numbers of n-grams by hash range
    rule out most of the pairs that meet.  First every set is compared with one
    partner only, the best connected one, as the original of many copies is.
    After that, sets of one component need no comparison, and all other pairs
    that the filters leave are compared once.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    described = materialize(texts.mapInArrow(_describe, "doc_id long, node long, n_shingles long, slice int, counts binary"), "described")
    levels = spark.sparkContext.broadcast(_levels(described.where("slice is not null").select("slice", "counts")))
    firsts = texts.select("text").mapInArrow(lambda batches: _prefixes(batches, levels.value), "bucket long, node long, size int, place int, tail long")
    firsts = materialize(firsts, "prefixes")

    met = materialize(firsts.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"), F.count("*").alias("members")).where("low < high"), "buckets")
    members = materialize(firsts.join(met.select("bucket", "members"), "bucket"), "members")
    wanted = members.select("node").distinct()
    sets = texts.select("text").mapInArrow(_sets, "node long, items binary").join(wanted, "node", "left_semi")
    sets = materialize(sets.groupBy("node").agg(F.first("items").alias("items")), "sets")

    tried = materialize(_best_partners(members), "pairs")
    edges = materialize(_verified(tried, sets), "links")
    rest = _open_pairs(_labelled(members, edges)).join(tried, ["a", "b"], "left_anti")
    edges = materialize(edges.union(_verified(materialize(rest, "pairs"), sets)), "links")

    labels = connected_components(edges)
    rows = described.where("slice is null").select("doc_id", "node", "n_shingles").join(labels, "node", "left")
    # Texts without a set keep to themselves.
    rows = materialize(rows.select("doc_id", "n_shingles", F.coalesce("label", "node").alias("label")), "components")
    smallest = rows.where("label is not null").groupBy("label").agg(F.min("doc_id").alias("component_id"))
    joined = rows.join(smallest, "label", "left")
    return joined.select("doc_id", "n_shingles", F.when(F.col("label").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def shared_at_least(total: Column | int) -> Column | int:
    """How many n-grams two sets must share to be linked, given the sum of their sizes."""
    scaled = total * MIN_PERCENT
    return F.ceil(scaled / (100 + MIN_PERCENT)) if isinstance(total, Column) else -(-scaled // (100 + MIN_PERCENT))


def prefix_length(size: int) -> int:
    """So many of the first n-grams of a set that any linked set has one of them among its own first ones.

    Linked sets share ``MIN_PERCENT`` of the n-grams of either.  The first shared
    one can only come after those that are not shared.
    """
    return size - -(-size * MIN_PERCENT // 100) + 1


def _may_link(a: str, b: str) -> Column:
    """Whether two sets that share an n-gram can be linked, given what is known of both.

    No more than what follows the shared n-gram in either can be shared besides.
    And sets that differ in how many n-grams fall to a hash range differ in as
    many n-grams at least.
    """
    size_a, size_b = F.col(f"{a}.size"), F.col(f"{b}.size")
    needed = shared_at_least(size_a + size_b)
    room = F.least(size_a - F.col(f"{a}.place"), size_b - F.col(f"{b}.place"))

    def count(end: str, part: int) -> Column:
        return F.shiftrightunsigned(f"{end}.tail", 8 * part).bitwiseAND(F.lit(255))

    apart = sum((F.abs(count(a, i) - count(b, i)) for i in range(_TAIL_PARTS)), F.lit(0))
    return (room >= needed) & (apart <= size_a + size_b - 2 * needed)


def _pair(a: Column | str, b: Column | str) -> tuple[Column, Column]:
    return F.least(a, b).alias("a"), F.greatest(a, b).alias("b")


def _best_partners(members: DataFrame) -> DataFrame:
    """For every node, one partner that it may be linked with: of its buckets' best connected members, the best."""
    company = members.groupBy("node").agg(F.sum("members").alias("company"))
    member = F.struct("node", "size", "place", "tail").alias("own")
    known = materialize(members.join(company, "node").select("bucket", "company", member), "members")
    hubs = known.groupBy("bucket").agg(F.max(F.struct("company", "own")).alias("best")).select("bucket", F.col("best.company").alias("rank"), F.col("best.own").alias("hub"))
    met = known.join(hubs, "bucket").where((F.col("own.node") != F.col("hub.node")) & _may_link("own", "hub"))
    best = met.groupBy(F.col("own.node").alias("node")).agg(F.max(F.struct("rank", "hub.node")).alias("best"))
    return best.select(*_pair(F.col("node"), F.col("best.node"))).distinct()


def _labelled(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Members of the buckets in which several components still meet, each with its component."""
    labels = connected_components(edges)
    known = members.join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    known = materialize(known.select("bucket", "label", F.struct("node", "size", "place", "tail").alias("own")), "members")
    mixed = known.groupBy("bucket").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("bucket")
    return materialize(known.join(mixed, "bucket", "left_semi"), "open")


def _open_pairs(members: DataFrame) -> DataFrame:
    """Pairs of nodes of different components that may be linked.

    Components of a bucket are compared as wholes first, by what their members
    allow at most, so that a large one is only taken apart where another may link to it.
    """
    room = F.max(F.col("own.size") - F.col("own.place"))
    whole = members.groupBy("bucket", "label").agg(room.alias("room"), F.min("own.size").alias("size"))
    whole = materialize(whole, "components")
    a, b = (whole.select("bucket", *[F.col(c).alias(f"{c}_{end}") for c in ("label", "room", "size")]) for end in ("a", "b"))
    near = F.least("room_a", "room_b") >= shared_at_least(F.col("size_a") + F.col("size_b"))
    met = materialize(a.join(b, "bucket").where((F.col("label_a") < F.col("label_b")) & near).select("bucket", "label_a", "label_b"), "component-pairs")
    for end in ("a", "b"):
        met = met.join(members.select("bucket", F.col("label").alias(f"label_{end}"), F.col("own").alias(f"own_{end}")), ["bucket", f"label_{end}"])
    return met.where(_may_link("own_a", "own_b")).select(*_pair(F.col("own_a.node"), F.col("own_b.node"))).distinct()


def _verified(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs that are linked, by all their n-grams."""
    for end in ("a", "b"):
        pairs = pairs.join(sets.toDF(end, f"items_{end}"), end)
    return pairs.select("a", "b", "items_a", "items_b").mapInArrow(_linked, "a long, b long")


def shingle_set(words: np.ndarray) -> np.ndarray:
    """Sorted distinct hashes of the runs of words."""
    if not len(words):
        return words
    items = np.sort(run_hashes(words, min(SHINGLE_WORDS, len(words))))
    return items[np.r_[True, items[1:] != items[:-1]]]


def _node(items: np.ndarray) -> int:
    """A key that equal sets share."""
    return int(np.int64(np.uint64(xxhash.xxh3_64_intdigest(items.tobytes())).view(np.int64)))


def _shingle_sets(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for text in batch.column("text"):
        yield shingle_set(word_hashes(text.as_py(), lower=True))


def _new_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, np.ndarray]]:
    """The different sets of these texts, with their nodes."""
    seen = set()
    for batch in batches:
        for items in _shingle_sets(batch):
            if len(items) and (node := _node(items)) not in seen:
                seen.add(node)
                yield node, items


def _counter(items: np.ndarray) -> np.ndarray:
    return (items >> np.uint64(64 - COUNTERS.bit_length() + 1)).astype(np.int64)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node and size of every text, and at last how many n-grams fall to each counter, in slices."""
    counts, waiting, n_waiting = np.zeros(COUNTERS, np.int64), [], 0
    names = ["doc_id", "node", "n_shingles", "slice", "counts"]
    for batch in batches:
        nodes, sizes = [], []
        for items in _shingle_sets(batch):
            waiting.append(_counter(items))
            n_waiting += len(items)
            if n_waiting >= COUNTERS:
                counts += np.bincount(np.concatenate(waiting), minlength=COUNTERS)
                waiting, n_waiting = [], 0
            nodes.append(_node(items) if len(items) else None)
            sizes.append(len(items))
        columns = [batch.column("doc_id").cast(pa.int64()), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64())]
        yield pa.RecordBatch.from_arrays([*columns, pa.nulls(len(sizes), pa.int32()), pa.nulls(len(sizes), pa.binary())], names=names)
    counts += np.bincount(np.concatenate([np.empty(0, np.int64), *waiting]), minlength=COUNTERS)
    for i, part in enumerate(np.split(counts.astype(np.uint32), _SLICES)):
        packed = pa.compress(part.tobytes(), codec="zstd", asbytes=True)
        none = [pa.nulls(1, pa.int64())] * 3
        yield pa.RecordBatch.from_arrays([*none, pa.array([i], pa.int32()), pa.array([packed], pa.binary())], names=names)


def _levels(slices: DataFrame) -> np.ndarray:
    """The logarithm of every counter, summed over all tasks, as one byte."""
    summed = slices.groupBy("slice").applyInArrow(_sum_slices, "slice int, levels binary").toArrow().sort_by("slice")
    found = np.frombuffer(b"".join(summed["levels"].to_pylist()), np.uint8)
    return found if len(found) else np.zeros(COUNTERS, np.uint8)


def _sum_slices(table: pa.Table) -> pa.Table:
    size = COUNTERS // _SLICES
    total = np.zeros(size, np.int64)
    for packed in table.column("counts"):
        total += np.frombuffer(pa.decompress(packed.as_py(), decompressed_size=4 * size, codec="zstd", asbytes=True), np.uint32)
    level = np.minimum(np.log2(total + 1) * _LEVELS, 255).astype(np.uint8)
    return pa.table({"slice": table.column("slice").slice(0, 1), "levels": pa.array([level.tobytes()], pa.binary())})


def _prefixes(batches: Iterator[pa.RecordBatch], levels: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rarest n-grams of every set, with their places and what is known of the set."""
    for node, items in _new_sets(batches):
        size = len(items)
        order = np.argsort(levels[_counter(items)], kind="stable")[: prefix_length(size)]
        parts = np.minimum(np.bincount((mix(items) >> np.uint64(61)).astype(np.int64), minlength=_TAIL_PARTS), 255).astype(np.uint8)
        n = len(order)
        columns = [
            pa.array(items[order].view(np.int64)),
            pa.array(np.full(n, node, np.int64)),
            pa.array(np.full(n, size, np.int32)),
            pa.array(np.arange(n, dtype=np.int32)),
            pa.array(np.full(n, parts.view(np.int64)[0])),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=["bucket", "node", "size", "place", "tail"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """All n-grams of every set in order, 5 bytes each."""
    for node, items in _new_sets(batches):
        short = np.sort(items & np.uint64((1 << _SET_BITS) - 1))
        packed = short.astype(np.uint32).tobytes() + (short >> np.uint64(32)).astype(np.uint8).tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([node], pa.int64()), pa.array([packed], pa.binary())], names=["node", "items"])


def _unpacked(packed: pa.Scalar) -> np.ndarray:
    data = packed.as_buffer()
    n = len(data) // 5
    return np.frombuffer(data, np.uint32, n) | np.frombuffer(data, np.uint8, n, 4 * n).astype(np.uint64) << np.uint64(32)


def _linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keep = []
        for a, b in zip(batch.column("items_a"), batch.column("items_b"), strict=True):
            a, b = _unpacked(a), _unpacked(b)
            keep.append(len(np.intersect1d(a, b)) >= shared_at_least(len(a) + len(b)))
        yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
