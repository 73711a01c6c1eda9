"""Find benchmark items in documents, also where some characters differ."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame

from newsprism.session import ship_package

# An item is found if at most this share of its characters is inserted, deleted or replaced.
MAX_ERROR_RATE = 0.08
# Shorter items are found only without errors and as whole words, or they would match ordinary text.
MIN_FUZZY_CHARS = 32
# Items searched for at a time, by their characters.
BLOCK_CHARS = 4_000_000

Item = tuple[int, str]


def normalise(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def error_budget(item: str) -> int:
    return int(len(item) * MAX_ERROR_RATE) if len(item) >= MIN_FUZZY_CHARS else 0


def pieces(item: str) -> list[tuple[int, str]]:
    """The item in one piece more than errors are allowed, so that a match holds one piece unchanged."""
    n = error_budget(item) + 1
    cuts = [len(item) * i // n for i in range(n + 1)]
    return [(a, item[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def best_distance(item: str, text: str) -> int:
    """The smallest edit distance between the item and any part of the text.

    Myers' method: a column of the distance table is kept as the bits of two
    integers that mark where neighbouring cells go up or down by one.
    """
    last, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    up, down, distance = full, 0, len(item)
    best = distance
    for c in text:
        equal = places.get(c, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | (full & ~(diagonal | up)), up & diagonal
        distance += (1 if rise & last else 0) - (1 if fall & last else 0)
        best = min(best, distance)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | (full & ~(equal | down | rise)), rise & (equal | down)
    return best


class ItemFinder:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[Item]) -> None:
        self.items = items
        self.pieces = ahocorasick.Automaton()
        by_piece: dict[str, list[tuple[int, int]]] = {}
        for n, (_, item) in enumerate(items):
            for at, piece in pieces(item):
                by_piece.setdefault(piece, []).append((n, at + len(piece)))
        for piece, owners in by_piece.items():
            self.pieces.add_word(piece, owners)
        if items:
            self.pieces.make_automaton()

    def find(self, text: str | None) -> dict[int, int]:
        """Distance of each item found, by item id."""
        found: dict[int, int] = {}
        if not text or not self.items:
            return found
        text, tried = normalise(text), set()
        for end, owners in self.pieces.iter(text):
            for n, after in owners:
                item_id, item = self.items[n]
                budget = error_budget(item)
                start = end + 1 - after
                if len(item) < MIN_FUZZY_CHARS:
                    if not (text[start - 1 : start].isalnum() or text[end + 1 : end + 2].isalnum()):
                        found[item_id] = 0
                    continue
                # Starts within one cell of this width share a region to search.
                cell = start // (budget + 1)
                if found.get(item_id) == 0 or (n, cell) in tried:
                    continue
                tried.add((n, cell))
                first = cell * (budget + 1)
                distance = best_distance(item, text[max(0, first - budget) : first + len(item) + 2 * budget + 1])
                if distance <= min(budget, found.get(item_id, budget)):
                    found[item_id] = distance
        return found


def item_blocks(items: DataFrame, id_column: str = "item_id") -> Iterator[list[Item]]:
    """Normalised items in blocks of a bounded size, read one partition at a time; NULL and blank ones are left out."""
    block, size = [], 0
    for row in items.select(id_column, "text").toLocalIterator():
        text = normalise(row["text"])
        if text:
            block.append((row[id_column], text))
            size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_items(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every document and benchmark item it holds: ``doc_id``, ``item_id``, ``distance``.

    Texts are compared in lower case with single spaces.  The documents are
    searched whole, once for each block of items, without a shuffle.  NULL and
    empty texts hold nothing; equal rows each give a result.
    """
    ship_package(docs.sparkSession)
    texts, schema = docs.select("doc_id", "text"), "doc_id long, item_id long, distance int"
    found = [texts.mapInArrow(functools.partial(_matches, items=block), schema) for block in item_blocks(items)]
    return functools.reduce(DataFrame.union, found or [texts.limit(0).mapInArrow(functools.partial(_matches, items=[]), schema)])


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item, with their columns unchanged."""
    ship_package(docs.sparkSession)
    for block in item_blocks(items):
        docs = docs.mapInArrow(functools.partial(_clean, items=block), docs.schema)
    return docs


def _matches(batches: Iterator[pa.RecordBatch], items: list[Item]) -> Iterator[pa.RecordBatch]:
    finder = ItemFinder(items)
    for batch in batches:
        rows = [(d.as_py(), i, n) for d, t in zip(batch["doc_id"], batch["text"], strict=True) for i, n in finder.find(t.as_py()).items()]
        columns = zip(*rows, strict=True) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.int32()), strict=True)], names=["doc_id", "item_id", "distance"])


def _clean(batches: Iterator[pa.RecordBatch], items: list[Item]) -> Iterator[pa.RecordBatch]:
    finder = ItemFinder(items)
    for batch in batches:
        yield batch.filter(pa.array([not finder.find(t.as_py()) for t in batch["text"]], pa.bool_()))
