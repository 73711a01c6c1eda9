"""Cut a corpus into contiguous shards of nearly equal byte size."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from newsprism.llm.columns import without
from newsprism.session import materialize, ship_package

_PLACED = ("_part", "_before", "_place")


def add_shards(rows: DataFrame, shards: int, size: Column, order: Sequence[Column]) -> DataFrame:
    """Add ``shard`` (0 to shards - 1) and ``slot`` (0, 1, ... within the shard).

    Rows are laid out in ``order``, one range partition after another.  Each
    partition keeps running totals of ``size``; the partitions' totals (one
    number each) give the global prefix sums, which are cut at equal targets.
    A row belongs to the shard that holds its middle byte, so a shard is off
    its target by at most half a row at either end.

    Rows that tie in ``order`` are laid out by a hash of all their columns, so
    a key shared by many rows still spreads over partitions.  NULL sizes count
    as 0.  Existing columns named ``shard`` or ``slot`` are replaced.  With
    fewer rows than shards some shards stay empty; an empty table stays empty.
    """
    ship_package(rows.sparkSession)
    rows = without(rows, "shard", "slot")
    keys = {f"_key{i}": c for i, c in enumerate(order)} | {"_tie": F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])}
    laid = rows.select(F.struct("*").alias("_row"), F.coalesce(size.cast("long"), F.lit(0)).alias("_size"), *[c.alias(k) for k, c in keys.items()])
    laid = laid.repartitionByRange(*keys).sortWithinPartitions(*keys).select("_row", "_size")
    schema = T.StructType([*laid.schema.fields, *[T.StructField(n, T.LongType(), False) for n in _PLACED]])
    placed = materialize(laid.mapInArrow(_running_totals, schema), "shards")

    totals = {r["_part"]: (r["bytes"], r["n"]) for r in placed.groupBy("_part").agg(F.sum("_size").alias("bytes"), F.count("*").alias("n")).collect()}
    parts = range(max(totals, default=0) + 1)
    before_bytes = [0, *accumulate(totals.get(p, (0, 0))[0] for p in parts)]
    before_rows = [0, *accumulate(totals.get(p, (0, 0))[1] for p in parts)]
    target = max(before_bytes[-1], 1) / shards
    middle = _at(before_bytes, F.col("_part")) + F.col("_before") + F.col("_size") / 2
    placed = placed.select(
        "_row",
        F.least(F.floor(middle / F.lit(target)), F.lit(shards - 1)).cast("int").alias("shard"),
        (_at(before_rows, F.col("_part")) + F.col("_place")).alias("_index"),
    )
    first = dict(placed.groupBy("shard").agg(F.min("_index")).collect())
    starts = [first.get(s, 0) for s in range(shards)]
    return placed.select("_row.*", "shard", (F.col("_index") - _at(starts, F.col("shard"))).alias("slot"))


def _at(values: list[int], index: Column) -> Column:
    return F.get(F.lit(np.array(values, dtype=np.int64)), index.cast("int"))


def _running_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Append the partition number and the bytes and rows that lie before each row in its partition."""
    part, size, rows = TaskContext.get().partitionId(), 0, 0
    for batch in batches:
        n = batch.num_rows
        sizes = batch.column("_size").to_numpy(zero_copy_only=False)
        ends = size + np.cumsum(sizes)
        placed = [np.full(n, part, dtype=np.int64), ends - sizes, np.arange(rows, rows + n, dtype=np.int64)]
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, placed)], names=[*batch.schema.names, *_PLACED])
        size, rows = int(ends[-1]) if n else size, rows + n
