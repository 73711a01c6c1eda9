"""Dense 1-based numbering of rows in a total order, without a single-partition window.

The rows are range-partitioned on the sort keys and sorted within each
partition; each row records its partition and its place in that partition,
and the result is written once to the shared checkpoint folder, which fixes
the sampled range boundaries.  The partition sizes (one number per partition)
are then read on the driver and turned into offsets, so numbering needs one
shuffle and no join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsprism.session import materialize

# monotonically_increasing_id puts the partition index above bit 33 and the
# row's place within the partition below it.
_ROW_BITS = 33


def number_rows(df: DataFrame, order: Sequence[Column], out_col: str, partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row in ``order``.

    ``order`` must be total over the rows (ties would make the numbering depend
    on partitioning); members of a distinct set ordered by themselves are.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    placed = ranged.withColumn("_part", F.spark_partition_id()).withColumn(
        "_place", F.monotonically_increasing_id().bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    )
    placed = materialize(placed, "numbering")
    sizes = dict(placed.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect())
    offsets, total = [], 0
    for part in range(max(sizes, default=-1) + 1):
        offsets.append(total)
        total += sizes.get(part, 0)
    offset = F.element_at(F.array(*[F.lit(o) for o in offsets]).cast("array<bigint>"), F.col("_part") + 1) if offsets else F.lit(0)
    return placed.withColumn(out_col, (offset + F.col("_place") + 1).cast("long")).drop("_part", "_place")
