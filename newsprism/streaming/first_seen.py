"""First record per key across a stream, with the keys of earlier micro-batches in a table.

Each micro-batch adds the keys that it brings as a folder of its own, and is
compared with the folders of earlier ones only.  So a micro-batch that is run
again, after a stop before its end was recorded, finds the same new records.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.operators.dedup import keep_first
from newsprism.session import materialize, path_exists


def new_records(batch: DataFrame, epoch: int, seen: str, key: str, order: Sequence[str]) -> DataFrame:
    """The first record in ``order`` of each key that no micro-batch before ``epoch`` had; NULL is one key.

    ``seen`` is the folder of the keys.  Micro-batches must arrive in order.
    """
    first = keep_first(batch, (key,), order)
    if path_exists(batch.sparkSession, seen):
        keys = batch.sparkSession.read.schema(f"_key {batch.schema[key].dataType.simpleString()}, epoch long").parquet(seen)
        earlier = keys.where(F.col("epoch") < epoch)
        first = first.join(earlier, F.col(key).eqNullSafe(F.col("_key")), "left_anti")
    new = materialize(first, "new-records")
    new.select(F.col(key).alias("_key")).write.mode("overwrite").parquet(f"{seen}/epoch={epoch}")
    return new
