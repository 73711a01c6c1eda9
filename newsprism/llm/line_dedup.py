"""Drop lines that many documents repeat, by probing a sharded index of their hashes."""

from __future__ import annotations

import functools
import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.llm.columns import row_key, without
from newsprism.llm.perfect_hash import PerfectHash
from newsprism.llm.storage import open_stream, write_once
from newsprism.session import materialize, remove_at_exit, run_folder, ship_package

MIN_CHARS = 20
MIN_DOCUMENTS = 3
# Keys in one shard of the index: about 25 bytes each in the memory of a task.
SHARD_KEYS = 2_000_000
# Tasks that may share the probes of one shard, so that a line found everywhere is not one task's work.
SPREAD = 64

_BLANK = b" \t\n\x0b\x0c\r"
_NO_ID = -(2**63)  # stands for a NULL doc_id, which is below all others


def line_keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """The key of every line: stripped, A-Z in lower case; None for keys under ``min_chars`` code points."""
    keys = [line.strip(_BLANK).lower() for line in text.split(b"\n")]
    return [k if len(k) >= min_chars and (len(k) >= 4 * min_chars or len(k.decode()) >= min_chars) else None for k in keys]


def drop_repeated_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Remove lines found in ``min_documents`` documents from all but the largest doc_id that holds them.

    Needs ``doc_id`` and ``text``; adds ``n_lines`` (before) and ``n_dropped``.
    Lines are compared by their keys (see ``line_keys``) and stay as written.
    A NULL text has one empty line and stays NULL; a text that loses every line
    becomes ''.  Rows that share a doc_id are one document.

    Only 128-bit hashes of lines are shuffled.  Hashes that occur in several
    documents go into an index of shards, each a minimal perfect hash with
    arrays of fingerprints, document counts and largest ids; the hashes of all
    documents are then probed against one shard at a time.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = without(docs, "n_lines", "n_dropped").withColumn("_row", row_key())
    lines = docs.select("_row", F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc"), F.col("text").cast("binary").alias("text"))
    lines = materialize(lines.mapInArrow(functools.partial(_hash_lines, min_chars=min_chars), "_row long, doc long, high long, low long"), "lines")
    repeated = lines.groupBy("high", "low").agg(F.count_distinct("doc").alias("documents"), F.max("doc").alias("last"))
    repeated = materialize(repeated.where("documents > 1"), "repeated-lines")

    shards = -(-repeated.count() // SHARD_KEYS) or 1
    shard = F.pmod("high", F.lit(shards)).cast("int")
    folder = run_folder(spark, "line-index")

    def write_shard(keys: pd.DataFrame) -> pd.DataFrame:
        return _write_shard(keys, folder)

    repeated.withColumn("shard", shard).groupBy("shard").applyInPandas(write_shard, "shard int, keys long").write.format("noop").mode("overwrite").save()
    remove_at_exit(spark, folder)

    probes = lines.withColumn("shard", shard).repartition("shard", F.pmod("_row", F.lit(SPREAD))).sortWithinPartitions("shard")
    hits = probes.mapInArrow(functools.partial(_probe, folder=folder, min_documents=min_documents), "_row long, line binary")
    hits = hits.groupBy("_row").agg(F.collect_set("line").alias("_repeated"))
    kept = [c for c in docs.columns if c != "_row"]
    found = docs.join(hits, "_row", "left").select(F.struct(*[F.col(f"`{c}`") for c in kept if c != "text"]).alias("_rest"), F.col("text").cast("binary").alias("text"), "_repeated")
    cut = found.mapInArrow(functools.partial(_cut, min_chars=min_chars), f"_rest {found.schema['_rest'].dataType.simpleString()}, text string, n_lines long, n_dropped long")
    return cut.select("_rest.*", "text", "n_lines", "n_dropped").select(*[F.col(f"`{c}`") for c in kept], "n_lines", "n_dropped")


def _digests(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, keys)), dtype=np.int64).reshape(-1, 2)


def _hash_lines(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """One row per distinct line of each document."""
    for batch in batches:
        keys, counts = [], []
        for text in batch.column("text").to_pylist():
            own = set(line_keys(text or b"", min_chars)) - {None}
            keys += own
            counts.append(len(own))
        digests = _digests(keys)
        row, doc = (np.repeat(batch.column(c).to_numpy(), counts) for c in ("_row", "doc"))
        yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(x)) for x in (row, doc, digests[:, 0], digests[:, 1])], names=["_row", "doc", "high", "low"])


def _shard_uri(folder: str, shard: int) -> str:
    return f"{folder}/shard-{shard:06d}.npz"


def _write_shard(keys: pd.DataFrame, folder: str) -> pd.DataFrame:
    high, low = (keys[c].to_numpy().view(np.uint64) for c in ("high", "low"))
    table = PerfectHash.build(high, low)
    order = np.argsort(table.find(high, low))
    shard, data = int(keys["shard"].iloc[0]), io.BytesIO()
    np.savez(data, bits=table.bits, ranks=table.ranks, level_words=table.level_words, fingerprints=low[order], documents=keys["documents"].to_numpy()[order], last=keys["last"].to_numpy()[order])
    write_once(_shard_uri(folder, shard), data.getvalue())
    return pd.DataFrame({"shard": [shard], "keys": [len(keys)]})


def _read_shard(folder: str, shard: int) -> dict[str, np.ndarray] | None:
    """The arrays of a shard; None if no repeated line fell into it."""
    try:
        with open_stream(_shard_uri(folder, shard)) as stream:
            return dict(np.load(io.BytesIO(stream.read())))
    except FileNotFoundError:
        return None


def _probe(batches: Iterator[pa.RecordBatch], folder: str, min_documents: int) -> Iterator[pa.RecordBatch]:
    """Lines that are in the index and not in their largest document; rows arrive ordered by shard."""
    current, arrays, table = None, None, None
    for batch in batches:
        columns = {c: batch.column(c).to_numpy() for c in batch.schema.names}
        for shard in np.unique(columns["shard"]):
            if shard != current:
                current, arrays = shard, _read_shard(folder, int(shard))
                table = arrays and PerfectHash(arrays["bits"], arrays["ranks"], arrays["level_words"])
            if not table:
                continue
            row, doc, high, low = (columns[c][columns["shard"] == shard] for c in ("_row", "doc", "high", "low"))
            at = table.find(high.view(np.uint64), low.view(np.uint64))
            known = (at >= 0) & (arrays["fingerprints"][at] == low.view(np.uint64))
            drop = known & (arrays["documents"][at] >= min_documents) & (doc < arrays["last"][at])
            lines = np.stack([high[drop], low[drop]], axis=1).tobytes()
            yield pa.RecordBatch.from_arrays([pa.array(row[drop]), pa.array([lines[i : i + 16] for i in range(0, len(lines), 16)], pa.binary())], names=["_row", "line"])


def _cut(batches: Iterator[pa.RecordBatch], min_chars: int) -> Iterator[pa.RecordBatch]:
    """Each text without its repeated lines."""
    for batch in batches:
        texts, totals, dropped = [], [], []
        for text, repeated in zip(batch.column("text").to_pylist(), batch.column("_repeated").to_pylist(), strict=True):
            total, lost = (text or b"").count(b"\n") + 1, 0
            if repeated:
                repeated = set(repeated)
                keys = line_keys(text, min_chars)
                lines = [line for line, key in zip(text.split(b"\n"), keys, strict=True) if key is None or xxhash.xxh3_128_digest(key) not in repeated]
                text, lost = b"\n".join(lines), total - len(lines)
            texts.append(text)
            totals.append(total)
            dropped.append(lost)
        arrays = [batch.column("_rest"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(totals, pa.int64()), pa.array(dropped, pa.int64())]
        yield pa.RecordBatch.from_arrays(arrays, names=["_rest", "text", "n_lines", "n_dropped"])
