"""Whiten embeddings: leading principal components by Chebyshev-filtered subspace iteration over distributed passes."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsprism.session import materialize, ship_package

COMPONENTS = 8
# Entries are turned into whole numbers, whose sums do not depend on the order of the tasks.
SCALE, SHIFT = 1024, 100_000
# Components are certified when what V u differs from e u by is this small next to the largest eigenvalue.
TOLERANCE = 1e-13
# Where rounding keeps a residual from falling further, this is small enough.
ROUNDING = 1e-11
# Directions in the subspace for each wanted component; more of them need fewer passes.
SPARE = 4
# A filter may raise the first component by this much over the last wanted one, or QR would lose the latter.
MAX_SPREAD = 1e6
MAX_DEGREE = 8
# Sweeps after which the subspace is doubled; once it is the whole space, the components are exact.
SWEEPS = 5
# Smaller eigenvalues, next to the largest, are rounding: the vectors do not vary in that direction.
MIN_VARIANCE = 1e-12

# Arrays that are added up in one place.
FAN_IN = 256

_BLOCK_VECTORS = 4096
_LARGEST = 2.0**40  # magnitude at which entries saturate, so that sums fit into a long
_PART = "kind string, rows long, data binary"


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with entry sums ``sums``; orthonormal ``components`` (one a column) with variances ``values``.

    ``trace`` is the variance over all dimensions, and ``identity_error`` the
    largest entry by which the whitened vectors' covariance misses the identity.
    """

    n: int
    sums: np.ndarray
    components: np.ndarray
    values: np.ndarray
    trace: float
    identity_error: float


def fixed_point(vectors: DataFrame, vector: str = "embedding", key: str = "vec_id") -> DataFrame:
    """``key`` and ``entries`` (array of long) of every usable vector.

    Vectors that are NULL or empty, or hold a NULL, NaN or infinite entry, are left
    out, and so are those that do not have the most common length.
    """
    whole = F.forall(vector, lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    usable = vectors.where(F.col(vector).isNotNull() & (F.size(vector) > 0) & whole)
    length = usable.groupBy(F.size(vector).alias("length")).count().orderBy(F.desc("count"), "length").first()
    usable = usable.where(F.size(vector) == (length["length"] if length else 0))

    def entry(c):
        return F.floor(F.greatest(F.least(c.cast("double") * SCALE, F.lit(_LARGEST)), F.lit(-_LARGEST))) + SHIFT

    return usable.select(F.col(key), F.transform(vector, entry).alias("entries"))


def fit(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Leading principal components of ``entries``; None if there are no vectors.

    The covariance V is never built.  Each pass sends a few directions Q to the
    tasks, which return their part of V Q.  A polynomial in V, put together
    pass by pass, damps all directions below the present subspace; QR and a
    small eigenproblem inside the subspace then give the best components it
    holds.  This goes on until every wanted component is certified by its
    residual.  There are fewer components if the vectors vary in fewer directions.
    """
    ship_package(vectors.sparkSession)
    blocks = materialize(vectors.select("entries").mapInArrow(_blocks, "n long, entries binary"), "vectors")
    sums = _add_up(blocks, _entry_sums)
    if not sums.size:
        return None
    n, total, dims = int(sums[0, 0]), sums[1], sums.shape[1]

    def covariance(q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        found = _add_up(blocks, functools.partial(_product, n=n, sums=total, q=q))
        return found[:, :-1], found[:, -1]

    q, values, squares = leading(covariance, dims, components)
    k = int(np.sum(values > MIN_VARIANCE * values[0])) if values[0] > 0 else 0
    found = Whitening(n, total, q[:, :k], values[:k], float(squares.sum()), 0.0)
    if not k:
        return found
    identity = _add_up(blocks, functools.partial(_white_product, whitening=found))
    return Whitening(n, total, found.components, found.values, found.trace, float(np.abs(identity - np.eye(k)).max()))


def leading(covariance: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]], dims: int, components: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Leading eigenvectors and eigenvalues of V, and its diagonal; ``covariance(q)`` gives V q and the diagonal."""
    random = np.random.default_rng(0)
    q = np.linalg.qr(random.standard_normal((dims, min(dims, SPARE * components))))[0]
    k, sweep, before = min(components, dims), 0, np.inf
    while True:
        product, squares = covariance(q)
        values, turn = np.linalg.eigh((q.T @ product + product.T @ q) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        q, product = q @ turn, product @ turn
        worst = np.linalg.norm(product - q * values, axis=0)[:k].max() / max(values[0], np.finfo(float).tiny)
        if worst <= TOLERANCE or q.shape[1] == dims or (worst <= ROUNDING and worst > before / 2):
            break
        before, sweep = worst, sweep + 1
        if sweep % SWEEPS == 0:
            q = np.hstack([q, random.standard_normal((dims, min(dims - q.shape[1], q.shape[1])))])
        else:
            q = _filtered(lambda x: covariance(x)[0], q, product, values, k)
        q = np.linalg.qr(q)[0]
    return q[:, :k], values[:k], squares


def whiten(vectors: DataFrame, whitening: Whitening | None, key: str = "vec_id") -> DataFrame:
    """One row per vector and component: ``key``, ``component`` (from 1), ``deviation``, ``whitened``.

    ``deviation`` is the exact sum over all dimensions of (n x - S) squared, for
    entries x with sums S, and NULL where that exceeds a long.  ``whitened`` is
    the centred vector along the component, in standard deviations.
    """
    schema = f"`{key}` {vectors.schema[key].dataType.simpleString()}, component int, deviation long, whitened double"
    return vectors.select(key, "entries").mapInArrow(functools.partial(_whitened, whitening=whitening), schema)


def _filtered(apply, q: np.ndarray, product: np.ndarray, values: np.ndarray, k: int) -> np.ndarray:
    """``q`` under a Chebyshev polynomial of V that stays small below the subspace's last eigenvalue and grows above it."""
    centre = half = max(values[-1], values[0] * 1e-9) / 2
    grow = [np.arccosh(max(v / half - 1, 1 + 1e-9)) for v in (values[0], values[k - 1])]
    degree = int(np.clip(np.log(MAX_SPREAD) / max(grow[0] - grow[1], grow[1] / 2, 1e-3), 2, MAX_DEGREE))
    # The recurrence is scaled by its value at the largest eigenvalue, so that nothing overflows.
    sigma = first = half / (values[0] - centre)
    last, now = q, (product - centre * q) * (sigma / half)
    for _ in range(degree - 1):
        following = 1 / (2 / first - sigma)
        last, now = now, (apply(now) - centre * now) * (2 * following / half) - sigma * following * last
        sigma = following
    return now


def _add_up(blocks: DataFrame, part) -> np.ndarray:
    """The sum over all tasks of the array that ``part`` makes of a task's vectors.

    The driver adds up ``FAN_IN`` arrays at most; with more tasks, others add up theirs first.
    """
    parts = blocks.mapInArrow(functools.partial(_part_of_task, part=part), _PART)
    if blocks.rdd.getNumPartitions() > FAN_IN:
        parts = parts.repartition(FAN_IN).mapInArrow(_sum_of_parts, _PART)
    total = list(_sum_of_parts(parts.toArrow().to_batches()))
    return _array(total[0].to_pylist()[0]) if total else np.empty((0, 0))


def _part_of_task(batches: Iterator[pa.RecordBatch], part) -> Iterator[pa.RecordBatch]:
    total = None
    for vectors in _unpacked(batches):
        found = part(vectors)
        total = found if total is None else total + found
    if total is not None:
        yield _packed(total)


def _sum_of_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = None
    for batch in batches:
        for row in batch.to_pylist():
            found = _array(row)
            total = found if total is None else total + found
    if total is not None:
        yield _packed(total)


def _array(row: dict) -> np.ndarray:
    return np.frombuffer(row["data"], row["kind"]).reshape(row["rows"], -1)


def _packed(total: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist([{"kind": total.dtype.str, "rows": len(total), "data": total.tobytes()}])


def _entry_sums(vectors: np.ndarray) -> np.ndarray:
    """Number of vectors and sum of entries for each dimension."""
    return np.stack([np.full(vectors.shape[1], len(vectors)), vectors.sum(axis=0)])


def _product(vectors: np.ndarray, n: int, sums: np.ndarray, q: np.ndarray) -> np.ndarray:
    """These vectors' part of V q, with the diagonal of V as last column."""
    centred = _centred(vectors, n, sums)
    return np.column_stack([centred.T @ (centred @ q), np.einsum("ij,ij->j", centred, centred)]) / n


def _white_product(vectors: np.ndarray, whitening: Whitening) -> np.ndarray:
    """These vectors' part of the covariance of the whitened vectors."""
    white = _project(vectors, whitening)
    return white.T @ white / whitening.n


def _entries(batch: pa.RecordBatch) -> np.ndarray:
    """Vectors of a batch, one a row."""
    column = batch.column("entries")
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), -1)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors packed by the thousand, which later passes read as one piece of memory."""
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK_VECTORS):
            part = _entries(batch.slice(start, _BLOCK_VECTORS))
            yield pa.RecordBatch.from_pydict({"n": pa.array([len(part)], pa.int64()), "entries": pa.array([part.tobytes()], pa.binary())})


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    for batch in batches:
        for n, data in zip(batch.column("n").to_pylist(), batch.column("entries"), strict=True):
            yield np.frombuffer(data.as_buffer(), np.int64).reshape(n, -1)


def _centred(vectors: np.ndarray, n: int, sums: np.ndarray) -> np.ndarray:
    """Vectors less their mean; the large common part is taken off as whole numbers."""
    near = sums // n
    return (vectors - near) - (sums - near * n) / n


def _project(vectors: np.ndarray, whitening: Whitening) -> np.ndarray:
    return _centred(vectors, whitening.n, whitening.sums) @ whitening.components / np.sqrt(whitening.values)


def _whitened(batches: Iterator[pa.RecordBatch], whitening: Whitening | None) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if whitening is None or not batch.num_rows:
            continue
        vectors, k = _entries(batch), len(whitening.values)
        apart = whitening.n * vectors - whitening.sums
        fits = (apart.astype(np.float64) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        deviation = np.where(fits, (apart * apart).sum(axis=1), 0)
        row = np.repeat(np.arange(len(vectors)), k)
        columns = [
            batch.column(0).take(pa.array(row)),
            pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(vectors))),
            pa.array(deviation[row], mask=~fits[row]),
            pa.array(_project(vectors, whitening).ravel()),
        ]
        yield pa.RecordBatch.from_arrays(columns, names=[batch.schema.names[0], "component", "deviation", "whitened"])
