"""Embedding whitening by shifted CholeskyQR.

The centred rows A of a table are never gathered. Each pass adds up the Gram matrix of the
rows, as they stand after the triangular solves so far, over all tasks; its Cholesky factor
gives the next solve. The first Gram matrix is shifted a little, so that it has a factor even
for columns that depend on each other. Then A = Q R, with Q orthonormal and R the product of
the factors, and the singular values of R are those of A. Only matrices of the vectors'
length squared reach the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordclean.llm.vectors import count_and_length, is_whole, to_matrix

PASSES = 3
#: Partial sums that one task, or at last the driver, adds up.
FAN_IN = 32
#: Components whose variance is below this share of the greatest one are rounding noise.
LEAST_VARIANCE = 1e-14


def as_whole_numbers(matrix: np.ndarray, scale: int, shift: int) -> np.ndarray:
    """``floor(scale * c) + shift`` for each entry, as doubles that hold whole numbers."""
    return np.floor(matrix * float(scale)) + float(shift)


def _total(rows: DataFrame, column: str, length: int, measure: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``measure(matrix)`` over all rows, by a tree of partial sums."""
    schema = "part long, total binary"

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part, own = batch.column("part")[0].as_py(), measure(to_matrix(batch.column(column), length))
                total = own if total is None else total + own
        if total is not None:
            yield pa.RecordBatch.from_pydict({"part": [part], "total": [total.astype(np.float64).tobytes()]})

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            part = batch.column("part")[0].as_py()
            for own in batch.column("total"):
                total = total + np.frombuffer(own.as_py())
        yield pa.RecordBatch.from_pydict({"part": [part], "total": [total.tobytes()]})

    sums = rows.select(F.spark_partition_id().cast("long").alias("part"), column).mapInArrow(partial, schema)
    parts = rows.rdd.getNumPartitions()
    while parts > FAN_IN:
        parts = -(-parts // FAN_IN)
        sums = sums.withColumn("part", F.col("part") % parts).groupBy("part").applyInArrow(merged, schema)
    found = [np.frombuffer(row.total) for row in sums.collect()]
    return np.sum(found, axis=0) if found else measure(np.zeros((0, length))).ravel()


def orthogonalise(gram_of: Callable[[np.ndarray], np.ndarray], count: int, length: int) -> np.ndarray:
    """R of the centred rows, so that their Gram matrix is the transpose of R times R.

    ``gram_of(solve)`` adds up the Gram matrix of the rows times ``solve``.
    """
    factor, solve = np.eye(length), np.eye(length)
    for _ in range(PASSES - 1):
        gram = gram_of(solve)
        shift = 11 * (count * length + length * (length + 1)) * np.finfo(float).eps / 2 * np.trace(gram)
        step = np.linalg.cholesky(gram + max(shift, np.finfo(float).tiny) * np.eye(length)).T
        factor, solve = step @ factor, solve @ np.linalg.inv(step)
    # What still parts the last rows from orthonormal ones: the root of their own Gram matrix.
    sizes, turns = np.linalg.eigh(gram_of(solve))
    return (np.sqrt(np.maximum(sizes, 0))[:, None] * turns.T) @ factor


def whiten(
    rows: DataFrame,
    id: str = "vec_id",
    vector: str = "embedding",
    components: int = 8,
    scale: int = 1024,
    shift: int = 100_000,
) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``.

    Each entry c becomes x = ``floor(scale * c) + shift``. The covariance of all n vectors gives
    the components, numbered from 1 by falling variance, each with its greatest entry positive.
    There is one row per vector and component: ``whitened`` is the centred vector's place along
    the component, in units of its standard deviation; ``explained`` the component's share of
    all variance; ``deviation`` the exact sum of (n * x - sum of x) ** 2 over the dimensions,
    null where it exceeds a long. ``identity_error`` is the greatest entry by which the
    covariance of the whitened rows, added up over the table, differs from the identity.

    Rows whose vector is null or has a null or non-finite entry are dropped; null and repeated
    ids stay. Shorter vectors count as ending in zeros. Components without variance are left
    out, so equal vectors and empty tables give no rows.
    """
    usable = rows.filter(is_whole(vector)).select(F.col(id).cast("long").alias("vec_id"), F.col(vector).alias("vector"))
    count, length = count_and_length(usable, "vector")
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not count or not length:
        return rows.sparkSession.createDataFrame([], schema)

    sums = _total(usable, "vector", length, lambda m: as_whole_numbers(m, scale, shift).sum(axis=0))

    def centred(matrix: np.ndarray) -> np.ndarray:
        return (as_whole_numbers(matrix, scale, shift) * count - sums) / count

    def gram_of(solve: np.ndarray) -> np.ndarray:
        def gram(matrix: np.ndarray) -> np.ndarray:
            turned = centred(matrix) @ solve
            return turned.T @ turned

        total = _total(usable, "vector", length, gram)
        return total.reshape(solve.shape[1], solve.shape[1])

    _, sizes, axes = np.linalg.svd(orthogonalise(gram_of, count, length))
    variance = sizes**2 / count
    kept = min(components, int((variance > LEAST_VARIANCE * variance[0]).sum())) if variance[0] > 0 else 0
    if not kept:
        return rows.sparkSession.createDataFrame([], schema)
    axes = axes[:kept] * np.sign(axes[np.arange(kept), np.abs(axes[:kept]).argmax(axis=1)])[:, None]
    explained = variance[:kept] / variance.sum()
    to_white = (axes / np.sqrt(variance[:kept])[:, None]).T
    error = float(np.abs(gram_of(to_white) / count - np.eye(kept)).max())

    def whitened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = to_matrix(batch.column("vector"), length)
            n = len(matrix)
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column("vec_id").take(pa.array(np.repeat(np.arange(n), kept))),
                    "component": pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), n)),
                    "n": pa.array(np.full(n * kept, count)),
                    "deviation": deviations(as_whole_numbers(matrix, scale, shift), count, sums).take(pa.array(np.repeat(np.arange(n), kept))),
                    "whitened": pa.array((centred(matrix) @ to_white).ravel()),
                    "explained": pa.array(np.tile(explained, n)),
                    "identity_error": pa.array(np.full(n * kept, error)),
                }
            )

    return usable.mapInArrow(whitened, schema)


def deviations(whole: np.ndarray, count: int, sums: np.ndarray) -> pa.Array:
    """Sum over each row of (count * x - sum) ** 2, exact, or null where a long can't hold it."""
    apart = whole * count - sums
    if not whole.size or np.abs(apart).max() ** 2 * whole.shape[1] < 2**62:
        apart = apart.astype(np.int64)
        return pa.array((apart * apart).sum(axis=1))
    exact = (sum((int(x) * count - int(s)) ** 2 for x, s in zip(row, sums)) for row in whole)
    return pa.array([d if d < 2**63 else None for d in exact], pa.int64())
