"""Tables of embedding vectors: leave out broken ones and hand the rest to numpy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_whole(vector: str) -> Column:
    """True for a vector that is there and holds finite numbers only."""
    finite = F.forall(F.col(vector), lambda c: F.coalesce(F.abs(c) < F.lit(float("inf")), F.lit(False)))
    return F.coalesce(finite, F.lit(False))


def count_and_length(rows: DataFrame, vector: str) -> tuple[int, int]:
    """The number of vectors and the length of the longest."""
    found = rows.agg(F.count(vector), F.coalesce(F.max(F.size(vector)), F.lit(0))).first()
    return found[0], found[1]


def to_matrix(vectors: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Vectors of an Arrow list column as rows of doubles; shorter ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    sizes = np.diff(vectors.offsets.to_numpy())
    if np.all(sizes == length):
        return values.reshape(len(vectors), length)
    matrix = np.zeros((len(vectors), length))
    matrix[np.arange(length) < sizes[:, None]] = values
    return matrix
