"""Vectors of whole numbers, whose products and distances are exact on every machine."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SCALE = 256
# Components beyond this count as this, so that sums of products fit 64 bits.
BOUND = 1 << 24


def is_finite_vector(embedding: Column) -> Column:
    """Whether a vector is there and all of its components are finite numbers."""
    return embedding.isNotNull() & F.forall(embedding, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < float("inf")))


def whole_components(embedding: Column) -> Column:
    """``floor(SCALE * x)`` of every component of a finite vector."""

    def whole(x: Column) -> Column:
        scaled = x.cast("double") * SCALE
        return F.floor(F.greatest(F.least(scaled, F.lit(float(BOUND))), F.lit(-float(BOUND)))).cast("int")

    return F.transform(embedding, whole)


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """The vectors as rows; shorter ones are filled up with zeros."""
    lengths = vectors.value_lengths().to_numpy(zero_copy_only=False)
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    width = int(lengths.max(initial=0))
    if (lengths == width).all():
        return values.reshape(len(vectors), width)
    rows = np.zeros((len(vectors), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = values
    return rows


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of ``left`` with all of ``right``, over the components both have."""
    width = min(left.shape[1], right.shape[1])
    left, right = left[:, :width], right[:, :width]
    largest = int(np.abs(left).max(initial=0)) * int(np.abs(right).max(initial=0)) * width
    # Sums of whole numbers below 2**53 are exact in floating point, which is far faster.
    if largest < 1 << 53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T
