"""Vectors of an Arrow list column as exact integers."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Steps between two whole numbers.
SCALE = 256
#: Larger components stop here, so that squared distances of vectors stay within 64 bits
#: and those of up to 128 components are exact in floating point.
LARGEST = 1 << 22


def integer_vectors(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold ``size`` finite components, and ``floor(256 * x)`` of those.

    NULL vectors, other lengths and vectors with a NULL, NaN or infinity are left
    out. Components beyond 16,384 either way count as that.
    """
    rows = np.flatnonzero(pc.fill_null(pc.equal(pc.list_value_length(column), size), False).to_numpy(zero_copy_only=False))
    flat = column.take(pa.array(rows)).flatten().cast(pa.float64())
    x = flat.to_numpy(zero_copy_only=False).reshape(len(rows), size)
    finite = np.isfinite(x).all(axis=1)
    return rows[finite], np.clip(np.floor(SCALE * x[finite]), -LARGEST, LARGEST).astype(np.int64)


def int_lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The rows of a matrix as an Arrow list column."""
    n, size = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(n + 1) * size, pa.int32()), pa.array(values.ravel(), kind))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """A list column whose lists all have ``size`` integers."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64, copy=False).reshape(len(column), size)
