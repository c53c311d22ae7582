"""Arrow columns of vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def matrix(column: pa.ListArray, width: int) -> np.ndarray:
    """The vectors as rows of ``width`` columns; a shorter vector is filled up with zeros."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    lengths = np.diff(column.offsets.to_numpy())
    if (lengths == width).all():
        return flat.reshape(-1, width)
    rows = np.zeros((len(column), width), dtype=flat.dtype)
    rows[np.arange(width) < lengths[:, None]] = flat
    return rows


def vectors(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as vectors; NaN becomes null."""
    offsets = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(rows.ravel(), from_pandas=True))


def all_finite(vector: str) -> Column:
    """Whether a vector is there and holds neither null nor NaN nor infinite entries."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))
