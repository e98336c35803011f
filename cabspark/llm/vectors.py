"""Embedding vectors as whole numbers, so that distances and products are exact.

Components must lie within ±LIMIT; a larger one fails the job, as its distances
could no longer be held exactly.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LIMIT = 4096


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def scaled(vector: Column, scale: int) -> Column:
    """Every component x of a usable vector as the whole number floor(scale * x)."""
    too_large = F.raise_error(F.lit(f"a vector component lies outside ±{LIMIT}"))
    whole = lambda x: F.floor(x.cast("double") * scale).cast("int")
    return F.transform(vector, lambda x: F.when(F.abs(x) > LIMIT, too_large.cast("int")).otherwise(whole(x)))


def matrix(column: pa.ListArray, dtype: type = np.int64) -> np.ndarray:
    """Lists of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def lists(rows: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as lists."""
    n, width = rows.shape
    return pa.ListArray.from_arrays(np.arange(n + 1, dtype=np.int32) * width, rows.ravel())
