"""What the operators on embedding vectors share: whole-number vectors and their Arrow columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_whole(vector: Column) -> Column:
    """Whether a vector is there and has neither null nor non-finite entries."""
    entry = lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf"))
    return vector.isNotNull() & ~F.exists(vector, entry)


def whole_numbers(vector: Column, scale: int = 64, shift: int = 0) -> Column:
    """Every entry c as ``floor(scale * c) + shift``, so that sums and distances are exact."""
    return F.transform(vector, lambda c: F.floor(c.cast("double") * scale) + F.lit(shift).cast("bigint"))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a two-dimensional array, a row each."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def lists(rows: np.ndarray) -> pa.Array:
    """The reverse of ``matrix``."""
    offsets = np.arange(len(rows) + 1, dtype="i4") * rows.shape[1]
    return pa.ListArray.from_arrays(offsets, pa.array(rows.ravel()))
