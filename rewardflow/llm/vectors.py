"""Columns of vectors as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sound_vectors(df: DataFrame, column: str) -> DataFrame:
    """The rows whose vector has only finite entries and the length that most vectors have."""
    vector = F.col(column)
    sound = df.filter(vector.isNotNull() & (F.size(vector) > 0)).filter(
        F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    )
    length = sound.agg(F.mode(F.size(vector), deterministic=True)).first()[0]
    return sound.filter(F.size(vector) == (length or 0))


def matrix(column: pa.Array) -> np.ndarray:
    """A column of vectors of equal length, one in each row."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else flat.reshape(0, 0)


def vector_column(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of vectors."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(ends, pa.array(np.ascontiguousarray(rows).ravel()))
