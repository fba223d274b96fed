"""Embedding vectors as whole numbers, in Spark and as numpy matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def integer_vectors(rows: DataFrame, id_col: str, vector_col: str, scale: int, offset: int = 0) -> DataFrame:
    """``id`` and ``vector``: the floor of each component times ``scale``, plus ``offset``.

    Vectors that are null or hold a null or non-finite component take no part.
    """
    v = F.col(vector_col)
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(v.isNotNull() & finite).select(
        F.col(id_col).alias("id"), F.transform(v, lambda x: F.floor(x.cast("double") * scale) + offset).alias("vector"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """One row for each vector; shorter ones are filled up with zeros."""
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out
