"""Vectors as whole numbers, for operators whose results must be exact."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256     # a component c becomes floor(SCALE * c)


def whole(vector: str, scale: int = SCALE) -> Column:
    return F.transform(F.col(vector).cast("array<double>"), lambda c: F.floor(c * scale))


def finite(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector has components, none of them null, NaN or infinite."""
    usable = F.forall(F.col(column).cast("array<double>"), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0)).where(usable)


def matrix(column: pa.ChunkedArray | pa.Array, size: int) -> np.ndarray:
    """An Arrow column of lists with ``size`` whole numbers each as rows of a matrix."""
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    return np.concatenate([np.zeros(0, np.int64), *(c.flatten().to_numpy(zero_copy_only=False) for c in chunks)]
                          ).astype(np.int64).reshape(-1, size)
