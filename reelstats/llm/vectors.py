"""Access to embedding tables: usable vectors, and Arrow list columns as matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vector: str) -> F.Column:
    """Whether a vector is not NULL, not empty, and all of its components are finite numbers."""
    finite = F.forall(F.col(vector), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(F.col(vector).isNotNull() & (F.size(vector) > 0) & finite, F.lit(False))


def one_row_per_id(vectors: DataFrame, *also: str) -> DataFrame:
    """``vectors`` with the smallest vector (and ``also`` columns) of each vec_id that repeats."""
    columns = ["embedding", *also]
    picked = vectors.groupBy("vec_id").agg(F.min(F.struct(*columns)).alias("row"))
    return picked.select("vec_id", "row.*")


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A list column as a (rows, dimensions) array of doubles; shorter lists end in zeros."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if not len(sizes) or (sizes == sizes[0]).all():
        return values.reshape(len(sizes), -1) if len(sizes) else np.zeros((0, 0))
    out = np.zeros((len(sizes), sizes.max()))
    out[np.arange(out.shape[1]) < sizes[:, None]] = values
    return out
