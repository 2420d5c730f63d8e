"""Vectors of real numbers as vectors of whole ones, which every machine adds up to the same result."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SCALE = 256.0
#: Larger components are cut to this size, so that products of vectors are exact in 64-bit floating point, too.
LARGEST = 1 << 23


def whole_components(vector: Column) -> Column:
    """Each component times ``SCALE``, rounded down."""
    def whole(x: Column) -> Column:
        scaled = F.lit(SCALE) * x.cast("double")
        return F.floor(F.least(F.greatest(scaled, F.lit(-float(LARGEST))), F.lit(float(LARGEST)))).cast("long")

    return F.transform(vector, whole)


def whole_vectors(rows: DataFrame, id_col: str, vector_col: str, dims: int) -> DataFrame:
    """``id`` and ``v``, the whole components, of every usable row.

    Rows without an id are left out, and so are vectors that are null, have another number of components than ``dims``, or hold null or
    non-finite ones.
    """
    vector = F.col(vector_col)
    usable = (F.size(vector) == dims) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col(id_col).isNotNull() & usable).select(F.col(id_col).cast("long").alias("id"), whole_components(vector).alias("v"))


def matrix(vectors: pa.Array, dims: int) -> np.ndarray:
    """Arrow lists of equal length as rows of a matrix."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), dims)
