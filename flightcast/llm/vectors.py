"""Reading vector columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(df: DataFrame, vec_id: str, vector: str) -> DataFrame:
    """(id, vector: array of double, and all columns of ``df`` as ``row``) of the vectors that can be compared.

    Left out are rows without an id, null and empty vectors, and vectors with null, NaN or infinite components.
    """
    rows = df.select(F.struct("*").alias("row"), F.col(vec_id).cast("bigint").alias("id"),
                     F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & finite & (F.size("vector") > 0))


def matrix(column: pa.Array | pa.ChunkedArray, kind: type = np.float64) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(kind, copy=False)
    return flat.reshape(len(column), -1)
