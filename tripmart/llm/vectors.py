"""Shared handling of embedding tables (vec_id, embedding)."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector): one row per vec_id whose vector can be compared.

    Left out are vectors that are null, zero, hold null or non-finite numbers,
    or have another length than most. Of rows that repeat a vec_id the least
    vector counts.
    """
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    kept = vectors.where("vec_id is not null").where(fine).groupBy("vec_id").agg(F.min("embedding").alias("vector"))
    usual = kept.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return kept.where(F.size("vector") == (usual["n"] if usual else 0))


def matrix(column: pa.Array | pa.ChunkedArray, dtype: str = "f8") -> np.ndarray:
    """The vectors of an Arrow list column, as rows."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1) if len(column) else np.zeros((0, 1), dtype)
