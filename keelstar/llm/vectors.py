"""Validation, deduplication and matrix conversion for embedding vectors."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelstar.llm.arrays import from_list_array
from keelstar.operators.frames import aggregate


def deduplicate_vectors(df: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """Return one row per non-null ``vec_id``, keeping its first valid ``vector`` in sort order.

    A valid vector is non-null and has no null or non-finite components. Ids without one get a null vector.
    """
    is_float32 = (
        dict(df.select(F.col(vector_column).alias("vector")).dtypes)["vector"]
        == "array<float>"
    )
    vector = (
        F.col(vector_column)
        if is_float32
        else F.col(vector_column).cast("array<double>")
    )
    is_valid = F.forall(vector, lambda component: F.abs(component) < float("inf"))
    vectors = df.select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.when(is_valid, vector).alias("vector"),
    )
    return aggregate(
        vectors.where("vec_id IS NOT NULL"), ["vec_id"], vector="min(vector)"
    )


def to_matrix(vectors: pa.Array | pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    """Stack vectors as the rows of a matrix with at least ``min_width`` columns, right-padding with zeros."""
    values, offsets = from_list_array(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix
