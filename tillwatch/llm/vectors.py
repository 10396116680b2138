"""Helpers for the embedding schema the operators expect: an integer ``vec_id`` and an array ``embedding``.

Shorter vectors are treated as zero-padded.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, forall, lit


def vector_id() -> Column:
    """Return ``vec_id`` cast to long."""
    return col("vec_id").cast("long").alias("vec_id")


def is_finite_vector() -> Column:
    """Return whether ``embedding`` is non-null and contains no null, NaN or infinity. The result is never null."""
    is_finite = forall("embedding", lambda component: F.abs(component) < float("inf"))
    return coalesce(is_finite, lit(False))


def as_matrix(
    vectors: pa.Array | pa.ChunkedArray, width: int, dtype: type = np.float64
) -> np.ndarray:
    """Convert Arrow vectors to a matrix with one row per vector, zero-padded to ``width`` columns."""
    matrix = np.zeros((len(vectors), width), dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix
