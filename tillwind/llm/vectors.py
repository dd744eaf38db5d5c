"""Validate embedding columns, convert them to matrices and normalize them."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_contains, array_max, array_min, coalesce, lit


def is_valid_vector(column: str = "embedding") -> Column:
    """Return whether a vector is non-null and nonzero, with only finite components."""
    min_value = array_min(column)
    max_value = array_max(column)
    # Spark sorts NaN above infinity. With no match, array_contains is null if any element is null.
    has_no_null = array_contains(column, float("inf")).isNotNull()
    is_finite = (min_value > float("-inf")) & (max_value < float("inf"))
    return coalesce(
        has_no_null & is_finite & ((min_value != 0) | (max_value != 0)), lit(False)
    )


def to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix, one per row."""
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def l2_normalize(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, avoiding intermediate overflow and underflow."""
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    return vectors / np.sqrt(np.einsum("ij,ij->i", vectors, vectors))[:, None]
