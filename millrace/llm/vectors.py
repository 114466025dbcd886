"""Validation and normalization of embedding vectors."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_min,
    array_size,
    coalesce,
    greatest,
    lit,
)


def is_valid_vector(vector: str) -> Column:
    """Return false if the vector is null, empty or all zeros, or contains a null or non-finite component."""
    # Spark sorts NaN above infinity, so the upper-bound check also rejects NaN.
    max_abs = greatest(array_max(vector), -array_min(vector))
    has_no_nulls = array_size(array_compact(vector)) == array_size(vector)
    return coalesce((max_abs > 0) & (max_abs < float("inf")) & has_no_nulls, lit(False))


def normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return unit-length vectors and their original L2 norms, in double precision. Inputs must be valid vectors."""
    max_abs = np.abs(vectors).max(axis=1).astype(np.float64)
    scaled = vectors / max_abs[:, None]
    scaled_norms = np.linalg.norm(scaled, axis=1)
    return scaled / scaled_norms[:, None], scaled_norms * max_abs
