"""Vector column expressions, and conversions between Arrow and NumPy for use inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import array_max, array_min, arrow_udf


def is_nonzero_vector(vector: Column | str) -> Column:
    """Check whether a vector has a non-zero element. Cosine similarity is undefined for zero vectors."""
    return (array_max(vector) > 0) | (array_min(vector) < 0)


def l2_normalize(vector: Column | str) -> Column:
    """Return a struct of the vector's L2 `norm` and its unit-length `embedding`. Zero vectors are unchanged."""

    @arrow_udf("norm double, embedding array<float>")
    def normalize(vectors: pa.Array) -> pa.Array:
        matrix = to_matrix(vectors)
        fields = [
            pa.array(np.linalg.norm(matrix, axis=1)),
            from_matrix(l2_normalize_rows(matrix)),
        ]
        return pa.StructArray.from_arrays(fields, ["norm", "embedding"])

    return normalize(vector)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to a float64 matrix with one row per vector."""
    lengths = pc.unique(pc.list_value_length(vectors)).to_pylist()
    if len(lengths) > 1 or None in lengths:
        raise ValueError(
            f"vectors must be present and equally long, but their lengths are {lengths}"
        )
    values = np.array(pc.list_flatten(vectors), dtype=np.float64)
    return values.reshape(len(vectors), lengths[0] if lengths else 0)


def from_matrix(matrix: np.ndarray, dtype: type = np.float32) -> pa.ListArray:
    """Convert matrix rows to an Arrow list array, sharing memory if the matrix already has type `dtype`."""
    n_rows, dim = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * dim, np.asarray(matrix, dtype).ravel()
    )


def l2_normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit length. All-zero rows are unchanged."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return matrix / np.where(norms > 0, norms, 1.0)[:, None]
