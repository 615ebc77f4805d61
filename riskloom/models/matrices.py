"""Convert between Arrow arrays of equal-length lists and NumPy matrices inside Spark tasks."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

# Small enough for a model's intermediate arrays to fit in the CPU cache.
_CHUNK_ROWS = 256


def to_matrix(list_array: pa.Array, width: int) -> np.ndarray:
    """Convert a list array to a matrix with one row per list. Null elements become NaN."""
    return (
        list_array.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(list_array), width)
    )


def to_list_array(matrix: np.ndarray, is_null: np.ndarray | None = None) -> pa.Array:
    """Convert a matrix to a list array with one list per row, or null where ``is_null`` is true."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    mask = None if is_null is None else pa.array(is_null)
    return pa.ListArray.from_arrays(offsets, matrix.ravel(), mask=mask)


def apply_in_chunks(
    func: Callable[..., np.ndarray], *matrices: np.ndarray
) -> np.ndarray:
    """Apply a row-wise function to ``matrices`` in chunks of rows and concatenate the results."""
    starts = range(0, max(len(matrices[0]), 1), _CHUNK_ROWS)
    chunks = (
        [matrix[start : start + _CHUNK_ROWS] for matrix in matrices] for start in starts
    )
    return np.concatenate([func(*chunk) for chunk in chunks])
