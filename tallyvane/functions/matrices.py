"""Convert between array columns and NumPy matrices in Arrow UDFs without per-row Python objects."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length lists into a float64 matrix, filling null elements with 0."""
    values = pc.list_flatten(list_array).cast(pa.float64()).fill_null(0.0)
    return values.to_numpy().reshape(len(list_array), -1)


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow list array with one list per row."""
    num_rows, num_cols = matrix.shape
    offsets = np.arange(num_rows + 1, dtype=np.int32) * num_cols
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def mask_to_column_indices(mask: np.ndarray) -> pa.ListArray:
    """Return the column indices of the true values in each row of a boolean matrix."""
    offsets = np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.nonzero(mask)[1])
