"""Arrow and NumPy helpers for code that runs on executors."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray, width: int = -1) -> np.ndarray:
    """Convert equal-length lists to a read-only matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), width)


def matrix_to_lists(matrix: np.ndarray) -> pa.ListArray:
    n_rows, width = matrix.shape
    return pa.ListArray.from_arrays(
        np.arange(n_rows + 1, dtype=np.int32) * width, matrix.ravel()
    )


def vector_entries(
    indices: pa.Array, values: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a batch of MLlib vectors to COO (row, column, value) arrays. Dense vectors have null `indices`."""
    lengths = values.value_lengths().to_numpy()
    rows = np.repeat(np.arange(len(lengths)), lengths)
    columns = np.arange(len(rows)) - (np.cumsum(lengths) - lengths)[rows]
    columns[indices.is_valid().to_numpy(zero_copy_only=False)[rows]] = (
        indices.flatten().to_numpy()
    )
    return rows, columns, values.flatten().to_numpy()


def logistic(scores: np.ndarray) -> np.ndarray:
    """Compute the sigmoid 1 / (1 + exp(-scores)), using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * scores)
