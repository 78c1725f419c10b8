"""Conversions between Arrow list columns and NumPy matrices inside tasks."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length vectors to the rows of a float64 matrix."""
    values = pc.list_flatten(vectors).to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(vectors), len(values) // max(len(vectors), 1))


def to_list_array(matrix: np.ndarray) -> pa.ListArray:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def unit_rows(matrix: np.ndarray) -> np.ndarray:
    """L2-normalize each row. All-zero rows are left unchanged."""
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)


def round_to_fixed_point(matrix: np.ndarray, bits: int) -> np.ndarray:
    """Round values to multiples of 2^-bits, so that their sums are exact and independent of row order."""
    return np.rint(matrix * 2.0**bits) / 2.0**bits


def sum_by_label(
    labels: np.ndarray, rows: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct labels, with the sum and count of the rows for each."""
    order = np.argsort(labels, kind="stable")
    unique_labels, starts, counts = np.unique(
        labels[order], return_index=True, return_counts=True
    )
    return unique_labels, np.add.reduceat(rows[order], starts), counts
