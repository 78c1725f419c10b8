"""Product quantisation (Jegou, Douze and Schmid 2011): encode a vector as a cell ID plus a byte per four dimensions."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from paperloom.matrices import sum_by_label
from paperloom.search.cells import find_nearest_cell

SUBVECTOR_DIMENSIONS = 4
CODEBOOK_SIZE = 256

_CELL_ID_DTYPE = np.dtype("<u2")
_KMEANS_ITERATIONS = 6


@dataclass(frozen=True)
class ProductQuantizer:
    """Quantises each vector's residual from its cell centroid. ``words[i]`` is the codebook for subvector ``i``."""

    centres: np.ndarray
    words: np.ndarray

    @classmethod
    def fit(cls, unit_vectors: np.ndarray, centroids: np.ndarray) -> ProductQuantizer:
        """Train one codebook per subvector with k-means. ``unit_vectors`` should be in random order."""
        subvectors = _split_subvectors(
            unit_vectors - centroids[find_nearest_cell(unit_vectors, centroids)]
        )
        codebooks = subvectors[:, np.arange(CODEBOOK_SIZE) % len(unit_vectors)]
        for samples, codebook in zip(subvectors, codebooks):
            for _ in range(_KMEANS_ITERATIONS):
                labels, sums, counts = sum_by_label(
                    find_nearest_cell(samples, codebook), samples
                )
                codebook[labels] = sums / counts[:, None]
        return cls(centroids, codebooks)

    def encode(self, unit_vectors: np.ndarray, cell: int) -> pa.Array:
        """Encode vectors from a single cell as binary codes."""
        subvectors = _split_subvectors(unit_vectors - self.centres[cell])
        subcodes = np.column_stack(
            [find_nearest_cell(*pair) for pair in zip(subvectors, self.words)]
        ).astype(np.uint8)
        codes = np.hstack(
            [
                np.full((len(unit_vectors), 1), cell, _CELL_ID_DTYPE).view(np.uint8),
                subcodes,
            ]
        )
        return pa.Array.from_buffers(
            pa.binary(codes.shape[1]), len(codes), [None, pa.py_buffer(codes)]
        ).cast("binary")

    def decode(self, codes: pa.Array) -> np.ndarray:
        """Reconstruct approximate vectors from their codes."""
        code_bytes = np.frombuffer(
            b"".join(codes.to_numpy(zero_copy_only=False)), np.uint8
        ).reshape(len(codes), -1)
        cell_bytes, code_bytes = np.split(code_bytes, [_CELL_ID_DTYPE.itemsize], axis=1)
        residuals = self.words[np.arange(len(self.words)), code_bytes].reshape(
            len(codes), -1
        )
        return (
            self.centres[cell_bytes.copy().view(_CELL_ID_DTYPE).ravel()]
            + residuals[:, : self.centres.shape[1]]
        )


def _split_subvectors(vectors: np.ndarray) -> np.ndarray:
    """Split vectors into one matrix per subvector, zero-padding the last."""
    padded = np.pad(vectors, [(0, 0), (0, -vectors.shape[1] % SUBVECTOR_DIMENSIONS)])
    return padded.reshape(len(vectors), -1, SUBVECTOR_DIMENSIONS).swapaxes(0, 1)
