"""Ragged arrays inside tasks: many short sequences in one flat NumPy array, with the bounds between them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# So much text makes arrays that stay in the processor's cache.
_MAX_BATCH_BYTES = 1 << 19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where sequences of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """For each element of sequences of these lengths, the number of its sequence."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """For each start, so many numbers from it on, all in one array."""
    bounds = lengths_to_offsets(lengths) * step
    return np.arange(0, bounds[-1], step) + np.repeat(starts - bounds[:-1], lengths)


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the stretches in which none of the keys changes."""
    changes = np.zeros(len(keys[0]), bool)
    changes[:1] = True
    for key in keys:
        changes[1:] |= key[1:] != key[:-1]
    starts = np.flatnonzero(changes)
    return starts, np.diff(starts, append=len(changes))


def mix64(values: np.ndarray) -> np.ndarray:
    """A permutation of the 64-bit integers that behaves like a random one (the finaliser of SplitMix64)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def slice_by_cost(costs: np.ndarray, limit: int) -> Iterator[slice]:
    """Cut items into consecutive slices, each of which costs at most ``limit`` plus its last item."""
    starts, _ = find_runs(lengths_to_offsets(costs)[:-1] // limit)
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(costs)])
    )


def slice_by_bytes(texts: pa.Array, limit: int = _MAX_BATCH_BYTES) -> Iterator[slice]:
    """Slices of about ``limit`` bytes, which bounds the memory that work on them takes. No text is divided."""
    return slice_by_cost(pc.binary_length(texts).fill_null(0).to_numpy() + 1, limit)


def rebatch_texts(
    batches: Iterable[pa.Array], limit: int = _MAX_BATCH_BYTES
) -> Iterator[pa.Array]:
    """The same texts in arrays of about ``limit`` bytes."""
    return (texts[part] for texts in batches for part in slice_by_bytes(texts, limit))


def to_bytes_and_offsets(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """The bytes of all texts end to end, and the bounds of each. A null text is empty."""
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = filled.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        filled.offset : filled.offset + len(filled) + 1
    ]
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def from_bytes_and_offsets(data: bytes | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """The pieces of ``data`` between the bounds, without a copy."""
    buffers = [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
