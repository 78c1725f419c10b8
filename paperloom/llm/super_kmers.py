"""Sliding word windows and their super-k-mers, computed for a batch of texts within a task.

A window's minimiser is the minimum hash of its word n-grams, so identical windows have the same minimiser.
Consecutive windows usually share a minimiser, and such a run forms a super-k-mer.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column

from paperloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
)
from paperloom.llm.words import TokenizedBatch, hash_ngrams

MINIMISER_WORDS = 8

_FREQUENT_PENALTY = 1 << 62


class WindowRuns(NamedTuple):
    """Runs of consecutive windows: each run's source text index, first window offset in that text, and window count."""

    owner: np.ndarray
    first: np.ndarray
    windows: np.ndarray

    def take(self, selection: np.ndarray) -> WindowRuns:
        return WindowRuns(*(field[selection] for field in self))


def minimiser_candidates(words: TokenizedBatch, width: int) -> np.ndarray:
    """Return the hash of the n-gram starting at each word."""
    return (hash_ngrams(words.hashes(), min(MINIMISER_WORDS, width)) >> 2).view(
        np.int64
    )


def split_super_kmers(
    words: TokenizedBatch, width: int, frequent_hashes: pd.Index
) -> tuple[WindowRuns, np.ndarray]:
    """Split all texts into super-k-mers and return them with their minimisers.

    An n-gram in ``frequent_hashes`` becomes the minimiser only if the window has no alternative (Chikhi et al. 2014).
    This avoids skew by spreading the many distinct windows around a common line across different buckets.
    """
    min_hashes = minimiser_candidates(words, width)
    min_hashes[frequent_hashes.get_indexer(min_hashes) >= 0] += _FREQUENT_PENALTY
    for step in _doubling_steps(width - min(MINIMISER_WORDS, width) + 1):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
    window_counts = np.maximum(words.counts - width + 1, 0)
    text_idx = segment_ids(window_counts)
    positions = concat_ranges(words.bounds[:-1], window_counts)
    starts, run_lengths = find_runs(text_idx, min_hashes[positions])
    text_idx = text_idx[starts]
    positions = positions[starts]
    return (
        WindowRuns(text_idx, positions - words.bounds[text_idx], run_lengths),
        min_hashes[positions],
    )


def is_common(minimiser: np.ndarray | Column) -> np.ndarray | Column:
    """Return whether a minimiser is a frequent n-gram, which only happens in passages shared by many documents."""
    return minimiser >= int(_FREQUENT_PENALTY)


def find_shared_super_kmers(minimisers: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Return the indices of super-k-mers sharing a minimiser with another document. Only these can contain duplicates."""
    order = np.lexsort((ids, minimisers))
    starts, lengths = find_runs(minimisers[order])
    return order[
        np.repeat(ids[order[starts]] != ids[order[starts + lengths - 1]], lengths)
    ]


def find_duplicate_windows(
    words: TokenizedBatch, ids: np.ndarray, width: int
) -> WindowRuns:
    """Return the runs of windows that also occur verbatim in a super-k-mer with a smaller id.

    Uses prefix doubling: sorting pairs of ranks doubles the length each rank represents until it covers a full
    window. The comparison is exact, so hash collisions cannot cause false matches.
    """
    ranks = words.numbers()
    for step in _doubling_steps(width):
        _, ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)
    window_counts = words.counts - width + 1
    text_idx = segment_ids(window_counts)
    ranks = ranks[concat_ranges(words.bounds[:-1], window_counts)]
    min_ids = np.full(ranks.max(initial=0) + 1, np.iinfo(np.int64).max)
    np.minimum.at(min_ids, ranks, ids[text_idx])
    is_duplicate = min_ids[ranks] < ids[text_idx]
    starts, run_lengths = find_runs(text_idx, is_duplicate)
    return WindowRuns(
        text_idx[starts],
        starts - lengths_to_offsets(window_counts)[text_idx[starts]],
        run_lengths,
    ).take(is_duplicate[starts])


def _doubling_steps(length: int) -> list[int]:
    """Return the shifts that extend a per-position value to ``length`` consecutive positions by repeated doubling."""
    return [
        min(1 << power, length - (1 << power))
        for power in range((length - 1).bit_length())
    ]
