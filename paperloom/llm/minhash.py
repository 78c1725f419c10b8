"""Shingle sets and circulant MinHash signatures (Li and Li 2021), computed per batch of texts within a task."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from paperloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    mix64,
    rebatch_texts,
)
from paperloom.llm.words import TokenizedBatch, hash_ngrams
from paperloom.matrices import to_list_array

# Odd multipliers that define the two permutations of the 32-bit integers.
_INITIAL_MULTIPLIERS = (0x85EBCA6B, 0xC2B2AE35)
_SHIFTED_MULTIPLIERS = (0x7FEB352D, 0x846CA68B)


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: texts match if the Jaccard similarity of their word shingles is at least ``threshold``.

    Signatures use enough LSH bands of ``band_rows`` rows that a pair exactly at the threshold has a false negative
    probability of at most ``miss_chance``. That probability is far lower for more similar pairs.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    band_rows: int = 6
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if not 0 < self.threshold <= 1:
            raise ValueError("the threshold must be above 0 and at most 1")

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - self.threshold**self.band_rows
        return (
            math.ceil(math.log(self.miss_chance, band_miss_prob))
            if band_miss_prob
            else 1
        )

    def reached(self, intersection_size, union_size):
        """Check whether the Jaccard similarity meets the threshold, in exact arithmetic on integer arrays or columns."""
        ratio = Fraction(self.threshold).limit_denominator()
        return intersection_size * ratio.denominator >= union_size * ratio.numerator


class ShingleSets:
    """The distinct shingles of each text as 64-bit hashes, after ASCII lowercasing.

    A text shorter than ``shingle_words`` has a single shingle of all its words. A text with no words has no shingles.
    """

    def __init__(self, texts: pa.Array, shingle_words: int) -> None:
        words = TokenizedBatch(pc.ascii_lower(texts))
        # Zero-pad each text so that short texts still fill one shingle.
        offsets = lengths_to_offsets(words.counts + shingle_words - 1)
        padded_hashes = np.zeros(offsets[-1], np.uint64)
        padded_hashes[concat_ranges(offsets[:-1], words.counts)] = words.hashes()
        counts = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        shingles = hash_ngrams(padded_hashes, shingle_words)[
            concat_ranges(offsets[:-1], counts)
        ]
        for start, end in pairwise(lengths_to_offsets(counts).tolist()):
            shingles[start:end].sort()
        text_ids = segment_ids(counts)
        distinct_indices, _ = find_runs(text_ids, shingles)
        self.hashes = shingles[distinct_indices]
        self.sizes = np.bincount(text_ids[distinct_indices], minlength=len(texts))
        self.bounds = lengths_to_offsets(self.sizes)

    def digests(self) -> np.ndarray:
        """Return two 64-bit checksums per set, used to detect identical sets."""
        return np.stack(
            [
                self._per_set(np.add, values)
                for values in (self.hashes, mix64(self.hashes))
            ],
            axis=1,
        )

    def signatures(self, length: int) -> np.ndarray:
        """Permute the shingles once, then compute coordinate k as their minimum under a second permutation shifted by k."""
        permuted = _permute_in_place(
            self.hashes.astype(np.uint32), _INITIAL_MULTIPLIERS
        )
        shifts = np.arange(1, length + 1, dtype=np.uint32)
        min_hashes = [
            self._per_set(
                np.minimum, _permute_in_place(permuted - shift, _SHIFTED_MULTIPLIERS)
            )
            for shift in shifts
        ]
        return np.stack(min_hashes, axis=1)

    def buckets(self, bands: int, band_rows: int) -> np.ndarray:
        """Return an LSH bucket key per set and band: a hash of the band number and its signature values."""
        keys = mix64(np.arange(1, bands + 1, dtype=np.uint64))
        for coordinates in np.split(
            self.signatures(bands * band_rows), band_rows, axis=1
        ):
            keys = mix64(keys + coordinates)
        return keys

    def _per_set(self, reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
        reduced = np.zeros(len(self.sizes), values.dtype)
        non_empty = self.sizes > 0
        reduced[non_empty] = reduction.reduceat(values, self.bounds[:-1][non_empty])
        return reduced


def _permute_in_place(values: np.ndarray, multipliers: tuple[int, int]) -> np.ndarray:
    """Apply a 32-bit bijection in place. Multiplication by an odd number and xorshift are both invertible."""
    values *= np.uint32(multipliers[0])
    values ^= values >> 15
    values *= np.uint32(multipliers[1])
    return values


def minhash_sketch(text: Column, similarity: SimilarityConfig) -> Column:
    """Return a struct of each text's ``n_shingles``, shingle set ``digest`` and LSH ``buckets`` (one per band)."""

    @F.arrow_udf("n_shingles long, digest array<long>, buckets array<long>")
    def sketch(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_texts(batches):
            sets = ShingleSets(texts, similarity.shingle_words)
            hash_matrices = sets.digests(), sets.buckets(
                similarity.bands, similarity.band_rows
            )
            columns = [
                sets.sizes,
                *[to_list_array(matrix.view(np.int64)) for matrix in hash_matrices],
            ]
            yield pa.StructArray.from_arrays(
                columns, ["n_shingles", "digest", "buckets"]
            )

    return sketch(text)


def shingle_hashes(text: Column, similarity: SimilarityConfig) -> Column:
    """Return the hashes of each text's distinct shingles."""

    @F.arrow_udf("array<long>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_texts(batches):
            sets = ShingleSets(texts, similarity.shingle_words)
            yield pa.ListArray.from_arrays(
                sets.bounds.astype(np.int32), sets.hashes.view(np.int64)
            )

    return shingles(text)


def merge_similar_groups(
    sets: ShingleSets,
    buckets: np.ndarray,
    groups: np.ndarray,
    similarity: SimilarityConfig,
) -> np.ndarray:
    """Merge the groups of texts that share a bucket and pass the exact Jaccard check, keeping the smallest label.

    Texts already in the same group are not compared, so a large cluster of near duplicates takes roughly linear time.
    """
    groups = groups.copy()
    unique_hashes, shingle_ids = np.unique(sets.hashes, return_inverse=True)
    in_query = np.zeros(len(unique_hashes), bool)
    for i in range(len(groups) - 1):
        candidates = i + np.flatnonzero(groups[i:] != groups[i])
        min_sizes, max_sizes = (
            op(sets.sizes[candidates], sets.sizes[i]) for op in (np.minimum, np.maximum)
        )
        candidates = candidates[similarity.reached(min_sizes, max_sizes)]
        candidates = candidates[(buckets[candidates] == buckets[i]).any(axis=1)]
        if not len(candidates):
            continue
        query_ids = shingle_ids[sets.bounds[i] : sets.bounds[i + 1]]
        sizes = sets.sizes[candidates]
        in_query[query_ids] = True
        intersection_sizes = np.add.reduceat(
            in_query[shingle_ids[concat_ranges(sets.bounds[candidates], sizes)]],
            lengths_to_offsets(sizes)[:-1],
            dtype=int,
        )
        in_query[query_ids] = False
        labels_to_merge = groups[
            np.append(
                candidates[
                    similarity.reached(
                        intersection_sizes, sizes + len(query_ids) - intersection_sizes
                    )
                ],
                i,
            )
        ]
        if len(labels_to_merge) > 1:
            groups[np.isin(groups, labels_to_merge)] = labels_to_merge.min()
    return groups
