"""Exact nearest neighbour search over sparse vectors using a block-max inverted index (Ding and Suel 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from paperloom.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    slice_by_cost,
    concat_ranges,
    find_runs,
)

_POSTINGS_PER_BATCH = 1 << 21


class SparseEntries(NamedTuple):
    """The non-zero entries of a sparse matrix in coordinate (COO) format, sorted by row."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray

    def take(self, indices: np.ndarray | slice) -> SparseEntries:
        return SparseEntries(*(array[indices] for array in self))

    def places(self) -> np.ndarray:
        """Return the zero-based position of each entry within its row."""
        return np.arange(len(self.row)) - np.repeat(*find_runs(self.row))

    def unit_rows(self) -> SparseEntries:
        return self._replace(
            value=self.value / np.sqrt(np.bincount(self.row, self.value**2))[self.row]
        )

    @classmethod
    def joined(cls, parts: list[SparseEntries]) -> SparseEntries:
        empty = cls(np.zeros(0, int), np.zeros(0, int), np.zeros(0))
        return cls(*map(np.concatenate, zip(empty, *parts)))


class BlockMaxIndex:
    """An inverted index over vectors with positive weights, with one row per vector and one column per term.

    Consecutive rows are grouped into blocks, and a run is the part of a term's posting list that falls in one block.
    The runs' maximum weights give an upper bound on the score of any vector in the block, so a search visits blocks
    in descending order of that bound and prunes those that cannot reach the top k.
    """

    def __init__(
        self, vectors: SparseEntries, num_terms: int, block_size: int = 64
    ) -> None:
        self._block_size = block_size
        self._blocks = int(vectors.row.max(initial=0)) // block_size + 1
        postings = vectors.take(np.lexsort((vectors.row, vectors.column)))
        self._places = postings.row % block_size
        self._weights = postings.value
        self._run_starts, self._run_lengths = find_runs(
            postings.column, postings.row // block_size
        )
        self._run_blocks = postings.row[self._run_starts] // block_size
        self._run_maxima = np.maximum.reduceat(postings.value, self._run_starts)
        self._term_runs = lengths_to_offsets(
            np.bincount(postings.column[self._run_starts], minlength=num_terms)
        )

    def nearest(self, queries: SparseEntries, k: int) -> SparseEntries:
        """Return the ``k`` vectors with the highest positive inner product for each query row, best first.

        Ties are broken by the lowest vector index.
        """
        starts, lengths = find_runs(queries.row)
        offsets, results = lengths_to_offsets(lengths), []
        max_postings = (
            np.add.reduceat(np.diff(self._term_runs)[queries.column], starts)
            * self._block_size
        )
        for batch_slice in slice_by_cost(
            max_postings + self._blocks, _POSTINGS_PER_BATCH
        ):
            batch = queries.take(
                slice(offsets[batch_slice.start], offsets[batch_slice.stop])
            )
            top_k = self._search(
                batch._replace(row=segment_ids(lengths[batch_slice])),
                batch_slice.stop - batch_slice.start,
                k,
            )
            results.append(
                top_k._replace(row=queries.row[starts[batch_slice]][top_k.row])
            )
        return SparseEntries.joined(results)

    def _search(
        self, queries: SparseEntries, num_queries: int, k: int
    ) -> SparseEntries:
        run_counts = np.diff(self._term_runs)[queries.column]
        run_ids = concat_ranges(self._term_runs[queries.column], run_counts)
        query_ids = np.repeat(queries.row, run_counts)
        query_weights = np.repeat(queries.value, run_counts)
        query_block_ids = query_ids * self._blocks + self._run_blocks[run_ids]
        block_bounds = np.bincount(
            query_block_ids,
            query_weights * self._run_maxima[run_ids],
            num_queries * self._blocks,
        )
        block_ranks = np.argsort(
            np.argsort(-block_bounds.reshape(num_queries, -1))
        ).ravel()[query_block_ids]
        upper_bounds = block_bounds[query_block_ids]

        top_k = SparseEntries.joined([])
        thresholds = np.zeros(num_queries)
        num_visited = 0
        while (
            is_pending := (block_ranks >= num_visited)
            & (upper_bounds >= thresholds[query_ids])
        ).any():
            num_visited = 2 * num_visited + 1
            in_round = is_pending & (block_ranks < num_visited)
            candidates = self._scores(
                query_block_ids[in_round], run_ids[in_round], query_weights[in_round]
            )
            top_k = SparseEntries.joined(
                [top_k, candidates.take(candidates.value >= thresholds[candidates.row])]
            )
            top_k = top_k.take(np.lexsort((top_k.column, -top_k.value, top_k.row)))
            ranks = top_k.places()
            thresholds[top_k.row[ranks == k - 1]] = top_k.value[ranks == k - 1]
            top_k = top_k.take(ranks < k)
        return top_k

    def _scores(
        self,
        query_block_ids: np.ndarray,
        run_ids: np.ndarray,
        query_weights: np.ndarray,
    ) -> SparseEntries:
        """Scan all postings in the given runs and accumulate the inner product of each query-vector pair."""
        unique_ids, inverse = np.unique(query_block_ids, return_inverse=True)
        lengths = self._run_lengths[run_ids]
        postings = concat_ranges(self._run_starts[run_ids], lengths)
        products = np.repeat(query_weights, lengths) * self._weights[postings]
        scores = np.bincount(
            np.repeat(inverse, lengths) * self._block_size + self._places[postings],
            products,
        )
        hits = np.flatnonzero(scores)
        query_ids, block_ids = np.divmod(
            unique_ids[hits // self._block_size], self._blocks
        )
        return SparseEntries(
            query_ids,
            block_ids * self._block_size + hits % self._block_size,
            scores[hits],
        )
