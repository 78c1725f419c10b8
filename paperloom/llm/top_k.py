"""Exact top-k inner product search using distributed histogram selection.

Tasks score every pair in a tile of queries and candidates but emit only histograms. A query's merged histogram
identifies the bin containing its k-th score, and the next pass subdivides that bin. Once the bin is a single value,
a final pass emits the candidates that reach that threshold. No scores are sorted or shuffled before then.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from paperloom.operators.groups import latest_by, top_k
from paperloom.session import materialize, ship_package

BLOCK_BYTES = 32 * 1024 * 1024

_BIN_BITS = 10
_BINS = 1 << _BIN_BITS
_SCORE_BITS = 63
_SCORES_AT_ONCE = 1 << 20
_CANDIDATES_AT_ONCE = 10_000


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x). Return null if the vector is null or has a null or non-finite x."""
    doubles = vector.cast("array<double>")
    is_finite = F.forall(doubles, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return F.when(is_finite, F.transform(doubles, lambda x: F.floor(x * scale)))


def top_k_inner_products(
    queries: DataFrame, candidates: DataFrame, k: int, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each query's top ``k`` candidates, or all if there are fewer, as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and an integer array ``vector``. A query never matches its own id, and ties are broken
    by the smaller id. Rows with a null id, vector or component are ignored, and duplicate ids keep the greatest
    vector. Shorter vectors are zero-padded. A score that overflows a long raises an error. If either input is empty,
    so is the result.

    Queries totalling at most ``block_bytes`` are broadcast. Otherwise both sides are partitioned into blocks of that
    size, regardless of vector dimension, and cogrouped in a grid.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    ship_package(queries.sparkSession)
    queries, query_bytes, query_norm = _filter_and_measure_vectors(queries)
    candidates, candidate_bytes, candidate_norm = _filter_and_measure_vectors(
        candidates
    )
    blocks = {
        "row": query_bytes // block_bytes + 1,
        "column": candidate_bytes // block_bytes + 1,
    }

    def map_tiles(
        query_df: DataFrame,
        kernel: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        def process_tile(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
            return pa.concat_tables(
                kernel(query_slice, candidate_slice)
                for candidate_slice in _iter_slices(
                    candidate_block, _CANDIDATES_AT_ONCE
                )
                for query_slice in _iter_slices(
                    query_block, _SCORES_AT_ONCE // (len(candidate_slice) + _BINS) + 1
                )
            )

        if query_bytes > block_bytes:
            grid = _group_by_tile(query_df, "row", "column", blocks).cogroup(
                _group_by_tile(candidates, "column", "row", blocks)
            )
            return grid.applyInArrow(process_tile, schema)
        queries_bc = query_df.sparkSession.sparkContext.broadcast(query_df.toArrow())

        def scan_candidates(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from process_tile(
                    queries_bc.value, pa.table(batch)
                ).combine_chunks().to_batches()

        return candidates.mapInArrow(scan_candidates, schema)

    # By Cauchy-Schwarz every score lies within 2^bits of zero. A query's k-th score lies in [floor, floor + 2^shift).
    bits = min(
        math.ceil(query_norm * candidate_norm * (1 + 1e-9)).bit_length(), _SCORE_BITS
    )
    bounded_queries = queries.withColumn("floor", F.lit(-(1 << bits)).cast("long"))
    shift = bits + 1
    while shift > 0:
        shift = max(shift - _BIN_BITS, 0)
        histograms = map_tiles(
            bounded_queries,
            partial(_score_histograms, k=k, shift=shift),
            "vec_id long, floor long, count long",
        )
        bounded_queries = materialize(
            queries.join(_find_kth_score_bin(histograms, k), "vec_id")
        )
    hits = map_tiles(
        bounded_queries,
        partial(_select_top_candidates, k=k),
        "query_id long, vec_id long, score long",
    )
    return top_k(hits, ["query_id"], [F.desc("score"), "vec_id"], k).select(
        "query_id", "rank", "vec_id", "score"
    )


def _filter_and_measure_vectors(vectors: DataFrame) -> tuple[DataFrame, int, float]:
    """Return the valid, deduplicated vectors, their total size in bytes and their maximum L2 norm."""
    typed_df = vectors.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    non_null_df = typed_df.dropna().filter(F.forall("vector", lambda x: x.isNotNull()))
    valid_df = materialize(latest_by(non_null_df, ["vec_id"], ["vector"]))
    squared_norm = F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    n_longs, max_norm = valid_df.agg(
        F.sum(F.size("vector") + 1), F.max(F.sqrt(squared_norm))
    ).first()
    return valid_df, 8 * (n_longs or 0), max_norm or 0.0


def _iter_slices(table: pa.Table, rows: int) -> Iterator[pa.Table]:
    """Yield slices of at most ``rows`` rows. An empty table yields one slice so a kernel still produces its schema."""
    return (table.slice(offset, rows) for offset in range(0, len(table) or 1, rows))


def _group_by_tile(
    vectors: DataFrame, own: str, other: str, blocks: dict[str, int]
) -> GroupedData:
    """Group vectors by tile, hashing each to one block on the ``own`` axis and replicating it along the ``other``."""
    blocked_df = vectors.withColumn(
        own, F.pmod(F.xxhash64("vec_id"), F.lit(blocks[own])).cast("int")
    )
    return blocked_df.withColumn(
        other, F.explode(F.sequence(F.lit(0), F.lit(blocks[other] - 1)))
    ).groupBy(*blocks)


def _find_kth_score_bin(histograms: DataFrame, k: int) -> DataFrame:
    merged_df = histograms.groupBy("vec_id", "floor").agg(F.sum("count").alias("count"))
    count_above = F.sum("count").over(
        Window.partitionBy("vec_id").orderBy(F.desc("floor"))
    ) - F.col("count")
    top_bins_df = merged_df.withColumn("above", count_above).filter(F.col("above") < k)
    return top_bins_df.groupBy("vec_id").agg(F.min("floor").alias("floor"))


def _score_histograms(
    queries: pa.Table, candidates: pa.Table, k: int, shift: int
) -> pa.Table:
    """Count each query's scores in bins of width 2^shift, starting at its floor. The last bin is unbounded above.

    A bin with at least ``k`` scores above it in this tile alone cannot contain the global k-th score, so it is pruned.
    """
    scores = _scores(queries, candidates)
    floors = queries["floor"].to_numpy()
    row, column = np.nonzero(
        (scores >= floors[:, None]) & _non_self_pair_mask(queries, candidates)
    )
    # The difference of two longs may need all 64 bits.
    bins = np.minimum(
        (scores[row, column] - floors[row]).view(np.uint64) >> shift, _BINS - 1
    ).view(np.int64)
    counts = np.bincount(row * _BINS + bins, minlength=len(floors) * _BINS).reshape(
        -1, _BINS
    )
    count_above = counts.sum(axis=1, keepdims=True) - counts.cumsum(axis=1)
    row, bins = np.nonzero((counts > 0) & (count_above < k))
    query_ids = queries["vec_id"].to_numpy()
    return pa.table(
        {
            "vec_id": query_ids[row],
            "floor": floors[row] + (bins << shift),
            "count": counts[row, bins],
        }
    )


def _select_top_candidates(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the candidates above each query's k-th score, plus up to ``k`` tied candidates with the smallest ids."""
    candidates = candidates.sort_by("vec_id")
    scores = _scores(queries, candidates)
    kth_scores = queries["floor"].to_numpy()[:, None]
    is_above, is_tied = (
        mask & _non_self_pair_mask(queries, candidates)
        for mask in (scores > kth_scores, scores == kth_scores)
    )
    row, column = np.nonzero(is_above | (is_tied & (is_tied.cumsum(axis=1) <= k)))
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = candidates["vec_id"].to_numpy()
    return pa.table(
        {
            "query_id": query_ids[row],
            "vec_id": candidate_ids[column],
            "score": scores[row, column],
        }
    )


def _scores(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    left = _to_matrix(queries["vector"])
    right = _to_matrix(candidates["vector"])
    dim = min(left.shape[1], right.shape[1])
    left, right = left[:, :dim], right[:, :dim].T
    norms = np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=0)
    if norms[0].max(initial=0) * norms[1].max(initial=0) < 2.0**52:
        return (left.astype(float) @ right.astype(float)).astype(np.int64)
    # int64 sums wrap around on overflow, so the result is correct whenever the true score fits in a long.
    may_overflow = (np.outer(*norms) >= 2.0 ** (_SCORE_BITS - 1)) & _non_self_pair_mask(
        queries, candidates
    )
    for row, column in zip(*np.nonzero(may_overflow)):
        if (
            not -(2**_SCORE_BITS)
            <= left[row].astype(object) @ right[:, column].astype(object)
            < 2**_SCORE_BITS
        ):
            pair = f"{queries['vec_id'][row]} and {candidates['vec_id'][column]}"
            raise OverflowError(f"the score of the vectors {pair} does not fit a long")
    return left @ right


def _non_self_pair_mask(queries: pa.Table, candidates: pa.Table) -> np.ndarray:
    return queries["vec_id"].to_numpy()[:, None] != candidates["vec_id"].to_numpy()


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=0)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        vectors
    ).to_numpy()
    return matrix
