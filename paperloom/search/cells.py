"""Distributed k-means clustering of L2-normalized vectors into index cells.

Every full pass over the vectors runs in Spark. Only the centroids (at most ``MAX_CELLS``) and a sample a few times
that size are collected to the driver. Fixed-point arithmetic keeps the computation exact, so the cells depend
only on the input vectors and not on row order or partitioning, which MLlib's k-means does not guarantee.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.vectors import vector_sum
from paperloom.matrices import (
    round_to_fixed_point,
    sum_by_label,
    to_list_array,
    to_matrix,
    unit_rows,
)
from paperloom.operators.tasks import Batches, fold_batches, map_batches, extend_schema
from paperloom.session import materialize

# K-means has converged once at most this fraction of the vectors is reassigned in an iteration.
REASSIGNMENT_THRESHOLD = 0.045

# Above about a million vectors, the cell count is capped and cells grow larger; ``search.leaves`` subdivides them.
MAX_CELLS = 1024

_CANDIDATES_PER_SEED = 4
_SEED_BATCHES, _SEED_GREED = 64, 4
_COMPARE_BITS, _SUM_BITS = 22, 30
_DISTANCES_PER_BATCH = 1 << 18
_VECTORS_PER_BLOCK = 4096


@dataclass(frozen=True)
class Cells:
    """K-means result. Vectors are assigned to the nearest of ``anchors``; ``centres`` holds each cell's mean vector."""

    anchors: np.ndarray
    centres: np.ndarray


def fit_cells(members: DataFrame, patience: int = 200) -> Cells:
    """Cluster the ``features`` of n rows with unique ``id`` values into at most min(ceil(sqrt(n)), ``MAX_CELLS``) cells.

    Scans ``members`` several times. Raises ``RuntimeError`` if k-means does not converge in ``patience`` iterations.
    """
    total = members.count()
    if total == 0:
        return Cells(np.empty((0, 0)), np.empty((0, 0)))
    num_cells = min(math.isqrt(total - 1) + 1, MAX_CELLS)
    anchors = select_kmeans_pp_seeds(
        draw(members, num_cells * _CANDIDATES_PER_SEED, total), num_cells
    )
    blocks = materialize(
        map_batches(members.select("features"), _pack_vector_blocks, "vectors binary")
    )
    centres, _ = _compute_centroids(blocks, anchors)
    for _ in range(patience):
        next_centres, num_reassigned = _compute_centroids(
            blocks, centres, before=anchors
        )
        if num_reassigned <= REASSIGNMENT_THRESHOLD * total:
            return Cells(anchors, centres)
        anchors, centres = centres, next_centres
    raise RuntimeError(
        f"the {num_cells} cells of {total} vectors have not settled after {patience} passes"
    )


def with_cells(members: DataFrame, cells: Cells) -> DataFrame:
    """Add each vector's ``cell`` and its squared ``distance`` from that cell's centroid."""
    cells_bc = members.sparkSession.sparkContext.broadcast(cells)

    def assign_cells(batches: Batches) -> Batches:
        for batch in batches:
            units = unit_rows(to_matrix(batch["features"]))
            cell_ids = find_nearest_cell(units, cells_bc.value.anchors)
            distances = np.square(units - cells_bc.value.centres[cell_ids]).sum(axis=1)
            yield batch.append_column(
                "cell", pa.array(cell_ids, pa.int32())
            ).append_column("distance", pa.array(distances))

    return map_batches(
        members, assign_cells, extend_schema(members, "cell int, distance double")
    )


def with_nearest_cells(
    queries: DataFrame, centres: np.ndarray, count: int
) -> DataFrame:
    """Add a ``cell`` array column with the ``count`` cells whose centroids are nearest to each query."""
    centres_bc = queries.sparkSession.sparkContext.broadcast(centres)
    count = min(count, len(centres))

    def route_queries(batches: Batches) -> Batches:
        for batch in batches if count else ():
            for rows, scores in closeness(
                unit_rows(to_matrix(batch["features"])), centres_bc.value
            ):
                probed_cells = np.argpartition(scores, -count)[:, -count:].astype(
                    np.int32
                )
                yield batch[rows].append_column("cell", to_list_array(probed_cells))

    return map_batches(
        queries, route_queries, extend_schema(queries, "cell array<int>")
    )


def closeness(
    units: np.ndarray, centres: np.ndarray
) -> Iterator[tuple[slice, np.ndarray]]:
    """Yield row slices with their vector-to-centroid similarity scores. A higher score means a smaller distance."""
    units = round_to_fixed_point(units, _COMPARE_BITS)
    centres = round_to_fixed_point(centres, _COMPARE_BITS)
    half_squared_norms = np.square(centres).sum(axis=1) / 2
    for rows in _row_slices(len(units), len(centres)):
        scores = units[rows] @ centres.T
        scores -= half_squared_norms
        yield rows, scores


def _row_slices(rows: int, cells: int) -> list[slice]:
    step = max(64, _DISTANCES_PER_BATCH // cells)
    return [slice(start, start + step) for start in range(0, rows, step)]


def find_nearest_cell(units: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return each vector's nearest centroid index, using float32 and falling back to exact ``closeness`` for near-ties."""
    rounded_centres = round_to_fixed_point(centres, _COMPARE_BITS)
    weights = np.vstack(
        [rounded_centres.T, -np.square(rounded_centres).sum(axis=1) / 2]
    ).astype(np.float32)
    augmented_units = np.ones((len(units), len(weights)), np.float32)
    augmented_units[:, :-1] = units
    # Bounds the margin error from float32 rounding and from skipping fixed-point rounding, for vectors with norm <= 1.
    error_bound = (
        4
        * (len(weights) + 4)
        * np.finfo(np.float32).eps
        * np.linalg.norm(weights, axis=0).max()
    )
    cell_ids = np.empty(len(units), int)
    margins = np.empty(len(units), np.float32)
    for rows in _row_slices(len(units), len(centres)):
        scores = augmented_units[rows] @ weights
        cell_ids[rows], row_indices = scores.argmax(axis=1), np.arange(len(scores))
        margins[rows] = scores[row_indices, cell_ids[rows]]
        scores[row_indices, cell_ids[rows]] = -np.inf
        margins[rows] -= scores[row_indices, scores.argmax(axis=1)]
    if len(near_ties := np.flatnonzero(margins <= error_bound)):
        cell_ids[near_ties] = np.concatenate(
            [
                scores.argmax(axis=1)
                for _, scores in closeness(units[near_ties], centres)
            ]
        )
    return cell_ids


def lot() -> Column:
    """Return a deterministic sampling key between 0 and 1, derived from a hash of ``id``."""
    return F.xxhash64("id") / 2.0**64 + 0.5


def draw(members: DataFrame, count: int, total: int) -> np.ndarray:
    """Sample up to ``count`` of the ``total`` vectors, L2-normalized and ordered by the sampling key from ``lot``."""
    sample = (
        members.select(lot().alias("lot"), "id", "features")
        .filter(F.col("lot") <= 2 * count / total)
        .toArrow()
    )
    return unit_rows(
        to_matrix(
            sample.sort_by([("lot", "ascending"), ("id", "ascending")])["features"][
                :count
            ]
        )
    )


def select_kmeans_pp_seeds(candidates: np.ndarray, count: int) -> np.ndarray:
    """Select up to ``count`` initial centroids in k-means++ style, favouring candidates far from those already selected."""
    rng = np.random.default_rng(0)
    max_batch_size = math.ceil(count / _SEED_BATCHES)
    min_distances = np.full(len(candidates), 2.0)
    seed_indices = []
    while batch_size := min(
        count - len(seed_indices), np.count_nonzero(min_distances), max_batch_size
    ):
        weights = min_distances**_SEED_GREED
        new_indices = rng.choice(
            len(candidates), batch_size, replace=False, p=weights / weights.sum()
        )
        seed_indices.extend(new_indices)
        for rows in _row_slices(len(candidates), batch_size):
            distances = 1 - (candidates[rows] @ candidates[new_indices].T).max(axis=1)
            min_distances[rows] = np.minimum(
                min_distances[rows], round_to_fixed_point(distances, _SUM_BITS)
            )
    return candidates[seed_indices]


def _pack_vector_blocks(batches: Batches) -> Batches:
    """Serialize vectors into Arrow IPC blocks, which Spark passes to a task much faster than one row per vector."""
    for batch in batches:
        for start in range(0, len(batch), _VECTORS_PER_BLOCK):
            sink = pa.BufferOutputStream()
            with pa.ipc.new_stream(sink, batch.schema) as stream:
                stream.write(batch.slice(start, _VECTORS_PER_BLOCK))
            yield pa.record_batch({"vectors": [sink.getvalue().to_pybytes()]})


def _compute_centroids(
    blocks: DataFrame, anchors: np.ndarray, before: np.ndarray | None = None
) -> tuple[np.ndarray, int]:
    """Run one k-means iteration, returning the new centroids and the number of vectors reassigned since ``before``.

    ``before`` holds the previous iteration's anchors. An empty cell keeps its anchor as its centroid.
    """
    anchors_bc = blocks.sparkSession.sparkContext.broadcast((anchors, before))

    def compute_partial_sums(batches: Batches) -> Batches:
        current_anchors, previous_anchors = anchors_bc.value
        sums, (sizes, reassigned_counts) = np.zeros_like(current_anchors), np.zeros(
            (2, len(current_anchors)), np.int64
        )
        for block in (block for batch in batches for block in batch["vectors"]):
            units = unit_rows(
                to_matrix(pa.ipc.open_stream(block.as_buffer()).read_all()["features"])
            )
            cell_ids = find_nearest_cell(units, current_anchors)
            labels, batch_sums, batch_sizes = sum_by_label(
                cell_ids, round_to_fixed_point(units, _SUM_BITS)
            )
            sums[labels] += batch_sums
            sizes[labels] += batch_sizes
            if previous_anchors is not None:
                np.add.at(
                    reassigned_counts,
                    cell_ids[cell_ids != find_nearest_cell(units, previous_anchors)],
                    1,
                )
        non_empty = np.flatnonzero(sizes)
        yield pa.record_batch(
            {
                "cell": non_empty,
                "total": to_list_array(sums[non_empty]),
                "size": sizes[non_empty],
                "moved": reassigned_counts[non_empty],
            }
        )

    partial_schema = "cell bigint, total array<double>, size bigint, moved bigint"
    totals = (
        fold_batches(blocks, compute_partial_sums, partial_schema)
        .groupBy("cell")
        .agg(
            vector_sum("total", anchors.shape[1]),
            F.sum("size").alias("size"),
            F.sum("moved").alias("moved"),
        )
        .toArrow()
    )
    anchors_bc.unpersist()
    centres = anchors.copy()
    centres[totals["cell"].to_numpy()] = (
        to_matrix(totals["total"]) / totals["size"].to_numpy()[:, None]
    )
    return centres, int(totals["moved"].to_numpy().sum())
