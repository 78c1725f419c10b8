"""Map-side BM25 search over posting blocks.

A segment holds everything needed to score, filter and identify its chunks, so postings are neither shuffled nor joined
with the chunks. Blocks are shuffled by segment only when a scan splits their segment across partitions, or when the
queries are too large to broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paperloom.operators.joins import broadcast_if_small, fits_broadcast
from paperloom.operators.tasks import Batches, map_batches, extend_schema
from paperloom.search import tiles
from paperloom.search.postings import (
    END_OF_SEGMENT,
    ORDINAL_DTYPE,
    WHOLE_CHUNK,
    group_batches_by_segment,
    bm25_tf_weight,
)
from paperloom.search.ranking import top_k_hits
from paperloom.search.tiles import TIE_MARGIN, CandidateFilter
from paperloom.session import materialize, ship_package


def search_segments(
    blocks: DataFrame, queries: DataFrame, mean_length: float, k: int, may_be_cut: bool
) -> DataFrame:
    """Return the exact top ``k`` chunks per query as ``query_id``, ``rank``, ``id`` and ``score``.

    A query's ``features`` list its ``term`` and ``idf`` pairs, rarest term first. ``blocks`` are segment rows built by
    ``postings``, in their original order. Each segment's header row holds the ``scope`` of every chunk and may list
    the ordinals of deleted chunks in ``retired``. Set ``may_be_cut`` if a segment can span partitions.
    """
    queries = materialize(queries)
    schema = extend_schema(
        queries.select("query_id"), "id string, score double, segment bigint"
    ).toNullable()
    if not fits_broadcast(queries):
        return top_k_hits(
            _search_shuffled(queries, blocks, mean_length, k, schema).drop("segment"), k
        )
    hits = _search_broadcast(queries, blocks, mean_length, k, schema)
    hits = materialize(hits) if may_be_cut else hits
    split_segments = hits.where(F.col("id").isNull()).select("segment")
    if may_be_cut and not split_segments.isEmpty():
        split_segments = broadcast_if_small(split_segments)
        rescored = _search_shuffled(
            queries,
            blocks.join(split_segments, "segment", "left_semi"),
            mean_length,
            k,
            schema,
        )
        hits = rescored.unionByName(hits.join(split_segments, "segment", "left_anti"))
    return top_k_hits(hits.drop("segment"), k)


class Segment:
    """A segment's header and a subset of its posting blocks, loaded in a task. ``blocks_read`` counts block reads."""

    def __init__(self, rows: pa.Table, mean_length: float) -> None:
        rows = rows.sort_by(
            [("term", "ascending"), ("last", "ascending")]
        ).combine_chunks()
        self._roster = rows.slice(0, 1)
        self._blocks = rows.slice(1, len(rows) - 2)
        self._relative_lengths = (
            pc.list_flatten(self._roster["frequencies"]).to_numpy() / mean_length
        )
        self._is_live = np.ones(len(self._relative_lengths), bool)
        if "retired" in rows.column_names:
            self._is_live[pc.list_flatten(self._roster["retired"]).to_numpy()] = False

        self._last, max_tf, min_len = (
            self._blocks[name].to_numpy()
            for name in ("last", "max_frequency", "min_length")
        )
        self._bounds = bm25_tf_weight(max_tf, min_len / mean_length)
        self._sizes = pc.list_value_length(self._blocks["frequencies"]).to_numpy()
        self._ends = self._sizes.cumsum()
        self._places = np.frombuffer(
            b"".join(self._blocks["places"].to_numpy()), ORDINAL_DTYPE
        )
        self._frequencies = pc.list_flatten(self._blocks["frequencies"]).to_numpy()
        self.blocks_read = 0

    def hits(self, queries: pa.Table, k: int) -> Batches:
        """Yield the top ``k`` chunks per query within this segment."""
        chunks = {
            "id": pc.list_flatten(self._roster["ids"]),
            "scope": pc.list_flatten(self._roster["scope"]),
        }
        for batch in tiles.top_k_in_tile(
            queries, pa.table(chunks | {"features": self._is_live}), self._scores, k
        ):
            yield batch.append_column(
                "segment", pa.repeat(self._roster["segment"][0], len(batch))
            )

    def _scores(
        self, queries: pa.Array, _: pa.Array, candidate_filter: CandidateFilter, k: int
    ) -> Iterator[tuple]:
        """Score each query term-at-a-time (block-max MaxScore; Ding and Suel 2011).

        A block is read only if it may contain a current candidate, or if its upper bound plus those of the remaining
        terms could put a new chunk in the top ``k``. The pruning is lossless.
        """
        term_runs = pc.run_end_encode(self._blocks["term"].combine_chunks())
        query_terms = queries.flatten()
        term_offsets = np.append(0, term_runs.run_ends.to_numpy())
        term_ids = (
            pc.index_in(query_terms.field("term"), term_runs.values)
            .fill_null(-1)
            .to_numpy()
        )
        query_indices = np.repeat(np.arange(len(queries)), queries.value_lengths())[
            term_ids >= 0
        ]
        idf = query_terms.field("idf").to_numpy()[term_ids >= 0]
        term_ids = term_ids[term_ids >= 0]
        max_scores = (
            idf * np.maximum.reduceat(self._bounds, term_offsets[:-1])[term_ids]
        )
        scores = np.zeros(len(self._is_live))
        empty = np.zeros(0, int)
        for query_idx, (start, end) in enumerate(
            pairwise(np.searchsorted(query_indices, np.arange(len(queries) + 1)))
        ):
            candidates, touched = empty, [empty]
            for i, remaining_bound in zip(
                range(start, end), max_scores[start:end][::-1].cumsum()[::-1]
            ):
                threshold = (
                    np.partition(scores[candidates], -k)[-k] - TIE_MARGIN
                    if len(candidates) >= k
                    else 0
                )
                candidates = candidates[
                    scores[candidates] + remaining_bound >= threshold
                ]
                blocks = np.arange(*term_offsets[term_ids[i] : term_ids[i] + 2])
                is_needed = (
                    idf[i] * self._bounds[blocks] + (remaining_bound - max_scores[i])
                    >= threshold
                )
                may_add_candidates = is_needed.any()
                is_needed[np.searchsorted(self._last[blocks[:-1]], candidates)] = True
                ordinals, tf_weights = self._read(blocks[is_needed])
                touched.append(ordinals[scores[ordinals] == 0])
                scores[ordinals] += idf[i] * tf_weights
                if may_add_candidates:
                    candidates = np.append(
                        candidates,
                        candidate_filter(
                            query_idx, touched[-1][self._is_live[touched[-1]]]
                        ),
                    )
            yield candidates, scores[candidates]
            scores[np.concatenate(touched)] = 0

    def _read(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        self.blocks_read += len(blocks)
        sizes = self._sizes[blocks]
        posting_indices = np.repeat(
            self._ends[blocks] - sizes.cumsum(), sizes
        ) + np.arange(sizes.sum())
        ordinals = self._places[posting_indices].astype(int)
        return ordinals, bm25_tf_weight(
            self._frequencies[posting_indices], self._relative_lengths[ordinals]
        )


def _search_broadcast(
    queries: DataFrame,
    blocks: DataFrame,
    mean_length: float,
    k: int,
    schema: StructType,
) -> DataFrame:
    """Search complete segments with broadcast queries. A split segment emits a marker row with only ``segment`` set."""
    queries_bc = queries.sparkSession.sparkContext.broadcast(queries.toArrow())
    arrow_schema = to_arrow_schema(schema)

    def search_partition(batches: Batches) -> Batches:
        for rows in group_batches_by_segment(batches):
            if (rows["term"][0].as_py(), rows["term"][-1].as_py()) == (
                WHOLE_CHUNK,
                END_OF_SEGMENT,
            ):
                yield from (
                    hits.cast(arrow_schema)
                    for hits in Segment(rows, mean_length).hits(queries_bc.value, k)
                )
            else:
                yield pa.RecordBatch.from_pylist(
                    [{"segment": rows["segment"][0].as_py()}], arrow_schema
                )

    return map_batches(blocks, search_partition, schema)


def _search_shuffled(
    queries: DataFrame,
    blocks: DataFrame,
    mean_length: float,
    k: int,
    schema: StructType,
) -> DataFrame:
    """Cogroup bounded-size query groups with segments. A task holds one group and one segment at a time."""
    ship_package(queries.sparkSession)
    num_groups = queries.count() // tiles.TILE_ROWS + 1
    arrow_schema = to_arrow_schema(schema)

    def search_group(query_group: pa.Table, rows: pa.Table) -> pa.Table:
        hit_batches = [
            hits.cast(arrow_schema)
            for hits in Segment(rows, mean_length).hits(query_group, k)
        ]
        return pa.Table.from_batches(hit_batches, arrow_schema)

    replicated = blocks.withColumn(
        "group", F.explode(F.sequence(F.lit(0), F.lit(num_groups - 1)))
    )
    grid = materialize(
        replicated.where(F.col("term") == WHOLE_CHUNK).select(
            F.col("segment").alias("visited"), "group"
        )
    )
    bucketed = queries.withColumn(
        "group", F.pmod(F.hash("query_id"), F.lit(num_groups))
    ).join(grid, "group")
    return (
        bucketed.groupBy("visited", "group")
        .cogroup(replicated.groupBy("segment", "group"))
        .applyInArrow(search_group, schema)
    )
