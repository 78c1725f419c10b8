"""Top-k search that avoids materialising a row for every match.

Joining queries to chunks approaches a cross join for common terms and for vector search. Instead, Spark co-locates
bounded sets of queries and members (*tiles*), a *kernel* scores them as arrays, and only each tile's top ``k`` leave
the task. The global top ``k`` is a subset of those, so the result is exact.

*Queries* have the columns ``query_id``, ``wanted`` and ``features``. *Members*, the rows being searched, have ``id``,
``scope`` and ``features``; any other member columns are passed through to the hits. If both sides have a ``cell``, a
query is scored only against the members of that cell. To probe several cells, pass an array of distinct cells.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from paperloom.operators.joins import (
    broadcast_if_small,
    fits_broadcast,
    with_opaque_column,
)
from paperloom.operators.tasks import Batches, coalesce_batches, map_batches
from paperloom.search.ranking import SCORE_SCALE, top_k_hits
from paperloom.session import materialize, ship_package

# Takes a query index and member indices, and returns the member indices that pass the query's filter.
CandidateFilter = Callable[[int, np.ndarray], np.ndarray]

# Takes query and member features and yields, for each query in order, the indices and scores of members that pass its
# filter. These must include the top k and every member that scores within ``TIE_MARGIN`` of them.
Kernel = Callable[
    [pa.Array, pa.Array, CandidateFilter, int], Iterator[tuple[np.ndarray, np.ndarray]]
]

TILE_ROWS = 50_000
TIE_MARGIN = 2 / SCORE_SCALE

# Maximum number of values per filter column to push down to the member scan as an IN list.
_MAX_IN_LIST_VALUES = 2000
# A task flushes its buffered hits at this size instead of holding them for further pruning.
_HELD_HITS = 1_000_000
_INTERNAL_COLUMNS = ("scope", "features", "cell", "block", "shard")


def top_k_matches(
    queries: DataFrame, members: DataFrame, kernel: Kernel, k: int
) -> DataFrame:
    """Return the top ``k`` members per query as ``query_id``, ``rank``, ``id`` and ``score``.

    Queries are broadcast when small enough, which avoids shuffling the members. Otherwise both are shuffled into tiles.
    """
    if "cell" not in queries.columns:
        queries, members = (
            with_opaque_column(df, "cell", F.lit(0)) for df in (queries, members)
        )
    if not isinstance(queries.schema["cell"].dataType, ArrayType):
        queries = queries.withColumn("cell", F.array("cell"))
    queries = materialize(queries)
    search_fn = _search_broadcast if fits_broadcast(queries) else _meet_in_tiles
    return top_k_hits(search_fn(queries, members, kernel, k), k)


def _search_broadcast(
    queries: DataFrame, members: DataFrame, kernel: Kernel, k: int
) -> DataFrame:
    collected_queries = queries.toArrow()
    for column_idx, filter_values in enumerate(
        map(set, zip(*collected_queries["wanted"].to_pylist()))
    ):
        if None not in filter_values and len(filter_values) <= _MAX_IN_LIST_VALUES:
            members = members.where(F.col("scope")[column_idx].isin(*filter_values))
    # Always push down the cell filter, however long: other cells then stay in the JVM and their files are skipped.
    probed_cells = pc.unique(pc.list_flatten(collected_queries["cell"])).to_pylist()
    members = members.where(f"cell IN ({', '.join(map(str, probed_cells)) or 'NULL'})")
    queries_bc = queries.sparkSession.sparkContext.broadcast(collected_queries)
    tile_rows = TILE_ROWS

    def search_partition(batches: Batches) -> Batches:
        query_table = queries_bc.value.combine_chunks()
        cell_queries = _group_queries_by_cell(query_table["cell"])
        thresholds = np.full(len(query_table), -np.inf)
        indexed = query_table.select(["wanted", "features"]).append_column(
            "query_id", pa.array(np.arange(len(query_table)))
        )
        hits = (
            batch
            for shard in coalesce_batches(batches, tile_rows)
            for cell, cell_members in _group_by_cell(pa.table(shard))
            if cell in cell_queries
            for batch in top_k_in_tile(
                indexed.take(cell_queries[cell]),
                cell_members,
                kernel,
                k,
                thresholds[cell_queries[cell]],
            )
        )
        for top in _prune_to_top_k(hits, thresholds, k):
            yield from top.set_column(
                0, "query_id", query_table["query_id"].take(top["query_id"])
            ).to_batches(tile_rows)

    return map_batches(members, search_partition, _hit_schema(queries, members))


def _group_queries_by_cell(cells: pa.ChunkedArray) -> dict[int, np.ndarray]:
    """Map each cell to the indices of the queries that probe it."""
    probes = pc.list_flatten(cells).to_numpy()
    order = np.argsort(probes, kind="stable")
    probed_cells, starts = np.unique(probes[order], return_index=True)
    return dict(
        zip(
            probed_cells.tolist(),
            np.split(pc.list_parent_indices(cells).to_numpy()[order], starts[1:]),
        )
    )


def _prune_to_top_k(
    hits: Batches, thresholds: np.ndarray, k: int
) -> Iterator[pa.Table]:
    """Yield the hits that can still reach their query's top ``k``, raising ``thresholds`` in place.

    ``query_id`` must hold the query index. A cell with fewer than ``k`` members returns all of them as hits, so only a
    threshold shared across cells keeps the number of hits small.
    """

    def prune(batches: list[pa.RecordBatch]) -> pa.Table:
        rows = pa.table(pa.concat_batches(batches))
        query_indices = rows["query_id"].to_numpy()
        scores = rows["score"].to_numpy()
        scores_by_query = scores[np.argsort(query_indices)]
        counts = np.bincount(query_indices)
        ends = counts.cumsum()
        for query_idx in np.flatnonzero(counts >= k):
            kth_score = np.partition(
                scores_by_query[ends[query_idx] - counts[query_idx] : ends[query_idx]],
                -k,
            )[-k]
            thresholds[query_idx] = max(thresholds[query_idx], kth_score - TIE_MARGIN)
        return rows.filter(scores >= thresholds[query_indices])

    buffer, num_new_hits = [], 0
    for batch in hits:
        buffer.append(batch)
        num_new_hits += len(batch)
        if num_new_hits >= min(k * len(thresholds), _HELD_HITS):
            top_hits = prune(buffer)
            buffer, num_new_hits = top_hits.to_batches(), 0
            if len(top_hits) >= _HELD_HITS:
                buffer = []
                yield top_hits
    if buffer:
        yield prune(buffer)


def _meet_in_tiles(
    queries: DataFrame, members: DataFrame, kernel: Kernel, k: int
) -> DataFrame:
    """Split each cell's queries into blocks and its members into shards of about ``TILE_ROWS`` rows, then cogroup them.

    A task holds one block and one shard at a time, regardless of cell skew on either side.
    """

    def count_buckets(df: DataFrame, bucket_col: str) -> DataFrame:
        return df.groupBy("cell").agg(
            F.ceil(F.count("*") / TILE_ROWS).alias(f"{bucket_col}s")
        )

    queries = queries.withColumn("cell", F.explode("cell"))
    grid = broadcast_if_small(
        materialize(
            count_buckets(queries, "block").join(
                count_buckets(members, "shard"), "cell"
            )
        )
    )

    def group_by_tile(
        df: DataFrame, key: str, bucket_col: str, replica_col: str
    ) -> GroupedData:
        return (
            df.join(grid, "cell")
            .withColumn(bucket_col, F.pmod(F.xxhash64(key), F.col(f"{bucket_col}s")))
            .withColumn(
                replica_col,
                F.explode(F.sequence(F.lit(0), F.col(f"{replica_col}s") - 1)),
            )
            .drop("blocks", "shards")
            .groupBy("cell", "block", "shard")
        )

    schema = _hit_schema(queries, members)
    arrow_schema = to_arrow_schema(schema)

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            list(top_k_in_tile(block, shard, kernel, k)), arrow_schema
        )

    ship_package(queries.sparkSession)
    blocks = group_by_tile(queries, "query_id", "block", "shard")
    shards = group_by_tile(members, "id", "shard", "block")
    return blocks.cogroup(shards).applyInArrow(search_tile, schema)


def _hit_schema(queries: DataFrame, members: DataFrame) -> StructType:
    fields = [queries.schema["query_id"], *members.drop(*_INTERNAL_COLUMNS).schema]
    return StructType(fields).add("score", "double").toNullable()


def _group_by_cell(rows: pa.Table) -> Iterator[tuple[int, pa.Table]]:
    if len(pc.unique(rows["cell"])) > 1:
        rows = rows.sort_by("cell")
    for cell, start, count in zip(
        *np.unique(rows["cell"].to_numpy(), return_index=True, return_counts=True)
    ):
        yield int(cell), rows.slice(start, count)


def top_k_in_tile(
    queries: pa.Table,
    members: pa.Table,
    kernel: Kernel,
    k: int,
    thresholds: np.ndarray | None = None,
) -> Batches:
    """Yield the top ``k`` members that pass each query's filter, dropping scores below its entry in ``thresholds``."""
    if not queries.num_rows or not members.num_rows:
        return
    filter_fn = _build_candidate_filter(queries["wanted"], members["scope"])
    id_rank = pc.rank(members["id"]).to_numpy()
    top_indices, top_scores = [], []
    features = (
        queries["features"].combine_chunks(),
        members["features"].combine_chunks(),
    )
    for member_indices, scores in kernel(*features, filter_fn, k):
        top = _top_k_indices(scores, member_indices, id_rank, k)
        top_indices.append(member_indices[top])
        top_scores.append(scores[top])

    query_indices = np.repeat(np.arange(queries.num_rows), list(map(len, top_indices)))
    member_indices = np.concatenate(top_indices)
    scores = np.concatenate(top_scores)
    mask = slice(None) if thresholds is None else scores >= thresholds[query_indices]
    projected = members.select(
        [name for name in members.column_names if name not in _INTERNAL_COLUMNS]
    )
    hits = projected.take(member_indices[mask]).add_column(
        0, "query_id", queries["query_id"].take(query_indices[mask])
    )
    yield from hits.append_column("score", pa.array(scores[mask])).to_batches()


def _build_candidate_filter(
    wanted: pa.ChunkedArray, scope: pa.ChunkedArray
) -> CandidateFilter:
    query_values, member_values = pc.list_flatten(wanted), pc.list_flatten(scope)
    dictionary = pc.unique(query_values).drop_null()
    num_columns = len(query_values) // len(wanted)
    query_values = (
        pc.index_in(query_values, dictionary)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(wanted), num_columns)
    )
    member_values = (
        pc.index_in(member_values, dictionary)
        .fill_null(-1)
        .to_numpy()
        .reshape(len(scope), num_columns)
    )

    def filter_candidates(query_idx: int, member_indices: np.ndarray) -> np.ndarray:
        for column_idx, value in enumerate(query_values[query_idx]):
            if value >= 0:
                member_indices = member_indices[
                    member_values[member_indices, column_idx] == value
                ]
        return member_indices

    return filter_candidates


def _top_k_indices(
    scores: np.ndarray, members: np.ndarray, id_rank: np.ndarray, k: int
) -> np.ndarray | slice:
    """Return the indices of the top ``k`` entries in ``scores``, selected by the same ordering as ``top_k_hits``."""
    if len(scores) <= k:
        return slice(None)
    (candidates,) = (scores >= np.partition(scores, -k)[-k] - TIE_MARGIN).nonzero()
    if len(candidates) == k:
        return candidates
    return candidates[
        np.lexsort(
            (
                id_rank[members[candidates]],
                -np.floor(scores[candidates] * SCORE_SCALE + 0.5),
            )
        )[:k]
    ]
