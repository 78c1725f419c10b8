"""Jobs that manage a lake's search index, its cell index for approximate search, and other models' embeddings."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.functions.text import has_terms
from paperloom.functions.vectors import is_valid_vector
from paperloom.jobs.tables import CHUNK_VECTORS
from paperloom.models.embedders import Embedder
from paperloom.models.hosted import EmbeddingService
from paperloom.search.approximate import TUNING_QUERIES, CellIndex, sample_queries
from paperloom.search.hybrid import HybridSearch
from paperloom.search.index import SearchIndex
from paperloom.search.nearest import to_members, to_queries
from paperloom.search.ranking import YEAR_FILTER, SearchFilter
from paperloom.search.vector_store import (
    VectorStore,
    prepare_embedder,
    with_embeddings,
    with_query_vectors,
)
from paperloom.session import materialize
from paperloom.sources.lake import Lake

log = logging.getLogger(__name__)

DEFAULT_INDEX = "index"

_HOSTED_VECTOR_CACHE = "hosted_vectors"


def open_index(
    lake: Lake, embedder: Embedder | EmbeddingService, name: str = DEFAULT_INDEX
) -> SearchIndex:
    """Open a search index at its current revision. All indexes in a lake share the hosted embedding cache."""
    return SearchIndex(
        lake.spark,
        lake.path(name),
        prepare_embedder(lake.spark, lake.path(_HOSTED_VECTOR_CACHE), embedder),
    )


def open_cells(index: SearchIndex) -> CellIndex:
    """Open a search index's cell index. Its ``revision`` is None until ``cluster_index`` has built it."""
    return CellIndex(index.store.spark, f"{index.store.root}/cells")


def cluster_index(
    index: SearchIndex,
    filter_columns: Sequence[str] = tuple(YEAR_FILTER.values),
    num_tuning_queries: int = TUNING_QUERIES,
    questions: DataFrame | None = None,
) -> None:
    """Recluster the vectors of the index's model into cells. Recommended whenever the index has roughly doubled.

    The cells support filters on any of ``filter_columns``. Search effort is tuned on ``num_tuning_queries`` samples
    from ``questions``, which must include vectors and filter values. Paper titles are used if no questions are given.
    """
    cells = open_cells(index)
    chunks = index.embedded_chunks
    dimensions = index.embedder.dimensions
    search_filter = SearchFilter.on(*filter_columns)
    cells.build(
        to_members(chunks, search_filter, dimensions), index.revision, filter_columns
    )
    if questions is None:
        filter_values = [
            F.col(column).alias(query_column)
            for column, query_column in search_filter.values.items()
        ]
        titles = chunks.select(
            F.col("id").alias("query_id"),
            F.col("title").alias("query_text"),
            *filter_values,
        )
        sampled_titles = sample_queries(
            titles.dropna(subset=["query_text"]), num_tuning_queries
        )
        questions = materialize(with_query_vectors(sampled_titles, index.embedder))
    sample = sample_queries(
        to_queries(questions, search_filter, dimensions), num_tuning_queries
    )
    cells.tune(sample, HybridSearch.candidates)


def update_cells(index: SearchIndex) -> None:
    """Incrementally update the cell index, if one exists, with the entries changed since its last revision."""
    cells = open_cells(index)
    dimensions = index.embedder.dimensions
    if cells.revision not in (None, index.revision):
        changed = index.changed_since(cells.revision)
        is_member = is_valid_vector("embedding", dimensions) & index.is_of_own_model()
        members = to_members(
            changed.filter(is_member),
            SearchFilter.on(*cells.filter_columns),
            dimensions,
        )
        cells.update(members, changed.filter(~is_member), index.revision)


def open_search(
    index: SearchIndex,
    search_filter: SearchFilter = YEAR_FILTER,
    embeds_questions: bool = True,
) -> HybridSearch:
    """Create a hybrid search over an index, with a filter on any of its columns.

    Falls back to exact vector search if the cell index is missing, is stale or lacks a filter column. If
    ``embeds_questions`` is False, questions must include a ``query_vector`` from the index's model.
    """
    cells = open_cells(index)
    dimensions = index.embedder.dimensions
    embedder = index.embedder if embeds_questions else None
    if cells.revision == index.revision and search_filter.values.keys() <= set(
        cells.filter_columns
    ):
        cell_filter = SearchFilter(
            dict.fromkeys(cells.filter_columns, F.lit(None))
            | dict(search_filter.values)
        )
        return HybridSearch(
            index, cell_filter, dimensions=dimensions, embedder=embedder, cells=cells
        )
    if cells.revision is not None:
        log.warning(
            "the cells of %s are out of date or lack a filter column, and are not used",
            index.store.root,
        )
    return HybridSearch(index, search_filter, dimensions=dimensions, embedder=embedder)


def report_pending_embeddings(index: SearchIndex) -> DataFrame:
    """Return the chunks that have no embedding yet, with ``attempts`` and ``error`` if the model is hosted."""
    pending = index.pending_chunks.select("id", "paper_id", "text")
    return (
        index.embedder.with_errors(pending)
        if isinstance(index.embedder, VectorStore)
        else pending
    ).drop("text")


def store_embeddings(
    lake: Lake, chunks: DataFrame, embedder: Embedder | EmbeddingService
) -> DataFrame:
    """Embed all chunks, overwrite the embedder's partition, and return ``id``, ``has_terms`` and ``embedding``."""
    table = lake.table(CHUNK_VECTORS)
    model = prepare_embedder(lake.spark, lake.path(_HOSTED_VECTOR_CACHE), embedder)
    table.replace_partition(
        with_embeddings(chunks, model).withColumn("has_terms", has_terms("text")),
        embedder.name,
    )
    return table.read_partition(embedder.name).drop("model")
