"""Nearest-neighbour search by cosine similarity. Queries and members store their vectors in ``features``."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.functions.vectors import is_valid_vector
from paperloom.matrices import to_matrix, unit_rows
from paperloom.schemas import EMBEDDING_DIMENSIONS
from paperloom.search.ranking import NO_FILTER, SearchFilter
from paperloom.search.tiles import CandidateFilter, top_k_matches

Decoder = Callable[[pa.Array], np.ndarray]

_QUERY_BATCH_SIZE = 64


def to_queries(
    questions: DataFrame,
    search_filter: SearchFilter,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Convert the questions with a valid ``query_vector`` to the query schema."""
    valid_questions = questions.filter(is_valid_vector("query_vector", dimensions))
    return valid_questions.select(
        "query_id", search_filter.wanted(), F.col("query_vector").alias("features")
    )


def to_members(
    chunks: DataFrame,
    search_filter: SearchFilter,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Convert the chunks with a valid ``embedding`` to the member schema."""
    valid_chunks = chunks.filter(is_valid_vector("embedding", dimensions))
    return valid_chunks.select(
        "id", search_filter.scope(), F.col("embedding").alias("features")
    )


def vector_hits(
    questions: DataFrame,
    chunks: DataFrame,
    k: int,
    search_filter: SearchFilter = NO_FILTER,
    dimensions: int = EMBEDDING_DIMENSIONS,
) -> DataFrame:
    """Return the exact ``k`` nearest chunks for each question as ``query_id``, ``rank``, ``id`` and ``score``."""
    return nearest(
        to_queries(questions, search_filter, dimensions),
        to_members(chunks, search_filter, dimensions),
        k,
    )


def nearest(
    queries: DataFrame, members: DataFrame, k: int, decode: Decoder = to_matrix
) -> DataFrame:
    """Run ``search.tiles.top_k_matches`` with cosine similarity. ``decode`` converts encoded members to vectors."""
    return top_k_matches(queries, members, partial(_cosine_kernel, decode), k)


def _cosine_kernel(
    decode: Decoder,
    queries: pa.Array,
    members: pa.Array,
    allowed: CandidateFilter,
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    query_vectors = unit_rows(to_matrix(queries))
    member_vectors = unit_rows(decode(members))
    all_indices = np.arange(len(members))
    for start in range(0, len(query_vectors), _QUERY_BATCH_SIZE):
        for query_index, scores in enumerate(
            query_vectors[start : start + _QUERY_BATCH_SIZE] @ member_vectors.T, start
        ):
            indices = allowed(query_index, all_indices)
            yield indices, scores if indices is all_indices else scores[indices]
