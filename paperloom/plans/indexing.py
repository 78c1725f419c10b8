"""Plans that build and update search indexes.

The dataset's original embedding model is replayed from recorded responses, which cover the texts in the chunk
changes. Plans that embed other texts use the hashing embedder, and searches then compare only that embedder's vectors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.jobs.indexing import store_embeddings
from paperloom.models.embedders import Embedder, HashingEmbedder
from paperloom.models.hosted import RecordedModel, EmbeddingService
from paperloom.operators.chunks import build_unique_chunks
from paperloom.schemas import EMBEDDING_DIMENSIONS, HOSTED_MODEL, METADATA_COLUMNS
from paperloom.search import postings
from paperloom.search.approximate import CellIndex
from paperloom.search.index import SearchIndex
from paperloom.search.nearest import to_members
from paperloom.search.ranking import YEAR_FILTER
from paperloom.session import new_scratch_folder
from paperloom.sources.dataset import Dataset
from paperloom.sources.lake import Lake


def create_empty_index(
    spark: SparkSession, embedder: Embedder | EmbeddingService = HashingEmbedder()
) -> SearchIndex:
    """Create an empty index under the shared folder."""
    return SearchIndex(spark, new_scratch_folder(spark, "index"), embedder)


def bootstrap_index(
    dataset: Dataset,
    with_keywords: bool = False,
    embedder: Embedder | EmbeddingService = HashingEmbedder(),
) -> SearchIndex:
    """Create an index initialized from the dataset's indexed chunks."""
    index = create_empty_index(dataset.spark, embedder)
    index.adopt(dataset.path("indexed_chunks"), HOSTED_MODEL, with_keywords)
    return index


def bootstrap_hosted_index(
    dataset: Dataset, with_keywords: bool = False
) -> SearchIndex:
    """Like ``bootstrap_index``, but embed new text by replaying the model that produced the existing vectors."""
    model = RecordedModel(
        HOSTED_MODEL, EMBEDDING_DIMENSIONS, dataset.read("hosted_vectors")
    )
    return bootstrap_index(dataset, with_keywords, model)


def build_cell_index(dataset: Dataset) -> CellIndex:
    """Build a cell index over the dataset's vectors, with support for filtering by year."""
    index = CellIndex(dataset.spark, new_scratch_folder(dataset.spark, "cells"))
    index.build(to_members(dataset.read_spread("indexed_chunks"), YEAR_FILTER))
    return index


def index_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the search index from all parsed documents and return its entries."""
    dataset = Dataset(spark, folder)
    index = create_empty_index(spark)
    index.build(
        build_unique_chunks(dataset.read_spread("parsed_docs"), dataset.read("papers"))
    )
    return index.chunks.select("id", "paper_id", "text", "title", "year", "embedding")


def index_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the chunk changes into the index, embedding new text with the index's own model, and return its entries.

    ``embedded`` flags entries that needed a new embedding; ``pending`` flags those for which the model returned none.
    """
    dataset = Dataset(spark, folder)
    index = bootstrap_hosted_index(dataset)
    index.sync(dataset.read("chunk_changes"))
    is_embedded = F.col("embedded_version").isNotNull().alias("embedded")
    return index.chunks.select(
        "id", "text", "title", "commit_version", is_embedded, "embedding", "pending"
    )


def chunk_metadata_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Update indexed chunks with late-arriving or changed paper metadata, and return their new values."""
    dataset = Dataset(spark, folder)
    return (
        bootstrap_index(dataset)
        .refresh_metadata(dataset.read("papers"))
        .select("id", "paper_id", *METADATA_COLUMNS)
    )


def embed_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """Re-embed every chunk, as required after a model change, and return the stored vectors."""
    chunks = Dataset(spark, folder).read_spread("indexed_chunks")
    return store_embeddings(Lake.scratch(spark), chunks, HashingEmbedder())


def keyword_index(spark: SparkSession, folder: str) -> DataFrame:
    """Build the index's keyword tables and return per-term statistics."""
    term_counts = bootstrap_index(
        Dataset(spark, folder), with_keywords=True
    ).term_counts()
    chunk_count, _ = postings.corpus_size(term_counts)
    return postings.term_statistics(term_counts).withColumn(
        "idf", postings.idf(chunk_count)
    )


def keyword_index_sync(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally update the keyword tables from the chunk changes, and return the terms whose counts changed."""
    dataset = Dataset(spark, folder)
    index = bootstrap_index(dataset, with_keywords=True)
    previous_counts = index.term_counts()
    index.sync(dataset.read("chunk_changes"))
    return postings.changed_terms(previous_counts, index.term_counts())


def vector_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster the chunk vectors into cells and return each chunk's cell assignment."""
    return (
        build_cell_index(Dataset(spark, folder))
        .members()
        .select("id", "cell", "distance")
    )
