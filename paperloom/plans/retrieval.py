"""Batch retrieval over the indexed chunks for the questions table, applying each question's year filter."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.jobs import generation
from paperloom.jobs.indexing import cluster_index, open_search, update_cells
from paperloom.jobs.model_client import ModelClient
from paperloom.models import offline
from paperloom.plans.indexing import (
    bootstrap_index,
    build_cell_index,
    bootstrap_hosted_index,
    create_empty_index,
)
from paperloom.search import approximate
from paperloom.search.hybrid import HybridSearch
from paperloom.search.keywords import ChunkTable, keyword_hits
from paperloom.search.nearest import to_queries, vector_hits
from paperloom.search.ranking import YEAR_FILTER
from paperloom.session import materialize
from paperloom.sources.dataset import Dataset

TOP_K = 5


def _build_hybrid_search(dataset: Dataset) -> HybridSearch:
    return HybridSearch(
        ChunkTable(dataset.read_spread("indexed_chunks")), YEAR_FILTER, TOP_K
    )


def vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact nearest chunks for each question by cosine similarity."""
    dataset = Dataset(spark, folder)
    return vector_hits(
        dataset.read("questions"),
        dataset.read_spread("indexed_chunks"),
        TOP_K,
        YEAR_FILTER,
    )


def keyword_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top chunks for each question by BM25 score."""
    dataset = Dataset(spark, folder)
    return keyword_hits(
        dataset.read("questions"),
        ChunkTable(dataset.read_spread("indexed_chunks")),
        TOP_K,
        YEAR_FILTER,
    )


def search_synced_index(spark: SparkSession, folder: str) -> DataFrame:
    """Sync the chunk changes, then run keyword search on the stored postings instead of the raw text."""
    dataset = Dataset(spark, folder)
    index = bootstrap_index(dataset, with_keywords=True)
    index.sync(dataset.read("chunk_changes"))
    return keyword_hits(dataset.read("questions"), index, TOP_K, YEAR_FILTER)


def hybrid_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top chunks for each question by fusing the vector and keyword rankings."""
    dataset = Dataset(spark, folder)
    return _build_hybrid_search(dataset).fused(dataset.read("questions"))


def search_reranked(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full search pipeline: filtering, hybrid retrieval, then reranking on text, title and summary."""
    dataset = Dataset(spark, folder)
    return _build_hybrid_search(dataset).reranked(dataset.read("questions"))


def search_hosted_index(spark: SparkSession, folder: str) -> DataFrame:
    """Run hybrid search with precomputed query vectors, after a sync that embeds new text with the same hosted model."""
    dataset = Dataset(spark, folder)
    index = bootstrap_hosted_index(dataset, with_keywords=True)
    index.sync(dataset.read("chunk_changes"))
    return open_search(index, embeds_questions=False).fused(dataset.read("questions"))


def search_live_index(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full production search pipeline on stored postings and cells, after syncing the chunk changes.

    The chunks are re-embedded so that chunks, changes and questions all use the same embedding model.
    """
    dataset = Dataset(spark, folder)
    index = create_empty_index(spark)
    index.build(dataset.read("indexed_chunks"))
    cluster_index(index)
    index.sync(dataset.read("chunk_changes"))
    update_cells(index)
    return open_search(index).reranked(dataset.read("questions"))


def latest_paper_on_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest paper among each question's hits."""
    dataset = Dataset(spark, folder)
    return _build_hybrid_search(dataset).latest_papers(
        dataset.read("questions"), dataset.read("papers")
    )


def answer_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each question from its retrieved chunks, citing the source papers."""
    dataset = Dataset(spark, folder)
    client = ModelClient.for_trial(spark, offline.WRITER)
    return generation.answer_questions(
        dataset.read("questions"), _build_hybrid_search(dataset), client
    )


def latest_paper_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each question from all chunks of the latest paper on its topic, citing that paper."""
    dataset = Dataset(spark, folder)
    client = ModelClient.for_trial(spark, offline.WRITER)
    answers = generation.answer_from_latest_papers(
        dataset.read("questions"),
        _build_hybrid_search(dataset),
        dataset.read("papers"),
        client,
    )
    return answers.drop("action", "old")


def refresh_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Store the latest-paper answers, sync the chunk changes, and regenerate only the answers whose context changed."""
    dataset = Dataset(spark, folder)
    client = ModelClient.for_trial(spark, offline.WRITER)
    index = bootstrap_hosted_index(dataset, with_keywords=True)
    questions = dataset.read("questions")
    papers = dataset.read("papers")
    search = open_search(index, embeds_questions=False)
    generation.answer_from_latest_papers(questions, search, papers, client)
    index.sync(dataset.read("chunk_changes"))
    old_paper, old_answer = (
        F.col("old")[name].alias(f"old_{name}") for name in ("paper_id", "answer")
    )
    refreshed = generation.answer_from_latest_papers(questions, search, papers, client)
    return refreshed.select(
        "query_id", "action", old_paper, "paper_id", "context_ids", old_answer, "answer"
    )


def approx_vector_search(
    spark: SparkSession,
    folder: str,
    probes: int | approximate.ProbeConfig | None = None,
    tuning_sample_size: int = 32,
) -> DataFrame:
    """Build a cell index, search it, and store its recall over all questions.

    If ``probes`` is not given, the probe config is tuned on a sample of ``tuning_sample_size`` questions.
    """
    dataset = Dataset(spark, folder)
    index = build_cell_index(dataset)
    queries = to_queries(dataset.read("questions"), YEAR_FILTER)
    probes = probes or index.tune(
        approximate.sample_queries(queries, tuning_sample_size), TOP_K
    )
    hits = materialize(index.search(queries, TOP_K, probes))
    index.report_recall(queries, hits, TOP_K)
    return hits


def related_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the most similar other papers for each paper, as additional context for the agent."""
    return approximate.related_papers(
        Dataset(spark, folder).read_spread("indexed_chunks"), TOP_K
    )
