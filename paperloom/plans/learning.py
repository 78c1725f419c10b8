"""Model training pipelines. Models are saved to ``model_path``, which defaults to a path under the shared folder."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.jobs import training
from paperloom.jobs.alignment import tune_rubric
from paperloom.jobs.indexing import store_embeddings
from paperloom.jobs.model_client import ModelClient
from paperloom.models import offline
from paperloom.models.latent import LatentEmbedder
from paperloom.operators.traces import JUDGE_EXPERIMENT, filter_by_experiment
from paperloom.plans.retrieval import TOP_K
from paperloom.search.nearest import vector_hits
from paperloom.search.ranking import YEAR_FILTER
from paperloom.session import materialize, new_scratch_folder
from paperloom.sources.dataset import Dataset
from paperloom.sources.lake import Lake

HOLDOUT_FROM = datetime(2026, 2, 6, tzinfo=UTC)


def learned_embeddings(
    spark: SparkSession, folder: str, model_path: str | None = None
) -> DataFrame:
    """Train an embedder on the chunk texts and embed them, so that semantic search needs no hosted model."""
    chunks = Dataset(spark, folder).read_spread("indexed_chunks")
    path = model_path or new_scratch_folder(spark, "model")
    return store_embeddings(
        Lake.scratch(spark), chunks, training.train_embedder(chunks, path)
    )


def semantic_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return the nearest chunks for each question, embedding both with a model trained on the corpus."""
    dataset = Dataset(spark, folder)
    chunks = dataset.read_spread("indexed_chunks")
    embed = LatentEmbedder.fit(chunks).embed
    questions = dataset.read("questions").withColumn(
        "query_vector", embed(F.col("query_text"))
    )
    embedded_chunks = materialize(
        chunks.select("id", "year", embed(F.col("text")).alias("embedding"))
    )
    return vector_hits(materialize(questions), embedded_chunks, TOP_K, YEAR_FILTER)


def learned_reranker(
    spark: SparkSession,
    folder: str,
    holdout_from: datetime = HOLDOUT_FROM,
    model_path: str | None = None,
) -> DataFrame:
    """Train a reranker on human relevance ratings and score every rated question-chunk pair."""
    tables = map(
        Dataset(spark, folder).read, ["traces", "assessments", "indexed_chunks"]
    )
    return training.train_reranker(
        *tables, holdout_from, model_path or new_scratch_folder(spark, "model")
    )


def learned_judge(
    spark: SparkSession,
    folder: str,
    holdout_from: datetime = HOLDOUT_FROM,
    model_path: str | None = None,
) -> DataFrame:
    """Train a correction model for the 1-to-5 judge on human ratings and apply it to all of the judge's scores."""
    dataset = Dataset(spark, folder)
    path = model_path or new_scratch_folder(spark, "model")
    traces = filter_by_experiment(dataset.read("traces"), JUDGE_EXPERIMENT)
    return training.train_judge_correction(
        traces, dataset.read("assessments"), holdout_from, path
    )


def learned_tone_scorer(
    spark: SparkSession,
    folder: str,
    holdout_from: datetime = HOLDOUT_FROM,
    model_path: str | None = None,
) -> DataFrame:
    """Train a low-cost surrogate model on the tone judge's labels and score every answer."""
    dataset = Dataset(spark, folder)
    path = model_path or new_scratch_folder(spark, "model")
    return training.train_tone_scorer(
        dataset.read_spread("traces"), dataset.read("assessments"), holdout_from, path
    )


def judge_prompt_tuning(spark: SparkSession, folder: str) -> DataFrame:
    """Iteratively tune the 1-to-5 judge's prompt and return the evaluation results for each candidate."""
    dataset = Dataset(spark, folder)
    judge_client = ModelClient.for_trial(spark, offline.JUDGE)
    return tune_rubric(
        dataset.read("traces"), dataset.read("assessments"), judge_client, generations=2
    )
