"""Model training jobs.

Each job saves its model to a new ``path`` and reloads it. Supervised jobs return the reloaded model's predictions for
all examples. Examples at or after ``holdout_from`` are marked ``held_out`` and used for evaluation, not for training.
"""

from __future__ import annotations

from datetime import datetime
from typing import TypeVar

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.models.latent import LatentEmbedder
from paperloom.models.learned import JudgeCorrection, LearnedReranker, ToneScorer
from paperloom.operators.training import (
    judged_examples,
    relevance_examples,
    tone_examples,
)
from paperloom.session import materialize

Model = TypeVar("Model", LatentEmbedder, LearnedReranker, JudgeCorrection, ToneScorer)


def _save_and_reload(spark: SparkSession, model: Model, path: str) -> Model:
    model.save(spark, path)
    return model.load(spark, path)


def _filter_training_examples(examples: DataFrame, label_col: str) -> DataFrame:
    return examples.filter(~F.col("held_out") & F.col(label_col).isNotNull())


def train_embedder(chunks: DataFrame, path: str) -> LatentEmbedder:
    """Fit an embedder on the text of all chunks. Training is unsupervised, so there is no holdout set."""
    return _save_and_reload(chunks.sparkSession, LatentEmbedder.fit(chunks), path)


def train_reranker(
    traces: DataFrame,
    assessments: DataFrame,
    chunks: DataFrame,
    holdout_from: datetime,
    path: str,
) -> DataFrame:
    """Train a reranker on human relevance ratings and return a ``score`` for each rated question-chunk pair."""
    examples = materialize(
        relevance_examples(assessments, traces, chunks, holdout_from)
    )
    reranker = _save_and_reload(
        traces.sparkSession,
        LearnedReranker.fit(_filter_training_examples(examples, "label")),
        path,
    )
    return examples.select(
        "trace_id",
        "chunk_key",
        "label",
        "held_out",
        reranker(F.col("query_text")).alias("score"),
    )


def train_judge_correction(
    traces: DataFrame, assessments: DataFrame, holdout_from: datetime, path: str
) -> DataFrame:
    """Calibrate judge scores against human 1-to-5 scores and return an ``aligned_score`` for each judged trace."""
    examples = materialize(judged_examples(traces, assessments, holdout_from))
    correction = _save_and_reload(
        traces.sparkSession,
        JudgeCorrection.fit(_filter_training_examples(examples, "human_score")),
        path,
    )
    aligned_score = correction(F.col("judge_score"), F.col("answer")).alias(
        "aligned_score"
    )
    return examples.select(
        "trace_id", "judge_score", "human_score", "held_out", aligned_score
    )


def train_tone_scorer(
    traces: DataFrame, assessments: DataFrame, holdout_from: datetime, path: str
) -> DataFrame:
    """Train a scorer on the tone judge's labels and return a ``score`` for each answer."""
    examples = materialize(tone_examples(traces, assessments, holdout_from))
    scorer = _save_and_reload(
        traces.sparkSession,
        ToneScorer.fit(_filter_training_examples(examples, "label")),
        path,
    )
    return examples.select(
        "trace_id", "label", "held_out", scorer(F.col("answer")).alias("score")
    )


def compute_ranking_metrics(predictions: DataFrame) -> DataFrame:
    """Return the count of labelled holdout ``examples`` and their ROC AUC, which is null unless both classes occur."""
    holdout_df = materialize(
        predictions.filter(F.col("held_out") & F.col("label").isNotNull()).select(
            "score", "label"
        )
    )
    auc = BinaryClassificationEvaluator(rawPredictionCol="score").evaluate(holdout_df)
    has_both_classes = F.min("label") < F.max("label")
    return holdout_df.agg(
        F.count("*").alias("examples"),
        F.when(has_both_classes, auc).alias("area_under_curve"),
    )


def compute_correction_metrics(predictions: DataFrame) -> DataFrame:
    """Return the count of human-rated holdout ``examples`` and the judge's RMSE on them before and after correction."""

    def rmse(score_col: str) -> Column:
        return F.sqrt(F.avg((F.col(score_col) - F.col("human_score")) ** 2))

    return predictions.filter("held_out").agg(
        F.count("human_score").alias("examples"),
        rmse("judge_score").alias("judge_rmse"),
        rmse("aligned_score").alias("aligned_rmse"),
    )
