"""Build labeled training examples from traces and their assessments.

The train/holdout split is time-based to mirror production, where a model trained on past data serves later
requests. Examples at or after ``holdout_from`` are flagged ``held_out``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.text import has_text, concat_text_parts
from paperloom.operators.feedback import (
    HUMAN,
    BINARY_SCALE,
    pivot_judge_verdicts,
    get_latest_ratings,
    get_scale_ratings,
)
from paperloom.operators.joins import prefilter_by_keys


def _is_holdout(holdout_from: datetime) -> Column:
    return (F.col("request_time") >= holdout_from).alias("held_out")


def relevance_examples(
    assessments: DataFrame, traces: DataFrame, chunks: DataFrame, holdout_from: datetime
) -> DataFrame:
    """Return one row per human-rated (trace, chunk) pair, with the query, the chunk and the latest ``label``."""
    ratings = assessments.filter(
        (F.col("name") == "chunk_relevance")
        & (F.col("source_type") == HUMAN)
        & F.col("value").isin(*BINARY_SCALE)
    )
    chunk_texts = chunks.select(
        F.col("id").alias("chunk_key"), "text", "title", "summary"
    )
    return (
        get_latest_ratings(ratings, ["trace_id", "chunk_key"])
        .select("trace_id", "chunk_key", F.col("human_value").alias("label"))
        .join(
            traces.select(
                "trace_id",
                F.col("inputs").alias("query_text"),
                _is_holdout(holdout_from),
            ),
            "trace_id",
        )
        .join(prefilter_by_keys(chunk_texts, ratings, ["chunk_key"]), "chunk_key")
    )


def judged_examples(
    traces: DataFrame, assessments: DataFrame, holdout_from: datetime
) -> DataFrame:
    """Return one row per trace that has a ``judge_score``, with its ``answer`` and nullable ``human_score``."""
    answers = traces.select(
        "trace_id",
        concat_text_parts(F.col("outputs")).alias("answer"),
        _is_holdout(holdout_from),
    )
    return answers.join(
        get_scale_ratings(assessments).filter(F.col("judge_score").isNotNull()),
        "trace_id",
    )


def tone_examples(
    traces: DataFrame, assessments: DataFrame, holdout_from: datetime
) -> DataFrame:
    """Return one row per trace that has an ``answer``, with the tone judge's verdict, if any, as ``label``."""
    labels = pivot_judge_verdicts(assessments, ["polite_tone"]).withColumnRenamed(
        "polite_tone", "label"
    )
    return (
        traces.filter(has_text(F.col("outputs")))
        .select(
            "trace_id",
            concat_text_parts(F.col("outputs")).alias("answer"),
            _is_holdout(holdout_from),
        )
        .join(labels, "trace_id", "left")
    )
