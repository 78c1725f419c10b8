"""Assessments of traces by LLM judges and human reviewers.

A trace can be rated many times under one assessment name. The latest valid rating per source type is used.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.text import concat_text_parts
from paperloom.operators.groups import top_k

JUDGE, HUMAN = "LLM_JUDGE", "HUMAN"

# The only assessment scored on a rating scale; all others are binary (1 for yes, 0 for no).
SCALED_ASSESSMENT = "escalation_quality"
RATING_SCALE = (1, 2, 3, 4, 5)
BINARY_SCALE = (0, 1)


def filter_valid_assessments(assessments: DataFrame) -> DataFrame:
    """Return the assessments whose value is in the valid range for their name."""
    value = F.col("value")
    in_range = F.when(
        F.col("name") == SCALED_ASSESSMENT, value.isin(*RATING_SCALE)
    ).otherwise(value.isin(*BINARY_SCALE))
    return assessments.filter(in_range)


def get_latest_ratings(
    assessments: DataFrame, keys: Sequence[str] = ("trace_id", "name")
) -> DataFrame:
    """Return the latest judge rating and the latest human rating per key; either may be null.

    Uses a single aggregation, so it works on both streaming and batch DataFrames.
    """

    def get_latest_rating(source_type: str) -> Column:
        return F.max(
            F.when(
                F.col("source_type") == source_type,
                F.struct("created_at", "assessment_id", "value"),
            )
        )

    return (
        assessments.groupBy(*keys)
        .agg(
            get_latest_rating(JUDGE).alias("judge"),
            get_latest_rating(HUMAN).alias("human"),
        )
        .select(
            *keys,
            F.col("judge.value").alias("judge_value"),
            F.col("judge.created_at").alias("judged_at"),
            F.col("human.value").alias("human_value"),
            F.col("human.created_at").alias("reviewed_at"),
        )
    )


def get_rating_pairs(assessments: DataFrame) -> DataFrame:
    """Return each trace and name rated by both a judge and a human, with an ``agrees`` flag."""
    pairs = get_latest_ratings(assessments).dropna(
        subset=["judge_value", "human_value"]
    )
    return pairs.withColumn("agrees", F.col("judge_value") == F.col("human_value"))


def get_scale_ratings(
    assessments: DataFrame, name: str = SCALED_ASSESSMENT
) -> DataFrame:
    """Return the latest ``judge_score`` and ``human_score`` (1 to 5) per trace for one assessment name."""
    valid_ratings = assessments.filter(
        (F.col("name") == name) & F.col("value").isin(*RATING_SCALE)
    )
    return get_latest_ratings(valid_ratings, ["trace_id"]).select(
        "trace_id",
        F.col("judge_value").alias("judge_score"),
        F.col("human_value").alias("human_score"),
    )


def filter_valid_verdicts(assessments: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return the judge assessments that have a binary value and one of the given names."""
    is_verdict = (F.col("source_type") == JUDGE) & F.col("value").isin(*BINARY_SCALE)
    return assessments.filter(F.col("name").isin(*names) & is_verdict)


def pivot_judge_verdicts(assessments: DataFrame, names: Sequence[str]) -> DataFrame:
    """Pivot to one row per trace and one column per name, holding the latest judge verdict: 1, 0 or null."""
    sort_key = F.struct("created_at", "assessment_id")
    verdicts = [
        F.max_by("value", F.when(F.col("name") == name, sort_key)).alias(name)
        for name in names
    ]
    return filter_valid_verdicts(assessments, names).groupBy("trace_id").agg(*verdicts)


def find_dual_assessed_traces(traces: DataFrame, assessments: DataFrame) -> DataFrame:
    """Return each trace and name with both judge and human feedback, whether or not the values are valid."""
    return (
        assessments.groupBy("trace_id", "name")
        .agg(
            F.count_if(F.col("source_type") == JUDGE).alias("judge_assessments"),
            F.count_if(F.col("source_type") == HUMAN).alias("human_assessments"),
        )
        .filter(F.least("judge_assessments", "human_assessments") > 0)
        .join(traces, "trace_id")
        .select(
            "trace_id",
            "name",
            "experiment_name",
            "judge_assessments",
            "human_assessments",
        )
    )


def compute_judge_agreement(assessments: DataFrame) -> DataFrame:
    """Compute the judge-human agreement rate, judge bias and Cohen's kappa per assessment name."""
    judge_value = F.col("judge_value")
    human_value = F.col("human_value")
    pair_count = F.count("*")
    agreement = F.count_if("agrees") / pair_count
    chance_agreement = sum(
        (F.count_if(judge_value == value) / pair_count)
        * (F.count_if(human_value == value) / pair_count)
        for value in sorted({*BINARY_SCALE, *RATING_SCALE})
    )
    return (
        get_rating_pairs(filter_valid_assessments(assessments))
        .groupBy("name")
        .agg(
            pair_count.alias("pairs"),
            agreement.alias("agreement"),
            F.avg(judge_value - human_value).alias("bias"),
            F.try_divide(agreement - chance_agreement, 1 - chance_agreement).alias(
                "kappa"
            ),
        )
    )


def compute_inter_rater_agreement(assessments: DataFrame) -> DataFrame:
    """Compute pairwise agreement between human raters per name, as a baseline for ``compute_judge_agreement``.

    Uses each rater's latest rating. Pairs are counted without a self-join: n equal values make n(n-1)/2 pairs.
    """

    def count_pairs(n: Column) -> Column:
        return F.shiftright(n * (n - 1), 1)

    item_keys = ["trace_id", "name", "chunk_key"]
    rater_count = F.col("count")
    with_rater_id = filter_valid_assessments(assessments).filter(
        (F.col("source_type") == HUMAN) & F.col("source_id").isNotNull()
    )
    return (
        get_latest_ratings(with_rater_id, [*item_keys, "source_id"])
        .groupBy(*item_keys, "human_value")
        .count()
        .groupBy(*item_keys)
        .agg(
            count_pairs(F.sum(rater_count)).alias("pairs"),
            F.sum(count_pairs(rater_count)).alias("agreeing"),
        )
        .filter(F.col("pairs") > 0)
        .groupBy("name")
        .agg(
            F.count("*").alias("items"),
            F.sum("pairs").alias("pairs"),
            (F.sum("agreeing") / F.sum("pairs")).alias("agreement"),
        )
    )


def build_rating_queue(
    traces: DataFrame, assessments: DataFrame, traces_per_score: int
) -> DataFrame:
    """Return the latest traces without a human rating for each judge score, with a 1-based ``rank``.

    A lenient judge rarely gives low scores, so stratifying by score covers the full range of ``build_score_mapping``.
    """
    unreviewed = get_scale_ratings(assessments).filter(
        F.col("judge_score").isNotNull() & F.col("human_score").isNull()
    )
    trace_details = traces.select(
        "trace_id",
        "request_time",
        "inputs",
        concat_text_parts(F.col("outputs")).alias("answer"),
    )
    queued = top_k(
        trace_details.join(unreviewed, "trace_id"),
        ["judge_score"],
        [F.desc("request_time"), "trace_id"],
        traces_per_score,
    )
    return queued.select("judge_score", "rank", *trace_details.columns)


def build_score_mapping(ratings: DataFrame) -> DataFrame:
    """Return the distribution of human scores for each judge score, with their mean as ``aligned_score``.

    ``ratings`` is the output of ``get_scale_ratings``. A judge score with no human ratings maps to itself.
    """

    def build_mapping_row(score: int) -> Column:
        human_score = F.when(F.col("judge_score") == score, F.col("human_score"))
        return F.struct(
            F.lit(score).alias("judge_score"),
            F.count(human_score).alias("pairs"),
            F.array(
                *[F.count_if(human_score == value) for value in RATING_SCALE]
            ).alias("human_counts"),
            F.coalesce(F.avg(human_score), F.lit(float(score))).alias("aligned_score"),
        )

    return ratings.agg(
        F.array(*map(build_mapping_row, RATING_SCALE)).alias("rows")
    ).select(F.inline("rows"))


def apply_score_mapping(scores: DataFrame, mapping: DataFrame) -> DataFrame:
    """Add ``aligned_score`` to rows that have a ``judge_score``. The mapping has one row per point of the scale."""
    by_score = mapping.filter(F.col("judge_score").isin(*RATING_SCALE)).groupBy(
        "judge_score"
    )
    return scores.join(
        F.broadcast(by_score.agg(F.avg("aligned_score").alias("aligned_score"))),
        "judge_score",
        "left",
    )


def to_judge_assessments(verdicts: DataFrame, judge_name: str) -> DataFrame:
    """Convert rows of ``trace_id``, ``name`` and ``value`` to LLM judge assessments.

    The ID is a hash of the trace ID, assessment name and judge name, so judging a trace again yields the same ID.
    """
    return verdicts.select(
        F.shiftrightunsigned(
            F.xxhash64("trace_id", "name", F.lit(judge_name)), 1
        ).alias("assessment_id"),
        "trace_id",
        "name",
        F.lit(JUDGE).alias("source_type"),
        F.lit(judge_name).alias("source_id"),
        F.col("value").cast("int"),
        F.lit(None).cast("string").alias("chunk_key"),
        F.current_timestamp().alias("created_at"),
    )
