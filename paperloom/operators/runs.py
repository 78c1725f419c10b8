"""Per-example scores, aggregate metrics and run-over-run comparisons for evaluation runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.functions.scoring import under_word_limit
from paperloom.functions.text import fingerprint, first_text
from paperloom.functions.times import epoch_minute
from paperloom.operators.feedback import pivot_judge_verdicts
from paperloom.operators.intervals import CONFIDENCE, mean_confidence_intervals
from paperloom.operators.joins import broadcast_if_small, lookup
from paperloom.operators.sequences import with_preceding_max
from paperloom.operators.traces import run_id, tag
from paperloom.session import materialize

WORD_COUNT_SCORER = "word_count_check"
JUDGED_SCORERS = ("polite_tone", "hook_in_post")


def _filter_run_traces(traces: DataFrame) -> DataFrame:
    return traces.select("*", run_id()).filter(F.col("run_id").isNotNull())


def get_recorded_scores(
    traces: DataFrame,
    assessments: DataFrame,
    judged_scorers: Sequence[str] = JUDGED_SCORERS,
) -> DataFrame:
    """Return one row per evaluation trace and scorer. ``score`` is 1, 0, or null if missing."""
    word_count_score = (
        under_word_limit(first_text(F.col("outputs")))
        .cast("int")
        .alias(WORD_COUNT_SCORER)
    )
    return (
        _filter_run_traces(traces)
        .select("run_id", tag("git_sha"), "trace_id", word_count_score)
        .join(pivot_judge_verdicts(assessments, judged_scorers), "trace_id", "left")
        .unpivot(
            ["run_id", "git_sha", "trace_id"],
            [WORD_COUNT_SCORER, *judged_scorers],
            "scorer",
            "score",
        )
    )


def run_metrics(scores: DataFrame) -> DataFrame:
    """Compute the example count, scored example count and mean ``score`` per run, commit and scorer."""
    return scores.groupBy("run_id", "git_sha", "scorer").agg(
        F.count("*").alias("examples"),
        F.count("score").alias("scored"),
        F.avg("score").alias("mean_score"),
    )


def run_intervals(
    traces: DataFrame, assessments: DataFrame, confidence: float = CONFIDENCE
) -> DataFrame:
    """Compute confidence intervals per run and scorer for the mean score and its change from the previous run.

    Runs are ordered by start time. The comparison is paired: each question scored in both runs contributes one
    difference of mean scores. A change whose interval contains 0 may be noise.
    """
    examples_df = _filter_run_traces(traces)
    keys = ["run_id", "scorer"]
    run_starts_df = examples_df.groupBy("run_id").agg(
        F.min("request_time").alias("started")
    )
    order_by = "started", "run_id"
    runs_df = with_preceding_max(
        run_starts_df,
        [],
        epoch_minute("started"),
        order_by,
        previous=F.struct(*order_by),
    )
    runs_df = broadcast_if_small(
        materialize(
            runs_df.select("run_id", F.col("previous.run_id").alias("previous_run_id"))
        )
    )

    question_key = F.when(F.col("inputs").isNotNull(), fingerprint("inputs")).alias(
        "question"
    )
    scores_df = get_recorded_scores(traces, assessments).join(
        examples_df.select("trace_id", question_key), "trace_id"
    )
    scores_df = materialize(scores_df.select(*keys, "question", "score"))
    means_df = (
        scores_df.dropna().groupBy(*keys, "question").agg(F.avg("score").alias("now"))
    )
    previous_means_df = means_df.withColumnsRenamed(
        {"run_id": "previous_run_id", "now": "before"}
    )
    paired_df = means_df.join(runs_df, "run_id").join(
        previous_means_df, ["previous_run_id", "scorer", "question"]
    )
    paired_df = paired_df.withColumn("change", F.col("now") - F.col("before"))

    def compute_intervals(
        df: DataFrame, value_column: str, count_column: str
    ) -> DataFrame:
        output_columns = (
            count_column,
            f"mean_{value_column}",
            f"{value_column}_low",
            f"{value_column}_high",
        )
        return mean_confidence_intervals(df, keys, value_column, confidence).toDF(
            *keys, *output_columns
        )

    return (
        scores_df.select(keys)
        .distinct()
        .join(compute_intervals(scores_df, "score", "scored"), keys, "left")
        .join(runs_df, "run_id")
        .join(compute_intervals(paired_df, "change", "paired"), keys, "left")
        .fillna(0, ["scored", "paired"])
        .withColumn("mean_change", F.round("mean_change", 9))
    )


def find_regressions(
    traces: DataFrame,
    assessments: DataFrame,
    judged_scorers: Sequence[str] = JUDGED_SCORERS,
) -> DataFrame:
    """Find questions whose pass rate for a scorer is lower than in the most recent earlier run that scored them."""
    examples_df = _filter_run_traces(traces).withColumnRenamed("inputs", "question")
    run_starts_df = examples_df.groupBy("run_id").agg(
        F.min("request_time").alias("started")
    )
    pass_rates_df = (
        examples_df.join(pivot_judge_verdicts(assessments, judged_scorers), "trace_id")
        .unpivot(["run_id", "question"], list(judged_scorers), "scorer", "verdict")
        .dropna()
        .groupBy("run_id", "question", "scorer")
        .agg(F.avg("verdict").alias("pass_rate"))
    )
    comparison_df = with_preceding_max(
        lookup(pass_rates_df, run_starts_df, ["run_id"], "inner"),
        ["question", "scorer"],
        epoch_minute("started"),
        ["started", "run_id"],
        previous=F.struct("started", "run_id", "pass_rate"),
    )
    return comparison_df.filter(
        F.col("pass_rate") < F.col("previous.pass_rate")
    ).select(
        "run_id",
        "question",
        "scorer",
        "pass_rate",
        F.col("previous.run_id").alias("previous_run_id"),
        F.col("previous.pass_rate").alias("previous_rate"),
    )
