"""Plans that score recorded answers and evaluate the judges that score them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paperloom.jobs import evaluation, judging
from paperloom.jobs.agent import ChatAgent
from paperloom.jobs.alignment import align_judge
from paperloom.jobs.consensus import store_consensus
from paperloom.jobs.model_client import ModelClient
from paperloom.models import offline
from paperloom.models.prompts import GUIDELINES
from paperloom.operators import feedback, runs
from paperloom.operators.consensus import EM_ITERATIONS
from paperloom.operators.intervals import CONFIDENCE
from paperloom.operators.traces import (
    JUDGE_EXPERIMENT,
    answer_lengths,
    traces_to_examples,
    filter_by_experiment,
    post_compliance,
)
from paperloom.sources.dataset import Dataset
from paperloom.sources.lake import Lake


def _read_traces_and_assessments(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    dataset = Dataset(spark, folder)
    return dataset.read("traces"), dataset.read("assessments")


def _create_flaky_judge(spark: SparkSession) -> ModelClient:
    return ModelClient.for_trial(spark, offline.FlakyModel(offline.JUDGE, garbles=8))


def word_count_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether each recorded answer is under the word limit."""
    return answer_lengths(Dataset(spark, folder).read_spread("traces"))


def post_format_check(spark: SparkSession, folder: str) -> DataFrame:
    """Count, per model version, the posts that meet the prompt's length, hashtag and citation requirements."""
    return post_compliance(Dataset(spark, folder).read_spread("traces"))


def evaluate_recorded_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Score the stored answers of every evaluation run, and return the logged metrics."""
    return evaluation.log_recorded_runs(
        Lake.scratch(spark), *_read_traces_and_assessments(spark, folder)
    )


def evaluate_examples(
    spark: SparkSession, folder: str, run_id: str = "local", git_sha: str = "local"
) -> DataFrame:
    """Score each trace's answer (generated by the agent if missing) with a rule, a guideline and a 1-to-5 judge."""
    examples = traces_to_examples(Dataset(spark, folder).read_spread("traces"))
    judge = _create_flaky_judge(spark)
    predict = evaluation.agent_predictor(
        ChatAgent(ModelClient(judge.lake, offline.WRITER), tools=[]), run_id=run_id
    )
    scores = evaluation.evaluate(
        judge.lake,
        examples,
        predict,
        evaluation.escalation_scorers(judge),
        run_id,
        git_sha,
    )
    return (
        scores.join(evaluation.metrics_table(judge.lake).read(), "scorer")
        .withColumnRenamed("example_id", "trace_id")
        .select(
            "trace_id",
            "scorer",
            "given_output",
            "prediction",
            "reply",
            "score",
            "mean_score",
        )
    )


def evaluation_regressions(spark: SparkSession, folder: str) -> DataFrame:
    """Find the questions on which an evaluation run regressed from the previous run."""
    return runs.find_regressions(*_read_traces_and_assessments(spark, folder))


def run_metric_intervals(
    spark: SparkSession, folder: str, confidence: float = CONFIDENCE
) -> DataFrame:
    """Compute confidence intervals for each run's metric and its paired difference from the previous run.

    The intervals help distinguish real changes from noise.
    """
    return evaluation.log_run_intervals(
        Lake.scratch(spark), *_read_traces_and_assessments(spark, folder), confidence
    )


def rater_consensus(
    spark: SparkSession, folder: str, rounds: int = EM_ITERATIONS
) -> DataFrame:
    """Compute a consensus verdict per item, weighting human raters and judges by their estimated error rates."""
    return store_consensus(
        Lake.scratch(spark), Dataset(spark, folder).read("assessments"), rounds
    ).verdicts


def guideline_judge(spark: SparkSession, folder: str) -> DataFrame:
    """Judge recorded answers against three guidelines, skipping checks that already have a verdict."""
    dataset = Dataset(spark, folder)
    judge = _create_flaky_judge(spark)
    return judging.judge_guidelines(
        dataset.read_spread("traces"), dataset.read("assessments"), GUIDELINES, judge
    )


def rubric_judge(
    spark: SparkSession, folder: str, experiment: str = JUDGE_EXPERIMENT
) -> DataFrame:
    """Score an experiment's answers from 1 to 5 with a judge."""
    traces = filter_by_experiment(Dataset(spark, folder).read("traces"), experiment)
    return judging.judge_rubric(traces, _create_flaky_judge(spark))


def dual_assessed_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Find the traces that have both a judge and a human assessment with the same name."""
    return feedback.find_dual_assessed_traces(
        *_read_traces_and_assessments(spark, folder)
    )


def judge_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each judge's agreement with human raters."""
    return feedback.compute_judge_agreement(Dataset(spark, folder).read("assessments"))


def rater_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Compute human inter-rater agreement, the baseline for how much agreement to expect from a judge."""
    return feedback.compute_inter_rater_agreement(
        Dataset(spark, folder).read("assessments")
    )


def rating_queue(
    spark: SparkSession,
    folder: str,
    experiment: str = JUDGE_EXPERIMENT,
    per_score: int = 20,
) -> DataFrame:
    """Select the next answers for human rating, so that every score of the 1-to-5 judge can be aligned."""
    traces, assessments = _read_traces_and_assessments(spark, folder)
    return feedback.build_rating_queue(
        filter_by_experiment(traces, experiment), assessments, per_score
    )


def judge_alignment(
    spark: SparkSession,
    folder: str,
    experiment: str = JUDGE_EXPERIMENT,
    name: str = feedback.SCALED_ASSESSMENT,
) -> DataFrame:
    """Store and return the mapping from 1-to-5 judge scores to human scores."""
    return align_judge(
        Lake.scratch(spark),
        *_read_traces_and_assessments(spark, folder),
        experiment,
        name,
    )


def aligned_judge_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each trace's latest 1-to-5 judge score and its aligned score from the stored mapping."""
    scores = feedback.get_scale_ratings(
        Dataset(spark, folder).read("assessments")
    ).dropna(subset=["judge_score"])
    aligned_scores = feedback.apply_score_mapping(
        scores, judge_alignment(spark, folder)
    )
    return aligned_scores.select("trace_id", "judge_score", "aligned_score")
