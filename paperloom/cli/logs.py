"""Commands that process the deployed agent's logs."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.cli.arguments import argument, output_option
from paperloom.environment import Environment
from paperloom.jobs import alignment, judging, monitoring, training
from paperloom.jobs.consensus import store_consensus
from paperloom.jobs.evaluation import log_recorded_runs, log_run_intervals
from paperloom.models.prompts import GUIDELINES
from paperloom.operators.consensus import EM_ITERATIONS, ConsensusResult
from paperloom.operators.feedback import (
    SCALED_ASSESSMENT,
    compute_judge_agreement,
    get_scale_ratings,
)
from paperloom.operators.intervals import CONFIDENCE
from paperloom.operators.traces import JUDGE_EXPERIMENT, filter_by_experiment

_DEFAULT_HOLDOUT_PERIOD = timedelta(days=14)

experiment_option = argument(
    "--experiment", default=JUDGE_EXPERIMENT, help="whose traces get scores from 1 to 5"
)
since_option = argument(
    "--since",
    type=date.fromisoformat,
    help="take only what was logged from this UTC date on",
)


def _filter_since(
    df: DataFrame, timestamp_col: str, start_date: date | None
) -> DataFrame:
    return (
        df.filter(F.col(timestamp_col) >= datetime.combine(start_date, time(), UTC))
        if start_date
        else df
    )


@argument(
    "--prefix",
    default="agent",
    help="the table is <prefix>_payload (default: %(default)s)",
)
def log_requests(env: Environment, prefix: str) -> None:
    """Add new requests and their responses to the inference log."""
    monitoring.log_requests(
        env.lake, prefix, env.log("agent_requests"), env.log("response_events")
    )


@since_option
@output_option
def store_traces(env: Environment, since: date | None) -> DataFrame:
    """Store each trace's spans in order, and summarise the traces."""
    return monitoring.store_traces(
        env.lake, _filter_since(env.log("spans"), "start_ts", since), env.log("traces")
    )


@since_option
@output_option
def log_runs(env: Environment, since: date | None) -> DataFrame:
    """Score the recorded answers of past evaluation runs and log their metrics."""
    return log_recorded_runs(
        env.lake,
        _filter_since(env.log("traces"), "request_time", since),
        env.assessments(),
    )


@experiment_option
@output_option
def judge(env: Environment, experiment: str) -> DataFrame:
    """Run the LLM judge on unscored answers and report its agreement with human raters."""
    traces_df = env.log("traces")
    assessments_df = env.assessments()
    judging.judge_guidelines(traces_df, assessments_df, GUIDELINES, env.judge)
    scored_df = get_scale_ratings(assessments_df).dropna(subset=["judge_score"])
    unscored_df = filter_by_experiment(traces_df, experiment).join(
        scored_df, "trace_id", "left_anti"
    )
    judging.judge_rubric(unscored_df, env.judge, env.rubric())
    return compute_judge_agreement(env.assessments())


@output_option
def judge_efficiency(env: Environment) -> DataFrame:
    """Run the LLM judge on each full trace to rate wasted work and missed caching opportunities."""
    return judging.judge_efficiency(env.log("spans"), env.judge)


@experiment_option
@argument(
    "--name", default=SCALED_ASSESSMENT, help="the assessment (default: %(default)s)"
)
@output_option
def align_judge(env: Environment, experiment: str, name: str) -> DataFrame:
    """Calibrate the judge's scores against human scores and store the mapping."""
    return alignment.align_judge(
        env.lake, env.log("traces"), env.assessments(), experiment, name
    )


@argument(
    "--generations",
    type=int,
    default=3,
    help="how often to improve on the best so far (default: %(default)s)",
)
@output_option
def tune_judge(env: Environment, generations: int) -> DataFrame:
    """Tune the judge's 1-to-5 rubric against human scores. Later runs of the judge command use the best rubric."""
    return alignment.tune_rubric(
        env.log("traces"),
        env.assessments(),
        env.judge,
        env.rubric(),
        generations=generations,
    )


@argument("model", choices=["embedder", "reranker", "judge-correction", "tone-scorer"])
@argument("path", help="where to save the model; it must not exist yet")
@argument(
    "--holdout-from",
    type=date.fromisoformat,
    help="test on traces from this UTC date on (default: 14 days ago)",
)
@experiment_option
def train(
    env: Environment, model: str, path: str, holdout_from: date | None, experiment: str
) -> DataFrame | None:
    """Fit and save a model. Models trained on ratings are evaluated on the holdout set."""
    if model == "embedder":
        training.train_embedder(env.index().chunks, path)
        return None
    cutoff = datetime.combine(
        holdout_from or datetime.now(UTC).date() - _DEFAULT_HOLDOUT_PERIOD, time(), UTC
    )
    traces_df = env.log("traces")
    assessments_df = env.assessments()
    if model == "reranker":
        return training.compute_ranking_metrics(
            training.train_reranker(
                traces_df, assessments_df, env.index().chunks, cutoff, path
            )
        )
    if model == "tone-scorer":
        return training.compute_ranking_metrics(
            training.train_tone_scorer(traces_df, assessments_df, cutoff, path)
        )
    judged_df = filter_by_experiment(traces_df, experiment)
    return training.compute_correction_metrics(
        training.train_judge_correction(judged_df, assessments_df, cutoff, path)
    )


@argument(
    "--confidence",
    type=float,
    default=CONFIDENCE,
    help="the level of the intervals (default: %(default)s)",
)
@output_option
def compare_runs(env: Environment, confidence: float) -> DataFrame:
    """Store confidence intervals for each evaluation run's metrics and for their change from the previous run."""
    return log_run_intervals(env.lake, env.log("traces"), env.assessments(), confidence)


@argument(
    "--rounds",
    type=int,
    default=EM_ITERATIONS,
    help="how often the estimates are refined (default: %(default)s)",
)
@argument(
    "--table",
    choices=ConsensusResult._fields,
    default="verdicts",
    help="which of the stored tables to return",
)
@output_option
def consensus(env: Environment, rounds: int, table: str) -> DataFrame:
    """Aggregate all ratings into one consensus verdict per item and estimate each rater's error rates."""
    return getattr(store_consensus(env.lake, env.assessments(), rounds), table)


COMMANDS = (
    *(log_requests, store_traces, log_runs, compare_runs),
    *(judge, judge_efficiency, align_judge, tune_judge, consensus, train),
)
