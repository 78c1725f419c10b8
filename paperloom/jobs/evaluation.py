"""Evaluation runs: generate predictions for examples without an output, score all answers and log the metrics."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.scoring import (
    render_template,
    read_score,
    read_verdict,
    under_word_limit,
)
from paperloom.functions.text import fingerprint
from paperloom.jobs.agent import ChatAgent
from paperloom.jobs.assistant import ask_agent
from paperloom.jobs.judging import build_guideline_prompts
from paperloom.jobs.model_client import ModelClient
from paperloom.jobs.tables import (
    EVALUATION_ANSWERS,
    EVALUATION_SCORES,
    EVALUATION_SETUPS,
)
from paperloom.models.prompts import (
    ESCALATION_HANDLING,
    HOOK_IN_POST,
    POLITE_TONE,
    RUBRIC_TEMPLATE,
    SYSTEM_PROMPT,
    Guideline,
)
from paperloom.operators.feedback import SCALED_ASSESSMENT
from paperloom.operators.intervals import CONFIDENCE
from paperloom.operators.joins import lookup, union_all
from paperloom.operators.runs import (
    WORD_COUNT_SCORER,
    get_recorded_scores,
    run_intervals,
    run_metrics,
)
from paperloom.session import materialize
from paperloom.sources.files import read_questions
from paperloom.sources.lake import Lake
from paperloom.sources.layers import KeyedTable

# Adds an ``answer`` to each distinct ``question``.
Predictor = Callable[[DataFrame], DataFrame]

# Maps rows of ``answer_key``, ``question`` and ``answer`` to rows of ``answer_key``, ``scorer``, ``reply`` and an
# integer ``score``, which is null if the judge call failed or its reply cannot be parsed.
Scorer = Callable[[DataFrame], DataFrame]


def _scores(df: DataFrame, scorer: Column, score: Column) -> DataFrame:
    return df.select(
        "answer_key", scorer.alias("scorer"), "reply", score.cast("int").alias("score")
    )


def rule_scorer(name: str, rule: Callable[[Column], Column]) -> Scorer:
    """Create a scorer that evaluates an expression on the answer column. True is cast to 1."""
    null_reply = F.lit(None).cast("string")
    return lambda answers: _scores(
        answers.withColumn("reply", null_reply), F.lit(name), rule(F.col("answer"))
    )


def guideline_scorer(guidelines: Sequence[Guideline], judge: ModelClient) -> Scorer:
    """Create a scorer that returns 1 or 0 for each guideline, based on the judge's verdict."""

    def score(answers: DataFrame) -> DataFrame:
        prompts = build_guideline_prompts(
            answers.withColumn("inputs", F.col("question")), guidelines
        )
        replies = judge.complete(prompts.select("answer_key", "guideline", "prompt"))
        return _scores(replies, F.col("guideline"), read_verdict("reply"))

    return score


def rubric_scorer(
    judge: ModelClient, template: str = RUBRIC_TEMPLATE, name: str = SCALED_ASSESSMENT
) -> Scorer:
    """Create a 1-to-5 judge scorer from a prompt template with ``inputs`` and ``outputs`` placeholders."""

    def score(answers: DataFrame) -> DataFrame:
        prompt = render_template(
            template, inputs=F.col("question"), outputs=F.col("answer")
        ).alias("prompt")
        return _scores(
            judge.complete(answers.select("answer_key", prompt)),
            F.lit(name),
            read_score("reply"),
        )

    return score


def escalation_scorers(
    judge: ModelClient, rubric: str = RUBRIC_TEMPLATE
) -> list[Scorer]:
    """Return the scorers for support replies: length, and whether and how well the reply escalates."""
    length_scorer = rule_scorer(WORD_COUNT_SCORER, under_word_limit)
    return [
        length_scorer,
        guideline_scorer([ESCALATION_HANDLING], judge),
        rubric_scorer(judge, rubric),
    ]


def agent_predictor(
    agent: ChatAgent, system_prompt: str = SYSTEM_PROMPT, run_id: str = "local"
) -> Predictor:
    """Create a predictor backed by the agent. Failed model calls yield an empty answer."""
    return lambda questions: ask_agent(questions, agent, system_prompt, run_id).fillna(
        "", subset=["answer"]
    )


def standard_scorers(judge: ModelClient) -> list[Scorer]:
    """Return the scorers run for every release: length, tone and opening hook."""
    return [
        rule_scorer(WORD_COUNT_SCORER, under_word_limit),
        guideline_scorer([POLITE_TONE, HOOK_IN_POST], judge),
    ]


def metrics_table(lake: Lake) -> KeyedTable:
    """Return the run metrics table. Logging a run again replaces all its rows, regardless of ``git_sha``."""
    schema = "run_id string, git_sha string, scorer string, examples bigint, scored bigint, mean_score double"
    return KeyedTable(lake.spark, lake.path("run_metrics"), schema, ["run_id"])


def trace_scores_table(lake: Lake) -> KeyedTable:
    """Return the table of scores for recorded evaluation traces, keyed by trace and scorer."""
    schema = "run_id string, git_sha string, trace_id string, scorer string, score int"
    return KeyedTable(
        lake.spark, lake.path("trace_scores"), schema, ["trace_id", "scorer"]
    )


def evaluate(
    lake: Lake,
    examples: DataFrame,
    predict: Predictor,
    scorers: Sequence[Scorer],
    run_id: str = "local",
    git_sha: str = "local",
) -> DataFrame:
    """Run an evaluation and return its stored scores, one row per example and scorer.

    Examples have a ``question`` and optionally an ``example_id`` and a ``given_output``. Only those without an output
    get a ``prediction``, which is persisted before scoring. Duplicate examples are answered and scored once, but each
    counts toward the metrics.
    """
    missing = {
        name: F.lit(None).cast("string")
        for name in {"example_id", "given_output"} - set(examples.columns)
    }
    examples, has_output = (
        examples.withColumns(missing).fillna("", ["question"]),
        F.col("given_output").isNotNull(),
    )
    answers_table = lake.table(EVALUATION_ANSWERS)
    scores_table = lake.table(EVALUATION_SCORES)
    answers_table.replace_partition(
        predict(examples.filter(~has_output).select("question").distinct()), run_id
    )
    predictions = answers_table.read_partition(run_id).select(
        "question", F.col("answer").alias("prediction")
    )
    answered = materialize(
        union_all(
            [
                examples.filter(has_output),
                lookup(examples.filter(~has_output), predictions, ["question"]),
            ]
        )
        .withColumn("answer", F.coalesce("given_output", "prediction"))
        .withColumn("answer_key", fingerprint("question", "answer"))
    )
    distinct_answers = answered.select("answer_key", "question", "answer").distinct()
    answer_scores = union_all(scorer(distinct_answers) for scorer in scorers)
    scores_table.replace_partition(
        lookup(answered, answer_scores, ["answer_key"], "inner"), run_id
    )
    scores = scores_table.read_partition(run_id)
    metrics_table(lake).upsert(
        run_metrics(scores.withColumn("git_sha", F.lit(git_sha)))
    )
    return scores.drop("run_id")


def evaluate_agent(
    questions_path: str,
    agent: ChatAgent,
    judge: ModelClient,
    system_prompt: str = SYSTEM_PROMPT,
    run_id: str = "local",
    git_sha: str = "local",
) -> DataFrame:
    """Run the release check: report whether the answer to each question in a file ``passed`` each standard scorer."""
    examples = read_questions(judge.lake.spark, questions_path)
    predict = agent_predictor(agent, system_prompt, f"{run_id}-{git_sha}")
    scores = evaluate(
        judge.lake, examples, predict, standard_scorers(judge), run_id, git_sha
    )
    passed = F.col("score").cast("boolean").alias("passed")
    return scores.select(
        "question", "scorer", F.col("prediction").alias("answer"), passed
    )


def log_setup(
    lake: Lake, run_id: str, git_sha: str, setup: Mapping[str, object]
) -> None:
    """Log a run's models, prompt and data versions so that it can be reproduced and compared."""
    setup_map = F.create_map(
        [F.lit(item).cast("string") for entry in setup.items() for item in entry]
    )
    columns = {
        "git_sha": F.lit(git_sha),
        "setup": setup_map,
        "logged_at": F.current_timestamp(),
    }
    lake.table(EVALUATION_SETUPS).replace_partition(
        lake.spark.range(1).withColumns(columns), run_id
    )


def log_recorded_runs(
    lake: Lake, traces: DataFrame, assessments: DataFrame
) -> DataFrame:
    """Score the stored answers of past evaluation runs, log their metrics and return the metrics table."""
    scores = trace_scores_table(lake)
    metrics = metrics_table(lake)
    scores.upsert(get_recorded_scores(traces, assessments))
    metrics.upsert(run_metrics(scores.read_touched("run_id")))
    return metrics.read()


def log_run_intervals(
    lake: Lake,
    traces: DataFrame,
    assessments: DataFrame,
    confidence: float = CONFIDENCE,
) -> DataFrame:
    """Upsert the ``run_intervals`` of past evaluation runs by ``run_id`` and return the full table."""
    intervals = run_intervals(traces, assessments, confidence)
    table = KeyedTable(
        lake.spark,
        lake.path("run_intervals"),
        intervals.schema.toNullable().toDDL(),
        ["run_id"],
    )
    table.upsert(intervals)
    return table.read()
