"""Tests for LLM judges and evaluation runs. All questions, answers and judge replies are synthetic."""

from statistics import mean

import pytest
from pyspark.sql import functions as F

from paperloom.jobs import alignment, evaluation, judging, tables
from paperloom.jobs.model_client import ModelClient
from paperloom.models import prompts
from paperloom.models.chat import FunctionModel
from paperloom.operators.feedback import apply_score_mapping, compute_judge_agreement
from paperloom.plans.evaluation import evaluate_examples, guideline_judge, rubric_judge
from paperloom.sources.dataset import Dataset
from paperloom.sources.files import read_questions
from tests.comparing import assert_same_rows, rows, run_sql, values
from tests.datasets import NOON, make_df

EXAMPLES_SQL = "SELECT *, coalesce(inputs, '') AS said, outputs[1].text AS answer FROM traces WHERE answer IS NOT NULL"


def create_ratings_df(spark, *pairs):
    """Create an assessments DataFrame with one trace per (judge rating, human rating) pair."""
    ratings = [
        (f"t{n}", source, value)
        for n, pair in enumerate(pairs)
        for source, value in zip(("LLM_JUDGE", "HUMAN"), pair)
    ]
    defaults = {"name": "escalation_quality", "created_at": NOON}
    columns = ("assessment_id", "trace_id", "source_type", "value")
    return make_df(
        spark,
        "assessments",
        [
            defaults | dict(zip(columns, (n, *rating)))
            for n, rating in enumerate(ratings)
        ],
    )


def test_guideline_judge_scores_all_unjudged_examples(spark, sample):
    guidelines = dict(
        [prompts.POLITE_TONE, prompts.HOOK_IN_POST, prompts.ESCALATION_HANDLING]
    )
    query = f"""
        FROM (SELECT trace_id, said, answer, unnest({list(guidelines)}) AS name FROM ({EXAMPLES_SQL}))
        ANTI JOIN (FROM assessments WHERE source_type = 'LLM_JUDGE' AND value IN (0, 1)) USING (trace_id, name)"""
    unjudged = {(row["trace_id"], row["name"]): row for row in run_sql(query, sample)}
    verdicts = rows(guideline_judge(spark, sample))
    for row in verdicts:
        example = unjudged.pop((row["trace_id"], row["guideline"]))
        assert all(
            part in row["prompt"]
            for part in (
                guidelines[row["guideline"]],
                example["said"],
                example["answer"],
            )
        )
        assert row["passed"] is {
            '{"result": "yes"}': True,
            '{"result": "no"}': False,
        }.get(row["reply"])
    assert not unjudged and {row["passed"] for row in verdicts} == {True, False, None}


def test_rubric_judge_renders_prompts_and_parses_scores(spark, sample):
    examples = run_sql(f"{EXAMPLES_SQL} AND experiment_name = 'judge_review'", sample)
    scores = rows(rubric_judge(spark, sample))
    assert sorted((row["trace_id"], row["prompt"]) for row in scores) == sorted(
        (
            row["trace_id"],
            f"Message: {row['said']} Response: {row['answer']} Rate the handling from 1 to 5.",
        )
        for row in examples
    )
    assert all(
        row["score"] == (int(row["reply"]) if row["reply"].isdigit() else None)
        for row in scores
    )
    assert {None, 3, 4} <= {row["score"] for row in scores}


def test_verdicts_and_unusable_replies_are_recorded_once(spark, lake):
    traces = make_df(
        spark,
        "traces",
        [{"trace_id": text, "outputs": [{"text": text}]} for text in (" 4", "good")],
    )
    echo_client = ModelClient(
        lake, FunctionModel("parrot", lambda messages: messages[0]["content"])
    )
    for _ in range(2):
        judging.judge_rubric(traces, echo_client, template="{{ outputs }}")
    assessments = lake.table(tables.ASSESSMENTS).read()
    assert values(assessments, "name", "source_type", "source_id", "value") == [
        ("escalation_quality", "LLM_JUDGE", "parrot", 4)
    ]
    assert values(lake.table(tables.UNUSABLE_REPLIES).read(), "reply") == ["good"]


def test_evaluation_tolerates_judge_failures_and_can_be_rerun(spark, lake, tmp_path):
    def judge(messages):
        assert "crash" not in messages[0]["content"]
        return '{"result": "%s"}' % (
            "yes" if "kind" in messages[0]["content"] else "no"
        )

    (tmp_path / "questions.txt").write_text("kind\nkind\n\ncurt\ncrash\n")
    scorers = [
        evaluation.rule_scorer("short", lambda answer: F.length(answer) < 5),
        evaluation.guideline_scorer(
            [prompts.POLITE_TONE], ModelClient(lake, FunctionModel("judge", judge))
        ),
    ]
    examples = read_questions(spark, str(tmp_path))
    for commit in ("earlier", "local"):
        scores = evaluation.evaluate(
            lake,
            examples,
            lambda df: df.withColumn("answer", F.col("question")),
            scorers,
            git_sha=commit,
        )
    assert (
        scores.count() == 8
        and lake.table(tables.EVALUATION_ANSWERS).read().count() == 3
    )
    assert values(
        evaluation.metrics_table(lake).read(),
        "run_id",
        "git_sha",
        "scorer",
        "examples",
        "scored",
        "mean_score",
    ) == [
        ("local", "local", "polite_tone", 4, 3, pytest.approx(2 / 3)),
        ("local", "local", "short", 4, 4, 0.75),
    ]


def test_all_scorers_run_on_examples_with_and_without_outputs(spark, sample):
    outputs_by_trace = dict(
        row.values()
        for row in run_sql("SELECT trace_id, outputs[1].text FROM traces", sample)
    )
    scores = rows(evaluate_examples(spark, sample))
    reference_scorers = {
        "word_count_check": lambda row: int(
            len((row["prediction"] or row["given_output"]).split()) < 350
        ),
        "escalation_handling": lambda row: {
            '{"result": "yes"}': 1,
            '{"result": "no"}': 0,
        }.get(row["reply"]),
        "escalation_quality": lambda row: (
            int(row["reply"]) if row["reply"].isdigit() else None
        ),
    }
    assert len(scores) == 3 * len(outputs_by_trace)
    for scorer, expected_score in reference_scorers.items():
        scorer_rows = [row for row in scores if row["scorer"] == scorer]
        assert {
            row["trace_id"]: row["given_output"] for row in scorer_rows
        } == outputs_by_trace
        assert all(
            (row["prediction"] is None) != (row["given_output"] is None)
            for row in scorer_rows
        )
        assert all(row["score"] == expected_score(row) for row in scorer_rows)
        assert {row["reply"] is None for row in scorer_rows} == {
            scorer == "word_count_check"
        }
        valid_scores = [row["score"] for row in scorer_rows if row["score"] is not None]
        assert len(set(valid_scores)) > 1 and scorer_rows[0][
            "mean_score"
        ] == pytest.approx(mean(valid_scores))


def test_incremental_logging_includes_earlier_traces_and_updates_only_affected_runs(
    spark, lake
):
    def log_traces(*trace_ids):
        records = [
            {"trace_id": trace_id, "metadata": [("run_id", trace_id[0])]}
            for trace_id in trace_ids
        ]
        return evaluation.log_recorded_runs(
            lake, make_df(spark, "traces", records), create_ratings_df(spark)
        )

    log_traces("a1", "b1")
    assert set(values(log_traces("b2"), "run_id", "examples")) == {("a", 1), ("b", 2)}
    assert set(
        values(evaluation.metrics_table(lake).read_touched("run_id"), "run_id")
    ) == {"b"}


def test_log_recorded_runs_is_idempotent(spark, sample, lake):
    dataset = Dataset(spark, sample)
    first, second = (
        rows(
            evaluation.log_recorded_runs(
                lake, dataset.read("traces"), dataset.read("assessments")
            )
        )
        for _ in range(2)
    )
    assert_same_rows(second, first)


def test_stored_score_mapping_aligns_new_scores(spark, lake):
    traces = make_df(
        spark,
        "traces",
        [{"trace_id": f"t{n}", "experiment_name": "trial"} for n in range(2)],
    )
    alignment.align_judge(
        lake, traces, create_ratings_df(spark, (5, 4), (5, 3), (5, 1)), "trial"
    )
    new_scores = make_df(
        spark, "judge_score int", [{"judge_score": score} for score in (2, 5, None)]
    )
    aligned = apply_score_mapping(
        new_scores, alignment.score_mapping_table(lake).read()
    )
    assert values(aligned, "judge_score", "aligned_score") == [
        (2, 2.0),
        (5, 3.5),
        (None, None),
    ]


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(1, 1), (2, 2), (2, 1), (2, 2)], (4, 0.75, 0.25, 0.5)),
        ([(3, 3)] * 3, (3, 1.0, 0.0, None)),
    ],
)
def test_judge_agreement_matches_known_values(spark, pairs, expected):
    assert values(
        compute_judge_agreement(create_ratings_df(spark, *pairs)),
        "pairs",
        "agreement",
        "bias",
        "kappa",
    ) == [expected]
