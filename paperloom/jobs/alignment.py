"""Align a 1-to-5 LLM judge with human ratings by calibrating its scores or tuning its rubric."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.functions.scoring import render_template, read_score
from paperloom.functions.text import distinct_terms
from paperloom.jobs.judging import extract_judge_examples
from paperloom.jobs.model_client import ModelClient
from paperloom.models import prompts
from paperloom.models.linear import select_predictive_terms
from paperloom.operators.feedback import (
    RATING_SCALE,
    SCALED_ASSESSMENT,
    get_scale_ratings,
    build_score_mapping,
)
from paperloom.operators.joins import union_all
from paperloom.operators.traces import filter_by_experiment
from paperloom.session import materialize
from paperloom.sources.lake import Lake
from paperloom.sources.layers import KeyedTable

# Proposes candidate templates from the current best template and its results (``answer``, ``score``, ``human_score``).
Proposer = Callable[[str, DataFrame], Sequence[str]]

_HINTS_PER_GENERATION = 3
_HINT_MIN_Z_SCORE = 3.0
_HOLDOUT_MODULUS = 4
_TRIALS_SCHEMA = """generation int, candidate int, instructions string, examples bigint, scored bigint,
    agreement double, rmse double, held_out_rmse double, chosen boolean"""


def score_mapping_table(lake: Lake, name: str = SCALED_ASSESSMENT) -> KeyedTable:
    """Return the table mapping judge scores to human-aligned scores; see ``operators.feedback.apply_score_mapping``."""
    schema = "judge_score int, pairs bigint, human_counts array<bigint>, aligned_score double"
    return KeyedTable(
        lake.spark, lake.path("score_mappings", name), schema, ["judge_score"]
    )


def align_judge(
    lake: Lake,
    traces: DataFrame,
    assessments: DataFrame,
    experiment: str,
    name: str = SCALED_ASSESSMENT,
) -> DataFrame:
    """Compute, store and return a score mapping from an experiment's traces that have both judge and human ratings."""
    ratings = get_scale_ratings(assessments, name).join(
        filter_by_experiment(traces, experiment), "trace_id", "left_semi"
    )
    table = score_mapping_table(lake, name)
    table.replace(build_score_mapping(ratings))
    return table.read()


def rubric_trials_table(lake: Lake, name: str = SCALED_ASSESSMENT) -> KeyedTable:
    """Return the table of candidate templates and their metrics from the judge's latest tuning run."""
    return KeyedTable(
        lake.spark,
        lake.path("rubric_trials", name),
        _TRIALS_SCHEMA,
        ["generation", "candidate"],
    )


def load_tuned_rubric(lake: Lake, name: str = SCALED_ASSESSMENT) -> str | None:
    """Return the template chosen by the latest tuning run, or None if there is none."""
    chosen = rubric_trials_table(lake, name).read().filter("chosen").first()
    return chosen["instructions"] if chosen else None


def propose_hints(template: str, results: DataFrame) -> list[str]:
    """Propose templates that each append one hint, correcting the judge's overall bias or its bias on a term."""
    residual = (F.col("human_score") - F.col("score")).alias("target")
    residuals = results.filter(F.col("score").isNotNull()).select(
        distinct_terms("answer").alias("terms"), residual
    )
    hints = [
        (
            prompts.LENIENT_HINT
            if (residuals.agg(F.avg("target")).first()[0] or 0) > 0
            else prompts.STRICTER_HINT
        )
    ]
    ranked_terms = (
        select_predictive_terms(residuals, _HINT_MIN_Z_SCORE)
        .orderBy(F.abs("z_score").desc(), "term")
        .select("term", "z_score")
    )
    for term, z_score in ranked_terms.head(_HINTS_PER_GENERATION):
        hints.append(
            (prompts.RAISE_HINT if z_score > 0 else prompts.LOWER_HINT).format(term)
        )
    return [f"{template} {hint}" for hint in hints]


def tune_rubric(
    traces: DataFrame,
    assessments: DataFrame,
    judge: ModelClient,
    template: str = prompts.RUBRIC_TEMPLATE,
    name: str = SCALED_ASSESSMENT,
    proposer: Proposer = propose_hints,
    generations: int = 3,
) -> DataFrame:
    """Tune ``template`` by hill climbing, then store and return one row per evaluated template.

    The judge scores all human-rated traces with every candidate. The candidate with the lowest RMSE seeds the next
    generation until none improves on it, and the best is marked ``chosen``. A quarter of the traces is held out
    from hints, ``rmse`` and selection, so ``held_out_rmse`` measures how well tuning generalizes to unseen answers.
    """
    human_ratings = (
        get_scale_ratings(assessments, name).select("trace_id", "human_score").dropna()
    )
    human_ratings = human_ratings.withColumn(
        "held_out", F.xxhash64("trace_id") % _HOLDOUT_MODULUS == 0
    )
    examples = materialize(
        extract_judge_examples(traces).join(human_ratings, "trace_id")
    )
    trials, candidates, best = [], [template], None
    for generation in range(generations + 1):
        results = _score_candidates(examples, candidates, judge)
        trials.append(
            materialize(
                _summarise_trials(results, candidates).withColumn(
                    "generation", F.lit(generation)
                )
            )
        )
        generation_best = (
            trials[-1].dropna(subset=["rmse"]).orderBy("rmse", "candidate").first()
        )
        if generation_best is None or (
            best and generation_best["rmse"] >= best["rmse"]
        ):
            break
        best = generation_best
        if generation < generations:
            train_results = results.filter(
                (F.col("candidate") == best["candidate"]) & ~F.col("held_out")
            )
            candidates = list(proposer(best["instructions"], train_results))
        if not candidates:
            break
    is_best = (
        (F.col("generation") == best["generation"])
        & (F.col("candidate") == best["candidate"])
        if best
        else False
    )
    table = rubric_trials_table(judge.lake, name)
    table.replace(union_all(trials).withColumn("chosen", F.lit(is_best)))
    return table.read()


def _score_candidates(
    examples: DataFrame, templates: Sequence[str], judge: ModelClient
) -> DataFrame:
    rendered_prompts = [
        render_template(template, inputs=F.col("inputs"), outputs=F.col("answer"))
        for template in templates
    ]
    passthrough_columns = "answer", "human_score", "held_out"
    requests = examples.select(
        *passthrough_columns,
        F.posexplode(F.array(*rendered_prompts)).alias("candidate", "prompt"),
    )
    scored = judge.complete(requests).withColumn("score", read_score("reply"))
    return materialize(scored.select("candidate", *passthrough_columns, "score"))


def _summarise_trials(results: DataFrame, templates: Sequence[str]) -> DataFrame:
    # Treat a missing or invalid reply as the maximum error; otherwise a template could win by producing no scores.
    error = F.coalesce(
        F.col("score") - F.col("human_score"),
        F.lit(max(RATING_SCALE) - min(RATING_SCALE)),
    )
    return results.groupBy("candidate").agg(
        F.lit(list(templates))[F.col("candidate")].alias("instructions"),
        F.count("*").alias("examples"),
        F.count("score").alias("scored"),
        F.avg((error == 0).cast("int")).alias("agreement"),
        F.sqrt(F.avg(F.when(~F.col("held_out"), error * error))).alias("rmse"),
        F.sqrt(F.avg(F.when(F.col("held_out"), error * error))).alias("held_out_rmse"),
    )
