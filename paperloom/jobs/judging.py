"""LLM-as-a-judge evaluation of recorded traces."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.functions.aggregates import collect_in_order
from paperloom.functions.scoring import (
    render_template,
    parse_choice_index,
    read_score,
    read_verdict,
)
from paperloom.functions.text import first_text, strip
from paperloom.jobs.model_client import ModelClient
from paperloom.jobs.tables import ASSESSMENTS, UNUSABLE_REPLIES
from paperloom.models.prompts import (
    EFFICIENCY_TEMPLATE,
    GUIDELINE_TEMPLATE,
    OVERALL_EFFICIENCY_TEMPLATE,
    RUBRIC_TEMPLATE,
    Guideline,
)
from paperloom.operators.conversations import message
from paperloom.operators.feedback import (
    SCALED_ASSESSMENT,
    to_judge_assessments,
    filter_valid_verdicts,
)
from paperloom.operators.spans import RATINGS
from paperloom.operators.trace_pages import PAGE_CHARACTERS, paginate_traces
from paperloom.session import materialize


def extract_judge_examples(traces: DataFrame) -> DataFrame:
    """Extract each trace's ``inputs`` and its first output text as ``answer``, dropping traces without an answer."""
    examples = traces.select(
        "trace_id", "inputs", first_text(F.col("outputs")).alias("answer")
    )
    return examples.filter(F.col("answer").isNotNull())


def build_guideline_prompts(
    examples: DataFrame, guidelines: Sequence[Guideline]
) -> DataFrame:
    """Build a judge ``prompt`` for each combination of example (``inputs``, ``answer``) and ``guideline``."""
    rules = [
        F.struct(F.lit(name).alias("guideline"), F.lit(rule).alias("rule"))
        for name, rule in guidelines
    ]
    prompt = render_template(
        GUIDELINE_TEMPLATE,
        rule=F.col("rule"),
        inputs=F.col("inputs"),
        outputs=F.col("answer"),
    )
    return (
        examples.select("*", F.inline(F.array(*rules)))
        .withColumn("prompt", prompt)
        .drop("rule")
    )


def judge_guidelines(
    traces: DataFrame,
    assessments: DataFrame,
    guidelines: Sequence[Guideline],
    judge: ModelClient,
) -> DataFrame:
    """Evaluate each answer against every guideline, skipping pairs with a judge verdict in ``assessments``."""
    existing_verdicts = filter_valid_verdicts(
        assessments, [name for name, _ in guidelines]
    )
    judged = existing_verdicts.groupBy("trace_id").agg(
        F.collect_set("name").alias("judged")
    )
    prompts = build_guideline_prompts(
        extract_judge_examples(traces).join(judged, "trace_id", "left"), guidelines
    )
    pending_prompts = prompts.filter(
        ~F.array_contains("judged", F.col("guideline")).eqNullSafe(True)
    )
    replies = judge.complete(pending_prompts.select("trace_id", "guideline", "prompt"))
    verdicts = materialize(replies.withColumn("passed", read_verdict("reply")))
    _record(
        verdicts.withColumnsRenamed({"guideline": "name", "passed": "value"}), judge
    )
    return verdicts.drop("error")


def judge_rubric(
    traces: DataFrame,
    judge: ModelClient,
    template: str = RUBRIC_TEMPLATE,
    name: str = SCALED_ASSESSMENT,
) -> DataFrame:
    """Score each answer from 1 to 5 using a prompt template with ``inputs`` and ``outputs`` placeholders."""
    prompt = render_template(template, inputs=F.col("inputs"), outputs=F.col("answer"))
    replies = judge.complete(
        extract_judge_examples(traces).select("trace_id", prompt.alias("prompt"))
    )
    scores = materialize(replies.withColumn("score", read_score("reply")))
    _record(scores.withColumns({"name": F.lit(name), "value": F.col("score")}), judge)
    return scores.drop("error")


def _record(verdicts: DataFrame, judge: ModelClient) -> None:
    """Append valid verdicts as assessments and quarantine the remaining replies for manual review."""
    keys = ["trace_id", "name", "source_id"]
    is_valid = F.col("value").isNotNull()
    judge.lake.table(ASSESSMENTS).append_new(
        to_judge_assessments(verdicts.filter(is_valid), judge.model.name), keys
    )
    invalid_replies = verdicts.filter(~is_valid).withColumn(
        "source_id", F.lit(judge.model.name)
    )
    judge.lake.table(UNUSABLE_REPLIES).append_new(invalid_replies, keys)


def judge_efficiency(
    spans: DataFrame,
    judge: ModelClient,
    max_page_chars: int = PAGE_CHARACTERS,
    findings_at_once: int = 100,
) -> DataFrame:
    """Rate each trace for wasted work and missed caching, and include the judge's ``findings``.

    Long traces are judged page by page. The judge then merges the findings in a tree reduction, ``findings_at_once``
    at a time, until one verdict remains. A trace's rating is null if any part of it could not be rated.
    """
    if findings_at_once < 2:
        raise ValueError("at least two findings must be read at once")
    pages = paginate_traces(spans, max_page_chars)
    prompts = pages.withColumn(
        "prompt", render_template(EFFICIENCY_TEMPLATE, spans=F.col("text"))
    ).drop("text")
    reply_parts = F.split(strip("reply"), "\n", 2)
    rating = F.get(
        F.lit(list(RATINGS)), parse_choice_index(reply_parts[0], RATINGS)
    ).alias("rating")
    findings = F.get(reply_parts, 1).alias("findings")
    counters = {
        "pages": F.lit(1).cast("bigint"),
        "rated_pages": rating.isNotNull().cast("bigint"),
    }
    metrics = "spans", "repeated_calls", *counters
    partials = materialize(
        judge.complete(prompts)
        .withColumns(counters)
        .select("trace_id", "page", *metrics, "reply")
    )

    lines = F.array_join(
        collect_in_order(F.to_json(F.struct(rating, findings, *metrics[:2])), "page"),
        "\n",
    )
    can_merge = (F.count("*") > 1) & (F.count(rating) == F.count("*"))
    request = F.when(
        can_merge,
        F.array(
            message(
                "user", render_template(OVERALL_EFFICIENCY_TEMPLATE, findings=lines)
            )
        ),
    )
    single_reply = F.when(F.count("*") == 1, F.max("reply"))
    sums = [F.sum(name).alias(name) for name in metrics]
    max_page = partials.agg(F.max("page")).first()[0]
    while max_page:
        grouped = partials.groupBy(
            "trace_id", F.floor(F.col("page") / findings_at_once).alias("page")
        )
        replies = judge.chat(
            grouped.agg(*sums, request.alias("ask"), single_reply.alias("alone")),
            F.col("ask"),
        )
        partials = replies.select(
            "trace_id", "page", *metrics, F.coalesce("alone", "reply").alias("reply")
        )
        max_page //= findings_at_once
    return partials.select("trace_id", *metrics, rating, findings)
