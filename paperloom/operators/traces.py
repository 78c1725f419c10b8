"""Filter traces and combine them with their spans, feedback and sessions."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.scoring import WORD_LIMIT, post_format_checks
from paperloom.functions.text import first_text, has_text, concat_text_parts, word_count
from paperloom.functions.times import epoch_minute
from paperloom.operators.groups import transform_by_skew
from paperloom.operators.joins import auto_salted_lookup
from paperloom.operators.sequences import collect_ordered_list, with_preceding_max
from paperloom.operators.spans import (
    SPAN_ORDER,
    distinct_spans,
    end_micros,
    whole_traces,
)
from paperloom.session import materialize

FAILED_STATUSES = ("ERROR", "RATE_LIMITED")

# The experiment whose traces are rated by humans to validate the judges.
JUDGE_EXPERIMENT = "judge_review"


def tag(name: str) -> Column:
    """Return the value of a trace tag, or null if it is not set."""
    return F.col("tags")[name].alias(name)


def session_id() -> Column:
    return F.col("metadata")["session"].alias("session_id")


def run_id() -> Column:
    """Return the id of the trace's evaluation run, or null if it has none."""
    return F.col("metadata")["run_id"].alias("run_id")


def filter_by_experiment(traces: DataFrame, experiment: str) -> DataFrame:
    return traces.filter(F.col("experiment_name") == experiment)


def filter_by_tag(traces: DataFrame, name: str, value: str) -> DataFrame:
    """Return the identifying columns of traces whose tag ``name`` equals ``value``."""
    return traces.filter(tag(name) == value).select(
        "trace_id",
        "experiment_name",
        "request_time",
        "client_request_id",
        tag("model_version"),
        session_id(),
    )


def with_assessments(traces: DataFrame, assessments: DataFrame) -> DataFrame:
    """Return each trace's question and answer, with its assessments as three parallel arrays in creation order."""
    assessment_keys = assessments.select("trace_id")
    salt = F.xxhash64("assessment_id")
    matched = auto_salted_lookup(
        assessments, traces.select("trace_id"), assessment_keys, salt, "left_semi"
    )
    # An unsalted join leaves all rows of a trace in one partition, so rebalance before collecting them.
    matched = matched.hint("rebalance", "assessment_id")
    entry = F.struct("assessment_id", "name", "source_type")
    order_by = ["created_at", "assessment_id"]
    feedback = collect_ordered_list(
        matched, ["trace_id"], epoch_minute("created_at"), order_by, entry, "feedback"
    )
    return traces.join(feedback, "trace_id", "left").select(
        "trace_id",
        "request_time",
        "inputs",
        concat_text_parts(F.col("outputs")).alias("answer"),
        F.coalesce("feedback.assessment_id", F.array()).alias("assessment_ids"),
        F.coalesce("feedback.name", F.array()).alias("assessment_names"),
        F.coalesce("feedback.source_type", F.array()).alias("source_types"),
    )


def traces_to_examples(traces: DataFrame) -> DataFrame:
    """Convert traces to evaluation examples, using the first text part of the answer, if any, as ``given_output``."""
    given_output = first_text(F.col("outputs")).alias("given_output")
    return traces.select(
        F.col("trace_id").alias("example_id"),
        F.col("inputs").alias("question"),
        given_output,
    )


def deduplicate_and_sort_spans(spans: DataFrame) -> DataFrame:
    """Deduplicate spans, cluster them by trace and sort them. Skewed traces are split across several partitions."""

    def range_partition_and_sort(skewed_spans: DataFrame) -> DataFrame:
        order_by = ["trace_id", *SPAN_ORDER]
        return (
            skewed_spans.distinct()
            .repartitionByRange(*order_by)
            .sortWithinPartitions(*order_by)
        )

    return transform_by_skew(
        spans, ["trace_id"], whole_traces, range_partition_and_sort
    )


def assembled_traces(spans: DataFrame, traces: DataFrame) -> DataFrame:
    """Return one row per trace that has spans, with its time range, span counts, ordered span ids, commit and session.

    ``spans`` must already be deduplicated.
    """
    span_stats = spans.groupBy("trace_id").agg(
        F.min("start_ts").alias("start_ts"),
        F.timestamp_micros(F.max(end_micros())).alias("end_ts"),
        F.count("*").alias("span_count"),
        F.count_if(F.col("span_type") == "CHAIN").alias("chain_spans"),
        F.count_if(F.col("span_type") == "LLM").alias("llm_spans"),
        F.count_if(F.col("span_type") == "TOOL").alias("tool_spans"),
        F.count_if(F.col("duration_ms").isNull()).alias("open_spans"),
    )
    span_ids = collect_ordered_list(
        spans,
        ["trace_id"],
        epoch_minute("start_ts"),
        SPAN_ORDER,
        F.col("span_id"),
        "span_ids",
    )
    trace_metadata = traces.select("trace_id", tag("git_sha"), session_id())
    return span_stats.join(span_ids, "trace_id").join(
        trace_metadata, "trace_id", "left"
    )


def session_summary(traces: DataFrame, spans: DataFrame) -> DataFrame:
    """Summarize each session: requests, longest gap between them, last question, LLM and tool calls, and failed spans."""
    span_counts = (
        distinct_spans(spans, "span_type", "status")
        .groupBy("trace_id")
        .agg(
            F.count_if(F.col("span_type") == "LLM").alias("llm_calls"),
            F.count_if(F.col("span_type") == "TOOL").alias("tool_calls"),
            F.count_if(F.col("status").isin(*FAILED_STATUSES)).alias("failed_spans"),
        )
    )
    sum_exprs = [
        F.coalesce(F.sum(column), F.lit(0)).alias(column)
        for column in span_counts.drop("trace_id").columns
    ]
    stats_by_timestamp = (
        traces.select("trace_id", "request_time", "inputs", session_id())
        .filter(F.col("session_id") != "")
        .join(span_counts, "trace_id", "left")
        .groupBy("session_id", "request_time")
        .agg(
            F.count("*").alias("traces"),
            F.max_by("inputs", "trace_id").alias("inputs"),
            *sum_exprs,
        )
    )
    request_micros = F.unix_micros("request_time")
    timeline = with_preceding_max(
        materialize(stats_by_timestamp),
        ["session_id"],
        epoch_minute("request_time"),
        ["request_time"],
        previous=request_micros,
    )
    return timeline.groupBy("session_id").agg(
        F.sum("traces").alias("traces"),
        F.min("request_time").alias("first_request"),
        F.max("request_time").alias("last_request"),
        F.floor(F.max(request_micros - F.col("previous")) / 1000).alias(
            "longest_pause_ms"
        ),
        F.max_by("inputs", "request_time").alias("last_question"),
        *sum_exprs,
    )


def answer_lengths(traces: DataFrame, limit: int = WORD_LIMIT) -> DataFrame:
    """Count the words in the first text part of each answer and check that the count is below ``limit``."""
    word_counts = traces.select(
        "trace_id", word_count(first_text(F.col("outputs"))).alias("words")
    )
    return word_counts.withColumn("passed", F.col("words") < limit)


def post_compliance(traces: DataFrame) -> DataFrame:
    """Count, per model version, the posts that pass each format rule and those that pass all of them."""
    rules = post_format_checks("post")
    return (
        traces.filter(has_text(F.col("outputs")))
        .select(tag("model_version"), concat_text_parts(F.col("outputs")).alias("post"))
        .withColumns(rules)
        .groupBy("model_version")
        .agg(
            F.count("*").alias("posts"),
            *[F.count_if(rule).alias(rule) for rule in rules],
            F.count_if(reduce(and_, map(F.col, rules))).alias("compliant"),
        )
    )
