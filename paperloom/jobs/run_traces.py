"""Record the library's own agent runs as spans and traces, so that reports for served agents also work on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.jobs.agent import FAILED, AgentLoop
from paperloom.jobs.tables import RUN_SPANS, RUN_TRACES
from paperloom.operators.conversations import FUNCTION_OUTPUT, extract_trace_attributes
from paperloom.session import run_concurrently
from paperloom.sources.lake import Lake

LOOP_SPAN = "call_and_run_tools"
MODEL_SPAN = "call_llm"
TOOL_SPAN = "execute_tool"
RUN_EXPERIMENT = "agent_runs"

# A span ID packs the step number into the high bits and the tool call's index within the step into this many low bits.
_CALL_INDEX_BITS = 32


def store_run_traces(
    lake: Lake, loop: AgentLoop, run_name: str, requests: DataFrame | None = None
) -> None:
    """Store one trace per request of a finished run, with a span for the loop and for each model and tool call.

    The ``run_name`` partition is overwritten, so resuming a run does not create duplicates. ``requests`` holds rows
    of the request table, which supply the trace tags and metadata.
    """
    trace_id = F.concat(F.lit(f"{run_name}:"), "request_id")
    spans, traces = (
        df.withColumn("trace_id", trace_id)
        for df in (_build_spans(loop), _traces(loop, requests))
    )
    run_concurrently(
        lake.spark,
        lambda: lake.table(RUN_SPANS).replace_partition(spans, run_name),
        lambda: lake.table(RUN_TRACES).replace_partition(traces, run_name),
    )


def _build_spans(loop: AgentLoop) -> DataFrame:
    """Build a root span for each request and a child span for each model and tool call.

    A call span starts when its step starts. It uses the duration measured by the agent, falling back to the
    duration of the whole step across all requests.
    """
    entries, (step_starts, step_ends) = F.col("entries"), map(
        F.lit, map(list, zip(*loop.step_times))
    )

    def build_span(
        span_type: str, name: str, entry: Column, **overrides: Column
    ) -> Column:
        step = overrides.get("step", entry["step"])
        fields = {
            "span_id": F.shiftleft(step.cast("bigint"), _CALL_INDEX_BITS)
            + F.when(step > 0, entry["position"]).otherwise(0),
            "parent_id": F.when(step > 0, F.lit(0).cast("bigint")),
            "name": F.lit(name),
            "span_type": F.lit(span_type),
            "step": step,
            "start_ts": F.timestamp_millis(step_starts[step]),
            "duration_ms": F.coalesce(
                F.when(step > 0, entry["duration_ms"]),
                step_ends[entry["step"]] - step_starts[step],
            ),
            "status": F.when(overrides.pop("failed"), "ERROR").otherwise("OK"),
            **dict.fromkeys(
                ("inputs", "outputs", "tool_name"), F.lit(None).cast("string")
            ),
            "messages_sent": F.lit(None).cast("int"),
        }
        return F.struct(
            *[value.alias(field) for field, value in (fields | overrides).items()]
        )

    def get_step_items(step: Column | int) -> Column:
        return F.filter(entries, lambda entry: entry["step"] == step)["item"]

    def build_call_span(entry: Column, index: Column) -> Column:
        tool_call = get_step_items(entry["step"] - 1)[entry["position"]]
        step_items = get_step_items(entry["step"])
        has_failed = entry["state"] == FAILED
        tool_span = build_span(
            *("TOOL", TOOL_SPAN, entry),
            failed=entry["is_error"],
            inputs=F.to_json(
                F.struct(
                    tool_call["name"].alias("tool_name"),
                    tool_call["arguments"].alias("arguments"),
                )
            ),
            outputs=F.to_json(F.struct(entry["item"]["content"].alias("output"))),
            tool_name=entry["item"]["name"],
        )
        model_span = build_span(
            *("LLM", MODEL_SPAN, entry),
            failed=has_failed,
            inputs=F.to_json(F.slice(entries["item"], 1, index)),
            outputs=F.when(~has_failed, F.to_json(step_items)),
            messages_sent=index,
        )
        is_tool = entry["item"]["type"] == FUNCTION_OUTPUT
        return (
            F.when(entry["step"] == 0, None)
            .when(is_tool, tool_span)
            .when(entry["position"] == 0, model_span)
        )

    last_entry = F.element_at(entries, -1)
    root_fields = {
        "inputs": F.to_json(get_step_items(0)),
        "outputs": F.when(last_entry["step"] > 0, F.to_json(last_entry["item"])),
    }
    root_span = build_span(
        "CHAIN",
        LOOP_SPAN,
        last_entry,
        step=F.lit(0),
        failed=last_entry["state"] == FAILED,
        **root_fields,
    )
    item = F.struct("type", "role", "content", "call_id", "name", "arguments").alias(
        "item"
    )
    # A history is one input row plus a bounded number of steps, so it is safe to collect into a single row.
    sorted_entries = F.sort_array(
        F.collect_list(
            F.struct("step", "position", item, "state", "is_error", "duration_ms")
        )
    )
    histories = (
        loop.history().groupBy("request_id").agg(sorted_entries.alias("entries"))
    )
    return histories.select(
        "request_id",
        F.inline(
            F.array_prepend(
                F.array_compact(F.transform(entries, build_call_span)), root_span
            )
        ),
    )


def _traces(loop: AgentLoop, requests: DataFrame | None) -> DataFrame:
    user_messages = loop.history().filter(
        (F.col("step") == 0) & (F.col("role") == "user")
    )
    questions = user_messages.groupBy("request_id").agg(
        F.max_by("content", "position").alias("inputs")
    )
    trace_cols = {
        "experiment_name": F.lit(RUN_EXPERIMENT),
        "request_time": F.timestamp_millis(F.lit(loop.step_times[0][0])),
        "outputs": F.when(
            F.col("answer").isNotNull(),
            F.array(F.struct(F.col("answer").alias("text"))),
        ),
    }
    traces = (
        loop.outcomes().join(questions, "request_id", "left").withColumns(trace_cols)
    )
    if requests is None:
        return traces.withColumns(
            dict.fromkeys(("tags", "metadata", "client_request_id"), F.lit(None))
        )

    def collect_attributes(kind: str) -> Column:
        entry = F.when(F.col("kind") == kind, F.struct("name", "value"))
        return F.map_from_entries(F.sort_array(F.collect_list(entry)))

    client_id = collect_attributes("field")["client_request_id"].alias(
        "client_request_id"
    )
    attribute_cols = (
        collect_attributes("tag").alias("tags"),
        collect_attributes("metadata").alias("metadata"),
        client_id,
    )
    return traces.join(
        extract_trace_attributes(requests).groupBy("request_id").agg(*attribute_cols),
        "request_id",
        "left",
    )
