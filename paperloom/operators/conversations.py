"""Transformations for agent requests and their response event streams.

The logs contain duplicates. Requests are identified by ``request_id``, and events by ``request_id`` and ``seq``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.identifiers import correlation_id
from paperloom.functions.text import cited_papers, concat_text_parts, null_if_empty
from paperloom.functions.times import utc_date, utc_stamp
from paperloom.operators.groups import latest_by, top_k
from paperloom.operators.joins import lookup, union_all
from paperloom.operators.sequences import (
    collect_ordered_list,
    sequence_slices,
    with_preceding_max,
    with_preceding_sum,
)

# Response stream event types, followed by the types of completed output items.
ITEM_DONE = "response.output_item.done"
TEXT_DELTA = "response.output_text.delta"
ERROR = "error"
MESSAGE = "message"
FUNCTION_CALL = "function_call"
FUNCTION_OUTPUT = "function_call_output"


def _distinct_requests(requests: DataFrame, *columns: Column | str) -> DataFrame:
    return requests.select("request_id", *columns).distinct()


def _filter_completed_items(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_type") == ITEM_DONE)


def output_items(events: DataFrame) -> DataFrame:
    """Flatten completed output items, keeping duplicates. ``content`` concatenates an item's text parts."""
    content = concat_text_parts(F.col("item.content")).alias("content")
    return _filter_completed_items(events).select(
        "request_id",
        "seq",
        "item.type",
        "item.role",
        content,
        "item.call_id",
        "item.name",
        "item.arguments",
    )


def message(role: Column | str, content: Column | str) -> Column:
    """Build a chat message as ``struct<role, content>``. String arguments are literals, not column names."""
    return F.struct(F.lit(role).alias("role"), F.lit(content).alias("content"))


def prepend_system_prompt(system_prompt: str, messages: Column | str) -> Column:
    """Prepend the system prompt to the caller's messages, which may be null or already contain a system message."""
    return F.concat(
        F.array(message("system", system_prompt)), F.coalesce(messages, F.array())
    )


def build_initial_messages(requests: DataFrame, system_prompt: str) -> DataFrame:
    """Return one row per initial message of each request, with a zero-based ``position`` and ``is_last``."""
    return (
        _distinct_requests(requests, "messages")
        .select(
            "request_id",
            prepend_system_prompt(system_prompt, "messages").alias("turns"),
        )
        .select(
            "request_id",
            F.size("turns").alias("turns"),
            F.posexplode("turns").alias("position", "turn"),
        )
        .select(
            "request_id",
            "position",
            F.lit(MESSAGE).alias("type"),
            "turn.role",
            "turn.content",
            (F.col("position") == F.col("turns") - 1).alias("is_last"),
        )
    )


def build_message_histories(
    requests: DataFrame, events: DataFrame, system_prompt: str
) -> DataFrame:
    """Build each request's full history, one row per entry: system prompt, input messages, then agent output."""
    items = output_items(events).drop("name", "arguments").distinct()
    numbered = with_preceding_sum(
        items, ["request_id"], sequence_slices("seq"), ["seq"], position=F.lit(1)
    )
    offsets = _distinct_requests(
        requests, (F.coalesce(F.array_size("messages"), F.lit(0)) + 1).alias("opening")
    )
    outputs = lookup(numbered, offsets, ["request_id"], "inner").withColumn(
        "position", (F.col("opening") + F.col("position")).cast("int")
    )
    history = union_all([build_initial_messages(requests, system_prompt), outputs])
    return history.select(
        "request_id", "position", "type", "role", "content", "call_id"
    )


def get_last_items(events: DataFrame, *columns: str) -> DataFrame:
    """Return ``seq`` and the given columns for each request's last completed item."""
    return latest_by(
        output_items(events).select("request_id", "seq", *columns),
        ["request_id"],
        ["seq"],
    )


def get_next_actions(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return each request's next action: 'done', 'tool' (with the pending call's id and name) or 'model'."""
    inputs = _distinct_requests(
        requests, F.try_element_at("messages.role", F.lit(-1)).alias("input_role")
    )
    last_role = F.when(F.col("seq").isNotNull(), F.col("role")).otherwise(
        F.col("input_role")
    )
    action = (
        F.when(last_role == "assistant", "done")
        .when(F.col("type") == FUNCTION_CALL, "tool")
        .otherwise("model")
    )
    return inputs.join(
        get_last_items(events, "type", "role", "call_id", "name"), "request_id", "left"
    ).select(
        "request_id",
        action.alias("action"),
        F.when(action == "tool", F.col("call_id")).alias("call_id"),
        F.when(action == "tool", F.col("name")).alias("tool_name"),
    )


def tool_calls(events: DataFrame) -> DataFrame:
    """Return one row per tool call, with ``answered`` and ``result`` (text of the next output with its call id)."""
    is_call = F.col("type") == FUNCTION_CALL
    is_output = (F.col("type") == FUNCTION_OUTPUT) & F.col("call_id").isNotNull()
    items = output_items(events).filter(is_call | is_output).drop("role").distinct()
    # With the sequence reversed, the next output is the running maximum over the preceding rows.
    reversed_seq = F.bitwise_not("seq")
    output = F.struct(
        reversed_seq.alias("nearness"), F.coalesce("content", F.lit("")).alias("text")
    )
    paired = with_preceding_max(
        items,
        ["request_id", "call_id"],
        sequence_slices(reversed_seq),
        [reversed_seq],
        output=F.when(is_output, output),
    )
    return paired.filter(is_call).select(
        "request_id",
        "seq",
        "call_id",
        F.col("name").alias("tool_name"),
        "arguments",
        F.col("output").isNotNull().alias("answered"),
        F.col("output.text").alias("result"),
    )


def get_model_turns(events: DataFrame, max_turns: int) -> DataFrame:
    """Return each request's first ``max_turns`` tool calls and messages, with one-based ``turn`` and call ``result``."""
    model_items = (
        output_items(events)
        .filter(F.col("type").isin(FUNCTION_CALL, MESSAGE))
        .drop("role")
        .distinct()
    )
    results = tool_calls(events).select("request_id", "seq", "result")
    return top_k(model_items, ["request_id"], ["seq"], max_turns, "turn").join(
        results, ["request_id", "seq"], "left"
    )


def _collect_by_seq(items: DataFrame, value: Column, output_col: str) -> DataFrame:
    return collect_ordered_list(
        items, ["request_id"], sequence_slices("seq"), ["seq"], value, output_col
    )


def build_completed_responses(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Collect each request's completed items into three parallel arrays, passing the caller's ids through unchanged."""
    items = output_items(events).fillna("", subset=["type", "content"])
    outputs = _collect_by_seq(items, F.struct("seq", "type", "content"), "outputs")
    return (
        _distinct_requests(requests, "custom_inputs")
        .join(outputs, "request_id", "left")
        .select(
            "request_id",
            F.coalesce("outputs.seq", F.array()).alias("output_seqs"),
            F.coalesce("outputs.type", F.array()).alias("output_types"),
            F.coalesce("outputs.content", F.array()).alias("output_texts"),
            "custom_inputs.session_id",
            F.col("custom_inputs.request_id").alias("client_request_id"),
        )
    )


def build_inference_records(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Build one monitoring record per request, with the request and response payloads as JSON."""
    request_records = _distinct_requests(
        requests,
        utc_date("received_at").alias("request_date"),
        null_if_empty("custom_inputs.request_id").alias("client_request_id"),
        "status_code",
        "duration_ms",
        "model_version",
        F.to_json(F.struct("messages", "custom_inputs")).alias("request"),
    )
    responses = _collect_by_seq(
        _filter_completed_items(events), F.col("item"), "items"
    ).select(
        "request_id",
        F.size("items").cast("bigint").alias("output_items"),
        F.to_json("items").alias("response"),
    )
    return request_records.join(responses, "request_id", "left").fillna(
        0, subset=["output_items"]
    )


def resolve_correlation_ids(requests: DataFrame) -> DataFrame:
    """Return each request's session id and client request id, generating any the caller did not provide."""
    session_id = null_if_empty("custom_inputs.session_id")
    client_request_id = null_if_empty("custom_inputs.request_id")
    return _distinct_requests(requests, "received_at", "custom_inputs").select(
        "request_id",
        utc_stamp("received_at").alias("stamp"),
        F.coalesce(session_id, correlation_id("s", "received_at", "request_id")).alias(
            "session_id"
        ),
        F.coalesce(
            client_request_id, correlation_id("req", "received_at", "request_id")
        ).alias("client_request_id"),
        session_id.isNull().alias("session_made"),
        client_request_id.isNull().alias("request_made"),
    )


# Attributes propagated from a request to its trace, as (kind, name, source column).
_TRACE_ATTRIBUTES = (
    ("tag", "git_sha", "git_sha"),
    ("tag", "model_serving_endpoint_name", "endpoint_name"),
    ("tag", "model_version", "model_version"),
    ("metadata", "session", "custom_inputs.session_id"),
    ("field", "client_request_id", "custom_inputs.request_id"),
)


def extract_trace_attributes(requests: DataFrame) -> DataFrame:
    """Return one row per request and trace attribute, excluding null and empty values."""
    attributes = [
        F.struct(
            F.lit(kind).alias("kind"),
            F.lit(name).alias("name"),
            F.col(source_col).alias("value"),
        )
        for kind, name, source_col in _TRACE_ATTRIBUTES
    ]
    return (
        _distinct_requests(
            requests, "git_sha", "endpoint_name", "model_version", "custom_inputs"
        )
        .select("request_id", F.inline(F.array(*attributes)))
        .filter(F.col("value") != "")
    )


def check_citation_grounding(events: DataFrame, papers: DataFrame) -> DataFrame:
    """Check whether each paper cited in a final message appears in an earlier tool result and in ``papers``."""
    mentions = output_items(events).select(
        "request_id", "seq", "type", cited_papers("content").alias("paper_ids")
    )
    answers = latest_by(
        mentions.filter(F.col("type") == MESSAGE), ["request_id"], ["seq"]
    )
    first_tool_mentions = (
        mentions.filter(F.col("type") == FUNCTION_OUTPUT)
        .select("request_id", "seq", F.explode_outer("paper_ids").alias("paper_id"))
        .groupBy("request_id", "paper_id")
        .agg(F.min("seq").alias("returned_seq"))
    )
    known_papers = papers.select("paper_id").distinct().withColumn("known", F.lit(True))
    return (
        answers.select("request_id", "seq", F.explode("paper_ids").alias("paper_id"))
        .join(first_tool_mentions, ["request_id", "paper_id"], "left")
        .transform(lookup, known_papers, ["paper_id"])
        .select(
            "request_id",
            "paper_id",
            (F.col("returned_seq") < F.col("seq")).alias("grounded"),
            "known",
        )
        .fillna(False)
    )
