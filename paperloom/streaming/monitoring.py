"""Monitoring tables for the deployed agent. Each function processes available data and returns the updated table.

Rows are deduplicated by key before counting, and all aggregates are mergeable. Results are therefore
independent of arrival order and micro-batch boundaries, and a hot key needs only one state row.
"""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.operators.conversations import ERROR, ITEM_DONE, MESSAGE, TEXT_DELTA
from paperloom.operators.feedback import get_rating_pairs, filter_valid_assessments
from paperloom.operators.sequences import sequence_slices
from paperloom.operators.spans import call_identity, is_slow, performance_rating
from paperloom.sources.lake import Lake
from paperloom.sources.layers import LayeredStore, LayeredTable, merge_upserts
from paperloom.streaming.runner import (
    upsert_aggregate,
    process_available,
    without_copies,
)

# Ordered by precedence: later states override earlier ones.
_RESPONSE_STATES = ("open", "complete", "failed")

_RESPONSE_TABLES = {
    "slices": LayeredTable(
        "request_id string, slice bigint, events bigint, last_seq bigint, numbered bigint, "
        "text string, progress int, last_event timestamp",
        merge_upserts("request_id", "slice"),
    ),
    "responses": LayeredTable(
        "request_id string, events bigint, missing bigint, streamed_text string, state string, last_event timestamp",
        merge_upserts("request_id"),
    ),
}


def endpoint_health(lake: Lake, requests: DataFrame) -> DataFrame:
    """Aggregate latency and total, failed, rate-limited and slow request counts per UTC hour and endpoint."""
    status = F.col("status_code")
    hourly_df = (
        requests.select(
            "request_id", "received_at", "endpoint_name", "status_code", "duration_ms"
        )
        .transform(without_copies, ["request_id"])
        .groupBy(
            F.window("received_at", "1 hour")["start"].alias("window_start"),
            "endpoint_name",
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~status.eqNullSafe(HTTPStatus.OK.value)).alias("failed"),
            F.count_if(status == HTTPStatus.TOO_MANY_REQUESTS.value).alias(
                "rate_limited"
            ),
            F.count_if(is_slow()).alias("slow"),
            F.avg("duration_ms").alias("mean_ms"),
            F.max("duration_ms").alias("max_ms"),
        )
    )
    return upsert_aggregate(
        hourly_df, lake, "endpoint_health", ["window_start", "endpoint_name"]
    )


def trace_alerts(lake: Lake, spans: DataFrame) -> DataFrame:
    """Return the traces with a slow span or redundant call so far, along with their performance rating."""
    # Emit one row per span and another for its call, if any, so a single state store can deduplicate both.
    # Redundant calls are then the number of spans with a call minus the number of distinct calls.
    is_span = F.col("call").isNull()
    span_key = F.struct("span_id", F.lit(None).cast("binary").alias("call"))
    call_key = F.struct(
        F.lit(None).cast("bigint").alias("span_id"), call_identity().alias("call")
    )
    has_call = F.col("inputs").isNotNull()
    deduplicated_df = spans.select(
        "trace_id",
        F.inline(
            F.when(has_call, F.array(span_key, call_key)).otherwise(F.array(span_key))
        ),
        "start_ts",
        is_slow().alias("slow"),
        has_call.alias("has_call"),
    ).transform(without_copies, ["trace_id", "span_id", "call"])
    totals_df = deduplicated_df.groupBy("trace_id").agg(
        F.count_if(is_span).alias("span_count"),
        F.max("start_ts").alias("last_start"),
        F.count_if(is_span & F.col("slow")).alias("slow_spans"),
        (F.count_if(is_span & F.col("has_call")) - F.count("call")).alias(
            "redundant_calls"
        ),
    )
    alerts_df = totals_df.filter(
        F.greatest("slow_spans", "redundant_calls") > 0
    ).withColumn("rating", performance_rating())
    return upsert_aggregate(alerts_df, lake, "trace_alerts", ["trace_id"])


def feedback_pairs(lake: Lake, assessments: DataFrame) -> DataFrame:
    """Return the latest judge and human ratings for each trace and name with both, however far apart they arrive."""
    pairs_df = get_rating_pairs(filter_valid_assessments(assessments))
    return upsert_aggregate(pairs_df, lake, "feedback_pairs", ["trace_id", "name"])


def responses(lake: Lake, events: DataFrame) -> DataFrame:
    """Per request: its events, the sequence numbers that are ``missing``, the streamed text and its ``state``.

    State is kept per slice of sequence numbers, so an endless response does not become one huge row of it.
    """

    def concat_in_order(order_col: str, text: Column) -> Column:
        fragments = F.sort_array(
            F.collect_list(
                F.when(text.isNotNull(), F.struct(order_col, text.alias("text")))
            )
        )
        return F.when(F.count(text) > 0, F.array_join(fragments["text"], ""))

    event_type = F.col("event_type")
    is_answer = (event_type == ITEM_DONE) & (F.col("item.type") == MESSAGE)
    state = (
        F.when(event_type == ERROR, "failed")
        .when(is_answer, "complete")
        .otherwise("open")
    )
    slices_df = (
        events.select(
            "request_id",
            "seq",
            "emitted_at",
            F.when(event_type == TEXT_DELTA, F.col("delta")).alias("delta"),
            F.array_position(F.lit(list(_RESPONSE_STATES)), state).alias("progress"),
        )
        .transform(without_copies, ["request_id", "seq"])
        .groupBy("request_id", sequence_slices("seq").alias("slice"))
        .agg(
            F.count("*").alias("events"),
            F.max("seq").alias("last_seq"),
            F.count_if(F.col("seq") >= 0).alias("numbered"),
            concat_in_order("seq", F.col("delta")).alias("text"),
            F.max("progress").alias("progress"),
            F.max("emitted_at").alias("last_event"),
        )
    )
    store = LayeredStore(lake.spark, lake.path("responses"), _RESPONSE_TABLES)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        layer = store.write_layer("slices", batch_df)
        store.commit({"slices": layer})
        updated_ids_df = store.read_layer("slices", layer).select("request_id")
        responses_df = (
            store.read(
                "slices",
                lambda layer_df: layer_df.join(
                    updated_ids_df, "request_id", "left_semi"
                ),
            )
            .groupBy("request_id")
            .agg(
                F.sum("events").alias("events"),
                (F.greatest(F.max("last_seq") + 1, F.lit(0)) - F.sum("numbered")).alias(
                    "missing"
                ),
                concat_in_order("slice", F.col("text")).alias("streamed_text"),
                F.element_at(F.lit(list(_RESPONSE_STATES)), F.max("progress")).alias(
                    "state"
                ),
                F.max("last_event").alias("last_event"),
            )
        )
        store.commit({"responses": responses_df})

    process_available(slices_df, lake, "responses", process_batch, "update")
    return store.read("responses")
