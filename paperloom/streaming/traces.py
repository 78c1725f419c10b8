"""Streaming assembly of traces from incoming spans.

Spans are upserted directly into the span table. The streaming state holds only a timeout per open trace, so its size
scales with the number of open traces, not with history or trace length. When a trace times out, it is assembled from
the stored spans, published and evicted from the state. A late span reopens the trace, which is then republished.

Timeouts use processing time, so there is no watermark and late spans are never dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import timedelta

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from paperloom.jobs.monitoring import ordered_spans_table
from paperloom.operators.joins import broadcast_if_small, prefilter_by_keys, union_all
from paperloom.operators.traces import assembled_traces, deduplicate_and_sort_spans
from paperloom.session import materialize, session_settings
from paperloom.sources.lake import Lake
from paperloom.sources.layers import LayeredStore, LayeredTable, merge_upserts
from paperloom.streaming.runner import process_available, deduplicate_within_batches

IDLE_TIMEOUT = timedelta(minutes=10)

_TABLES = {
    "traces": LayeredTable(
        """trace_id string, start_ts timestamp, end_ts timestamp, span_count bigint, chain_spans bigint,
        llm_spans bigint, tool_spans bigint, open_spans bigint, span_ids array<bigint>,
        git_sha string, session_id string""",
        merge_upserts("trace_id"),
    ),
    "activity": LayeredTable(
        "trace_id string, is_open boolean", merge_upserts("trace_id")
    ),
}


class TraceAssembler:
    """Assembles and publishes a lake's traces. Steps are idempotent, so a restart causes no data loss or duplicates."""

    def __init__(self, lake: Lake, traces: DataFrame) -> None:
        self._lake, self._traces = lake, traces
        self._store = LayeredStore(lake.spark, lake.path("assembled_traces"), _TABLES)

    def published(self) -> DataFrame:
        """Return one ``assembled_traces`` row per trace, as of its latest idle timeout."""
        return self._store.read("traces")

    def open_traces(self) -> DataFrame:
        """Return the ``trace_id`` of each trace that has not timed out yet."""
        return self._store.read("activity").where("is_open").drop("is_open")

    def follow(
        self, spans: DataFrame, idle_timeout: timedelta = IDLE_TIMEOUT
    ) -> DataFrame:
        """Ingest the available spans, publish the idle traces, and return all published traces."""
        # Timeouts only fire during a micro-batch. This source forces one per run, even if there are no new spans.
        heartbeat = (
            spans.sparkSession.readStream.format("rate-micro-batch")
            .option("rowsPerBatch", 1)
            .load()
        )
        events = union_all(
            [
                spans,
                _track_activity(spans, idle_timeout),
                heartbeat.select(F.lit(None).alias("trace_id")),
            ]
        )
        with session_settings(
            spans.sparkSession,
            {"spark.sql.streaming.noDataMicroBatches.enabled": "false"},
        ):
            process_available(events, self._lake, "assembled_traces", self._handle)
        return self.published()

    def publish_open(self) -> DataFrame:
        """Publish the open traces with the spans received so far, and return all published traces."""
        self._store.commit({"traces": self._assembled(materialize(self.open_traces()))})
        return self.published()

    def _handle(self, batch: DataFrame, _: int) -> None:
        batch = materialize(batch).where(F.col("trace_id").isNotNull())
        spans = batch.where(F.isnull("is_open")).drop("is_open")
        activity = batch.where(F.isnotnull("is_open"))
        if not spans.isEmpty():
            ordered_spans_table(self._lake).upsert(deduplicate_and_sort_spans(spans))
        if not activity.isEmpty():
            idle_ids = activity.where(~F.col("is_open")).select("trace_id")
            self._store.commit(
                {
                    "activity": activity,
                    "traces": None if idle_ids.isEmpty() else self._assembled(idle_ids),
                }
            )

    def _assembled(self, trace_ids: DataFrame) -> DataFrame:
        join_keys = broadcast_if_small(trace_ids)
        span_store = ordered_spans_table(self._lake).store
        spans = span_store.read(
            "rows", lambda layer: layer.join(join_keys, "trace_id", "left_semi")
        )
        return assembled_traces(
            spans, prefilter_by_keys(self._traces, trace_ids, ["trace_id"], unique=True)
        )


def _track_activity(spans: DataFrame, idle_timeout: timedelta) -> DataFrame:
    """Emit a row when a trace opens or times out. IDs are deduplicated before the shuffle to avoid partition skew."""
    timeout_ms = max(idle_timeout // timedelta(milliseconds=1), 1)

    def update_state(
        key: tuple[str], _: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut or not state.exists:
            yield pd.DataFrame({"trace_id": key, "is_open": not state.hasTimedOut})
        if state.hasTimedOut:
            state.remove()
        else:
            state.update((True,))
            state.setTimeoutDuration(timeout_ms)

    by_trace = deduplicate_within_batches(
        spans.select("trace_id"), ["trace_id"]
    ).groupBy("trace_id")
    timeout_conf = GroupStateTimeout.ProcessingTimeTimeout
    return by_trace.applyInPandasWithState(
        update_state,
        _TABLES["activity"].schema,
        "is_open boolean",
        "append",
        timeout_conf,
    )
