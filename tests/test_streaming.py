"""Tests for streaming jobs across restarts, batch replays and late data. All rows and files are synthetic."""

import uuid
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from paperloom.models.embedders import HashingEmbedder
from paperloom.search.index import SearchIndex
from paperloom.sources.dataset import read_stream
from paperloom.sources.lake import Lake
from paperloom.sources.layers import LayeredStore
from paperloom.streaming import ingest, monitoring
from paperloom.streaming.runner import checkpoint_folder, without_copies
from paperloom.streaming.traces import TraceAssembler
from tests.comparing import values
from tests.datasets import NOON, document, make_df, table


@pytest.fixture
def land(spark, tmp_path):
    """Return a helper that writes rows to a new Parquet file in a landing folder and reads the folder as a stream."""

    def write_and_read_stream(table_name, *rows):
        pq.write_table(
            table(table_name, list(rows)), tmp_path / f"{uuid.uuid4().hex}.parquet"
        )
        return read_stream(spark, table_name, str(tmp_path))

    return write_and_read_stream


def test_endpoint_health_is_idempotent_on_batch_replay(lake, land, monkeypatch):
    def make_request(request_id, status_code, duration_ms, days_ago=0):
        return {
            "request_id": request_id,
            "received_at": NOON - timedelta(days_ago),
            "status_code": status_code,
            "duration_ms": duration_ms,
        }

    def commit_then_fail(*args, original_commit=LayeredStore.commit, **kwargs):
        original_commit(*args, **kwargs)
        raise RuntimeError("power cut")

    monitoring.endpoint_health(
        lake,
        land(
            "agent_requests",
            make_request("a", 200, 1000),
            make_request("b", None, None),
        ),
    )
    stream = land(
        "agent_requests",
        make_request("a", 200, 1000),
        make_request("c", 429, 3000),
        make_request("late", 200, None, 400),
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(LayeredStore, "commit", commit_then_fail)
        monitoring.endpoint_health(lake, stream)
    health_df = monitoring.endpoint_health(lake, stream)
    assert values(
        health_df,
        "requests",
        "failed",
        "rate_limited",
        "slow",
        "mean_ms",
        "window_start",
    ) == [
        (1, 0, 0, 0, None, NOON - timedelta(400)),
        (3, 2, 1, 1, 2000, NOON),
    ]


def test_duplicates_are_dropped_before_state_store(land, tmp_path_factory):
    stream = land(
        "agent_requests", *[{"request_id": "stuck"}] * 5000, {"request_id": "other"}
    ).select("request_id")
    writer = (
        without_copies(stream, ["request_id"])
        .writeStream.format("noop")
        .trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=str(tmp_path_factory.mktemp("checkpoint")))
    query.awaitTermination()
    [state] = query.lastProgress.stateOperators
    assert (state.numRowsUpdated, state.customMetrics["numDroppedDuplicateRows"]) == (
        2,
        0,
    )


def test_redundant_call_in_later_batch_triggers_alert(lake, land):
    def make_span(trace_id, span_id, inputs, duration_ms=2000):
        return {
            "trace_id": trace_id,
            "span_id": span_id,
            "name": "n",
            "start_ts": NOON,
            "inputs": inputs,
            "duration_ms": duration_ms,
        }

    first_stream = land(
        "spans", make_span("a", 1, "x"), make_span("b", 1, "x"), make_span("b", 2, None)
    )
    assert monitoring.trace_alerts(lake, first_stream).isEmpty()
    second_stream = land(
        "spans",
        make_span("a", 2, "x", 2001),
        make_span("b", 1, "x"),
        make_span("b", 3, None),
    )
    alerts_df = monitoring.trace_alerts(lake, second_stream)
    assert values(
        alerts_df, "trace_id", "span_count", "slow_spans", "redundant_calls", "rating"
    ) == [("a", 2, 1, 1, "needs_improvement")]


def test_responses_are_reassembled_from_out_of_order_events(lake, land):
    def make_event(seq, delta=None, event_type="response.output_text.delta", **fields):
        return {
            "request_id": "r",
            "seq": seq,
            "event_type": event_type,
            "delta": delta,
            "emitted_at": NOON,
        } | fields

    columns = ("events", "missing", "streamed_text", "state")
    partial_df = monitoring.responses(
        lake, land("response_events", make_event(5000, "c"), make_event(2, "b"))
    )
    assert values(partial_df, *columns) == [(2, 4999, "bc", "open")]
    done_event = make_event(
        5001, event_type="response.output_item.done", item={"type": "message"}
    )
    final_df = monitoring.responses(
        lake,
        land("response_events", make_event(0, "a"), make_event(2, "b"), done_event),
    )
    assert values(final_df, *columns) == [(4, 4998, "abc", "complete")]


def test_feedback_pairs_keep_latest_valid_ratings(lake, land):
    def make_rating(rating_id, source, value):
        return dict(
            assessment_id=rating_id,
            trace_id="t",
            name="polite_tone",
            source_type=source,
            value=value,
            created_at=NOON,
        )

    assert monitoring.feedback_pairs(
        lake, land("assessments", make_rating(5, "HUMAN", 1))
    ).isEmpty()
    stream = land(
        "assessments",
        make_rating(4, "HUMAN", 0),
        make_rating(6, "HUMAN", 7),
        make_rating(1, "LLM_JUDGE", 0),
    )
    assert values(
        monitoring.feedback_pairs(lake, stream), "judge_value", "human_value", "agrees"
    ) == [(0, 1, False)]


def test_papers_to_download_excludes_recategorized_and_downloaded_papers(
    spark, lake, land
):
    def make_entry(entry_id, hour, category="cs.AI"):
        return {
            "entry_id": entry_id,
            "listed_at": NOON + timedelta(hours=hour),
            "published": NOON,
            "categories": [category],
        }

    first_stream = land(
        "feed_entries",
        make_entry("moved", 1),
        make_entry("kept", 1),
        make_entry("fetched", 1),
    )
    assert (
        ingest.papers_to_download(
            lake, first_stream, make_df(spark, "papers", [])
        ).count()
        == 3
    )
    second_stream = land(
        "feed_entries",
        make_entry("moved", 2, "cs.DB"),
        make_entry("kept", 0, "cs.DB"),
        make_entry("mirror/abs/kept", 1),
    )
    pending_df = ingest.papers_to_download(
        lake, second_stream, make_df(spark, "papers", [{"paper_id": "fetched"}])
    )
    assert values(pending_df, "paper_id", "first_listed", "listings") == [
        ("kept", NOON, 2)
    ]


def test_chunk_documents_is_idempotent_on_batch_replay(spark, lake, land):
    def fail_on_chunk_write(table_name):
        assert table_name != ingest.STREAMED_CHUNKS.name, "power cut"

    doc = {
        "path": "/p.pdf",
        "parsed_content": document({"id": 1, "type": "text", "content": "x"}),
        "processed": 1,
    }
    papers_df = make_df(spark, "papers", [])
    stream = land("parsed_docs", doc, doc | {"parsed_content": None})
    with pytest.raises(StreamingQueryException, match="power cut"):
        ingest.chunk_documents(
            Lake(spark, lake.namespace, lake.root, fail_on_chunk_write),
            stream,
            papers_df,
        )
    assert values(
        ingest.chunk_documents(lake, land("parsed_docs", doc), papers_df), "id"
    ) == ["p_1", "p_1"]
    assert values(lake.table(ingest.STREAMED_QUARANTINE).read(), "reason") == [
        "missing"
    ]


def test_restart_reads_only_new_files(spark, lake, tmp_path):
    feed_df = make_df(spark, "feed_entries", [])
    for batch in [
        {"a": b"first", "empty": b""},
        {"a": b"changed since", "b": b"second", "junk": b"\xff"},
    ]:
        for name, content in batch.items():
            (tmp_path / f"{name}.pdf").write_bytes(content)
        chunks_df = ingest.chunk_landed_files(lake, str(tmp_path), feed_df)
    assert values(chunks_df, "pdf_url", "text") == [("a", "first"), ("b", "second")]
    unreadable_paths = values(lake.table(ingest.UNREADABLE_LANDED_FILES).read(), "path")
    assert [Path(path).stem for path in unreadable_paths] == ["empty", "junk"]


def test_out_of_order_change_does_not_restore_deleted_chunk(spark, lake, land):
    def make_change(chunk_id, version, change_type):
        return {
            "id": chunk_id,
            "commit_version": version,
            "change_type": change_type,
            "text": f"v{version}",
        }

    newer_changes = [make_change("a", 2, "delete"), make_change("b", 2, "insert")]
    older_changes = [make_change("a", 1, "insert"), make_change("b", 1, "insert")]
    for batch in (newer_changes, older_changes):
        index = SearchIndex(spark, lake.path("index"), HashingEmbedder())
        ingest.sync_index(lake, land("chunk_changes", *batch), index)
    assert values(index.chunks, "id", "text") == [("b", "v2")]


def test_idle_trace_is_published_evicted_from_state_and_reopened_by_late_span(
    spark, lake, land, monkeypatch
):
    def make_span(trace_id, span_id):
        return {
            "trace_id": trace_id,
            "span_id": span_id,
            "name": "step",
            "start_ts": NOON - timedelta(days=span_id),
        }

    def make_assembler():
        return TraceAssembler(
            lake,
            make_df(
                spark, "traces", [{"trace_id": "brief", "tags": {"git_sha": "abc"}}]
            ),
        )

    def read_state_keys():
        return values(
            spark.read.format("statestore").load(
                checkpoint_folder(lake, "assembled_traces")
            ),
            "key",
        )

    zero_timeout = timedelta(0)
    long_timeout = timedelta(days=1)
    assert (
        make_assembler()
        .follow(land("spans", make_span("brief", 1)), zero_timeout)
        .isEmpty()
    )
    published_df = make_assembler().follow(
        land("spans", make_span("lasting", 1)), long_timeout
    )
    assert values(published_df, "trace_id", "span_ids", "git_sha") == [
        ("brief", [1], "abc")
    ]
    assert read_state_keys() == [{"trace_id": "lasting"}]

    stream = land("spans", make_span("brief", 1), make_span("brief", 400))
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        original_handle = TraceAssembler._handle
        patch.setattr(
            TraceAssembler, "_handle", lambda *args: original_handle(*args) or 1 / 0
        )
        make_assembler().follow(stream, zero_timeout)
    assert values(make_assembler().open_traces(), "trace_id") == ["brief", "lasting"]
    for _ in range(2):
        make_assembler().follow(stream, zero_timeout)
    assert values(make_assembler().published(), "span_ids") == [
        [400, 1]
    ] and read_state_keys() == [{"trace_id": "lasting"}]
    assert values(make_assembler().publish_open(), "trace_id", "span_count") == [
        ("brief", 2),
        ("lasting", 1),
    ]
