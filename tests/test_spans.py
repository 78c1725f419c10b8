"""Tests for span call trees and self times on edge cases that are rare in real traces."""

import json
import random
import re
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from paperloom.jobs.judging import judge_efficiency
from paperloom.jobs.model_client import ModelClient
from paperloom.jobs.monitoring import ordered_spans_table, store_traces
from paperloom.models.chat import FunctionModel
from paperloom.operators.span_tree import span_ancestry
from paperloom.operators.trace_pages import paginate_traces
from paperloom.plans import load_sql
from paperloom.session import session_settings
from paperloom.sources import layers
from paperloom.sources.dataset import Dataset
from tests.comparing import assert_same_rows, rows, values
from tests.datasets import NOON, make_df


def span(span_id, parent_id, second=0, seconds=None, **overrides):
    timing = {
        "start_ts": NOON + timedelta(seconds=second),
        "duration_ms": seconds and seconds * 1000,
    }
    return (
        {"trace_id": "t", "span_id": span_id, "parent_id": parent_id, "name": "step"}
        | timing
        | overrides
    )


def test_span_ancestry_handles_deep_chains_and_cycles_across_time_slices(
    spark, either_plan
):
    rng = random.Random(0)
    orphans = {400: 999, 401: 400}
    cycles = {500: 502, 501: 500, 502: 501, 503: 502, 600: 600}
    parents = {0: None} | {n: n - 1 for n in range(1, 300)} | orphans | cycles
    spans_df = make_df(
        spark,
        "spans",
        [span(n, parent, second=rng.randrange(9000)) for n, parent in parents.items()],
    )
    expected = {n: (0, n, True) for n in range(300)} | {
        400: (400, 0, False),
        401: (400, 1, False),
    }
    actual = {
        row["span_id"]: (row["top_span_id"], row["depth"], row["rooted"])
        for row in rows(span_ancestry(spans_df))
    }
    assert actual == dict.fromkeys(parents, (None, None, False)) | expected


def test_stored_spans_preserve_payloads_and_are_sorted_within_files(
    spark, lake, sample, either_plan
):
    data = Dataset(spark, sample)
    store_traces(lake, data.read("spans"), data.read("traces"))
    stored_df = ordered_spans_table(lake).read()
    assert_same_rows(rows(stored_df), rows(data.read("spans").distinct()))
    for file in stored_df.inputFiles():
        sort_keys = [
            (row["trace_id"], row["start_ts"], row["span_id"])
            for row in pq.read_table(file).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys)


def test_pagination_covers_full_trace_in_order_and_flags_repeated_calls(
    spark, either_plan
):
    spans = [
        span(n, None, second=n * 25, inputs=f"call {n % 7}", outputs="x" * (n * 10))
        for n in range(40)
    ]
    pages = rows(
        paginate_traces(
            make_df(spark, "spans", spans * 2), page_characters=1000
        ).orderBy("page")
    )
    lines = [json.loads(line) for page in pages for line in page["text"].split("\n")]
    assert [(line["outputs"], line["repeat"]) for line in lines] == [
        ("x" * (n * 10), n >= 7) for n in range(40)
    ]
    assert len(pages) > 5 and max(len(page["text"]) for page in pages) < 1600


def test_judge_combines_page_ratings_only_when_all_pages_are_rated(spark, lake):
    def fake_judge(messages):
        prompt = messages[0]["content"]
        return (
            "?"
            if "garbled" in prompt
            else "acceptable" if prompt.count('"optimal"') == 3 else "optimal"
        )

    outputs = {
        "short": ["fine"],
        "long": ["fine"] * 3,
        "partly": ["fine", "garbled", "fine"],
    }
    spans = [
        span(n, None, outputs=text) | {"trace_id": key}
        for key in outputs
        for n, text in enumerate(outputs[key])
    ]
    ratings_df = judge_efficiency(
        make_df(spark, "spans", spans),
        ModelClient(lake, FunctionModel("judge", fake_judge)),
        100,
    )
    ratings = {row["trace_id"]: row["rating"] for row in rows(ratings_df)}
    assert ratings == {"short": "optimal", "long": "acceptable", "partly": None}


def test_findings_from_all_pages_propagate_to_final_judge_call(spark, lake):
    def fake_judge(messages):
        return "acceptable\n" + " ".join(re.findall(r"clue\d+", messages[0]["content"]))

    spans_df = make_df(
        spark, "spans", [span(n, None, outputs=f"clue{n}") for n in range(11)]
    )
    [result] = rows(
        judge_efficiency(
            spans_df,
            ModelClient(lake, FunctionModel("judge", fake_judge)),
            100,
            findings_at_once=4,
        )
    )
    assert (result["pages"], result["findings"].split()) == (
        11,
        [f"clue{n}" for n in range(11)],
    )


def test_store_traces_returns_only_traces_in_current_batch(spark, lake, monkeypatch):
    monkeypatch.setattr(layers, "MAX_LAYERS", 2)
    for span_id, trace_id in enumerate("abca"):
        spans_df = make_df(
            spark, "spans", [span(span_id, None) | {"trace_id": trace_id}]
        )
        stored_df = store_traces(lake, spans_df, make_df(spark, "traces", []))
        assert values(stored_df, "trace_id", "span_count") == [
            (trace_id, 1 + span_id // 3)
        ]
