"""Tests for model calls, question answering, tools and the agent loop. All chat messages are synthetic."""

import json
import os
import re
import time
from dataclasses import dataclass
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from paperloom.jobs import assistant, generation, monitoring, tables
from paperloom.jobs.agent import AgentLoop, ChatAgent
from paperloom.jobs.answers import ANSWERS
from paperloom.jobs.model_client import ModelClient
from paperloom.models import offline, prompts
from paperloom.models.chat import FunctionModel, RateLimitError
from paperloom.operators import tasks, tools
from paperloom.operators.tasks import CallLimits
from paperloom.plans import agent, load_sql, retrieval
from paperloom.search.hybrid import HybridSearch
from paperloom.search.keywords import ChunkTable
from paperloom.search.ranking import SearchFilter
from paperloom.sources.dataset import Dataset
from tests.comparing import assert_same_rows, rows, run_sql, values
from tests.datasets import NOON, make_df, read_rows, write_dataset

FAST_RETRY_LIMITS = CallLimits(attempts=3, first_wait=0)
DOUBLE_TOOL = tools.Tool(
    "double",
    "doubles n",
    {"n": "int"},
    lambda calls: calls.selectExpr("call_key", "array(string(n * 2)) AS result"),
)


@dataclass
class EchoModel:
    """Echo the first user message in uppercase. Calls are logged to a file because they run in worker processes."""

    log: Path
    healthy: bool = True
    name: str = "echo"

    def __call__(self, messages):
        content = messages[1]["content"]
        with self.log.open("a") as log:
            log.write(f"{content}\n")
        if (
            content == "busy"
            and self.calls().count("busy") < 3
            or content == "swamped"
            and not self.healthy
        ):
            raise RateLimitError
        if content == "broken" and not self.healthy:
            raise ConnectionError
        return content.upper()

    def calls(self):
        return sorted(self.log.read_text().split())


def requests(spark, *contents):
    records = [
        {"request_id": f"r{n}", "messages": [{"role": "user", "content": text}]}
        for n, text in enumerate(contents)
    ]
    return make_df(spark, "agent_requests", records * 2)


def test_failures_are_marked_per_row_and_rerun_retries_only_failed_rows(
    spark, lake, tmp_path
):
    requests_df = requests(spark, "hi", "hi", "busy", "swamped", "broken")
    unhealthy_client = ModelClient(
        lake, EchoModel(tmp_path / "first", healthy=False), FAST_RETRY_LIMITS
    )
    first_run = generation.generate_replies(requests_df, unhealthy_client)
    assert [status for _, status in values(first_run, "request_id", "status")] == [
        "ok",
        "ok",
        "ok",
        "failed",
        "failed",
    ]
    assert EchoModel(tmp_path / "first").calls() == [
        "broken",
        *["busy"] * 3,
        "hi",
        *["swamped"] * 3,
    ]

    second_run = generation.generate_replies(
        requests_df, ModelClient(lake, EchoModel(tmp_path / "second"))
    )
    assert values(second_run, "reply") == ["BROKEN", "BUSY", "HI", "HI", "SWAMPED"]
    assert EchoModel(tmp_path / "second").calls() == ["broken", "swamped"]


class CrashingEchoModel(EchoModel):
    """Kill the calling worker process once 190 calls have been logged, which fails the job."""

    def __call__(self, messages):
        if self.log.exists() and len(self.calls()) >= 190:
            os._exit(1)
        return super().__call__(messages)


def test_crashed_job_keeps_replies_from_committed_waves(spark, lake, tmp_path):
    requests_df = requests(spark, *map(str, range(260)))
    with pytest.raises(Exception, match="crashed"):
        generation.generate_replies(
            requests_df, ModelClient(lake, CrashingEchoModel(tmp_path / "first"))
        )
    stored_replies = values(lake.table(tables.MODEL_REPLIES).read(), "reply")
    assert len(stored_replies) >= 30

    assert (
        generation.generate_replies(
            requests_df, ModelClient(lake, EchoModel(tmp_path / "second"))
        )
        .dropna()
        .count()
        == 260
    )
    assert sorted(stored_replies + EchoModel(tmp_path / "second").calls()) == sorted(
        map(str, range(260))
    )


def test_split_into_waves_assigns_each_row_once_and_bounds_wave_size(spark):
    limits = CallLimits(concurrency=2, calls_per_commit=100)
    waves = [
        values(wave, "id")
        for wave in tasks.split_into_waves(spark.range(700), "id", limits)
    ]
    assert sorted(sum(waves, [])) == list(range(700)) and max(map(len, waves)) < 250


def test_rate_limiter_throttles_calls_and_backs_off_exponentially(monkeypatch):
    delays = []
    monkeypatch.setattr(time, "sleep", delays.append)
    monkeypatch.setattr(time, "monotonic", lambda: sum(delays))
    limiter = tasks.RateLimiter(
        CallLimits(per_second=2, attempts=4, first_wait=1), tasks=3
    )
    assert list(limiter.attempts()) == [1, 2, 3, 4] and next(limiter.attempts()) == 1
    assert delays == [1.5, 2, 4, 1.5]


def test_concurrency_limits_partition_count(spark):
    results = tasks.call_per_row(
        spark.range(100),
        "id",
        lambda row, _: row,
        "id bigint",
        CallLimits(concurrency=2),
    )
    assert results.rdd.getNumPartitions() == 2
    with pytest.raises(ValueError):
        CallLimits(attempts=0)


def test_every_request_with_messages_gets_a_reply(spark, sample):
    messages_by_request = {
        row["request_id"]: row["messages"]
        for row in read_rows(sample, "agent_requests")
    }
    replies = rows(agent.batch_generate(spark, sample))
    assert sorted(row["request_id"] for row in replies) == sorted(messages_by_request)
    for row in replies:
        messages = messages_by_request[row["request_id"]]
        expected = (
            (len(messages) + 1, "ok", False) if messages else (0, "invalid", True)
        )
        assert (row["messages_sent"], row["status"], row["reply"] is None) == expected


def test_answers_cite_only_their_context(spark, sample):
    answers = rows(retrieval.answer_questions(spark, sample))
    for row in answers:
        answer = row.pop("answer")
        assert (answer is None) == (row["status"] == "no_context")
        assert set(re.findall(r"\[(.*?)\]", answer or "")) == set(row["paper_ids"])
    assert_same_rows(answers, run_sql(load_sql("question_contexts"), sample))


def test_latest_paper_answers_use_full_paper_and_cite_only_that_paper(spark, sample):
    answers = rows(retrieval.latest_paper_answers(spark, sample))
    for row in answers:
        assert set(re.findall(r"\[(.*?)\]", row.pop("answer") or "")) == {
            row["paper_id"]
        } - {None}
    assert_same_rows(answers, run_sql(load_sql("latest_paper_contexts"), sample))


def test_rerun_calls_model_only_for_missing_answers(spark, lake, tmp_path):
    search = HybridSearch(
        ChunkTable(
            make_df(
                spark,
                "indexed_chunks",
                [{"id": "c", "paper_id": "p", "text": "hi broken"}],
            )
        )
    )
    questions = make_df(
        spark,
        "questions",
        [
            {"query_id": n, "query_text": text}
            for n, text in enumerate(["hi", "broken"])
        ],
    )
    first = generation.answer_questions(
        questions,
        search,
        ModelClient(lake, EchoModel(tmp_path / "first", healthy=False)),
    )
    assert values(first, "query_id", "status") == [(0, "answered"), (1, "failed")]
    second = generation.answer_questions(
        questions, search, ModelClient(lake, EchoModel(tmp_path / "second"))
    )
    assert (
        values(second, "answer")
        == values(ANSWERS.stored(lake).read(), "answer")
        == ["BROKEN", "HI"]
    )
    assert EchoModel(tmp_path / "second").calls() == ["broken"]

    reworded = questions.replace("hi", "hi again")
    third = generation.answer_questions(
        reworded, search, ModelClient(lake, EchoModel(tmp_path / "third"))
    )
    assert values(third, "answer") == ["BROKEN", "HI AGAIN"]


def test_dispatch_validates_arguments_against_tool_schema(spark):
    cases = [
        ("double", '{"n": 2}'),
        ("double", '{ "n":2 }'),
        ("double", '{"n": "x"}'),
        ("double", None),
        (None, "{}"),
    ]
    calls = make_df(
        spark,
        "tool_name string, arguments string",
        [dict(zip(("tool_name", "arguments"), call)) for call in cases],
    )
    expected = (
        [("bad_arguments", None)] * 2 + [("ok", ["4"])] * 2 + [("unknown_tool", None)]
    )
    assert (
        values(tools.dispatch_tool_calls(calls, [DOUBLE_TOOL]), "status", "result")
        == expected
    )
    assert set(values(tools.dispatch_tool_calls(calls, []), "status")) == {
        "unknown_tool"
    }


def scripted(messages):
    """Request two parallel tool calls, then return their results, unless prompted to fail or loop forever."""
    task = messages[1]["content"]
    results = [turn["content"] for turn in messages if turn["role"] == "tool"]
    assert task != "fail" and DOUBLE_TOOL.spec in messages[0]["content"]
    call_ids = [turn["call_id"] for turn in messages if turn["role"] == "assistant"]
    assert all(call_ids) and call_ids == [
        turn["call_id"] for turn in messages if turn["role"] == "tool"
    ]
    if results and task != "endless":
        return " & ".join(results)
    return json.dumps(
        {
            "tool_calls": [
                {"name": "double", "arguments": {"n": 21}},
                {"name": "halve", "arguments": {}},
            ]
        }
    )


def test_agent_loop_runs_parallel_tool_calls_and_resumes(spark, lake):
    requests_df = requests(spark, "once", "endless", "fail")
    root = lake.path("loop")
    chat_agent = ChatAgent(
        ModelClient(lake, FunctionModel("scripted", scripted)), [DOUBLE_TOOL]
    )
    paused = AgentLoop(spark, root).run(requests_df, chat_agent, max_steps=2)
    assert values(paused, "status") == ["failed", "step_limit", "step_limit"]

    loop = AgentLoop(spark, root)
    resumed = loop.run(requests_df, chat_agent, max_steps=3)
    assert values(
        resumed, "request_id", "model_steps", "tool_steps", "status", "answer"
    ) == [
        ("r0", 2, 1, "answered", "42 & error: unknown_tool"),
        ("r1", 2, 1, "step_limit", prompts.STEP_LIMIT_NOTICE),
        ("r2", 1, 0, "failed", None),
    ]
    history = loop.history().filter(F.col("request_id") == "r0")
    expected_types = (
        ["message"] * 2
        + ["function_call"] * 2
        + ["function_call_output"] * 2
        + ["message"]
    )
    assert [
        item_type for _, _, item_type in values(history, "step", "position", "type")
    ] == expected_types


@pytest.fixture
def papers():
    def make_paper(paper_id, title, published, *authors):
        return dict(
            paper_id=paper_id,
            title=title,
            published=published,
            authors=authors,
            processed=1,
            ingest_ts=NOON,
        )

    return [
        make_paper("old", "Vector search", 202501010000, "Ann"),
        make_paper("mid", "Search by vector", 202601010000, "Ann", "Bo"),
        make_paper("new", "Search", 202602010000, "Bo"),
    ]


def run_tool(spark, tool, *arguments):
    calls = [
        {"n": n, "tool_name": tool.name, "arguments": json.dumps(args)}
        for n, args in enumerate(arguments)
    ]
    results = tools.dispatch_tool_calls(
        make_df(spark, "n int, tool_name string, arguments string", calls), [tool]
    )
    return [result for _, result in values(results, "n", "result")]


def test_table_tool_returns_total_count_and_paginated_rows(spark, lake, papers):
    records = [
        papers[0] | {"paper_id": f"p{n}", "title": None, "published": n}
        for n in range(40)
    ]
    tool = assistant.table_tool(
        make_df(spark, "papers", records), ModelClient(lake, offline.WRITER)
    )
    query = {"question": "Show the last 25 papers"}
    pages = [
        query | {"rows": 25},
        query | {"rows": 2**31 - 1, "offset": 20},
        query | {"rows": 0, "offset": None},
    ]
    edge_cases = [
        {"question": "Anything on cooking?", "rows": 5},
        query | {"rows": 5, "offset": "far"},
    ]
    total = '{"total_rows":25}'
    lines = [f'{{"paper_id":"p{n}","published":{n}}}' for n in range(39, 14, -1)]
    expected = [[total, *lines], [total, *lines[20:]], [total], ["no_rows"], None]
    assert run_tool(spark, tool, *pages, *edge_cases) == expected


@pytest.fixture
def chunks():
    texts = {
        "old_1": "vector vector search",
        "mid_1": "a vector among others",
        "mid_10": "ending",
        "mid_2": "inner",
    }
    return [
        dict(
            id=key,
            paper_id=key[:3],
            chunk_id=key[4:],
            text=text,
            year=2025 + key.startswith("mid"),
            month=1,
        )
        for key, text in texts.items()
    ]


def test_agent_reads_latest_paper_on_topic_even_if_older_paper_ranks_higher(
    spark, papers, chunks, tmp_path
):
    questions = [
        {"query_id": 1, "query_text": "Summarise the last paper on vector search."}
    ]
    dataset_dir = write_dataset(
        tmp_path, papers=papers, indexed_chunks=chunks, questions=questions
    )
    [(steps, answer)] = values(
        agent.agent_answers(spark, dataset_dir), "tool_steps", "answer"
    )
    assert steps == 2 and set(re.findall(r"\[(.*?)\]", answer)) == {"mid"}
    assert answer.index("among") < answer.index("inner") < answer.index("ending")


def test_tool_call_filters_on_multiple_columns(spark, papers, chunks):
    search = HybridSearch(
        ChunkTable(make_df(spark, "indexed_chunks", chunks)),
        SearchFilter.on("year", "month"),
    )
    find_tool, _ = assistant.latest_paper_tools(
        search, make_df(spark, "papers", papers)
    )
    filters = [{}, {"year": 2025, "month": 1}, {"year": 2025, "month": 2}]
    results = run_tool(
        spark,
        find_tool,
        *[{"topic": "vector"} | filter_args for filter_args in filters],
    )
    assert [
        [json.loads(line)["paper_id"] for line in result] for result in results
    ] == [["mid"], ["old"], []]


def test_interrupted_agent_run_resumes_and_completed_run_restarts(spark, lake):
    steps = []

    class InterruptedAgent(ChatAgent):
        def think(self, step, pending, history):
            steps.append(step)
            if steps == [1, 3]:
                raise InterruptedError
            return super().think(step, pending, history)

    chat_agent = InterruptedAgent(
        ModelClient(lake, FunctionModel("scripted", scripted)), [DOUBLE_TOOL]
    )
    questions = make_df(spark, "question string", [{"question": "once"}])
    with pytest.raises(InterruptedError):
        assistant.ask_agent(questions, chat_agent)
    for _ in range(2):
        assert values(assistant.ask_agent(questions, chat_agent), "status") == [
            "answered"
        ]
    assert steps == [1, 3, 3, 1, 3]


def test_agent_combines_results_from_both_tools(spark, papers, tmp_path):
    query_texts = ["Papers on vector?", "Papers on vector?", "Cooking?", " ", None]
    chunks = [
        {"id": "c", "paper_id": "indexed", "text": "a vector"},
        {"id": "d", "paper_id": "", "text": ""},
    ]
    questions = [
        {"query_id": n, "query_text": text} for n, text in enumerate(query_texts)
    ]
    dataset_dir = write_dataset(
        tmp_path, papers=papers * 2, indexed_chunks=chunks, questions=questions
    )
    answers = agent.agent_answers(spark, dataset_dir)
    citations = {
        query_id: re.findall(r"\[(.*?)\]", answer)
        for query_id, answer in values(answers, "query_id", "answer")
    }
    assert citations == {
        0: ["indexed", "mid", "old"],
        1: ["indexed", "mid", "old"],
        2: [],
    }
    assert set(values(answers, "model_steps", "tool_steps", "status")) == {
        (2, 1, "answered")
    }


def ask_for_the_first_example_id(messages):
    profiles = [json.loads(line) for line in messages[0]["content"].split("\n")[1:]]
    [ids] = [
        profile["values"]
        for profile in profiles
        if profile["examples_of"] == "paper_id"
    ]
    return json.dumps({"kind": "papers", "paper_id": ids[0]})


def test_prompt_includes_stored_column_examples(spark, lake, papers):
    papers_df = make_df(spark, "papers", papers)
    question = make_df(spark, "query_text string", [{"query_text": "Any one?"}])
    assert monitoring.load_paper_profile(lake) is None
    monitoring.store_paper_profile(lake, papers_df)
    client = ModelClient(
        lake, FunctionModel("first-example", ask_for_the_first_example_id)
    )
    answers = generation.answer_table_questions(
        question, papers_df, client, monitoring.load_paper_profile(lake)
    )
    assert values(answers, "status", "paper_id") == [
        ("answered", min(paper["paper_id"] for paper in papers))
    ]


def test_answers_table_questions_and_follow_ups(spark, lake, papers):
    conversations = [
        ["Show the last 2 papers"],
        ["Show the last 2 papers", "Who wrote them?"],
        ["How many papers are about vector search?"],
        ["Which papers appeared in 2025?"],
        ["How many papers are about cooking?"],
        ["Anything on cooking?"],
        [" "],
        ["Who wrote HTTP://host/new.pdf?"],
    ]
    questions = [
        {"n": n, "query_text": turns[-1], "earlier": turns[:-1]}
        for n, turns in enumerate(conversations)
    ]
    papers_df = make_df(
        spark,
        "papers",
        [
            paper | {"pdf_url": f"http://host/{paper['paper_id']}.pdf"}
            for paper in papers
        ],
    )
    answers = generation.answer_table_questions(
        make_df(spark, "n int, query_text string, earlier array<string>", questions),
        papers_df.union(papers_df),
        ModelClient(lake, offline.WRITER),
        monitoring.store_paper_profile(lake, papers_df),
    )
    assert values(answers, "n", "status", "paper_id", "author", "papers") == [
        (0, "answered", "mid", None, None),
        (0, "answered", "new", None, None),
        (1, "answered", None, "Ann", 1),
        (1, "answered", None, "Bo", 2),
        (2, "answered", None, None, 2),
        (3, "answered", "old", None, None),
        (4, "answered", None, None, 0),
        (5, "no_rows", None, None, None),
        (6, "not_understood", None, None, None),
        (7, "answered", None, "Bo", 1),
    ]


def drop_nulls(value):
    if isinstance(value, dict):
        return {
            name: drop_nulls(field)
            for name, field in value.items()
            if field is not None
        }
    return [drop_nulls(entry) for entry in value] if isinstance(value, list) else value


def test_inference_log_round_trips_requests_and_responses(spark, sample):
    requests_by_id = {
        row["request_id"]: row for row in read_rows(sample, "agent_requests")
    }
    items = {request_id: {} for request_id in requests_by_id}
    for event in read_rows(sample, "response_events"):
        if (
            event["event_type"] == "response.output_item.done"
            and event["request_id"] in requests_by_id
        ):
            items[event["request_id"]][event["seq"]] = event["item"]
    for row in rows(agent.inference_log(spark, sample)):
        request, output = requests_by_id.pop(row["request_id"]), [
            item for _, item in sorted(items[row["request_id"]].items())
        ]
        assert json.loads(row["request"]) == drop_nulls(
            {name: request[name] for name in ("messages", "custom_inputs")}
        )
        assert (row["response"] and json.loads(row["response"])) == (
            drop_nulls(output) or None
        )
        assert (row["output_items"], row["request_date"]) == (
            len(output),
            request["received_at"].date(),
        )
        assert row["client_request_id"] == (
            (request["custom_inputs"] or {}).get("request_id") or None
        )
    assert not requests_by_id


def test_log_requests_inserts_only_new_requests(spark, sample, lake):
    dataset = Dataset(spark, sample)
    requests_df = dataset.read("agent_requests")
    events_df = dataset.read("response_events")
    monitoring.log_requests(
        lake, "posts", requests_df.filter(F.col("request_id") < "8"), events_df
    )
    table = monitoring.log_requests(lake, "posts", requests_df, events_df)
    assert table.name.endswith(".posts_payload")
    assert values(table.read(), "request_id") == values(
        requests_df.select("request_id").distinct(), "request_id"
    )


def test_generated_correlation_ids_are_valid_well_distributed_and_deterministic(
    spark, sample
):
    requests_by_id = {
        row["request_id"]: row for row in read_rows(sample, "agent_requests")
    }
    actual = rows(agent.correlation_ids(spark, sample))
    suffixes = []
    assert len(actual) == len(requests_by_id)
    for row in actual:
        request = requests_by_id[row["request_id"]]
        assert row["stamp"] == f"{request['received_at']:%Y%m%d-%H%M%S}"
        for kind, column, prefix in [
            ("session", "session_id", "s"),
            ("request", "client_request_id", "req"),
        ]:
            provided_id = (request["custom_inputs"] or {}).get(f"{kind}_id")
            assert row[f"{kind}_made"] == (not provided_id)
            if provided_id:
                assert row[column] == provided_id
            else:
                suffixes.append(
                    re.fullmatch(
                        rf"{prefix}-{row['stamp']}-([1-9]\d{{5}})", row[column]
                    )[1]
                )
    assert {suffix[0] for suffix in suffixes} == set("123456789")
    assert_same_rows(rows(agent.correlation_ids(spark, sample)), actual)
