"""Tests that stored answers stay in sync with the index, using one model call per changed context."""

import re
from dataclasses import dataclass
from pathlib import Path

from paperloom.jobs.answers import LATEST_PAPER_ANSWERS
from paperloom.jobs.generation import answer_from_latest_papers, answer_questions
from paperloom.jobs.model_client import ModelClient
from paperloom.plans import load_sql, retrieval
from paperloom.search.hybrid import HybridSearch
from paperloom.search.keywords import ChunkTable
from tests.comparing import assert_same_rows, rows, run_sql, values
from tests.datasets import NOON, make_df

TOPICS = ["steady", "overtaken", "edited", "deleted", "new", "absent", "flaky"]


@dataclass
class RecordingChatModel:
    """Fake model that logs each question and echoes its context. Fails if the context contains 'down', unless ``healthy``."""

    log: Path
    healthy: bool = False
    name: str = "noting"

    def __call__(self, messages) -> str:
        with self.log.open("a") as log_file:
            log_file.write(messages[1]["content"] + "\n")
        assert self.healthy or "down" not in messages[2]["content"]
        return messages[2]["content"]


def build_hybrid_search(spark, **texts: str) -> HybridSearch:
    chunks = [
        {"id": f"{paper_id}_0", "paper_id": paper_id, "text": text}
        for paper_id, text in texts.items()
    ]
    return HybridSearch(ChunkTable(make_df(spark, "indexed_chunks", chunks)))


def test_refresh_after_sync_regenerates_answers_only_for_changed_contexts(
    spark, sample
):
    refreshed = rows(retrieval.refresh_answers(spark, sample))
    assert {"kept", "asked"} <= {row["action"] for row in refreshed}
    for row in refreshed:
        old_answer = row.pop("old_answer")
        answer = row.pop("answer")
        assert set(re.findall(r"\[(.*?)\]", answer or "")) == {row["paper_id"]} - {None}
        assert answer == old_answer or row["action"] != "kept"
    assert_same_rows(refreshed, run_sql(load_sql("refreshed_contexts"), sample))


def test_repeated_refreshes_call_model_only_for_changes_and_clear_stale_answers(
    spark, lake, tmp_path
):
    questions_df = make_df(
        spark,
        "questions",
        [{"query_id": n, "query_text": topic} for n, topic in enumerate(TOPICS)],
    )
    old_search = build_hybrid_search(
        spark, a="steady", b="overtaken", c="edited", d="deleted", e="flaky"
    )
    new_search = build_hybrid_search(
        spark,
        a="steady",
        b="overtaken",
        c="edited again",
        e="flaky down",
        f="overtaken new",
    )

    def refresh(
        search: HybridSearch, title: str, healthy: bool = False
    ) -> tuple[list[str], list[str]]:
        common_fields = {"title": title, "processed": 1, "ingest_ts": NOON}
        papers_df = make_df(
            spark,
            "papers",
            [
                common_fields | {"paper_id": key, "published": ord(key)}
                for key in "abcdef"
            ],
        )
        model = RecordingChatModel(tmp_path / "calls", healthy)
        model.log.write_text("")
        answers_df = answer_from_latest_papers(
            questions_df, search, papers_df, ModelClient(lake, model)
        )
        return [
            action for _, action in values(answers_df, "query_id", "action")
        ], sorted(model.log.read_text().split())

    refresh(old_search, "first title")
    actions, model_calls = refresh(new_search, "second title")
    assert actions == ["kept", "asked", "asked", "withdrawn", "asked", "kept", "asked"]
    assert model_calls == ["edited", "flaky", "new", "overtaken"]
    stored = {
        TOPICS[row["query_id"]]: row
        for row in rows(LATEST_PAPER_ANSWERS.stored(lake).read())
    }
    assert (
        "first title" in stored["steady"]["answer"]
        and stored["steady"]["title"] == "second title"
    )
    assert (
        stored["overtaken"]["paper_id"] == "f"
        and stored["deleted"]["answer"] is stored["flaky"]["answer"] is None
    )

    assert refresh(new_search, "second title", healthy=True) == (
        ["kept"] * 6 + ["asked"],
        ["flaky"],
    )
    version = LATEST_PAPER_ANSWERS.stored(lake).store.version
    assert refresh(new_search, "second title") == (["kept"] * 7, [])
    assert LATEST_PAPER_ANSWERS.stored(lake).store.version == version


def test_answer_questions_regenerates_answer_when_hits_change(spark, lake, tmp_path):
    client = ModelClient(lake, RecordingChatModel(tmp_path / "calls"))
    questions_df = make_df(spark, "questions", [{"query_id": 1, "query_text": "spark"}])
    for paper_id in "ab":
        [answer] = rows(
            answer_questions(
                questions_df, build_hybrid_search(spark, **{paper_id: "spark"}), client
            )
        )
        assert answer["paper_ids"] == [paper_id] and f'"{paper_id}"' in answer["answer"]
