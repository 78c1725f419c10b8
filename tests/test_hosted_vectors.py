"""Tests for indexes backed by a paid embedding service that can rate-limit or fail requests."""

import json
import os
import time
from collections import Counter
from dataclasses import replace
from itertools import pairwise
from pathlib import Path

import pytest

from paperloom.jobs.indexing import open_index, open_search, report_pending_embeddings
from paperloom.models.chat import RateLimitError
from paperloom.models.hosted import HostedModel
from paperloom.operators.tasks import CallLimits
from paperloom.plans import indexing
from paperloom.search.ranking import NO_FILTER
from paperloom.search.vector_store import VectorStore
from paperloom.sources.dataset import Dataset
from paperloom.sources.layers import LayeredStore
from tests.comparing import values
from tests.datasets import make_df, write_dataset


class FakeEmbeddingService:
    """Embed each text as [length, 1], fail on texts listed in the `broken` file, and log every call to a file."""

    def __init__(self, folder: Path, refusals: int = 0) -> None:
        self.log = folder / "calls"
        self.broken = folder / "broken"
        self.refusals = refusals
        self.log.touch()
        self.broken.touch()

    def __call__(self, texts: list[str]) -> list[list[float]]:
        with self.log.open("a") as log:
            log.write(
                json.dumps(
                    {"texts": texts, "at": time.monotonic(), "worker": os.getpid()}
                )
                + "\n"
            )
        self.refusals -= 1
        if self.refusals >= 0:
            raise RateLimitError
        if set(texts) & set(self.broken.read_text().split()):
            raise ValueError("cannot embed")
        return [[len(text), 1] for text in texts]

    def model(self, **limits) -> HostedModel:
        return HostedModel(
            "paid", 2, lambda: self, texts_per_call=4, limits=CallLimits(**limits)
        )

    def calls(self) -> list[dict]:
        """Return the logged calls and clear the log."""
        logged_calls = [json.loads(line) for line in self.log.read_text().splitlines()]
        self.log.write_text("")
        return logged_calls

    def sent(self) -> Counter:
        return Counter(text for call in self.calls() for text in call["texts"])


def create_insert_changes(spark, version: int, **texts: str):
    defaults = {"change_type": "insert", "commit_version": version}
    return make_df(
        spark,
        "chunk_changes",
        [defaults | {"id": key, "text": text} for key, text in texts.items()],
    )


def test_only_failed_texts_stay_pending_until_a_later_sync_embeds_them(
    spark, lake, tmp_path
):
    service = FakeEmbeddingService(tmp_path)
    service.broken.write_text("poison worse")
    index = open_index(lake, service.model(concurrency=1))
    index.sync(
        create_insert_changes(
            spark, 1, a="same", b="same", c="poison", d="fine!", e="worse"
        )
    )
    assert values(index.chunks.filter("NOT pending"), "id", "embedding") == [
        ("a", [4, 1]),
        ("b", [4, 1]),
        ("d", [5, 1]),
    ]
    assert values(report_pending_embeddings(index), "id", "error") == [
        (key, "ValueError('cannot embed')") for key in "ce"
    ]

    revision, _ = index.revision, service.calls()
    index.sync(create_insert_changes(spark, 1))
    assert index.revision == revision and service.sent().keys() == {"poison", "worse"}

    service.broken.write_text("")
    index.sync(create_insert_changes(spark, 2, e="better", f="same"))
    assert (
        service.sent() == {"poison": 1, "better": 1} and index.pending_chunks.isEmpty()
    )
    questions = make_df(spark, "questions", [{"query_id": 1, "query_text": "sixsix"}])
    assert values(
        open_search(index, NO_FILTER).fused(questions).filter("rank <= 2"), "id"
    ) == ["c", "e"]

    open_index(lake, service.model(), "second").build(index.chunks)
    assert service.sent() == {"sixsix": 1}
    with pytest.raises(ValueError, match="paid"):
        open_index(lake, replace(service.model(), name="cheaper"))


def test_interrupted_sync_repeats_only_uncommitted_wave_and_leaves_index_readable(
    spark, lake, tmp_path, monkeypatch
):
    service = FakeEmbeddingService(tmp_path)
    original_commit = LayeredStore.commit
    model = service.model(concurrency=2, calls_per_commit=8)
    open_index(lake, model).sync(create_insert_changes(spark, 1, old="old"))
    changes = create_insert_changes(
        spark, 2, **{f"id{n}": f"text {n % 100}" for n in range(300)}
    )
    waves = []

    def failing_commit(store, layers, **properties):
        service.calls()
        written_layers = {
            table: store.write_layer(table, df) for table, df in layers.items()
        }
        waves.append(service.sent())
        if len(waves) == 3:
            raise KeyboardInterrupt
        original_commit(store, written_layers, **properties)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(LayeredStore, "commit", failing_commit)
        open_index(lake, model).sync(changes)
    index = open_index(lake, model)
    assert (values(index.chunks, "id"), index.synced_version) == (["old"], 1)

    index.sync(changes)
    assert service.sent() + waves[0] + waves[1] == {f"text {n}": 1 for n in range(100)}
    assert (
        index.chunks.filter("embedding[0] = length(text)").count(),
        index.synced_version,
    ) == (301, 2)


def test_embedding_calls_respect_limits_and_back_off_when_rate_limited(spark, tmp_path):
    service = FakeEmbeddingService(tmp_path, refusals=3)
    store = VectorStore(
        spark, str(tmp_path), service.model(concurrency=1, attempts=4, first_wait=0.1)
    )
    texts = make_df(
        spark,
        "indexed_chunks",
        [{"id": str(n), "text": "x" * n or None} for n in range(11)],
    )
    assert (
        store.with_embeddings(texts).filter("embedding[0] <=> length(text)").count()
        == 11
    )
    calls = service.calls()
    assert [len(call["texts"]) for call in calls] == [4] * 5 + [2] and len(
        {call["worker"] for call in calls}
    ) == 1
    delays = [later["at"] - earlier["at"] for earlier, later in pairwise(calls)]
    assert all(delay >= min_delay for delay, min_delay in zip(delays, (0.1, 0.2, 0.4)))


def test_search_never_compares_embeddings_from_different_models(spark, tmp_path):
    chunks = [{"id": "foreign", "text": "other words", "embedding": [1.0] * 64}]
    index = indexing.bootstrap_index(
        Dataset(spark, write_dataset(tmp_path, indexed_chunks=chunks))
    )
    index.sync(create_insert_changes(spark, 1, own="words"))
    hits = open_search(index, NO_FILTER).fused(
        make_df(spark, "questions", [{"query_id": 1, "query_text": "words"}])
    )
    assert values(hits, "id", "vector_rank", "keyword_rank") == [
        ("foreign", None, 2),
        ("own", 1, 1),
    ]
