"""Hosted embedding services, where every call has a cost and may be rate limited or fail."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame

from paperloom.operators.joins import prefilter_by_keys
from paperloom.operators.tasks import CallLimits, Record

Vector = Sequence[float]

# Sends a batch of requests in one call. Returns a vector per request, or None where the model has no embedding.
EmbedBatchFn = Callable[[list[Record]], Sequence[Vector | None]]


@dataclass(frozen=True)
class HostedModel:
    """A user-supplied embedding service.

    Attributes:
        name: vectors are cached under this name, so a model that behaves differently needs a different one.
        connect: runs once per task and returns a function from texts to their vectors. That function raises
            ``RateLimitError`` to request a retry.
        limits: limits measured in calls, each of which contains up to ``texts_per_call`` texts.
    """

    name: str
    dimensions: int
    connect: Callable[[], Callable[[list[str]], Sequence[Vector | None]]]
    texts_per_call: int = 64
    limits: CallLimits = CallLimits(attempts=6)

    # The key columns that determine the response.
    identity: ClassVar[tuple[str, ...]] = ("text",)

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests

    def caller(self) -> Callable[[], EmbedBatchFn]:
        """Return a factory that each task calls to create its ``EmbedBatchFn``."""

        def create_embed_fn() -> EmbedBatchFn:
            embed = self.connect()
            return lambda requests: embed([request["text"] for request in requests])

        return create_embed_fn


@dataclass(frozen=True)
class RecordedModel:
    """Replays a table of recorded responses keyed by ``id`` and ``text``. Unmatched requests get no embedding."""

    name: str
    dimensions: int
    answers: DataFrame
    texts_per_call: int = 1024
    limits: CallLimits = CallLimits(attempts=6)

    identity: ClassVar[tuple[str, ...]] = ("id", "text")

    def prepare(self, requests: DataFrame) -> DataFrame:
        return requests.join(
            prefilter_by_keys(self.answers, requests, ["id"]),
            list(self.identity),
            "left",
        )

    def caller(self) -> Callable[[], EmbedBatchFn]:
        return lambda: lambda requests: [request["embedding"] for request in requests]


EmbeddingService = HostedModel | RecordedModel
