"""The interface that language models must implement."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from typing import NotRequired, Protocol, TypedDict


class Message(TypedDict):
    """A single conversation turn. A tool call and its result share a ``call_id``."""

    role: str | None
    content: str
    call_id: NotRequired[str | None]


class RateLimitError(Exception):
    """Raised when a model call is rate limited and should be retried later."""


class ChatModel(Protocol):
    """A named callable that takes a conversation and returns a reply.

    The model is pickled and each task gets its own copy, so it can lazily create a client and reuse it.
    Replies are cached by model name, so a model that behaves differently needs a different name.
    """

    name: str

    def __call__(self, messages: list[Message]) -> str: ...


@dataclass(frozen=True)
class FunctionModel:
    """Adapts a plain function to the ``ChatModel`` protocol."""

    name: str
    function: Callable[[list[Message]], str]

    def __call__(self, messages: list[Message]) -> str:
        return self.function(messages)
