"""Per-environment settings, loaded from a TOML file."""

from __future__ import annotations

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from paperloom.jobs.indexing import DEFAULT_INDEX
from paperloom.models.prompts import RUBRIC_TEMPLATE, SYSTEM_PROMPT
from paperloom.operators.feed import DEFAULT_CATEGORY

# Development, acceptance and production.
ENVIRONMENTS = ("dev", "acc", "prd")


def _validate_environment(name: str) -> None:
    if name not in ENVIRONMENTS:
        raise ValueError(
            f"there is no environment {name!r}; choose from {', '.join(ENVIRONMENTS)}"
        )


@dataclass(frozen=True)
class Settings:
    """Storage locations and model configuration for an environment.

    Attributes:
        namespace, root: the catalog namespace and root folder for the environment's tables, files and indexes.
        feed, feed_format: the landing path and file format of the polled paper feed.
        logs: the folder where the deployed agent writes its requests, events, traces, spans and assessments.
        earlier_papers: a historical Parquet paper table that predates this environment. It is read in place.
        index: the name of the search index. Changing the embedder requires a new name.
        filter_columns: the chunk columns that the agent can filter on and that the index cells are built for.
        rubric: the 1-to-5 judge prompt used until a tuned one exists, with placeholders ``inputs`` and ``outputs``.
        fetcher, parser, embedder, writer, judge: Python objects as 'module:attribute'. A class is instantiated with
            no arguments.
        recorded_downloads: a table of recorded HTTP responses to replay instead of using the fetcher.
        learned_embedder, learned_reranker: paths of saved models that replace the embedder and the built-in reranker.
        download_limits, model_limits: overrides for ``CallLimits`` fields.
    """

    environment: str
    namespace: str
    root: str
    feed: str
    feed_format: str = "json"
    logs: str | None = None
    earlier_papers: str | None = None
    index: str = DEFAULT_INDEX
    filter_columns: Sequence[str] = ("year",)
    category: str = DEFAULT_CATEGORY
    system_prompt: str = SYSTEM_PROMPT
    rubric: str = RUBRIC_TEMPLATE
    fetcher: str = "paperloom.sources.fetch:HttpFetcher"
    parser: str = "paperloom.operators.parsing:parse_html_or_text"
    embedder: str = "paperloom.models.embedders:HashingEmbedder"
    writer: str = "paperloom.models.offline:WRITER"
    judge: str = "paperloom.models.offline:JUDGE"
    recorded_downloads: str | None = None
    learned_embedder: str | None = None
    learned_reranker: str | None = None
    download_limits: Mapping[str, float] = field(default_factory=dict)
    model_limits: Mapping[str, float] = field(default_factory=dict)

    def __post_init__(self) -> None:
        _validate_environment(self.environment)

    @classmethod
    def load(cls, path: str | Path, environment: str = "dev") -> Settings:
        """Load settings from the file's ``[shared]`` table, overridden by the environment's table."""
        _validate_environment(environment)
        config = tomllib.loads(Path(path).read_text(encoding="utf-8"))
        if environment not in config:
            raise ValueError(f"{path} has no table [{environment}]")
        return cls(environment, **config.get("shared", {}) | config[environment])
