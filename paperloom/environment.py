"""Build an environment's tables, search index and models from its settings."""

from __future__ import annotations

import pkgutil
from dataclasses import dataclass, replace
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from paperloom import schemas
from paperloom.config import Settings
from paperloom.jobs.agent import ChatAgent
from paperloom.jobs.alignment import load_tuned_rubric
from paperloom.jobs.assistant import hybrid_search_tool, latest_paper_tools, table_tool
from paperloom.jobs.indexing import open_index, open_search
from paperloom.jobs.ingest import (
    DOWNLOAD_LIMITS,
    IngestJob,
    get_high_water_mark,
    load_papers,
)
from paperloom.jobs.model_client import DEFAULT_MODEL_LIMITS, ModelClient
from paperloom.jobs.monitoring import load_paper_profile
from paperloom.jobs.tables import ASSESSMENTS
from paperloom.models.embedders import Embedder
from paperloom.models.hosted import HostedModel
from paperloom.models.latent import LatentEmbedder
from paperloom.models.learned import LearnedReranker
from paperloom.operators.parsing import Parser
from paperloom.operators.profiles import TableProfile
from paperloom.search.hybrid import HybridSearch
from paperloom.search.index import SearchIndex
from paperloom.search.ranking import SearchFilter
from paperloom.sources.dataset import Dataset, read_feed
from paperloom.sources.fetch import RecordedHost
from paperloom.sources.lake import Lake
from paperloom.sources.storage import HadoopPath


def _resolve(import_path: str) -> Any:
    obj = pkgutil.resolve_name(import_path)
    return obj() if isinstance(obj, type) else obj


@dataclass(frozen=True)
class Environment:
    """Provides the dependencies that jobs need. Methods return tables and indexes as of the time of the call."""

    spark: SparkSession
    settings: Settings

    @cached_property
    def lake(self) -> Lake:
        return Lake(self.spark, self.settings.namespace, self.settings.root)

    @cached_property
    def parser(self) -> Parser:
        return _resolve(self.settings.parser)

    @cached_property
    def embedder(self) -> Embedder | HostedModel:
        model_path = self.settings.learned_embedder
        return (
            LatentEmbedder.load(self.spark, model_path)
            if model_path
            else _resolve(self.settings.embedder)
        )

    @cached_property
    def writer(self) -> ModelClient:
        return self._client(self.settings.writer)

    @cached_property
    def judge(self) -> ModelClient:
        return self._client(self.settings.judge)

    def feed(self) -> DataFrame:
        return read_feed(self.spark, self.settings.feed, self.settings.feed_format)

    def feed_updates(self) -> DataFrame:
        """Read the feed as a stream, or as a batch DataFrame if it is a single file."""
        is_folder = not HadoopPath(self.spark, self.settings.feed).is_file()
        return read_feed(
            self.spark,
            self.settings.feed,
            self.settings.feed_format,
            as_stream=is_folder,
        )

    def papers(self) -> DataFrame:
        return load_papers(self.lake, self._earlier_papers())

    def log(self, table: str) -> DataFrame:
        """Read one of the deployed agent's log tables."""
        if self.settings.logs is None:
            raise ValueError(
                f"this job reads the agent's {table}; name their folder in the setting 'logs'"
            )
        return Dataset(self.spark, self.settings.logs).read(table)

    def assessments(self) -> DataFrame:
        """Return the union of the logged feedback and the assessments written by this environment's judge."""
        return self.log("assessments").unionByName(self.lake.table(ASSESSMENTS).read())

    def rubric(self) -> str:
        return load_tuned_rubric(self.lake) or self.settings.rubric

    def index(self) -> SearchIndex:
        return open_index(self.lake, self.embedder, self.settings.index)

    def search(self, search_filter: SearchFilter | None = None) -> HybridSearch:
        model_path = self.settings.learned_reranker
        searcher = open_search(
            self.index(),
            search_filter or SearchFilter.on(*self.settings.filter_columns),
        )
        return replace(
            searcher,
            reranker=(
                LearnedReranker.load(self.spark, model_path) if model_path else None
            ),
        )

    def paper_profile(self) -> TableProfile | None:
        return load_paper_profile(self.lake)

    def agent(self) -> ChatAgent:
        searcher, papers_df = self.search(), self.papers()
        tools = [
            hybrid_search_tool(searcher),
            table_tool(papers_df, self.writer, self.paper_profile()),
        ]
        return ChatAgent(self.writer, tools + latest_paper_tools(searcher, papers_df))

    def setup(self) -> dict[str, object]:
        """Return the current models, prompt and data versions that the agent's answers and their scores depend on."""
        return {
            "writer": self.writer.model.name,
            "judge": self.judge.model.name,
            "embedder": self.embedder.name,
            "reranker": self.settings.learned_reranker,
            "system_prompt": self.settings.system_prompt,
            "index": self.settings.index,
            "index_revision": self.index().revision,
            "papers_version": get_high_water_mark(self.papers()),
        }

    def ingest(self) -> IngestJob:
        settings = self.settings
        return IngestJob(
            self.lake,
            self.feed(),
            (
                RecordedHost(settings.recorded_downloads)
                if settings.recorded_downloads
                else _resolve(settings.fetcher)
            ),
            self.embedder,
            self.parser,
            settings.category,
            replace(DOWNLOAD_LIMITS, **settings.download_limits),
            settings.index,
            self._earlier_papers(),
        )

    def _earlier_papers(self) -> DataFrame | None:
        path = self.settings.earlier_papers
        return self.spark.read.schema(schemas.PAPERS).parquet(path) if path else None

    def _client(self, import_path: str) -> ModelClient:
        return ModelClient(
            self.lake,
            _resolve(import_path),
            replace(DEFAULT_MODEL_LIMITS, **self.settings.model_limits),
        )
