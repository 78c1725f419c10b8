"""Daily ingestion: find new papers, download, parse and chunk them, and update the search index."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.functions.identifiers import document_path
from paperloom.functions.times import shift_packed_minute
from paperloom.jobs import chunking
from paperloom.jobs.indexing import DEFAULT_INDEX, open_index, update_cells
from paperloom.jobs.tables import (
    CHUNKS,
    DOWNLOAD_LOG,
    FAILED_DOWNLOADS,
    PAPERS,
    PARSED_DOCS,
)
from paperloom.models.embedders import Embedder
from paperloom.models.hosted import HostedModel
from paperloom.operators.feed import (
    DEFAULT_CATEGORY,
    get_papers_submitted_before,
    get_papers_submitted_between,
)
from paperloom.operators.groups import latest_by
from paperloom.operators.joins import prefilter_by_keys
from paperloom.operators.papers import select_paper_metadata
from paperloom.operators.parsing import Parser, parse_plain_text
from paperloom.operators.tasks import CallLimits, split_into_waves
from paperloom.search.index import SearchIndex
from paperloom.sources.fetch import Fetcher, download
from paperloom.sources.lake import Lake
from paperloom.sources.layers import LayeredStore
from paperloom.sources.storage import HadoopPath

log = logging.getLogger(__name__)

# The first run looks back three days. Public hosts request a rate limit of one call every three seconds.
INITIAL_LOOKBACK = timedelta(days=3)
DOWNLOAD_LIMITS = CallLimits(concurrency=1, per_second=1 / 3)
CATCH_UP_ATTEMPTS = 3


def load_papers(lake: Lake, historical_papers: DataFrame | None = None) -> DataFrame:
    """Load the paper table, unioned with any historical papers that predate the lake."""
    papers = lake.table(PAPERS).read()
    return (
        papers if historical_papers is None else historical_papers.unionByName(papers)
    )


def get_high_water_mark(papers: DataFrame) -> int | None:
    """Return the batch ID of the last run that stored papers. Earlier submissions are treated as processed."""
    return papers.agg(F.max("processed")).first()[0]


def get_range_start(papers: DataFrame, minute: int) -> int:
    """Return the start of a run's time range: the high-water mark, or three days before ``minute`` if there is none."""
    fallback = shift_packed_minute(minute, -INITIAL_LOOKBACK)
    high_water_mark = get_high_water_mark(papers)
    return fallback if high_water_mark is None else high_water_mark


@dataclass(frozen=True)
class IngestJob:
    """Incremental ingestion job for one lake.

    The paper table is written last because it holds the high-water mark. A download that is in the download log
    but not in the paper table is therefore incomplete, and the next run resumes it regardless of that run's minute.
    A batch is marked open before its first download, so recovery only needs to check open batches.
    """

    lake: Lake
    feed: DataFrame
    fetcher: Fetcher
    embedder: Embedder | HostedModel
    parser: Parser = parse_plain_text
    category: str = DEFAULT_CATEGORY
    limits: CallLimits = DOWNLOAD_LIMITS
    index_name: str = DEFAULT_INDEX
    earlier_papers: DataFrame | None = None

    @property
    def files(self) -> str:
        """The root folder for downloaded documents, with one subfolder per batch."""
        return self.lake.path("files")

    def index(self) -> SearchIndex:
        return open_index(self.lake, self.embedder, self.index_name)

    def run(self, minute: int) -> None:
        """Ingest papers submitted since the last run. ``minute`` is the run's packed minute and batch ID."""
        for table in (PAPERS, PARSED_DOCS, CHUNKS):
            self.lake.table(table)
        self.download_new(minute)
        self._finish(
            *chunking.list_batches(
                self._unfinished(self._state().properties["open_batches"])
            )
        )
        self._state().commit({}, open_batches=[])

    def catch_up(self, max_attempts: int = CATCH_UP_ATTEMPTS) -> DataFrame:
        """Backfill papers that earlier runs missed and return the outcome of each download.

        They form a separate batch whose ID is the latest unused minute before the high-water mark, so the mark
        does not advance.
        """
        batches = chunking.list_batches(self._papers())
        if not batches:
            return self.lake.table(DOWNLOAD_LOG).read().limit(0)
        batch = high_water_mark = max(batches)
        while batch in batches:
            batch = shift_packed_minute(batch, timedelta(minutes=-1))
        candidates = get_papers_submitted_before(
            self.feed, high_water_mark, self.category
        )
        self._download(
            candidates,
            batch,
            replace(self.limits, attempts=max_attempts),
            retry_failed=True,
        )
        self._finish(batch)
        return self.outcomes(batch)

    def download_new(self, minute: int) -> None:
        """Download the papers in the run's time range that are not yet stored, and log every outcome."""
        start = get_range_start(self._papers(), minute)
        log.info(
            "looking for %s papers published from %d to %d",
            self.category,
            start,
            minute,
        )
        self._download(
            get_papers_submitted_between(self.feed, start, minute, self.category),
            minute,
            self.limits,
        )

    def outcomes(self, batch: int) -> DataFrame:
        """Return the latest download log record for each paper attempted in a batch."""
        return latest_by(
            self.lake.table(DOWNLOAD_LOG).read_partition(batch),
            ["paper_id"],
            ["stored", "tried_at"],
        )

    def progress(self) -> DataFrame:
        """Return each stored paper's status: a ``parsed`` flag and its ``chunks`` and ``indexed`` counts."""

        def count_by_paper(df: DataFrame, alias: str) -> DataFrame:
            return df.groupBy("paper_id").agg(F.count("*").alias(alias))

        papers, documents, chunks = (
            self.lake.table(table).read() for table in (PAPERS, PARSED_DOCS, CHUNKS)
        )
        parsed = documents.select(
            F.col("path").alias("volume_path"), F.lit(True).alias("parsed")
        ).distinct()
        return (
            papers.join(parsed, "volume_path", "left")
            .join(count_by_paper(chunks, "chunks"), "paper_id", "left")
            .join(count_by_paper(self.index().chunks, "indexed"), "paper_id", "left")
            .fillna({"parsed": False, "chunks": 0, "indexed": 0})
            .select("paper_id", "published", "parsed", "chunks", "indexed")
        )

    def store_papers(self, *batches: int) -> None:
        """Append the downloaded papers of these batches to the paper table, marking them complete."""
        self.lake.table(PAPERS).append(
            self._unfinished(batches).withColumn("ingest_ts", F.current_timestamp())
        )

    def _papers(self) -> DataFrame:
        return load_papers(self.lake, self.earlier_papers)

    def _state(self) -> LayeredStore:
        return LayeredStore(self.lake.spark, self.lake.path("ingest_state"), {})

    def _download(
        self,
        candidates: DataFrame,
        batch: int,
        limits: CallLimits,
        retry_failed: bool = False,
    ) -> None:
        download_log = self.lake.table(DOWNLOAD_LOG)
        folder = f"{self.files}/{batch}"
        HadoopPath(self.lake.spark, folder).make_folder()
        state = self._state()
        state.commit(
            {}, open_batches=sorted({batch, *state.properties.get("open_batches", [])})
        )
        is_done = (
            F.col("stored")
            if retry_failed
            else F.col("stored") | (F.col("processed") == batch)
        )
        done = download_log.read().filter(is_done).select("paper_id")
        skip_ids = prefilter_by_keys(
            self._papers().select("paper_id").union(done), candidates, ["paper_id"]
        ).distinct()
        destination_columns = {
            "processed": F.lit(batch),
            "volume_path": document_path(folder, "paper_id"),
        }
        requests = candidates.join(skip_ids, "paper_id", "left_anti").withColumns(
            destination_columns
        )
        for wave in split_into_waves(requests, "paper_id", limits):
            download_log.append(
                download(wave, self.fetcher, limits).withColumn(
                    "tried_at", F.current_timestamp()
                )
            )
        self.lake.table(FAILED_DOWNLOADS).replace_partition(
            self.outcomes(batch).filter(~F.col("stored")), batch
        )

    def _unfinished(self, batches: Sequence[int]) -> DataFrame:
        in_batches = F.col("processed").isin(*batches)
        downloaded = (
            self.lake.table(DOWNLOAD_LOG).read().filter(in_batches & F.col("stored"))
        )
        return downloaded.join(
            self.lake.table(PAPERS).read().filter(in_batches), "paper_id", "left_anti"
        )

    def _finish(self, *batches: int) -> None:
        for batch in batches:
            chunking.parse_folder(
                self.lake, f"{self.files}/{batch}", batch, self.parser
            )
            downloaded = (
                self.lake.table(DOWNLOAD_LOG).read_partition(batch).filter("stored")
            )
            documents = chunking.load_parsed_documents(self.lake, batch)
            documents = documents.filter(F.col("path").startswith(self.files))
            chunking.store_chunks(
                self.lake, batch, documents, select_paper_metadata(downloaded)
            )
        index = self.index()
        index.sync(chunking.chunk_changes(self.lake, index.synced_version))
        update_cells(index)
        if batches:
            self.store_papers(*batches)
        else:
            log.info("no new papers")
