"""Plans that run the ingest job in a scratch lake, replaying the dataset's recorded downloads in place of the file host."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.config import Settings
from paperloom.environment import Environment
from paperloom.functions.identifiers import FILE_SUFFIX, document_name
from paperloom.jobs.ingest import IngestJob, get_range_start
from paperloom.jobs.tables import CHUNKS, PAPERS, PARSED_DOCS
from paperloom.operators.chunks import reconcile_batches
from paperloom.operators.feed import get_papers_submitted_between
from paperloom.operators.joins import union_all
from paperloom.schemas import CHUNK_COLUMNS, HOSTED_MODEL
from paperloom.sources.dataset import Dataset
from paperloom.sources.lake import Lake

RUN_MINUTE = 202603020500


class _SimulatedCrash(Exception):
    """Raised to abort a run partway through, simulating a crash."""


def _create_trial_ingest(
    dataset: Dataset, knows_papers: bool = True, environment: str = "dev"
) -> IngestJob:
    """Create an ingest job on a scratch lake. By default it continues from the dataset's paper table."""
    lake = Lake.scratch(dataset.spark, environment)
    settings = Settings(
        environment,
        lake.namespace,
        lake.root,
        feed=dataset.path("feed_entries"),
        feed_format="parquet",
        earlier_papers=dataset.path("papers") if knows_papers else None,
        recorded_downloads=dataset.path("downloads"),
        download_limits={
            "concurrency": None,
            "per_second": 100_000,
            "first_wait": 0,
            "calls_per_commit": None,
        },
    )
    return Environment(dataset.spark, settings).ingest()


def daily_ingest(
    spark: SparkSession, folder: str, minute: int = RUN_MINUTE, environment: str = "dev"
) -> DataFrame:
    """Run the daily job from feed to index, and return the chunks that it wrote."""
    dataset = Dataset(spark, folder)
    job = _create_trial_ingest(dataset, environment=environment)
    job.index().adopt(dataset.path("indexed_chunks"), HOSTED_MODEL)
    job.run(minute)
    return job.lake.table(CHUNKS).read_partition(minute).select(*CHUNK_COLUMNS)


def fetch_documents(
    spark: SparkSession, folder: str, minute: int = RUN_MINUTE
) -> DataFrame:
    """Download a run's new papers and return the outcome of each download, including failures."""
    job = _create_trial_ingest(Dataset(spark, folder))
    job.download_new(minute)
    return job.outcomes(minute).select("paper_id", "pdf_url", "stored", "last_status")


def store_new_papers(
    spark: SparkSession, folder: str, minute: int = RUN_MINUTE
) -> DataFrame:
    """Download the papers submitted since the last run, and return the rows added to the paper table."""
    job = _create_trial_ingest(Dataset(spark, folder))
    job.download_new(minute)
    job.store_papers(minute)
    new_papers = job.lake.table(PAPERS).read()
    file_path = F.concat(document_name(job.files, "volume_path"), F.lit(FILE_SUFFIX))
    return new_papers.withColumn("file_path", file_path).drop(
        "volume_path", "ingest_ts"
    )


def ingest_first_run(
    spark: SparkSession, folder: str, minute: int = RUN_MINUTE
) -> DataFrame:
    """Run the initial ingest into an empty lake and return each paper's progress through the pipeline."""
    job = _create_trial_ingest(Dataset(spark, folder), knows_papers=False)
    job.run(minute)
    return job.progress()


def ingest_restart(
    spark: SparkSession,
    folder: str,
    minute: int = RUN_MINUTE,
    stop_after: str = PARSED_DOCS.name,
) -> DataFrame:
    """Test crash recovery: abort a run after it writes ``stop_after``, rerun twice, and count rows per table and batch."""

    def crash_after_write(table_name: str) -> None:
        if table_name == stop_after:
            raise _SimulatedCrash

    dataset = Dataset(spark, folder)
    job = _create_trial_ingest(dataset, knows_papers=False)
    lake = job.lake
    # Seed the lake with copies of earlier batches to verify that recovery leaves them intact.
    for table in (PAPERS, PARSED_DOCS):
        lake.table(table).append(dataset.read(table.name))
    with suppress(_SimulatedCrash):
        replace(
            job, lake=Lake(spark, lake.namespace, lake.root, on_write=crash_after_write)
        ).run(minute)
    job.run(minute)  # Resumes using only the persisted tables
    job.run(minute)  # Idempotency check: must be a no-op
    rows = union_all(
        lake.table(table)
        .read()
        .select(F.lit(table.name).alias("table_name"), "processed")
        for table in (PAPERS, PARSED_DOCS, CHUNKS)
    )
    return rows.groupBy("table_name", "processed").agg(F.count("*").alias("row_count"))


def ingest_missed_papers(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill papers that were listed late or failed to download, and return each download outcome."""
    outcomes = _create_trial_ingest(Dataset(spark, folder)).catch_up()
    return outcomes.select("paper_id", "published", "stored", "attempts", "last_status")


def ingest_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find missing, orphaned or duplicate papers and parsed documents in each batch."""
    dataset = Dataset(spark, folder)
    return reconcile_batches(dataset.read("papers"), dataset.read("parsed_docs"))


def feed_range_scan(
    spark: SparkSession, folder: str, minute: int = RUN_MINUTE
) -> DataFrame:
    """Preview a run without downloading: list the papers in its time range and flag those already stored."""
    dataset = Dataset(spark, folder)
    papers = dataset.read("papers")
    stored_ids = papers.select("paper_id").distinct().withColumn("stored", F.lit(True))
    papers_in_range = get_papers_submitted_between(
        dataset.read("feed_entries"), get_range_start(papers, minute), minute
    )
    return (
        papers_in_range.drop("authors", "summary")
        .join(stored_ids, "paper_id", "left")
        .fillna(False)
    )
