"""Commands that maintain the paper table, the chunk table and the search index."""

from __future__ import annotations

from pyspark.sql import DataFrame

from paperloom.cli.arguments import argument, output_option
from paperloom.environment import Environment
from paperloom.functions.times import current_packed_minute
from paperloom.jobs import chunking, indexing
from paperloom.jobs.monitoring import store_paper_profile
from paperloom.operators.chunks import reconcile_batches
from paperloom.operators.profiles import approximate_profile
from paperloom.schemas import METADATA_COLUMNS, PAGES


@argument("--minute", type=int, help="the run as yyyyMMddHHmm in UTC (default: now)")
def ingest(env: Environment, minute: int | None) -> None:
    """Download, parse, chunk and index the papers submitted since the last run."""
    env.ingest().run(minute or current_packed_minute())


@output_option
def catch_up(env: Environment) -> DataFrame:
    """Ingest the papers that earlier runs missed."""
    return (
        env.ingest()
        .catch_up()
        .select("paper_id", "stored", "attempts", "last_status", "error")
    )


@output_option
def reconcile(env: Environment) -> DataFrame:
    """List the papers that a batch did not store exactly once and parse exactly once."""
    return reconcile_batches(env.papers(), chunking.load_parsed_documents(env.lake))


@argument("pages", help="Parquet table with the columns page_id and html")
@argument(
    "--batch",
    type=int,
    required=True,
    help="a batch of their own, as yyyyMMddHHmm; it is replaced if it exists",
)
def add_pages(env: Environment, pages: str, batch: int) -> None:
    """Parse and chunk crawled web pages. The next sync adds their chunks to the index."""
    chunking.parse_pages(env.lake, env.spark.read.schema(PAGES).parquet(pages), batch)
    chunking.chunk_batch(env.lake, batch)


@argument("--batch", type=int, help="one batch, as yyyyMMddHHmm")
def backfill(env: Environment, batch: int | None) -> None:
    """Rebuild the chunk table, or one batch of it, from the stored parser output."""
    if batch is None:
        chunking.backfill_chunks(env.lake)
    else:
        chunking.chunk_batch(env.lake, batch)


@argument(
    "--compare",
    action="store_true",
    help="also make each paper's chunks those of its latest parse alone",
)
def sync_index(env: Environment, compare: bool) -> None:
    """Apply the chunk table's changes to the search index, or build the index if it does not exist."""
    index = env.index()
    index.sync(chunking.chunk_changes(env.lake, index.synced_version))
    if compare:
        version = chunking.allocate_version(env.lake, above=index.synced_version)
        index.sync(chunking.publish_changes(env.lake, index.chunks, version))
        index.refresh_metadata(env.papers())
    indexing.update_cells(index)


def cluster_index(env: Environment) -> None:
    """Cluster the index's vectors into cells so that searches can avoid a full scan."""
    indexing.cluster_index(env.index(), env.settings.filter_columns)


def pack_keywords(env: Environment) -> None:
    """Compact the keyword index after repeated syncs have left small segments and stale chunks."""
    index = env.index()
    index.pack_keywords()
    indexing.update_cells(index)


@output_option
def pending_vectors(env: Environment) -> DataFrame:
    """List the chunks that have failed to embed so far. Every sync retries them."""
    return indexing.report_pending_embeddings(env.index())


@output_option
def refresh_metadata(env: Environment) -> DataFrame:
    """Update indexed chunks with their paper's current metadata."""
    index = env.index()
    updated_df = index.refresh_metadata(env.papers())
    indexing.update_cells(index)
    return updated_df.select("id", *METADATA_COLUMNS)


@output_option
def repair_vectors(env: Environment) -> DataFrame:
    """Re-embed indexed chunks whose vector is missing or invalid."""
    index = env.index()
    repaired_df = index.repair_vectors()
    indexing.update_cells(index)
    return repaired_df.select("id", "paper_id")


@output_option
def profile_papers(env: Environment) -> DataFrame:
    """Rebuild the paper table's sample values and value dictionary, and estimate each column's cardinality."""
    store_paper_profile(env.lake, env.papers())
    return approximate_profile(env.papers())


COMMANDS = (
    ingest,
    catch_up,
    reconcile,
    add_pages,
    backfill,
    sync_index,
    cluster_index,
    pack_keywords,
    pending_vectors,
    refresh_metadata,
    repair_vectors,
    profile_papers,
)
