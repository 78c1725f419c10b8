"""The command that runs the streaming jobs."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame

from paperloom.cli.arguments import argument, output_option
from paperloom.environment import Environment
from paperloom.jobs.indexing import update_cells
from paperloom.sources.dataset import read_stream
from paperloom.streaming import ingest, monitoring
from paperloom.streaming.traces import IDLE_TIMEOUT, TraceAssembler

# Streaming jobs that depend only on their input stream, as job name -> (job function, source table).
_MONITORS = {
    "responses": (monitoring.responses, "response_events"),
    "endpoint-health": (monitoring.endpoint_health, "agent_requests"),
    "trace-alerts": (monitoring.trace_alerts, "spans"),
    "feedback-pairs": (monitoring.feedback_pairs, "assessments"),
}


@argument("job", choices=["files", "feed", "documents", "index", "traces", *_MONITORS])
@argument("source", help="folder in which files land")
@argument(
    "--format", dest="file_format", default="parquet", choices=["parquet", "json"]
)
@argument("--files-per-batch", type=int)
@argument(
    "--quiet-minutes",
    dest="quiet",
    type=lambda minutes: timedelta(minutes=float(minutes)),
    help="after so long without news, a trace is published, or a folder in an object store is no longer listed",
)
@output_option
def stream(
    env: Environment,
    job: str,
    source: str,
    file_format: str,
    files_per_batch: int | None,
    quiet: timedelta | None,
) -> DataFrame:
    """Incrementally update a streaming table from the files in a landing folder.

    The files, documents and index jobs also update the search index.
    """

    def read_source(table: str) -> DataFrame:
        return read_stream(env.spark, table, source, file_format, files_per_batch)

    match job:
        case "files":
            feed_df, index = env.feed_updates(), env.index()
            chunks_df = ingest.chunk_landed_files(
                env.lake, source, feed_df, env.parser, files_per_batch, index, quiet
            )
            update_cells(env.index())
            return chunks_df
        case "feed":
            return ingest.papers_to_download(
                env.lake,
                read_source("feed_entries"),
                env.papers(),
                env.settings.category,
            )
        case "documents":
            chunks_df = ingest.chunk_documents(
                env.lake, read_source("parsed_docs"), env.papers(), env.index()
            )
            update_cells(env.index())
            return chunks_df
        case "index":
            ingest.sync_index(env.lake, read_source("chunk_changes"), env.index())
            update_cells(env.index())
            return env.index().chunks.drop("embedding")
        case "traces":
            return TraceAssembler(env.lake, env.log("traces")).follow(
                read_source("spans"), quiet or IDLE_TIMEOUT
            )
        case _:
            run_monitor, table = _MONITORS[job]
            return run_monitor(env.lake, read_source(table))


COMMANDS = (stream,)
