"""Jobs that populate the parsed-document and chunk tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.identifiers import paper_id_from_path
from paperloom.jobs.tables import (
    CHUNK_CHANGES,
    CHUNKS,
    DOWNLOAD_LOG,
    PAPERS,
    PARSED_DOCS,
    QUARANTINED_DOCS,
    UNREADABLE_FILES,
)
from paperloom.operators.changes import DELETE, appends_to_changes, snapshot_to_changes
from paperloom.operators.chunks import (
    enrich_chunks,
    get_latest_chunks,
    prefilter_papers,
    build_text_chunks,
)
from paperloom.operators.documents import decode_and_materialize, get_rejected_documents
from paperloom.operators.joins import broadcast_if_small, prefilter_by_keys, union_all
from paperloom.operators.lengths import chunk_lengths
from paperloom.operators.papers import select_paper_metadata
from paperloom.operators.parsing import EMPTY_FILE, Parser, parse_html, parse_plain_text
from paperloom.session import materialize, run_concurrently
from paperloom.sources.files import (
    list_empty_files,
    small_file_settings,
    read_binary_files,
    read_document_files,
)
from paperloom.sources.lake import Lake
from paperloom.sources.layers import LayeredStore, LayeredTable

PAGE_FOLDER = "pages/"

# Chunk IDs overwritten by each chunk table write. The ``batches`` property maps each batch to its latest version.
_WRITE_LOG_TABLES = {"replaced": LayeredTable("id string, commit_version bigint")}


def parse_folder(
    lake: Lake, folder: str, batch: int, parser: Parser = parse_plain_text
) -> None:
    """Parse a folder's files into one batch of parsed documents and quarantine unreadable files.

    Parsing is expensive, so files already in the batch are skipped.
    """
    documents_table = lake.table(PARSED_DOCS)
    files = read_binary_files(lake.spark, folder)
    parsed_paths = documents_table.read_partition(batch).select("path")
    if not parsed_paths.isEmpty():
        files = files.join(broadcast_if_small(parsed_paths), "path", "left_anti")
    with small_file_settings(lake.spark):
        parsed = materialize(parser(files).hint("rebalance", "path"))
    empty_files = list_empty_files(lake.spark, folder).withColumn(
        "error", F.lit(EMPTY_FILE)
    )
    unreadable_files = parsed.select("path", "error").dropna().unionByName(empty_files)
    run_concurrently(
        lake.spark,
        lambda: lake.table(UNREADABLE_FILES).replace_partition(unreadable_files, batch),
        lambda: documents_table.append(
            parsed.filter(F.col("error").isNull()).withColumn("processed", F.lit(batch))
        ),
    )


def parse_pages(lake: Lake, pages: DataFrame, batch: int) -> None:
    """Parse rows of ``page_id`` and ``html`` and overwrite the batch's partition of parsed documents.

    Each path ends with the page ID, which becomes the chunks' ``paper_id``. Pages with no elements are quarantined.
    """
    files = pages.select(
        F.concat(F.lit(PAGE_FOLDER), "page_id").alias("path"),
        F.col("html").alias("content"),
    )
    parsed = materialize(parse_html(files))
    run_concurrently(
        lake.spark,
        lambda: lake.table(UNREADABLE_FILES).replace_partition(
            parsed.filter(F.col("error").isNotNull()), batch
        ),
        lambda: lake.table(PARSED_DOCS).replace_partition(
            parsed.filter(F.col("error").isNull()), batch
        ),
    )


def list_batches(df: DataFrame) -> list[int]:
    """Return the distinct batch IDs, oldest first. There is at most one per run."""
    return sorted(
        row["processed"] for row in df.select("processed").distinct().collect()
    )


def get_latest_batch(lake: Lake) -> int | None:
    """Return the latest batch ID of the parsed documents, or None if the table is empty."""
    return lake.table(PARSED_DOCS).read().agg(F.max("processed")).first()[0]


def chunk_batch(lake: Lake, batch: int) -> None:
    """Chunk one batch of parsed documents and enrich the chunks with metadata from the paper table."""
    documents = load_parsed_documents(lake, batch)
    store_chunks(
        lake,
        batch,
        documents,
        select_paper_metadata(prefilter_papers(documents, lake.table(PAPERS).read())),
    )


def load_parsed_documents(lake: Lake, batch: int | None = None) -> DataFrame:
    """Load the parsed documents of one batch, or of all batches, and add ``paper_id``.

    The ID is derived from the file name. The few downloaded papers whose IDs are not valid file names, such as
    those containing a slash, are looked up in the download log instead.
    """
    in_batch = F.lit(True) if batch is None else F.col("processed") == batch
    documents = lake.table(PARSED_DOCS).read_spread().filter(in_batch)
    path_id = paper_id_from_path("path")
    if not lake.has(DOWNLOAD_LOG):
        return documents.withColumn("paper_id", path_id)
    log_df = (
        lake.table(DOWNLOAD_LOG)
        .read()
        .filter(in_batch & F.col("stored"))
        .withColumnRenamed("volume_path", "path")
    )
    id_overrides = broadcast_if_small(
        log_df.filter(F.col("paper_id") != path_id).select("path", "paper_id")
    )
    return documents.join(id_overrides, "path", "left").withColumn(
        "paper_id", F.coalesce("paper_id", path_id)
    )


def store_chunks(
    lake: Lake, batch: int, documents: DataFrame, metadata: DataFrame
) -> None:
    """Overwrite a batch's chunk partition and quarantine documents that produce no chunks."""
    documents = decode_and_materialize(documents)
    allocate_version(lake, [batch])
    run_concurrently(
        lake.spark,
        lambda: lake.table(QUARANTINED_DOCS).replace_partition(
            get_rejected_documents(documents), batch
        ),
        lambda: lake.table(CHUNKS).replace_partition(
            enrich_chunks(documents, metadata), batch
        ),
    )


def backfill_chunks(lake: Lake) -> None:
    """Rechunk all stored batches in one pass. Batches whose parser output no longer exists keep their chunks."""
    parsed = lake.table(PARSED_DOCS).read()
    documents = decode_and_materialize(load_parsed_documents(lake))
    lake.table(QUARANTINED_DOCS).replace_partitions(
        get_rejected_documents(documents), covering=parsed
    )
    allocate_version(lake, list_batches(parsed))
    chunks = enrich_chunks(documents, select_paper_metadata(lake.table(PAPERS).read()))
    lake.table(CHUNKS).replace_partitions(chunks, covering=parsed)


def quarantine_documents(lake: Lake) -> None:
    """Revalidate all parsed documents and quarantine those that produce no chunks, with the rejection reason."""
    documents = lake.table(PARSED_DOCS).read_spread()
    lake.table(QUARANTINED_DOCS).replace_partitions(
        get_rejected_documents(documents), covering=documents
    )


def allocate_version(
    lake: Lake, batches: Sequence[int] = (), above: int | None = None
) -> int:
    """Allocate a monotonically increasing version for an upcoming write of these batches to the chunk table."""
    write_log = _open_write_log(lake)
    batch_versions = write_log.properties.get("batches", {})
    version = max(
        write_log.properties.get("version", 0) + 1, (above or 0) + 1, *batches
    )
    layers = {}
    state = {
        "version": version,
        "batches": batch_versions | dict.fromkeys(map(str, batches), version),
    }
    if rewritten_batches := [
        batch for batch in batches if str(batch) in batch_versions
    ]:
        replaced = (
            lake.table(CHUNKS).read().filter(F.col("processed").isin(rewritten_batches))
        )
        layers["replaced"], state["replaced_in"] = (
            replaced.withColumn("commit_version", F.lit(version)),
            version,
        )
    write_log.commit(layers, **state)
    return version


def chunk_changes(lake: Lake, after: int | None = None) -> DataFrame:
    """Return the change feed that brings an index from chunk table version ``after`` to the current version.

    Batches may be written or rewritten in any order: each ID resolves to its chunk in the latest batch containing it,
    or is deleted. Unchanged batches are read only if they can affect the result, so a daily run skips them.
    """
    write_log = _open_write_log(lake)
    chunks = lake.table(CHUNKS).read()
    version = write_log.properties.get("version", 0)
    if after is None:
        return appends_to_changes(get_latest_chunks(chunks), version)
    batch_versions = {
        int(batch): latest
        for batch, latest in write_log.properties.get("batches", {}).items()
    }
    changed_batches = {
        batch for batch, latest in batch_versions.items() if latest > after
    }
    is_changed = F.col("processed").isin(*changed_batches)
    is_in_order = max(batch_versions.keys() - changed_batches, default=0) < min(
        changed_batches, default=version + 1
    )
    if is_in_order and write_log.properties.get("replaced_in", after) <= after:
        return appends_to_changes(get_latest_chunks(chunks.filter(is_changed)), version)

    replaced = write_log.read("replaced").filter(F.col("commit_version") > after)
    affected_ids = chunks.filter(is_changed).select("id").union(replaced.select("id"))
    candidates = prefilter_by_keys(chunks, affected_ids, ["id"]).join(
        affected_ids, "id", "left_semi"
    )
    # An ID that still has a chunk also gets an insert, which takes precedence over its delete.
    deletes = replaced.withColumn("change_type", F.lit(DELETE))
    return union_all(
        [appends_to_changes(get_latest_chunks(candidates), version), deletes]
    )


def _open_write_log(lake: Lake) -> LayeredStore:
    return LayeredStore(lake.spark, lake.path("chunk_writes"), _WRITE_LOG_TABLES)


def publish_changes(lake: Lake, indexed_chunks: DataFrame, version: int) -> DataFrame:
    """Diff the latest parsed chunks against an index, then store and return the diff as one change table version."""
    changes_table = lake.table(CHUNK_CHANGES)
    chunks = build_text_chunks(load_parsed_documents(lake))
    changes_table.replace_partition(
        snapshot_to_changes(chunks, indexed_chunks, version), version
    )
    return changes_table.read_partition(version)


def read_chunk_lengths(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``length`` of every text chunk in a folder of parsed JSON documents, reading each file once."""
    with small_file_settings(spark):
        return materialize(chunk_lengths(read_document_files(spark, folder)))
