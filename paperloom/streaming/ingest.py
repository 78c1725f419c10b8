"""Streaming ingestion of the feed, landed files and parser output into the search index."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom import schemas
from paperloom.functions.identifiers import chunk_key, document_name
from paperloom.functions.text import clean_text
from paperloom.functions.times import current_packed_minute
from paperloom.operators.changes import appends_to_changes
from paperloom.operators.chunks import enrich_chunks, prefilter_papers
from paperloom.operators.documents import (
    decode_and_materialize,
    get_rejected_documents,
    extract_text_elements,
)
from paperloom.operators.feed import (
    DEFAULT_CATEGORY,
    LISTING_ORDER,
    in_category,
    listings,
)
from paperloom.operators.groups import latest_by
from paperloom.operators.joins import lookup, prefilter_by_keys, union_all
from paperloom.operators.papers import get_current_metadata, select_paper_metadata
from paperloom.operators.parsing import Parser, parse_plain_text
from paperloom.search.index import SearchIndex
from paperloom.session import materialize
from paperloom.sources.lake import Lake, TableSpec
from paperloom.sources.landing import stream_landed_files
from paperloom.sources.layers import LayeredStore, LayeredTable
from paperloom.sources.storage import HadoopPath
from paperloom.streaming.runner import (
    checkpoint_folder,
    upsert_aggregate,
    process_available,
    process_until_idle,
    without_copies,
)

# Partitioned by micro-batch for idempotency: a replayed batch overwrites its own partition.
FILE_CHUNKS = TableSpec(
    "file_chunks",
    f"pdf_url string, {schemas.CHUNKS}, micro_batch bigint",
    "micro_batch",
)
STREAMED_CHUNKS = TableSpec(
    "streamed_chunks",
    f"{schemas.CHUNKS}, processed bigint, micro_batch bigint",
    "micro_batch",
)
STREAMED_QUARANTINE = TableSpec(
    "streamed_quarantine",
    f"{schemas.PARSED_DOCS}, reason string, micro_batch bigint",
    "micro_batch",
)
UNREADABLE_LANDED_FILES = TableSpec(
    "unreadable_landed_files", "path string, error string"
)


def chunk_landed_files(
    lake: Lake,
    folder: str,
    feed: DataFrame,
    parser: Parser = parse_plain_text,
    files_per_batch: int | None = None,
    index: SearchIndex | None = None,
    closed_after: timedelta | None = None,
) -> DataFrame:
    """Parse and chunk new files in a landing directory, and return the chunks from all runs so far.

    File names are derived from URLs by ``document_path``. The latest feed entry for a URL provides the paper ID and
    metadata; if there is none, the URL is used as the ID. If ``index`` is given, the chunks are also synced to it.
    Only modified directories are listed; see ``sources.landing`` for details and for ``closed_after``. A streaming
    ``feed`` is also read incrementally, whereas a static one is scanned for every micro-batch.
    """
    folder = str(HadoopPath(lake.spark, folder))
    chunks_table = lake.table(FILE_CHUNKS)
    unreadable_table = lake.table(UNREADABLE_LANDED_FILES)
    entries_df = select_paper_metadata(listings(feed), "pdf_url", *LISTING_ORDER)
    entries_df = (
        _store_entries_by_url(lake, entries_df)
        if entries_df.isStreaming
        else entries_df
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        parsed_df = materialize(parser(batch_df))
        unreadable_table.append_new(
            parsed_df.filter(F.col("error").isNotNull()), ["path"]
        )
        docs_df = parsed_df.select(
            document_name(folder, "path").alias("pdf_url"), "parsed_content"
        )
        cleaned_df = extract_text_elements(docs_df).withColumns(
            {"chunk_id": F.col("element_id"), "text": clean_text("content")}
        )
        in_range_df = entries_df.filter(
            F.col("pdf_url").between(
                *docs_df.agg(F.min("pdf_url"), F.max("pdf_url")).first()
            )
        )
        metadata_df = latest_by(
            prefilter_by_keys(in_range_df, docs_df, ["pdf_url"]),
            ["pdf_url"],
            LISTING_ORDER,
        )
        enriched_df = lookup(cleaned_df, metadata_df, ["pdf_url"]).withColumn(
            "paper_id", F.coalesce("paper_id", "pdf_url")
        )
        chunks_table.replace_partition(
            enriched_df.withColumn("id", chunk_key("paper_id", "chunk_id")), batch_id
        )
        if index:
            version = max(current_packed_minute(), (index.synced_version or 0) + 1)
            index.sync(
                appends_to_changes(chunks_table.read_partition(batch_id), version)
            )

    log_path = f"{checkpoint_folder(lake, FILE_CHUNKS.name)}/landed"
    files_df = stream_landed_files(
        lake.spark, folder, log_path, files_per_batch, closed_after
    )
    process_until_idle(files_df, lake, FILE_CHUNKS.name, process_batch)
    return chunks_table.read().drop("micro_batch")


def _store_entries_by_url(lake: Lake, entries_df: DataFrame) -> DataFrame:
    """Persist streamed feed entries, range-partitioned by URL, and return all entries so far.

    New papers have URLs that sort close together, so the lookup for their batch can skip the other files.
    """
    spec = LayeredTable(
        entries_df.schema.toNullable().toDDL(), union_all, sort_by=["pdf_url"]
    )
    store = LayeredStore(lake.spark, lake.path("listings_by_url"), {"entries": spec})
    process_available(
        entries_df,
        lake,
        "listings_by_url",
        lambda batch_df, _: store.commit({"entries": batch_df}),
    )
    return store.read("entries")


def chunk_documents(
    lake: Lake,
    documents: DataFrame,
    papers: DataFrame,
    index: SearchIndex | None = None,
) -> DataFrame:
    """Chunk a stream of parsed documents, and return the chunks from all runs so far.

    Each chunk is enriched with its paper's metadata as of processing time, or nulls if the paper is not stored yet.
    If ``index`` is given, each batch's chunks are also synced to it.
    """
    chunks_table = lake.table(STREAMED_CHUNKS)
    quarantine_table = lake.table(STREAMED_QUARANTINE)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df = decode_and_materialize(batch_df)
        quarantine_table.replace_partition(get_rejected_documents(batch_df), batch_id)
        chunks_table.replace_partition(
            enrich_chunks(
                batch_df, get_current_metadata(prefilter_papers(batch_df, papers))
            ),
            batch_id,
        )
        if index:
            index.sync(appends_to_changes(chunks_table.read_partition(batch_id)))

    process_available(documents, lake, STREAMED_CHUNKS.name, process_batch)
    return chunks_table.read().drop("micro_batch")


def sync_index(lake: Lake, changes: DataFrame, index: SearchIndex) -> None:
    """Apply a stream of chunk changes to the index."""
    process_available(
        changes, lake, "index_sync", lambda batch_df, _: index.sync(batch_df)
    )


def papers_to_download(
    lake: Lake, feed: DataFrame, papers: DataFrame, category: str = DEFAULT_CATEGORY
) -> DataFrame:
    """Process a stream of feed entries, and return the category's papers that are listed but not yet stored.

    The persisted table holds the latest listing of every paper. A later listing can change a paper's category,
    and a download completes without producing a new listing, so both filters are applied at read time.
    """
    # Explode each entry into two rows: the entry itself, and a row with a null entry_id to count distinct listing times.
    details = F.struct(
        "title", "pdf_url", "published", in_category(category).alias("wanted")
    )
    deduplicated_df = (
        listings(feed)
        .select("paper_id", *LISTING_ORDER, details.alias("details"))
        .withColumn("entry_id", F.explode(F.array("entry_id", F.lit(None))))
        .transform(without_copies, ["paper_id", *LISTING_ORDER])
    )
    latest_df = (
        deduplicated_df.groupBy("paper_id")
        .agg(
            F.max_by("details", F.struct(*LISTING_ORDER)).alias("details"),
            F.min("listed_at").alias("first_listed"),
            F.count_if(F.col("entry_id").isNull()).alias("listings"),
        )
        .select("paper_id", "details.*", "first_listed", "listings")
    )
    listings_df = upsert_aggregate(latest_df, lake, "paper_listings", ["paper_id"])
    return (
        listings_df.filter("wanted")
        .drop("wanted")
        .join(papers.select("paper_id").distinct(), "paper_id", "left_anti")
    )
