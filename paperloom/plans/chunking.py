"""Plans that chunk and validate stored parser output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.times import current_packed_minute
from paperloom.jobs import chunking
from paperloom.jobs.tables import CHUNKS, PAPERS, PARSED_DOCS, QUARANTINED_DOCS
from paperloom.operators.changes import diff_texts
from paperloom.operators.chunks import summarize_batches, find_key_conflicts
from paperloom.operators.documents import explode_elements
from paperloom.schemas import CHUNK_COLUMNS
from paperloom.sources.dataset import Dataset
from paperloom.sources.lake import Lake, TableSpec


def _create_lake_from_dataset(dataset: Dataset, *tables: TableSpec) -> Lake:
    lake = Lake.scratch(dataset.spark)
    for table in tables:
        lake.attach(table, dataset.path(table.name))
    return lake


def chunk_batch(
    spark: SparkSession, folder: str, batch: int | None = None
) -> DataFrame:
    """Write the enriched chunks of a batch (the latest by default) and return the stored rows."""
    lake = _create_lake_from_dataset(Dataset(spark, folder), PARSED_DOCS, PAPERS)
    batch = chunking.get_latest_batch(lake) if batch is None else batch
    if batch is not None:
        chunking.chunk_batch(lake, batch)
    return lake.table(CHUNKS).read().select(*CHUNK_COLUMNS)


def chunk_backfill(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the chunk table from all stored parser output and return a summary per batch."""
    lake = _create_lake_from_dataset(Dataset(spark, folder), PARSED_DOCS, PAPERS)
    chunking.backfill_chunks(lake)
    return summarize_batches(lake.table(PARSED_DOCS).read(), lake.table(CHUNKS).read())


def parsed_document_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine parsed documents that produce no chunks, and return them with the reason."""
    lake = _create_lake_from_dataset(Dataset(spark, folder), PARSED_DOCS)
    chunking.quarantine_documents(lake)
    return lake.table(QUARANTINED_DOCS).read().select("path", "processed", "reason")


def chunk_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate chunk ids produced by the parsed documents. The index requires unique ids."""
    return find_key_conflicts(Dataset(spark, folder).read_spread("parsed_docs"))


def chunk_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Publish and return the inserts, updates and deletes that sync the index with the latest parser output."""
    dataset = Dataset(spark, folder)
    lake = _create_lake_from_dataset(dataset, PARSED_DOCS)
    changes = chunking.publish_changes(
        lake, dataset.read("indexed_chunks"), chunking.get_latest_batch(lake) or 0
    )
    return diff_texts(changes)


def parse_html_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every web page into the parsed-document table, and return the stored elements in reading order."""
    lake = Lake.scratch(spark)
    chunking.parse_pages(
        lake, Dataset(spark, folder).read_spread("pages"), current_packed_minute()
    )
    page_id = F.substring_index("path", "/", -1).cast("bigint").alias("page_id")
    elements = explode_elements(lake.table(PARSED_DOCS).read())
    return elements.select(page_id, F.col("element_id").cast("int"), "type", "content")
