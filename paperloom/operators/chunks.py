"""Build cleaned text chunks from parsed documents and run data quality checks on them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paperloom.functions.identifiers import chunk_key, paper_id_from_path
from paperloom.functions.text import clean_text, fingerprint
from paperloom.operators.documents import extract_text_elements
from paperloom.operators.groups import latest_by
from paperloom.operators.joins import auto_salted_lookup, prefilter_by_keys, union_all
from paperloom.operators.papers import get_current_metadata


def with_paper_ids(documents: DataFrame) -> DataFrame:
    """Derive ``paper_id`` from the document path if the column is missing."""
    if "paper_id" in documents.columns:
        return documents
    return documents.withColumn("paper_id", paper_id_from_path("path"))


def prefilter_papers(documents: DataFrame, papers: DataFrame) -> DataFrame:
    """Return a superset of the documents' paper rows, so a small batch does not shuffle the whole paper table."""
    return prefilter_by_keys(papers, with_paper_ids(documents), ["paper_id"])


def build_text_chunks(documents: DataFrame) -> DataFrame:
    """Return one row per text element, with ``paper_id``, ``chunk_id``, cleaned ``text`` and ``id``.

    Chunks with empty text are kept. Other document columns are copied to each chunk.
    """
    return (
        extract_text_elements(with_paper_ids(documents).drop("path"))
        .withColumnRenamed("element_id", "chunk_id")
        .withColumns(
            {"text": clean_text("content"), "id": chunk_key("paper_id", "chunk_id")}
        )
        .drop("content")
    )


def enrich_chunks(documents: DataFrame, metadata: DataFrame) -> DataFrame:
    """Build chunks and left join paper metadata: one row per match, or one row with nulls if unmatched."""
    return _join_metadata(build_text_chunks(documents), documents, metadata)


def get_latest_chunks(chunks: DataFrame) -> DataFrame:
    """Deduplicate chunks by id, keeping the row from the latest batch."""
    return latest_by(chunks, ["id"], ["processed", "text", "paper_id"])


def build_unique_chunks(documents: DataFrame, papers: DataFrame) -> DataFrame:
    """Build one chunk per id, as an index requires, using the latest batch and current paper metadata."""
    return _join_metadata(
        get_latest_chunks(build_text_chunks(documents)),
        documents,
        get_current_metadata(papers),
    )


def _join_metadata(
    chunks: DataFrame, documents: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Join metadata to chunks. Skewed paper ids are detected from document paths, so no parsing is needed."""
    return auto_salted_lookup(
        chunks,
        metadata,
        with_paper_ids(documents).select("paper_id"),
        F.xxhash64("id", "text"),
    )


def find_key_conflicts(documents: DataFrame) -> DataFrame:
    """Find duplicate chunk ids. ``texts`` is 1 for harmless duplicates and greater than 1 for a conflict."""
    return (
        build_text_chunks(documents)
        .groupBy("id")
        .agg(
            F.count("*").alias("chunks"),
            F.count_distinct(fingerprint("text")).alias("texts"),
            F.count_distinct("processed").alias("batches"),
            F.max("processed").alias("last_processed"),
        )
        .filter(F.col("chunks") > 1)
    )


def summarize_batches(documents: DataFrame, chunks: DataFrame) -> DataFrame:
    """Compute chunk counts and data quality metrics for each batch of documents."""
    # Authors are null only when the join matched no paper; a paper without authors has ''.
    chunk_stats = chunks.groupBy("processed").agg(
        F.count("*").alias("chunks"),
        F.count_distinct("id").alias("distinct_ids"),
        F.count_if(F.col("authors").isNull()).alias("orphan_chunks"),
        F.count_if(F.col("text") == "").alias("empty_chunks"),
        F.sum(F.length("text")).alias("characters"),
    )
    document_counts = documents.groupBy("processed").agg(
        F.count("*").alias("documents")
    )
    return document_counts.join(chunk_stats, "processed", "left").fillna(0)


def reconcile_batches(papers: DataFrame, documents: DataFrame) -> DataFrame:
    """Find papers that were not both stored exactly once and parsed exactly once within a batch.

    Batches older than the oldest retained parser output cannot be reconciled and are excluded.
    """
    oldest_batch = documents.agg(F.min("processed")).scalar()
    stored = papers.filter(F.col("processed") >= oldest_batch).select(
        "processed", "paper_id", F.lit(1).alias("paper")
    )
    parsed = with_paper_ids(documents).select(
        "processed", "paper_id", F.lit(1).alias("parsed")
    )
    paper_rows = F.col("paper_rows")
    parsed_rows = F.col("parsed_rows")
    problem = (
        F.when(parsed_rows == 0, "not_parsed")
        .when(paper_rows == 0, "no_paper")
        .otherwise("repeated")
    )
    return (
        union_all([stored, parsed])
        .groupBy("processed", "paper_id")
        .agg(
            F.count("paper").alias("paper_rows"), F.count("parsed").alias("parsed_rows")
        )
        .filter((paper_rows != 1) | (parsed_rows != 1))
        .withColumn("problem", problem)
    )
