"""Change data feed operators for chunks. A feed has one row per id, table version and change type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.text import fingerprint
from paperloom.operators.groups import latest_by
from paperloom.operators.joins import broadcast_if_small, lookup, prefilter_by_keys
from paperloom.operators.papers import get_current_metadata
from paperloom.schemas import CHUNK_COLUMNS, METADATA_COLUMNS
from paperloom.session import materialize

INSERT, DELETE = "insert", "delete"
BEFORE_UPDATE = "update_preimage"
AFTER_UPDATE = "update_postimage"

# Sort order for changes to the same id; the highest takes precedence. The columns after title are
# only tie-breakers that keep the result deterministic.
_PRECEDENCE_COLUMNS = (
    *("commit_version", "live", "text", "title"),
    *("year", "summary", "paper_id", "chunk_id", "authors", "month", "day"),
)


def precedence_key(struct_name: str | None = None) -> Column:
    """Build the sort key for the states of an id, from top-level columns or from the struct ``struct_name``."""
    return F.struct(
        *[
            F.col(f"{struct_name}.{name}" if struct_name else name)
            for name in _PRECEDENCE_COLUMNS
        ]
    )


def resolve_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the final state of each id in the feed: the chunk columns, ``commit_version`` and ``live``."""
    effective = changes.filter(F.col("change_type").isin(INSERT, AFTER_UPDATE, DELETE))
    is_live = F.col("change_type") != DELETE
    columns = [
        F.when(is_live, F.col(name)).alias(name)
        for name in CHUNK_COLUMNS
        if name != "id"
    ]
    return latest_by(
        effective.select("id", "commit_version", is_live.alias("live"), *columns),
        ["id"],
        _PRECEDENCE_COLUMNS,
    )


def appends_to_changes(chunks: DataFrame, version: int | None = None) -> DataFrame:
    """Convert chunks to inserts at ``version``, which defaults to each row's ``processed`` batch."""
    commit_version = (
        F.col("processed") if version is None else F.lit(version).cast("bigint")
    )
    return chunks.select(
        *CHUNK_COLUMNS,
        F.lit(INSERT).alias("change_type"),
        commit_version.alias("commit_version"),
    )


def snapshot_to_changes(
    chunks: DataFrame, indexed_chunks: DataFrame, version: int
) -> DataFrame:
    """Build the change feed that syncs the index to each paper's latest batch in ``chunks``.

    Papers absent from ``chunks`` are left unchanged, so a failed parse deletes nothing. New chunks of an indexed
    paper inherit its metadata; chunks of a new paper get theirs from the next metadata refresh.
    """
    chunks = materialize(
        chunks.select("paper_id", "chunk_id", "text", "id", "processed")
    )
    latest_batches = materialize(
        chunks.groupBy("paper_id").agg(F.max("processed").alias("last_batch"))
    )
    old_chunks = indexed_chunks.select(*CHUNK_COLUMNS).join(
        broadcast_if_small(latest_batches), "paper_id", "left_semi"
    )
    metadata = latest_by(
        old_chunks.select("paper_id", "id", *METADATA_COLUMNS), ["paper_id"], ["id"]
    ).drop("id")
    enriched = lookup(
        chunks, latest_batches.join(metadata, "paper_id", "left"), ["paper_id"]
    )
    new_chunks = latest_by(
        enriched.filter(F.col("processed").eqNullSafe(F.col("last_batch"))),
        ["id"],
        ["text", "paper_id"],
    )

    def nest_columns(df: DataFrame, struct_name: str) -> DataFrame:
        return df.select("id", F.struct(*CHUNK_COLUMNS).alias(struct_name))

    def build_change(change_type: str, struct_name: str) -> Column:
        return F.col(struct_name).withField("change_type", F.lit(change_type))

    update_rows = F.array(
        build_change(BEFORE_UPDATE, "old"), build_change(AFTER_UPDATE, "new")
    )
    change_rows = (
        F.when(F.col("old").isNull(), F.array(build_change(INSERT, "new")))
        .when(F.col("new").isNull(), F.array(build_change(DELETE, "old")))
        .when(F.col("old.text") != F.col("new.text"), update_rows)
    )
    return (
        nest_columns(old_chunks, "old")
        .join(nest_columns(new_chunks, "new"), "id", "full")
        .select(F.inline(change_rows))
        .withColumns(
            {
                "commit_ts": F.current_timestamp(),
                "commit_version": F.lit(version).cast("bigint"),
            }
        )
    )


def diff_texts(changes: DataFrame) -> DataFrame:
    """Collapse a single feed version to one row per id: 'insert', 'update' or 'delete', with the old and new text."""
    is_old = F.col("change_type").isin(DELETE, BEFORE_UPDATE)
    return changes.groupBy("id").agg(
        F.max(F.substring_index("change_type", "_", 1)).alias("change_type"),
        F.max(F.when(is_old, F.col("text"))).alias("old_text"),
        F.max(F.when(~is_old, F.col("text"))).alias("new_text"),
    )


def get_metadata_updates(chunks: DataFrame, papers: DataFrame) -> DataFrame:
    """Return the chunks with stale metadata, updated with the values from their paper's current row.

    Metadata is compared by hash, so the text and vectors of unchanged chunks are not shuffled.
    """
    metadata_hash = fingerprint(*METADATA_COLUMNS)
    chunk_hashes = chunks.select("id", "paper_id", metadata_hash.alias("held"))
    current_metadata = get_current_metadata(papers).withColumn("current", metadata_hash)
    stale = lookup(chunk_hashes, current_metadata, ["paper_id"], "inner").filter(
        F.col("held") != F.col("current")
    )
    updates = materialize(stale.select("id", *METADATA_COLUMNS))
    return prefilter_by_keys(
        chunks.drop(*METADATA_COLUMNS), updates, ["id"], unique=True
    ).join(updates, "id")
