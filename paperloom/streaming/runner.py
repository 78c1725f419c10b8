"""Helpers for deduplicating streams and running them until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paperloom.operators.tasks import Batches, map_batches
from paperloom.session import session_settings
from paperloom.sources.lake import Lake
from paperloom.sources.layers import KeyedTable

# These jobs never drop late data, so there is no watermark and state grows with the number of distinct keys.
# RocksDB keeps that state off-heap, and changelog checkpointing keeps commit cost proportional to batch size.
_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_SETTINGS = {
    f"{_STATE_STORE_PREFIX}.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    f"{_STATE_STORE_PREFIX}.rocksdb.changelogCheckpointing.enabled": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.trackTotalNumberOfRows": "false",
}


def without_copies(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key, keeping the first row no matter how late its duplicates arrive.

    Spark deduplicates streams only after the shuffle, so a heavily duplicated key would overload a single task.
    To avoid this skew, each task deduplicates its own rows first.
    """
    return deduplicate_within_batches(stream, keys).dropDuplicates(keys)


def deduplicate_within_batches(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key within each Arrow record batch."""

    def deduplicate(batches: Batches) -> Batches:
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "place", [np.arange(len(batch))]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("place", "min")]
            )
            yield batch.take(first_indices["place_min"].combine_chunks())

    return map_batches(stream, deduplicate, stream.schema)


def process_available(
    stream: DataFrame,
    lake: Lake,
    name: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``handler`` on each micro-batch of the data that has arrived since query ``name`` last ran.

    After a failure, the last batch is replayed with the same batch ID, so ``handler`` must be idempotent.
    """
    writer = (
        stream.writeStream.foreachBatch(handler)
        .outputMode(output_mode)
        .trigger(availableNow=True)
    )
    with session_settings(stream.sparkSession, _STATE_SETTINGS):
        query = writer.start(checkpointLocation=checkpoint_folder(lake, name))
    query.awaitTermination()


def process_until_idle(
    stream: DataFrame, lake: Lake, name: str, handler: Callable[[DataFrame, int], None]
) -> None:
    """Like ``process_available``, for sources that define their own batches and stop advancing once caught up."""
    query = stream.writeStream.foreachBatch(handler).start(
        checkpointLocation=checkpoint_folder(lake, name)
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()


def checkpoint_folder(lake: Lake, name: str) -> str:
    return lake.path("checkpoints", name)


def upsert_aggregate(
    aggregate_df: DataFrame, lake: Lake, name: str, keys: Sequence[str]
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregation into the table ``name``, and return that table."""
    table = KeyedTable(
        lake.spark, lake.path(name), aggregate_df.schema.toNullable().toDDL(), keys
    )
    process_available(
        aggregate_df, lake, name, lambda batch_df, _: table.upsert(batch_df), "update"
    )
    return table.read()
