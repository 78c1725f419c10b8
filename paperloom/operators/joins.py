"""Join helpers for very large tables and skewed keys."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, NumericType, StructField

from paperloom.session import materialize

BROADCAST_BYTES = 64 * 1024 * 1024

# Up to this size, shuffling a table is faster than checking whether the shuffle can be avoided.
NEGLIGIBLE_BYTES = 32 * 1024 * 1024

_BYTES_PER_HASHED_ROW = 64
# Salt buckets are hash-partitioned, so each must be smaller than one task's share of rows to keep tasks balanced.
_SALTS_PER_TASK_SHARE = 8


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), frames
    )


def with_opaque_column(frame: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that the optimizer cannot inline.

    Spark copies an expression into every filter that uses it. Wrapping it in a single-element
    ``explode`` ensures that an expensive expression is evaluated once per row.
    """
    return frame.withColumn(name, F.explode(F.array(value)))


def lookup(
    rows: DataFrame, details: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to the lookup table ``details``.

    Adaptive query execution (AQE) splits a hot key across tasks, but only if both sides come directly from a
    shuffle. A lookup table that was just grouped by the key does not, so its partitioning is hidden from the optimizer.
    """
    return rows.join(
        with_opaque_column(details, keys[0], F.col(keys[0])), list(keys), how
    )


def salted_lookup(
    rows: DataFrame,
    details: DataFrame,
    counts: DataFrame,
    salt_hash: Column,
    how: str = "left",
) -> DataFrame:
    """Join like ``lookup``, but salt hot keys. ``counts`` has one row per key, with the key columns and a ``count``.

    A key with more than one task's share of the rows is split into salt buckets by ``salt_hash``, and its ``details``
    are replicated to each bucket. There are fewer hot keys than tasks, which bounds the size of their broadcast.
    ``counts`` is evaluated twice.
    """
    keys = counts.drop("count").columns
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    key_shares = counts.select(
        *keys,
        (F.col("count") / counts.agg(F.sum("count") / num_partitions).scalar()).alias(
            "_shares"
        ),
    )
    hot_keys = F.broadcast(key_shares.filter(F.col("_shares") > 1))
    num_salts = F.coalesce(F.ceil(F.col("_shares") * _SALTS_PER_TASK_SHARE), F.lit(1))

    def add_salt(frame: DataFrame, salt: Column) -> DataFrame:
        return (
            frame.join(hot_keys, keys, "left").withColumn("_part", salt).drop("_shares")
        )

    replicated_details = add_salt(
        details, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        add_salt(rows, F.pmod(salt_hash, num_salts))
        .join(replicated_details, [*keys, "_part"], how)
        .drop("_part")
    )


def auto_salted_lookup(
    rows: DataFrame,
    details: DataFrame,
    keys: DataFrame,
    salt_hash: Column,
    how: str = "left",
) -> DataFrame:
    """Run ``salted_lookup`` with counts from ``keys``, a cheap DataFrame with about the same key distribution as ``rows``.

    If ``rows`` is negligibly small, skip the count and use a plain ``lookup``.
    """
    if _has_negligible_size(rows):
        return lookup(rows, details, keys.columns, how)
    return salted_lookup(
        rows, details, keys.groupBy(*keys.columns).count(), salt_hash, how
    )


def anti_join(
    rows: DataFrame, excluded: DataFrame, keys: Sequence[str], nullable: bool = True
) -> DataFrame:
    """Return the rows whose key does not occur in ``excluded``.

    The comparison is null-safe by default. That prevents bucketed joins, so pass ``nullable=False`` for non-null keys.
    """
    excluded_keys = excluded.select([F.col(key).alias(f"_taken_{key}") for key in keys])
    if not _has_negligible_size(rows):
        excluded_keys = broadcast_if_small(excluded_keys)
    key_pairs = [(F.col(key), F.col(f"_taken_{key}")) for key in keys]
    return rows.join(
        excluded_keys,
        [
            left.eqNullSafe(right) if nullable else left == right
            for left, right in key_pairs
        ],
        "left_anti",
    )


def fits_broadcast(frame: DataFrame) -> bool:
    """Check whether a DataFrame is small enough to broadcast. Triggers a job that evaluates the DataFrame."""
    row_bytes = sum(
        (_size_in_bytes(field) for field in frame.schema),
        F.lit(_BYTES_PER_HASHED_ROW).cast("bigint"),
    )
    return (frame.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_BYTES


def _size_in_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, ArrayType) and isinstance(
        field.dataType.elementType, NumericType
    ):
        size = F.array_size(field.name) * 8
    else:
        size = F.octet_length(F.col(field.name).cast("string"))
    return F.coalesce(size, F.lit(0)) + 8


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Add a broadcast hint if the DataFrame's measured size allows it; otherwise leave it to a shuffle join."""
    return F.broadcast(frame) if fits_broadcast(frame) else frame


def _has_negligible_size(table: DataFrame) -> bool:
    """Check whether Spark's size estimate is within ``NEGLIGIBLE_BYTES``. It is based on file sizes and runs no job."""
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= NEGLIGIBLE_BYTES
    )


def prefilter_by_keys(
    table: DataFrame, wanted: DataFrame, keys: Sequence[str], unique: bool = False
) -> DataFrame:
    """Return a superset of the rows of ``table`` whose key occurs in ``wanted``, which should be cheap to read.

    If the wanted keys are small enough to broadcast, non-matching rows are dropped during the scan, before any
    shuffle. Otherwise the table is returned unfiltered, unless its keys are ``unique``: then a regular semi join
    has no hot keys, and a bucketed table still avoids the shuffle.
    """
    if _has_negligible_size(table):
        return table
    distinct_keys = wanted.select(*keys).distinct()
    if fits_broadcast(distinct_keys):
        return table.join(F.broadcast(distinct_keys), list(keys), "left_semi")
    return table.join(distinct_keys, list(keys), "left_semi") if unique else table


def join_on_rarest_item(
    holders: DataFrame,
    holder_key: str,
    holder_items_col: str,
    queries: DataFrame,
    query_key: str,
    query_items_col: str,
) -> DataFrame:
    """Generate candidate pairs for a set containment join between ``holders`` and ``queries``.

    The result includes every pair where the array ``holder_items_col`` contains all items of ``query_items_col``.
    Each query is joined only to the holders of its rarest item, leaving the caller few pairs to verify. A query with
    no items matches nothing. Keys must be unique, and the two DataFrames must not share any column names.
    """

    def explode_item_hashes(rows: DataFrame, key: str, array_col: str) -> DataFrame:
        return rows.select(key, F.explode(array_col).alias("item")).withColumn(
            "item", F.xxhash64("item")
        )

    query_items = materialize(explode_item_hashes(queries, query_key, query_items_col))
    holder_items = materialize(
        prefilter_by_keys(
            explode_item_hashes(holders, holder_key, holder_items_col),
            query_items,
            ["item"],
        )
    )
    item_counts = lookup(query_items, holder_items.groupBy("item").count(), ["item"])
    rarest_items = item_counts.groupBy(query_key).agg(
        F.min(F.struct("count", "item"))["item"].alias("item")
    )
    candidate_pairs = holder_items.join(rarest_items, "item").drop("item")
    return lookup(
        lookup(candidate_pairs, queries, [query_key], "inner"),
        holders,
        [holder_key],
        "inner",
    )
