"""Assign indivisible groups of rows to size-balanced shards using Karmarkar-Karp differencing.

The largest groups, as many as fit in one task, form the partial partition with the widest spread. The remaining groups
are distributed round-robin into batches, and each batch is differenced against its proportional share of that
partition. Each batch returns only its subset totals, which form another partial partition. These are merged
recursively with the same algorithm until one remains.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from itertools import zip_longest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.llm.frames import (
    hash_prefix,
    materialize_summary,
    packed,
    unpack_columns,
    with_preceding_total,
    with_global_rank,
)
from paperloom.operators.joins import broadcast_if_small, salted_lookup
from paperloom.session import materialize, ship_package

GROUPS_PER_BATCH = 20_000


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    size: Column,
    group: Column,
    batch_groups: int = GROUPS_PER_BATCH,
) -> DataFrame:
    """Add ``shard`` and ``slot``, the zero-based row number within the shard, ordered by a hash of ``doc_id`` and group.

    Rows with the same ``group`` go to the same shard. ``group`` should be a short key, such as a digest. Null is a
    valid group, and a null or negative ``size`` is treated as 0. Duplicate rows get distinct slots. A group larger than
    the average shard size fills one shard, and the remaining shards are balanced. Empty input produces no rows.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    ship_package(documents.sparkSession)
    size = F.greatest(size.cast("long"), F.lit(0))
    group = F.struct(group.alias("key"))
    rows = packed(documents, group=group, size=size, draw=F.xxhash64("doc_id", group))
    groups = materialize(
        rows.groupBy("group").agg(
            F.sum("size").alias("size"), F.count("*").alias("count")
        )
    )
    group_shards = _assign_group_shards(groups.drop("count"), num_shards, batch_groups)
    assigned = salted_lookup(
        rows, group_shards, groups.drop("size"), F.col("draw"), "inner"
    )
    # Slot numbering scans the rows twice, so materialize to avoid recomputing the join and shuffling both sides again.
    bucketed = materialize(assigned.drop("group", "size")).withColumn(
        "slice", hash_prefix(documents.sparkSession, "draw")
    )
    with_slots = with_preceding_total(
        bucketed, ["shard"], ["draw"], F.lit(1)
    ).withColumnRenamed("preceding", "slot")
    return unpack_columns(with_slots, "shard", "slot")


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write Parquet to a new directory, with one ``shard=<n>`` partition per shard and rows sorted by ``slot``."""
    sorted_df = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def partition_by_differencing(
    sizes: list[int], loads: list[float], partial_ids: list[int] | None = None
) -> np.ndarray:
    """Return the shard index of each item, given the initial shard ``loads``.

    The loads form one partial partition. Each item forms its own, or is a subset of the one given by ``partial_ids``.
    The two partitions with the largest spread are repeatedly merged, pairing the heaviest subset of one with the
    lightest of the other, until one remains.
    """
    num_shards = len(loads)
    # Union-find: a subset is (total, lowest member id). Shards have lower ids than all items, so they become the roots.
    parents = list(range(num_shards + len(sizes)))

    def make_heap_entry(
        subsets: list[tuple[float, int]],
    ) -> tuple[float, list[tuple[float, int]]]:
        subsets.sort(reverse=True)
        return (subsets[-1][0] if len(subsets) == num_shards else 0) - subsets[0][
            0
        ], subsets

    def merge_subsets(
        left: tuple[float, int] | None, right: tuple[float, int] | None
    ) -> tuple[float, int]:
        if left is None or right is None:
            return left or right
        parents[max(left[1], right[1])] = root = min(left[1], right[1])
        return left[0] + right[0], root

    subsets_by_partial = defaultdict(list)
    for item, size in enumerate(sizes):
        subsets_by_partial[partial_ids[item] if partial_ids else item].append(
            (size, num_shards + item)
        )
    heap = [make_heap_entry(subsets) for subsets in subsets_by_partial.values()]
    heap.append(make_heap_entry([(load, shard) for shard, load in enumerate(loads)]))
    heapq.heapify(heap)
    while len(heap) > 1:
        (_, first), (_, second) = heapq.heappop(heap), heapq.heappop(heap)
        second_ascending = [None] * (num_shards - len(second)) + second[::-1]
        heapq.heappush(
            heap,
            make_heap_entry(
                [
                    merge_subsets(*pair)
                    for pair in zip_longest(first, second_ascending)
                    if any(pair)
                ]
            ),
        )
    for member, parent in enumerate(parents):
        parents[member] = parents[parent]
    return np.array(parents[num_shards:], np.int32)


def _assign_group_shards(
    groups: DataFrame, num_shards: int, batch_groups: int
) -> DataFrame:
    ranked = materialize(
        with_global_rank(groups, [F.desc("size"), "group"]).withColumnRenamed(
            "rank", "partial"
        )
    )
    is_large = F.col("partial") < batch_groups
    loads = np.zeros(num_shards, np.int64)
    large_assignments = _run_batched_differencing(
        ranked.filter(is_large), 1, loads.copy(), 1
    )
    for shard, load in large_assignments.groupBy("shard").sum("size").collect():
        loads[shard] = load
    remaining_assignments = _merge_partial_partitions(
        ranked.filter(~is_large), loads, max(batch_groups, 4 * num_shards)
    )
    return large_assignments.select("group", "shard").union(remaining_assignments)


def _merge_partial_partitions(
    subsets: DataFrame, loads: np.ndarray, batch_size: int
) -> DataFrame:
    """Recursively merge partial partitions, given one row per subset, and return the ``shard`` of each ``group``."""
    num_subsets, total_size = subsets.agg(F.count("*"), F.sum("size")).first()
    num_batches = max(math.ceil(num_subsets / batch_size), 1)
    assigned = _run_batched_differencing(subsets, num_batches, loads, total_size or 1)
    if num_batches == 1:
        return assigned.select("group", "shard")
    assigned = assigned.withColumn(
        "subset", F.col("batch") * len(loads) + F.col("shard")
    ).drop("shard")
    grouped = assigned.groupBy(
        F.col("subset").alias("group"), F.col("batch").alias("partial")
    )
    subset_shards = _merge_partial_partitions(
        materialize_summary(grouped.agg(F.sum("size").alias("size"))), loads, batch_size
    )
    return assigned.join(
        broadcast_if_small(subset_shards.toDF("subset", "shard")), "subset"
    ).select("group", "shard")


def _run_batched_differencing(
    subsets: DataFrame, num_batches: int, loads: np.ndarray, total_size: int
) -> DataFrame:
    def partition_batch(batch: pa.Table) -> pa.Table:
        batch = batch.sort_by([("partial", "ascending"), ("lot", "ascending")])
        sizes = batch["size"].to_pylist()
        scaled_loads = (loads * (sum(sizes) / total_size)).tolist()
        return batch.append_column(
            "shard",
            pa.array(
                partition_by_differencing(
                    sizes, scaled_loads, batch["partial"].to_pylist()
                )
            ),
        )

    batched = subsets.withColumns(
        {"batch": F.col("partial") % num_batches, "lot": F.hash("group")}
    )
    schema = batched.withColumn("shard", F.lit(None).cast("int")).schema
    return materialize(batched.groupBy("batch").applyInArrow(partition_batch, schema))
