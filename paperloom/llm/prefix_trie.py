"""Build a prefix trie over conversation turns to measure the savings from prefix caching or tree packing.

Each turn's role and text are hashed to a 128-bit big-endian id before any shuffle, and a conversation's key is the
concatenation of its turn ids. Keys are range-partitioned and sorted, which handles skew even when a third of all
conversations share a first turn or are identical. Each task inserts bounded blocks of keys into adaptive radix trees
and emits a node wherever a path crosses an id boundary. Only nodes on a block boundary can span multiple blocks, so
only those are merged.

Key length is also bounded. Long conversations are split into segments, and each key starts with an *anchor*: an extra
id that represents all earlier turns. An anchor's subtree totals are added to the end of the previous segment.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from paperloom.llm.frames import (
    materialize_summary,
    salted_group_totals,
    with_global_rank,
    with_salt,
)
from paperloom.llm.radix_tree import Node, common_prefix_length
from paperloom.llm.words import word_count
from paperloom.operators.groups import transform_by_skew
from paperloom.operators.joins import broadcast_if_small, union_all
from paperloom.operators.tasks import Batches, map_batches
from paperloom.session import materialize

ID_BYTES = 16
SEGMENT_TURNS = 512
BLOCK_TURNS = 100_000

_SEGMENT_KEY_COLUMNS = ["conv_id", "first"]
_TOTAL_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
# ``node`` and ``parent`` are path digests. They are null for nodes that are local to one block.
_PARTIAL_NODES_SCHEMA = pa.schema(
    dict.fromkeys(
        ("conv_id", "depth", "parent_conv_id", *_TOTAL_COLUMNS, "slice"), pa.int64()
    )
    | {
        "is_anchor": pa.bool_(),
        "node": pa.binary(),
        "parent": pa.binary(),
        "members": pa.list_(pa.int64()),
    }
)


class PrefixTrie(NamedTuple):
    """A trie with one node per distinct turn prefix, identified by its ``depth`` and minimum member ``conv_id``.

    Attributes:
        nodes: One row per node, with ``parent_conv_id`` (null for the root), the member count ``n_convs``,
            ``n_children``, and the subtree totals ``n_leaves`` and ``saved_tokens``. The latter is the number of words
            saved by processing each node once instead of once per member.
        endings: The conversations (``members``) that end at each node, in ascending order. Large lists are split
            across multiple rows with non-overlapping id ranges.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    segment_turns: int = SEGMENT_TURNS,
    block_turns: int = BLOCK_TURNS,
) -> PrefixTrie:
    """Build the prefix trie from a DataFrame of ``conv_id``, ``turn``, ``role`` and ``text``.

    Rows are ordered by turn, nulls first, with ties broken by turn id. Duplicate rows count as additional turns. A null
    role or text is treated as empty. Extra columns and rows with a null ``conv_id`` are ignored. Every ``conv_id`` in
    ``conversations`` is a member of the root, even if it has no turns. With no conversations, the trie has no nodes.
    ``segment_turns`` and ``block_turns`` do not affect the result.
    """
    keys = materialize(_build_segment_keys(turns, conversations, segment_turns))
    partial_nodes = _build_partial_nodes(
        _with_descendant_totals(keys, segment_turns, block_turns), block_turns
    )
    partial_nodes = partial_nodes.where(~F.col("is_anchor") | (F.col("depth") == 0))
    nodes = _merged(partial_nodes)
    node_names = _resolve_node_names(partial_nodes)
    parent_names = node_names.withColumnsRenamed({"node": "parent"})
    nodes = nodes.join(parent_names, ["parent", "salt"], "left").withColumn(
        "parent_conv_id", _named("parent_conv_id")
    )
    endings = partial_nodes.where(F.col("members").isNotNull()).join(
        node_names, ["node", "salt"], "left"
    )
    return PrefixTrie(
        nodes.select("conv_id", "depth", "parent_conv_id", *_TOTAL_COLUMNS),
        endings.select(_named("conv_id").alias("conv_id"), "depth", "members"),
    )


def with_positions(turns: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a zero-based row number per ``conv_id``. Handles conversations too large for a single task."""

    def rank_with_window(df: DataFrame) -> DataFrame:
        return df.withColumn(
            "position",
            F.row_number().over(Window.partitionBy("conv_id").orderBy(*order_by)) - 1,
        )

    def rank_with_range_partitioning(df: DataFrame) -> DataFrame:
        ranked = materialize(
            with_salt(with_global_rank(df, ["conv_id", *order_by]), "rank")
        )
        min_ranks = salted_group_totals(ranked, "conv_id", F.min("rank").alias("first"))
        position = F.col("rank") - F.col("first")
        return ranked.join(min_ranks, ["conv_id", "salt"]).select(
            *df.columns, position.alias("position")
        )

    return transform_by_skew(
        turns, ["conv_id"], rank_with_window, rank_with_range_partitioning
    )


def _named(fallback: str) -> Column:
    return F.coalesce("name", fallback)


def _hash_id(*values: Column) -> Column:
    return F.unhex(F.left(F.sha2(F.concat_ws(":", *values), 256), F.lit(2 * ID_BYTES)))


def _build_segment_keys(
    turns: DataFrame, conversations: DataFrame | None, segment_turns: int
) -> DataFrame:
    """Return each segment's ``first`` position, ``key``, per-turn ``words`` counts and, if full, ``next`` anchor."""
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    conv_id = F.col("conv_id").cast("long")
    turn_id = _hash_id(F.octet_length(role).cast("string"), role, text)
    rows = turns.select(
        conv_id, "turn", turn_id.alias("id"), word_count(text).alias("words")
    )
    rows = (
        rows
        if conversations is None
        else union_all([rows, conversations.select(conv_id)])
    )
    positioned = with_positions(
        rows.where(conv_id.isNotNull()), [F.col("id").isNull(), "turn", "id"]
    )

    is_turn = F.col("id").isNotNull()
    position = F.col("position").cast("long")
    segment_start = (
        F.when(is_turn, position - position % segment_turns).otherwise(0).alias("first")
    )
    sorted_turns = F.sort_array(
        F.collect_list(
            F.when(is_turn, F.struct("position", F.hex("id").alias("id"), "words"))
        )
    )
    segments = positioned.groupBy("conv_id", segment_start).agg(
        sorted_turns.alias("turns")
    )

    # Combine the position-tagged segment digests with XOR, since a window function cannot compute a hash chain.
    turn_ids = F.array_join("turns.id", "")
    is_full = F.size("turns") == segment_turns
    digest = F.sha2(F.concat_ws(":", "first", turn_ids), 256)
    conv_window = Window.partitionBy("conv_id").orderBy("first")
    chunks = [
        F.when(is_full, F.conv(F.substring(digest, start, 15), 16, 10).cast("long"))
        for start in (1, 16, 31)
    ]
    prefix_hash = _hash_id(
        *[F.bit_xor(chunk).over(conv_window).cast("string") for chunk in chunks]
    )
    anchor = F.coalesce(F.lag("next").over(conv_window), F.lit(bytes(ID_BYTES)))
    return segments.withColumn("next", F.when(is_full, prefix_hash)).select(
        "conv_id",
        "first",
        "next",
        F.concat(anchor, F.unhex(turn_ids)).alias("key"),
        F.col("turns.words").alias("words"),
        F.lead("first").over(conv_window).isNotNull().alias("goes_on"),
    )


def _with_descendant_totals(
    keys: DataFrame, segment_turns: int, block_turns: int
) -> DataFrame:
    """Add ``below``: the child, leaf and saved-token counts past the end of each segment.

    An anchor's totals are assigned only to its minimum member. Every ancestor of the anchor contains that member, so
    it counts the totals exactly once.
    """
    with_null_totals = keys.withColumn("below", F.lit(None).cast("array<long>"))
    continuations = with_null_totals.where(F.col("first") > 0)
    if continuations.isEmpty():
        return with_null_totals
    anchors = _merged(
        _build_partial_nodes(continuations, block_turns).where("is_anchor")
    )
    anchor_totals = anchors.select(
        "conv_id", (F.col("depth") - segment_turns).alias("first"), *_TOTAL_COLUMNS
    )
    segment_totals = (
        keys.where("goes_on")
        .select(_SEGMENT_KEY_COLUMNS)
        .join(anchor_totals, _SEGMENT_KEY_COLUMNS, "left")
        .fillna(0)
    )
    suffix_window = Window.partitionBy("conv_id").orderBy(F.desc("first"))
    descendant_totals = F.array(
        "n_children",
        *[F.sum(name).over(suffix_window) for name in ("n_leaves", "saved_tokens")],
    )
    return keys.join(
        materialize(
            segment_totals.select(
                *_SEGMENT_KEY_COLUMNS, descendant_totals.alias("below")
            )
        ),
        _SEGMENT_KEY_COLUMNS,
        "left",
    )


def _build_partial_nodes(keys: DataFrame, block_turns: int) -> DataFrame:
    """Build the nodes of each block. A partition's last segment gets the next partition's first key as ``following``."""
    sort_cols = "key", "goes_on", "conv_id"
    partitioned = materialize(
        keys.repartitionByRange(*sort_cols).withColumn("slice", F.spark_partition_id())
    )
    bounds = partitioned.groupBy("slice").agg(
        F.min("key").alias("key"), F.max(F.struct(*sort_cols, "first")).alias("last")
    )
    following = F.coalesce(
        F.lead("key").over(Window.orderBy("slice")), F.lit(b"")
    ).alias("following")
    last_segment = F.struct("last.conv_id", "last.first").alias("last")
    with_bounds = partitioned.join(
        broadcast_if_small(
            materialize(bounds.select("slice", last_segment, following))
        ),
        "slice",
        "left",
    )
    with_bounds = with_bounds.withColumn(
        "following",
        F.when(F.struct(_SEGMENT_KEY_COLUMNS) == F.col("last"), F.col("following")),
    )

    def build_node_batches(batches: Batches) -> Batches:
        for block, next_key in _blocks(batches, block_turns):
            yield pa.record_batch(
                list(zip(*_iter_block_nodes(block, next_key))),
                schema=_PARTIAL_NODES_SCHEMA,
            )

    sorted_keys = with_bounds.drop("last").sortWithinPartitions("slice", *sort_cols)
    return materialize(
        with_salt(
            map_batches(
                sorted_keys,
                build_node_batches,
                from_arrow_schema(_PARTIAL_NODES_SCHEMA),
            ),
            "slice",
        )
    )


def _merged(partial_nodes: DataFrame) -> DataFrame:
    """Merge partial nodes across blocks into one row per node."""
    min_aggs = [
        F.min(name).alias(name) for name in ("conv_id", "parent_conv_id", "salt")
    ]
    grouped = partial_nodes.where(F.col("node").isNotNull()).groupBy(
        "node", "parent", "depth"
    )
    merged = grouped.agg(
        *min_aggs, *[F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    )
    return union_all([partial_nodes.where(F.col("node").isNull()), merged])


def _resolve_node_names(partial_nodes: DataFrame) -> DataFrame:
    """Return each merged ``node``'s minimum ``conv_id`` as ``name``, with one row per ``salt`` that references it."""
    references = union_all(
        [partial_nodes, partial_nodes.select(F.col("parent").alias("node"), "salt")]
    )
    node_names = salted_group_totals(
        references.dropna(subset=["node"]), "node", F.min("conv_id").alias("name")
    )
    return broadcast_if_small(materialize_summary(node_names))


def _blocks(batches: Batches, block_turns: int) -> Iterator[tuple[list[dict], bytes]]:
    """Yield blocks of consecutive segments totalling about ``block_turns`` turns, each with the key that follows it."""
    block, num_turns = [], 0
    for segment in chain.from_iterable(batch.to_pylist() for batch in batches):
        if num_turns >= block_turns:
            yield block, segment["key"]
            block, num_turns = [], 0
        block.append(segment)
        num_turns += len(segment["words"]) + 1
        if segment["following"] is not None:
            yield block, segment["following"]
            block, num_turns = [], 0


@dataclass(slots=True)
class _SubtreeStats:
    """Aggregates for one subtree of a block's radix tree.

    ``segment`` is the segment with the minimum ``conv_id``, and ``children`` counts the direct child trie nodes.
    """

    segment: dict | None = None
    members: int = 0
    children: int = 0
    leaves: int = 0
    saved: int = 0

    def meet(self, segment: dict) -> None:
        if self.segment is None or segment["conv_id"] < self.segment["conv_id"]:
            self.segment = segment

    def add(
        self, members: int, children: int = 0, leaves: int = 0, saved: int = 0
    ) -> None:
        self.members += members
        self.children += children
        self.leaves += leaves
        self.saved += saved


def _iter_block_nodes(block: list[dict], next_key: bytes) -> Iterator[tuple]:
    """Yield ``_PARTIAL_NODES_SCHEMA`` rows for a block of sorted segments.

    For a node that spans several blocks, only the last block counts it as a child or leaf and excludes its first
    occurrence from the savings. That is the block whose ``next_key`` no longer shares the node's prefix. This makes
    the per-block totals additive.
    """
    root = Node()
    for segment in block:
        root.insert(segment["key"], segment)
    parents = dict(root.walk())
    subtree_stats = {node: _SubtreeStats() for node in parents}
    bottom_up = list(parents.items())[:0:-1]
    for node, parent in bottom_up:
        for segment in node.values:
            subtree_stats[node].meet(segment)
            subtree_stats[node].add(1, *segment["below"] or ())
        subtree_stats[parent].meet(subtree_stats[node].segment)

    def get_min_conv_id(node: Node, length: int) -> int:
        while parents[node].depth >= length:
            node = parents[node]
        return subtree_stats[node].segment["conv_id"]

    for node, parent in bottom_up:
        stats = subtree_stats[node]
        next_prefix_len = common_prefix_length(node.key, next_key, end=node.depth)
        segment = stats.segment
        boundary_len = max(
            next_prefix_len,
            common_prefix_length(node.key, block[0]["key"], end=node.depth),
        )
        ending_ids = [seg["conv_id"] for seg in node.values if not seg["goes_on"]]
        stats.leaves += (
            not node.children
            and len(ending_ids) == len(node.values)
            and node.depth > next_prefix_len
        )
        for length in range(
            node.depth - node.depth % ID_BYTES, parent.depth, -ID_BYTES
        ):
            num_turns = length // ID_BYTES - 1
            parent_len = length - ID_BYTES
            is_last_block = length > next_prefix_len
            stats.saved += (
                (stats.members - is_last_block) * segment["words"][num_turns - 1]
                if num_turns
                else 0
            )
            yield (
                *(
                    segment["conv_id"],
                    segment["first"] + num_turns,
                    get_min_conv_id(node, parent_len) if num_turns else None,
                ),
                *(
                    stats.members,
                    stats.children,
                    stats.leaves,
                    stats.saved,
                    segment["slice"],
                    num_turns == 0,
                ),
                *(
                    _path_digest(segment, length, boundary_len),
                    _path_digest(segment, parent_len, boundary_len),
                    ending_ids or None,
                ),
            )
            stats.children, ending_ids = int(is_last_block), None
        subtree_stats[parent].add(
            stats.members, stats.children, stats.leaves, stats.saved
        )


def _path_digest(segment: dict, length: int, boundary_len: int) -> bytes | None:
    """Return the cross-block merge key for the node at this prefix length, or None if it is local to the block."""
    if length == ID_BYTES:
        return segment["key"][:ID_BYTES]
    if length == len(segment["key"]) and segment["next"]:
        return segment["next"]
    return (
        hashlib.sha256(segment["key"][:length]).digest()
        if 0 < length <= boundary_len
        else None
    )
