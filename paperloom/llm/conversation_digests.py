"""Summaries of repairs and tries: one row per conversation or node, with digests for comparing runs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import chain, groupby, islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from paperloom.functions.aggregates import collect_in_order
from paperloom.llm.conversation_repair import FAULT_TYPES
from paperloom.llm.prefix_trie import PrefixTrie
from paperloom.operators.tasks import Batches, map_batches, extend_schema

EMPTY_SHA256 = hashlib.sha256().hexdigest()
REPAIR_COUNTS = ("gaps", *FAULT_TYPES, "illegal", "cost")

_DIGEST_BATCH_SIZE = 10_000


def compute_repair_digests(parts: DataFrame) -> DataFrame:
    """Aggregate ``repair_conversations`` output per conversation, with ``repaired_sha256`` of its ``role:text`` lines."""
    lines = F.array_join(
        F.transform("turns", lambda turn: F.concat_ws(":", turn["role"], turn["text"])),
        "\n",
    )
    whole_df = parts.where("is_whole").select(
        "conv_id", *REPAIR_COUNTS, "audit", F.sha2(lines, 256).alias("sha256")
    )
    split_df = parts.where(~F.col("is_whole"))
    audit = F.array_join(collect_in_order("audit", "part"), "").alias("audit")
    sums = [
        F.when(F.count(name) == F.count("*"), F.try_sum(name)).alias(name)
        for name in REPAIR_COUNTS
    ]
    chunks_df = split_df.where(F.size("turns") > 0)
    merged_df = _with_sha256(
        split_df.groupBy("conv_id").agg(*sums, audit),
        chunks_df,
        ["conv_id"],
        F.col("part"),
        lines,
        "\n",
    )
    return whole_df.unionByName(merged_df).withColumnRenamed(
        "sha256", "repaired_sha256"
    )


def compute_trie_digests(trie: PrefixTrie) -> DataFrame:
    """Return the trie nodes with ``ends_sha256``, a digest of the sorted, comma-separated ids ending at each node."""
    member_ids = F.array_join(F.col("members").cast("array<string>"), ",")
    nodes = _with_sha256(
        trie.nodes,
        trie.endings,
        ["conv_id", "depth"],
        F.col("members")[0],
        member_ids,
        ",",
    )
    return nodes.withColumnRenamed("sha256", "ends_sha256")


def _with_sha256(
    df: DataFrame,
    chunks_df: DataFrame,
    keys: Sequence[str],
    order_by: Column,
    text: Column,
    separator: str,
) -> DataFrame:
    """Add the ``sha256`` of each key's text chunks, concatenated in order with ``separator``.

    A single digest cannot be computed in parallel. Chunks are streamed, so memory use does not grow with their number.
    """
    key = F.struct(*keys).alias("key")
    keyed_df = chunks_df.select(
        key, order_by.alias("order"), text.cast("binary").alias("text")
    )
    schema = extend_schema(keyed_df.select("key"), "sha256 string").toNullable()
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Batches) -> Iterator[dict]:
        sorted_chunks = chain.from_iterable(batch.to_pylist() for batch in batches)
        for group_key, group in groupby(sorted_chunks, lambda chunk: chunk["key"]):
            digest = hashlib.sha256(next(group)["text"])
            for chunk in group:
                digest.update(separator.encode() + chunk["text"])
            yield {"key": group_key, "sha256": digest.hexdigest()}

    def iter_digest_batches(batches: Batches) -> Batches:
        digests = iter_digests(batches)
        while records := list(islice(digests, _DIGEST_BATCH_SIZE)):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    digests_df = map_batches(
        keyed_df.repartition("key").sortWithinPartitions("key", "order"),
        iter_digest_batches,
        schema,
    )
    return (
        df.select("*", key)
        .join(digests_df, "key", "left")
        .drop("key")
        .fillna({"sha256": EMPTY_SHA256})
    )
