"""Resolve the call tree of each trace by pointer jumping.

Each span tracks a *path* towards its topmost ancestor: the ancestor reached so far (``top_span_id``), the number of
edges followed (``depth``), and that ancestor's parent (``next``), which is null once the path is resolved. Appending
the path of the next span doubles each path's length, so a tree of depth d takes about log2(d) iterations.
A regular trace is resolved within a single task. A skewed trace is spread over many tasks and requires joins.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.times import epoch_minute
from paperloom.operators.groups import transform_by_skew
from paperloom.operators.joins import prefilter_by_keys, union_all
from paperloom.operators.spans import distinct_spans
from paperloom.operators.tasks import Batches, map_batches
from paperloom.session import materialize

_PATH_SCHEMA = "trace_id string, span_id bigint, top_span_id bigint, depth bigint, next bigint, rooted boolean"
_LINK_COLUMNS = ("trace_id", "span_id", "parent_id")
_MINUTES_PER_SLICE = 10


def span_ancestry(spans: DataFrame) -> DataFrame:
    """Return each span's topmost ancestor (``top_span_id``), its ``depth`` below it, and whether that is a true root.

    ``top_span_id`` and ``depth`` are null for a span whose ancestors form a cycle.
    """
    paths_df = transform_by_skew(
        spans, ["trace_id"], _resolve_regular_traces, _resolve_skewed_traces
    )
    return paths_df.select(
        "trace_id",
        "span_id",
        F.when(~_is_open(), F.col("top_span_id")).alias("top_span_id"),
        F.when(~_is_open(), F.col("depth")).cast("int").alias("depth"),
        "rooted",
    )


def _is_open() -> Column:
    return F.col("next").isNotNull()


def _resolve_regular_traces(spans: DataFrame) -> DataFrame:
    partitioned_df = (
        spans.select(*_LINK_COLUMNS)
        .repartition("trace_id")
        .distinct()
        .sortWithinPartitions("trace_id")
    )
    return map_batches(partitioned_df, _traverse_complete_traces, _PATH_SCHEMA)


def _resolve_skewed_traces(spans: DataFrame) -> DataFrame:
    """Extend paths with iterative joins until each is resolved or known to lead into a cycle."""
    # Related spans start at about the same time, so most paths resolve within one batch of their trace's time slice.
    # Any other partitioning would give the same result but leave more paths for the joins.
    partitioned_df = (
        distinct_spans(spans, "parent_id", "start_ts")
        .withColumn("slice", F.floor(epoch_minute("start_ts") / _MINUTES_PER_SLICE))
        .hint("rebalance", "trace_id", "slice")
        .sortWithinPartitions("trace_id", "start_ts")
    )
    paths_df = materialize(
        map_batches(
            partitioned_df.select(*_LINK_COLUMNS),
            lambda batches: map(_traverse_parents, batches),
            _PATH_SCHEMA,
        )
    )
    resolved_dfs = []
    open_count = paths_df.filter(_is_open()).count()
    previous_open_count = None
    # Every iteration resolves the open path closest to a topmost ancestor, so no progress means only cycles remain.
    while open_count not in (0, previous_open_count):
        all_paths_df = union_all([*resolved_dfs, paths_df])
        resolved_dfs.append(paths_df.filter(~_is_open()))
        paths_df = materialize(_extend_paths(paths_df.filter(_is_open()), all_paths_df))
        previous_open_count = open_count
        open_count = paths_df.filter(_is_open()).count()
    return union_all([*resolved_dfs, paths_df])


def _traverse_complete_traces(batches: Batches) -> Batches:
    """Traverse complete traces, buffering the last trace of each batch because it may continue in the next."""
    buffer = []
    for batch in batches:
        if last_trace_start := pc.index(
            batch["trace_id"], batch["trace_id"][-1]
        ).as_py():
            yield _traverse_parents(
                pa.concat_batches([*buffer, batch[:last_trace_start]]), is_whole=True
            )
            buffer = []
        buffer.append(batch[last_trace_start:])
    if buffer:
        yield _traverse_parents(pa.concat_batches(buffer), is_whole=True)


def _traverse_parents(spans: pa.RecordBatch, is_whole: bool = False) -> pa.RecordBatch:
    """Follow parent links within the batch. If ``is_whole``, traces are complete, so a missing parent ends the path."""
    indexed_spans = pa.table(spans).append_column("row", [np.arange(spans.num_rows)])
    parents = indexed_spans.select(["trace_id", "span_id", "row"]).rename_columns(
        ["trace_id", "parent_id", "parent_row"]
    )
    edges = indexed_spans.join(
        parents, ["trace_id", "parent_id"], join_type="inner", use_threads=False
    )
    ancestor_idx = np.arange(spans.num_rows)
    has_parent = np.zeros(spans.num_rows, bool)
    ancestor_idx[edges["row"]], has_parent[edges["row"]] = edges["parent_row"], True
    depth = has_parent.astype(np.int64)
    for _ in range(spans.num_rows.bit_length()):
        ancestor_idx, depth = ancestor_idx[ancestor_idx], depth + depth[ancestor_idx]
    ancestor_parent_ids = spans["parent_id"].take(ancestor_idx)
    next_ids = (
        pc.if_else(has_parent[ancestor_idx], ancestor_parent_ids, None)
        if is_whole
        else ancestor_parent_ids
    )
    columns = [
        spans["trace_id"],
        spans["span_id"],
        spans["span_id"].take(ancestor_idx),
        depth,
        next_ids,
        ancestor_parent_ids.is_null(),
    ]
    return pa.record_batch(
        columns, ["trace_id", "span_id", "top_span_id", "depth", "next", "rooted"]
    )


def _extend_paths(open_paths: DataFrame, all_paths: DataFrame) -> DataFrame:
    """Extend each open path with the path of its next span. If that span is missing, the path ends where it is."""
    next_paths_df = all_paths.select(
        "trace_id",
        F.col("span_id").alias("next"),
        F.struct("top_span_id", "depth", "next", "rooted").alias("onward"),
    )
    join_keys = ["trace_id", "next"]
    return open_paths.join(
        prefilter_by_keys(next_paths_df, open_paths, join_keys), join_keys, "left"
    ).select(
        "trace_id",
        "span_id",
        F.coalesce("onward.top_span_id", "top_span_id").alias("top_span_id"),
        (F.col("depth") + F.coalesce(F.col("onward.depth") + 1, F.lit(0))).alias(
            "depth"
        ),
        "onward.next",
        F.coalesce("onward.rooted", F.lit(False)).alias("rooted"),
    )
