"""Mix sources to target weights following a curriculum, in which the weights change over the course of training.

A schedule is a piecewise linear function giving a source's weight at evenly spaced times from 0 (the start of
training) to 1. Its full integral is the source's share of the mix, and its integral up to a given time is the
cumulative demand for that source's words. Inverting the cumulative demand gives each document's position in training.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperloom.functions.arrays import let
from paperloom.llm.frames import (
    hash_prefix,
    materialize_summary,
    packed,
    unpack_columns,
    with_preceding_total,
    with_global_rank,
)
from paperloom.operators.groups import latest_by
from paperloom.operators.joins import broadcast_if_small, fits_broadcast, salted_lookup
from paperloom.session import materialize


def build_ramp_schedules(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Build linear schedules that start all sources at the same weight and average to the given ``weights``.

    Weights are assigned round-robin to the sources, sorted by code point with nulls last.
    """
    sources = materialize_summary(documents.select("source").distinct())
    ranked_df = with_global_rank(
        sources, [F.asc_nulls_last("source")], materialize_summary
    )
    start_weight = float(min(weights))
    ramps = F.lit([[start_weight, 2.0 * weight - start_weight] for weight in weights])
    return ranked_df.select(
        "source", ramps[(F.col("rank") % len(weights)).cast("int")].alias("schedule")
    )


def plan_mix(
    documents: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``positions``, the times in [0, 1] at which training reads the document.

    ``documents`` has ``doc_id``, ``source`` and ``size``; ``schedules`` has ``source`` and the array ``schedule``.
    ``budget`` times the total size is allocated to the sources by weight. Each is capped at ``max_epochs`` times its
    own size, and the excess is redistributed. A source is read in the same seeded random order every epoch, and a
    document is included in full if its midpoint falls before the target, so each source is within half a document of
    its target.

    A null source is treated as a regular source, and a source without a schedule gets no allocation. Null or negative
    sizes and weights count as 0, and documents of size 0 are never read. Duplicate rows are treated as separate
    documents. Empty input returns no rows.
    """
    size = F.greatest(F.col("size").cast("long"), F.lit(0))
    source = F.struct(F.col("source").cast("string").alias("name"))
    packed_df = packed(
        documents,
        source=source,
        size=size,
        draw=F.xxhash64("doc_id", size, F.lit(seed)),
    )

    weights = F.transform(
        F.col("schedule").cast("array<double>"),
        lambda weight: F.greatest(weight, F.lit(0.0)),
    )
    schedules = latest_by(
        schedules.select(source.alias("source"), weights.alias("weights")),
        ["source"],
        ["weights"],
    )
    sources = packed_df.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("count")
    )
    sources = sources.join(schedules, "source", "left")
    sources = sources.select(
        "source",
        "source_size",
        "count",
        _schedule_segments(F.col("weights")).alias("segments"),
    )
    sources = materialize_summary(
        sources.withColumn(
            "weight", F.coalesce(F.array_max("segments.until"), F.lit(0.0))
        )
    )
    sources = sources.withColumn(
        "target", _water_fill_target(sources, budget, max_epochs)
    )

    sliced_df = packed_df.withColumn(
        "slice", hash_prefix(documents.sparkSession, "draw")
    )
    offsets_df = with_preceding_total(sliced_df, ["source"], ["draw"], F.col("size"))
    if fits_broadcast(sources):
        offsets_df = offsets_df.join(F.broadcast(sources), "source")
    else:
        offsets_df = salted_lookup(
            offsets_df,
            sources,
            sources.select("source", "count"),
            F.col("draw"),
            "inner",
        )

    epochs = F.sequence(F.lit(0), F.lit(max(math.ceil(max_epochs) - 1, 0)))
    midpoints = F.transform(
        epochs,
        lambda epoch: epoch * F.col("source_size")
        + F.col("preceding")
        + F.col("size") / 2,
    )
    selected_midpoints = F.filter(
        midpoints, lambda midpoint: (midpoint < F.col("target")) & (F.col("size") > 0)
    )
    positions = F.transform(
        selected_midpoints,
        lambda midpoint: _invert_schedule_integral(
            midpoint / F.col("target") * F.col("weight")
        ),
    )
    return unpack_columns(
        offsets_df.withColumn("positions", positions),
        "source_size",
        "target",
        "positions",
    )


def explode_in_training_order(plan: DataFrame) -> DataFrame:
    """Explode the plan to one row per document and ``position``, globally sorted so that output files are in order."""
    return (
        plan.withColumn("position", F.explode("positions"))
        .drop("positions")
        .orderBy("position", "doc_id")
    )


def mix_documents(
    documents: DataFrame,
    size: Column,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
) -> DataFrame:
    """Return the documents with their original columns in training order, once per position from ``plan_mix``.

    The plan uses only ids, sources and each row's ``size``, which is computed once. Texts are joined last, so they are
    shuffled only by the final sort unless the plan is too large to broadcast. Nulls, duplicate rows and empty input
    are handled as in ``plan_mix``.
    """
    keyed_df = _with_unique_key(
        packed(documents, doc_id=F.col("doc_id"), source=F.col("source"), size=size)
    )
    plan = plan_mix(
        materialize(keyed_df.drop("row")), schedules, budget, max_epochs, seed
    )
    positions_df = materialize(plan.select("key", "positions")).filter(
        F.size("positions") > 0
    )
    return unpack_columns(
        explode_in_training_order(
            keyed_df.join(broadcast_if_small(positions_df), "key")
        )
    )


def with_training_index(df: DataFrame) -> DataFrame:
    """Add ``turn``, a zero-based row index, to ``explode_in_training_order`` output read back from Parquet.

    Spark reads files in arbitrary order, so the order is recovered from the file names, which needs no shuffle. Input
    that is not read directly from files is materialized and numbered in its current order.
    """
    try:
        file_metadata = df.metadataColumn("_metadata")
        packed_df = packed(
            df, file=file_metadata["file_name"], turn=file_metadata["row_index"]
        )
    except AnalysisException:
        index_in_partition = F.monotonically_increasing_id() % 2**33
        packed_df = materialize(
            packed(
                df, file=F.spark_partition_id().cast("string"), turn=index_in_partition
            )
        )
    file_offset = F.sum("count").over(Window.orderBy(F.length("file"), "file")) - F.col(
        "count"
    )
    offsets_df = materialize(
        packed_df.groupBy("file").count().select("file", file_offset.alias("earlier"))
    )
    indexed_df = packed_df.join(broadcast_if_small(offsets_df), "file").withColumn(
        "turn", F.col("earlier") + F.col("turn")
    )
    return unpack_columns(indexed_df, "turn")


def _with_unique_key(df: DataFrame) -> DataFrame:
    """Add a unique ``key``: ``doc_id`` if it is unique and non-null, otherwise a materialized surrogate key."""
    invalid_ids_df = (
        df.groupBy("doc_id")
        .count()
        .filter(F.col("doc_id").isNull() | (F.col("count") > 1))
    )
    if invalid_ids_df.isEmpty():
        return df.withColumn("key", F.col("doc_id"))
    return materialize(df.withColumn("key", F.monotonically_increasing_id()))


def _schedule_segments(weights: Column) -> Column:
    """Split a schedule into linear segments, each with the weight and cumulative integral at both endpoints."""
    num_segments = F.greatest(F.size(weights) - 1, F.lit(1))

    def weight_at(knot: Column) -> Column:
        return F.get(weights, F.least(knot, F.size(weights) - 1))

    def integrate_to(knot: Column) -> Column:
        weight_sum = F.aggregate(
            F.sequence(F.lit(0), knot), F.lit(0.0), lambda acc, i: acc + weight_at(i)
        )
        return (weight_sum - (weight_at(F.lit(0)) + weight_at(knot)) / 2) / num_segments

    def build_segment(knot: Column) -> Column:
        endpoints = weight_at(knot).alias("first"), weight_at(knot + 1).alias("last")
        return F.struct(
            knot.alias("knot"),
            *endpoints,
            integrate_to(knot).alias("before"),
            integrate_to(knot + 1).alias("until"),
        )

    return F.transform(F.sequence(F.lit(0), num_segments - 1), build_segment)


def _invert_schedule_integral(demand: Column) -> Column:
    """Return the time at which the row's schedule integral reaches ``demand``, by solving a quadratic in one segment."""
    num_segments = F.size("segments")

    def solve_in_segment(segment: Column) -> Column:
        remaining = (demand - segment["before"]) * num_segments
        start_weight = segment["first"]
        weight_at_root = F.sqrt(
            F.greatest(
                start_weight * start_weight
                + 2 * (segment["last"] - start_weight) * remaining,
                F.lit(0.0),
            )
        )
        return F.least(
            (
                segment["knot"]
                + F.try_divide(2 * remaining, start_weight + weight_at_root)
            )
            / num_segments,
            F.lit(1.0),
        )

    return let(
        F.filter("segments", lambda segment: segment["until"] >= demand)[0],
        solve_in_segment,
    )


def _water_fill_target(sources: DataFrame, budget: float, max_epochs: float) -> Column:
    """Allocate by water filling: raise the words per unit of weight until uncapped sources use the remaining budget."""
    weight = F.col("weight")
    capacity = F.col("source_size") * float(max_epochs)
    level = 0.0
    while True:
        is_capped = capacity <= weight * level
        remaining_budget, uncapped_weight = sources.agg(
            F.sum("source_size") * float(budget)
            - F.sum(F.when(is_capped, capacity).otherwise(0.0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if not uncapped_weight or remaining_budget / uncapped_weight <= level:
            return F.least(capacity, weight * level)
        level = remaining_budget / uncapped_weight
