"""Skew-tolerant ordered aggregations within groups.

A window partitioned by a key sends all rows of that key to one task. To split hot keys, these operators also take
``slices``: an expression that is non-decreasing in the sort order, such as the minute of a timestamp. Slices are
processed independently, and only one partial aggregate per slice is combined across the group. A group known to be
small may use null for all its slices to skip the partial aggregates. If all groups are small, ``slices`` may be None.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperloom.functions.aggregates import collect_in_order
from paperloom.operators.joins import union_all, with_opaque_column


def sequence_slices(seq: Column | str) -> Column:
    """Bucket sequence numbers into slices of 4,096 consecutive values."""
    return F.shiftright(seq, 12)


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    slices: Column | None,
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a column per named value with its maximum over the group's preceding rows, or null if there are none."""
    return _aggregate_preceding_rows(df, keys, slices, order_by, F.max, values)


def with_preceding_sum(
    df: DataFrame,
    keys: Sequence[str],
    slices: Column | None,
    order_by: Sequence[Column | str],
    **values: Column,
) -> DataFrame:
    """Add a column per named value with its sum over the group's preceding rows. Summing ones gives a 0-based index."""
    return _aggregate_preceding_rows(df, keys, slices, order_by, F.sum, values).fillna(
        0, subset=list(values)
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    slices: Column | None,
    order_by: Sequence[Column | str],
    agg_func: Callable[[str], Column],
    values: dict[str, Column],
) -> DataFrame:
    """Prepend a carry row to each slice with the aggregate of all earlier slices, then aggregate within slices."""

    def build_window_columns(
        partition_by: Sequence[str], sort_keys: Sequence[Column | str]
    ) -> dict[str, Column]:
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*sort_keys)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return {name: agg_func(name).over(window) for name in values}

    if slices is None:
        return df.withColumns(values).withColumns(build_window_columns(keys, order_by))
    # Block predicate pushdown on the slice column so that data rows and carry rows can reuse the upstream shuffles.
    sliced_df = with_opaque_column(df, "_slice", slices).withColumns(
        {"_is_row": F.lit(True), **values}
    )
    carry_df = (
        sliced_df.filter(F.col("_slice").isNotNull())
        .groupBy(*keys, "_slice")
        .agg(*[agg_func(name).alias(name) for name in values])
        .withColumns(
            {**build_window_columns(keys, ["_slice"]), "_is_row": F.lit(False)}
        )
        .dropna(how="all", subset=list(values))
    )
    return (
        union_all([sliced_df, carry_df])
        .withColumns(build_window_columns([*keys, "_slice"], ["_is_row", *order_by]))
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )


def collect_ordered_list(
    df: DataFrame,
    keys: Sequence[str],
    slices: Column,
    order_by: Sequence[str],
    value: Column,
    output_column: str,
) -> DataFrame:
    """Collect ``value`` into one array per key, sorted by ``order_by``. Duplicate rows count once.

    Intended for results that are inherently lists. Slices are deduplicated, sorted and collected in parallel,
    so the task that builds a group's array only concatenates them.
    """
    entries = F.sort_array(F.collect_set(F.struct(*order_by, value.alias("_value"))))
    partials_df = df.groupBy(*keys, slices.alias("_slice")).agg(
        entries["_value"].alias("_part")
    )
    return partials_df.groupBy(*keys).agg(
        F.flatten(collect_in_order("_part", "_slice")).alias(output_column)
    )
