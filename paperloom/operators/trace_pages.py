"""Render complete traces as paginated text for an LLM judge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperloom.functions.aggregates import collect_in_order
from paperloom.functions.times import epoch_minute
from paperloom.operators.groups import transform_by_skew
from paperloom.operators.joins import lookup
from paperloom.operators.sequences import with_preceding_sum
from paperloom.operators.spans import (
    SPAN_ORDER,
    call_identity,
    distinct_spans,
    whole_traces,
)
from paperloom.session import materialize

PAGE_CHARACTERS = 200_000

_RENDERED_SPAN_FIELDS = (
    "span_id",
    "parent_id",
    "name",
    "span_type",
    "duration_ms",
    "status",
    "inputs",
    "outputs",
    "repeat",
)
_SPAN_OVERHEAD_CHARACTERS = 150


def paginate_traces(
    spans: DataFrame, page_characters: int = PAGE_CHARACTERS
) -> DataFrame:
    """Serialize each trace as JSON Lines and split it into pages of about ``page_characters``, without truncation.

    A judge reading one page cannot see calls on earlier pages, so each line includes a ``repeat`` flag.
    """

    def build_pages(spans_with_offsets: DataFrame) -> DataFrame:
        text = F.array_join(
            collect_in_order(F.to_json(F.struct(*_RENDERED_SPAN_FIELDS)), *SPAN_ORDER),
            "\n",
        )
        pages = spans_with_offsets.groupBy(
            "trace_id", F.floor(F.col("offset") / page_characters).alias("page")
        )
        return pages.agg(
            F.count("*").alias("spans"),
            F.count_if("repeat").alias("repeated_calls"),
            text.alias("text"),
        )

    return transform_by_skew(
        spans,
        ["trace_id"],
        lambda df: build_pages(_with_offsets(df)),
        lambda df: build_pages(_with_offsets_skewed(df)),
    )


def _estimate_span_size() -> Column:
    return (
        F.length(F.concat_ws("", "name", "inputs", "outputs"))
        + _SPAN_OVERHEAD_CHARACTERS
    )


def _with_offsets(spans: DataFrame) -> DataFrame:
    """Deduplicate spans and add each span's estimated ``offset`` in the trace text and its ``repeat`` flag."""
    preceding_window = (
        Window.partitionBy("trace_id")
        .orderBy(*SPAN_ORDER)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    call_window = Window.partitionBy("trace_id", "name", "inputs").orderBy(*SPAN_ORDER)
    return (
        whole_traces(spans)
        .withColumn(
            "offset",
            F.coalesce(F.sum(_estimate_span_size()).over(preceding_window), F.lit(0)),
        )
        .withColumn(
            "repeat",
            F.col("inputs").isNotNull() & (F.row_number().over(call_window) > 1),
        )
    )


def _with_offsets_skewed(spans: DataFrame) -> DataFrame:
    """Variant of ``_with_offsets`` for skewed traces. A narrow projection keeps inputs and outputs out of most shuffles."""
    span_metadata = materialize(
        distinct_spans(
            spans,
            "start_ts",
            call_identity().alias("call"),
            _estimate_span_size().alias("size"),
        )
    )
    sort_key = F.struct(*SPAN_ORDER)
    first_calls = (
        span_metadata.dropna(subset=["call"])
        .groupBy("trace_id", "call")
        .agg(F.min(sort_key).alias("first"))
    )
    offsets = with_preceding_sum(
        span_metadata,
        ["trace_id"],
        epoch_minute("start_ts"),
        SPAN_ORDER,
        offset=F.col("size"),
    )
    is_repeat = (sort_key > F.col("first")).eqNullSafe(True).alias("repeat")
    layout = lookup(offsets, first_calls, ["trace_id", "call"]).select(
        "trace_id", "span_id", "offset", is_repeat
    )
    return spans.dropDuplicates(["trace_id", "span_id"]).join(
        layout, ["trace_id", "span_id"]
    )
