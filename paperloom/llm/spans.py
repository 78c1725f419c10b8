"""Text span utilities using only Spark built-ins. Offsets are 0-based code point positions with exclusive ends."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from paperloom.functions.arrays import let

_SCAN_BLOCK_SIZE = 64


def find_matches(text: Column, pattern: str, context: int = 0) -> Column:
    """Return the ``text``, ``start`` and ``end`` of each regex match.

    Spark does not report match offsets, so they are computed as a prefix sum of the gap and match lengths.
    If ``context`` is set, each match also includes up to that many characters ``before`` and ``after`` it.
    """

    def add_offsets(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            fields = {
                "text": matches[i],
                "start": end - F.length(matches[i]),
                "end": end,
            }
            if context:
                fields["before"] = F.right(
                    F.concat_ws("", F.get(matches, i - 1), gaps[i]), F.lit(context)
                )
                fields["after"] = F.left(
                    F.concat_ws("", gaps[i + 1], F.get(matches, i + 1)), F.lit(context)
                )
            return F.struct(*[value.alias(name) for name, value in fields.items()])

        lengths = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return F.transform(
            let(lengths, lambda lengths: _prefix_scan(lengths, lambda acc, x: acc + x)),
            build_span,
        )

    def to_spans(matches: Column) -> Column:
        return let(
            F.when(F.size(matches) > 0, F.split(text, pattern)),
            lambda gaps: add_offsets(matches, gaps),
        )

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), to_spans)


def drop_contained_spans(
    spans: Column, is_optional: Callable[[Column], Column]
) -> Column:
    """Sort spans and drop the optional ones contained in an earlier span. The first struct field must be ``start``."""

    def drop_contained(spans: Column) -> Column:
        def should_keep(span: Column, prev_max_end: Column) -> Column:
            return ~is_optional(span) | (
                span["end"] > F.coalesce(prev_max_end, F.lit(0))
            )

        max_ends = let(
            spans["end"],
            lambda ends: _prefix_scan(ends, lambda acc, end: F.greatest(acc, end)),
        )
        return let(
            max_ends,
            lambda max_ends: F.filter(
                spans, lambda span, i: should_keep(span, F.get(max_ends, i - 1))
            ),
        )

    return let(F.sort_array(spans), drop_contained)


def redacted(
    text: Column, find_spans: Callable[[Column], Column], marker: str
) -> Column:
    """Replace each contiguous range covered by the detected spans with ``marker``. Text without spans is unchanged."""
    valid_text = F.make_valid_utf8(text)
    return F.coalesce(
        let(
            find_spans(valid_text),
            lambda spans: F.when(
                F.size(spans) > 0, _replace_spans(valid_text, spans, marker)
            ),
        ),
        text,
    )


def _prefix_scan(
    numbers: Column, combine: Callable[[Column, Column], Column]
) -> Column:
    """Compute an inclusive prefix scan of non-negative numbers. Scanning in blocks keeps this fast on long arrays."""

    def reduce_slice(
        values: Column, offset: Column, count: Column | int, initial: Column
    ) -> Column:
        return F.aggregate(F.slice(values, offset + 1, count), initial, combine)

    def scan_blocks(block_prefixes: Column) -> Column:
        def prefix_at(_: Column, i: Column) -> Column:
            offset = i % _SCAN_BLOCK_SIZE
            return reduce_slice(
                numbers,
                i - offset,
                offset + 1,
                block_prefixes[(i / _SCAN_BLOCK_SIZE).cast("int")],
            )

        return F.transform(numbers, prefix_at)

    zero = F.lit(0)
    block_starts = F.sequence(zero, F.size(numbers), F.lit(_SCAN_BLOCK_SIZE))
    block_totals = F.transform(
        block_starts, lambda start: reduce_slice(numbers, start, _SCAN_BLOCK_SIZE, zero)
    )
    block_prefixes = let(
        block_totals,
        lambda totals: F.transform(
            totals, lambda _, i: reduce_slice(totals, zero, i, zero)
        ),
    )
    return let(block_prefixes, scan_blocks)


def _replace_spans(text: Column, spans: Column, marker: str) -> Column:
    """Replace the union of the spans with ``marker``.

    With starts and ends sorted independently, a gap occurs exactly where an end precedes the next start.
    """
    gap_starts = F.array_prepend(F.sort_array(spans["end"]), 0)
    gap_ends = F.array_append(F.sort_array(spans["start"]), F.length(text))
    gaps = F.zip_with(
        gap_starts,
        gap_ends,
        lambda start, end: F.struct(
            start.alias("start"), (end - start).alias("length")
        ),
    )
    gaps = F.filter(
        gaps, lambda gap, i: (gap["length"] > 0) | (i == 0) | (i == F.size(spans))
    )

    # UTF-32 allows constant-time indexing by code point; UTF-8 would be rescanned from the start for each gap.
    def extract_with_marker(utf32: Column, gap: Column) -> Column:
        segment = F.substring(utf32, gap["start"] * 4 + 1, gap["length"] * 4)
        return F.decode(
            F.concat(F.lit(f"\ufeff{marker}".encode("utf-32-be")), segment), "UTF-32"
        )

    segments = let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(gaps, lambda gap: extract_with_marker(utf32, gap)),
    )
    return F.substr(F.array_join(segments, ""), F.lit(len(marker) + 1))
