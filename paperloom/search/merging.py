"""Segment compaction: merge the small segments written by syncs into full ones, dropping deleted chunks.

Existing postings are renumbered and repacked, so no text is read or tokenized again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paperloom.operators.joins import union_all
from paperloom.operators.tasks import Batches, map_batches
from paperloom.search import postings
from paperloom.search.postings import (
    ORDINAL_DTYPE,
    DOC_METADATA_COLUMNS,
    WHOLE_CHUNK,
    InvertedIndex,
)

# A task's last segment is only partly filled, so each task gets enough chunks for several segments.
_SEGMENTS_PER_TASK = 4
# Flush a segment early at this many postings, to bound task memory when chunks are very long.
_SEGMENT_POSTINGS = 4_000_000


class _SegmentContents(NamedTuple):
    """A segment's live chunks and their postings. The vocabulary may be unsorted and contain duplicates."""

    chunks: pa.RecordBatch
    held: InvertedIndex


def merged_segments(
    segment_rows: DataFrame, tombstones: DataFrame, revision: int
) -> DataFrame:
    """Merge complete segments into full-size ones, dropping the chunks in ``tombstones`` (``segment``, ``place``).

    This requires one shuffle of the packed blocks. Each task buffers the input for one new segment at a time.
    """
    schema = postings.segment_schema()
    target_size = postings.SEGMENT_CHUNKS
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    [num_chunks] = (
        segment_rows.where(F.col("term") == WHOLE_CHUNK)
        .agg(F.sum(F.size("frequencies")))
        .first()
    )

    def merge_partition(batches: Batches) -> Batches:
        for group in _group_segments_for_merge(
            map(_read_live_contents, postings.group_batches_by_segment(batches)),
            target_size,
        ):
            yield from postings.pack_segment(
                *_merge_contents(group), revision, arrow_schema
            )

    rows = union_all(
        [
            segment_rows,
            tombstones.groupBy("segment").agg(F.collect_set("place").alias("retired")),
        ]
    )
    partitioned = rows.repartition(
        (num_chunks or 0) // (target_size * _SEGMENTS_PER_TASK) + 1, "segment"
    )
    return map_batches(
        partitioned.sortWithinPartitions("segment"), merge_partition, schema
    )


def _read_live_contents(rows: pa.Table) -> _SegmentContents:
    def flatten(lists: pa.ChunkedArray) -> pa.Array:
        return lists.combine_chunks().flatten()

    header = rows.filter(pc.field("term") == WHOLE_CHUNK)
    blocks = rows.filter(rows["places"].is_valid())
    chunks = {
        name: flatten(header[name]) for name in ("ids", *DOC_METADATA_COLUMNS)
    } | {"length": flatten(header["frequencies"])}
    is_live = np.ones(len(chunks["ids"]), bool)
    is_live[flatten(rows["retired"]).to_numpy()] = False

    ordinals = np.frombuffer(b"".join(blocks["places"].to_numpy()), ORDINAL_DTYPE)
    block_indices = np.repeat(
        np.arange(len(blocks)), pc.list_value_length(blocks["frequencies"]).to_numpy()
    )
    columns = (
        block_indices,
        (is_live.cumsum() - 1)[ordinals],
        flatten(blocks["frequencies"]).to_numpy(),
    )
    live_postings = InvertedIndex(
        blocks["term"].combine_chunks(),
        *(column[is_live[ordinals]] for column in columns),
    )
    return _SegmentContents(pa.record_batch(chunks).filter(is_live), live_postings)


def _group_segments_for_merge(
    segments: Iterable[_SegmentContents], target_size: int
) -> Iterator[list[_SegmentContents]]:
    """Group consecutive segments to reach ``target_size`` chunks where possible, never exceeding twice that."""
    group, num_chunks, num_postings = [], 0, 0
    for segment in segments:
        if num_chunks and (
            num_chunks >= target_size
            or num_chunks + len(segment.chunks) > 2 * target_size
            or num_postings >= _SEGMENT_POSTINGS
        ):
            yield group
            group, num_chunks, num_postings = [], 0, 0
        if len(segment.chunks):
            group.append(segment)
            num_chunks = num_chunks + len(segment.chunks)
            num_postings = num_postings + len(segment.held.term)
    if group:
        yield group


def _merge_contents(
    segments: list[_SegmentContents],
) -> tuple[pa.RecordBatch, InvertedIndex]:
    """Concatenate the segments' chunks and merge their postings, sorted by term and chunk ordinal."""
    chunk_offsets = np.cumsum([0, *(len(segment.chunks) for segment in segments)])
    term_offsets = np.cumsum(
        [0, *(len(segment.held.vocabulary) for segment in segments)]
    )
    vocabulary, term_id_map = postings.dictionary_encode_terms(
        pa.concat_arrays([segment.held.vocabulary for segment in segments])
    )
    term_ids = term_id_map[
        np.concatenate(
            [
                segment.held.term + offset
                for segment, offset in zip(segments, term_offsets)
            ]
        )
    ]
    ordinals = np.concatenate(
        [
            segment.held.chunk + offset
            for segment, offset in zip(segments, chunk_offsets)
        ]
    )
    frequencies = np.concatenate([segment.held.frequency for segment in segments])
    order = np.lexsort((ordinals, term_ids))
    chunks = pa.concat_batches([segment.chunks for segment in segments])
    return chunks, InvertedIndex(
        vocabulary, term_ids[order], ordinals[order], frequencies[order]
    )
