"""Exact substring deduplication across documents using super-k-mer partitioning.

Consecutive windows that share a minimiser are shuffled to its bucket as one compressed string, which costs about
three words per window instead of fifty. Each bucket sorts its windows by their words to find the first document that
contains each one. The same deduplication runs within each batch before the shuffle, so even a passage quoted by a
third of the corpus is shuffled only once per batch. Those copies are salted across many buckets, and a second pass
compares only the first copy from each.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.llm.arrays import slice_by_bytes, rebatch_texts
from paperloom.llm.frames import packed, configure_text_batches, unpack_columns
from paperloom.llm.super_kmers import (
    find_shared_super_kmers,
    split_super_kmers,
    is_common,
    minimiser_candidates,
    find_duplicate_windows,
)
from paperloom.llm.words import TokenizedBatch
from paperloom.operators.joins import broadcast_if_small
from paperloom.session import materialize

# A sample of the documents is used to balance the buckets and tune compression. It does not affect the results.
_DRAWN_SHARE = 0.01
_SIGHTINGS_OF_FREQUENT = 3
_MAX_FREQUENT_SEQUENCES = 1_000_000
_COMPRESSION_SAMPLE_TEXTS = 2_000
_COMPRESSION_SAMPLE_TEXT_BYTES = 8_192
_COMPRESSION_DICT_BYTES = 1 << 17

_COMMON_PASSAGE_PARTITIONS = 1024
_MAX_BATCH_BYTES = 1 << 20
_SEGMENT_SCHEMA = (
    "doc_id long, version int, first int, windows int, minimiser long, packed binary"
)


def remove_repeated_passages(documents: DataFrame, width: int = 50) -> DataFrame:
    """Remove from ``text`` every window of ``width`` words that also occurs in a document with a smaller id.

    Adds ``n_words`` (the count before removal) and ``n_removed``. Windows are compared on the original input; matching
    is case-sensitive but ignores whitespace differences. Each word is removed with its trailing whitespace. Duplicates
    within a document, or between rows with the same id, are kept. Null texts stay null, and rows with a null id are
    excluded from matching. Empty input gives an empty result.
    """
    if width < 1:
        raise ValueError("a window has at least one word")
    configure_text_batches(documents.sparkSession)
    # The version distinguishes different texts that share an id.
    packed_df = packed(
        documents, doc_id=F.col("doc_id").cast("long"), version=F.hash("text")
    )
    spans_df = materialize(
        _find_duplicate_spans(
            packed_df.select("doc_id", "version", "row.text").dropna(), width
        )
    )

    @F.arrow_udf("text string, n_words long, n_removed long")
    def remove_spans_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, spans in batches:
            yield from (
                _remove_spans(texts[chunk], spans[chunk])
                for chunk in slice_by_bytes(texts)
            )

    joined_df = packed_df.join(
        broadcast_if_small(spans_df), ["doc_id", "version"], "left"
    )
    deduplicated_df = joined_df.withColumn(
        "cut", remove_spans_udf("row.text", "spans")
    ).select("row", "cut.*")
    return unpack_columns(deduplicated_df, "text", "n_words", "n_removed")


@dataclass(frozen=True)
class _Partitioner:
    """Shared configuration and task logic for the map side (``cut``) and reduce side (``count``) of the shuffle.

    Both yield document segments. A segment with non-null ``packed`` is a super-k-mer; any other is a known duplicate.
    """

    width: int
    frequent: np.ndarray
    phrasebook: bytes

    @cached_property
    def _frequent_index(self) -> pd.Index:
        return pd.Index(self.frequent)

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(
            dict_data=self._dictionary(), write_dict_id=False
        ).compress
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"], 2 * _MAX_BATCH_BYTES):
                duplicates, remaining = self._settle(
                    self._super_kmers(batch[chunk]), bytes
                )
                yield duplicates
                yield _replace_columns(
                    remaining,
                    packed=pa.array(
                        map(compress, remaining["packed"].to_pylist()), pa.binary()
                    ),
                )

    def count(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Find duplicates in a stream of segments sorted by minimiser and id.

        Only the non-duplicate segments of an incomplete bucket are carried over. For a common passage, non-duplicate
        segments are also emitted, since its bucket may be one of many salted buckets.
        """
        decompress = zstandard.ZstdDecompressor(dict_data=self._dictionary()).decompress
        pending, carryover_bytes = [], 0
        for batch in batches:
            yield batch.filter(batch["packed"].is_null())
            super_kmers = batch.drop_null()
            for chunk in slice_by_bytes(super_kmers["packed"], _MAX_BATCH_BYTES):
                pending.append(super_kmers[chunk])
                if sum(segments.nbytes for segments in pending) >= 2 * carryover_bytes:
                    duplicates, remaining = self._settle(
                        pa.concat_batches(pending), decompress
                    )
                    in_last_bucket = pc.equal(
                        remaining["minimiser"], pending[-1]["minimiser"][-1]
                    )
                    yield from (
                        duplicates,
                        _filter_common_segments(
                            remaining.filter(pc.invert(in_last_bucket))
                        ),
                    )
                    pending = [remaining.filter(in_last_bucket)]
                    carryover_bytes = pending[0].nbytes
        if sum(map(len, pending)):
            duplicates, remaining = self._settle(pa.concat_batches(pending), decompress)
            yield from (duplicates, _filter_common_segments(remaining))

    def _super_kmers(self, texts: pa.RecordBatch) -> pa.RecordBatch:
        words = TokenizedBatch(texts["text"])
        runs, minimisers = split_super_kmers(words, self.width, self._frequent_index)
        first_word = words.bounds[runs.owner] + runs.first
        starts = words.starts[first_word]
        ends = words.ends[first_word + runs.windows + self.width - 2]
        strings = [
            words.data[start:end] for start, end in zip(starts.tolist(), ends.tolist())
        ]
        return pa.record_batch(
            {
                "doc_id": texts["doc_id"].take(runs.owner),
                "version": texts["version"].take(runs.owner),
                "first": runs.first.astype(np.int32),
                "windows": runs.windows.astype(np.int32),
                "minimiser": minimisers,
                "packed": pa.array(strings, pa.binary()),
            }
        )

    def _settle(
        self, segments: pa.RecordBatch, decompress: Callable
    ) -> tuple[pa.RecordBatch, pa.RecordBatch]:
        """Return the duplicate window runs, and the super-k-mers that are not entirely duplicated."""
        ids, first, windows = (
            segments[name].to_numpy() for name in ("doc_id", "first", "windows")
        )
        candidate_idx = find_shared_super_kmers(segments["minimiser"].to_numpy(), ids)
        strings = pa.array(
            map(decompress, segments["packed"].take(candidate_idx).to_pylist()),
            pa.large_binary(),
        )
        runs = find_duplicate_windows(
            TokenizedBatch(strings), ids[candidate_idx], self.width
        )
        segment_idx = candidate_idx[runs.owner]
        keep_mask = np.ones(len(segments), bool)
        keep_mask[segment_idx[runs.windows == windows[segment_idx]]] = False
        duplicates = _replace_columns(
            segments.take(segment_idx),
            first=(first[segment_idx] + runs.first).astype(np.int32),
            windows=runs.windows.astype(np.int32),
            minimiser=pa.nulls(len(segment_idx), pa.int64()),
            packed=pa.nulls(len(segment_idx), pa.binary()),
        )
        return duplicates, segments.filter(keep_mask)

    def _dictionary(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.phrasebook) if self.phrasebook else None
        )


def _find_duplicate_spans(texts: DataFrame, width: int) -> DataFrame:
    """Return ``spans`` for each document with duplicates, as alternating start and exclusive end word offsets."""
    sample_df = materialize(texts.select("text").sample(_DRAWN_SHARE, seed=0))
    partitioner = _Partitioner(
        width,
        _find_frequent_sequences(sample_df, width),
        _train_compression_dict(sample_df),
    )
    partitioner_bc = texts.sparkSession.sparkContext.broadcast(partitioner)
    segments_df = texts.mapInArrow(
        lambda batches: partitioner_bc.value.cut(batches), _SEGMENT_SCHEMA
    )
    salt = F.when(
        is_common(F.col("minimiser")),
        F.pmod(F.hash("doc_id"), F.lit(_COMMON_PASSAGE_PARTITIONS)),
    )
    for salt_cols in ([salt], []):
        partitioned_df = segments_df.repartition(
            F.coalesce("minimiser", "doc_id"), *salt_cols
        )
        sorted_df = partitioned_df.sortWithinPartitions("minimiser", "doc_id")
        segments_df = sorted_df.mapInArrow(
            lambda batches: partitioner_bc.value.count(batches), _SEGMENT_SCHEMA
        )
    duplicates_df = segments_df.where(F.col("packed").isNull())

    ends = F.col("first") + F.col("windows") + width - 1
    by_document = duplicates_df.groupBy("doc_id", "version").agg(
        F.sort_array(F.collect_list("first")).alias("starts"),
        F.sort_array(F.collect_list(ends)).alias("ends"),
    )
    return by_document.select(
        "doc_id", "version", _merged(F.col("starts"), F.col("ends")).alias("spans")
    )


def _filter_common_segments(segments: pa.RecordBatch) -> pa.RecordBatch:
    return segments.filter(is_common(segments["minimiser"].to_numpy()))


def _merged(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans into a flat array of alternating starts and ends.

    With starts and ends sorted independently, a gap occurs exactly where an end precedes the next start.
    """
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(F.get(ends, i - 1) < start, F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return F.sort_array(F.concat(merged_starts, merged_ends))


def _find_frequent_sequences(sample_df: DataFrame, width: int) -> np.ndarray:
    def hash_sequences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in rebatch_texts(batch["text"] for batch in batches):
            yield pa.record_batch(
                {"sequence": minimiser_candidates(TokenizedBatch(texts), width)}
            )

    counts_df = (
        sample_df.mapInArrow(hash_sequences, "sequence long")
        .groupBy("sequence")
        .count()
    )
    counts_df = materialize(counts_df.where(F.col("count") >= _SIGHTINGS_OF_FREQUENT))
    # At most _MAX_FREQUENT_SEQUENCES sequences can reach this share of the total, which bounds the collected result.
    total_count = counts_df.agg(F.sum("count")).first()[0] or 0
    return (
        counts_df.where(F.col("count") >= total_count / _MAX_FREQUENT_SEQUENCES)
        .toArrow()["sequence"]
        .to_numpy()
    )


def _train_compression_dict(sample_df: DataFrame) -> bytes:
    """Train a zstd dictionary, as short strings compress poorly without one. Return ``b""`` if there is too little text."""
    short_texts_df = sample_df.where(
        F.octet_length("text") <= _COMPRESSION_SAMPLE_TEXT_BYTES
    )
    samples = [
        row["text"].encode() for row in short_texts_df.head(_COMPRESSION_SAMPLE_TEXTS)
    ]
    try:
        return zstandard.train_dictionary(
            _COMPRESSION_DICT_BYTES, samples, k=200, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _replace_columns(
    batch: pa.RecordBatch, **columns: pa.Array | np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {name: columns.get(name, batch[name]) for name in batch.schema.names}
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.StructArray:
    words = TokenizedBatch(texts)
    output_texts = texts.cast(pa.binary()).to_pylist()
    n_removed = np.zeros(len(texts), np.int64)
    for row in np.flatnonzero(spans.is_valid()):
        word_offsets = spans[row].values.to_numpy()
        start, end = words.text_bounds[row : row + 2]
        byte_offsets = [
            start,
            *np.append(words.starts[words.bounds[row] : words.bounds[row + 1]], end)[
                word_offsets
            ],
            end,
        ]
        output_texts[row] = b"".join(
            words.data[a:b] for a, b in zip(byte_offsets[::2], byte_offsets[1::2])
        )
        n_removed[row] = word_offsets[1::2].sum() - word_offsets[::2].sum()
    columns = [
        pa.array(output_texts, pa.binary()).view(pa.string()),
        words.counts,
        n_removed,
    ]
    return pa.StructArray.from_arrays(columns, ["text", "n_words", "n_removed"])
