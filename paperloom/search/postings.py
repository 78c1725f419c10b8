"""Table formats for the keyword index.

*Postings* record the frequency of each term in each chunk. They are packed into *segments* of thousands of chunks. Each
segment is a contiguous run of rows sorted by term:

- The *header* row comes first, under the empty term. It lists the chunk ids and the filterable columns, and stores the
  chunk lengths as its frequencies, so the statistics of the empty term are the corpus statistics.
- A *block* holds up to ``BLOCK_POSTINGS`` postings for one term: the chunks' ordinals in the header (``places``) and
  their ``frequencies``. Its ``last`` ordinal, ``max_frequency`` and ``min_length`` tell a search whether to skip it.
- A sentinel row marks the end, so that a task can tell whether it has read the whole segment.

*Term counts* record the number of chunks per term and frequency. Unlike a maximum, they can be decremented on delete.
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator, Sequence
from itertools import groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paperloom.functions.text import terms
from paperloom.operators.joins import with_opaque_column
from paperloom.operators.tasks import Batches, coalesce_batches, map_batches
from paperloom.search.ranking import SearchFilter

# BM25 parameters: term frequency saturation and length normalization.
K1, B = 1.2, 0.75

WHOLE_CHUNK = ""
END_OF_SEGMENT = chr(sys.maxunicode)
DOC_METADATA_COLUMNS = ("paper_id", "year", "month", "day")
ORDINAL_DTYPE = np.dtype("<u2")
SEGMENT_CHUNKS, BLOCK_POSTINGS = 30_000, 128

_BLOCK_COLUMNS = """
    segment bigint, term string, places binary, frequencies array<int>, last int, max_frequency int, min_length int"""


class InvertedIndex(NamedTuple):
    """Postings as parallel arrays, sorted by term. ``term`` indexes the vocabulary and ``chunk`` indexes the input."""

    vocabulary: pa.Array
    term: np.ndarray
    chunk: np.ndarray
    frequency: np.ndarray


def dictionary_encode_terms(tokens: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the sorted vocabulary of distinct terms and each token's index into it."""
    encoded = pc.dictionary_encode(tokens)
    sort_order = pc.sort_indices(encoded.dictionary).to_numpy()
    return (
        encoded.dictionary.take(sort_order),
        np.argsort(sort_order)[encoded.indices.to_numpy()],
    )


def build_inverted_index(term_lists: pa.Array) -> InvertedIndex:
    """Count the term frequencies in each term list of a batch. Runs inside a task."""
    (vocabulary, term_ids), num_chunks = dictionary_encode_terms(
        term_lists.flatten()
    ), len(term_lists)
    ordinals = np.repeat(np.arange(num_chunks), term_lists.value_lengths())
    pair_keys, frequencies = np.unique(
        term_ids * num_chunks + ordinals, return_counts=True
    )
    return InvertedIndex(
        vocabulary, *np.divmod(pair_keys, num_chunks), frequencies.astype(np.int32)
    )


def bm25_tf_weight(frequency: np.ndarray, relative_length: np.ndarray) -> np.ndarray:
    """Return the term frequency component of a posting's BM25 score, before IDF weighting."""
    return frequency * (K1 + 1) / (frequency + (relative_length * B + (1 - B)) * K1)


def segment_schema(columns: Sequence[str] = DOC_METADATA_COLUMNS) -> str:
    """Return the DDL schema for segments whose headers store the given chunk columns."""
    return ", ".join(
        [_BLOCK_COLUMNS, *(f"{name} array<string>" for name in ("ids", *columns))]
    )


def segments(
    chunks: DataFrame,
    revision: int = 0,
    columns: Sequence[str] = DOC_METADATA_COLUMNS,
    condition: str | None = None,
) -> DataFrame:
    """Pack chunks into segments without a shuffle or sort. Chunk ids must be unique.

    Given a SQL ``condition`` on ``term``, non-matching terms count towards a chunk's length but get no postings.
    """
    schema = to_arrow_schema(StructType.fromDDL(segment_schema(columns)))
    target_size = SEGMENT_CHUNKS

    def pack_partition(batches: Batches) -> Batches:
        for batch in coalesce_batches(batches, target_size):
            for offset in range(0, len(batch), 2 * target_size):
                segment_chunks = batch.slice(offset, 2 * target_size)
                yield from pack_segment(
                    segment_chunks,
                    build_inverted_index(segment_chunks["terms"]),
                    revision,
                    schema,
                )

    indexed_terms = F.expr(
        f"filter(terms, term -> {condition})" if condition else "terms"
    ).alias("terms")
    header_columns = [
        F.col("id").alias("ids"),
        *(F.col(name).cast("string") for name in columns),
    ]
    tokenized = with_opaque_column(chunks, "terms", terms("text")).select(
        *header_columns, F.size("terms").alias("length"), indexed_terms
    )
    return map_batches(tokenized, pack_partition, segment_schema(columns))


def with_scope(segment_rows: DataFrame, search_filter: SearchFilter) -> DataFrame:
    """Replace each header's metadata columns with a per-chunk ``scope``, so that unused columns are pruned."""
    scope = F.transform(
        "ids", lambda _, i: F.array(*[F.col(name)[i] for name in search_filter.values])
    )
    base_columns = StructType.fromDDL(segment_schema([])).names
    return segment_rows.select(
        *base_columns, scope.cast("array<array<string>>").alias("scope")
    )


def term_counts(segment_rows: DataFrame, weight: Column) -> DataFrame:
    """Count the ``chunks`` per ``term`` and ``frequency``, weighting each posting by ``weight``."""
    postings = segment_rows.select(
        "term", weight.alias("weight"), F.explode("frequencies").alias("frequency")
    )
    return (
        postings.groupBy("term", "frequency")
        .agg(F.sum("weight").alias("chunks"))
        .where(F.col("chunks") != 0)
    )


def corpus_size(counts: DataFrame) -> tuple[int, int]:
    """Return the number of chunks and the total number of term occurrences in a corpus."""
    totals = _aggregate_term_counts(counts.where(F.col("term") == WHOLE_CHUNK)).first()
    return (totals["chunks"], totals["occurrences"]) if totals else (0, 0)


def idf(corpus_chunks: int) -> Column:
    """Return the BM25 inverse document frequency, using the ``chunks`` column as the document frequency."""
    return F.log1p((corpus_chunks - F.col("chunks") + 0.5) / (F.col("chunks") + 0.5))


def term_statistics(counts: DataFrame) -> DataFrame:
    """Return each term's document frequency (``chunks``), total ``occurrences`` and ``max_frequency`` in a chunk."""
    return _aggregate_term_counts(counts.where(F.col("term") != WHOLE_CHUNK))


def changed_terms(old_counts: DataFrame, new_counts: DataFrame) -> DataFrame:
    """Return the terms whose chunk count or occurrence count differs between two snapshots of a corpus."""
    old = term_statistics(old_counts).withColumnsRenamed(
        {"chunks": "old_chunks", "occurrences": "old_occurrences"}
    )
    new = term_statistics(new_counts).withColumnsRenamed(
        {"chunks": "new_chunks", "occurrences": "new_occurrences"}
    )
    return (
        old.join(new, "term", "full")
        .select(
            "term", "old_chunks", "new_chunks", "old_occurrences", "new_occurrences"
        )
        .fillna(0)
        .where(
            (F.col("old_chunks") != F.col("new_chunks"))
            | (F.col("old_occurrences") != F.col("new_occurrences"))
        )
    )


def group_batches_by_segment(batches: Batches) -> Iterator[pa.Table]:
    """Yield one table for each run of consecutive rows with the same ``segment``. Runs inside a task."""

    def split_batches() -> Batches:
        for batch in batches:
            run_ends = pc.run_end_encode(batch["segment"]).run_ends.to_pylist()
            yield from (batch[start:end] for start, end in pairwise([0, *run_ends]))

    return (
        pa.Table.from_batches(group)
        for _, group in groupby(
            split_batches(), lambda batch: batch["segment"][0].as_py()
        )
    )


def pack_segment(
    chunks: pa.RecordBatch, index: InvertedIndex, revision: int, schema: pa.Schema
) -> Batches:
    """Yield one segment's rows inside a task. ``chunks`` must have ``ids``, ``length`` and the other header columns."""
    segment_hash = hashlib.blake2b(
        f"{revision}:{chunks['ids'][0]}".encode(), digest_size=8
    ).digest()

    def make_batch(term: pa.Array | list[str], **columns: object) -> pa.RecordBatch:
        columns |= {
            "segment": np.full(len(term), int.from_bytes(segment_hash, signed=True)),
            "term": term,
        }
        return pa.record_batch(
            [
                columns.get(field.name, pa.nulls(len(term), field.type))
                for field in schema
            ],
            schema,
        )

    def wrap_in_list(values: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays([0, len(values)], values)

    lengths = chunks["length"]
    header = {
        column: wrap_in_list(chunks[column])
        for column in chunks.schema.names
        if column in schema.names
    }
    yield make_batch([WHOLE_CHUNK], frequencies=wrap_in_list(lengths), **header)

    offset_in_term = np.arange(len(index.term)) - np.searchsorted(
        index.term, index.term
    )
    block_starts = np.flatnonzero(offset_in_term % BLOCK_POSTINGS == 0)
    block_offsets = np.append(block_starts, len(index.term)).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(block_offsets * ORDINAL_DTYPE.itemsize),
        pa.py_buffer(index.chunk.astype(ORDINAL_DTYPE)),
    ]
    yield make_batch(
        index.vocabulary.take(index.term[block_starts]),
        places=pa.Array.from_buffers(pa.binary(), len(block_starts), buffers),
        frequencies=pa.ListArray.from_arrays(block_offsets, index.frequency),
        last=index.chunk[block_offsets[1:] - 1],
        max_frequency=np.maximum.reduceat(index.frequency, block_starts),
        min_length=np.minimum.reduceat(lengths.to_numpy()[index.chunk], block_starts),
    )
    yield make_batch([END_OF_SEGMENT])


def _aggregate_term_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("term").agg(
        F.sum("chunks").alias("chunks"),
        F.sum(F.col("chunks") * F.col("frequency")).alias("occurrences"),
        F.max("frequency").cast("bigint").alias("max_frequency"),
    )
