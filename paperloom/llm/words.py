"""Word tokenization, as Spark expressions and as flat arrays for a batch of texts inside a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from paperloom.llm.arrays import (
    lengths_to_offsets,
    from_bytes_and_offsets,
    to_bytes_and_offsets,
    concat_ranges,
    mix64,
)

WHITESPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_WHITESPACE_BYTES = WHITESPACE.encode()
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def split_words(text: Column) -> Column:
    """Split text on ASCII whitespace. Null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def word_count(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


class TokenizedBatch:
    """A tokenized batch of texts. Word i is ``data[starts[i]:ends[i]]``; ``bounds`` holds each text's word offsets."""

    def __init__(self, texts: pa.Array, separators: bytes = _WHITESPACE_BYTES) -> None:
        self.data, self.text_bounds = to_bytes_and_offsets(texts)
        word_byte_table = bytes(byte not in separators for byte in range(256))
        self._inside = in_word = np.frombuffer(
            self.data.translate(word_byte_table), bool
        )
        is_continuation = np.zeros(len(in_word) + 1, bool)
        is_continuation[1:-1] = in_word[1:] & in_word[:-1]
        is_continuation[self.text_bounds] = False
        self.starts = np.flatnonzero(in_word & ~is_continuation[:-1])
        self.ends = np.flatnonzero(in_word & ~is_continuation[1:]) + 1
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def numbers(self) -> np.ndarray:
        """Dictionary-encode the words as integer IDs, which are only comparable within this batch."""
        word_bytes = np.frombuffer(self.data, np.uint8)[self._inside]
        words = from_bytes_and_offsets(
            word_bytes, lengths_to_offsets(self.ends - self.starts)
        )
        return words.dictionary_encode().indices.to_numpy().astype(np.int64)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, stable across batches."""
        return hash_spans(self.data, self.starts, self.ends)


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    block_counts = (ends - starts + 7) >> 3
    block_offsets = concat_ranges(starts, block_counts, step=8)
    remaining_bytes = (np.repeat(ends, block_counts) - block_offsets).view(np.uint64)
    blocks = uint64_view[block_offsets] << (64 - 8 * np.minimum(remaining_bytes, 8))
    return np.add.reduceat(
        mix64(mix64(blocks) + remaining_bytes), lengths_to_offsets(block_counts)[:-1]
    )


def hash_ngrams(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes."""
    count = max(len(hashes) - width + 1, 0)
    ngrams = hashes[:count].copy()
    for offset in range(1, width):
        ngrams *= _GOLDEN_RATIO
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)
