"""Embedding models that map a text column to a vector column."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.text import distinct_terms
from paperloom.matrices import to_list_array, unit_rows
from paperloom.session import ship_package


class Embedder(Protocol):
    """A named embedding model. Each embedding must depend only on its input text."""

    name: str
    dimensions: int

    def embed(self, text: Column) -> Column: ...


def vector_column(
    encoder_factory: Callable[[], Callable[[pa.Array], np.ndarray]], inputs: Column
) -> Column:
    """Build an ``array<float>`` column. ``encoder_factory`` runs once per task, and its encoder once per batch."""
    ship_package(SparkSession.active())

    @F.arrow_udf("array<float>")
    def embed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encode = encoder_factory()
        for batch in batches:
            yield to_list_array(encode(batch).astype(np.float32))

    return embed(inputs)


@dataclass(frozen=True)
class ModelEmbedder:
    """Wraps a user-supplied model. ``load`` runs once per task and returns a function from texts to a matrix.

    Inference runs inside tasks and is repeated whenever they rerun. Use ``HostedModel`` for services billed per call.
    """

    name: str
    dimensions: int
    load: Callable[[], Callable[[Sequence[str]], np.ndarray]]
    texts_per_call: int = 256

    def embed(self, text: Column) -> Column:
        return vector_column(self._start, F.coalesce(text, F.lit("")))

    def _start(self) -> Callable[[pa.Array], np.ndarray]:
        model = self.load()

        def encode(batch: pa.Array) -> np.ndarray:
            # Boilerplate recurs across papers, so deduplicate each batch before embedding it.
            dict_array = pc.dictionary_encode(batch)
            texts = dict_array.dictionary.to_pylist()
            step = self.texts_per_call
            vectors = np.concatenate(
                [
                    model(texts[start : start + step])
                    for start in range(0, len(texts), step)
                ]
            )
            if vectors.shape != (len(texts), self.dimensions):
                raise ValueError(
                    f"{self.name} must give each text {self.dimensions} dimensions, not {vectors.shape}"
                )
            return vectors[dict_array.indices.to_numpy()]

        return encode


class HashingEmbedder:
    """A model-free embedder: a random projection of a text's set of terms (Charikar 2002).

    The 64 bits of a term's hash define its +1/-1 sign vector. Similarity reflects word overlap only,
    not semantics. A text without terms gets the zero vector.
    """

    name = "term-hashing-64"
    dimensions = 64

    def embed(self, text: Column) -> Column:
        return vector_column(
            lambda: _sum_sign_vectors,
            F.transform(distinct_terms(text), lambda term: F.xxhash64(term)),
        )


def _sum_sign_vectors(hash_lists: pa.Array) -> np.ndarray:
    counts = pc.list_value_length(hash_lists).to_numpy()
    bits = np.unpackbits(
        hash_lists.flatten().to_numpy().astype("<i8").view(np.uint8)
    ).reshape(-1, 64)
    bit_counts = np.zeros((len(counts), 64))
    bit_counts[counts > 0] = np.add.reduceat(
        bits, (np.cumsum(counts) - counts)[counts > 0], dtype=np.int32
    )
    return unit_rows(2 * bit_counts - counts[:, None])
