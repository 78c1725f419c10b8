"""An embedder trained on the corpus itself, using latent semantic analysis (Deerwester et al. 1990).

Terms that co-occur in chunks get similar vectors, so texts on the same topic are close even if they share
no words. The vectors are the leading singular vectors of the chunk-term matrix A, computed by subspace
iteration (Halko et al. 2011). Each iteration is one Spark job that computes A'AQ; A itself is never collected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.text import term_buckets
from paperloom.functions.vectors import vector_sum
from paperloom.matrices import round_to_fixed_point, to_list_array, to_matrix, unit_rows
from paperloom.models.embedders import vector_column
from paperloom.operators.tasks import Batches, fold_batches
from paperloom.schemas import EMBEDDING_DIMENSIONS
from paperloom.session import materialize

# Terms that hash to the same bucket share a vector, which caps the model size at 67 MB.
TERM_BUCKETS = 1 << 17

_POWER_ITERATIONS = 3
_OVERSAMPLING_DIMENSIONS = 8
_VECTOR_BITS = 36
_TEXTS_PER_BATCH = 32
_MODEL_SCHEMA = "bucket int, vector array<double>"


@dataclass(frozen=True, eq=False)
class LatentEmbedder:
    """Holds a vector per term bucket seen in the corpus. A text's embedding is the normalized sum of its term vectors."""

    terms: pa.Array
    vectors: np.ndarray
    width: int

    @property
    def name(self) -> str:
        """A name containing a checksum of the vectors, so that an index can detect a refitted model."""
        return f"latent-{zlib.crc32(self.vectors.tobytes()):08x}"

    @property
    def dimensions(self) -> int:
        return self.vectors.shape[1]

    @classmethod
    def fit(
        cls,
        chunks: DataFrame,
        dimensions: int = EMBEDDING_DIMENSIONS,
        width: int = TERM_BUCKETS,
    ) -> Self:
        """Train on all terms in the ``text`` column of the chunks, hashed into ``width`` buckets."""
        chunk_terms = materialize(
            chunks.select(term_buckets("text", width).alias("terms"))
        )
        vocabulary = (
            chunk_terms.select(F.explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
            .sort_by("term")
        )
        terms = vocabulary["term"].combine_chunks()
        vectors = np.zeros((vocabulary.num_rows, dimensions))
        if len(terms):
            idf = np.log((chunk_terms.count() + 1) / vocabulary["count"].to_numpy())
            product = np.random.default_rng(0).standard_normal(
                (len(terms), dimensions + _OVERSAMPLING_DIMENSIONS)
            )
            for _ in range(_POWER_ITERATIONS):
                basis = np.linalg.qr(product).Q
                product = _gram_product(chunk_terms, terms, idf, basis)
            components = np.linalg.svd(product, full_matrices=False).U[:, :dimensions]
            vectors[:, : components.shape[1]] = components * idf[:, None]
        return cls(terms, round_to_fixed_point(vectors, _VECTOR_BITS), width)

    def embed(self, text: Column) -> Column:
        return vector_column(lambda: self._encode, term_buckets(text, self.width))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a new Parquet table with ``bucket`` and ``vector`` columns."""
        # A sentinel row just past the last bucket stores the width, and the dimensions if the vocabulary is empty.
        buckets = pa.concat_arrays([self.terms, pa.array([self.width], pa.int32())])
        model = pa.table(
            {
                "bucket": buckets,
                "vector": to_list_array(
                    np.vstack([self.vectors, np.zeros(self.dimensions)])
                ),
            }
        )
        spark.createDataFrame(model).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        model = (
            spark.read.schema(_MODEL_SCHEMA).parquet(path).toArrow().sort_by("bucket")
        )
        buckets = model["bucket"].combine_chunks()
        return cls(buckets[:-1], to_matrix(model["vector"])[:-1], buckets[-1].as_py())

    def _encode(self, term_lists: pa.Array) -> np.ndarray:
        return unit_rows(
            np.vstack(
                [
                    block @ self.vectors[term_ids]
                    for block, term_ids in _blocks(term_lists, self.terms)
                ]
            )
        )


def _blocks(
    term_lists: pa.Array, vocabulary: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield row blocks of the binary chunk-term matrix, each as its nonzero columns and their vocabulary indices."""
    col_indices = pc.index_in(term_lists.flatten(), vocabulary).fill_null(-1).to_numpy()
    row_indices = np.repeat(np.arange(len(term_lists)), term_lists.value_lengths())[
        col_indices >= 0
    ]
    col_indices = col_indices[col_indices >= 0]
    for start in range(0, len(term_lists), _TEXTS_PER_BATCH):
        entries = slice(
            *np.searchsorted(row_indices, [start, start + _TEXTS_PER_BATCH])
        )
        term_ids, block_cols = np.unique(col_indices[entries], return_inverse=True)
        block = np.zeros(
            (min(_TEXTS_PER_BATCH, len(term_lists) - start), len(term_ids))
        )
        block[row_indices[entries] - start, block_cols] = 1
        yield block, term_ids


def _gram_product(
    chunk_terms: DataFrame, terms: pa.Array, idf: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute A'AQ for the basis Q, where each row of A is a chunk's IDF-weighted, L2-normalized term vector."""
    broadcast_state = chunk_terms.sparkSession.sparkContext.broadcast(
        (terms, idf, basis)
    )

    def compute_partial_products(batches: Batches) -> Batches:
        vocabulary, weights, basis_vectors = broadcast_state.value
        weighted_basis = basis_vectors * weights[:, None]
        product = np.zeros_like(basis_vectors)
        for batch in batches:
            for block, term_ids in _blocks(batch["terms"], vocabulary):
                squared_norms = block @ np.square(weights[term_ids, None])
                projected = (
                    block
                    @ weighted_basis[term_ids]
                    / np.where(squared_norms > 0, squared_norms, 1)
                )
                product[term_ids] += block.T @ projected
        nonzero_rows = np.flatnonzero(product.any(axis=1))
        yield pa.record_batch(
            {"place": nonzero_rows, "total": to_list_array(product[nonzero_rows])}
        )

    totals = (
        fold_batches(
            chunk_terms, compute_partial_products, "place bigint, total array<double>"
        )
        .groupBy("place")
        .agg(vector_sum("total", basis.shape[1]))
        .toArrow()
    )
    broadcast_state.unpersist()
    result = np.zeros_like(basis)
    result[totals["place"].to_numpy()] = to_matrix(totals["total"])
    return result * idf[:, None]
