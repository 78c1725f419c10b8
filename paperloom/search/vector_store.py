"""Embed tables with a hosted model, caching the results so that each text is paid for once.

Vectors are keyed by model name and text hash, and committed after each wave of requests. Identical texts are
deduplicated across chunks, syncs and index rebuilds, and an interrupted job repeats only its last wave.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paperloom.functions.text import fingerprint
from paperloom.models.chat import RateLimitError
from paperloom.models.embedders import Embedder
from paperloom.models.hosted import EmbedBatchFn, EmbeddingService
from paperloom.operators.joins import auto_salted_lookup, prefilter_by_keys, union_all
from paperloom.operators.tasks import (
    Batches,
    RateLimiter,
    Record,
    split_into_waves,
    map_batches,
)
from paperloom.sources.layers import LayeredStore, LayeredTable

# One row per text sent to the model, holding either an embedding or an error.
_EMBEDDING_RESULTS = LayeredTable(
    "text_key binary, embedding array<float>, error string, attempts int", union_all
)


class VectorStore:
    """Persistent cache of one hosted model's embedding results. Not safe for concurrent jobs."""

    def __init__(
        self, spark: SparkSession, root: str, service: EmbeddingService
    ) -> None:
        self.service = service
        self.name = service.name
        self.dimensions = service.dimensions
        folder = hashlib.sha256(service.name.encode()).hexdigest()[:32]
        self.store = LayeredStore(
            spark, f"{root}/{folder}", {"outcomes": _EMBEDDING_RESULTS}
        )

    def with_embeddings(self, df: DataFrame) -> DataFrame:
        """Set ``embedding`` from each row's ``text``, eagerly calling the model for cache misses.

        The embedding is null if the text is null or the call failed; failed texts are retried on the next run. ``df``
        is evaluated several times and needs an ``id`` column, which is used to salt the join for frequent texts.
        """
        keyed = df.drop("embedding").withColumn(
            "text_key", fingerprint(*self.service.identity)
        )
        missing = (
            keyed.select("text_key", *self.service.identity)
            .dropna(subset=["text"])
            .distinct()
        )
        if self.store.version:
            missing = missing.join(self._vectors(keyed), "text_key", "left_anti")
        for wave in split_into_waves(
            missing, "text_key", self.service.limits, self.service.texts_per_call
        ):
            self.store.commit(
                {"outcomes": _embed_requests(wave, self.service)}, model=self.name
            )
        return auto_salted_lookup(
            keyed, self._vectors(keyed), keyed.select("text_key"), F.xxhash64("id")
        ).drop("text_key")

    def with_errors(self, df: DataFrame) -> DataFrame:
        """Add the number of failed ``attempts`` and one sample ``error`` for each row's ``text``."""
        failures = (
            self.store.read("outcomes")
            .where(F.col("error").isNotNull())
            .groupBy("text_key")
        )
        errors = failures.agg(
            F.sum("attempts").alias("attempts"), F.max("error").alias("error")
        )
        keyed = df.withColumn("text_key", fingerprint(*self.service.identity))
        return auto_salted_lookup(
            keyed, errors, keyed.select("text_key"), F.xxhash64("id")
        ).drop("text_key")

    def _vectors(self, keys_df: DataFrame) -> DataFrame:
        succeeded = self.store.read("outcomes").where(F.col("error").isNull())
        return prefilter_by_keys(
            succeeded.select("text_key", "embedding"), keys_df, ["text_key"]
        )


def prepare_embedder(
    spark: SparkSession, root: str, model: Embedder | EmbeddingService | VectorStore
) -> Embedder | VectorStore:
    """Wrap a hosted model in a cache under ``root``. Models that run on the executors are free to rerun and need none."""
    return (
        VectorStore(spark, root, model)
        if isinstance(model, EmbeddingService)
        else model
    )


def with_embeddings(df: DataFrame, embedder: Embedder | VectorStore) -> DataFrame:
    """Set ``embedding`` for rows with an ``id`` and a ``text``."""
    if isinstance(embedder, VectorStore):
        return embedder.with_embeddings(df)
    return df.withColumn("embedding", embedder.embed(F.col("text")))


def with_query_vectors(
    questions: DataFrame, embedder: Embedder | VectorStore
) -> DataFrame:
    """Set ``query_vector`` for rows with a ``query_id`` and a ``query_text``."""
    row_struct = F.struct(*questions.drop("query_vector").columns).alias("question")
    texts = questions.select(
        row_struct,
        F.col("query_id").cast("string").alias("id"),
        F.col("query_text").alias("text"),
    )
    return with_embeddings(texts, embedder).select(
        "question.*", F.col("embedding").alias("query_vector")
    )


def _embed_requests(requests: DataFrame, service: EmbeddingService) -> DataFrame:
    limits = service.limits
    batch_size = service.texts_per_call
    create_embed_fn = service.caller()
    num_tasks = limits.tasks(requests.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(_EMBEDDING_RESULTS.schema))

    def embed_partition(batches: Batches) -> Batches:
        rate_limiter = RateLimiter(limits, num_tasks)
        embed_fn = None
        for batch in batches:
            for offset in range(0, len(batch), batch_size):
                embed_fn = embed_fn or create_embed_fn()
                results = _call_with_bisection(
                    embed_fn, batch.slice(offset, batch_size).to_pylist(), rate_limiter
                )
                yield pa.RecordBatch.from_pylist(list(results), schema)

    return map_batches(
        service.prepare(requests).repartition(num_tasks, "text_key"),
        embed_partition,
        _EMBEDDING_RESULTS.schema,
    )


def _call_with_bisection(
    embed_fn: EmbedBatchFn, requests: list[Record], rate_limiter: RateLimiter
) -> Iterator[Record]:
    """Yield one result per request. A failed batch is bisected and retried, so one bad text cannot fail the others."""
    vectors = [None] * len(requests)
    error = "rate limited"
    for attempt in rate_limiter.attempts():
        try:
            responses = [
                vector for _, vector in zip(requests, embed_fn(requests), strict=True)
            ]
            vectors = [
                None if vector is None else pa.array(vector, pa.float32()).to_pylist()
                for vector in responses
            ]
            error = "no answer"
        except RateLimitError:
            continue
        except Exception as exc:
            if middle := len(requests) // 2:
                yield from _call_with_bisection(
                    embed_fn, requests[:middle], rate_limiter
                )
                yield from _call_with_bisection(
                    embed_fn, requests[middle:], rate_limiter
                )
                return
            error = repr(exc)
        break
    for request, vector in zip(requests, vectors):
        result = {"error": error} if vector is None else {"embedding": vector}
        yield {"text_key": request["text_key"], "attempts": attempt, **result}
