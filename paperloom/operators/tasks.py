"""Utilities for running Python in Spark tasks and rate-limiting calls to external services."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from paperloom.session import materialize, new_scratch_folder, ship_package
from paperloom.sources.storage import HadoopPath

Batches = Iterator[pa.RecordBatch]
Record = dict[str, Any]

_MAX_BATCH_BYTES = 64 * 1024 * 1024


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after shipping this package to the executors."""
    ship_package(df.sparkSession)
    return df.mapInArrow(func, schema)


def fold_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Run ``map_batches`` with a function that reduces each partition to one large partial aggregate.

    The input is coalesced first, so the number of partial aggregates scales with cluster size rather than data size.
    """
    spark = df.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    return map_batches(df.coalesce(num_partitions), func, schema)


def coalesce_batches(batches: Batches, target_rows: int) -> Batches:
    """Concatenate consecutive batches until they reach ``target_rows`` rows or ``_MAX_BATCH_BYTES``."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if (
            sum(map(len, buffer)) >= target_rows
            or sum(part.nbytes for part in buffer) >= _MAX_BATCH_BYTES
        ):
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def extend_schema(df: DataFrame, fields_ddl: str) -> StructType:
    """Return the schema of ``df`` with the fields in ``fields_ddl`` appended."""
    return StructType(df.schema.fields + StructType.fromDDL(fields_ddl).fields)


@dataclass(frozen=True)
class CallLimits:
    """Concurrency, rate limit and retry settings for calls to an external service.

    Attributes:
        concurrency: maximum concurrent calls; defaults to one per cluster core.
        per_second: maximum calls started per second across all tasks; unlimited by default.
        attempts: maximum attempts per row before it counts as failed.
        first_wait: initial backoff in seconds after a failed attempt. Doubles with each further retry.
        calls_per_commit: approximate number of calls a task makes between commits, which bounds the calls it
            repeats if the job is interrupted. None commits everything at once, for calls that are free to repeat.
    """

    concurrency: int | None = None
    per_second: float | None = None
    attempts: int = 1
    first_wait: float = 1.0
    calls_per_commit: int | None = 256

    def __post_init__(self) -> None:
        for name in ("concurrency", "per_second", "attempts", "calls_per_commit"):
            if getattr(self, name) is not None and getattr(self, name) <= 0:
                raise ValueError(f"{name} must be positive")

    def tasks(self, spark: SparkSession) -> int:
        return self.concurrency or spark.sparkContext.defaultParallelism


class RateLimiter:
    """Throttles one task's calls so that ``tasks`` concurrent tasks together stay within the rate limit."""

    def __init__(self, limits: CallLimits, tasks: int) -> None:
        self._limits = limits
        self._interval = tasks / limits.per_second if limits.per_second else 0.0
        self._next_call = 0.0

    def attempts(self) -> Iterator[int]:
        """Yield 1-based attempt numbers for one row, sleeping for rate limit and backoff. Stop iterating on success."""
        for attempt in range(1, self._limits.attempts + 1):
            backoff = (
                self._limits.first_wait * 2 ** (attempt - 2) if attempt > 1 else 0.0
            )
            delay = max(backoff, self._next_call - time.monotonic())
            if delay > 0:
                time.sleep(delay)
            self._next_call = time.monotonic() + self._interval
            yield attempt


def call_per_row(
    df: DataFrame,
    key: str,
    func: Callable[[Record, RateLimiter], Record],
    schema: str,
    limits: CallLimits,
) -> DataFrame:
    """Apply ``func`` to every row, using one task per allowed concurrent call.

    ``key`` is the partitioning column and should be unique per row. The result is lazy and every action on it
    repeats the calls, so write it once and read it back.
    """
    num_tasks = limits.tasks(df.sparkSession)
    result_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result_schema)

    def process_batches(batches: Batches) -> Batches:
        rate_limiter = RateLimiter(limits, num_tasks)
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [func(row, rate_limiter) for row in batch.to_pylist()], arrow_schema
            )

    return map_batches(df.repartition(num_tasks, key), process_batches, result_schema)


def split_into_waves(
    df: DataFrame, key: str, limits: CallLimits, rows_per_call: int = 1
) -> Iterator[DataFrame]:
    """Split ``df`` into waves to commit in sequence. The first waves are small so short jobs also save progress."""
    if limits.calls_per_commit is None:
        yield df
        return
    spark, df = df.sparkSession, materialize(df)
    row_count = df.count()
    rows_per_wave = limits.tasks(spark) * limits.calls_per_commit * rows_per_call
    if row_count <= rows_per_wave / 16:
        yield from [df] if row_count else []
        return
    scaled_hash = F.pmod(F.xxhash64(key), F.lit(row_count)) / rows_per_wave
    wave = (
        F.when(scaled_hash < 1 / 16, 0)
        .when(scaled_hash < 1 / 4, 1)
        .otherwise(2 + F.floor(scaled_hash))
    )
    staging_dir = new_scratch_folder(spark, "waves")
    df.withColumn("wave", wave).hint("rebalance", "wave").write.partitionBy(
        "wave"
    ).parquet(staging_dir)
    for wave_index in range(3 + row_count // rows_per_wave):
        if HadoopPath(spark, f"{staging_dir}/wave={wave_index}").exists():
            yield spark.read.schema(df.schema).parquet(
                f"{staging_dir}/wave={wave_index}"
            )
