"""Parquet I/O helpers for immutable directories, optionally bucketed, and files with too few row groups."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paperloom.sources.storage import HadoopPath

_BUCKET_COUNT_PATTERN = re.compile(r"-in-(\d+)-buckets$")
_MIN_BYTES_PER_TASK = 256 * 1024
_NEIGHBOUR_BITS = 5


def writer_options(schema: StructType) -> dict[str, str]:
    """Return Parquet options that disable dictionary encoding for vectors, where it can make writes 70x slower."""
    vector_cols = [
        field.name
        for field in schema
        if field.dataType.simpleString() in ("array<float>", "array<double>")
    ]
    return {
        f"parquet.enable.dictionary#{name}.list.element": "false"
        for name in vector_cols
    }


def ensure_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition a DataFrame read from ``path`` if it has too little parallelism for expensive per-row processing.

    Each row group is read by a single task, so a file with too few row groups to use the cluster is repartitioned.
    Larger files and directories already split well and are not shuffled.
    """
    location = HadoopPath(df.sparkSession, path)
    if location.is_file():
        num_tasks = min(
            df.sparkSession.sparkContext.defaultParallelism,
            location.size() // _MIN_BYTES_PER_TASK,
        )
        if num_tasks > 2 * location.row_groups():
            # Keep adjacent rows together: this compresses well and, unlike round-robin partitioning, needs no sort.
            block_id = F.shiftright("_metadata.row_index", _NEIGHBOUR_BITS).cast("int")
            return df.repartitionById(num_tasks, block_id)
    return df


def repartition_by_bucket(df: DataFrame, bucket_by: str) -> DataFrame:
    """Repartition to one partition per bucket, so that ``write`` produces one file per bucket."""
    return df.repartition(_bucket_count(df.sparkSession), bucket_by)


def write(
    df: DataFrame,
    folder: str,
    bucket_by: str | None = None,
    page_rows: int | None = None,
) -> str:
    """Write to a new directory and return its path. Bucketed paths are suffixed with the bucket count."""
    options = writer_options(df.schema)
    spark = df.sparkSession
    if page_rows:
        options["parquet.page.row.count.limit"] = str(page_rows)
    if bucket_by is None:
        df.write.options(**options).parquet(folder)
        return folder
    num_buckets = _bucket_count(spark)
    folder = f"{folder}-in-{num_buckets}-buckets"
    with _temporary_table(spark) as name:
        df.write.bucketBy(num_buckets, bucket_by).saveAsTable(
            name, "parquet", path=folder, **options
        )
    return folder


def read(
    spark: SparkSession, folder: str, schema: str, bucket_by: str | None = None
) -> DataFrame:
    """Read a Parquet directory, using its bucketing if ``write`` bucketed it."""
    bucket_match = _BUCKET_COUNT_PATTERN.search(folder)
    if bucket_by is None or bucket_match is None:
        return spark.read.schema(schema).parquet(folder)
    with _temporary_table(spark) as name:
        bucket_clause = f"CLUSTERED BY ({bucket_by}) INTO {bucket_match[1]} BUCKETS"
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {bucket_clause} LOCATION {{folder}}",
            folder=folder,
        )
        return spark.table(name)


def _bucket_count(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def _temporary_table(spark: SparkSession) -> Iterator[str]:
    """Yield a name for a temporary external table, and drop the table on exit without deleting its files.

    A table is required because bucketing metadata can only be stored in the catalog.
    """
    name = f"paperloom_buckets_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
