"""Read-only input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from paperloom import schemas
from paperloom.sources import parquet

_MAX_FILE_AGE = "36500d"


class Dataset:
    """A folder that holds each of the service's tables as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(schemas.TABLE_SCHEMAS[name]).parquet(
            self.path(name)
        )

    def read_spread(self, name: str) -> DataFrame:
        """Read a table with enough partitions to parallelise expensive per-row work across the cluster."""
        return parquet.ensure_parallelism(self.read(name), self.path(name))


def read_feed(
    spark: SparkSession, path: str, file_format: str = "json", as_stream: bool = False
) -> DataFrame:
    """Read the records landed by polling the paper feed, dropping any with a missing ID or timestamp."""
    reader = (
        spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
        if as_stream
        else spark.read
    )
    records = reader.schema(schemas.FEED_ENTRIES).format(file_format).load(path)
    return records.dropna(subset=["entry_id", "published", "listed_at"])


def read_stream(
    spark: SparkSession,
    table: str,
    folder: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read one of the service's tables as a stream of the files that land in ``folder``."""
    reader = spark.readStream.schema(schemas.TABLE_SCHEMAS[table]).format(file_format)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxFileAge", _MAX_FILE_AGE).load(folder)
