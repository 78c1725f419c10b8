"""I/O for folders of individual files: downloaded documents, parsed JSON documents and question lists."""

from __future__ import annotations

import posixpath
import re
import uuid
from collections.abc import Callable
from contextlib import AbstractContextManager
from functools import lru_cache

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.text import strip
from paperloom.operators.tasks import Batches, map_batches
from paperloom.session import session_settings
from paperloom.sources.storage import HadoopPath

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_URI_PATTERN = re.compile(
    r"(?:(?P<scheme>\w+):(?://(?P<authority>[^/]*))?)?(?P<path>/.*)", re.DOTALL
)

# Maps Hadoop URI schemes to their Arrow equivalents where the two differ.
_ARROW_SCHEMES = {"s3a": "s3"}


def small_file_settings(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that tunes the session for scanning many small files.

    Spark's defaults suit large files: they pack at most 32 files into a task and list a stream's new files one per task.
    """
    listing_parallelism = 4 * spark.sparkContext.defaultParallelism
    return session_settings(
        spark,
        {
            "spark.sql.files.openCostInBytes": "128k",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
                listing_parallelism
            ),
        },
    )


def read_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read each file's ``path`` and ``content``. Spark skips empty files; see ``list_empty_files``."""
    reader = (
        spark.read.format("binaryFile")
        .schema(_BINARY_FILE_SCHEMA)
        .option("recursiveFileLookup", True)
    )
    return reader.load(folder).select("path", "content")


def read_document_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of JSON files, one document each, with the schema of the parsed-document table.

    Each file is read whole, as text. ``operators.documents`` applies the declared schema, so files and
    table rows are validated the same way and a malformed file loses only its own chunks.
    """
    return read_binary_files(spark, folder).select(
        "path", F.col("content").cast("string").alias("parsed_content")
    )


def read_questions(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``question`` per non-blank line of a text file, or of all files in a folder."""
    return (
        spark.read.text(path)
        .select(strip("value").alias("question"))
        .filter(F.col("question") != "")
    )


def list_empty_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of every zero-byte file under a folder. Executors list the subfolders in parallel."""

    def make_lister(recursive: bool) -> Callable[[Batches], Batches]:
        def list_partition(batches: Batches) -> Batches:
            for batch in batches:
                for entry in batch.to_pylist():
                    listing = (
                        _list_empty_files_and_folders(entry["path"], recursive)
                        if entry["is_folder"]
                        else [entry]
                    )
                    yield pa.RecordBatch.from_pylist(listing, batch.schema)

        return list_partition

    root = spark.range(1, numPartitions=1).select(
        F.lit(str(HadoopPath(spark, folder))).alias("path"),
        F.lit(True).alias("is_folder"),
    )
    children = map_batches(root, make_lister(recursive=False), root.schema)
    children = children.repartition(spark.sparkContext.defaultParallelism, "path")
    return (
        map_batches(children, make_lister(recursive=True), root.schema)
        .filter(~F.col("is_folder"))
        .select("path")
    )


def _list_empty_files_and_folders(uri: str, recursive: bool) -> list[dict]:
    filesystem, folder = resolve(uri)
    entries = filesystem.get_file_info(
        fs.FileSelector(folder, allow_not_found=True, recursive=recursive)
    )
    is_folder = {
        entry.path.removeprefix(folder): not entry.is_file
        for entry in entries
        if not entry.size
    }
    # Like Spark, skip names starting with "." or "_", such as marker and temporary files.
    return [
        {"path": uri + name, "is_folder": is_folder[name]}
        for name in is_folder
        if not re.search("/[._]", name)
    ]


def read_file(uri: str) -> bytes | None:
    """Read a file's bytes from within a task, or return None if it does not exist."""
    filesystem, path = resolve(uri)
    try:
        with filesystem.open_input_stream(path, compression=None) as stream:
            return stream.read()
    except FileNotFoundError:
        return None


def write_file(uri: str, content: bytes) -> None:
    """Write a file atomically from within a task, so a failed or duplicate task leaves no partial file at ``uri``."""
    filesystem, path = resolve(uri)
    folder = posixpath.dirname(path)
    filesystem.create_dir(folder)
    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        stream.write(content)
    filesystem.move(temp_path, path)


def resolve(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI, which is not URL-encoded, to an Arrow file system and path."""
    parts = _URI_PATTERN.fullmatch(uri)
    if parts is None:
        raise ValueError(f"{uri!r} is not an absolute path")
    filesystem, root = _get_file_system(
        parts["scheme"] or "file", parts["authority"] or ""
    )
    return filesystem, root.rstrip("/") + parts["path"]


@lru_cache
def _get_file_system(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
