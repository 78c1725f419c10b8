"""Streaming source for a landing directory, whose cost scales with new files rather than the full history.

Spark's built-in file source lists the whole tree for every batch, tracks every path and skips empty files. This source
records each directory's modification time and lists only those that have changed, so use one directory per day or run.
Files must be written atomically. Names starting with a dot or underscore are ignored as temporary or marker files.

An offset is the ID of an entry in the source's metadata log, which lists one batch's files. Executors read the files.
"""

from __future__ import annotations

import json
import time
from collections.abc import Iterator
from dataclasses import asdict, dataclass, field
from datetime import timedelta
from itertools import accumulate, groupby

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from paperloom.session import register_source
from paperloom.sources.files import read_file, resolve, write_file
from paperloom.sources.storage import HadoopPath

# Only trust a directory's mtime once it is this old: with a coarse or skewed clock, a new file may not change it.
SETTLE_SECONDS = 60

_BYTES_PER_TASK = 64 << 20
_FILE_OPEN_COST_BYTES = 64 << 10


def stream_landed_files(
    spark: SparkSession,
    folder: str,
    log: str,
    files_per_batch: int | None = None,
    closed_after: timedelta | None = None,
) -> DataFrame:
    """Stream the ``path`` and ``content`` of every file under a directory, including empty files.

    Each run processes the files present when it starts. ``log`` is the metadata log directory, which is part of the
    stream's checkpoint. Object stores have no directory mtimes, so every directory is listed unless ``closed_after``
    is set. In that case, a leaf directory that has been idle for that long is assumed to receive no more files.
    """
    register_source(spark, LandingSource)
    settings = {
        "root": str(HadoopPath(spark, folder)),
        "log": str(HadoopPath(spark, log)),
        "tasks": spark.sparkContext.defaultParallelism,
        "files_per_batch": files_per_batch,
        "closed_after": None if closed_after is None else closed_after.total_seconds(),
    }
    return (
        spark.readStream.format(LandingSource.name())
        .option("settings", json.dumps(settings))
        .load()
    )


class LandingSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "paperloom_landing"

    def schema(self) -> str:
        return "path string, content binary"

    def streamReader(self, schema: object) -> LandingReader:
        return LandingReader(**json.loads(self.options["settings"]))


@dataclass
class _FolderState:
    """Per-directory state persisted in the metadata log.

    Attributes:
        stamp: Directory mtime when all its files were logged, or None if the mtime is unreliable.
        active: Time at which a new file or subdirectory was last discovered in it.
        entries: IDs of the log entries that list its files.
    """

    stamp: int | None = None
    active: float = field(default_factory=time.time)
    is_innermost: bool = False
    entries: list[int] = field(default_factory=list)


@dataclass
class LandingReader(DataSourceStreamReader):
    """Stream reader that writes log entries, then state, before reporting an offset, so a crash loses no files."""

    root: str
    log: str
    tasks: int = 1
    files_per_batch: int | None = None
    closed_after: float | None = None
    _offsets: list[int] = field(default_factory=list, init=False)

    def initialOffset(self) -> dict:
        return {"entry": 0}

    def latestOffset(self) -> dict:
        """Discover new files on the first call, and advance by one log entry per call until caught up."""
        self._offsets = self._offsets[1:] or self._offsets or self._log_new_files()
        return {"entry": self._offsets[0]}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        files = [
            file
            for entry in range(start["entry"] + 1, end["entry"] + 1)
            for file in self._entry(entry).items()
        ]
        cumulative_bytes = list(
            accumulate((size + _FILE_OPEN_COST_BYTES for _, size in files), initial=0)
        )
        target_bytes = min(cumulative_bytes[-1] // self.tasks + 1, _BYTES_PER_TASK)
        groups = groupby(
            zip(cumulative_bytes, files), lambda pair: pair[0] // target_bytes
        )
        return [
            InputPartition([name for _, (name, _) in group]) for _, group in groups
        ] or [InputPartition([])]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        """Read a partition's files. Files deleted since listing are returned as empty, so the stream does not fail."""
        paths = pa.array([self.root + name for name in partition.value], pa.string())
        contents = pa.array(
            [read_file(path) or b"" for path in paths.to_pylist()], pa.binary()
        )
        yield pa.record_batch({"path": paths, "content": contents})

    def _log_new_files(self) -> list[int]:
        """Log newly discovered files and return the new entry IDs, or the last entry ID if there are none."""
        state = json.loads(
            read_file(f"{self.log}/state.json") or '{"entry": 0, "folders": {"": {}}}'
        )
        folders = {
            name: _FolderState(**fields) for name, fields in state["folders"].items()
        }
        last_id = state["entry"]
        files = sorted(self._new_files(folders))
        batch_size = self.files_per_batch or len(files) or 1
        entries = {
            last_id + 1 + i // batch_size: dict(files[i : i + batch_size])
            for i in range(0, len(files), batch_size)
        }
        for entry_id, entry_files in entries.items():
            write_file(f"{self.log}/{entry_id}.json", json.dumps(entry_files).encode())
            for name in {file.rpartition("/")[0] for file in entry_files}:
                folders[name].entries.append(entry_id)
        state = {
            "entry": last_id + len(entries),
            "folders": {name: asdict(folder) for name, folder in folders.items()},
        }
        write_file(f"{self.log}/state.json", json.dumps(state).encode())
        return list(entries) or [last_id]

    def _new_files(self, folders: dict[str, _FolderState]) -> Iterator[tuple[str, int]]:
        """Yield the name and size of each file not yet in the log, updating ``folders`` in place."""
        (filesystem, root), pending = resolve(self.root), list(folders)
        while pending:
            name, now = pending.pop(), time.time()
            folder, mtime_ns = (
                folders[name],
                filesystem.get_file_info(root + name).mtime_ns,
            )
            is_idle = (
                self.closed_after is not None
                and now - folder.active > self.closed_after
            )
            is_unchanged = (
                mtime_ns == folder.stamp
                if mtime_ns
                else is_idle and folder.is_innermost
            )
            if is_unchanged:
                continue
            children = {
                f"{name}/{info.base_name}": info
                for info in self._list(filesystem, root + name)
            }
            logged_files = {
                file for entry_id in folder.entries for file in self._entry(entry_id)
            }
            for child in children.keys() - logged_files - folders.keys():
                folder.active = now
                if children[child].is_file:
                    yield child, children[child].size
                else:
                    folders[child] = _FolderState()
                    pending.append(child)
            folder.is_innermost = name != "" and all(
                info.is_file for info in children.values()
            )
            folder.stamp = (
                mtime_ns if mtime_ns and now - mtime_ns / 1e9 > SETTLE_SECONDS else None
            )

    def _list(self, filesystem: fs.FileSystem, folder: str) -> list[fs.FileInfo]:
        file_infos = filesystem.get_file_info(
            fs.FileSelector(folder, allow_not_found=True)
        )
        return [
            info for info in file_infos if not info.base_name.startswith((".", "_"))
        ]

    def _entry(self, number: int) -> dict[str, int]:
        return json.loads(read_file(f"{self.log}/{number}.json"))
