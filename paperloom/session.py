"""Spark session setup and the shared checkpoint folder for intermediate results."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource

from paperloom.sources.storage import HadoopPath

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Performance and housekeeping settings only. Results do not depend on them.
DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with a hot key compress well, so a partition under the default 256 MB threshold can still be heavily skewed.
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_contexts_with_package: weakref.WeakSet = weakref.WeakSet()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("paperloom").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply SQL settings, restoring the previous values on exit."""
    previous = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave the setting out; it gets a temporary folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    if folder is None:
        if not context.master.startswith("local"):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="paperloom-")
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(folder)
    return folder


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique, fully qualified scratch path under the shared folder."""
    return str(
        HadoopPath(
            spark, f"{shared_folder(spark)}/paperloom/{prefix}-{uuid.uuid4().hex}"
        )
    )


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared folder, where it survives executor loss."""
    shared_folder(frame.sparkSession)
    return frame.checkpoint()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps in threads so their Spark jobs execute concurrently, and return the results in order."""
    ship_package(spark)
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python tasks, even on executors that do not have it installed."""
    context = spark.sparkContext
    if context in _contexts_with_package:
        return
    package_dir = Path(__file__).parent
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in sorted(package_dir.rglob("*.py")):
                name = module.relative_to(package_dir.parent).as_posix()
                archive.writestr(name, module.read_bytes(), zipfile.ZIP_DEFLATED)
        zip_path = HadoopPath(spark, f"{new_scratch_folder(spark, 'package')}.zip")
        zip_path.create(buffer.getvalue())
        context.addPyFile(str(zip_path))
    _contexts_with_package.add(context)


def register_source(spark: SparkSession, source: type[DataSource]) -> None:
    """Register one of this package's data sources.

    Spark plans the source in a separate driver-side process that receives no py-files, so ``PYTHONPATH`` is extended.
    """
    ship_package(spark)
    context = spark.sparkContext
    original_env = spark.sparkContext.environment
    paths = filter(
        None,
        [original_env.get("PYTHONPATH"), str(Path(__file__).absolute().parent.parent)],
    )
    context.environment = original_env | {"PYTHONPATH": os.pathsep.join(paths)}
    try:
        spark.dataSource.register(source)
    finally:
        context.environment = original_env
