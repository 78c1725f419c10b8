"""Parquet tables in a single catalog namespace, with idempotent writes."""

from __future__ import annotations

import logging
import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from paperloom.operators.joins import anti_join
from paperloom.session import materialize, new_scratch_folder, session_settings
from paperloom.sources.parquet import ensure_parallelism, writer_options
from paperloom.sources.storage import HadoopPath

log = logging.getLogger(__name__)

_IDENTIFIER_PATTERN = re.compile(r"[A-Za-z_]\w*(\.[A-Za-z_]\w*)*", re.ASCII)


def _validate_identifier(identifier: str) -> str:
    if not _IDENTIFIER_PATTERN.fullmatch(identifier):
        raise ValueError(f"{identifier!r} is not a valid table or namespace name")
    return identifier


@dataclass(frozen=True)
class TableSpec:
    """Name, schema and partition column of a table."""

    name: str
    schema: str
    partition: str | None = None


class Lake:
    """An environment's catalog namespace and the root directory for its tables, files and indexes.

    Both are created if they do not exist. ``on_write`` is called with the table name after each write.
    """

    def __init__(
        self,
        spark: SparkSession,
        namespace: str,
        root: str,
        on_write: Callable[[str], None] = lambda table_name: log.info(
            "wrote %s", table_name
        ),
    ) -> None:
        self.spark = spark
        self.namespace = _validate_identifier(namespace)
        self.root = str(HadoopPath(spark, root))
        self.on_write = on_write
        self._attached: dict[str, str] = {}
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {namespace} LOCATION {{root}}",
            root=self.path("tables"),
        )

    @classmethod
    def scratch(cls, spark: SparkSession, label: str = "trial") -> Lake:
        """Create an empty lake in the shared directory, for runs that must be isolated from an environment's tables."""
        return cls(
            spark,
            _validate_identifier(f"paperloom_{label}_{uuid.uuid4().hex}"),
            new_scratch_folder(spark, label),
        )

    def path(self, *parts: object) -> str:
        return "/".join([self.root, *map(str, parts)])

    def location(self, spec: TableSpec) -> HadoopPath:
        return HadoopPath(
            self.spark, self._attached.get(spec.name, self.path("tables", spec.name))
        )

    def has(self, spec: TableSpec) -> bool:
        return self.location(spec).exists()

    def table(self, spec: TableSpec) -> Table:
        """Get or create a table, recovering any data written by a previous session."""
        table = Table(self, spec)
        if not self.spark.catalog.tableExists(table.name):
            location = self.location(spec)
            has_files = location.exists()
            location.make_folder()
            self._register(table, str(location), spec.partition)
            if has_files and spec.partition:
                self.spark.catalog.recoverPartitions(table.name)
        return table

    def attach(self, spec: TableSpec, location: str) -> None:
        """Register existing Parquet data as an external table without copying it."""
        self._attached[spec.name] = location
        self._register(Table(self, spec), str(self.location(spec)), partition=None)

    def _register(self, table: Table, location: str, partition: str | None) -> None:
        clauses = [f"PARTITIONED BY ({partition})"] if partition else []
        if options := writer_options(StructType.fromDDL(table.spec.schema)):
            clauses.append(
                "OPTIONS ({})".format(
                    ", ".join(
                        f"'{name}' = '{value}'" for name, value in options.items()
                    )
                )
            )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table.name} ({table.spec.schema}) "
            f"USING parquet {' '.join(clauses)} LOCATION {{location}}",
            location=location,
        )


class Table:
    """A table in a lake. Writes resolve columns by name and ignore extra columns."""

    def __init__(self, lake: Lake, spec: TableSpec) -> None:
        self.spec = spec
        self.name = _validate_identifier(f"{lake.namespace}.{spec.name}")
        self._lake = lake

    def read(self) -> DataFrame:
        return self._lake.spark.table(self.name)

    def read_spread(self) -> DataFrame:
        """Read the table with enough parallelism for expensive per-row processing."""
        return ensure_parallelism(self.read(), str(self._lake.location(self.spec)))

    def read_partition(self, value: object) -> DataFrame:
        df = self.read()
        return df.filter(df[self.spec.partition] == value)

    def append(self, df: DataFrame) -> None:
        df.select(self.read().columns).write.insertInto(self.name)
        self._written()

    def append_new(
        self, df: DataFrame, keys: Sequence[str], existing_filter: Column | None = None
    ) -> None:
        """Append rows whose key is not in the table. ``existing_filter`` limits which existing rows are checked."""
        existing_df = (
            self.read()
            if existing_filter is None
            else self.read().filter(existing_filter)
        )
        self.append(anti_join(df, existing_df, keys))

    def replace_partition(self, df: DataFrame, value: int | str) -> None:
        """Overwrite a single partition with ``df``. An empty DataFrame clears the partition."""
        columns = [
            column for column in self.read().columns if column != self.spec.partition
        ]
        df.sparkSession.sql(
            f"INSERT OVERWRITE {self.name} PARTITION ({self.spec.partition} = {{value}}) TABLE {{rows}}",
            value=value,
            rows=df.select(columns),
        )
        self._written()

    def replace_partitions(self, df: DataFrame, covering: DataFrame) -> None:
        """Dynamically overwrite partitions with ``df``, and clear those in ``covering`` that have no rows in ``df``."""
        partition_col = self.spec.partition
        partitions_to_clear = []
        if not self.read().isEmpty():
            df = materialize(df)
            affected_df = (
                self.read()
                .select(partition_col)
                .intersect(covering.select(partition_col).distinct())
            )
            partitions_to_clear = affected_df.subtract(
                df.select(partition_col).distinct()
            ).collect()
        with session_settings(
            df.sparkSession, {"spark.sql.sources.partitionOverwriteMode": "dynamic"}
        ):
            df.select(self.read().columns).hint(
                "rebalance", partition_col
            ).write.insertInto(self.name, overwrite=True)
        for partition in partitions_to_clear:
            self.replace_partition(df.limit(0), partition[partition_col])
        self._written()

    def _written(self) -> None:
        # Streaming queries write through their own session, so refresh the file listing cached in the lake's session.
        self._lake.spark.catalog.refreshTable(self.name)
        self._lake.on_write(self.spec.name)
