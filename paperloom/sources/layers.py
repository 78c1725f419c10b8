"""Merge-on-read tables stored as immutable Parquet directories.

Parquet does not support row-level updates, and rewriting a large table for every change is too slow.
Each change is therefore written as a new *layer*, and a small JSON manifest, written last, lists the
layers in the current snapshot. Commits are atomic: readers never see the output of a failed job.
A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from paperloom.operators.joins import prefilter_by_keys, union_all, anti_join
from paperloom.session import materialize
from paperloom.sources import parquet
from paperloom.sources.storage import HadoopPath

Merge = Callable[[list[DataFrame]], DataFrame]
Layers = dict[str, DataFrame | str | None]

# Above MAX_LAYERS, compact the newest layers. Include an older one only if they total at least this ratio of its size.
MAX_LAYERS = 8
_COMPACTION_RATIO = 0.25


def merge_upserts(*keys: str, nullable: bool = True) -> Merge:
    """Return a merge function for upsert layers, where the latest layer takes precedence for each key.

    Each layer is only anti-joined against later ones, so predicate pushdown and pruning apply to every scan.
    """

    def merge(layers: list[DataFrame]) -> DataFrame:
        *earlier, latest_df = layers
        retained_dfs = [
            anti_join(df, union_all(layers[i:]), keys, nullable)
            for i, df in enumerate(earlier, 1)
        ]
        return union_all([*retained_dfs, latest_df])

    return merge


def merge_counts(count: str, partition_by: str | None = None) -> Merge:
    """Return a merge function that sums signed counts, grouped by all other columns, and drops zero totals.

    A downstream aggregation or join on ``partition_by`` needs no additional shuffle.
    """

    def merge(layers: list[DataFrame]) -> DataFrame:
        deltas_df = (
            union_all(layers).repartition(partition_by)
            if partition_by
            else union_all(layers)
        )
        totals_df = deltas_df.groupBy(*deltas_df.drop(count).columns).agg(
            F.sum(count).alias(count)
        )
        return totals_df.filter(F.col(count) != 0)

    return merge


@dataclass(frozen=True)
class LayeredTable:
    """Schema, merge strategy and physical layout of a table in a store.

    Without ``merge``, the table is append-only and its layers are never compacted.
    With ``bucket_by``, the base layer is bucketed, so joins on that column shuffle only the other side.
    With ``sort_by``, each layer is range-partitioned by these columns, so filters on the first one can skip files.
    With ``page_rows``, Parquet pages are limited to that many rows, so filters on a sorted column skip more pages.
    """

    schema: str
    merge: Merge | None = None
    bucket_by: str | None = None
    sort_by: Sequence[str] = ()
    page_rows: int | None = None


class LayeredStore:
    """Tables and properties under one root directory, updated together in atomic commits."""

    def __init__(
        self, spark: SparkSession, root: str, tables: Mapping[str, LayeredTable]
    ) -> None:
        self.spark = spark
        self.root = str(HadoopPath(spark, root))
        self._tables = tables
        self._manifest: dict[str, Any] = {"version": 0, "layers": {}, "properties": {}}
        manifests = [
            name
            for name in HadoopPath(spark, f"{self.root}/manifests").names()
            if name.endswith(".json")
        ]
        if manifests:
            self._manifest = json.loads(
                HadoopPath(spark, f"{self.root}/manifests/{max(manifests)}").read()
            )

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._manifest["version"]

    @property
    def properties(self) -> dict[str, Any]:
        return dict(self._manifest["properties"])

    def layers(self, table: str) -> list[str]:
        return list(self._manifest["layers"].get(table, []))

    def read(
        self, table: str, prefilter: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the current snapshot. ``prefilter`` runs on each layer before merging and may only drop entire keys."""
        return self._merged(table, self.layers(table), prefilter)

    def read_layer(self, table: str, layer: str) -> DataFrame:
        spec = self._tables[table]
        return parquet.read(self.spark, layer, spec.schema, spec.bucket_by)

    def write_layer(self, table: str, rows: DataFrame, in_buckets: bool = False) -> str:
        """Write rows to a new layer and return its path. The layer is not part of the table until committed.

        Set ``in_buckets`` if the rows come from ``parquet.repartition_by_bucket`` to write a bucketed layer.
        """
        casts = [
            f"CAST({field.name} AS {field.dataType.simpleString()})"
            for field in self._schema(table)
        ]
        spec = self._tables[table]
        rows = rows.selectExpr(casts)
        # Materialize first: a global sort samples its input for range boundaries, which would compute the rows twice.
        rows = materialize(rows).orderBy(*spec.sort_by) if spec.sort_by else rows
        layer_path = f"{self.root}/{table}/{uuid.uuid4().hex}"
        return parquet.write(
            rows, layer_path, spec.bucket_by if in_buckets else None, spec.page_rows
        )

    def commit(
        self,
        new_layers: Layers,
        replace: bool = False,
        instead_of: Sequence[str] = (),
        **properties: Any,
    ) -> None:
        """Atomically add a layer to each given table, remove its layers listed in ``instead_of``, and set properties.

        Each layer is a DataFrame to write, the path of a written layer, or None.
        With ``replace``, it replaces all existing layers of its table.
        """
        layers = dict(self._manifest["layers"])
        for table, layer in new_layers.items():
            retained_layers = (
                []
                if replace
                else [path for path in self.layers(table) if path not in instead_of]
            )
            layer_path = (
                self._write_after(retained_layers, table, layer)
                if isinstance(layer, DataFrame)
                else layer
            )
            layers[table] = (
                self._compacted(table, [*retained_layers, layer_path])
                if layer_path
                else retained_layers
            )
        manifest = {
            "version": self.version + 1,
            "layers": layers,
            "properties": self.properties | properties,
        }
        manifest_path = HadoopPath(
            self.spark, f"{self.root}/manifests/{manifest['version']:010d}.json"
        )
        manifest_path.create(json.dumps(manifest, indent=1).encode())
        self._manifest = manifest

    def due_for_merging(self, layers: list[str]) -> list[str]:
        """Return the newest layers to compact, or an empty list if there are at most ``MAX_LAYERS``."""
        if len(layers) <= MAX_LAYERS:
            return []
        sizes = [HadoopPath(self.spark, layer).size() for layer in layers]
        start = len(layers) - 2
        while start and sum(sizes[start:]) >= sizes[start - 1] * _COMPACTION_RATIO:
            start -= 1
        return layers[start:]

    def unused_layers(self) -> list[str]:
        """List layers the current snapshot does not reference. A retention job may delete them once readers finish."""
        return [
            layer
            for table in self._tables
            for name in HadoopPath(self.spark, f"{self.root}/{table}").names()
            if (layer := f"{self.root}/{table}/{name}") not in self.layers(table)
        ]

    def _write_after(self, earlier: Sequence[str], table: str, rows: DataFrame) -> str:
        bucket_by = self._tables[table].bucket_by
        if earlier or bucket_by is None:
            return self.write_layer(table, rows)
        return self.write_layer(
            table, parquet.repartition_by_bucket(rows, bucket_by), in_buckets=True
        )

    def _schema(self, table: str) -> StructType:
        return StructType.fromDDL(self._tables[table].schema)

    def _merged(
        self,
        table: str,
        layers: Sequence[str],
        prefilter: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> DataFrame:
        if not layers:
            null_cols = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in self._schema(table)
            ]
            return prefilter(self.spark.range(0).select(null_cols).limit(0))
        spec = self._tables[table]
        if spec.merge is None:
            return prefilter(self.spark.read.schema(spec.schema).parquet(*layers))
        layer_dfs = [prefilter(self.read_layer(table, layer)) for layer in layers]
        return layer_dfs[0] if len(layer_dfs) == 1 else spec.merge(layer_dfs)

    def _compacted(self, table: str, layers: list[str]) -> list[str]:
        to_merge = self.due_for_merging(layers) if self._tables[table].merge else []
        retained = layers[: len(layers) - len(to_merge)]
        return (
            [
                *retained,
                self._write_after(retained, table, self._merged(table, to_merge)),
            ]
            if to_merge
            else retained
        )


class KeyedTable:
    """A single layered table that supports upserts by key."""

    def __init__(
        self, spark: SparkSession, root: str, schema: str, keys: Sequence[str]
    ) -> None:
        self.store = LayeredStore(
            spark, root, {"rows": LayeredTable(schema, merge_upserts(*keys))}
        )

    def read(self) -> DataFrame:
        return self.store.read("rows")

    def read_touched(self, column: str) -> DataFrame:
        """Return the rows whose ``column`` value appears in the most recent upsert."""
        latest_layer = self.store.properties["last_upsert"]
        if self.store.layers("rows") == [latest_layer]:
            return self.read()
        upserted_df = self.store.read_layer("rows", latest_layer)
        return prefilter_by_keys(self.read(), upserted_df, [column]).join(
            upserted_df.select(column).distinct(), column, "left_semi"
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert the rows, replacing all existing rows with the same keys. This operation is idempotent."""
        # Record the layer path in a property, since the commit may compact it with earlier layers.
        layer = self.store.write_layer("rows", rows)
        self.store.commit({"rows": layer}, last_upsert=layer)

    def replace(self, rows: DataFrame) -> None:
        """Atomically overwrite the table. Readers see the old rows until the write is committed."""
        self.store.commit({"rows": rows}, replace=True)
