"""Second-level clustering: each cell is split into *leaves* by its own k-means.

Each k-means runs inside a task, on a bounded sample of the cell. Leaf centroids stay in a table and are never collected
to the driver, and a vector is compared only with the centroids of its own cell.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from paperloom.matrices import sum_by_label, to_list_array, to_matrix, unit_rows
from paperloom.operators.joins import union_all
from paperloom.operators.tasks import extend_schema
from paperloom.search import tiles
from paperloom.search.cells import select_kmeans_pp_seeds, lot, find_nearest_cell
from paperloom.search.quantizer import ProductQuantizer
from paperloom.session import ship_package

# A cell's leaf ids start at ``cell * MAX_LEAVES``. A cell with n vectors gets about sqrt(n) / 4 leaves.
MAX_LEAVES = 1024

_SAMPLES_PER_LEAF = 48
_KMEANS_ITERATIONS = 10


def fit_leaves(members: DataFrame, cell_centroids: DataFrame) -> DataFrame:
    """Cluster members within their assigned ``cell``, returning ``cell``, ``leaf`` and unit centroid (``features``).

    The sample always includes the cell's own centroid, so an empty cell still gets a leaf for members added later.
    """

    def fit_cell(sample: pa.Table) -> pa.Table:
        sample = sample.sort_by([("lot", "ascending"), ("id", "ascending")])
        unit_vectors = unit_rows(to_matrix(sample["features"]))
        cell = sample["cell"][0].as_py()
        centroids = select_kmeans_pp_seeds(
            unit_vectors, sample["leaves"][0].as_py() or 1
        )
        for _ in range(_KMEANS_ITERATIONS):
            labels, sums, _ = sum_by_label(
                find_nearest_cell(unit_vectors, centroids), unit_vectors
            )
            centroids[labels] = unit_rows(sums)
        leaf_ids = np.arange(len(centroids), dtype=np.int32) + cell * MAX_LEAVES
        return pa.table(
            {
                "cell": leaf_ids // MAX_LEAVES,
                "leaf": leaf_ids,
                "features": to_list_array(centroids.astype(np.float32)),
            }
        )

    ship_package(members.sparkSession)
    num_leaves = F.least(F.ceil(F.sqrt("count") / 4), F.lit(MAX_LEAVES))
    sampled = members.join(_sizes(members), "cell").where(
        lot() <= num_leaves * _SAMPLES_PER_LEAF / F.col("count")
    )
    sampled = sampled.select(
        "cell", "id", "features", lot().alias("lot"), num_leaves.alias("leaves")
    )
    sampled = union_all(
        [
            sampled,
            cell_centroids.select(
                "cell", F.col("centre").cast("array<float>").alias("features")
            ),
        ]
    )
    return sampled.groupBy("cell").applyInArrow(
        fit_cell, "cell int, leaf int, features array<float>"
    )


def with_leaves(
    members: DataFrame, leaves: DataFrame, quantizer: ProductQuantizer
) -> DataFrame:
    """Add each member's ``leaf`` and ``code``. Large cells are sharded, with their leaves replicated to each shard."""
    ship_package(members.sparkSession)
    quantizer_bc = members.sparkSession.sparkContext.broadcast(quantizer)
    schema = extend_schema(members, "leaf int, code binary")
    arrow_schema = to_arrow_schema(schema)

    def assign_leaves(shard: pa.Table, cell_leaves: pa.Table) -> pa.Table:
        unit_vectors = unit_rows(to_matrix(shard["features"]))
        cell_leaves = cell_leaves.sort_by("leaf")
        leaf_ids = cell_leaves["leaf"].take(
            find_nearest_cell(unit_vectors, to_matrix(cell_leaves["features"]))
        )
        codes = quantizer_bc.value.encode(unit_vectors, cell_leaves["cell"][0].as_py())
        return (
            shard.append_column("leaf", leaf_ids)
            .append_column("code", codes)
            .select(arrow_schema.names)
        )

    num_shards = F.ceil(F.col("count") / tiles.TILE_ROWS)
    sharded = members.join(_sizes(members), "cell").withColumn(
        "shard", F.pmod(F.xxhash64("id"), num_shards)
    )
    replicated = leaves.join(_sizes(members), "cell").withColumn(
        "shard", F.explode(F.sequence(F.lit(0), num_shards - 1))
    )
    member_groups, leaf_groups = (
        df.drop("count").groupBy("cell", "shard") for df in (sharded, replicated)
    )
    return member_groups.cogroup(leaf_groups).applyInArrow(assign_leaves, schema)


def _sizes(members: DataFrame) -> DataFrame:
    """Return the member ``count`` per cell. Safe to broadcast, as there are at most ``MAX_CELLS`` rows."""
    return F.broadcast(members.groupBy("cell").count())
