"""Near-duplicate detection using circulant MinHash, LSH banding, exact Jaccard verification and connected components.

Candidate pairs are never materialized as rows. Documents with identical shingle sets are deduplicated first.
Overlapping LSH buckets are then grouped into hubs. Each hub's texts are compared within a task, which returns only a
spanning forest of the similarity graph.

A hub too large for one task is split into overlapping tiles, which connects a large cluster of near duplicates in
linear time. Outliers left outside the largest component are then compared with all other members, so no edge is
missed. When there are many outliers, e.g. distinct documents quoting the same passage, an exact prefix filter
regroups them first.

Any shingle set, bucket, shingle, hub or component can be heavily skewed, so every join on these keys is salted.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from paperloom.llm.components import connected_components
from paperloom.llm.frames import (
    packed,
    configure_text_batches,
    salted_group_totals,
    unpack_columns,
    with_salt,
    with_totals,
)
from paperloom.llm.minhash import (
    ShingleSets,
    SimilarityConfig,
    merge_similar_groups,
    shingle_hashes,
    minhash_sketch,
)
from paperloom.operators.joins import (
    broadcast_if_small,
    prefilter_by_keys,
    salted_lookup,
)
from paperloom.session import materialize

TILE_BYTES = 3 * 1024 * 1024

# A tile may need all-pairs comparison, so every member is charged this fixed overhead, however short its text.
_BYTES_PER_MEMBER = 1024
# Each text is shuffled once per grid row. Up to this many rows, that is cheaper than running the prefix filter.
_SMALL_GRID_MAX_ROWS = 4


def find_near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    tile_bytes: int = TILE_BYTES,
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each row, keeping the smallest id in each component.

    Texts that are null or contain no words match nothing. Rows sharing an id are treated as one document with the
    edges of all its texts. Rows with a null id are kept and have no component. ``tile_bytes`` is the approximate
    amount of text processed per task and does not affect the result. Empty input produces empty output.
    """
    configure_text_batches(documents.sparkSession)
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    # Cap the weight so that a tile always fits several texts, regardless of their length.
    weight = F.least(
        F.octet_length("text").cast("long") + _BYTES_PER_MEMBER, F.lit(tile_bytes // 8)
    )
    sketches = texts.select(
        "doc_id",
        weight.alias("weight"),
        minhash_sketch(F.col("text"), similarity).alias("sketch"),
    )
    sketches = materialize(sketches.select("doc_id", "weight", "sketch.*"))

    valid_sketches = sketches.filter(
        F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0)
    )
    representatives, duplicate_edges = _deduplicate_shingle_sets(valid_sketches)

    bucket_entries = representatives.select(
        "doc_id", F.explode("buckets").alias("bucket")
    )
    members = _assign_to_hubs(bucket_entries, representatives)
    # If a hub does not fit in one tile, each member is replicated to two.
    num_tiles = F.when(F.sum("weight") <= tile_bytes, 1).otherwise(
        F.ceil(2 * F.sum("weight") / tile_bytes)
    )
    members = materialize(with_totals(members, "hub", num_tiles.alias("tiles")))
    tile_ids = F.array_distinct(
        F.array(*[_part(F.col("tiles"), seed) for seed in (0, 1)])
    )
    tiled_members = members.withColumns(
        {"component_id": F.col("doc_id"), "visited": tile_ids}
    )
    roots = connected_components(
        _link_within_tiles(tiled_members, texts, similarity).union(duplicate_edges)
    )

    multi_tile_members = members.filter(F.col("tiles") > 1)
    if not multi_tile_members.isEmpty():
        tiled_members = _link_outliers_by_tile(
            _with_component_id(multi_tile_members.drop("tiles"), roots),
            texts,
            similarity,
            tile_bytes,
        )
        roots = connected_components(
            _link_within_tiles(tiled_members, texts, similarity).union(roots)
        )

    groups = _with_component_id(sketches.select("doc_id", "n_shingles"), roots)
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the documents kept by ``find_near_duplicate_groups``.

    Among rows sharing an id, the one whose text sorts last is retained.
    """
    groups = find_near_duplicate_groups(documents, similarity).dropna(subset=["doc_id"])
    id_counts = groups.groupBy("doc_id", "kept").count()
    duplicate_ids = materialize(
        id_counts.filter(~F.col("kept") | (F.col("count") > 1)).drop("count")
    )
    rows = packed(documents, doc_id=F.col("doc_id")).join(
        broadcast_if_small(duplicate_ids), "doc_id", "left"
    )
    kept_rows = rows.filter(F.col("kept").isNull()).select("row")
    if not duplicate_ids.filter("kept").isEmpty():
        max_text_row = F.max_by("row", F.struct("row.text", F.to_json("row")))
        kept_rows = kept_rows.union(
            rows.filter("kept")
            .groupBy("doc_id")
            .agg(max_text_row.alias("row"))
            .select("row")
        )
    return unpack_columns(kept_rows)


def _deduplicate_shingle_sets(sketches: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the smallest id, buckets and weight of each shingle set, and an edge from each duplicate to that id."""
    min_id = F.min("doc_id").alias("doc_id")
    weight = F.max("weight").alias("weight")
    count = F.count("*").alias("count")
    distinct_sets = materialize(
        sketches.groupBy("digest", "buckets").agg(min_id, weight, count)
    )
    nodes = sketches.select("digest", F.col("doc_id").alias("node"))
    roots = distinct_sets.filter(F.col("count") > 1).select(
        "digest", F.col("doc_id").alias("root")
    )
    edges = salted_lookup(
        nodes,
        roots,
        distinct_sets.select("digest", "count"),
        F.xxhash64("node"),
        "inner",
    )
    return distinct_sets.drop("digest", "count"), edges.filter(
        F.col("node") != F.col("root")
    ).select("node", "root")


def _assign_to_hubs(entries: DataFrame, doc_attributes: DataFrame) -> DataFrame:
    """Group ``doc_id, bucket`` rows into hubs and return the members of each ``hub`` joined with their attributes.

    Each bucket is assigned as a whole to the smallest id that shares a bucket with any of its documents. As a result,
    a text is shuffled roughly once instead of once per bucket.
    """
    shared_entries = _filter_shared_keys(
        entries, "bucket", F.min("doc_id").alias("first")
    )
    min_neighbor_id = F.min("first").over(Window.partitionBy("doc_id"))
    shared_entries = materialize(
        shared_entries.select("bucket", "doc_id", min_neighbor_id.alias("nearest"))
    )
    with_hubs = with_totals(shared_entries, "bucket", F.min("nearest").alias("hub"))
    hubs_by_document = with_hubs.groupBy("doc_id").agg(
        F.collect_set("hub").alias("hub")
    )
    return materialize(
        hubs_by_document.join(doc_attributes, "doc_id").withColumn(
            "hub", F.explode("hub")
        )
    )


def _filter_shared_keys(entries: DataFrame, key: str, *totals: Column) -> DataFrame:
    """Keep entries whose key occurs in multiple documents and add the per-key totals. Most keys occur in only one."""
    is_shared = (F.min("doc_id") < F.max("doc_id")).alias("is_shared")
    key_stats = entries.groupBy(key).agg(
        *totals, F.count("*").alias("count"), is_shared
    )
    shared_keys = materialize(key_stats.filter("is_shared").drop("is_shared"))
    return salted_lookup(
        entries,
        shared_keys.drop("count"),
        shared_keys.select(key, "count"),
        F.xxhash64("doc_id"),
        "inner",
    )


def _prefix_filter_buckets(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each member's rarest shingles as ``bucket``, enough that any two similar members must share one.

    If a shingle is the rarest one two sets share, their overlap is limited to it and the more frequent shingles. It is
    pruned if that overlap cannot reach the threshold even with the smallest set containing it (Xiao et al. 2008).
    """
    member_texts = (
        prefilter_by_keys(texts, members, ["doc_id"])
        .join(members, "doc_id", "left_semi")
        .distinct()
    )
    shingle_sets = member_texts.withColumns(
        {
            "version": F.xxhash64("text"),
            "set": shingle_hashes(F.col("text"), similarity),
        }
    ).drop("text")
    shingles = materialize(
        shingle_sets.withColumn("size", F.size("set"))
        .withColumn("shingle", F.explode("set"))
        .drop("set")
    )
    shared_shingles = _filter_shared_keys(
        shingles,
        "shingle",
        F.count("*").alias("holders"),
        F.min("size").alias("smallest"),
    )
    frequency_window = Window.partitionBy("doc_id", "version").orderBy(
        F.desc("holders"), "shingle"
    )
    ranked = shared_shingles.withColumn(
        "most", F.row_number().over(frequency_window).cast("long")
    )
    max_overlap = F.col("most")
    min_union = F.col("size") + F.greatest(F.col("smallest") - max_overlap, F.lit(0))
    return ranked.filter(similarity.reached(max_overlap, min_union)).select(
        "doc_id", F.col("shingle").alias("bucket")
    )


def _with_grid_size(members: DataFrame, tile_bytes: int) -> DataFrame:
    """Return the members of multi-component hubs, with the hub's largest component (``crowd``) and grid dimensions."""
    components = members.groupBy("hub", "component_id").agg(
        F.sum("weight").alias("weight")
    )
    grids = components.groupBy("hub").agg(
        F.max(F.struct("weight", "component_id"))["component_id"].alias("crowd"),
        F.ceil(2 * (F.sum("weight") - F.max("weight")) / tile_bytes).alias("rows"),
        F.ceil(2 * F.sum("weight") / tile_bytes).alias("columns"),
    )
    salted = with_salt(members, "doc_id")
    multi_component_hubs = grids.filter(F.col("rows") > 0).join(
        salted_group_totals(salted, "hub"), "hub"
    )
    return materialize(salted.join(multi_component_hubs, ["hub", "salt"]).drop("salt"))


def _link_outliers_by_tile(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig, tile_bytes: int
) -> DataFrame:
    """Assign each member to one column of its hub's tile grid, and each outlier to one row as well."""
    num_rows = F.col("rows")
    num_columns = F.col("columns")
    members = _with_grid_size(members, tile_bytes)
    large_grid_members = members.filter(num_rows > _SMALL_GRID_MAX_ROWS).drop(
        "hub", "crowd", "rows", "columns"
    )
    if not large_grid_members.isEmpty():
        regrouped = _assign_to_hubs(
            _prefix_filter_buckets(large_grid_members, texts, similarity),
            large_grid_members.distinct(),
        )
        members = members.filter(num_rows <= _SMALL_GRID_MAX_ROWS).unionByName(
            _with_grid_size(regrouped, tile_bytes)
        )
    column_tiles = F.transform(
        F.sequence(F.lit(0), num_rows - 1),
        lambda row: row * num_columns + _part(num_columns, 0),
    )
    row_tiles = F.transform(
        F.sequence(F.lit(0), num_columns - 1),
        lambda column: _part(num_rows, 1) * num_columns + column,
    )
    tile_ids = F.when(F.col("component_id") == F.col("crowd"), column_tiles).otherwise(
        F.array_union(column_tiles, row_tiles)
    )
    return members.withColumn("visited", tile_ids)


def _link_within_tiles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Shuffle each member's text to its ``visited`` tiles and return edges between the components merged there."""

    def compute_spanning_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets(
            tile["text"].combine_chunks(), similarity.shingle_words
        )
        buckets = pc.list_flatten(tile["buckets"]).to_numpy().reshape(len(tile), -1)
        old_ids = tile["component_id"].to_numpy()
        new_ids = merge_similar_groups(shingle_sets, buckets, old_ids, similarity)
        merged_ids, first_indices = np.unique(
            old_ids[old_ids != new_ids], return_index=True
        )
        return pa.table(
            {"node": merged_ids, "root": new_ids[old_ids != new_ids][first_indices]}
        )

    with_texts = members.join(prefilter_by_keys(texts, members, ["doc_id"]), "doc_id")
    tile_rows = with_texts.select(
        "hub", F.explode("visited").alias("tile"), "component_id", "buckets", "text"
    )
    return tile_rows.groupBy("hub", "tile").applyInArrow(
        compute_spanning_edges, "node long, root long"
    )


def _with_component_id(df: DataFrame, roots: DataFrame) -> DataFrame:
    joined = df.join(roots.toDF("doc_id", "component_id"), "doc_id", "left")
    return joined.withColumn("component_id", F.coalesce("component_id", "doc_id"))


def _part(num_partitions: Column, seed: int) -> Column:
    return F.pmod(F.xxhash64("doc_id", F.lit(seed)), num_partitions)
