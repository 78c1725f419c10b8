"""Tests for the two-level centroid index with product quantization, on data with more clusters than top-level cells."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paperloom.matrices import to_list_array, to_matrix, unit_rows
from paperloom.operators import joins
from paperloom.search import approximate, cells, tiles
from paperloom.search.approximate import CellIndex, ProbeConfig
from paperloom.search.nearest import nearest
from paperloom.search.quantizer import ProductQuantizer
from paperloom.search.ranking import NO_FILTER
from tests.comparing import executed_plan, sum_plan_metric, rows, values

RNG = np.random.default_rng(1)
TOPIC_CENTERS = RNG.normal(size=(150, 30))
VECTORS = unit_rows(
    TOPIC_CENTERS[RNG.integers(150, size=20_300)] + RNG.normal(size=(20_300, 30)) / 3
).astype(np.float32)
# A third of the indexed vectors are duplicates of a single vector.
MEMBERS = np.vstack([VECTORS[:20_000], np.repeat(VECTORS[:1], 10_000, axis=0)])
QUERIES = VECTORS[20_000:]


def create_vector_df(spark, vectors: np.ndarray, id_column: str):
    return spark.createDataFrame(
        pa.table(
            {
                id_column: np.arange(len(vectors)).astype(str),
                "features": to_list_array(vectors),
            }
        )
    )


@pytest.fixture(scope="module")
def queries(spark):
    return create_vector_df(spark, QUERIES, "query_id").select("*", NO_FILTER.wanted())


@pytest.fixture(scope="module")
def built(spark, queries, tmp_path_factory) -> tuple[CellIndex, list[int]]:
    """Return a tuned eight-cell index and the number of rows each build step collected to the driver."""
    index = CellIndex(spark, str(tmp_path_factory.mktemp("cells")))
    collected = []
    to_arrow = type(queries).toArrow
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(cells, "MAX_CELLS", 8)
        patch.setattr(tiles, "TILE_ROWS", 3_000)
        patch.setattr(approximate, "CODE_TRAINING_VECTORS", 1_000)
        patch.setattr(
            type(queries),
            "toArrow",
            lambda df: collected.append(to_arrow(df)) or collected[-1],
        )
        index.build(
            create_vector_df(spark, MEMBERS, "id").select("*", NO_FILTER.scope())
        )
    index.tune(approximate.sample_queries(queries, 40), k=5)
    return CellIndex(spark, index.store.root), list(map(len, collected))


def test_pq_codes_are_compact_with_lower_reconstruction_error_than_centroids():
    centroids = unit_rows(TOPIC_CENTERS[:1])
    quantizer = ProductQuantizer.fit(VECTORS[:2_000].astype(float), centroids)
    codes = quantizer.encode(QUERIES, cell=0)
    assert {len(code) for code in codes.to_pylist()} == {2 + 8}
    assert (
        np.square(quantizer.decode(codes) - QUERIES).sum()
        < np.square(centroids - QUERIES).sum() / 10
    )


def test_build_collects_bounded_samples_and_assigns_nearest_leaf_within_cell(built):
    index, collected_counts = built
    assert max(collected_counts) < 2_200 and len(index.quantizer().centres) == 8
    members = index.members().toArrow()
    leaves = index.store.read("leaves").toArrow().sort_by("leaf")
    assert len(members) == len(MEMBERS) and len(leaves) > 80
    cosines = to_matrix(members["features"]) @ to_matrix(leaves["features"]).T
    cosines[members["cell"].to_numpy()[:, None] != leaves["cell"].to_numpy()] = -1
    assigned_cosines = cosines[
        np.arange(len(members)), np.searchsorted(leaves["leaf"], members["leaf"])
    ]
    np.testing.assert_allclose(assigned_cosines, cosines.max(axis=1), atol=1e-5)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_search_with_few_probes_has_high_recall_and_exact_scores(
    built, queries, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    index = built[0]
    cosines = QUERIES.astype(float) @ MEMBERS.T
    assert index.effort.leaves <= 20 and index.effort.shortlist <= 200
    hits = rows(index.search(queries, 5))
    kth_scores = np.sort(cosines)[:, -5]
    assert len(hits) == 5 * len(QUERIES)
    exact_scores = [cosines[int(hit["query_id"]), int(hit["id"])] for hit in hits]
    np.testing.assert_allclose([hit["score"] for hit in hits], exact_scores, atol=1e-6)
    assert (
        np.mean(
            [hit["score"] >= kth_scores[int(hit["query_id"])] - 1e-6 for hit in hits]
        )
        >= 0.95
    )


def test_shortlist_reads_codes_not_vectors_and_fewer_probes_lower_recall(
    built, queries
):
    index = built[0]
    plan = executed_plan(index._shortlist(queries.withColumn("cell", F.lit(0)), 3))
    assert "code:binary" in plan and "features:array" not in plan
    single_probe_df = index.search(
        queries.filter("query_id < 20"), 5, ProbeConfig(cells=1, leaves=1, shortlist=5)
    )
    assert (
        len(values(single_probe_df, "id")) == 100
        and 0.2 < index.report_recall(queries, single_probe_df, 5) < 0.95
    )


def test_probing_many_small_leaves_emits_only_top_k_per_task(spark, queries):
    cell_column = F.expr("int(id) % 500 AS cell")
    members_df = (
        create_vector_df(spark, MEMBERS[:5_000], "id")
        .select("*", NO_FILTER.scope(), cell_column)
        .repartition(2)
    )
    probes_df = spark.range(20 * 500).selectExpr(
        "string(id % 20) AS query_id", "int(id / 20) AS leaf"
    )
    hits_df = nearest(
        approximate._with_probed_leaves(queries, probes_df), members_df, 10
    )
    expected_ids = np.argsort(-QUERIES[:20].astype(float) @ MEMBERS[:5_000].T)[:, :10]
    actual_ids = {
        (int(hit["query_id"]), hit["rank"] - 1): int(hit["id"])
        for hit in hits_df.collect()
    }
    assert actual_ids == dict(np.ndenumerate(expected_ids))
    assert (
        sum_plan_metric(hits_df, "MapInArrow", "pythonNumRowsReceived")
        < 3 * expected_ids.size
    )


@pytest.mark.parametrize("held_hits", [7, 1_000])
def test_threshold_pruning_keeps_hits_tied_with_kth_score(monkeypatch, held_hits):
    monkeypatch.setattr(tiles, "_HELD_HITS", held_hits)
    query_ids = np.arange(600) % 3
    scores = np.random.default_rng(2).integers(50, size=600) / 50
    hits = pa.table({"query_id": query_ids, "id": np.arange(600), "score": scores})
    retained_hits = pa.concat_tables(
        tiles._prune_to_top_k(iter(hits.to_batches(10)), np.full(3, -np.inf), 5)
    )
    kth_scores = np.sort(scores.reshape(-1, 3), axis=0)[-5]
    assert set(np.flatnonzero(scores >= kth_scores[query_ids])) <= set(
        retained_hits["id"].to_pylist()
    )


def test_float32_assignment_falls_back_to_exact_comparison_only_for_near_ties(
    monkeypatch,
):
    rng = np.random.default_rng(3)
    fallback_counts = []
    original_closeness = cells.closeness
    centroids, unit_vectors = unit_rows(TOPIC_CENTERS), VECTORS.astype(float)
    centroids = np.vstack(
        [centroids, centroids[:3], centroids[3:10] + rng.normal(size=(7, 30)) * 1e-7]
    )
    expected_cells = np.concatenate(
        [
            similarity.argmax(axis=1)
            for _, similarity in original_closeness(unit_vectors, centroids)
        ]
    )
    monkeypatch.setattr(
        cells,
        "closeness",
        lambda vectors, targets: fallback_counts.append(len(vectors))
        or original_closeness(vectors, targets),
    )
    np.testing.assert_array_equal(
        cells.find_nearest_cell(unit_vectors, centroids), expected_cells
    )
    assert 0 < sum(fallback_counts) < len(unit_vectors) / 10
