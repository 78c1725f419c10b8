"""Tests for exact search against worked examples and approximate search against brute force."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paperloom.jobs.indexing import cluster_index, open_search, update_cells
from paperloom.models.embedders import HashingEmbedder
from paperloom.operators import joins
from paperloom.plans import load_sql, indexing, retrieval
from paperloom.search import approximate, tiles
from paperloom.search.cells import fit_cells, with_cells
from paperloom.search.hybrid import HybridSearch, coverage_reranker
from paperloom.search.keywords import ChunkTable
from paperloom.search.nearest import to_members, to_queries, nearest
from paperloom.search.ranking import NO_FILTER, YEAR_FILTER, SearchFilter
from paperloom.search.segments import Segment
from paperloom.session import session_settings
from paperloom.sources.dataset import Dataset
from tests.comparing import (
    assert_same_rows,
    executed_plan,
    sum_plan_metric,
    rows,
    run_sql,
    values,
)
from tests.datasets import make_df, read_rows, write_dataset

MANY_FILES_CONF = {
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def load_unit_vectors(dataset_dir):
    """Return the valid embeddings, L2-normalized and keyed by chunk ID."""
    vectors = {
        row["id"]: np.array(row["embedding"] or [], float)
        for row in read_rows(dataset_dir, "indexed_chunks")
    }
    return {
        key: v / np.linalg.norm(v)
        for key, v in vectors.items()
        if len(v) == 64 and np.isfinite(v).all() and v.any()
    }


@pytest.fixture
def example(spark):
    columns = ("id", "text", "embedding", "year", "title")
    chunks = [
        ("a", "spark chunk chunk", [1, 0], 2026, None),
        ("b", "chunk text", [0.6, 0.8], 2026, None),
        ("c", "vector search index text", [0.8, 0.6], 2026, "Chunk"),
        ("d", "chunk", [0, 1], 2025, None),
    ]
    corpus = ChunkTable(
        make_df(
            spark, "indexed_chunks", [dict(zip(columns, chunk)) for chunk in chunks]
        )
    )
    questions_df = make_df(
        spark,
        "questions",
        [{"query_id": 1, "query_text": "Chunk?", "query_vector": [0.6, 0.8]}],
    )
    return (
        HybridSearch(corpus, SearchFilter({"year": F.lit(2026)}), dimensions=2),
        questions_df,
    )


def test_rank_fusion_matches_worked_example(example):
    search, questions_df = example
    hits_df = search.fused(questions_df).withColumn("score", F.round("score", 6))
    assert values(hits_df, "rank", "id", "score", "vector_rank", "keyword_rank") == [
        (1, "b", 0.032522, 1, 2),
        (2, "a", 0.032266, 3, 1),
        (3, "c", 0.016129, 2, None),
    ]


def test_reranking_uses_custom_reranker_and_columns(example):
    search, questions_df = example
    hits_df = search.reranked(
        questions_df, ["id", "year"], coverage_reranker({"title": 1})
    )
    assert values(hits_df, "rank", "id", "year", "score") == [
        (1, "c", 2026, 1),
        (2, "b", 2026, 0),
        (3, "a", 2026, 0),
    ]


def test_stored_index_filters_on_arbitrary_columns_with_and_without_cells(spark):
    dates = [(2025, 1), (2026, 1), (2026, 2), (None, 2)]
    chunks = [
        dict(id=f"{year}-{month}", text="x", title="x", year=year, month=month, day=1)
        for year, month in dates
    ]
    index = indexing.create_empty_index(spark)
    index.build(make_df(spark, "indexed_chunks", chunks))
    cluster_index(index, ["month", "year", "title"])
    questions = [(0, "x", 2026, 2, 1), (1, "x", None, 2, None), (2, "x", 2025, 2, None)]
    questions_df = spark.createDataFrame(
        questions,
        ["query_id", "query_text", "filter_year", "filter_month", "filter_day"],
    )
    for columns in (["year", "month"], ["year", "month", "day"]):
        search = open_search(index, SearchFilter.on(*columns))
        assert (search.cells is None) == ("day" in columns)
        hits_df = search.fused(questions_df)
        assert values(hits_df, "query_id", "id") == [
            (0, "2026-2"),
            (1, "2026-2"),
            (1, "None-2"),
        ]


def test_chunks_matching_only_a_common_term_are_not_scored(spark):
    chunks = [
        {"id": str(number), "text": "the rare" if number < 3 else "the rest"}
        for number in range(1000)
    ]
    corpus = ChunkTable(make_df(spark, "indexed_chunks", chunks).coalesce(1))
    blocks_df = corpus.term_view("term != 'rest'", NO_FILTER).blocks
    query_terms = pa.array(
        [[{"idf": 5.0, "term": "rare"}, {"idf": 0.01, "term": "the"}]]
    )
    [(positions, scores)] = Segment(blocks_df.toArrow(), mean_length=2)._scores(
        query_terms, None, lambda _, positions: positions, k=3
    )
    assert positions.tolist() == [0, 1, 2] and scores == pytest.approx(5.01)


def test_keyword_search_skips_pages_of_other_terms(spark, large_sample):
    index = indexing.bootstrap_index(Dataset(spark, large_sample), with_keywords=True)
    blocks_df = index.keywords.blocks("term IN ('the')", NO_FILTER)
    assert "the" in {block["term"] for block in blocks_df.collect()}
    assert (
        sum_plan_metric(blocks_df, "Scan", "numOutputRows")
        < index.store.read("segments").count() / 4
    )


def test_probing_thousands_of_cells_skips_files_of_unprobed_cells(spark, tmp_path):
    index = approximate.CellIndex(spark, str(tmp_path))
    vector_expr = "array(float(1)) AS features"
    members_df = spark.range(12_000).selectExpr(
        "id", "array() AS scope", vector_expr, "id AS cell", "0 AS distance"
    )
    members_df = members_df.selectExpr("*", "cell AS leaf", "NULL AS code")
    with session_settings(spark, MANY_FILES_CONF):
        index.store.commit({"members": members_df})
    queries_df = (
        spark.range(2500)
        .selectExpr("id AS query_id", vector_expr, "int(id) AS cell")
        .select("*", NO_FILTER.wanted())
    )
    hits_df = nearest(queries_df, index.members(), 1)
    assert (
        len(hits_df.collect()) == 2500
        and sum_plan_metric(hits_df, "Scan", "numOutputRows") < 4000
    )


def test_fit_cells_raises_when_not_converged(spark, sample):
    with pytest.raises(RuntimeError, match="not settled"):
        fit_cells(
            to_members(Dataset(spark, sample).read("indexed_chunks"), NO_FILTER),
            patience=1,
        )


def test_hits_are_unchanged_when_queries_exceed_broadcast_threshold(
    spark, sample, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(tiles, "TILE_ROWS", 70)
    monkeypatch.setattr("paperloom.search.keywords.LISTED_TERMS", 10)
    hits_df = retrieval.hybrid_search(spark, sample)
    plan = executed_plan(hits_df)
    assert plan.count("FlatMapCoGroupsInArrow") == 2 and "NestedLoop" not in plan
    assert_same_rows(rows(hits_df), run_sql(load_sql("hybrid_search"), sample))


@pytest.mark.parametrize("dataset", ["sample", "large_sample"])
def test_cells_are_compact_and_converged(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    unit_vectors = load_unit_vectors(dataset_dir)
    assignments = rows(indexing.vector_cells(spark, dataset_dir))
    assert sorted(row["id"] for row in assignments) == sorted(unit_vectors)
    vectors = np.array([unit_vectors[row["id"]] for row in assignments])
    labels = np.array([row["cell"] for row in assignments])
    cell_ids, centroid_indices = np.unique(labels, return_inverse=True)
    centroids = np.array(
        [vectors[labels == cell_id].mean(axis=0) for cell_id in cell_ids]
    )
    distances = 1 - 2 * vectors @ centroids.T + np.square(centroids).sum(axis=1)
    assigned_distances = distances[np.arange(len(labels)), centroid_indices]

    assert 0 <= cell_ids.min() and cell_ids.max() < math.ceil(
        math.sqrt(len(unit_vectors))
    )
    np.testing.assert_allclose(
        [row["distance"] for row in assignments], assigned_distances, atol=1e-6
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.95
    assert (
        assigned_distances.sum()
        <= 0.55 * np.square(vectors - vectors.mean(axis=0)).sum()
    )


def test_cell_assignment_depends_only_on_vectors(spark, sample):
    members_df = to_members(Dataset(spark, sample).read("indexed_chunks"), NO_FILTER)
    baseline_df, repartitioned_df = (
        with_cells(df, fit_cells(df))
        for df in (members_df, members_df.repartition(5, "id"))
    )
    assert values(baseline_df, "id", "cell", "distance") == values(
        repartitioned_df, "id", "cell", "distance"
    )
    assert (
        baseline_df.select("features", "cell").distinct().count()
        == baseline_df.select("features").distinct().count()
    )


@pytest.mark.parametrize("dataset", ["sample", "large_sample"])
def test_approximate_search_has_high_recall(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    exact_hits = run_sql(load_sql("vector_search"), dataset_dir)
    cutoff_scores = {
        hit["query_id"]: hit["score"]
        for hit in sorted(exact_hits, key=lambda hit: hit["rank"])
    }
    questions = {row["query_id"]: row for row in read_rows(dataset_dir, "questions")}
    years = {
        row["id"]: str(row["year"]) for row in read_rows(dataset_dir, "indexed_chunks")
    }
    hits = rows(retrieval.approx_vector_search(spark, dataset_dir))
    unit_vectors = load_unit_vectors(dataset_dir)

    assert sorted((hit["query_id"], hit["rank"]) for hit in hits) == sorted(
        (hit["query_id"], hit["rank"]) for hit in exact_hits
    )
    assert len({(hit["query_id"], hit["id"]) for hit in hits}) == len(hits)
    for hit in hits:
        vector, year = (
            questions[hit["query_id"]][name] for name in ("query_vector", "filter_year")
        )
        assert hit["score"] == pytest.approx(
            unit_vectors[hit["id"]] @ vector / np.linalg.norm(vector)
        )
        assert year in (None, years[hit["id"]])
    assert (
        np.mean([hit["score"] >= cutoff_scores[hit["query_id"]] - 1e-6 for hit in hits])
        >= 0.9
    )


def test_probing_all_cells_of_stored_index_is_exact(spark, sample):
    data = Dataset(spark, sample)
    index = approximate.CellIndex(spark, indexing.build_cell_index(data).store.root)
    queries_df = to_queries(data.read("questions"), YEAR_FILTER)
    exhaustive_df = index.search(queries_df, 5, probes=10_000)
    assert_same_rows(rows(exhaustive_df), run_sql(load_sql("vector_search"), sample))
    single_probe_df = index.search(queries_df, 5, probes=1)
    assert (
        index.report_recall(queries_df, single_probe_df, 5)
        < index.report_recall(queries_df, exhaustive_df, 5)
        == 1
    )


def test_update_cells_applies_index_changes(spark, sample):
    data = Dataset(spark, sample)
    index = indexing.bootstrap_hosted_index(data)
    change_feed_df = data.read("chunk_changes")
    cluster_index(index, questions=data.read("questions"))
    for changes_df in (
        change_feed_df.filter(F.col("change_type") == "delete"),
        change_feed_df,
    ):
        index.sync(changes_df)
        assert open_search(index).cells is None
        update_cells(index)

    cell_index = open_search(index).cells
    queries_df = to_queries(data.read("questions"), YEAR_FILTER)
    expected_df = to_members(index.chunks, YEAR_FILTER)
    assert values(cell_index.members(), *expected_df.columns) == values(
        expected_df, *expected_df.columns
    )
    assert_same_rows(
        rows(cell_index.search(queries_df, 5, probes=10_000)),
        rows(nearest(queries_df, expected_df, 5)),
    )


def test_empty_index_fits_cells_after_first_insert(spark):
    index = indexing.create_empty_index(spark)
    index.build(make_df(spark, "indexed_chunks", []))
    cluster_index(index)
    index.sync(
        make_df(
            spark,
            "chunk_changes",
            [{"id": "a", "text": "x", "change_type": "insert", "commit_version": 1}],
        )
    )
    update_cells(index)
    assert values(open_search(index).cells.members(), "id", "cell") == [("a", 0)]


def test_live_search_approximates_exact_search_after_sync(spark, sample, tmp_path):
    data = Dataset(spark, sample)
    embed = HashingEmbedder().embed
    index = indexing.bootstrap_index(data)
    index.sync(data.read("chunk_changes"))
    chunks = rows(index.chunks.withColumn("embedding", embed(F.col("text"))))
    questions = rows(
        data.read("questions").withColumn("query_vector", embed(F.col("query_text")))
    )
    synced_dir = write_dataset(tmp_path, indexed_chunks=chunks, questions=questions)
    exact_hits = {
        (hit["query_id"], hit["rank"]): hit
        for hit in run_sql(load_sql("search_reranked"), synced_dir)
    }

    live_hits = {
        (hit["query_id"], hit["rank"]): hit
        for hit in rows(retrieval.search_live_index(spark, sample))
    }
    assert live_hits.keys() == exact_hits.keys()
    assert {(hit["id"], hit["text"]) for hit in live_hits.values()} <= {
        (chunk["id"], chunk["text"]) for chunk in chunks
    }
    assert (
        np.mean(
            [
                hit["score"] >= exact_hits[key]["score"] - 1e-9
                for key, hit in live_hits.items()
            ]
        )
        >= 0.95
    )


@pytest.mark.parametrize("dataset", ["sample", "large_sample"])
def test_related_papers_against_brute_force(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    unit_vectors = load_unit_vectors(dataset_dir)
    vector_sums = defaultdict(float)
    for chunk in read_rows(dataset_dir, "indexed_chunks"):
        vector_sums[chunk["paper_id"]] += unit_vectors.get(chunk["id"], np.zeros(64))
    paper_vectors = {
        paper_id: total / np.linalg.norm(total)
        for paper_id, total in vector_sums.items()
        if total.any()
    }
    matrix = np.array(list(paper_vectors.values()))
    related = defaultdict(list)
    in_top_k = []
    for hit in sorted(
        rows(retrieval.related_papers(spark, dataset_dir)), key=lambda hit: hit["rank"]
    ):
        related[hit["paper_id"]].append((-hit["score"], hit["related_id"]))

    assert related.keys() == paper_vectors.keys()
    for paper_id, hits in related.items():
        assert (
            hits == sorted(hits)
            and len({paper_id, *(related_id for _, related_id in hits)}) == 6
        )
        assert [-score for score, _ in hits] == pytest.approx(
            [
                paper_vectors[paper_id] @ paper_vectors[related_id]
                for _, related_id in hits
            ],
            abs=1e-6,
        )
        in_top_k += [
            -score >= np.sort(matrix @ paper_vectors[paper_id])[-6] - 1e-6
            for score, _ in hits
        ]
    assert np.mean(in_top_k) >= 0.9


def test_related_papers_with_duplicate_and_opposite_vectors(spark):
    def make_chunk(paper_id, value):
        return {"paper_id": paper_id, "embedding": [value] * 64}

    chunks = [make_chunk(f"copy{n}", 1.0) for n in range(9)] + [
        make_chunk("far", -1.0),
        make_chunk("none", 2.0),
        make_chunk("none", -3.0),
    ]
    hits_df = approximate.related_papers(make_df(spark, "indexed_chunks", chunks), k=1)
    expected = [
        ("copy0", "copy1"),
        *((f"copy{n}", "copy0") for n in range(1, 9)),
        ("far", "copy0"),
    ]
    assert values(hits_df, "paper_id", "related_id") == expected


def test_approximate_search_is_empty_without_valid_vectors(spark, tmp_path):
    dataset_dir = write_dataset(
        tmp_path,
        indexed_chunks=[
            {"id": "a", "paper_id": "p", "text": "", "embedding": [0.0] * 64}
        ],
        questions=[{"query_id": 1, "query_vector": [1.0] * 64}],
    )
    assert retrieval.approx_vector_search(spark, dataset_dir).isEmpty()
    assert retrieval.related_papers(spark, dataset_dir).isEmpty()
