"""Tests for the persisted search index and the embedders."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paperloom.jobs import chunking, tables
from paperloom.jobs.indexing import cluster_index, open_cells, open_search, update_cells
from paperloom.models.embedders import HashingEmbedder, ModelEmbedder
from paperloom.operators import joins
from paperloom.plans import load_sql, indexing
from paperloom.search.hybrid import with_chunk_columns
from paperloom.search.index import SearchIndex
from paperloom.search.keywords import ChunkTable, keyword_hits
from paperloom.search.postings import term_statistics
from paperloom.search.ranking import NO_FILTER, YEAR_FILTER
from paperloom.session import session_settings
from paperloom.sources import layers
from paperloom.sources.dataset import Dataset
from tests.comparing import (
    assert_same_rows,
    executed_plan,
    live_postings,
    rows,
    run_sql,
    values,
)
from tests.datasets import NOON, make_df, read_rows, write_dataset


def make_constant_embedder(marker):
    """Return an embedder that maps every text to `[marker]`, so a vector identifies the run that produced it."""
    return ModelEmbedder(
        "marker", 1, lambda: lambda texts: np.full((len(texts), 1), float(marker))
    )


def changes(spark, *records):
    columns = ("id", "commit_version", "change_type", "text", "title")
    return make_df(
        spark,
        "chunk_changes",
        [dict(zip(columns, record), paper_id="p") for record in records],
    )


@pytest.fixture
def reopen(spark, tmp_path):
    """Build an index of chunks a, b and c, and return a function that reopens it with a given embedding marker."""
    chunks = make_df(
        spark,
        "indexed_chunks",
        [
            {"id": chunk_id, "paper_id": "p", "text": f"old {chunk_id}"}
            for chunk_id in "abc"
        ],
    )
    SearchIndex(spark, str(tmp_path), make_constant_embedder(0)).build(chunks)
    return lambda marker: SearchIndex(
        spark, str(tmp_path), make_constant_embedder(marker)
    )


def test_sync_embeds_only_new_and_changed_text(spark, reopen):
    change_feed = changes(
        spark,
        ("a", 5, "update_postimage", "old a", "retitled"),
        ("b", 5, "update_postimage", "new b"),
        ("c", 5, "delete", "old c"),
        ("d", 6, "insert", "new d"),
    )
    reopen(1).sync(change_feed)
    version = reopen(2).store.version
    reopen(2).sync(change_feed)
    reopen(3).sync(
        changes(spark, ("c", 4, "insert", "late"), ("b", 4, "delete", "late"))
    )

    index = reopen(4)
    assert values(index.chunks, "id", "title", "embedding") == [
        ("a", "retitled", [0]),
        ("b", None, [1]),
        ("d", None, [1]),
    ]
    assert (index.synced_version, index.store.version) == (6, version)


def test_read_after_sync_shuffles_only_changes(spark, reopen):
    reopen(1).sync(changes(spark, ("a", 1, "delete", "")))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        chunks = reopen(2).chunks
        plan = executed_plan(chunks)
        assert values(chunks, "id") == ["b", "c"]
    assert "Bucketed: true" in plan and plan.count("Exchange") == 1


def test_id_lookup_above_broadcast_threshold_uses_bucketed_scan(
    spark, reopen, monkeypatch
):
    reopen(1).sync(changes(spark, ("d", 1, "insert", "new")))
    monkeypatch.setattr(joins, "NEGLIGIBLE_BYTES", 0)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        matched_df = with_chunk_columns(
            make_df(spark, "id string", [{"id": chunk_id} for chunk_id in "aad"]),
            reopen(2).chunks,
        )
        plan = executed_plan(matched_df)
        assert values(matched_df, "text") == ["new", "old a", "old a"]
    plan_above_base_scan = plan[plan.index("LeftSemi") : plan.index("Bucketed: true")]
    assert plan_above_base_scan and "Exchange" not in plan_above_base_scan


def test_failed_sync_leaves_index_unchanged(spark, reopen):
    with pytest.raises(Exception, match="could not convert"):
        reopen("not a number").sync(
            changes(spark, ("a", 1, "delete", ""), ("d", 1, "insert", "new"))
        )
    assert (
        values(reopen(1).chunks, "id") == ["a", "b", "c"]
        and reopen(1).synced_version is None
    )


def test_existing_index_is_reused_and_rejects_different_model(spark, reopen, tmp_path):
    assert reopen(1).build(make_df(spark, "indexed_chunks", [])) is False
    with pytest.raises(ValueError, match="marker"):
        SearchIndex(spark, str(tmp_path), HashingEmbedder())


def test_metadata_refresh_preserves_vectors_and_is_idempotent(spark, reopen):
    papers = make_df(
        spark,
        "papers",
        [{"paper_id": "p", "title": "T", "processed": 1, "ingest_ts": NOON}],
    )
    assert [reopen(marker).refresh_metadata(papers).count() for marker in (1, 2)] == [
        3,
        0,
    ]
    assert values(reopen(3).chunks, "text", "title", "embedding") == [
        (f"old {chunk_id}", "T", [0]) for chunk_id in "abc"
    ]


def test_repair_replaces_only_invalid_vectors_and_is_idempotent(spark, reopen):
    reopen(1).sync(
        changes(spark, ("a", 1, "update_postimage", "new a"), ("c", 1, "delete", ""))
    )
    assert [values(reopen(marker).repair_vectors(), "id") for marker in (2, 3)] == [
        ["b"],
        [],
    ]
    assert values(reopen(4).chunks, "text", "embedding") == [
        ("new a", [1]),
        ("old b", [2]),
    ]


def test_repair_replaces_vectors_from_other_models_and_makes_chunks_searchable(
    spark, tmp_path
):
    chunks = [
        {"id": "broken", "text": "spark jobs"},
        {"id": "sound", "text": "vector cells", "embedding": [1.0] * 64},
    ]
    index = indexing.bootstrap_index(
        Dataset(spark, write_dataset(tmp_path, indexed_chunks=chunks))
    )
    index.sync(changes(spark, ("new", 1, "insert", "other words")))
    assert values(index.chunks, "model") == ["hosted", "hosted", HashingEmbedder.name]
    assert values(index.repair_vectors(), "id") == ["broken", "sound"]

    questions = spark.createDataFrame(
        [(chunk["id"], chunk["text"]) for chunk in chunks], ["query_id", "query_text"]
    )
    nearest = open_search(index, NO_FILTER).fused(questions).filter("vector_rank = 1")
    assert values(nearest, "query_id", "id") == [
        ("broken", "broken"),
        ("sound", "sound"),
    ]


def test_build_rejects_duplicate_ids(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path), HashingEmbedder())
    with pytest.raises(ValueError, match="unique"):
        index.build(make_df(spark, "indexed_chunks", [{"id": "a", "text": "x"}] * 2))
    assert not index.exists


def test_incremental_sync_matches_full_rebuild(spark, sample, tmp_path, monkeypatch):
    dataset = Dataset(spark, sample)
    synced_index = indexing.bootstrap_index(dataset, with_keywords=True)
    change_feed = dataset.read("chunk_changes")
    synced_index.sync(change_feed.filter(F.col("commit_version") % 2 == 0))
    with monkeypatch.context() as patch:
        patch.setattr(joins, "BROADCAST_BYTES", 0)
        patch.setattr(joins, "NEGLIGIBLE_BYTES", 0)
        synced_index.sync(change_feed)
    rebuilt_index = SearchIndex(spark, str(tmp_path), HashingEmbedder())
    rebuilt_index.build(synced_index.chunks)

    expected = run_sql(
        f"SELECT id, text, title FROM ({load_sql('index_sync')})", sample
    )
    assert_same_rows(rows(synced_index.chunks.select("id", "text", "title")), expected)
    assert live_postings(synced_index) == live_postings(rebuilt_index)
    assert_same_rows(
        rows(synced_index.term_counts()), rows(rebuilt_index.term_counts())
    )
    for search_filter in (NO_FILTER, YEAR_FILTER):
        index_hits = keyword_hits(
            dataset.read("questions"), synced_index, 5, search_filter
        )
        scan_hits = keyword_hits(
            dataset.read("questions"),
            ChunkTable(rebuilt_index.chunks),
            5,
            search_filter,
        )
        assert_same_rows(rows(index_hits), rows(scan_hits))


def test_layer_compaction_preserves_entries_postings_and_cells(
    spark, reopen, monkeypatch
):
    monkeypatch.setattr(layers, "MAX_LAYERS", 2)
    reopen(1).repair_vectors()
    cluster_index(reopen(1))
    change_batches = [
        [("a", 2, "delete", ""), ("d", 2, "insert", "d d")],
        [("d", 3, "update_postimage", "old d"), ("b", 3, "delete", "")],
        [("a", 1, "insert", "late"), ("b", 4, "insert", "b")],
    ]
    for batch in change_batches:
        reopen(1).sync(changes(spark, *batch))
        update_cells(reopen(1))

    index = reopen(1)
    assert index.store.unused_layers() and open_cells(index).store.unused_layers()
    assert values(index.chunks, "id", "text") == [
        ("b", "b"),
        ("c", "old c"),
        ("d", "old d"),
    ]
    assert values(open_cells(index).members(), "id") == ["b", "c", "d"]
    postings = [posting[:2] for posting in live_postings(index)]
    assert postings == [("b", "b"), ("c", "c"), ("c", "old"), ("d", "d"), ("d", "old")]
    assert values(term_statistics(index.term_counts()), "term", "chunks") == [
        ("b", 1),
        ("c", 1),
        ("d", 1),
        ("old", 2),
    ]


def test_no_changes_remain_after_syncing_published_changes(spark, sample, lake):
    dataset = Dataset(spark, sample)
    index = indexing.bootstrap_index(dataset)
    lake.attach(tables.PARSED_DOCS, dataset.path("parsed_docs"))
    index.sync(chunking.publish_changes(lake, index.chunks, version=1))
    assert index.synced_version == 1
    assert chunking.publish_changes(lake, index.chunks, version=2).isEmpty()


def test_built_index_has_one_embedded_entry_per_id(spark, sample):
    entries = rows(indexing.index_build(spark, sample))
    text_vector_pairs = {
        (entry["text"], tuple(entry.pop("embedding"))) for entry in entries
    }
    assert_same_rows(entries, run_sql(load_sql("index_entries"), sample))
    assert len(text_vector_pairs) == len({text for text, _ in text_vector_pairs}) and {
        len(vector) for _, vector in text_vector_pairs
    } == {64}


def test_hashed_vectors_have_unit_norm_and_higher_similarity_within_paper(
    spark, sample
):
    chunks_by_id = {chunk["id"]: chunk for chunk in read_rows(sample, "indexed_chunks")}
    embedded_rows = rows(indexing.embed_chunks(spark, sample))
    vectors = np.array([row["embedding"] for row in embedded_rows])
    has_terms = [
        any(map(str.isalnum, chunks_by_id[row["id"]]["text"])) for row in embedded_rows
    ]
    assert (
        len(embedded_rows) == len(chunks_by_id)
        and [row["has_terms"] for row in embedded_rows] == has_terms
    )
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), has_terms, atol=1e-5)

    paper_ids = np.array([chunks_by_id[row["id"]]["paper_id"] for row in embedded_rows])
    similarities = vectors @ vectors.T
    same_paper = paper_ids[:, None] == paper_ids
    assert (
        similarities[same_paper & ~np.eye(len(paper_ids), dtype=bool)].mean()
        > similarities[~same_paper].mean()
    )


def test_custom_model_receives_deduplicated_size_limited_batches(spark):
    def model(texts):
        assert len(texts) == len(set(texts)) <= 2
        return np.array([[len(text), 1] for text in texts])

    texts_df = make_df(
        spark,
        "text string",
        [{"text": text} for text in ["a", "a", "bb", None, "ccc", "a"]],
    ).coalesce(1)
    embedded_df = texts_df.select(
        ModelEmbedder("m", 2, lambda: model, texts_per_call=2).embed(F.col("text"))
    )
    assert [row[0][0] for row in embedded_df.collect()] == [1, 1, 2, 0, 3, 1]
    with pytest.raises(Exception, match="3 dimensions"):
        texts_df.select(
            ModelEmbedder("m", 3, lambda: model, texts_per_call=2).embed(F.col("text"))
        ).collect()
