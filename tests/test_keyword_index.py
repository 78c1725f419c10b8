"""Tests that searching the stored index segments returns the same hits as a full scan while doing less work."""

import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paperloom.functions.text import terms
from paperloom.operators import joins
from paperloom.plans import load_sql, indexing
from paperloom.search import keyword_index, postings, segments, tiles
from paperloom.search.index import SearchIndex
from paperloom.search.keywords import ChunkTable, keyword_hits
from paperloom.search.merging import merged_segments
from paperloom.search.ranking import NO_FILTER, YEAR_FILTER, SearchFilter
from paperloom.session import materialize, session_settings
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
from tests.datasets import NOON, make_df


def build_keyword_index(spark, texts: list[str | None]):
    chunks = [
        {"id": f"{n:05d}", "paper_id": "p", "text": text, "year": 2025}
        for n, text in enumerate(texts)
    ]
    index = indexing.create_empty_index(spark)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        index.build(make_df(spark, "indexed_chunks", chunks))
    return index


def create_question_df(spark, text: str, year: str | None = None):
    return make_df(
        spark, "questions", [{"query_id": 1, "query_text": text, "filter_year": year}]
    )


def changes(spark, version: int, texts: dict[int, str | None]):
    """Build a change feed that upserts the given chunk texts and deletes chunks whose text is None."""
    common_fields = {"paper_id": "p", "year": 2025, "commit_version": version}
    records = [
        common_fields
        | {
            "id": f"{n:05d}",
            "text": text or "",
            "change_type": "delete" if text is None else "insert",
        }
        for n, text in texts.items()
    ]
    return make_df(spark, "chunk_changes", records)


def compute_expected_postings(texts: dict[int, str | None]) -> list[tuple]:
    tokens_by_id = {f"{n:05d}": text.split() for n, text in texts.items() if text}
    return sorted(
        (chunk_id, term, tokens.count(term), len(tokens), "2025")
        for chunk_id, tokens in tokens_by_id.items()
        for term in set(tokens)
    )


@pytest.fixture(scope="module")
def synced(spark, sample):
    """Return an index with tombstoned chunks and small segments that each span several row groups."""
    small_block_conf = {
        "spark.sql.execution.arrow.maxRecordsPerBatch": "100",
        "parquet.block.size": "20000",
    }
    with pytest.MonkeyPatch.context() as patch, session_settings(
        spark, small_block_conf
    ):
        patch.setattr(postings, "SEGMENT_CHUNKS", 200)
        index = indexing.bootstrap_index(Dataset(spark, sample), with_keywords=True)
        index.sync(Dataset(spark, sample).read("chunk_changes"))
    return index


def test_build_tokenizes_each_text_once(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)
    counting_udf = F.udf(lambda text: call_count.add(1) or text, "string")
    monkeypatch.setattr(postings, "terms", lambda text: terms(counting_udf(text)))
    assert (
        len(live_postings(build_keyword_index(spark, ["a b", "b", "", None] * 25)))
        == 75
    )
    assert call_count.value == 100


def test_search_skips_blocks_that_cannot_affect_top_k(spark):
    rng = random.Random(1)
    texts = [
        "the " * rng.randint(1, 3) + "of " + "rare" * (n % 2_000 == 7)
        for n in range(10_000)
    ]
    index = build_keyword_index(spark, texts)
    segment = segments.Segment(
        index.keywords.blocks("true", NO_FILTER).toArrow(), mean_length=3.0
    )
    features = [
        {"idf": 7.0, "term": "rare"},
        {"idf": 0.01, "term": "of"},
        {"idf": 0.01, "term": "the"},
    ]
    question = pa.table(
        {
            "query_id": [1],
            "wanted": pa.array([[]], pa.list_(pa.string())),
            "features": [features],
        }
    )
    [hits] = segment.hits(question, k=5)
    assert sorted(hits["id"].to_pylist()) == [
        f"{n:05d}" for n in range(7, 10_000, 2_000)
    ]
    assert (
        segment.blocks_read <= 1 + 2 * 5 and index.store.read("segments").count() > 150
    )


def test_filtered_search_does_not_shuffle_postings_or_scan_entries(
    spark, sample, synced, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        segments,
        "materialize",
        lambda df: plans.append(executed_plan(df)) or materialize(df),
    )
    hits = keyword_hits(
        Dataset(spark, sample).read("questions"), synced, 5, YEAR_FILTER
    )
    assert_same_rows(rows(hits), run_sql(load_sql("search_synced_index"), sample))
    _, scoring_plan = plans
    assert "Exchange" not in scoring_plan[
        : scoring_plan.index("/segments/")
    ] and "/entries/" not in "".join(plans)


def test_segments_split_across_partitions_are_regrouped(spark, sample, synced):
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "60k",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        hits = keyword_hits(
            Dataset(spark, sample).read("questions"), synced, 5, YEAR_FILTER
        )
        assert "CoGroups" in executed_plan(hits)
        assert_same_rows(rows(hits), run_sql(load_sql("search_synced_index"), sample))


def test_hits_are_unchanged_when_questions_and_tombstones_exceed_broadcast_threshold(
    spark, sample, synced, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(tiles, "TILE_ROWS", 70)
    hits = keyword_hits(
        Dataset(spark, sample).read("questions"), synced, 5, YEAR_FILTER
    )
    assert_same_rows(rows(hits), run_sql(load_sql("search_synced_index"), sample))


def test_filters_use_refreshed_metadata_and_compaction_preserves_postings(spark):
    index = build_keyword_index(spark, ["spark", "spark spark", ""])
    paper = {
        "paper_id": "p",
        "title": "T",
        "published": 202601010000,
        "processed": 1,
        "ingest_ts": NOON,
    }
    index.refresh_metadata(make_df(spark, "papers", [paper]))
    assert keyword_hits(
        create_question_df(spark, "spark", "2025"), index, 5, YEAR_FILTER
    ).isEmpty()
    postings_before = live_postings(index)
    index.pack_keywords()
    assert live_postings(index) == postings_before and not index.store.layers("retired")
    for search_filter in (YEAR_FILTER, SearchFilter({"title": F.lit("T")})):
        hits = keyword_hits(
            create_question_df(spark, "spark", "2026"), index, 5, search_filter
        )
        assert_same_rows(
            rows(hits),
            rows(
                keyword_hits(
                    create_question_df(spark, "spark"), ChunkTable(index.chunks), 5
                )
            ),
        )
    assert (
        values(
            keyword_hits(
                create_question_df(spark, "spark"),
                build_keyword_index(spark, ["", None]),
                5,
            ),
            "id",
        )
        == []
    )


def test_repeated_syncs_merge_only_small_segments(spark, monkeypatch):
    monkeypatch.setattr(layers, "MAX_LAYERS", 2)
    rng = random.Random(1)
    vocabulary = ["é", "𝔞", "ｚ", *(f"w{n}" for n in range(20_000))]
    texts = {n: " ".join(rng.choices(vocabulary, k=20)) for n in range(3_000)}
    index = build_keyword_index(spark, list(texts.values()))
    [base_layer] = index.store.layers("segments")
    for version in range(1, 5):
        candidate_texts = [
            None,
            "",
            *(" ".join(rng.choices(vocabulary[:6], k=4)) for _ in range(4)),
        ]
        updates = {
            n: rng.choice(candidate_texts) for n in rng.sample(range(2_990, 3_010), 12)
        }
        index.sync(changes(spark, version, updates))
        texts |= updates
    assert live_postings(index) == compute_expected_postings(texts)
    assert index.store.layers("segments")[:-1] == [base_layer]
    assert (
        index.store.read("retired")
        .join(index.store.read("segments"), "segment", "left_anti")
        .isEmpty()
    )
    question = create_question_df(spark, "é 𝔞 w1 w77")
    assert_same_rows(
        rows(keyword_hits(question, index, 9)),
        rows(keyword_hits(question, ChunkTable(index.chunks), 9)),
    )


def test_next_sync_retries_failed_merge_and_purges_deleted_chunks(spark, monkeypatch):
    monkeypatch.setattr(layers, "MAX_LAYERS", 2)
    texts = {
        n: " ".join(f"w{n}x{position}" for position in range(20)) for n in range(1_000)
    }
    index = build_keyword_index(spark, list(texts.values()))
    index.sync(changes(spark, 1, dict.fromkeys(range(300))))
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(keyword_index, "merged_segments", lambda *_: 1 / 0)
        index.sync(changes(spark, 2, dict.fromkeys(range(300, 600))))
    index = SearchIndex(spark, index.store.root, index.embedder)
    assert live_postings(index) == compute_expected_postings(
        texts | dict.fromkeys(range(600))
    )

    index.sync(changes(spark, 3, {600: None}))
    assert live_postings(index) == compute_expected_postings(
        texts | dict.fromkeys(range(601))
    )
    assert index.store.read("retired").isEmpty()
    assert index.store.read("segments").select(F.explode("ids")).count() == 399


def test_merged_segments_respect_size_limit(spark, monkeypatch):
    monkeypatch.setattr(postings, "SEGMENT_CHUNKS", 50)
    chunks = make_df(
        spark,
        "indexed_chunks",
        [{"id": str(n), "text": "common " * (n % 3)} for n in range(900)],
    )
    small_segments = materialize(postings.segments(chunks.repartition(45)))
    no_tombstones = make_df(spark, "segment bigint, place int", [])
    ids_per_segment = [
        row["ids"]
        for row in rows(merged_segments(small_segments, no_tombstones, 1))
        if row["ids"]
    ]
    assert sorted(
        int(chunk_id) for chunk_ids in ids_per_segment for chunk_id in chunk_ids
    ) == list(range(900))
    assert len(ids_per_segment) <= 22 and max(map(len, ids_per_segment)) <= 100
    all_tombstones = small_segments.select(
        "segment", F.posexplode("ids").alias("place", "id")
    )
    assert (
        merged_segments(small_segments, all_tombstones, 1).isEmpty()
        and merged_segments(small_segments.limit(0), no_tombstones, 1).isEmpty()
    )
