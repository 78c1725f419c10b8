"""Tests for the properties that let jobs tolerate hot keys, large inputs and executor loss."""

import itertools
import random
from collections import Counter
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from paperloom import session
from paperloom.operators import groups, joins, sequences
from paperloom.operators.chunks import enrich_chunks, build_unique_chunks
from paperloom.operators.documents import get_rejected_documents
from paperloom.operators.feed import get_papers_submitted_between
from paperloom.operators.papers import select_paper_metadata
from paperloom.plans import agent, ingest, retrieval, statistics
from paperloom.sources.dataset import Dataset
from tests.comparing import (
    assert_same_rows,
    executed_plan,
    sum_plan_metric,
    rows,
    values,
)
from tests.datasets import NOON, make_df
from tests.datasets import table as arrow_table

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(scope="module")
def events():
    rng = random.Random(0)
    return [
        {
            "key": rng.choice(["hot", "hot", "a", None]),
            "seq": seq,
            "amount": rng.choice([None, *range(50)]),
        }
        for seq in rng.sample(range(-60, 200), 120)
    ]


def test_sliced_running_aggregates_match_unsliced_results(spark, events):
    def get_preceding_amounts(row):
        return [
            e["amount"]
            for e in events
            if e["key"] == row["key"]
            and e["seq"] < row["seq"]
            and e["amount"] is not None
        ]

    df = make_df(spark, "key string, seq int, amount int", events)
    slice_col = F.floor(F.col("seq") / 7)
    df = sequences.with_preceding_max(
        df, ["key"], slice_col, ["seq"], most=F.col("amount")
    )
    df = sequences.with_preceding_sum(
        df, ["key"], slice_col, ["seq"], total=F.col("amount")
    )
    expected = [
        row
        | {
            "most": max(get_preceding_amounts(row), default=None),
            "total": sum(get_preceding_amounts(row)),
        }
        for row in events
    ]
    assert_same_rows(rows(df), expected)


def test_collect_ordered_list_merges_slices_and_deduplicates(spark, events):
    df = make_df(spark, "key string, seq int, amount int", events * 2)
    result_df = sequences.collect_ordered_list(
        df, ["key"], F.floor(F.col("seq") / 7), ["seq"], F.col("amount"), "amounts"
    )
    sorted_events = sorted(events, key=lambda event: (str(event["key"]), event["seq"]))
    by_key = itertools.groupby(sorted_events, lambda event: event["key"])
    assert_same_rows(
        rows(result_df),
        [
            {"key": key, "amounts": [e["amount"] for e in group]}
            for key, group in by_key
        ],
    )


@pytest.mark.parametrize("k", [3, 1200])
def test_top_k_is_exact_below_and_above_window_group_limit_threshold(spark, k):
    top_df = groups.top_k(
        spark.range(3000).withColumn("key", F.col("id") % 2), ["key"], [F.desc("id")], k
    )
    assert {(row["id"], row["rank"]) for row in rows(top_df)} == {
        (2999 - n, n // 2 + 1) for n in range(2 * k)
    }


def test_lookup_allows_aqe_skew_join(spark):
    fact_df = spark.range(0, 60_000, numPartitions=12).withColumn(
        "key", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    dim_df = spark.range(60_000).groupBy(F.col("id").alias("key")).count()
    small_partition_conf = {
        "spark.sql.shuffle.partitions": "30",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    }
    with session.session_settings(spark, NO_BROADCAST_CONF | small_partition_conf):
        assert "skew=true" in executed_plan(joins.lookup(fact_df, dim_df, ["key"]))


def measure_max_task_share(spark, build_df) -> float:
    """Return the largest fraction of ``build_df()`` rows in one task, with 30 shuffle partitions and AQE disabled."""
    no_aqe_conf = NO_BROADCAST_CONF | {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "30",
    }
    with session.session_settings(spark, no_aqe_conf):
        rows_per_task = Counter(
            row["task"]
            for row in rows(build_df().withColumn("task", F.spark_partition_id()))
        )
    return max(rows_per_task.values()) / rows_per_task.total()


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salting_splits_hot_key_without_changing_results(spark, how):
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") > 10, F.col("id"))
    fact_df = spark.range(6_000).withColumn("key", key)
    dim_df = (
        spark.range(5_000)
        .union(spark.range(20))
        .selectExpr("id AS key", "-id AS detail")
    )

    def build_salted_join():
        return joins.salted_lookup(
            fact_df, dim_df, fact_df.groupBy("key").count(), F.xxhash64("id"), how
        )

    assert_same_rows(rows(build_salted_join()), rows(fact_df.join(dim_df, "key", how)))
    assert measure_max_task_share(spark, build_salted_join) < 0.1


def test_enrich_chunks_spreads_skewed_paper_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(joins, "NEGLIGIBLE_BYTES", 0)
    content = (
        '{"document": {"elements": [{"id": 1, "type": "text", "content": "text %d"}]}}'
    )
    path = F.format_string(
        "file:/papers/%d.pdf", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id"))
    )
    documents_df = spark.range(3_000).select(
        path.alias("path"), F.format_string(content, "id").alias("parsed_content")
    )
    metadata_df = spark.range(3_000).selectExpr(
        "string(id) AS paper_id", "'A title' AS title"
    )
    assert (
        measure_max_task_share(spark, lambda: enrich_chunks(documents_df, metadata_df))
        < 0.1
    )
    assert (
        enrich_chunks(documents_df, metadata_df)
        .filter(F.col("title").isNotNull())
        .count()
        == 3_000
    )


def test_broadcast_depends_on_measured_size(spark, monkeypatch):
    lookup_df = spark.range(100).withColumn("payload", F.repeat(F.lit("x"), 1000))
    with session.session_settings(spark, NO_BROADCAST_CONF):
        assert "Broadcast" in executed_plan(
            spark.range(500).join(joins.broadcast_if_small(lookup_df), "id")
        )
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 50_000)
        assert "Broadcast" not in executed_plan(
            spark.range(500).join(joins.broadcast_if_small(lookup_df), "id")
        )


def test_prefilter_applies_only_to_large_tables_with_broadcastable_keys(
    spark, monkeypatch
):
    df = spark.range(500)
    keys_df = spark.range(3).union(spark.range(3))
    assert joins.prefilter_by_keys(df, keys_df, ["id"]) is df
    monkeypatch.setattr(joins, "NEGLIGIBLE_BYTES", 0)
    assert values(joins.prefilter_by_keys(df, keys_df, ["id"]), "id") == [0, 1, 2]
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    assert joins.prefilter_by_keys(df, keys_df, ["id"]) is df


def test_detects_hot_key_with_one_third_of_rows(spark, monkeypatch):
    df = spark.range(300_000).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id") % 100)
    )
    assert groups.detect_hot_keys(df, ["id"]) is None
    assert values(
        df.filter(groups.detect_hot_keys(df, ["key"])).select("key").distinct(), "key"
    ) == [None]
    monkeypatch.setattr(groups, "MAX_LISTED_KEYS", 0)
    assert df.filter(groups.detect_hot_keys(df, ["key"])).count() == 300_000


def test_chunking_parses_json_once_without_python_udfs(spark, sample):
    data = Dataset(spark, sample)
    documents_df = data.read("parsed_docs")
    for result_df in (
        enrich_chunks(documents_df, select_paper_metadata(data.read("papers"))),
        get_rejected_documents(documents_df),
    ):
        plan = executed_plan(result_df)
        parse_nodes = [node for node in plan.splitlines() if "from_json" in node]
        assert [
            node.count("from_json")
            for node in parse_nodes
            if "isnull(_typed" not in node
        ] == [1]
        assert "Python" not in plan and "Arrow" not in plan


def test_daily_range_scan_and_shuffle_do_not_grow_with_feed_history(
    spark, tmp_path, monkeypatch
):
    def make_feed_batch(days_ago):
        listed_at = NOON - timedelta(days=days_ago)
        common_fields = {
            "published": listed_at,
            "listed_at": listed_at,
            "categories": ["cs.AI"],
        }
        return arrow_table(
            "feed_entries",
            [common_fields | {"entry_id": f"/abs/{days_ago}.{n}"} for n in range(20)],
        )

    monkeypatch.setattr(joins, "NEGLIGIBLE_BYTES", 0)
    metrics = []
    for days in (3, 30):
        for day in range(days):
            pq.write_table(make_feed_batch(day), tmp_path / f"{day}.parquet")
        papers_df = get_papers_submitted_between(
            spark.read.parquet(str(tmp_path)), 202603010500, 202603020500
        )
        assert "GreaterThanOrEqual(listed_at" in executed_plan(papers_df)
        metrics.append(
            (
                sum_plan_metric(papers_df, "Scan", "numOutputRows"),
                sum_plan_metric(papers_df, "Exchange", "recordsRead"),
            )
        )
    assert metrics[0] == metrics[1] == (40, 40)


def test_chunks_are_deduplicated_before_metadata_join(spark, sample):
    data = Dataset(spark, sample)
    plan = executed_plan(
        build_unique_chunks(data.read("parsed_docs"), data.read("papers"))
    )
    dedup_nodes = [node for node in plan.splitlines() if "Aggregate(key=[id#" in node]
    assert dedup_nodes and not any("summary" in node for node in dedup_nodes)


def test_vector_search_shuffles_only_top_k_hits(spark, sample):
    plan = executed_plan(retrieval.vector_search(spark, sample))
    assert plan.count("Exchange") == 1
    assert plan.index("Exchange") < plan.index("Partial") < plan.index("MapInArrow")


@pytest.mark.parametrize(
    "plan",
    [
        agent.assemble_messages,
        agent.tool_call_results,
        ingest.ingest_reconciliation,
        statistics.chunk_length_histogram,
    ],
)
def test_plan_avoids_cross_joins_and_unsliced_windows_over_hot_keys(
    spark, sample, plan, monkeypatch
):
    monkeypatch.setattr(groups, "CROWDED_ROWS", 10)
    physical_plan = executed_plan(plan(spark, sample))
    assert "CartesianProduct" not in physical_plan and "NestedLoop" not in physical_plan
    assert all(
        "_slice" in line for line in physical_plan.splitlines() if "Window [" in line
    )


def test_materialize_checkpoints_to_shared_directory(spark):
    shared_dir = Path(session.shared_folder(spark).removeprefix("file:"))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    existing_checkpoints = set(checkpoint_dir.glob("rdd-*"))
    materialized_df = session.materialize(spark.range(3))
    assert (
        checkpoint_dir.is_relative_to(shared_dir)
        and set(checkpoint_dir.glob("rdd-*")) - existing_checkpoints
    )
    assert values(materialized_df, "id") == [0, 1, 2]


def test_cluster_requires_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(SimpleNamespace(conf={}, sparkContext=context))
