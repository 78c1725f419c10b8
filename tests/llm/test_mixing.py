import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from paperloom.llm.mixing import (
    explode_in_training_order,
    mix_documents,
    plan_mix,
    build_ramp_schedules,
    with_training_index,
)
from paperloom.llm.plans import source_mix
from paperloom.operators import joins
from paperloom.session import session_settings
from tests.comparing import executed_plan, rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_sorted,
    with_clashing_columns,
    words,
    write_documents,
)

SIZE_SCHEMA = "doc_id long, source string, size long"
SCHEDULE_SCHEMA = "source string, schedule array<double>"


def expected_allocation(sizes: Counter) -> dict:
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, targets = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (1.5 * sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = {
            source: 2 * sizes[source]
            for source, weight in weights.items()
            if weight * scale > 2 * sizes[source]
        }
        if not capped:
            return targets | {
                source: weight * scale for source, weight in weights.items()
            }
        targets |= capped
        weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }


def test_report_meets_source_targets_with_whole_documents(spark, texts, tmp_path):
    source_weights = {"hot": 12, "B": 6, "a": 1, "": 3, "\uffff": 5, "😀": 4, None: 4}
    sources = random.Random(1).choices(
        list(source_weights), source_weights.values(), k=len(texts)
    )
    sources[texts.index(None)] = "without words"
    data_dir = write_documents(tmp_path, texts, sources)
    report = collect_sorted(source_mix(spark, data_dir))
    sizes, sampled_sizes = Counter(), Counter()
    for source, text, row in zip(sources, texts, report, strict=True):
        assert row["size"] == len(words(text)) and row["taken"] in (
            0,
            row["size"],
            2 * row["size"],
        )
        sizes[source] += row["size"]
        sampled_sizes[source] += row["taken"]
    for source, target in expected_allocation(sizes).items():
        source_rows = [row for row in report if sources[row["doc_id"]] == source]
        assert all(
            row["source_size"] == sizes[source]
            and row["target"] == pytest.approx(target)
            for row in source_rows
        )
        assert (
            abs(sampled_sizes[source] - target)
            <= max(row["size"] for row in source_rows) / 2
        )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert collect_sorted(source_mix(spark, data_dir)) == report


def test_training_order_follows_schedules(spark):
    documents = spark.createDataFrame(
        [(doc_id, "abc"[doc_id % 3], 10) for doc_id in range(3000)], SIZE_SCHEMA
    )
    schedules = [("a", [2.0, 0.0]), ("b", [0.0, 0.0, 4.0]), ("c", [1.0])]
    ordered_rows = rows(
        explode_in_training_order(
            plan_mix(documents, spark.createDataFrame(schedules, SCHEDULE_SCHEMA))
        )
    )
    assert sorted(row["doc_id"] for row in ordered_rows) == list(range(3000))
    assert [row["position"] for row in ordered_rows] == sorted(
        row["position"] for row in ordered_rows
    )
    for progress in (0.1, 0.5, 0.8):
        source_counts = Counter(
            row["source"] for row in ordered_rows if row["position"] <= progress
        )
        expected_fractions = {
            "a": 2 * progress - progress**2,
            "b": 4 * max(progress - 0.5, 0) ** 2,
            "c": progress,
        }
        assert all(
            abs(source_counts[source] - 1000 * fraction) <= 1
            for source, fraction in expected_fractions.items()
        )


def test_mix_plan_is_unchanged_when_sources_exceed_broadcast_threshold(
    spark, monkeypatch
):
    sizes = [
        (doc_id, str(doc_id % 40 if doc_id % 3 else "hot"), 1 + doc_id % 7)
        for doc_id in range(900)
    ]
    documents = spark.createDataFrame(sizes + [(900, None, 5)], SIZE_SCHEMA)
    schedules = build_ramp_schedules(documents, (3, 1))
    expected = collect_sorted(plan_mix(documents, schedules, budget=1.5, max_epochs=2))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "7"}):
        assert (
            collect_sorted(plan_mix(documents, schedules, budget=1.5, max_epochs=2))
            == expected
        )


@pytest.mark.parametrize(
    "broadcast_bytes, shuffles", [(joins.BROADCAST_BYTES, 1), (0, 3)]
)
def test_mix_documents_joins_text_after_planning(
    spark, corpus, monkeypatch, broadcast_bytes, shuffles
):
    documents = spark.read.parquet(f"{corpus}/documents.parquet").withColumn(
        "source", F.col("doc_id") % 4
    )
    schedules = build_ramp_schedules(documents, (3, 1))
    expected_df = explode_in_training_order(
        plan_mix(documents.withColumn("size", F.length("text")), schedules, 1.5, 2)
    )
    udf_calls = spark.sparkContext.accumulator(0)
    size_col = F.udf(lambda length: udf_calls.add(1) or length, "int")(F.length("text"))
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        mixed_df = mix_documents(documents, size_col, schedules, 1.5, 2)
        assert executed_plan(mixed_df).count(" Exchange ") == shuffles
    assert rows(mixed_df) == rows(expected_df.select(documents.columns))
    assert udf_calls.value == documents.count()


def test_rows_with_duplicate_or_null_ids_keep_their_text(spark):
    input_rows = [
        (1, "a", "xx"),
        (1, "a", "xx"),
        (1, "a", "yy"),
        (None, "a", "z"),
        (None, None, "w"),
        (2, "a", None),
    ]
    documents = with_clashing_columns(
        spark.createDataFrame(input_rows, "doc_id long, source string, text string")
    )
    mixed_rows = rows(
        mix_documents(
            documents, F.length("text"), build_ramp_schedules(documents, (1,)), 2, 2
        )
    )
    assert Counter(row["text"] for row in mixed_rows) == {
        "xx": 4,
        "yy": 2,
        "z": 2,
        "w": 2,
    }
    assert_clashing_columns_preserved(mixed_rows)


def test_training_index_preserves_order_across_uneven_files(spark, tmp_path):
    parts = [
        spark.range(start, end, numPartitions=1)
        for start, end in ((0, 3), (3, 900), (900, 950))
    ]
    parts[0].union(parts[1]).union(parts[2]).write.parquet(str(tmp_path / "ordered"))
    indexed_rows = rows(
        with_training_index(spark.read.parquet(str(tmp_path / "ordered")))
    )
    assert len(indexed_rows) == 950 and all(
        row["turn"] == row["id"] for row in indexed_rows
    )
    assert all(
        row["turn"] == row["id"]
        for row in rows(with_training_index(spark.range(500, numPartitions=12)))
    )


def test_plan_mix_handles_edge_case_rows_and_schedules(spark):
    sizes = [
        (1, "a", 4),
        (1, "a", 4),
        (None, None, 4),
        (2, "a", None),
        (3, "a", -1),
        (4, "unknown", 9),
        (5, "z", 9),
    ]
    schedules = [
        ("a", [1.0, None]),
        ("a", [1.0, None]),
        (None, [1.0]),
        ("z", []),
        ("absent", [5.0]),
    ]
    documents = with_clashing_columns(spark.createDataFrame(sizes, SIZE_SCHEMA))
    plan = collect_sorted(
        plan_mix(
            documents,
            spark.createDataFrame(schedules, SCHEDULE_SCHEMA),
            budget=9,
            max_epochs=3,
        )
    )
    assert [(row["doc_id"], len(row["positions"])) for row in plan] == list(
        zip([1, 1, 2, 3, 4, 5, None], [3, 3, 0, 0, 0, 0, 3])
    )
    assert all(0 < position < 1 for row in plan for position in row["positions"])
    assert_clashing_columns_preserved(plan)


def test_empty_input(spark, no_documents):
    assert source_mix(spark, no_documents).isEmpty()
