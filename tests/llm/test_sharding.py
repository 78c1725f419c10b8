import random
import zlib

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from paperloom.llm.plans import balanced_shards
from paperloom.llm.sharding import (
    assign_shards,
    partition_by_differencing,
    write_shards,
)
from tests.comparing import executed_plan, rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_sorted,
    with_clashing_columns,
)

GROUPED_SCHEMA = "doc_id long, bytes long, key long"


def get_shard_loads(assignments: list[dict], size_col: str) -> np.ndarray:
    """Return the total size of each shard, after asserting that its slots are contiguous from zero."""
    for shard in {row["shard"] for row in assignments}:
        slots = sorted(row["slot"] for row in assignments if row["shard"] == shard)
        assert slots == list(range(len(slots)))
    return np.bincount(
        [row["shard"] for row in assignments],
        [row[size_col] or 0 for row in assignments],
    )


def test_differencing_matches_textbook_examples():
    for num_shards, expected_loads in ((2, [14, 16]), (3, [8, 11, 11])):
        assert (
            sorted(
                np.bincount(
                    partition_by_differencing([8, 7, 6, 5, 4], [0] * num_shards),
                    [8, 7, 6, 5, 4],
                )
            )
            == expected_loads
        )
    assert partition_by_differencing([5, 2], [7, 2, 5]).tolist() == [1, 2]


def test_differencing_loads_match_reference_implementation():
    sizes = random.Random(3).sample(range(10**9), 200)
    partials = [[size, 0, 0, 0, 0] for size in sizes]
    while len(partials) > 1:
        *partials, second_widest, widest = sorted(partials, key=np.ptp)
        partials.append(
            [a + b for a, b in zip(sorted(widest), sorted(second_widest, reverse=True))]
        )
    assert sorted(
        np.bincount(partition_by_differencing(sizes, [0] * 5), sizes)
    ) == sorted(partials[0])


def test_multilevel_batching_balances_as_well_as_single_pass_differencing(spark):
    rng = random.Random(2)
    df = spark.createDataFrame(
        [(i, 100 + int(rng.lognormvariate(4, 1)), i) for i in range(40_000)],
        GROUPED_SCHEMA,
    )
    assignments = rows(
        assign_shards(df, 8, F.col("bytes"), F.col("key"), batch_groups=500)
    )
    assert (
        len(assignments) == 40_000
        and np.ptp(get_shard_loads(assignments, "bytes")) <= 1
    )


def test_report_balances_shards_and_colocates_duplicate_texts(spark, texts, corpus):
    report = collect_sorted(balanced_shards(spark, corpus))
    encoded_texts = [(text or "").encode() for text in texts]
    assert [(row["size"], row["text_crc32"]) for row in report] == [
        (len(encoded) + 1, zlib.crc32(encoded)) for encoded in encoded_texts
    ]
    assert {(row["law"], row["grown_shard"]) for row in report} == {("bytes", None)}
    assert len({(text, row["shard"]) for text, row in zip(texts, report)}) == len(
        set(texts)
    )
    loads = get_shard_loads(report, "size")
    assert len(loads) == 16 and np.ptp(loads) < 0.001 * loads.mean()


def test_batching_balances_remaining_shards_when_one_key_is_skewed(spark):
    rng = random.Random(1)
    documents = [
        (i, int(rng.lognormvariate(5, 1.5)) + 1, -1 if i % 3 == 0 else i)
        for i in range(6000)
    ]
    df = spark.createDataFrame(documents, GROUPED_SCHEMA)
    assignments = rows(
        assign_shards(df, 8, F.col("bytes"), F.col("key"), batch_groups=300)
    )
    *other_loads, max_load = sorted(get_shard_loads(assignments, "bytes"))
    assert len(assignments) == 6000 and max_load == sum(
        size for _, size, key in documents if key == -1
    )
    assert np.ptp(other_loads) < 0.001 * np.mean(other_loads)


def test_duplicate_and_null_rows_are_assigned_and_written_in_slot_order(
    spark, tmp_path
):
    documents = [(1, 5, 1), (1, 5, 1), (None, None, None), (2, 10, None), (3, 10, 3)]
    df = with_clashing_columns(spark.createDataFrame(documents, GROUPED_SCHEMA))
    assigned_df = assign_shards(df, 3, F.col("bytes"), F.col("key"))
    assert get_shard_loads(rows(assigned_df), "bytes").tolist() == [10, 10, 10]
    assert_clashing_columns_preserved(rows(assigned_df))
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_slots = [
        pq.read_table(tmp_path / f"shards/shard={shard}")["slot"].to_pylist()
        for shard in range(3)
    ]
    assert sorted(written_slots) == [[0], [0, 1], [0, 1]]


def test_slots_are_numbered_without_repeating_group_lookup(spark):
    documents = [
        (1, 5, 1),
        (1, 5, 1),
        (None, None, None),
        (2, 10, None),
        (3, -4, 3),
        (4, 10, 3),
    ]
    assigned_df = assign_shards(
        spark.createDataFrame(documents, GROUPED_SCHEMA),
        3,
        F.col("bytes"),
        F.col("key"),
    )
    assignments = [row.asDict() for row in assigned_df.collect()]
    assert len(assignments) == 6 and sorted(get_shard_loads(assignments, "bytes")) == [
        6,
        10,
        10,
    ]
    assert len({(row["key"], row["shard"]) for row in assignments}) == 3
    assert "group#" not in executed_plan(assigned_df)


def test_empty_input(spark, no_documents):
    assert balanced_shards(spark, no_documents).isEmpty()
