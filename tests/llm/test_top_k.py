import math
import random

import pyarrow as pa
import pytest

from paperloom.llm import top_k
from paperloom.llm.plans import exact_top_k
from paperloom.llm.top_k import top_k_inner_products
from tests.comparing import executed_plan
from tests.llm.corpus import with_clashing_columns, write_table

VECTOR_SCHEMA = "vec_id long, vector array<long>"
EMBEDDING_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}
)


def brute_force_top_k(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(x * y for x, y in zip(query, vector)), id_)
            for id_, vector in candidates
            if id_ != query_id
        ]
        hits += [
            (query_id, rank, id_, -score)
            for rank, (score, id_) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(hits)


def search(
    spark, queries: list[tuple], candidates: list[tuple], k: int, **block_options: int
) -> list[tuple]:
    dfs = [
        with_clashing_columns(spark.createDataFrame(rows, VECTOR_SCHEMA))
        for rows in (queries, candidates)
    ]
    return sorted(map(tuple, top_k_inner_products(*dfs, k, **block_options).collect()))


@pytest.mark.parametrize(
    "largest", [1, 200, 400_000_000], ids=["many ties", "ordinary", "beyond doubles"]
)
def test_tiled_search_matches_brute_force(spark, largest, monkeypatch):
    monkeypatch.setattr(top_k, "_CANDIDATES_AT_ONCE", 9)
    rng = random.Random(largest)
    vectors = [
        (i - 9, [rng.randint(-largest, largest) for _ in range(6)]) for i in range(300)
    ]
    hits = search(spark, vectors[::10], vectors, k=7, block_bytes=16 * 7 * 8)
    assert hits == brute_force_top_k(vectors[::10], vectors, 7)


@pytest.mark.parametrize("width, in_grid", [(2, False), (200, True)])
def test_block_size_is_measured_in_bytes(spark, width, in_grid):
    vectors = [(i, [i % 7 - 3] * width) for i in range(40)]
    vectors_df = spark.createDataFrame(vectors, VECTOR_SCHEMA)
    hits_df = top_k_inner_products(vectors_df, vectors_df, k=2, block_bytes=20_000)
    assert ("CoGroups" in executed_plan(hits_df)) == in_grid
    assert sorted(map(tuple, hits_df.collect())) == brute_force_top_k(
        vectors, vectors, 2
    )


def test_exact_top_k_quantizes_and_skips_invalid_vectors(spark, tmp_path):
    rng = random.Random(1)
    valid = [(i, [rng.randint(-999, 999) / 1024 for _ in range(4)]) for i in range(120)]
    valid += [(i, [0.5] * 4) for i in range(120, 190)]
    invalid = [
        (200, None),
        (250, [9.0, None, 9.0, 9.0]),
        (300, [math.nan] * 4),
        (301, [9.0, -math.inf, 9.0, 9.0]),
    ]
    hits_df = exact_top_k(
        spark, write_table(tmp_path, "embeddings", valid + invalid, EMBEDDING_SCHEMA)
    )
    quantized = [
        (vec_id, [math.floor(256 * x) for x in vector]) for vec_id, vector in valid
    ]
    assert (
        hits_df.schema.simpleString()
        == "struct<query_id:bigint,rank:int,vec_id:bigint,score:bigint>"
    )
    assert sorted(map(tuple, hits_df.collect())) == brute_force_top_k(
        quantized[::50], quantized, 5
    )


def test_handles_edge_case_rows_and_fewer_candidates_than_k(spark):
    valid_rows = [(1, [2, 3]), (2, [-1]), (3, []), (4, [1, 1, 9])]
    rows = valid_rows + [(2, [-1]), (None, [5, 5]), (5, None), (6, [None, 1])]
    assert search(spark, rows, rows, k=5) == brute_force_top_k(
        valid_rows, valid_rows, 5
    )


def test_scores_cover_full_long_range_and_raise_on_overflow(spark):
    rows = [(1, [2**31, 1]), (2, [2**31]), (3, [1]), (4, [-(2**32)]), (5, [2**32, -1])]
    assert search(spark, rows[:1], rows, k=5) == brute_force_top_k(rows[:1], rows, 5)
    assert search(spark, rows[:1], rows, k=2) == [
        (1, 1, 5, 2**63 - 1),
        (1, 2, 2, 2**62),
    ]
    with pytest.raises(Exception, match="does not fit a long"):
        search(spark, rows[:1], [(6, [2**32])], k=5)


def test_returns_no_hits_without_candidates(spark, tmp_path):
    assert exact_top_k(
        spark, write_table(tmp_path, "embeddings", [], EMBEDDING_SCHEMA)
    ).isEmpty()
    assert search(spark, [(1, [1])], [(1, [1])], k=1) == []
