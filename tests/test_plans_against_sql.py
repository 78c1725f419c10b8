"""Tests that every plan with a SQL equivalent matches DuckDB's result on the same files."""

import pytest

from paperloom import plans
from paperloom.operators import joins
from tests.comparing import assert_same_rows, rows, run_sql

PLANS = plans.available_plans()
PLANS_WITH_SQL = sorted(set(PLANS) & set(plans.list_sql_names()))

# Plans that still emit rows, or take a different code path, when the input is empty.
EMPTY_INPUT_PLANS = [
    "chunk_batch",
    "chunk_length_boxplot",
    "chunk_length_buckets",
    "chunk_length_histogram",
    "hybrid_search",
    "ingest_missed_papers",
    "judge_alignment",
    "keyword_index",
    "latest_papers",
    "latest_table_version",
]

# Plans that prefilter a table by join key, or split its hot keys, when that table is large.
LARGE_INPUT_PLANS = [
    "chunk_batch",
    "chunk_change_feed",
    "chunk_metadata_refresh",
    "index_sync",
    "latest_paper_on_topic",
    "tool_dispatch",
]


@pytest.mark.parametrize("name", PLANS_WITH_SQL)
def test_plan_matches_sql(spark, sample, name):
    expected = run_sql(plans.load_sql(name), sample)
    assert expected, "a comparison of empty results would prove nothing"
    assert_same_rows(rows(PLANS[name](spark, sample)), expected)


@pytest.mark.parametrize("name", EMPTY_INPUT_PLANS)
def test_plan_matches_sql_on_empty_tables(spark, empty, name):
    assert_same_rows(
        rows(PLANS[name](spark, empty)), run_sql(plans.load_sql(name), empty)
    )


@pytest.mark.parametrize("name", LARGE_INPUT_PLANS)
def test_plan_matches_sql_with_large_table_optimizations(
    spark, sample, name, monkeypatch
):
    monkeypatch.setattr(joins, "NEGLIGIBLE_BYTES", 0)
    assert_same_rows(
        rows(PLANS[name](spark, sample)), run_sql(plans.load_sql(name), sample)
    )
