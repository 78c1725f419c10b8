"""Helpers for comparing DataFrames with DuckDB reference results computed from the same files."""

from __future__ import annotations

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from paperloom import schemas
from paperloom.search.index import SearchIndex


def run_sql(query: str, dataset_dir: Path | str) -> list[dict]:
    """Run a DuckDB query against the Parquet tables in ``dataset_dir``."""
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in schemas.TABLE_SCHEMAS:
        path = Path(dataset_dir) / f"{table}.parquet"
        if path.exists():
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection.sql(query).to_arrow_table().to_pylist()


def rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def values(df: DataFrame, *columns: str) -> list:
    """Collect the values of one column, or tuples for multiple columns, sorted by ``repr``."""
    selected = [
        tuple(row[name] for name in columns) for row in rows(df.select(*columns))
    ]
    return sorted((row[0] if len(columns) == 1 else row for row in selected), key=repr)


def live_postings(index: SearchIndex) -> list[tuple]:
    """Return (id, term, frequency, length, year) for every posting whose chunk has no tombstone."""
    segment_rows = rows(index.store.read("segments"))
    tombstones = set(values(index.store.read("retired"), "segment", "place"))
    chunks_by_segment = {
        row["segment"]: list(zip(row["ids"], row["frequencies"], row["year"]))
        for row in segment_rows
        if row["ids"]
    }
    return sorted(
        (chunk_id, block["term"], frequency, *metadata)
        for block in segment_rows
        for ordinal, frequency in zip(
            memoryview(block["places"] or b"").cast("H"), block["frequencies"] or []
        )
        for chunk_id, *metadata in [chunks_by_segment[block["segment"]][ordinal]]
        if (block["segment"], ordinal) not in tombstones
    )


def executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Sum a metric over the plan nodes whose name starts with ``node_prefix``. ``df`` must have been executed."""

    def sum_subtree(node) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan" or name.endswith("QueryStage"):
            return sum_subtree(
                node.plan() if name.endswith("QueryStage") else node.executedPlan()
            )
        node_value = (
            node.metrics().apply(metric).value() if name.startswith(node_prefix) else 0
        )
        return node_value + sum(
            sum_subtree(node.children().apply(i)) for i in range(node.children().size())
        )

    return sum_subtree(df._jdf.queryExecution().executedPlan())


def assert_same_rows(actual: Iterable[dict], expected: Iterable[dict]) -> None:
    """Assert that rows and columns match, ignoring row order. Floats are compared with a tolerance."""

    def non_float_key(row: dict) -> str:
        return repr(
            [
                (name, value)
                for name, value in row.items()
                if not isinstance(value, float)
            ]
        )

    actual = sorted(actual, key=non_float_key)
    expected = sorted(expected, key=non_float_key)
    for actual_row, expected_row in zip(actual, expected):
        assert non_float_key(actual_row) == non_float_key(
            expected_row
        ), f"{actual_row} is not {expected_row}"
        for name, value in expected_row.items():
            if isinstance(value, float):
                assert math.isclose(
                    actual_row[name], value, rel_tol=1e-9, abs_tol=1e-9
                ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
