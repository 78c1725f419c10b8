"""Tests for length statistics on worked examples and for the error bounds of approximate reports."""

import pytest

from paperloom.operators import lengths, profiles
from paperloom.plans import statistics
from paperloom.sources.dataset import Dataset
from tests.comparing import rows, run_sql, values
from tests.datasets import make_df, read_rows

LENGTHS = [0, 99, 100, 199, 200, 300, 500, 999, 1000, 5000]


def of(spark, chunk_lengths):
    return make_df(
        spark, "length bigint", [{"length": length} for length in chunk_lengths]
    )


def assert_close_in_rank(estimates, quantiles, population):
    assert estimates == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles):
        assert estimate in population
        assert (
            sum(value < estimate for value in population)
            <= (quantile + 0.005) * len(population) + 1
        )
        assert (
            sum(value <= estimate for value in population)
            >= (quantile - 0.005) * len(population) - 1
        )


@pytest.mark.parametrize(
    "numbers, expected",
    [(LENGTHS, (10, 0, 5000, 839.7, 300)), ([], (0, None, None, None, None))],
)
def test_summary(spark, numbers, expected):
    assert tuple(lengths.length_summary(of(spark, numbers)).first()) == expected


def test_buckets_include_lower_bound(spark):
    assert [
        row["chunks"] for row in rows(lengths.length_buckets(of(spark, LENGTHS)))
    ] == [2, 2, 1, 1, 2, 2]


@pytest.mark.parametrize(
    "numbers, filled, edges",
    [
        (LENGTHS, {0: 3, 1: 3, 3: 1, 5: 1, 6: 1, 29: 1}, (0, 5000)),
        ([7, 7], {15: 2}, (6.5, 7.5)),
    ],
)
def test_histogram(spark, numbers, filled, edges):
    bins = rows(lengths.length_histogram(of(spark, numbers)).orderBy("bin"))
    assert {row["bin"]: row["chunks"] for row in bins} == dict.fromkeys(
        range(30), 0
    ) | filled
    assert (bins[0]["lower_edge"], bins[-1]["upper_edge"]) == edges


def test_boxplot(spark):
    assert tuple(lengths.length_boxplot(of(spark, LENGTHS)).first()) == (
        124.75,
        250,
        874.25,
        0,
        1000,
        0,
        1,
    )


@pytest.mark.parametrize("dataset", ["sample", "large_sample"])
def test_length_quantiles_are_within_error_bound(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    groups = run_sql(
        "SELECT year, month, list(length(text)) AS lengths FROM indexed_chunks GROUP BY ALL",
        dataset_dir,
    )
    lengths_by_month = {
        (group["year"], group["month"]): group["lengths"] for group in groups
    }
    for row in rows(statistics.approx_length_quantiles(spark, dataset_dir)):
        group = lengths_by_month.pop((row["year"], row["month"]))
        assert (row["chunks"], row["max_length"]) == (len(group), max(group))
        assert_close_in_rank(
            [row["p25"], row["p50"], row["p75"], row["p99"]],
            [0.25, 0.5, 0.75, 0.99],
            group,
        )
    assert not lengths_by_month


@pytest.mark.parametrize("dataset", ["sample", "empty"])
def test_column_profile(spark, request, dataset):
    dataset_dir = request.getfixturevalue(dataset)
    papers = read_rows(dataset_dir, "papers")
    profile = rows(statistics.approx_column_profile(spark, dataset_dir))
    assert len(profile) == 9
    for row in profile:
        column_values = [paper[row["column_name"]] for paper in papers]
        if row["column_name"] == "authors":
            column_values = [name for names in column_values for name in names or []]
        assert (row["filled_values"], row["null_values"]) == (
            len(column_values) - column_values.count(None),
            column_values.count(None),
        )
        assert row["distinct_estimate"] == pytest.approx(
            len(set(column_values) - {None}), rel=0.05
        )


def test_distinct_estimate_for_high_cardinality_column(spark):
    profile = profiles.approximate_profile(spark.range(1_000_000)).first()
    assert profile["distinct_estimate"] == pytest.approx(1e6, rel=0.02)


def test_examples_include_all_values_of_low_cardinality_columns(spark):
    df = spark.range(1000).selectExpr(
        *[f"id % {size} AS of_{size}" for size in range(1, 7)], "NULL AS unfilled"
    )
    counts_df = profiles.column_examples(df, df.columns).groupBy("column_name").count()
    assert values(counts_df, "column_name", "count") == [
        (f"of_{size}", min(size, 5)) for size in range(1, 7)
    ]


def test_column_examples_are_sorted_source_values_independent_of_partitioning(
    spark, sample
):
    papers_df = Dataset(spark, sample).read("papers")
    examples = values(
        statistics.column_examples(spark, sample), "column_name", "position", "value"
    )
    repartitioned_examples_df = profiles.column_examples(
        papers_df.union(papers_df).repartition(7), profiles.EXAMPLE_COLUMNS
    )
    assert (
        values(repartitioned_examples_df, "column_name", "position", "value")
        == examples
    )
    for column in profiles.EXAMPLE_COLUMNS:
        distinct_values = {paper[column] for paper in read_rows(sample, "papers")} - {
            None
        }
        formatted_values = {
            f"{value:%Y-%m-%d %H:%M:%S}" if column == "ingest_ts" else str(value)
            for value in distinct_values
        }
        example_values = [value for name, _, value in examples if name == column]
        assert (
            example_values == sorted(set(example_values) & formatted_values)
            and len(example_values) == 5
        )
