"""Tests that bootstrap confidence intervals match a reference bootstrap and achieve nominal coverage."""

import numpy as np
import pyarrow as pa
import pytest

from paperloom.jobs.evaluation import log_run_intervals
from paperloom.operators.intervals import mean_confidence_intervals
from paperloom.plans import load_sql
from paperloom.sources.dataset import Dataset
from tests.comparing import assert_same_rows, rows, run_sql, values


def assert_matches_reference_bootstrap(
    observations: list[float], low: float | None, high: float | None
) -> None:
    if not observations:
        assert low is high is None
        return
    means = (
        np.random.default_rng(0)
        .choice(observations, (20_000, len(observations)))
        .mean(axis=1)
    )
    tolerance = (
        0.5 * np.std(observations) / len(observations) ** 0.5
        + np.ptp(observations) / len(observations)
        + 1e-6
    )
    assert low <= high and [low, high] == pytest.approx(
        np.quantile(means, [0.025, 0.975]), abs=tolerance
    ), observations


def create_samples_df(spark, samples: list[list[float]]):
    sample_ids = [
        sample_id
        for sample_id, observations in enumerate(samples)
        for _ in observations
    ]
    return spark.createDataFrame(
        pa.table({"sample": sample_ids, "value": np.concatenate(samples).astype(float)})
    )


def test_run_score_and_paired_difference_intervals_match_reference(spark, sample, lake):
    dataset = Dataset(spark, sample)
    actual, rerun = (
        rows(
            log_run_intervals(lake, dataset.read("traces"), dataset.read("assessments"))
        )
        for _ in range(2)
    )
    assert_same_rows(rerun, actual)
    reference_rows = run_sql(load_sql("run_scores_and_changes"), sample)
    expected = {(row["run_id"], row["scorer"]): row for row in reference_rows}
    assert len(actual) == len(expected) and any(row["paired"] for row in actual)
    for row in actual:
        expected_row = expected[row["run_id"], row["scorer"]]
        assert row["previous_run_id"] == expected_row["previous_run_id"]
        for count_col, metric, observations in [
            ("scored", "score", expected_row["scores"]),
            ("paired", "change", expected_row["changes"]),
        ]:
            assert row[count_col] == len(observations)
            assert row[f"mean_{metric}"] == (
                pytest.approx(np.mean(observations), abs=1e-9) if observations else None
            )
            assert_matches_reference_bootstrap(
                observations, row[f"{metric}_low"], row[f"{metric}_high"]
            )


def test_small_sample_intervals_match_reference_bootstrap(spark):
    value_counts = [
        (n_neg, n_zero, n_pos)
        for n_neg in range(6)
        for n_zero in range(8)
        for n_pos in range(6)
    ][1:]
    samples = [
        [-1] * n_neg + [0] * n_zero + [1] * n_pos
        for n_neg, n_zero, n_pos in value_counts
    ]
    for row in rows(
        mean_confidence_intervals(
            create_samples_df(spark, samples), ["sample"], "value"
        )
    ):
        assert_matches_reference_bootstrap(
            samples[row["sample"]], row["low"], row["high"]
        )


@pytest.mark.parametrize("confidence", [0.95, 0.7])
def test_intervals_achieve_nominal_coverage_regardless_of_partitioning(
    spark, confidence
):
    samples_df = create_samples_df(
        spark, list(np.random.default_rng(2).integers(0, 3, (400, 150)))
    )
    input_dfs = samples_df, samples_df.repartition(7, "value")
    intervals, repartitioned_intervals = (
        values(
            mean_confidence_intervals(df, ["sample"], "value", confidence, 500),
            "low",
            "high",
        )
        for df in input_dfs
    )
    assert intervals == repartitioned_intervals
    assert np.mean([low <= 1 <= high for low, high in intervals]) == pytest.approx(
        confidence, abs=0.05
    )
