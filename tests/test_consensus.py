"""Tests for rater consensus against a NumPy reference implementation and simulated raters with known error rates."""

import numpy as np
import pytest

from paperloom.jobs.consensus import store_consensus
from paperloom.operators import joins
from paperloom.plans.evaluation import rater_consensus
from tests.comparing import assert_same_rows, rows
from tests.datasets import NOON, make_df, read_rows


def compute_reference_consensus(ratings: list[dict], name: str) -> list[dict]:
    classes = [1, 2, 3, 4, 5] if name == "escalation_quality" else [0, 1]
    latest_ratings = {
        (
            (row["trace_id"], row["chunk_key"]),
            (row["source_type"], row["source_id"]),
        ): classes.index(row["value"])
        for row in sorted(
            ratings, key=lambda row: (row["created_at"], row["assessment_id"])
        )
        if row["name"] == name and row["value"] in classes
    }
    items, raters = (
        list({key[position] for key in latest_ratings}) for position in range(2)
    )
    votes = np.zeros((len(items), len(raters), len(classes)))
    for (item, rater), class_idx in latest_ratings.items():
        votes[items.index(item), raters.index(rater), class_idx] = 1

    def normalize(weights: np.ndarray) -> np.ndarray:
        return weights / weights.sum(axis=-1, keepdims=True)

    posteriors = normalize(votes.sum(axis=1))
    for _ in range(20):
        confusion = normalize(
            1 + 9 * np.eye(len(classes)) + np.einsum("ic,irv->rcv", posteriors, votes)
        )
        posteriors = normalize(
            normalize(1 + posteriors.sum(axis=0))
            * np.exp(np.einsum("irv,rcv->ic", votes, np.log(confusion)))
        )
    return [
        {
            "name": name,
            "trace_id": trace_id,
            "chunk_key": chunk_key,
            "raters": int(item_votes.sum()),
        }
        | {"consensus": classes[best_idx], "confidence": float(posterior[best_idx])}
        for (trace_id, chunk_key), item_votes, posterior, best_idx in zip(
            items, votes, posteriors, posteriors.round(6).argmax(axis=1)
        )
    ]


def test_verdicts_match_numpy_reference(spark, sample):
    ratings = read_rows(sample, "assessments")
    expected = [
        verdict
        for name in {row["name"] for row in ratings}
        for verdict in compute_reference_consensus(ratings, name)
    ]
    assert_same_rows(rows(rater_consensus(spark, sample)), expected)


def test_recovers_simulated_error_rates_without_broadcast_join(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    rng = np.random.default_rng(1)
    true_labels = (rng.random(3_000) < 0.3).astype(int)
    # Each rater's (false positive rate, true positive rate).
    positive_rates = {
        "keen": (0.03, 0.97),
        "fair": (0.15, 0.85),
        "kind": (0.6, 0.98),
        "coin": (0.5, 0.5),
        "odd": (0.8, 0.2),
    }
    rater_labels = {
        rater: (rng.random(len(true_labels)) < np.take(rates, true_labels)).astype(int)
        for rater, rates in positive_rates.items()
    }
    common_fields = {
        "assessment_id": 1,
        "name": "polite_tone",
        "source_type": "HUMAN",
        "created_at": NOON,
    }
    ratings = [
        common_fields | {"trace_id": str(item), "source_id": rater, "value": value}
        for rater in rater_labels
        for item, value in enumerate(rater_labels[rater])
    ]
    fitted = store_consensus(lake, make_df(spark, "assessments", ratings), rounds=10)

    for cell in rows(fitted.confusion.filter("value = 1")):
        assert cell["chance"] == pytest.approx(
            positive_rates[cell["source_id"]][cell["true_value"]], abs=0.05
        )
    assert fitted.priors.filter("true_value = 1").first()["chance"] == pytest.approx(
        0.3, abs=0.03
    )
    accuracy = np.mean(
        [
            row["consensus"] == true_labels[int(row["trace_id"])]
            for row in rows(fitted.verdicts)
        ]
    )
    assert (
        accuracy > 0.95
        and np.mean((sum(rater_labels.values()) >= 3) == true_labels) < 0.8
    )


def test_empty_input_returns_no_verdicts(spark, empty):
    assert rater_consensus(spark, empty, rounds=1).isEmpty()
