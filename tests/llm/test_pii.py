"""Tests for PII detection and redaction. All addresses and numbers are synthetic."""

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from paperloom.llm.boosting import BoostedTrees
from paperloom.llm.pii import PiiModel
from paperloom.llm.pii_examples import generate_synthetic_examples
from paperloom.llm.plans import personal_data_findings
from tests.comparing import executed_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_sorted,
    make_documents_df,
    with_clashing_columns,
    write_documents,
)


def digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def passes_luhn(card_digits: list[int]) -> bool:
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(card_digits))
        )
        % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda value: True),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: all(int(octet) <= 255 for octet in value.split(".")),
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 12 <= len(digits(value)) <= 19 and passes_luhn(digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 9 <= len(digits(value)) <= 15,
    ),
}


def expected_rule_spans(text: str) -> list[str]:
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, (pattern, is_valid)) in enumerate(
            REFERENCE_RULES.items()
        )
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]
    return [span for *_, span in sorted(matches)]


@pytest.fixture(scope="module")
def model(spark) -> PiiModel:
    return PiiModel.fit(generate_synthetic_examples(spark))


def test_boosted_trees_learn_feature_interaction_and_spark_scores_match_numpy(spark):
    features = np.random.default_rng(1).integers(0, 80, (2_000, 4))
    labels = (features[:, 0] > 20) ^ (features[:, 2] > 50)
    trees = BoostedTrees.fit(features[:1_500], labels[:1_500], trees=10, depth=3)
    test_df = spark.createDataFrame(
        [(row,) for row in features[1_500:].tolist()], "features array<int>"
    )
    scores = [
        score for [score] in test_df.select(trees.log_odds(F.col("features"))).collect()
    ]
    assert scores == pytest.approx(trees.predict(features[1_500:]))
    assert np.mean((np.array(scores) > 0) == labels[1_500:]) > 0.99


def test_rule_spans_match_brute_force_without_python_udfs_or_shuffle(
    spark, texts, tmp_path
):
    rng = random.Random(1)
    fragments = [*"0125.. -+@_()a🙂", "255", "256", "007", "0000"]
    fragments += ["a@b.c", "1.2.3.4", "4111 1111 1111 1111", "+49 30 1234567"]
    texts = texts + ["".join(rng.choices(fragments, k=25)) for _ in range(1_500)]
    report = personal_data_findings(spark, write_documents(tmp_path, texts))
    for text, row in zip(texts, collect_sorted(report), strict=True):
        spans = expected_rule_spans(text or "")
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        ), text
        assert all(
            row[f"n_{kind}"] == sum(span.startswith(kind) for span in spans)
            for kind in REFERENCE_RULES
        )
        assert [span for span in row["spans"].split(",") if span in spans] == spans
    assert not re.search("Python|Arrow|hashpartitioning", executed_plan(report))


def test_model_redacts_pii_missed_by_rules_and_ignores_lookalikes(spark, model):
    pii_cases = [
        ("You can reach me on {} after six.", "(212) 555-0147"),
        ("Rufen Sie uns an, Tel. {}, danke.", "089 4412378"),
        ("Mon numéro : {}.", "06 39 98 12 34"),
        ("Please call {} today", "2125550147"),
        ("Write to {} for details", "jo.bloggs [at] example [dot] org"),
        ("Escribe a {}, gracias", "begoña@example.com"),
        ("The attack came from {} last night", "203[.]0[.]113[.]7"),
        ("Logged in from {} again", "2001:db8::8a2e:370:7334"),
        ("Paid with {} 08/27", "4111 1111 1111 1111"),
        ("Bitte an {} überweisen", "DE89 3704 0044 0532 0130 00"),
        ("SSN: {}", "078-05-1120"),
    ]
    non_pii_texts = [
        "Your order 2125550147 has shipped.",
        "The file has 2125550147 bytes.",
        "It ran from 2021-03-14 to 14.03.2022, and in 1990-2005 too.",
        "ISBN 978-3-16-148410-0 costs 1.299.000 in all.",
        "commit 9fceb02d0ae598e95dc970b74767f19372d61af8 at 12:30:45",
        "Look at example.com or std::vector::size.",
    ]
    texts = [template.format(value) for template, value in pii_cases] + non_pii_texts
    redacted = [
        row["text"]
        for row in collect_sorted(model.redact(make_documents_df(spark, texts)))
    ]
    assert (
        redacted
        == [template.format("[PII]") for template, _ in pii_cases] + non_pii_texts
    )


def test_model_is_accurate_and_calibrated_on_held_out_data(spark, model):
    held_out_df = generate_synthetic_examples(spark, 2_000, seed=1).withColumn(
        "proposed", model.candidates(F.col("text"))
    )
    scanned = rows(model.scan(held_out_df))
    detected = [
        any(
            span["start"] <= true_span["start"] and span["end"] >= true_span["end"]
            for span in row["personal_data"]
        )
        for row in scanned
        for true_span in row["spans"]
    ]
    false_positives = [
        any(span["chance"] for span in row["personal_data"])
        for row in scanned
        if not row["spans"]
    ]
    assert np.mean(detected) > 0.95 and np.mean(false_positives) < 0.03
    single_candidates = [
        (row["proposed"][0]["chance"], len(row["spans"]))
        for row in scanned
        if len(row["proposed"]) == 1
    ]
    mean_probability, observed_rate = np.mean(single_candidates, axis=0)
    assert mean_probability == pytest.approx(observed_rate, abs=0.03)


def test_handles_edge_case_rows_and_long_repetitive_texts(spark, model):
    long_texts = [
        "1" * 100_000,
        "a" * 500_000 + "@",
        "a@" + "b." * 50_000 + "c",
        "+1" + " " * 100_000,
        "x@y.zz " * 5_000,
    ]
    documents = with_clashing_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, *long_texts, "a@b.cc", "a@b.cc"])
    )
    scanned = collect_sorted(
        model.scan(documents.withColumn("personal_data", F.lit(1)))
    )
    assert [len(row["personal_data"]) for row in scanned] == [0] * len(
        EDGE_CASE_TEXTS
    ) + [0, 0, 1, 0, 5_000, 1, 1]
    assert_clashing_columns_preserved(scanned)
    assert [
        row["text"]
        for row in collect_sorted(
            model.redact(make_documents_df(spark, EDGE_CASE_TEXTS))
        )
    ] == EDGE_CASE_TEXTS
    assert model.scan(make_documents_df(spark, [])).isEmpty()


def test_fit_raises_without_positive_examples(spark):
    with pytest.raises(ValueError, match="too few"):
        PiiModel.fit(
            generate_synthetic_examples(spark, 200).filter(F.size("spans") == 0)
        )
