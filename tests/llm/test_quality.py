import random
import re
from collections import Counter

import pytest

from paperloom.llm.__main__ import main
from paperloom.llm.plans import quality_verdicts
from paperloom.llm.quality import QualityRules, apply_quality_rules
from paperloom.operators import joins
from tests.comparing import executed_plan, rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_sorted,
    make_documents_df,
    generate_text,
    read_column,
    with_clashing_columns,
    words,
    write_documents,
)


def expected_metrics(text: str | None) -> dict:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return {
        "n_words": len(tokens),
        "word_chars": sum(map(len, tokens)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(tokens) < 50 or 2 * len(repeated_positions) > len(tokens),
    }


def test_metrics_match_brute_force_without_python_udfs_or_shuffle(
    spark, texts, tmp_path
):
    rng = random.Random(1)
    repeated_passage = generate_text(rng, 15)
    all_texts = texts + [
        generate_text(rng, length, vocabulary=4) for length in range(70)
    ]
    all_texts += [
        "a\n\n\na\r\na\n \n \na",
        *[
            f"{repeated_passage} {generate_text(rng, length)} {repeated_passage}"
            for length in (29, 30)
        ],
    ]
    report = quality_verdicts(spark, write_documents(tmp_path, all_texts))
    for text, row in zip(all_texts, collect_sorted(report), strict=True):
        assert row.items() >= expected_metrics(text).items()
        assert not (row["base_failed"] and row["kept"])
    assert not re.search("Python|Arrow|Pandas|hashpartitioning", executed_plan(report))


def test_removes_failed_lines_and_rejects_documents_that_lose_too_much_text(spark):
    body = generate_text(random.Random(2), 60) + "."
    rule_by_line = {
        "Home | News | About us": "navigation",
        body: None,
        "» Back to top": "navigation",
        "": None,
        "Copyright 2020. All Rights Reserved.": "boilerplate",
        "words that never become a sentence": "punctuation",
        "BUY!!! NOW!!! $$$ ***": "punctuation",
        "它说：你好。": None,
    }
    menus = "\n".join(
        generate_text(random.Random(seed), 8).replace(" ", " | ")
        for seed in range(10, 20)
    )
    cleaned = collect_sorted(
        apply_quality_rules(
            with_clashing_columns(
                make_documents_df(spark, ["\n".join(rule_by_line), f"{body}\n{menus}"])
            )
        )
    )
    expected_failures = [
        {"line": i, "rule": rule}
        for i, rule in enumerate(rule_by_line.values())
        if rule
    ]
    assert cleaned[0]["failed_lines"] == expected_failures
    assert [row["clean_text"] for row in cleaned] == [f"{body}\n\n它说：你好。", body]
    assert [(row["base_failed"], row["kept"]) for row in cleaned] == [
        (False, True),
        (False, False),
    ]
    assert_clashing_columns_preserved(cleaned)


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_lines_shared_by_many_distinct_texts_are_boilerplate(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    notices = [generate_text(rng, 8) + "." for _ in range(30)]
    texts = [
        "\n".join(
            [generate_text(rng, rng.choice([5, 60])) + ".", "", *rng.sample(notices, 2)]
        )
        for _ in range(150)
    ]
    texts += [texts[0]] * 75
    doc_frequency = Counter(
        line for text in set(texts) for line in set(text.split("\n")) if line
    )

    def remove_boilerplate(text: str) -> str:
        frequent_lines = [
            line for line in text.split("\n") if doc_frequency[line] >= 10
        ]
        is_copy = sum(map(len, frequent_lines)) > 0.4 * len(text)
        return "\n".join(
            line for line in text.split("\n") if is_copy or line not in frequent_lines
        )

    actual = collect_sorted(
        apply_quality_rules(
            make_documents_df(spark, texts), QualityRules(min_repeats=10)
        )
    )
    assert (
        [row["clean_text"] for row in actual]
        == list(map(remove_boilerplate, texts))
        != texts
    )


def test_verdicts_agree_with_labels(spark, large_sample):
    labels = dict(
        zip(
            *(
                read_column(large_sample, "labels", name)
                for name in ("doc_id", "quality")
            )
        )
    )
    verdicts = rows(
        quality_verdicts(spark, large_sample).select("doc_id", "base_failed", "kept")
    )
    confusion_matrix = Counter(
        (labels.get(row["doc_id"]), row["kept"])
        for row in verdicts
        if not row["base_failed"]
    )
    assert confusion_matrix[1, False] < 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] < 0.1 * confusion_matrix[0, False]


def test_cli_writes_report(spark, tmp_path):
    main(
        [
            "quality_verdicts",
            write_documents(tmp_path, ["too short"]),
            str(tmp_path / "report.parquet"),
        ]
    )
    assert read_column(tmp_path, "report", "kept") == [False]


def test_empty_input(spark, no_documents):
    assert quality_verdicts(spark, no_documents).isEmpty()
