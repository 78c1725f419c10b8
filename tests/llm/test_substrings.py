import hashlib
import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from paperloom.llm import substrings
from paperloom.llm.plans import repeated_passages
from paperloom.llm.substrings import remove_repeated_passages
from paperloom.llm.super_kmers import split_super_kmers, minimiser_candidates
from paperloom.llm.words import TokenizedBatch
from paperloom.session import session_settings
from tests.comparing import rows, values
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_sorted,
    edited,
    make_documents_df,
    generate_text,
    with_clashing_columns,
    words,
)


def expected_retained_words(texts: list[str | None], width: int) -> list[list[str]]:
    seen, retained = set(), []
    for tokens in map(words, texts):
        ngrams = [
            " ".join(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]
        removed_positions = {
            i
            for start, ngram in enumerate(ngrams)
            if ngram in seen
            for i in range(start, start + width)
        }
        retained.append(
            [word for i, word in enumerate(tokens) if i not in removed_positions]
        )
        seen.update(ngrams)
    return retained


def test_report_matches_brute_force(spark, texts, corpus):
    expected = [
        {
            "doc_id": doc_id,
            "n_words": len(words(text)),
            "n_removed": len(words(text)) - len(retained),
            "kept_sha256": hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        }
        for doc_id, (text, retained) in enumerate(
            zip(texts, expected_retained_words(texts, 50))
        )
    ]
    assert collect_sorted(repeated_passages(spark, corpus)) == expected
    assert sum(0 < row["n_removed"] < row["n_words"] for row in expected) > 20


@pytest.mark.parametrize("width", [1, 13, 50])
def test_handles_buckets_spanning_multiple_arrow_batches(spark, monkeypatch, width):
    monkeypatch.setattr(substrings, "_DRAWN_SHARE", 0.5)
    monkeypatch.setattr(substrings, "_SIGHTINGS_OF_FREQUENT", 10)
    rng = random.Random(width)
    passage = generate_text(rng, 120)
    texts = [
        f"{generate_text(rng, 30)} {edited(rng, passage, rng.randint(0, 2))}\n{generate_text(rng, 9)}"
        for _ in range(150)
    ]
    texts += [
        generate_text(rng, rng.randint(0, 200), vocabulary=2).replace(
            " ", rng.choice(" \n")
        )
        for _ in range(60)
    ]
    texts += [
        f"{text} {text}" for text in (generate_text(rng, 60), generate_text(rng, 70))
    ] + [" ".join(words(passage)[:50])]
    rng.shuffle(texts)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        actual = collect_sorted(
            remove_repeated_passages(
                make_documents_df(spark, texts).repartition(3), width
            )
        )
    assert [words(row["text"]) for row in actual] == expected_retained_words(
        texts, width
    )


def test_frequent_line_does_not_cause_bucket_skew():
    rng = random.Random(1)
    line = generate_text(rng, 30)
    batch = TokenizedBatch(
        pa.array(
            [
                f"{generate_text(rng, 60)} {line} {generate_text(rng, 60)}"
                for _ in range(300)
            ]
        )
    )

    def max_bucket_size(frequent_minimisers: np.ndarray) -> int:
        return np.unique(
            split_super_kmers(batch, 50, pd.Index(frequent_minimisers))[1],
            return_counts=True,
        )[1].max()

    assert max_bucket_size(np.zeros(0, int)) > 100
    assert (
        max_bucket_size(minimiser_candidates(TokenizedBatch(pa.array([line])), 50)) < 5
    )


def test_preserves_whitespace_and_handles_duplicate_and_null_ids(spark):
    ids = [1, 1, 2, 2, None, 3]
    texts = ["a b c", "a b c", " x\n\na  b\tc y\n", "z z a b c", "a b c", None]
    deduplicated_df = remove_repeated_passages(
        with_clashing_columns(make_documents_df(spark, texts, ids)), width=3
    )
    expected = [
        (1, "a b c", 0),
        (1, "a b c", 0),
        (2, " x\n\ny\n", 3),
        (2, "z z ", 3),
        (3, None, 0),
        (None, "a b c", 0),
    ]
    assert values(deduplicated_df, "doc_id", "text", "n_removed") == expected
    assert_clashing_columns_preserved(rows(deduplicated_df))


def test_empty_input(spark, no_documents):
    assert repeated_passages(spark, no_documents).isEmpty()
