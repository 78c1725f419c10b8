"""Tests for secret detection and redaction. All credentials are fake."""

import base64
import hashlib
import random
import re
import string
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from paperloom.llm.plans import secret_findings
from paperloom.llm.secret_scan import SecretScanner, build_training_samples
from tests.comparing import executed_plan
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_sorted,
    make_documents_df,
    with_clashing_columns,
    write_documents,
)

HEX = "0123456789abcdef01234567"
SECRET_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def brute_force_scan(text: str | None) -> list[str]:
    matches = [
        (match.start(), pattern_index, f"{kind}:{match.start()}:{match.end()}")
        for pattern_index, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def generate_edge_case_texts() -> list[str]:
    rng = random.Random(1)
    fragments = ["token", "Api_Key", "paſſword", "=", ":", " ", '"', "AKIA", "ABCD1234"]
    fragments += [HEX, HEX[:12], "🙂", "\n", "\ufeff"]
    random_texts = ["".join(rng.choices(fragments, k=30)) for _ in range(300)]
    return [*random_texts, "token:token:abcdefg", HEX[:23], f"é {HEX} " * 3_000]


@pytest.fixture(scope="module")
def scanner(spark, texts) -> SecretScanner:
    return SecretScanner.fit(build_training_samples(make_documents_df(spark, texts)))


def test_report_matches_brute_force_regex_scan(spark, texts, tmp_path):
    all_texts = texts + generate_edge_case_texts()
    report = secret_findings(spark, write_documents(tmp_path, all_texts))
    for text, row in zip(all_texts, collect_sorted(report), strict=True):
        spans = brute_force_scan(text)
        assert [
            span
            for span in row["spans"].split(",")
            if span and not span.startswith("random")
        ] == spans
        assert (
            row["base_sha256"] == hashlib.sha256(",".join(spans).encode()).hexdigest()
        )
        assert [row[f"n_{kind}"] for kind in SECRET_PATTERNS] == [
            sum(span.startswith(kind) for span in spans) for kind in SECRET_PATTERNS
        ]
        assert "random" not in row["spans"] or row["doc_id"] >= len(texts)
    assert not re.search("Python|Arrow|Pandas|hashpartitioning", executed_plan(report))


def test_scanner_distinguishes_random_tokens_from_unseen_identifiers(spark, scanner):
    rng = random.Random(2)
    encoders = base64.b64encode, base64.urlsafe_b64encode, base64.b32encode
    keys = [
        f"see {encode(rng.randbytes(30)).decode()}."
        for encode in encoders
        for _ in range(100)
    ]
    non_secrets = """AbstractSingletonProxyFactoryBean internationalization_settings MAXIMUM_CONNECTION_RETRIES
        Donaudampfschifffahrtsgesellschaft /usr/local/share/applications getElementsByClassName 12345678901234567890
        how-to-bake-sourdough-bread-2024 ______________________________ com/articles/2021/03/spring""".split()
    flagged = [
        bool(row["secrets"])
        for row in collect_sorted(
            scanner.scan(make_documents_df(spark, keys + non_secrets))
        )
    ]
    assert sum(flagged[: len(keys)]) > 0.95 * len(keys)
    assert [
        token
        for token, is_flagged in zip(non_secrets, flagged[len(keys) :])
        if is_flagged
    ] == []


def test_training_labels_determine_which_tokens_are_random(spark):
    samples = [
        ("ab" * 20, True),
        ("cd" * 20, False),
        (None, True),
        ("", False),
        ("ef", None),
    ]
    scanner = SecretScanner.fit(
        spark.createDataFrame(samples, "token string, is_random boolean")
    )
    [row] = collect_sorted(
        scanner.scan(make_documents_df(spark, [f"{'cd' * 12}x {'ab' * 11}x"]))
    )
    assert row["secrets"] == [
        {"kind": "hex", "start": 0, "end": 24},
        {"kind": "random", "start": 26, "end": 49},
    ]


def test_redact_replaces_exactly_the_detected_spans(spark, scanner):
    originals = [None, "", "nothing here", HEX, *generate_edge_case_texts()]
    documents = with_clashing_columns(make_documents_df(spark, originals))
    redacted = collect_sorted(scanner.redact(documents, marker="<é>"))
    for text, scanned, row in zip(
        originals, collect_sorted(scanner.scan(documents)), redacted, strict=True
    ):
        secret_positions = {
            i for span in scanned["secrets"] for i in range(span["start"], span["end"])
        }
        masked = text and "".join(
            "\0" if i in secret_positions else char for i, char in enumerate(text)
        )
        assert row["text"] == (masked and re.sub("\0+", "<é>", masked))
    assert_clashing_columns_preserved(redacted)


def test_empty_input(spark, no_documents):
    assert secret_findings(spark, no_documents).isEmpty()


def test_detects_keys_in_non_ascii_corpus(spark, tmp_path):
    rng = random.Random(3)
    texts = [
        f"ключ доступа {base64.b64encode(rng.randbytes(30)).decode()} здесь"
        for _ in range(200)
    ]
    report = collect_sorted(
        secret_findings(
            spark, write_documents(tmp_path, [*texts, "см. getElementsByClassName"])
        )
    )
    assert (
        sum("random" in row["spans"] for row in report) >= 190
        and report[-1]["spans"] == ""
    )


def test_randomness_is_mean_bigram_log_ratio_and_fit_requires_both_labels(
    spark, scanner
):
    alphabet = "^" + string.ascii_letters + string.digits + "+/_-"
    tokens = ["aZ9+/_-x", "readFile", "q"]
    bigram_ids = [
        [
            alphabet.index(a) * len(alphabet) + alphabet.index(b)
            for a, b in pairwise("^" + token)
        ]
        for token in tokens
    ]
    actual = (
        make_documents_df(spark, tokens)
        .select(scanner.randomness(F.col("text")))
        .collect()
    )
    assert [row[0] for row in actual] == pytest.approx(
        [sum(scanner.log_ratios[i] for i in ids) / len(ids) for ids in bigram_ids]
    )
    with pytest.raises(ValueError, match="both"):
        SecretScanner.fit(
            spark.createDataFrame([("name", False)], "token string, is_random boolean")
        )
