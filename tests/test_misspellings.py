"""Tests for fuzzy value matching against brute-force edit distances for every text and value pair."""

import random

import pytest

from paperloom.operators import joins, misspellings
from paperloom.operators.misspellings import find_fuzzy_mentions
from paperloom.plans.statistics import match_misspelt_values
from tests.comparing import executed_plan, sum_plan_metric, values
from tests.datasets import NOON, make_df, write_dataset


def min_edit_distance(value: str, text: str) -> int:
    row = [0] * (len(text) + 1)
    for i, value_char in enumerate(value, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (text_char != value_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row)


def add_typos(rng: random.Random, text: str, num_edits: int, alphabet: str) -> str:
    for _ in range(num_edits):
        pos = rng.choice([0, len(text), *range(len(text))])
        text = text[:pos] + rng.choice(["", *alphabet]) + text[pos + rng.randrange(2) :]
    return text


def find_fuzzy_matches(
    spark, texts: list[str | None], dictionary_values: list[str], **kwargs
) -> list[tuple]:
    questions_df = make_df(
        spark,
        "number int, text string",
        [{"number": n, "text": text} for n, text in enumerate(texts)],
    )
    dictionary_df = make_df(
        spark, "value string", [{"value": value} for value in dictionary_values]
    )
    return values(
        find_fuzzy_mentions(questions_df, "text", dictionary_df, **kwargs),
        "number",
        "value",
        "distance",
    )


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_matches_equal_brute_force(spark, max_distance):
    rng = random.Random(max_distance)
    alphabet = "aaabBéè𝑥𝑦 \n"
    dictionary = list(
        {
            "".join(rng.choices(alphabet, k=rng.choice([9, 10, 11, 13, 20, 40, 90])))
            for _ in range(60)
        }
    )
    dictionary += ["a" * 30, "ab" * 20, ""]
    misspelled = [
        add_typos(rng, rng.choice(dictionary), rng.randrange(5), alphabet)
        for _ in range(120)
    ]
    texts = [
        None,
        "",
        *misspelled[:60],
        *misspelled[:5],
        *(f"Is {text}b it?" for text in misspelled[60:]),
    ]
    normalized = {
        text: " ".join((text or "").lower().split()) for text in dictionary + texts
    }
    distances = [
        (number, value, min_edit_distance(normalized[value], normalized[text]))
        for number, text in enumerate(texts)
        for value in dictionary
        if len(normalized[value]) >= 10
    ]
    expected = sorted(
        (match for match in distances if match[2] <= max_distance), key=repr
    )
    assert (
        find_fuzzy_matches(spark, texts, dictionary, max_distance=max_distance)
        == expected
    )
    assert {distance for *_, distance in expected} == set(range(max_distance + 1))


def test_common_prefix_does_not_generate_candidates(spark, monkeypatch):
    rng = random.Random(1)
    candidate_dfs = []
    original_fn = misspellings.candidate_places
    monkeypatch.setattr(
        misspellings,
        "candidate_places",
        lambda *args: candidate_dfs.append(original_fn(*args)) or candidate_dfs[0],
    )
    urls = [
        f"https://papers.example.org/all/of/the/pdf/{rng.getrandbits(96):024x}"
        for _ in range(1_000)
    ]
    texts = [f"Who wrote {add_typos(rng, url, 2, 'xyz')}?" for url in urls]
    assert (
        len(find_fuzzy_matches(spark, texts, urls)) == 1_000
        and candidate_dfs[0].count() < 3_000
    )


def test_long_value_is_matched_without_truncation(spark, tmp_path):
    rng = random.Random(2)
    summary = "".join(rng.choices("abcdefgh", k=5_000))
    paper = {"paper_id": "p", "summary": summary, "processed": 1, "ingest_ts": NOON}
    texts = [
        summary[1:2_000] + "x" + summary[2_001:],
        "xxx".join([summary[:4_000], summary[4_003:]]),
    ]
    questions = [
        {"question_id": n, "conversation_id": 1, "question": text}
        for n, text in enumerate(texts)
    ]
    matches_df = match_misspelt_values(
        spark, write_dataset(tmp_path, papers=[paper], table_questions=questions)
    )
    assert values(matches_df, "question_id", "column_name", "distance", "papers") == [
        (0, "summary", 2, 1)
    ]


@pytest.mark.parametrize("max_distance", [0, 2, 3])
def test_tiled_join_on_hot_substrings_equals_brute_force(
    spark, monkeypatch, max_distance
):
    monkeypatch.setattr(misspellings, "_MOST_PAIRS", 0)
    monkeypatch.setattr(misspellings, "_TILE_LETTERS", 30)
    tiled_join = misspellings._meet_in_tiles
    monkeypatch.setattr(
        misspellings,
        "_meet_in_tiles",
        lambda left, right, _, limit: tiled_join(left, right, 0, limit),
    )
    test_matches_equal_brute_force(spark, max_distance)


def test_near_duplicate_values_generate_few_false_candidates(spark, monkeypatch):
    rng = random.Random(3)
    candidate_dfs = []
    original_fn = misspellings.candidate_places
    monkeypatch.setattr(
        misspellings,
        "candidate_places",
        lambda *args: candidate_dfs.append(original_fn(*args)) or candidate_dfs[0],
    )
    paths = [f"/pdf/2602.{number:05d}" for number in rng.sample(range(100_000), 1_000)]
    texts = [
        f"is {add_typos(rng, path, rng.randrange(3), '0123')}?" for path in paths[:20]
    ]
    distances = [
        (n, path, min_edit_distance(path, text))
        for n, text in enumerate(texts)
        for path in paths
    ]
    expected = sorted((match for match in distances if match[2] <= 2), key=repr)
    assert find_fuzzy_matches(spark, texts, paths) == expected
    assert candidate_dfs[0].count() < 4 * len(expected)


def test_small_files_are_not_broadcast_when_measured_size_exceeds_threshold(
    spark, tmp_path, monkeypatch
):
    captured_dfs = []
    materialize = misspellings.materialize
    monkeypatch.setattr(joins, "BROADCAST_BYTES", -1)
    monkeypatch.setattr(
        misspellings,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    papers = [
        {
            "paper_id": "p",
            "title": "Sparse attention",
            "processed": 1,
            "ingest_ts": NOON,
        }
    ]
    questions = [
        {"question_id": n, "conversation_id": 1, "question": f"{n} on sparse atention?"}
        for n in range(50)
    ]
    matches_df = match_misspelt_values(
        spark, write_dataset(tmp_path, papers=papers, table_questions=questions)
    )
    assert [match["distance"] for match in matches_df.collect()] == [1] * 50
    assert not any(
        "BroadcastExchange" in executed_plan(df) for df in [*captured_dfs, matches_df]
    )


@pytest.mark.parametrize("most_pairs", [0, 1_000])
def test_preserves_matches_for_null_duplicate_and_equivalent_rows(
    spark, monkeypatch, most_pairs
):
    monkeypatch.setattr(misspellings, "_MOST_PAIRS", most_pairs)
    spellings = ["Sparse attention", "Sparse attention", "SPARSE  attention"]
    # The misspelling is intentional test data.
    questions = [
        (1, "sparse atention"),
        (1, "sparse atention"),
        (None, "Sparse\tatention "),
        (2, None),
        (3, ""),
    ]
    questions_df = spark.createDataFrame(questions, "number int, text string")
    dictionary = [*spellings, None, "", "sparse attentions", "sparse attentionsx"]
    dictionary_df = spark.createDataFrame(
        [(value,) for value in dictionary], "value string"
    )
    matches_df = find_fuzzy_mentions(questions_df, "text", dictionary_df)
    expected_matches = [*((value, 1) for value in spellings), ("sparse attentions", 2)]
    assert matches_df.columns == ["number", "text", "value", "distance"]
    assert values(matches_df, *matches_df.columns) == sorted(
        (row + match for row in questions[:3] for match in expected_matches), key=repr
    )
    assert find_fuzzy_mentions(
        questions_df.filter("number > 1"), "text", dictionary_df
    ).isEmpty()


def test_only_selected_substrings_are_shuffled(spark, monkeypatch):
    rng = random.Random(4)
    captured_dfs = []
    materialize = misspellings.materialize
    monkeypatch.setattr(
        misspellings,
        "materialize",
        lambda df: captured_dfs.append(df) or materialize(df),
    )
    dictionary = ["".join(rng.choices("abcdefgh", k=72)) for _ in range(1_000)]
    assert find_fuzzy_matches(spark, [dictionary[0][:70]], dictionary) == [
        (0, dictionary[0], 2)
    ]
    # Each value is shuffled once, as are three of its twelve candidate substrings.
    assert (
        4_000
        <= sum(
            sum_plan_metric(df, "Exchange", "shuffleRecordsWritten")
            for df in captured_dfs
        )
        < 6_000
    )
