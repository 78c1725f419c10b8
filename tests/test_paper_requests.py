"""Tests for structured requests on the paper table against a pure-Python reference implementation."""

import itertools
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from paperloom.operators import paper_requests
from paperloom.operators.paper_requests import REQUEST_KINDS, answer_requests
from paperloom.plans.statistics import paper_table_questions, table_conversations
from paperloom.schemas import REQUEST_FIELDS
from paperloom.session import materialize
from tests.comparing import assert_same_rows, sum_plan_metric, rows
from tests.datasets import make_df, read_rows

NULL_RESULT_FIELDS = dict.fromkeys(
    ["paper_id", "title", "published", "author", "papers"]
)


def words(*texts):
    return re.findall(r"[^\W_]+", " ".join(text or "" for text in texts).lower())


def get_latest_papers(dataset_dir):
    versions = sorted(
        read_rows(dataset_dir, "papers"),
        key=lambda paper: (paper["processed"], paper["ingest_ts"]),
    )
    return list({paper["paper_id"]: paper for paper in versions}.values())


def matches_request(request, paper):
    author_tokens = [words(name) for name in paper["authors"] or []]
    since = request["published_from"]
    until = request["published_to"]
    return (
        set(words(request["topic"])) <= set(words(paper["title"], paper["summary"]))
        and words(request["author"])
        in [[], *author_tokens, *([word] for name in author_tokens for word in name)]
        and request["paper_id"]
        in (None, paper["paper_id"], paper["pdf_url"], paper["volume_path"])
        and (
            since is until is None
            or (since or 0) <= (paper["published"] or -1) <= (until or 10**12)
        )
    )


def compute_expected_answer(request, papers):
    matching = [paper for paper in papers if matches_request(request, paper)]
    selected = sorted(
        matching, key=lambda paper: (-(paper["published"] or 0), paper["paper_id"])
    )[: request["newest"]]
    if request["kind"] == "count":
        return [{"papers": len(selected)}]
    if request["kind"] == "papers":
        return [
            {name: paper[name] for name in ("paper_id", "title", "published")}
            for paper in selected
        ]
    author_counts = Counter(
        name for paper in selected for name in set(paper["authors"] or []) - {None}
    )
    return [{"author": name, "papers": count} for name, count in author_counts.items()]


def create_requests_df(spark, requests):
    return make_df(spark, REQUEST_FIELDS, requests).select(
        F.struct("*").alias("request")
    )


def test_all_field_combinations_select_expected_papers(spark, sample):
    papers = get_latest_papers(sample)
    [(top_author, _)] = Counter(
        name for paper in papers for name in paper["authors"] or [] if name
    ).most_common(1)
    field_values = {
        "kind": REQUEST_KINDS,
        "paper_id": [None, "http://host/1"],
        "topic": [None, "?", "THE of the", "unheard"],
        "author": [None, f" {top_author.upper()}", top_author.split()[-1]],
        "published_from": [None, 202601010000],
        "published_to": [None, 202512312359, 202601010000],
        "newest": [None, 1, 3],
    }
    requests = [
        dict(zip(field_values, combination))
        for combination in itertools.product(*field_values.values())
    ]

    answers_df = answer_requests(
        create_requests_df(spark, requests * 2),
        make_df(spark, "papers", read_rows(sample, "papers")),
    )
    expected = [
        {"request": request} | NULL_RESULT_FIELDS | row
        for request in requests
        for row in compute_expected_answer(request, papers)
    ]
    assert_same_rows(rows(answers_df), expected)


def test_requests_without_topic_avoid_cross_join_with_papers(
    spark, sample, monkeypatch
):
    materialized_dfs = []
    papers = get_latest_papers(sample)
    monkeypatch.setattr(
        paper_requests,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    requests = [
        {"kind": "papers", "newest": 2, "published_to": 202603010000 + n}
        for n in range(50)
    ]
    requests += [{"kind": "count", "published_from": n} for n in range(50)]
    answers_df = answer_requests(
        create_requests_df(spark, requests), make_df(spark, "papers", papers)
    )
    assert len(answers_df.collect()) == 150
    assert max(df.count() for df in materialized_dfs) == len(papers) + 2 * len(requests)
    assert sum_plan_metric(answers_df, "Exchange", "recordsRead") < 10 * len(papers)


def test_follow_up_questions_inherit_unset_fields(spark, sample):
    papers = get_latest_papers(sample)
    conversation_state = {}
    expected = []
    for question in sorted(
        read_rows(sample, "table_questions"),
        key=lambda question: question["question_id"],
    ):
        explicit_fields = {
            name: value
            for name, value in (question["request"] or {}).items()
            if value is not None
        }
        conversation_state[question["conversation_id"]] = merged_fields = (
            conversation_state.get(question["conversation_id"], {}) | explicit_fields
        )
        request = (
            dict.fromkeys(question["request"] or {})
            | merged_fields
            | {"kind": merged_fields.get("kind", "").lower()}
        )
        results = [{"status": "not_understood"}]
        if (
            explicit_fields
            and request["kind"] in REQUEST_KINDS
            and merged_fields.get("newest", 1) > 0
        ):
            results = compute_expected_answer(request, papers) or [
                {"status": "no_rows"}
            ]
        defaults = {
            "question_id": question["question_id"],
            "status": "answered",
        } | NULL_RESULT_FIELDS
        expected += [defaults | row for row in results]
    assert_same_rows(
        rows(table_conversations(spark, sample).drop("conversation_id", "request")),
        expected,
    )


def test_natural_language_questions_match_recorded_request_results(spark, large_sample):
    def group_by_question(df):
        answers = defaultdict(Counter)
        for row in rows(
            df.select(
                "question_id", "paper_id", "title", "published", "author", "papers"
            )
        ):
            answers[row["question_id"]][tuple(row.values())] += 1
        return answers

    answers_df = materialize(paper_table_questions(spark, large_sample))
    actual = group_by_question(answers_df)
    expected = group_by_question(table_conversations(spark, large_sample))
    assert actual.keys() == expected.keys()
    assert sum(actual[key] == expected[key] for key in expected) > 0.95 * len(expected)
    assert {row["kind"] for row in rows(answers_df.filter("reading IS NULL"))} == {
        "unsupported"
    }
    assert {row["kind"] for row in rows(answers_df)} == {*REQUEST_KINDS, "unsupported"}
