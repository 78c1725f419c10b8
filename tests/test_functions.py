"""Example-based and property-based tests for column expressions. The malformed inputs are synthetic."""

import itertools
import json
import re
from datetime import UTC, datetime, timedelta

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paperloom.functions import identifiers, json_text, scoring, text, times
from tests.datasets import FEED_ONLY_IDS, make_df


def evaluate(spark, function, inputs, data_type="string"):
    df = make_df(spark, f"value {data_type}", [{"value": value} for value in inputs])
    return [row[0] for row in df.select(function(F.col("value"))).collect()]


def assert_cases(spark, function, cases, data_type="string"):
    assert dict(zip(cases, evaluate(spark, function, cases, data_type))) == cases


def reference_clean_text(raw: str) -> str:
    """Rejoin words hyphenated across a line break and collapse whitespace, in pure Python."""
    parts, pos = [], 0
    while pos < len(raw):
        rest = raw[pos + 2 :].lstrip()
        gap = raw[pos + 2 : len(raw) - len(rest)]
        if (
            raw[pos + 1 : pos + 2] == "-"
            and "\n" in gap
            and re.fullmatch(r"\w\w", raw[pos] + rest[:1])
        ):
            parts.append(raw[pos] + rest[0])
            pos += len(gap) + 3
        else:
            parts.append(raw[pos])
            pos += 1
    return " ".join("".join(parts).split())


def test_clean_text(spark):
    cases = {
        "docu-\nments": "documents",
        "x- \r\n  y": "xy",
        "é-\nè": "éè",
        "𝑥-\n𝑦 🚀-\nz": "𝑥𝑦 🚀- z",
        "2020-\n2021": "20202021",
        "a-\nb-\nc": "ab- c",
        "a -\nb": "a - b",
        "well-known": "well-known",
        "end-\n": "end-",
        " a\xa0\tb\n\n\x1cc ": "a b c",
        "zero\u200bwidth": "zero\u200bwidth",
        " \n ": "",
        None: None,
    }
    assert_cases(spark, text.clean_text, cases)


def test_clean_text_matches_reference_on_all_short_combinations(spark):
    texts = [
        "".join(tokens)
        for tokens in itertools.product(
            ["a", "𝑥", "-", "-\n", " ", "\n", "🚀"], repeat=5
        )
    ]
    assert evaluate(spark, text.clean_text, texts) == [
        reference_clean_text(raw) for raw in texts
    ]


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.text("aé𝑥_7-\n\r\t \x1f\x85\xa0\u2028\u3000.", max_size=30),
        min_size=40,
        max_size=80,
    )
)
def test_whitespace_handling_matches_python(spark, texts):
    actual = evaluate(
        spark,
        lambda raw: F.struct(
            text.clean_text(raw), text.strip(raw), text.word_count(raw)
        ),
        texts,
    )
    assert list(map(tuple, actual)) == [
        (reference_clean_text(raw), raw.strip(), len(raw.split())) for raw in texts
    ]


def test_long_whitespace_runs_do_not_hang(spark):
    raw = "a-" + " \n" * 500_000 + ". b"
    assert evaluate(spark, text.clean_text, [raw]) == ["a- . b"]
    assert evaluate(spark, text.strip, [raw]) == [raw]


def test_terms(spark):
    assert_cases(
        spark,
        text.terms,
        {"Don't SPLIT_x² 水𝑥": ["don", "t", "split", "x²", "水𝑥"], "?!": [], None: []},
    )


def test_hashtags_and_citations(spark):
    assert_cases(spark, text.hashtag_count, {"#a #a\xa0#水": 3, "a#b ## #_ 🚀#c": 0})
    assert_cases(
        spark,
        text.cited_papers,
        {"[2601.1v2] 2601.1v2 92601.22v10x 2601.3V1": ["2601.1v2", "2601.22v10"]},
    )


def test_word_limit_is_exclusive(spark):
    assert_cases(
        spark,
        scoring.under_word_limit,
        {"": True, "w " * 349: True, "w " * 350: False, None: None},
    )


def test_fingerprint_distinguishes_field_boundaries_and_nulls(spark):
    pairs = make_df(
        spark,
        "a string, b string",
        [
            dict(zip("ab", pair))
            for pair in [("x", "y"), ("xy", ""), ("xy", None), (None, "xy")]
        ],
    )
    assert pairs.select(text.fingerprint("a", "b")).distinct().count() == 4


def test_paper_id_from_path(spark):
    cases = {
        "file:/v/1/2601.1v1.pdf": "2601.1v1",
        "/v/cs/01v1.pdf": "01v1",
        "/a.pdf.pdf": "a",
        "/A.PDF": "A.PDF",
        "/v/": "",
    }
    assert_cases(spark, identifiers.paper_id_from_path, cases)


def test_document_path_leaves_standard_ids_unescaped(spark):
    cases = {
        "2603.0050012v1": "/run/2603.0050012v1.pdf",
        "misc/0050040v1": "/run/misc/0050040v1.pdf",
    }
    assert_cases(spark, lambda name: identifiers.document_path("/run", name), cases)


def test_document_path_is_safe_and_round_trips(spark):
    names = [
        *FEED_ONLY_IDS,
        "/etc/passwd",
        "a/../../b",
        "http://host/x?y=1",
        "@/@",
        "水" * 200,
        "a" * 200 + "/b",
        "a\n",
    ]
    paths = evaluate(spark, lambda name: identifiers.document_path("/run", name), names)
    for path in paths:
        assert all(
            re.fullmatch(r"[^._:*][^:*]{0,250}", segment)
            for segment in path.split("/")[1:]
        ), path
    assert (
        evaluate(spark, lambda path: identifiers.document_name("/run", path), paths)
        == names
    )


def test_timestamps_use_utc_across_session_dst_transitions(spark):
    instants = [
        datetime(2026, 4, 4, 15, 59, 59, 999999, UTC) + timedelta(minutes=30 * step)
        for step in range(4)
    ]
    instants += [
        datetime(2026, 10, 4, 2, 30, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, 1, UTC),
    ]
    assert_cases(
        spark,
        times.pack_minute,
        {instant: int(f"{instant:%Y%m%d%H%M}") for instant in instants},
        "timestamp",
    )
    assert_cases(
        spark,
        times.utc_stamp,
        {instant: f"{instant:%Y%m%d-%H%M%S}" for instant in instants},
        "timestamp",
    )


def test_packed_minutes(spark):
    assert times.shift_packed_minute(202603020600, timedelta(days=-3)) == 202602270600
    assert_cases(
        spark,
        lambda packed: F.array(*times.unpack_date(packed)),
        {202612312359: [2026, 12, 31]},
        "bigint",
    )
    for invalid in (202602300000, 2026030206):
        with pytest.raises(ValueError):
            times.shift_packed_minute(invalid, timedelta())


def test_json_field_extracts_only_strings_from_valid_objects(spark):
    cases = dict.fromkeys(
        [
            '{"q": 1}',
            '{"q": ["a"]}',
            '{"Q": "a"}',
            '{"q": "a"} x',
            '{"q": "a"},{}',
            '[{"q": "a"}]',
            "",
        ]
    )
    cases |= {
        '{"q": "a"}]}': None,
        ' {"q": "\\u00e9"}\n': "é",
        '{"q": 1, "q": "b", "k": {"n": 1, "n": 2}}': "b",
    }
    assert_cases(
        spark,
        lambda raw: json_text.field(json_text.parse_untyped_object(raw, ["q"]), "q"),
        cases,
    )


def json_objects(values):
    """Return a strategy for JSON object strings whose keys often repeat or collide with the parser's envelope keys."""
    members = st.tuples(
        st.sampled_from(['"q"', '"values"', '"_seal"', '"misfit"']), values
    ).map(":".join)
    return st.lists(members, max_size=4).map(lambda items: "{" + ",".join(items) + "}")


JSON_VALUES = st.recursive(
    st.sampled_from(["1", "-2.5e3", "null", "true", '"a"', '"]}"', '"\\""']),
    lambda inner: json_objects(inner)
    | st.lists(inner, max_size=3).map(lambda items: "[" + ",".join(items) + "]"),
    max_leaves=5,
)
JSON_SUFFIXES = [
    "",
    "",
    " \n",
    "]}",
    "]} junk",
    '],"z":[1',
    '],"values":[{},{}',
    ",{}",
    ",{}]}",
    "}",
    ",",
    "x",
]
MALFORMED_JSON = st.builds(
    lambda prefix, body, end, suffix: prefix + body[:end] + suffix,
    st.sampled_from(["", "", "", " ", "[", "{},"]),
    json_objects(JSON_VALUES),
    st.none() | st.integers(0, 30),
    st.sampled_from(JSON_SUFFIXES),
)


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(MALFORMED_JSON, min_size=100, max_size=100))
def test_json_parsing_matches_python(spark, texts):
    def parse_with_python(raw):
        try:
            value = json.loads(raw)
        except ValueError:
            return False, None
        return (
            (True, value["q"] if isinstance(value.get("q"), str) else None)
            if type(value) is dict
            else (False, None)
        )

    def parse_with_spark(raw):
        return F.struct(
            json_text.is_json_object(raw),
            json_text.field(json_text.parse_untyped_object(raw, ["q"]), "q"),
        )

    assert_cases(
        spark, parse_with_spark, {raw: parse_with_python(raw) for raw in texts}
    )


def test_long_json_string_is_not_truncated(spark):
    def parsed_length(size):
        payload = F.concat(F.lit('{"q": "'), F.repeat(F.lit("x"), size), F.lit('"}'))
        return F.length(json_text.parse_typed_object(payload, "q: string")["q"])

    assert_cases(spark, parsed_length, {21_000_000: 21_000_000}, "int")


def test_render_template_substitutes_values_literally(spark):
    def render(value):
        return scoring.render_template(
            "{{ inputs }}|{{outputs}}", inputs=value, outputs=F.lit("o")
        )

    assert_cases(
        spark, render, {"{{ outputs }} $1 \\": "{{ outputs }} $1 \\|o", None: "|o"}
    )
    with pytest.raises(ValueError, match="trace"):
        scoring.render_template("{{ trace }}", inputs=F.lit(""))


def test_judge_reply_parsing(spark):
    unusable = dict.fromkeys(
        [
            "yes",
            '{"result": "maybe"}',
            '{"result": true}',
            '[{"result": "yes"}]',
            "",
            None,
        ]
    )
    assert_cases(
        spark,
        scoring.read_verdict,
        unusable | {'{"result": "YES", "why": {}}': True, '{"result":"No"}': False},
    )
    assert_cases(
        spark,
        scoring.read_score,
        {" 4 ": 4, "4\n": None, "04": None, "4.0": None, "6": None, None: None},
    )
    assert_cases(
        spark,
        lambda reply: scoring.parse_choice_index(reply, ["good", "bad"]),
        {" Bad\n": 1, "good": 0, "fine": None},
    )
