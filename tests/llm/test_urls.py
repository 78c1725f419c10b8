import math
import random
from collections import Counter
from urllib.parse import parse_qsl, urlsplit

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paperloom.llm.plans import url_verdicts
from paperloom.llm.urls import (
    UNWANTED_HOST_WORDS,
    Rule,
    UrlModel,
    _with_url_parts,
    extract_host,
    generate_synthetic_urls,
    label_by_host_words,
)
from tests.comparing import executed_plan, rows
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    collect_sorted,
    generate_text,
    with_clashing_columns,
    write_table,
)

LABELED_URL_SCHEMA = "url string, blocked boolean"
PAGE_SCHEMA = pa.schema({"page_id": pa.int64(), "url": pa.string()})


def generate_labeled_urls(seed: int, count: int) -> list[tuple[str, bool]]:
    """Generate benign URLs and three kinds of blocked URLs, each detectable by a different feature."""
    rng, labeled_urls = random.Random(seed), []
    for _ in range(count):
        name = generate_text(rng, 1)
        path = generate_text(rng, rng.randint(1, 3)).replace(" ", "/")
        labeled_urls.append(
            (f"https://{name}.example/{path}?p={rng.randrange(99)}", False)
        )
        labeled_urls.append((f"http://{name}.test/{path}", False))
        blocked_urls = [
            f"https://{rng.getrandbits(64):x}.example/{path}",
            f"https://{name}.invalid/{path}",
            f"https://{name}.example/{path}?a=1&b=2&c=3&d=4",
        ]
        labeled_urls.append((rng.choice(blocked_urls), True))
    return labeled_urls


@pytest.fixture(scope="module")
def model(spark) -> UrlModel:
    return UrlModel.fit(
        spark.createDataFrame(
            [*generate_labeled_urls(1, 400), (None, True), ("x", None)],
            LABELED_URL_SCHEMA,
        ),
        900,
        8,
    )


def test_model_classifies_unseen_urls(spark, model):
    predictions = rows(
        model.judge(
            spark.createDataFrame(generate_labeled_urls(2, 200), LABELED_URL_SCHEMA)
        )
    )
    assert sum(
        (row["verdict"] == "block") == row["blocked"] for row in predictions
    ) > 0.98 * len(predictions)


def test_rules_override_model_without_a_shuffle(spark, model):
    urls = [
        ("https://ba.invalid/de",),
        ("https://ba.invalid/de",),
        ("https://ba.invalid/fi",),
        (None,),
    ]
    pages_df = with_clashing_columns(spark.createDataFrame(urls, "url string"))
    verdicts_df = model.judge(pages_df, [Rule("allow", "invalid", "/de")])
    assert [row["verdict"] for row in rows(verdicts_df)][:3] == [
        "allow",
        "allow",
        "block",
    ]
    assert_clashing_columns_preserved(rows(verdicts_df))
    assert "hashpartitioning" not in executed_plan(verdicts_df)


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, tmp_path):
    cases = {
        "https://WWW.Example.NET/en/A?x=/de/": (
            "www.example.net",
            "/en/A",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://m.example.com/de/1#top": (
            "m.example.com",
            "/de/1",
            "example.com/de/",
            "block",
        ),
        "http://É.org/fr/\n1": ("É.org", "/fr/\n1", "org/fr/", "allow"),
        "http://example.net?/": ("example.net", "", None, "allow"),
        "http://example.net:80/": ("example.net:80", "/", None, "allow"),
        "http://planet/http://a.net/": ("planet", "/http://a.net/", None, "allow"),
        f"http://{'a' * 100_000}.com/": (f"{'a' * 100_000}.com", "/", None, "allow"),
        "example.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    verdicts = collect_sorted(
        url_verdicts(
            spark, write_table(tmp_path, "pages", list(enumerate(cases)), PAGE_SCHEMA)
        ),
        "page_id",
    )
    assert [
        (row["host"], row["path"], row["rule"], row["verdict"]) for row in verdicts
    ] == list(cases.values())


def test_url_verdicts_blocks_unwanted_hosts_without_a_matching_rule(
    spark, large_sample
):
    unmatched_rows = rows(url_verdicts(spark, large_sample).filter("rule IS NULL"))
    assert {
        row["verdict"]
        for row in unmatched_rows
        if "casino" in row["host"] or "adult" in row["host"]
    } == {"block"}
    assert sum(row["verdict"] == "block" for row in unmatched_rows) < 0.1 * len(
        unmatched_rows
    )


def test_unseen_hosts_are_classified_by_words_not_hyphens(spark, large_sample):
    crawl_df = label_by_host_words(spark.read.parquet(f"{large_sample}/pages.parquet"))
    synthetic_df = generate_synthetic_urls(spark)
    is_held_out = F.crc32(extract_host(F.col("url"))) % 4 == 0
    fitted_model = UrlModel.fit(crawl_df, always=synthetic_df.filter(~is_held_out))
    confusion = Counter(
        (row["blocked"], row["verdict"])
        for row in rows(fitted_model.judge(synthetic_df.filter(is_held_out)))
    )
    assert (
        max(confusion[True, "allow"], confusion[False, "block"])
        < 0.03 * confusion[True, "block"]
    )

    benign_names = "my-books town-hall red-cross bike-repair st-marys wikipedia essex alphabet".split()
    urls = [
        (f"https://{name}.example.com/en/1", name not in benign_names)
        for name in (*benign_names, *UNWANTED_HOST_WORDS)
    ]
    predictions = rows(
        fitted_model.judge(spark.createDataFrame(urls, LABELED_URL_SCHEMA))
    )
    assert [
        row["url"]
        for row in predictions
        if (row["verdict"] == "block") != row["blocked"]
    ] == []


def test_lexical_features_match_reference_implementation(spark, model):
    def compute_reference_features(url: str) -> list[float]:
        _, host, path, query, _ = urlsplit(url)
        return [
            *map(len, (url, host, path, query)),
            *(
                len(list(filter(None, parts)))
                for parts in (host.split("."), path.split("/"))
            ),
            *(
                sum(map(str.isdigit, part)) / max(len(part), 1)
                for part in (url, host, path)
            ),
            *(
                -sum(
                    n / len(part) * math.log2(n / len(part))
                    for n in Counter(part).values()
                )
                for part in (url, host)
            ),
            *(len(parse_qsl(query)), host.count("-"), url.count("%") + url.count("@")),
        ]

    urls = [url for url, _ in generate_labeled_urls(3, 20)] + [
        "http://a-b.c9.org//x/1%20y?q=1&r=2#top",
        "https://me@host",
    ]
    url_parts_df = _with_url_parts(
        spark.createDataFrame([(url, 0) for url in urls], "url string, fold int")
    )
    for row in model._with_features(url_parts_df).collect():
        assert row["features"].toArray()[:14] == pytest.approx(
            compute_reference_features(row["url"])
        )


def test_empty_input_returns_no_verdicts(spark, tmp_path):
    assert url_verdicts(
        spark, write_table(tmp_path, "pages", [], PAGE_SCHEMA)
    ).isEmpty()
