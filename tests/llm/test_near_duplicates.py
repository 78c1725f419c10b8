import random
import string
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from paperloom.llm.components import connected_components
from paperloom.llm.frames import with_totals
from paperloom.llm.minhash import ShingleSets, SimilarityConfig
from paperloom.llm.near_duplicates import (
    _prefix_filter_buckets,
    _filter_shared_keys,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from paperloom.llm.plans import near_duplicates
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

ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def components(num_nodes: int, edges) -> list[int]:
    labels = list(range(num_nodes))
    for edge in edges:
        min_label, max_label = sorted(labels[node] for node in edge)
        if min_label != max_label:
            labels = [min_label if label == max_label else label for label in labels]
    return labels


def brute_force_near_duplicates(
    texts: list[str | None], threshold_pct: int
) -> list[dict]:
    token_lists = [
        words(text and text.translate(ASCII_LOWERCASE_TABLE)) for text in texts
    ]
    shingle_sets = [
        {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}
        for tokens in token_lists
    ]
    inverted_index = defaultdict(list)
    for doc_id, shingles in enumerate(shingle_sets):
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(doc_ids, 2)
    }
    edges = [
        (a, b)
        for a, b in candidate_pairs
        if 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_pct * len(shingle_sets[a] | shingle_sets[b])
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingle_sets[doc_id]),
            "component_id": component_id,
            "kept": doc_id == component_id,
        }
        for doc_id, component_id in enumerate(components(len(texts), edges))
    ]


def test_report_matches_brute_force(spark, texts, corpus):
    expected = brute_force_near_duplicates(texts, 85)
    assert collect_sorted(near_duplicates(spark, corpus)) == expected
    assert sum(not row["kept"] for row in expected) > 50


@pytest.mark.parametrize(
    "tile_bytes",
    [30_000, 200_000, 10**8],
    ids=["regrouped", "split over tiles", "whole"],
)
def test_handles_large_clusters_outliers_chains_and_shared_passages(spark, tile_bytes):
    rng = random.Random(1)
    original = generate_text(rng, 200)
    passage = generate_text(rng, 80)
    chain = [generate_text(rng, 200)]
    for _ in range(40):
        chain.append(edited(rng, chain[-1], 3))
    texts = [edited(rng, original, rng.randint(0, 6)) for _ in range(250)] + chain
    texts += [f"{passage} {generate_text(rng, rng.randint(5, 30))}" for _ in range(150)]
    rng.shuffle(texts)
    expected = brute_force_near_duplicates(texts, 80)
    assert (
        collect_sorted(
            find_near_duplicate_groups(
                make_documents_df(spark, texts), tile_bytes=tile_bytes
            )
        )
        == expected
    )
    assert 50 < sum(row["kept"] for row in expected) < 300


def test_prefix_filter_keeps_pair_at_threshold_and_prunes_dissimilar_documents(spark):
    common = [f"a{i}" for i in range(104)]
    other = [f"b{i}" for i in range(104)]
    dissimilar = [
        common[:90] + [f"own{variant}-{i}" for i in range(14)] for variant in range(20)
    ]
    documents = make_documents_df(
        spark, [" ".join(tokens) for tokens in (common, other, other[:84], *dissimilar)]
    )
    buckets_df = _prefix_filter_buckets(
        documents.select("doc_id"), documents, SimilarityConfig(0.8)
    )
    members_df = (
        buckets_df.groupBy("bucket")
        .agg(F.sort_array(F.collect_set("doc_id")).alias("ids"))
        .select("ids")
        .distinct()
    )
    assert values(members_df.filter("size(ids) > 1"), "ids") == [[1, 2]]


@pytest.mark.parametrize("joined", [with_totals, _filter_shared_keys])
def test_skewed_bucket_is_spread_across_partitions_without_aqe(spark, joined):
    no_aqe_conf = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "30",
    }
    buckets_df = spark.range(6_000).selectExpr(
        "id AS doc_id", "if(id < 2000, 0, id - id % 2) AS bucket"
    )
    with session_settings(spark, no_aqe_conf):
        joined_df = joined(buckets_df, "bucket", F.min("doc_id").alias("first"))
        actual = rows(joined_df.withColumn("task", F.spark_partition_id()))
    assert sorted(row["doc_id"] for row in actual) == list(range(6_000))
    assert all(row["first"] == row["bucket"] for row in actual)
    assert max(Counter(row["task"] for row in actual).values()) < 600


def test_similarity_threshold_is_inclusive(spark):
    first = [f"a{i}" for i in range(104)]
    second = [f"b{i}" for i in range(104)]
    texts = [" ".join(tokens) for tokens in (first, first[:89], second, second[:88])]
    actual = collect_sorted(
        find_near_duplicate_groups(
            make_documents_df(spark, texts), SimilarityConfig(0.85)
        )
    )
    assert [(row["n_shingles"], row["component_id"]) for row in actual] == [
        (100, 0),
        (85, 0),
        (100, 2),
        (84, 3),
    ]


def test_signature_and_band_collision_rates_follow_jaccard_similarity():
    rng = random.Random(2)
    full_texts = [generate_text(rng, 104) for _ in range(500)]
    shingle_sets = ShingleSets(
        pa.array(full_texts + [" ".join(words(text)[:84]) for text in full_texts]), 5
    )
    signatures = shingle_sets.signatures(180)
    buckets = shingle_sets.buckets(30, 6)
    assert (signatures[:500] == signatures[500:]).mean() == pytest.approx(0.8, abs=0.01)
    shared_bands = (buckets[:500] == buckets[500:]).sum(axis=1)
    assert shared_bands.mean() == pytest.approx(30 * 0.8**6, rel=0.05)
    assert shared_bands.var() == pytest.approx(30 * 0.8**6 * (1 - 0.8**6), rel=0.2)


def test_drop_near_duplicates_handles_duplicate_rows_and_null_ids(spark):
    ids = [3, 3, 4, None, 5, 6, 7, 7]
    texts = ["a b", "a b", "A  B", "a b", None, None, "c", "d"]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(make_documents_df(spark, texts, ids))
    )
    assert values(deduplicated_df, "doc_id", "text") == [
        (3, "a b"),
        (5, None),
        (6, None),
        (7, "d"),
        (None, "a b"),
    ]
    assert_clashing_columns_preserved(rows(deduplicated_df))


def test_connected_components_on_long_paths_and_star_graphs(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(rng.sample(range(150), 150)),
        *pairwise(range(150, 250)),
        *[(n, 299) for n in range(250, 299)],
    ]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in 2 * edges], "node long, root long"
    )
    expected = [
        (node, root) for node, root in enumerate(components(300, edges)) if node != root
    ]
    assert sorted(map(tuple, connected_components(edges_df).collect())) == expected


def test_empty_input(spark, no_documents):
    assert near_duplicates(spark, no_documents).isEmpty()
