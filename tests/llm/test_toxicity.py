import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from paperloom.llm.block_max import BlockMaxIndex, SparseEntries
from paperloom.llm.plans import toxicity_scores
from paperloom.llm.toxicity import TermSignificanceTest, ToxicityModel
from tests.comparing import executed_plan, rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_preserved,
    collect_sorted,
    edited,
    make_documents_df,
    generate_text,
    read_column,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def entries(matrix: np.ndarray) -> SparseEntries:
    return SparseEntries(*np.nonzero(matrix), matrix[matrix > 0])


@pytest.mark.parametrize("block_size", [1, 8, 1000])
def test_block_max_index_matches_dense_matrix_product(block_size):
    rng = np.random.default_rng(1)
    vectors, queries = (
        rng.integers(1, 4, (count, 30)) * (rng.random((count, 30)) < 0.1)
        for count in (400, 80)
    )
    hits = BlockMaxIndex(entries(vectors / 4), 30, block_size).nearest(
        entries(queries / 4), 5
    )
    expected = [
        (query_idx, vector_idx, scores[vector_idx])
        for query_idx, scores in enumerate(queries @ vectors.T / 16)
        for vector_idx in np.argsort(-scores, kind="stable")[:5]
        if scores[vector_idx]
    ]
    assert list(zip(*hits)) == expected


def test_block_max_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = BlockMaxIndex(entries(np.linspace(0.1, 1, 6400)[:, None]), 1, block_size=64)
    scored_blocks, original_scores = [], index._scores
    monkeypatch.setattr(
        index,
        "_scores",
        lambda cell, *args: scored_blocks.extend(cell) or original_scores(cell, *args),
    )
    assert index.nearest(entries(np.ones((1, 1))), 3).column.tolist() == [
        6399,
        6398,
        6397,
    ]
    assert len(scored_blocks) == 1


def test_evidence_is_exact_cosine_similarity_with_idf_from_all_documents(spark):
    rng = random.Random(1)
    texts = [generate_text(rng, 30, vocabulary=90) for _ in range(120)]
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(60)], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(
        make_documents_df(spark, texts),
        labels_df,
        neighbours=4,
        term_test=TermSignificanceTest(0, 0),
    )
    terms = sorted({word for text in texts[:60] for word in text.split()})
    counts = np.array([[text.split().count(term) for term in terms] for text in texts])
    vectors = (
        (counts > 0)
        * (1 + np.log(np.maximum(counts, 1)))
        * (1 + np.log(121 / (1 + (counts > 0).sum(axis=0))))
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    for row, cosines in zip(
        collect_sorted(model.score(make_documents_df(spark, texts))),
        vectors @ vectors[:60].T,
        strict=True,
    ):
        assert [neighbour["doc_id"] for neighbour in row["evidence"]] == np.argsort(
            -cosines
        )[:4].tolist()
        assert [
            neighbour["similarity"] for neighbour in row["evidence"]
        ] == pytest.approx(-np.sort(-cosines)[:4])


def test_held_out_predictions_are_accurate_and_calibrated(spark, large_sample):
    labels = dict(
        zip(
            *(read_column(large_sample, "labels", name) for name in ("doc_id", "toxic"))
        )
    )
    report = rows(toxicity_scores(spark, large_sample))
    held_out_ids = {
        row["doc_id"]
        for row in report
        if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    }
    assert all(row["held_out"] == (row["doc_id"] in held_out_ids) for row in report)
    assert all(row["predicted"] == (row["score"] >= 0.3) for row in report)
    assert not held_out_ids & {
        neighbour["doc_id"] for row in report for neighbour in row["evidence"]
    }

    score_label_pairs = [
        (row["score"], labels[row["doc_id"]])
        for row in report
        if row["held_out"] and row["doc_id"] in labels
    ]
    score, toxic = np.array(score_label_pairs).T
    assert toxic[score >= 0.3].mean() > 0.9 and (score[toxic == 1] >= 0.3).mean() > 0.9
    assert score.mean() == pytest.approx(toxic.mean(), abs=0.02)


def test_near_duplicates_of_toxic_text_do_not_make_its_terms_significant(spark):
    rng = random.Random(3)
    toxic_text = generate_text(rng, 300, vocabulary=10**6)
    texts = [edited(rng, toxic_text, 1) for _ in range(30)] + [
        generate_text(rng, 50) for _ in range(200)
    ]
    labels_df = spark.createDataFrame(
        [(doc_id, int(doc_id < 30)) for doc_id in range(len(texts))], LABEL_SCHEMA
    )
    [excerpt_row] = rows(
        ToxicityModel.fit(make_documents_df(spark, texts), labels_df).score(
            make_documents_df(spark, [toxic_text[:300]])
        )
    )
    assert excerpt_row["evidence"] == []


def test_long_examples_are_downsampled_to_fit_max_postings(spark):
    rng = random.Random(4)
    texts = [generate_text(rng, 200, vocabulary=10**5) for _ in range(100)]
    labels_df = spark.createDataFrame(
        [(doc_id, doc_id % 2) for doc_id in range(100)], LABEL_SCHEMA
    )
    model = ToxicityModel.fit(
        make_documents_df(spark, texts),
        labels_df,
        term_test=TermSignificanceTest(0, 0),
        max_postings=8_000,
    )
    sampled_ids = model.example_ids.tolist()
    assert (
        5 < len(sampled_ids) < 30
        and len(model.vocabulary.vectors(pa.array(texts).take(sampled_ids)).row)
        <= 8_000
    )
    nearest = [
        row["evidence"][0]
        for row in collect_sorted(
            model.score(
                make_documents_df(spark, [texts[doc_id] for doc_id in sampled_ids])
            )
        )
    ]
    assert [
        (neighbour["doc_id"], neighbour["similarity"]) for neighbour in nearest
    ] == [(doc_id, pytest.approx(1)) for doc_id in sampled_ids]


def test_handles_edge_case_texts_and_labels(spark):
    rng = random.Random(2)
    # "grak" is a placeholder for an insult.
    texts = [
        generate_text(rng, 20) + " grak" * (doc_id < 12) for doc_id in range(100)
    ] + EDGE_CASE_TEXTS
    labels = [(doc_id, int(doc_id < 12)) for doc_id in range(len(texts))] + [
        (0, 1),
        (None, 1),
        (50, None),
        (999, 1),
    ]
    model = ToxicityModel.fit(
        make_documents_df(spark, texts).union(make_documents_df(spark, texts)),
        spark.createDataFrame(labels, LABEL_SCHEMA),
    )
    input_df = with_clashing_columns(
        make_documents_df(
            spark, ["“GRAK”…", "fine " * 50_000 + "grak!", *EDGE_CASE_TEXTS]
        )
    )
    scored = collect_sorted(model.score(input_df))
    assert [row["score"] > 0.5 for row in scored] == [True, True] + [False] * len(
        EDGE_CASE_TEXTS
    )
    assert len({row["score"] for row in scored[2:]}) == 1
    assert_clashing_columns_preserved(scored)
    assert model.keep_below(input_df, 0.3).count() == len(EDGE_CASE_TEXTS)
    assert "Exchange" not in executed_plan(model.score(input_df))


@pytest.mark.parametrize(
    ("labelled", "is_toxic"),
    [([], False), ([(0, 0), (1, 0)], False), ([(0, 1), (1, 1)], True)],
)
def test_single_class_or_no_labels_gives_constant_prediction(spark, labelled, is_toxic):
    documents_df = make_documents_df(spark, ["a b", "c", None])
    model = ToxicityModel.fit(
        documents_df, spark.createDataFrame(labelled, LABEL_SCHEMA)
    )
    assert [row["score"] >= 0.3 for row in rows(model.score(documents_df))] == [
        is_toxic
    ] * 3


def test_empty_input_returns_no_scores(spark):
    empty_df = make_documents_df(spark, [])
    assert (
        ToxicityModel.fit(empty_df, spark.createDataFrame([(1, 1)], LABEL_SCHEMA))
        .score(empty_df)
        .isEmpty()
    )


def test_fit_learns_noisy_balanced_labels_and_rejects_random_labels(spark):
    rng = random.Random(5)
    # "grak" is a placeholder for an insult.
    insult_flags = [rng.random() < 0.45 for _ in range(2_000)]
    documents_df = make_documents_df(
        spark,
        [generate_text(rng, 40) + " grak" * has_insult for has_insult in insult_flags],
    )
    noisy_labels = [
        (doc_id, int(has_insult ^ (rng.random() < 0.05)))
        for doc_id, has_insult in enumerate(insult_flags)
    ]
    model = ToxicityModel.fit(
        documents_df, spark.createDataFrame(noisy_labels[:1_500], LABEL_SCHEMA)
    )
    retained_ids = {row["doc_id"] for row in rows(model.keep_below(documents_df, 0.3))}
    assert (
        np.mean(
            [
                (doc_id not in retained_ids) == toxic
                for doc_id, toxic in noisy_labels[1_500:]
            ]
        )
        > 0.9
    )
    with pytest.raises(ValueError, match="no term tells"):
        ToxicityModel.fit(
            documents_df,
            spark.createDataFrame(
                [(n, rng.randrange(2)) for n in range(1_500)], LABEL_SCHEMA
            ),
        )


def test_examples_sharing_only_a_footer_are_not_deduplicated(spark):
    rng = random.Random(6)
    footer = generate_text(rng, 30)
    documents_df = make_documents_df(
        spark, [f"{generate_text(rng, 30)} {footer}" for _ in range(500)]
    )
    labels_df = spark.createDataFrame(
        [(doc_id, 0) for doc_id in range(500)], LABEL_SCHEMA
    )
    assert (
        len(
            ToxicityModel.fit(
                documents_df, labels_df, term_test=TermSignificanceTest(0, 0)
            ).example_ids
        )
        == 500
    )


def test_text_without_toxic_neighbours_is_never_dropped(spark):
    documents_df = make_documents_df(spark, ["a b", "c", "", None])
    model = ToxicityModel.fit(
        documents_df, spark.createDataFrame([(0, 1), (1, 0)], LABEL_SCHEMA)
    )
    assert model.keep_below(documents_df, 0.3).count() == 4


def test_scores_with_selected_term_test_match_brute_force(spark):
    rng = random.Random(7)
    insults = ["grak", "zorp", "vex", "blug"]
    texts = [
        " ".join(
            [
                generate_text(rng, 20, 90),
                *rng.choices(insults, k=rng.choice([0, 0, 2, 9])),
            ]
        )
        for _ in range(400)
    ]
    toxic = np.array(
        [(len(text.split()) > 20) ^ (rng.random() < 0.05) for text in texts[:300]]
    )
    model = ToxicityModel.fit(
        make_documents_df(spark, texts),
        spark.createDataFrame(enumerate(map(int, toxic)), LABEL_SCHEMA),
    )

    counts = np.array(
        [
            [text.split().count(term) for term in set(" ".join(texts).split())]
            for text in texts
        ]
    )
    has_term = counts[:300] > 0
    counts = counts[
        :,
        model.term_test.passes(
            has_term[toxic].sum(axis=0), has_term.sum(axis=0), toxic.mean()
        ),
    ]
    vectors = (
        (counts > 0)
        * (1 + np.log(np.maximum(counts, 1)))
        * (1 + np.log(401 / (1 + (counts > 0).sum(axis=0))))
    )
    vectors /= np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)
    assert counts.shape[1] == len(insults)
    for row, cosines in zip(
        collect_sorted(model.score(make_documents_df(spark, texts))),
        vectors @ vectors[:300].T,
        strict=True,
    ):
        neighbour_ids = [neighbour["doc_id"] for neighbour in row["evidence"]]
        assert cosines[neighbour_ids] == pytest.approx(
            sorted(cosines[cosines > 0], reverse=True)[:15]
        )
        votes = [
            np.sum(cosines[neighbour_ids][toxic[neighbour_ids] == label] ** 2)
            for label in (True, False)
        ]
        assert row["score"] == pytest.approx(
            1 / (1 + np.exp(-model.calibration @ [1, *np.log1p(votes)]))
        )
