"""Tests for trained models, evaluated on holdout data."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from paperloom.jobs import training
from paperloom.models import linear
from paperloom.models.latent import LatentEmbedder
from paperloom.models.learned import JudgeCorrection, LearnedReranker, ToneScorer
from paperloom.plans import load_sql, learning
from paperloom.search.hybrid import HybridSearch
from paperloom.search.keywords import ChunkTable
from tests.comparing import assert_same_rows, rows, run_sql, values
from tests.datasets import make_df, read_rows, write_dataset

SCORED_PLANS = [
    (learning.learned_reranker, "relevance_examples", "score"),
    (learning.learned_judge, "judged_examples", "aligned_score"),
    (learning.learned_tone_scorer, "tone_examples", "score"),
]


def compute_pairwise_auc(positive_scores, negative_scores):
    negative_scores = np.sort(negative_scores)
    return (
        np.mean(
            np.searchsorted(negative_scores, positive_scores, "left")
            + np.searchsorted(negative_scores, positive_scores, "right")
        )
        / 2
        / len(negative_scores)
    )


def compute_holdout_auc(scored_df):
    holdout_rows = [
        row for row in rows(scored_df) if row["held_out"] and row["label"] is not None
    ]
    assert len(holdout_rows) >= 300 and all(
        0 <= row["score"] <= 1 for row in holdout_rows
    )
    auc = compute_pairwise_auc(
        *(
            [row["score"] for row in holdout_rows if row["label"] == label]
            for label in (1, 0)
        )
    )
    assert tuple(training.compute_ranking_metrics(scored_df).first()) == pytest.approx(
        (len(holdout_rows), auc)
    )
    return auc


def test_saved_reranker_meets_holdout_auc_and_reranks_hits(
    spark, large_sample, tmp_path
):
    path = str(tmp_path / "reranker.json")
    assert (
        compute_holdout_auc(
            learning.learned_reranker(spark, large_sample, model_path=path)
        )
        >= 0.7
    )
    chunks = [
        {"id": "partly", "text": "spark spark"},
        {"id": "wholly", "text": "spark index", "title": "Spark index"},
    ]
    search = HybridSearch(ChunkTable(make_df(spark, "indexed_chunks", chunks)), hits=1)
    questions = make_df(
        spark, "questions", [{"query_id": 1, "query_text": "the spark index"}]
    )
    assert values(
        search.reranked(questions, reranker=LearnedReranker.load(spark, path)), "id"
    ) == ["wholly"]


def test_saved_tone_scorer_meets_holdout_auc_and_classifies_answers(
    spark, large_sample, tmp_path
):
    path = str(tmp_path / "tone.json")
    assert (
        compute_holdout_auc(
            learning.learned_tone_scorer(spark, large_sample, model_path=path)
        )
        >= 0.75
    )
    # Both answers are synthetic test data.
    answers = make_df(
        spark,
        "answer string",
        [{"answer": "Obviously nonsense. Whatever."}, {"answer": "Thanks!"}],
    )
    predictions = answers.select(ToneScorer.load(spark, path).passes(F.col("answer")))
    assert [row[0] for row in predictions.collect()] == [False, True]


def test_judge_correction_reduces_holdout_rmse_against_human_scores(
    spark, large_sample
):
    aligned_df = learning.learned_judge(spark, large_sample)
    holdout_rows = [
        row for row in rows(aligned_df) if row["held_out"] and row["human_score"]
    ]

    def compute_rmse(score_col):
        return np.sqrt(
            np.mean(
                [(row[score_col] - row["human_score"]) ** 2 for row in holdout_rows]
            )
        )

    assert len(holdout_rows) >= 100 and all(
        1 <= row["aligned_score"] <= 5 for row in holdout_rows
    )
    assert compute_rmse("aligned_score") <= 0.9 * compute_rmse("judge_score")
    metrics = training.compute_correction_metrics(aligned_df).first()
    assert tuple(metrics) == pytest.approx(
        (len(holdout_rows), compute_rmse("judge_score"), compute_rmse("aligned_score"))
    )


@pytest.mark.parametrize("plan, examples, score", SCORED_PLANS)
def test_all_examples_are_scored_without_holdout_label_leakage(
    spark, sample, tmp_path, plan, examples, score
):
    tables = {
        name: read_rows(sample, name)
        for name in ("traces", "assessments", "indexed_chunks")
    }
    holdout_ids = {
        trace["trace_id"]
        for trace in tables["traces"]
        if trace["request_time"] >= learning.HOLDOUT_FROM
    }
    for rating in tables["assessments"]:
        if rating["trace_id"] in holdout_ids and (
            rating["source_type"] == "HUMAN" or rating["name"] == "polite_tone"
        ):
            flipped_values = (
                {1: 5, 2: 4, 4: 2, 5: 1}
                if rating["name"] == "escalation_quality"
                else {0: 1, 1: 0}
            )
            rating["value"] = flipped_values.get(rating["value"], rating["value"])
    scored_df = plan(spark, sample)
    flipped_df = plan(spark, write_dataset(tmp_path, **tables))

    assert_same_rows(rows(scored_df.drop(score)), run_sql(load_sql(examples), sample))
    assert_same_rows(
        *(rows(df.drop("label", "human_score")) for df in (scored_df, flipped_df))
    )


def test_models_handle_empty_and_tiny_training_sets(spark):
    schema = """query_text string, text string, title string, summary string, answer string,
        label int, judge_score int, human_score int"""
    empty_df = make_df(spark, schema, [])
    one_row_df = make_df(
        spark, schema, [{"label": 1, "judge_score": 4, "human_score": 2}]
    )
    two_row_df = one_row_df.union(
        make_df(spark, schema, [{"label": 0, "judge_score": 4, "human_score": 3}])
    )
    for examples, expected in [
        (empty_df, (0.5, 0.5, 4)),
        (one_row_df, (2 / 3, 2 / 3, 2)),
        (two_row_df, (0.5, 0.5, 2.5)),
    ]:
        scores = one_row_df.select(
            LearnedReranker.fit(examples)(F.col("query_text")),
            ToneScorer.fit(examples)(F.col("answer")),
            JudgeCorrection.fit(examples)(F.col("judge_score"), F.col("answer")),
        )
        assert tuple(scores.first()) == pytest.approx(expected)


def test_learned_embeddings_have_higher_similarity_within_paper(spark, large_sample):
    chunks_by_id = {
        chunk["id"]: chunk for chunk in read_rows(large_sample, "indexed_chunks")
    }
    embedded_rows = sorted(
        rows(learning.learned_embeddings(spark, large_sample)),
        key=lambda row: row["id"],
    )
    vectors = np.array([row["embedding"] for row in embedded_rows])
    norms = np.linalg.norm(vectors, axis=1)
    has_terms = np.array([row["has_terms"] for row in embedded_rows])
    assert vectors.shape == (len(chunks_by_id), 64) and not norms[~has_terms].any()
    np.testing.assert_allclose(norms[norms > 0], 1, atol=1e-5)
    text_vector_pairs = {
        (chunks_by_id[row["id"]]["text"].lower(), tuple(row["embedding"]))
        for row in embedded_rows
    }
    assert len(text_vector_pairs) == len({text for text, _ in text_vector_pairs})

    paper_codes = np.unique(
        [chunks_by_id[row["id"]]["paper_id"] for row in embedded_rows],
        return_inverse=True,
    )[1]
    left, right = np.random.default_rng(0).integers(
        len(paper_codes), size=(2, 5_000_000)
    )
    positive_pairs = np.flatnonzero(
        (paper_codes[left] == paper_codes[right]) & (left != right)
    )
    negative_pairs = np.flatnonzero(paper_codes[left] != paper_codes[right])
    similarities = [
        (vectors[left[pairs]] * vectors[right[pairs]]).sum(axis=1)
        for pairs in (positive_pairs, negative_pairs[: len(positive_pairs)])
    ]
    assert compute_pairwise_auc(*similarities) >= 0.75


@pytest.mark.parametrize(
    "corpus, lengths", [(["a b", "A c", "", "b"], [1, 0, 0]), (["?"], [0, 0, 0])]
)
def test_saved_embedder_fitted_on_tiny_corpus_embeds_unseen_texts(
    spark, tmp_path, corpus, lengths
):
    fitted = LatentEmbedder.fit(
        make_df(spark, "text string", [{"text": text} for text in corpus])
    )
    fitted.save(spark, str(tmp_path / "model"))
    loaded = LatentEmbedder.load(spark, str(tmp_path / "model"))
    texts_df = make_df(
        spark, "text string", [{"text": text} for text in ("B, unseen", "unseen", None)]
    )
    vectors = np.array(
        [row[0] for row in texts_df.select(loaded.embed(F.col("text"))).collect()]
    )
    assert loaded.name == fitted.name and vectors.shape == (3, 64)
    np.testing.assert_allclose(np.linalg.norm(vectors, axis=1), lengths, atol=1e-5)


def test_large_vocabulary_produces_no_zero_vectors(spark):
    text_expr = "concat_ws(' ', transform(sequence(0, 9), n -> concat('w', id % 7000 * 10 + n))) AS text"
    chunks = (
        spark.range(14_000).selectExpr(text_expr).union(spark.sql("SELECT 'unique'"))
    )
    vectors = chunks.select(
        LatentEmbedder.fit(chunks).embed(F.col("text")).alias("vector")
    )
    assert vectors.filter("forall(vector, x -> x = 0)").isEmpty()


def test_tone_scorer_learns_hundreds_of_predictive_terms(spark):
    examples = spark.range(600 * 20).selectExpr(
        "concat('word', id % 600) AS answer", "int(id % 2) AS label"
    )
    scored_df = examples.distinct().withColumn(
        "score", ToneScorer.fit(examples)(F.col("answer"))
    )
    assert (
        scored_df.filter("abs(score - label) < 0.3").count() >= 596
    )  # Allow hash collisions for two pairs of words


def test_semantic_search_agrees_with_hosted_embeddings(spark, large_sample):
    """Use the hosted embeddings, which are excluded from training, as ground truth for topical relevance."""
    chunk_vectors_by_id = {
        chunk["id"]: chunk["embedding"] or []
        for chunk in read_rows(large_sample, "indexed_chunks")
    }
    query_vectors_by_id = {
        question["query_id"]: question["query_vector"] or []
        for question in read_rows(large_sample, "questions")
    }
    pairs = [
        (query_vectors_by_id[hit["query_id"]], chunk_vectors_by_id[hit["id"]])
        for hit in rows(learning.semantic_search(spark, large_sample))
    ]
    query_vectors, hit_vectors = np.array(
        [pair for pair in pairs if len(pair[0]) == len(pair[1]) == 64]
    ).swapaxes(0, 1)
    similarities = query_vectors @ hit_vectors.T
    assert (
        len(hit_vectors) > 400
        and compute_pairwise_auc(similarities.diagonal(), similarities.ravel()) >= 0.85
    )


def test_prompt_tuning_scores_candidates_on_all_rated_traces_and_selects_best(
    spark, large_sample
):
    trials = rows(
        learning.judge_prompt_tuning(spark, large_sample).orderBy(
            "generation", "candidate"
        )
    )
    rated_traces = run_sql(
        """SELECT DISTINCT trace_id FROM traces JOIN assessments USING (trace_id)
        WHERE outputs[1].text NOT NULL AND name = 'escalation_quality'
          AND source_type = 'HUMAN' AND value BETWEEN 1 AND 5""",
        large_sample,
    )
    [best_trial] = [trial for trial in trials if trial["chosen"]]
    assert {trial["examples"] for trial in trials} == {len(rated_traces)}
    assert (
        best_trial["rmse"] == min(trial["rmse"] for trial in trials) < trials[0]["rmse"]
    )
    assert best_trial["held_out_rmse"] < trials[0]["held_out_rmse"]


def test_fit_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(linear, "_MAX_ITERATIONS", 2)
    examples = spark.range(100).selectExpr(
        "double(id) AS size", "int(id + id % 7 * 9 > 70) AS target"
    )
    with pytest.raises(RuntimeError, match="not settled"):
        linear.fit_linear(examples, ["size"], logistic=True)
