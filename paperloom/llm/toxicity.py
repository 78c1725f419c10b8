"""Toxicity scoring by k-nearest-neighbour voting over labelled examples, using exact TF-IDF cosine similarity.

Toxicity usually depends on a few words, so neighbours computed over all terms would only share language and topic.
The vectors are therefore restricted to terms significantly associated with the toxic label, with no fixed feature
count (Yang and Pedersen 1997). The right significance threshold depends on label noise, so it is selected by
leave-one-out cross-validation. Inverse document frequencies are computed over the whole corpus.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from paperloom.llm.arrays import (
    lengths_to_offsets,
    slice_by_bytes,
    segment_ids,
    rebatch_texts,
)
from paperloom.llm.block_max import BlockMaxIndex, SparseEntries
from paperloom.llm.frames import (
    packed,
    configure_text_batches,
    sample_by_hash,
    unpack_columns,
)
from paperloom.llm.logistic import fit_logistic, sigmoid
from paperloom.llm.minhash import SimilarityConfig, shingle_hashes, minhash_sketch
from paperloom.llm.words import TokenizedBatch, hash_spans
from paperloom.matrices import to_list_array, to_matrix
from paperloom.operators.joins import salted_lookup
from paperloom.session import materialize

log = logging.getLogger(__name__)

# With at least this many examples per class, finding no signal indicates that the labels do not match the texts.
MIN_EXAMPLES = 100

_ASCII_SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\pL\pM\pN]"
_STEM_BYTES = 5
_NEAR_DUPLICATE_SIMILARITY = SimilarityConfig(
    threshold=0.7, band_rows=2, miss_chance=0.005
)
_TERM_COUNT_BATCH_BYTES = 1 << 21
_EVIDENCE_SCHEMA = "array<struct<doc_id: long, similarity: double, toxic: boolean>>"


@dataclass(frozen=True)
class TermSignificanceTest:
    """Feature selection test for terms that significantly raise the odds of toxicity by at least ``min_odds_ratio``.

    A passing association has a probability below exp(-``min_surprise``) of arising by chance. With both thresholds
    at 0, every term passes.
    """

    min_odds_ratio: float
    min_surprise: float

    def passes(
        self, toxic_freq: np.ndarray, doc_freq: np.ndarray, base_rate: float
    ) -> np.ndarray:
        log_likelihood_ratio = np.zeros(len(doc_freq))
        for observed, expected in (
            (toxic_freq, doc_freq * base_rate),
            (doc_freq - toxic_freq, doc_freq * (1 - base_rate)),
        ):
            log_likelihood_ratio += observed * np.log(
                np.maximum(observed, 1) / np.maximum(expected, 1e-12)
            )
        meets_odds_ratio = toxic_freq * (
            1 - base_rate
        ) >= self.min_odds_ratio * base_rate * (doc_freq - toxic_freq)
        return meets_odds_ratio & (
            np.maximum(log_likelihood_ratio, 0) >= self.min_surprise
        )

    def passes_without(
        self, toxic_freq: np.ndarray, doc_freq: np.ndarray, base_rate: float
    ) -> np.ndarray:
        """Evaluate ``passes`` with one example containing the term held out: a clean one in row 0, a toxic one in row 1."""
        return np.stack(
            [
                self.passes(toxic_freq - label, doc_freq - 1, base_rate)
                for label in (0, 1)
            ]
        )


# Candidate tests for model selection, strictest first.
TERM_TESTS = tuple(
    TermSignificanceTest(2.0**power, surprise)
    for power in range(7, 0, -1)
    for surprise in (16.0, 12.0, 8.0, 5.0)
)


@dataclass(frozen=True)
class Vocabulary:
    """Term hashes in ascending order, with their inverse document frequencies."""

    terms: np.ndarray
    idf: np.ndarray

    def vectors(self, texts: pa.Array) -> SparseEntries:
        """Return an L2-normalised TF-IDF vector for each text, using the weight (1 + ln tf) * idf."""
        row, term, count = _count_terms(texts, self.terms)
        column = np.searchsorted(self.terms, term)
        return SparseEntries(
            row, column, (1 + np.log(count)) * self.idf[column]
        ).unit_rows()


@dataclass(frozen=True)
class ToxicityModel:
    """An index of labelled examples, with a logistic calibration that maps their votes to a probability."""

    vocabulary: Vocabulary
    index: BlockMaxIndex
    example_ids: np.ndarray
    is_toxic: np.ndarray
    neighbours: int
    term_test: TermSignificanceTest
    calibration: np.ndarray

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        max_examples: int = 50_000,
        neighbours: int = 15,
        term_test: TermSignificanceTest | None = None,
        max_postings: int = 2_000_000,
    ) -> ToxicityModel:
        """Fit the model on at most ``max_examples`` distinct labelled texts, sampled by hash.

        ``labels`` needs ``doc_id`` and ``toxic`` (0 or 1); rows with a null are ignored. Exact duplicates count as
        one example, which is toxic if at least half of their labels are. Near-duplicates with the same label and a
        verified Jaccard similarity of at least 0.7 are reduced to one representative. With no examples, such as from
        empty tables, every score is 0.

        If ``term_test`` is not given, the best of ``TERM_TESTS`` on these examples is selected. If none separates
        toxic from clean texts, all texts get the same score; with at least ``MIN_EXAMPLES`` per class, a ValueError
        is raised instead.

        Examples are downsampled if their index would exceed ``max_postings``. They are never truncated, and regardless
        of their length, the model broadcast to each executor stays under 100 bytes per allowed posting.
        """
        configure_text_batches(documents.sparkSession)
        texts = documents.select(
            F.col("doc_id").cast("long"), F.make_valid_utf8("text").alias("text")
        )
        examples = _drop_near_duplicates(
            materialize(_sample_examples(texts, labels, max_examples))
        )
        tests = [term_test] if term_test else TERM_TESTS
        examples, base_rate, term_test, (terms, toxic_freq, doc_freq) = (
            _sample_to_postings_limit(examples, tests, max_postings)
        )
        vocabulary = Vocabulary(terms, _compute_idf(texts, terms))
        model = cls(
            vocabulary,
            *_build_index(examples, vocabulary),
            neighbours,
            term_test,
            np.array([-np.inf, 0, 0]),
        )
        # Avoid label leakage: score each example without its own vote or the terms that pass only because of it.
        votes, is_toxic = model._votes_of_the_others(
            examples, term_test.passes_without(toxic_freq, doc_freq, base_rate)
        )
        return (
            replace(model, calibration=fit_logistic(votes, is_toxic))
            if len(votes)
            else model
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add ``score``, the probability that ``text`` is toxic, and ``evidence``, the voting examples, nearest first.

        The score depends only on the text. A text with no predictive terms, including a null or empty one, has no
        evidence and scores the toxic rate among such examples. No shuffle is needed; empty input gives an empty result.
        """
        scored_df = packed(documents, judged=self._judgement(documents.sparkSession))
        return unpack_columns(scored_df.select("row", "judged.*"), "score", "evidence")

    def keep_below(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Return the rows, unchanged, that score below ``threshold`` or have no toxic example in their evidence."""

        def should_keep(prediction: Column) -> Column:
            return (prediction["score"] < threshold) | ~F.array_contains(
                prediction["evidence"]["toxic"], True
            )

        return documents.filter(should_keep(self._judgement(documents.sparkSession)))

    def _judgement(self, spark: SparkSession) -> Column:
        configure_text_batches(spark)
        model_bc = spark.sparkContext.broadcast(self)

        @F.arrow_udf(f"score double, evidence {_EVIDENCE_SCHEMA}")
        def predict_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return map(
                model_bc.value._judge, rebatch_texts(batches, _TERM_COUNT_BATCH_BYTES)
            )

        return predict_udf(F.make_valid_utf8("text"))

    def _judge(self, texts: pa.Array) -> pa.StructArray:
        nearest = self.index.nearest(self.vocabulary.vectors(texts), self.neighbours)
        scores = sigmoid(
            (self._votes(nearest, len(texts)) * self.calibration).sum(axis=1)
        )
        evidence = pa.StructArray.from_arrays(
            [
                self.example_ids[nearest.column],
                nearest.value,
                self.is_toxic[nearest.column],
            ],
            ["doc_id", "similarity", "toxic"],
        )
        offsets = lengths_to_offsets(
            np.bincount(nearest.row, minlength=len(texts))
        ).astype(np.int32)
        return pa.StructArray.from_arrays(
            [scores, pa.ListArray.from_arrays(offsets, evidence)], ["score", "evidence"]
        )

    def _votes(self, nearest: SparseEntries, n_texts: int) -> np.ndarray:
        """Return each text's features: an intercept and log1p of the toxic and clean votes, weighted by squared cosine."""
        is_toxic = self.is_toxic[nearest.column]
        class_votes = [
            np.bincount(nearest.row, nearest.value**2 * mask, n_texts)
            for mask in (is_toxic, ~is_toxic)
        ]
        return np.column_stack([np.ones(n_texts), *np.log1p(class_votes)])

    def _votes_of_the_others(
        self, examples: DataFrame, leave_one_out_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        model_bc = examples.sparkSession.sparkContext.broadcast(self)

        def compute_votes(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = model_bc.value
            for ids, texts, is_toxic in _iter_example_batches(batches):
                vectors = model.vocabulary.vectors(texts)
                vectors = vectors.take(
                    leave_one_out_mask[
                        is_toxic[vectors.row].astype(int), vectors.column
                    ]
                )
                nearest = model.index.nearest(vectors.unit_rows(), model.neighbours + 1)
                nearest = nearest.take(
                    model.example_ids[nearest.column] != ids[nearest.row]
                )
                nearest = nearest.take(nearest.places() < model.neighbours)
                yield pa.record_batch(
                    {
                        "votes": to_list_array(model._votes(nearest, len(ids))),
                        "toxic": is_toxic,
                    }
                )

        votes_table = examples.mapInArrow(
            compute_votes, "votes array<double>, toxic boolean"
        ).toArrow()
        votes = to_matrix(votes_table["votes"])
        is_toxic = votes_table["toxic"].to_numpy()
        order = np.lexsort((*votes.T, is_toxic))
        return votes[order], is_toxic[order]


def _count_terms(
    texts: pa.Array, allowed_terms: np.ndarray | None = None
) -> SparseEntries:
    """Return each text's term frequencies by term hash. Terms are lowercased words plus the stems of longer words."""
    normalised = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
    )
    words = TokenizedBatch(normalised, _ASCII_SEPARATORS)
    row = segment_ids(words.counts)
    is_long = words.ends - words.starts > _STEM_BYTES
    stems = hash_spans(
        words.data, words.starts[is_long], words.starts[is_long] + _STEM_BYTES
    )
    row = np.concatenate([row, row[is_long]])
    term = np.concatenate([words.hashes(), ~stems]).view(np.int64)
    if allowed_terms is not None:
        is_allowed = pc.is_in(term, pa.array(allowed_terms)).to_numpy(
            zero_copy_only=False
        )
        row, term = row[is_allowed], term[is_allowed]
    terms, term_idx = np.unique(term, return_inverse=True)
    pairs, counts = np.unique(row << 32 | term_idx, return_counts=True)
    return SparseEntries(pairs >> 32, terms[pairs & 0xFFFFFFFF], counts)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    hashed_df = texts.withColumn("draw", F.xxhash64("text"))
    valid_labels_df = labels.select("doc_id", F.col("toxic").cast("int")).dropna()
    labelled_df = materialize(hashed_df.drop("text").join(valid_labels_df, "doc_id"))
    by_text_hash = sample_by_hash(labelled_df, F.col("draw"), 2 * max_examples).groupBy(
        "draw"
    )
    sample_df = by_text_hash.agg(
        F.min("doc_id").alias("doc_id"), (F.avg("toxic") >= 0.5).alias("toxic")
    )
    sample_df = materialize(sample_df.orderBy("draw").limit(max_examples))
    return hashed_df.join(F.broadcast(sample_df), ["doc_id", "draw"]).distinct()


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Drop near-duplicates of an earlier example with the same label, whose rare words would otherwise seem predictive.

    Shared LSH bands only identify the most likely original. Each pair is then verified on its full shingle sets.
    """
    buckets = minhash_sketch(F.col("text"), _NEAR_DUPLICATE_SIMILARITY)["buckets"]
    buckets_df = examples.select("draw", "toxic", F.explode(buckets).alias("bucket"))
    min_hash_in_bucket = F.min("draw").over(Window.partitionBy("bucket", "toxic"))
    band_counts_df = (
        buckets_df.withColumn("first", min_hash_in_bucket)
        .filter(F.col("first") < F.col("draw"))
        .groupBy("draw", "first")
        .count()
    )
    # Safe to broadcast: there is at most one pair per example, and the number of examples is bounded.
    pairs_df = materialize(
        band_counts_df.groupBy("draw").agg(
            F.max_by("first", F.struct("count", "first")).alias("first")
        )
    )
    originals_df = examples.select(
        F.col("draw").alias("first"), F.col("text").alias("original")
    )
    originals_df = originals_df.join(
        F.broadcast(pairs_df.select("first")), "first", "left_semi"
    )
    candidates_df = examples.join(F.broadcast(pairs_df), "draw")
    joined_df = salted_lookup(
        candidates_df,
        originals_df,
        pairs_df.groupBy("first").count(),
        F.col("draw"),
        "inner",
    )
    shingles, original_shingles = (
        shingle_hashes(F.col(name), _NEAR_DUPLICATE_SIMILARITY)
        for name in ("text", "original")
    )
    is_duplicate = F.size(
        F.array_intersect(shingles, original_shingles)
    ) >= _NEAR_DUPLICATE_SIMILARITY.threshold * F.size(
        F.array_union(shingles, original_shingles)
    )
    duplicates_df = (
        materialize(joined_df.select("draw", is_duplicate.alias("is_copy")))
        .filter("is_copy")
        .select("draw")
    )
    return examples.join(F.broadcast(duplicates_df), "draw", "left_anti")


def _iter_example_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, pa.Array, np.ndarray]]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["text"], _TERM_COUNT_BATCH_BYTES):
            sub_batch = batch[chunk]
            yield sub_batch["doc_id"].to_numpy(), sub_batch["text"], sub_batch[
                "toxic"
            ].to_numpy(zero_copy_only=False)


def _sample_to_postings_limit(
    examples: DataFrame, tests: Sequence[TermSignificanceTest], max_postings: int
) -> tuple[DataFrame, float, TermSignificanceTest, np.ndarray]:
    """Downsample the examples, if needed, until their index fits within ``max_postings``.

    Returns the sample, its toxic base rate, the best test, and the terms that pass it with their counts.
    """
    downsample_factor = 1
    while True:
        sample_df = examples.filter(F.pmod("draw", F.lit(downsample_factor)) == 0)
        class_counts = np.array(
            sample_df.agg(F.count_if(~F.col("toxic")), F.count_if("toxic")).first()
        )
        base_rate = class_counts[1] / max(class_counts.sum(), 1)
        candidate_terms_df = materialize(
            _find_predictive_terms(sample_df, tests, base_rate)
        )
        if (n_postings := candidate_terms_df.count()) <= max_postings:
            term_stats = np.stack(
                [
                    column.to_numpy()
                    for column in candidate_terms_df.toArrow().sort_by("term")
                ]
            )
            test = (
                tests[0]
                if len(tests) == 1 or 0 in class_counts
                else _select_best_test(sample_df, tests, term_stats, class_counts)
            )
            term_stats = term_stats[:, test.passes(*term_stats[1:], base_rate)]
            if (n_postings := term_stats[2].sum()) <= max_postings:
                return sample_df, base_rate, test, term_stats
        downsample_factor *= math.ceil(n_postings / max_postings)


def _select_best_test(
    examples: DataFrame,
    tests: Sequence[TermSignificanceTest],
    term_stats: np.ndarray,
    class_counts: np.ndarray,
) -> TermSignificanceTest:
    """Return the test for which containing a passing term best predicts an example's label under leave-one-out."""
    terms = term_stats[0]
    base_rate = class_counts[1] / class_counts.sum()
    bits = 1 << np.arange(len(tests))
    pass_bitmasks = sum(
        test.passes_without(*term_stats[1:], base_rate) * bit
        for test, bit in zip(tests, bits)
    )
    lookup_bc = examples.sparkSession.sparkContext.broadcast((terms, pass_bitmasks))

    def flag_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, pass_bitmasks = lookup_bc.value
        for _, texts, is_toxic in _iter_example_batches(batches):
            (row, term, _), flags = _count_terms(texts, terms), np.zeros(
                len(texts), np.int64
            )
            np.bitwise_or.at(
                flags,
                row,
                pass_bitmasks[is_toxic[row].astype(int), np.searchsorted(terms, term)],
            )
            yield pa.record_batch({"toxic": is_toxic, "flags": flags})

    flagged_counts = np.zeros((len(tests), 2))
    flags_df = examples.mapInArrow(flag_examples, "toxic boolean, flags long")
    for is_toxic, flags, count in flags_df.groupBy("toxic", "flags").count().collect():
        flagged_counts[flags & bits > 0, int(is_toxic)] += count
    gains = (
        _log_likelihood(flagged_counts)
        + _log_likelihood(class_counts - flagged_counts)
        - _log_likelihood(class_counts)
    )
    gains[flagged_counts[:, 1] <= base_rate * flagged_counts.sum(axis=1)] = 0
    # Correct for multiple comparisons: the best of n tests gains about log(n) by chance.
    if gains.max() < 2 * math.log(len(tests)):
        message = f"no term tells the {class_counts[1]} toxic examples from the {class_counts[0]} clean ones"
        if class_counts.min() >= MIN_EXAMPLES:
            raise ValueError(message)
        log.warning(message)
    return tests[gains.argmax()]


def _log_likelihood(class_counts: np.ndarray) -> np.ndarray:
    """Return the log-likelihood of the clean and toxic counts under their empirical rates."""
    return np.sum(
        class_counts
        * np.log(
            np.maximum(class_counts, 1)
            / np.maximum(class_counts.sum(-1, keepdims=True), 1)
        ),
        axis=-1,
    )


def _find_predictive_terms(
    examples: DataFrame, tests: Sequence[TermSignificanceTest], base_rate: float
) -> DataFrame:
    """Return the terms that may pass a test, with their document frequencies among toxic examples and all examples."""
    loosest_test = TermSignificanceTest(
        min(test.min_odds_ratio for test in tests),
        min(test.min_surprise for test in tests),
    )

    def count_doc_freq(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts, is_toxic in _iter_example_batches(batches):
            row, term, _ = _count_terms(texts)
            terms, term_idx, doc_freq = np.unique(
                term, return_inverse=True, return_counts=True
            )
            toxic_freq = np.bincount(term_idx[is_toxic[row]], minlength=len(terms))
            yield pa.record_batch(
                {"term": terms, "toxic": toxic_freq, "holders": doc_freq}
            )

    @F.arrow_udf("boolean")
    def is_candidate_udf(toxic_freq: pa.Array, doc_freq: pa.Array) -> pa.Array:
        # Also keep terms that pass only when a clean example is held out, since they count against a test.
        toxic_freq = toxic_freq.to_numpy()
        doc_freq = doc_freq.to_numpy()
        return pa.array(
            loosest_test.passes(
                toxic_freq, np.maximum(doc_freq - 1, toxic_freq), base_rate
            )
        )

    partial_counts_df = examples.mapInArrow(
        count_doc_freq, "term long, toxic long, holders long"
    )
    totals_df = partial_counts_df.groupBy("term").agg(
        F.sum("toxic").alias("toxic"), F.sum("holders").alias("holders")
    )
    return totals_df.filter(is_candidate_udf("toxic", "holders"))


def _compute_idf(texts: DataFrame, terms: np.ndarray) -> np.ndarray:
    def count_doc_freq(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text_batch in rebatch_texts(batch["text"] for batch in batches):
            batch_terms, doc_freq = np.unique(
                _count_terms(text_batch, terms).column, return_counts=True
            )
            yield pa.record_batch({"term": batch_terms, "holders": doc_freq})

    partial_counts_df = texts.select("text").mapInArrow(
        count_doc_freq, "term long, holders long"
    )
    totals = (
        partial_counts_df.groupBy("term")
        .agg(F.sum("holders").alias("holders"))
        .toArrow()
        .sort_by("term")
    )
    return 1 + np.log((1 + texts.count()) / (1 + totals["holders"].to_numpy()))


def _build_index(
    examples: DataFrame, vocabulary: Vocabulary
) -> tuple[BlockMaxIndex, np.ndarray, np.ndarray]:
    """Build a block-max index of the example vectors and return it with the example ids and labels."""

    @F.arrow_udf("terms array<long>, weights array<double>")
    def tfidf_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in rebatch_texts(batches):
            row, *entries = vocabulary.vectors(texts)
            offsets = lengths_to_offsets(np.bincount(row, minlength=len(texts))).astype(
                np.int32
            )
            list_arrays = [
                pa.ListArray.from_arrays(offsets, values) for values in entries
            ]
            yield pa.StructArray.from_arrays(list_arrays, ["terms", "weights"])

    vectors_df = examples.withColumn("vector", tfidf_udf("text")).select(
        "doc_id", "draw", "toxic", "vector.*"
    )
    # Cluster examples by their highest-weighted term to keep the per-block upper bounds tight.
    top_term = F.array_max(F.arrays_zip("weights", "terms"))["terms"]
    table = vectors_df.withColumn("strongest", top_term).toArrow().drop_null()
    table = table.sort_by([("strongest", "ascending"), ("draw", "ascending")])
    rows = segment_ids(pc.list_value_length(table["terms"]).to_numpy())
    entries = SparseEntries(
        rows,
        *[pc.list_flatten(table[name]).to_numpy() for name in ("terms", "weights")],
    )
    return (
        BlockMaxIndex(entries, len(vocabulary.terms)),
        table["doc_id"].to_numpy(),
        table["toxic"].to_numpy(),
    )
