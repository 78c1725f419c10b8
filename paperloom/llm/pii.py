"""PII detection and redaction using only built-in Spark functions.

Strict patterns with checksum validation find high-confidence matches. Loose patterns generate overlapping candidates,
which boosted trees score on format and context features and a calibrated per-kind threshold accepts or rejects. Rows
are processed independently, so there is no shuffle, duplicate rows get identical results, and empty input produces
empty output.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.arrays import let
from paperloom.llm.boosting import BoostedTrees
from paperloom.llm.frames import sample_by_hash
from paperloom.llm.logistic import fit_logistic, sigmoid
from paperloom.llm.pii_patterns import (
    HIGH_CONFIDENCE_PATTERNS,
    KINDS,
    CANDIDATE_PATTERNS,
    PiiPattern,
    extract_features,
)
from paperloom.llm.spans import find_matches, redacted, drop_contained_spans
from paperloom.session import materialize

_CONTEXT_CHARS = 32
_NUM_FOLDS = 4
# Minimum intersection over union with a ground-truth span of the same kind for a candidate to be labelled positive.
_MIN_OVERLAP = 0.8


@dataclass(frozen=True)
class PiiModel:
    """Boosted trees with Platt scaling parameters and a probability threshold for each of ``KINDS``."""

    trees: BoostedTrees
    intercept: float
    slope: float
    thresholds: tuple[float, ...]

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_candidates: int = 50_000,
        miss_cost: float = 1.0,
        trees: int = 60,
        depth: int = 5,
    ) -> PiiModel:
        """Train on ``text`` and all its ground-truth ``spans`` (``kind, start, end``), ignoring rows with a null.

        At most ``max_candidates`` candidates are sampled by hash. Candidates from a quarter of the texts are held out
        to calibrate the scores and select the lowest-cost threshold for each kind, where a false negative costs
        ``miss_cost`` times as much as a false positive. Raises ValueError unless both splits contain positive and
        negative candidates.
        """
        rows = _sample_labelled_candidates(labelled, max_candidates).collect()
        if len({(row["held_out"], row["is_right"]) for row in rows}) < 4:
            raise ValueError(
                "the labelled texts give too few right and wrong candidates to learn from"
            )
        features, kinds, labels, held_out = map(np.array, zip(*rows))
        ensemble = BoostedTrees.fit(
            features[~held_out], labels[~held_out], trees, depth
        )

        kinds, labels, scores = (
            kinds[held_out],
            labels[held_out],
            ensemble.predict(features[held_out]),
        )
        intercept, slope = fit_logistic(
            np.column_stack([np.ones(len(scores)), scores]), labels
        ).tolist()
        probabilities = sigmoid(intercept + slope * scores)
        kind_masks = [kinds == kind for kind in range(len(KINDS))]
        thresholds = [
            _select_min_cost_threshold(probabilities[mask], labels[mask], miss_cost)
            for mask in kind_masks
        ]
        return cls(ensemble, intercept, slope, tuple(thresholds))

    def candidates(self, text: Column) -> Column:
        """Return all candidates in a text with their ``start``, ``end``, ``kind`` index and probability (``chance``)."""

        def score_candidate(candidate: Column) -> Column:
            log_odds = self.intercept + self.slope * self.trees.log_odds(
                extract_features(candidate)
            )
            return candidate.withField("chance", 1 / (1 + F.exp(-log_odds))).dropFields(
                "text", "before", "after"
            )

        return F.transform(
            _find_matches(text, CANDIDATE_PATTERNS, _CONTEXT_CHARS), score_candidate
        )

    def spans(self, text: Column) -> Column:
        """Return the PII spans in a text as an array of ``kind, start, end, chance``, by start and then ``KINDS`` order.

        Offsets are zero-based code point positions with an exclusive end. High-confidence spans have a null
        ``chance``; within each kind they are leftmost, non-overlapping matches. Candidates contained in another span
        are dropped, and among candidates with identical offsets the most probable is kept. A null or empty text has
        no spans.
        """

        def with_sort_keys(span: Column, probability: Column) -> Column:
            sort_keys = {
                "start": span["start"],
                "is_learned": probability.isNotNull(),
                "short": -span["end"],
                "doubt": -probability,
            }
            return _record(
                **sort_keys, kind=span["kind"], end=span["end"], chance=probability
            )

        def select_spans(text: Column) -> Column:
            high_confidence = F.transform(
                _find_matches(text, HIGH_CONFIDENCE_PATTERNS),
                lambda span: with_sort_keys(span, F.lit(None).cast("double")),
            )
            thresholds = F.lit(list(self.thresholds))
            accepted = F.filter(
                self.candidates(text),
                lambda span: span["chance"] >= thresholds[span["kind"]],
            )
            all_spans = F.concat(
                high_confidence,
                F.transform(
                    accepted, lambda span: with_sort_keys(span, span["chance"])
                ),
            )
            deduplicated = drop_contained_spans(
                all_spans, lambda span: span["is_learned"]
            )
            return F.sort_array(
                F.transform(
                    deduplicated,
                    lambda span: span.dropFields("is_learned", "short", "doubt"),
                )
            )

        def with_kind_name(span: Column) -> Column:
            return _record(
                kind=F.lit(list(KINDS))[span["kind"]],
                **{field: span[field] for field in ("start", "end", "chance")},
            )

        return F.transform(
            let(F.make_valid_utf8(F.coalesce(text, F.lit(""))), select_spans),
            with_kind_name,
        )

    def scan(self, documents: DataFrame) -> DataFrame:
        """Add a ``personal_data`` column with the ``spans`` found in each row's full ``text``."""
        return documents.withColumn("personal_data", self.spans(F.col("text")))

    def redact(self, documents: DataFrame, marker: str = "[PII]") -> DataFrame:
        """Replace each range of ``text`` covered by spans with ``marker``. Nulls and texts without PII are unchanged."""
        return documents.withColumn("text", redacted(F.col("text"), self.spans, marker))


def _record(**fields: Column) -> Column:
    return F.struct(*[value.alias(name) for name, value in fields.items()])


def _find_matches(
    text: Column, patterns: Sequence[PiiPattern], context_chars: int = 0
) -> Column:
    """Return the valid matches of all patterns with their ``kind`` index. Each distinct prefilter is evaluated once."""

    def match_pattern(pii_pattern: PiiPattern) -> Column:
        valid_matches = F.filter(
            find_matches(text, pii_pattern.pattern, context_chars),
            lambda match: pii_pattern.is_valid(match["text"]),
        )
        return F.transform(
            valid_matches,
            lambda match: match.withField("kind", F.lit(KINDS.index(pii_pattern.kind))),
        )

    def match_with_prefilter(prefilter: str) -> Column:
        matches = F.concat(
            *[
                match_pattern(pii_pattern)
                for pii_pattern in patterns
                if pii_pattern.clue == prefilter
            ]
        )
        return F.when(text.rlike(prefilter), matches).otherwise(F.array())

    return F.concat(
        *map(
            match_with_prefilter,
            dict.fromkeys(pii_pattern.clue for pii_pattern in patterns),
        )
    )


def _sample_labelled_candidates(labelled: DataFrame, max_candidates: int) -> DataFrame:
    candidate = F.col("candidate")

    def matches_candidate(true_span: Column) -> Column:
        starts, ends = (
            [span[field] for span in (true_span, candidate)]
            for field in ("start", "end")
        )
        intersection = F.least(*ends) - F.greatest(*starts)
        union = F.greatest(*ends) - F.least(*starts)
        return (true_span["kind"] == F.lit(list(KINDS))[candidate["kind"]]) & (
            intersection >= _MIN_OVERLAP * union
        )

    matches = let(
        F.make_valid_utf8("text"),
        lambda text: _find_matches(text, CANDIDATE_PATTERNS, _CONTEXT_CHARS),
    )
    candidate_rows = (
        labelled.select("text", "spans")
        .dropna()
        .select("*", F.explode_outer(matches).alias("candidate"))
    )
    examples = materialize(
        candidate_rows.filter(candidate.isNotNull()).select(
            extract_features(candidate).alias("features"),
            "candidate.kind",
            F.exists("spans", matches_candidate).eqNullSafe(True).alias("is_right"),
            (F.pmod(F.xxhash64("text"), F.lit(_NUM_FOLDS)) == 0).alias("held_out"),
            F.xxhash64(candidate).alias("draw"),
        )
    )
    sampled = sample_by_hash(examples, F.col("draw"), 2 * max_candidates).distinct()
    return (
        sampled.orderBy("draw", "is_right", "held_out")
        .limit(max_candidates)
        .drop("draw")
    )


def _select_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, miss_cost: float
) -> float:
    """Return the lowest-cost threshold, breaking ties by distance to the optimum for a perfectly calibrated model."""

    def cost(threshold: float) -> tuple[float, float]:
        false_negatives = np.sum(labels & (probabilities < threshold))
        false_positives = np.sum(~labels & (probabilities >= threshold))
        return miss_cost * false_negatives + false_positives, abs(
            threshold - 1 / (1 + miss_cost)
        )

    return min((step / 20 for step in range(1, 20)), key=cost)
