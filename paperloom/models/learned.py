"""Models trained on ratings: a reranker, a calibration of the 1-to-5 judge, and a tone scorer.

Each is small enough to be saved as a single JSON file and is applied by calling it on columns.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paperloom.functions.text import distinct_terms
from paperloom.models.linear import LinearModel, fit_linear, hash_terms
from paperloom.operators.feedback import RATING_SCALE
from paperloom.session import materialize
from paperloom.sources.storage import HadoopPath

RERANK_COLUMNS = ("text", "title", "summary")

# Terms found in more than this fraction of the rated chunks carry no relevance signal. Regardless of the number of
# chunks, there are at most about three times as many such terms as an average chunk contains.
_COMMON_TERM_THRESHOLD = 0.3


@dataclass(frozen=True)
class _PersistableModel:
    model: LinearModel

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new file."""
        HadoopPath(spark, path).create(json.dumps(asdict(self), indent=1).encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        fields = json.loads(HadoopPath(spark, path).read())
        return cls(**fields | {"model": LinearModel(**fields["model"])})


@dataclass(frozen=True)
class LearnedReranker(_PersistableModel):
    """A hybrid search ``Reranker`` that predicts the probability of a human rating a chunk relevant to a query."""

    common_terms: Sequence[str] = ()

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Train on rows of ``query_text``, ``text``, ``title``, ``summary`` and a ``label`` of 0 or 1."""
        common_terms_df = (
            examples.select(
                F.explode(distinct_terms(F.concat_ws(" ", *RERANK_COLUMNS))).alias(
                    "term"
                )
            )
            .groupBy("term")
            .count()
            .filter(F.col("count") > max(examples.count() * _COMMON_TERM_THRESHOLD, 1))
        )
        common_terms = sorted(row["term"] for row in common_terms_df.collect())
        features = _term_coverage_features(F.col("query_text"), common_terms)
        train_df = materialize(
            examples.withColumns(features).select(
                *features, F.col("label").alias("target")
            )
        )
        return cls(
            fit_linear(train_df, list(features), logistic=True) or LinearModel(),
            common_terms,
        )

    def __call__(self, query_text: Column) -> Column:
        return self.model.probability(
            _term_coverage_features(query_text, self.common_terms)
        )


def _term_coverage_features(
    query_text: Column, common_terms: Sequence[str]
) -> dict[str, Column]:
    """For each chunk column, compute the fraction of the query's uncommon terms that it contains."""
    query_terms = F.array_except(
        distinct_terms(query_text), F.lit(list(common_terms)).cast("array<string>")
    )
    return {
        f"{name}_coverage": F.size(F.array_intersect(query_terms, distinct_terms(name)))
        / F.greatest(F.size(query_terms), F.lit(1))
        for name in RERANK_COLUMNS
    }


class JudgeCorrection(_PersistableModel):
    """Predicts the human score for an answer from the judge's score and the answer's terms."""

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Train on rows of ``judge_score``, ``answer`` and ``human_score``. With no rows, fall back to the judge's score."""
        train_df = examples.select(
            "judge_score",
            hash_terms("answer").alias("terms"),
            F.col("human_score").alias("target"),
        )
        return cls(
            fit_linear(materialize(train_df), ["judge_score"])
            or LinearModel(weights={"judge_score": 1.0})
        )

    def __call__(self, judge_score: Column, answer: Column) -> Column:
        estimate = self.model.predict({"judge_score": judge_score}, hash_terms(answer))
        return F.least(
            F.greatest(estimate, F.lit(float(min(RATING_SCALE)))),
            F.lit(float(max(RATING_SCALE))),
        )


class ToneScorer(_PersistableModel):
    """Predicts the probability that an answer passes the tone judge, at only the cost of tokenizing it."""

    @classmethod
    def fit(cls, examples: DataFrame) -> Self:
        """Train on rows of ``answer`` and a ``label`` of 0 or 1."""
        train_df = examples.select(
            hash_terms("answer").alias("terms"), F.col("label").alias("target")
        )
        return cls(fit_linear(materialize(train_df), logistic=True) or LinearModel())

    def __call__(self, answer: Column) -> Column:
        return self.model.probability({}, hash_terms(answer))

    def passes(self, answer: Column) -> Column:
        """Return a pass/fail prediction that replaces the judge's verdict, for ``jobs.evaluation.rule_scorer``."""
        return self(answer) >= 0.5
