"""Small linear models over numeric features and terms, fitted with MLlib and scored as plain column expressions."""

from __future__ import annotations

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.text import term_buckets

# Terms that hash to the same bucket share a weight, which caps the model size however many terms are predictive.
TERM_BUCKETS = 1 << 18

# A term is predictive if it occurs in this many examples and shifts the mean target by this many standard errors.
_MIN_EXAMPLES, _MIN_Z_SCORE = 5, 3.5

# L2 regularization strength, expressed as an equivalent number of examples.
_PRIOR_EXAMPLES = 1.0
_MAX_ITERATIONS, _TOLERANCE = 500, 1e-4


def hash_terms(text: Column | str) -> Column:
    """Hash the terms of a text into the bucket IDs that a model expects as ``terms``."""
    return term_buckets(text, TERM_BUCKETS).cast("array<string>")


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept, a weight per named feature, and a weight per hashed term."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)
    term_weights: Mapping[str, float] = field(default_factory=dict)

    def predict(
        self, features: Mapping[str, Column], terms: Column | None = None
    ) -> Column:
        total = sum(
            (features[name] * weight for name, weight in self.weights.items()),
            F.lit(self.intercept),
        )
        if not self.term_weights:
            return total
        # Spark map lookups are linear scans, so shard the weights across many small maps.
        shards = [{} for _ in self.term_weights]
        for term, weight in self.term_weights.items():
            shards[int(term) % len(shards)][term] = weight
        lookup_table = F.from_json(
            F.lit(json.dumps(shards)), "array<map<string, double>>"
        )
        weights = F.transform(
            F.sort_array(terms),
            lambda term: lookup_table[term.cast("int") % len(shards)][term],
        )
        return F.aggregate(
            F.array_compact(weights), total, lambda acc, weight: acc + weight
        )

    def probability(
        self, features: Mapping[str, Column], terms: Column | None = None
    ) -> Column:
        """Return the probability predicted by a logistic model."""
        return 1 / (F.exp(-self.predict(features, terms)) + 1)


def select_predictive_terms(
    examples: DataFrame, min_z_score: float = _MIN_Z_SCORE
) -> DataFrame:
    """Select each ``term`` significantly associated with a higher or lower ``target``, with its signed ``z_score``.

    There are far more distinct terms than ratings. Keeping only the statistically significant ones, with no cap on
    their number, prevents overfitting.
    """
    total, mean, stddev = examples.agg(
        F.count("*"), F.avg("target"), F.stddev_pop("target")
    ).first()
    doc_freq = F.count("*")
    z_score = F.try_divide(
        F.sum("target") - doc_freq * mean,
        F.sqrt(doc_freq * (1 - doc_freq / max(total, 1))) * stddev,
    )
    return (
        examples.select(F.explode("terms").alias("term"), "target")
        .groupBy("term")
        .agg(doc_freq.alias("holders"), F.round(z_score, 6).alias("z_score"))
        .filter((F.col("holders") >= _MIN_EXAMPLES) & (F.abs("z_score") >= min_z_score))
    )


def fit_linear(
    examples: DataFrame, features: Sequence[str] = (), logistic: bool = False
) -> LinearModel | None:
    """Fit ``target`` on the feature columns and the predictive terms of an optional ``terms`` column from ``hash_terms``.

    The examples are scanned several times. Returns None if there are none, and raises if the fit does not converge.
    """
    total, mean, min_target, max_target = examples.agg(
        F.count("*"), F.avg("target"), F.min("target"), F.max("target")
    ).first()
    if total == 0:
        return None
    predictive_terms = (
        select_predictive_terms(examples).collect()
        if "terms" in examples.columns
        else []
    )
    vocabulary = sorted(row["term"] for row in predictive_terms)
    if min_target == max_target or not (features or vocabulary):
        return LinearModel(
            math.log((mean * total + 1) / ((1 - mean) * total + 1))
            if logistic
            else mean
        )

    train_df = examples.withColumn("label", F.col("target").cast("double"))
    input_cols = list(features)
    if vocabulary:
        train_df = CountVectorizerModel.from_vocabulary(
            vocabulary, "terms", "held_terms", binary=True
        ).transform(train_df)
        input_cols.append("held_terms")
    estimator = (
        LogisticRegression(maxIter=_MAX_ITERATIONS, tol=_TOLERANCE)
        if logistic
        else LinearRegression()
    )
    estimator.setRegParam(_PRIOR_EXAMPLES / total).setStandardization(False)
    fitted = estimator.fit(
        VectorAssembler(inputCols=input_cols, outputCol="features").transform(train_df)
    )
    if logistic and fitted.summary.totalIterations >= _MAX_ITERATIONS:
        raise RuntimeError(
            f"the fit has not settled after {_MAX_ITERATIONS} iterations"
        )
    weights = fitted.coefficients.toArray().tolist()
    return LinearModel(
        fitted.intercept,
        dict(zip(features, weights)),
        dict(zip(vocabulary, weights[len(features) :])),
    )
