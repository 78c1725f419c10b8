"""Aggregate ratings into consensus labels, weighting raters by their estimated error rates (Dawid and Skene 1979).

Items with the same votes from the same raters always have the same posterior, so expectation-maximization (EM)
runs on one representative item per vote *pattern*, weighted by the pattern's item count. Items, raters and their
confusion matrices all remain in DataFrames.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paperloom.functions.arrays import let
from paperloom.operators.feedback import (
    RATING_SCALE,
    SCALED_ASSESSMENT,
    BINARY_SCALE,
    filter_valid_assessments,
)
from paperloom.operators.groups import latest_by
from paperloom.operators.joins import fits_broadcast, lookup, salted_lookup, union_all
from paperloom.session import materialize

EM_ITERATIONS = 20

# Pseudo-count for the diagonal of each rater's confusion matrix. Off-diagonal cells have a pseudo-count of 1.
RATER_PRIOR_WEIGHT = 10

_ITEM = ("name", "trace_id", "chunk_key")
_RATER = ("name", "source_type", "source_id")
_CLASSES = range(len(RATING_SCALE))
_CHECKPOINT_INTERVAL = 2


class ConsensusResult(NamedTuple):
    """The result of fitting the consensus model.

    Attributes:
        verdicts: per ``name``, ``trace_id`` and ``chunk_key``, the number of ``raters``, the most probable value
            (``consensus``) and its probability (``confidence``). Ties at six decimals resolve to the smallest value.
        priors: the prior probability (``chance``) per ``name`` and ``true_value``.
        confusion: per ``name``, rater and ``true_value``, the probability (``chance``) of assigning each ``value``.
    """

    verdicts: DataFrame
    priors: DataFrame
    confusion: DataFrame


def fit_consensus(
    assessments: DataFrame, iterations: int = EM_ITERATIONS
) -> ConsensusResult:
    """Fit one model per name on each rater's latest valid rating per item, initializing posteriors to vote shares."""
    if iterations < 1:
        raise ValueError("there must be at least one round")
    items, votes = _build_vote_patterns(assessments)
    rater_counts = materialize(votes.groupBy("rater").count())
    size_proxy = rater_counts.withColumn(
        "chances", F.array_repeat(F.lit(0.0), 2 * len(_CLASSES) ** 2)
    )
    can_broadcast = fits_broadcast(size_proxy)

    def join_confusion(confusion: DataFrame) -> DataFrame:
        if can_broadcast:
            return votes.join(F.broadcast(confusion), "rater")
        return salted_lookup(
            votes, confusion, rater_counts, F.xxhash64("pattern"), "inner"
        )

    vote_shares = F.array(
        *[F.avg((F.col("said") == label).cast("int")) for label in _CLASSES]
    ).alias("belief")
    posteriors = (
        votes.filter(~F.col("rater.is_prior")).groupBy("pattern").agg(vote_shares)
    )
    confusion_agg = _confusion_matrix_agg()
    posterior_agg = _posterior_agg()
    for remaining in reversed(range(iterations)):
        confusion = (
            lookup(votes, posteriors, ["pattern"], "inner")
            .groupBy("rater")
            .agg(confusion_agg)
        )
        confusion = (
            confusion if remaining % _CHECKPOINT_INTERVAL else materialize(confusion)
        )
        posteriors = join_confusion(confusion).groupBy("pattern").agg(posterior_agg)

    rounded = F.transform("belief", lambda prob: F.round(prob, 6))
    argmax = (F.array_position(rounded, F.array_max(rounded)) - 1).cast("int")
    predictions = posteriors.select(
        "pattern", argmax.alias("class"), F.col("belief")[argmax].alias("confidence")
    )
    pattern_counts = votes.filter("rater.is_prior").select(
        "pattern", F.col("weight").alias("count")
    )
    verdicts = salted_lookup(
        items, predictions, pattern_counts, F.xxhash64("item"), "inner"
    ).select("item.*", "*")
    cells = (
        confusion.select("rater.*", F.posexplode("chances").alias("class", "row"))
        .select("*", F.posexplode("row").alias("said", "chance"))
        .withColumns(
            {
                "true_value": _min_rating() + F.col("class"),
                "value": _min_rating() + F.col("said"),
            }
        )
    )
    return ConsensusResult(
        verdicts.select(
            *_ITEM,
            "raters",
            (_min_rating() + F.col("class")).alias("consensus"),
            "confidence",
        ),
        cells.filter("is_prior").select("name", "true_value", "chance"),
        cells.filter(~F.col("is_prior")).select(
            *_RATER, "true_value", "value", "chance"
        ),
    )


def _min_rating() -> Column:
    return F.when(F.col("name") == SCALED_ASSESSMENT, RATING_SCALE[0]).otherwise(
        BINARY_SCALE[0]
    )


def _build_vote_patterns(assessments: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return each ``item`` with its ``pattern``, and each pattern's votes. The prior is a synthetic rater voting 0.

    A pattern is an order-independent 128-bit hash of the votes, which avoids collecting an item's votes into one row.
    """
    ratings = filter_valid_assessments(assessments).select(
        F.struct(*_ITEM).alias("item"),
        F.struct(*_RATER, F.lit(False).alias("is_prior")).alias("rater"),
        (F.col("value") - _min_rating()).alias("said"),
        "created_at",
        "assessment_id",
    )
    latest = latest_by(ratings, ["item", "rater"], ["created_at", "assessment_id"])
    latest = materialize(latest.select("item", "rater", "said"))
    vote_json = F.to_json(F.struct("rater", "said"))
    pattern = F.struct(
        *[
            F.bit_xor(F.xxhash64(F.lit(half), vote_json)).alias(half)
            for half in ("high", "low")
        ]
    )
    items = materialize(
        latest.groupBy("item").agg(
            pattern.alias("pattern"), F.count("*").alias("raters")
        )
    )

    representatives = items.groupBy("pattern").agg(
        F.min("item").alias("item"), F.count("*").alias("weight")
    )
    null_source = [F.lit(None).cast("string").alias(name) for name in _RATER[1:]]
    prior_vote = {
        "rater": F.struct("item.name", *null_source, F.lit(True).alias("is_prior")),
        "said": F.lit(0),
    }
    votes = union_all(
        [
            lookup(latest, representatives, ["item"], "inner"),
            representatives.withColumns(prior_vote),
        ]
    )
    return items, materialize(votes.drop("item"))


def _normalize(weights: Column) -> Column:
    def divide_by_sum(weights: Column) -> Column:
        total = F.aggregate(weights, F.lit(0.0), lambda acc, weight: acc + weight)
        return F.transform(weights, lambda weight: weight / total)

    return let(weights, divide_by_sum)


def _confusion_matrix_agg() -> Column:
    """Build the M-step aggregate: ``chances[c][v]`` is P(vote v | class c) for a rater, or P(c) for the prior."""
    num_classes = F.when(
        F.col("rater.name") == SCALED_ASSESSMENT, len(RATING_SCALE)
    ).otherwise(len(BINARY_SCALE))
    cell_sql = "sum(if(said = {}, weight * get(belief, {}), 0))"
    rows = (
        ", ".join(cell_sql.format(label, true_class) for label in _CLASSES)
        for true_class in _CLASSES
    )
    expected_counts = F.slice(
        F.expr("array({})".format(", ".join(f"array({row})" for row in rows))),
        1,
        num_classes,
    )

    def smooth_row(row: Column, true_class: Column) -> Column:
        counts = F.transform(
            row,
            lambda count, label: count
            + F.when(label == true_class, RATER_PRIOR_WEIGHT).otherwise(1),
        )
        return _normalize(F.slice(counts, 1, num_classes))

    prior = F.transform(
        _normalize(F.transform(expected_counts, lambda row: row[0] + 1)),
        lambda prob: F.array(prob),
    )
    return (
        F.when(F.col("rater.is_prior"), prior)
        .otherwise(F.transform(expected_counts, smooth_row))
        .alias("chances")
    )


def _posterior_agg() -> Column:
    """Build the E-step aggregate: a pattern's class posteriors, in log space to avoid underflow with many votes."""
    log_probs = F.array_compact(
        F.array(*[F.sum(F.log(F.get("chances", c)[F.col("said")])) for c in _CLASSES])
    )
    return _normalize(
        F.transform(
            log_probs, lambda log_prob: F.exp(log_prob - F.array_max(log_probs))
        )
    ).alias("belief")
