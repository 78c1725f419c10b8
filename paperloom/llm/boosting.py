"""Gradient-boosted trees evaluated as a Spark expression. Unlike MLlib models, they can also score array elements."""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from paperloom.functions.arrays import nested_literal, let
from paperloom.llm.logistic import sigmoid

# Features are counts and categorical codes. Larger values are clipped to this maximum.
_MAX_FEATURE_VALUE = 63


class Tree(NamedTuple):
    """A complete binary tree in level order. A row goes right if the node's ``feature`` exceeds its ``cut``."""

    feature: list[int]
    cut: list[int]
    leaf: list[float]


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble whose leaf values sum to the log-odds of the label (Friedman 2001, with Newton steps)."""

    trees: tuple[Tree, ...]
    depth: int

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int,
        depth: int,
        learning_rate: float = 0.3,
        l2_reg: float = 1.0,
    ) -> BoostedTrees:
        """Fit the ensemble on a matrix of non-negative integer features, with one boolean label per row."""
        features = np.minimum(features, _MAX_FEATURE_VALUE)
        log_odds = np.zeros(len(labels))
        fitted_trees = []
        for _ in range(trees):
            probs = sigmoid(log_odds)
            tree = _grow_tree(
                features,
                learning_rate * (labels - probs),
                probs * (1 - probs),
                depth,
                l2_reg,
            )
            log_odds += _predict_tree(tree, features, depth)
            fitted_trees.append(tree)
        return cls(tuple(fitted_trees), depth)

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the log-odds for each row of a feature matrix."""
        return sum(
            _predict_tree(tree, np.minimum(features, _MAX_FEATURE_VALUE), self.depth)
            for tree in self.trees
        )

    def log_odds(self, features: Column) -> Column:
        """Return the log-odds for an array column, as ``predict`` does for a matrix.

        The trees are embedded as a single literal, so the query plan does not grow with the ensemble.
        """
        schema = (
            "array<struct<feature: array<int>, cut: array<int>, leaf: array<double>>>"
        )
        trees = nested_literal([tree._asdict() for tree in self.trees], schema)

        def sum_leaf_values(features: Column) -> Column:
            def get_leaf_value(tree: Column) -> Column:
                def select_child(node: Column, _: Column) -> Column:
                    return 2 * node + F.when(
                        features[tree["feature"][node]] > tree["cut"][node], 2
                    ).otherwise(1)

                return tree["leaf"][
                    F.aggregate(F.lit([0] * self.depth), F.lit(0), select_child)
                    - (2**self.depth - 1)
                ]

            return F.aggregate(
                trees, F.lit(0.0), lambda acc, tree: acc + get_leaf_value(tree)
            )

        return let(
            F.transform(
                features, lambda value: F.least(value, F.lit(_MAX_FEATURE_VALUE))
            ),
            sum_leaf_values,
        )


def _grow_tree(
    features: np.ndarray,
    neg_gradients: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    l2_reg: float,
) -> Tree:
    """Grow a tree level by level, choosing splits from gradient and Hessian histograms by node, feature and value."""
    (num_rows, num_features), num_bins = features.shape, _MAX_FEATURE_VALUE + 1
    node = np.zeros(num_rows, int)
    tree = Tree([], [], [])
    for level in range(depth):
        bin_ids, shape = (
            (node[:, None] * num_features + np.arange(num_features)) * num_bins
            + features
        ).ravel(), (-1, num_features, num_bins)
        cum_grad, cum_hess = (
            np.bincount(
                bin_ids,
                np.repeat(weights, num_features),
                2**level * num_features * num_bins,
            )
            .reshape(shape)
            .cumsum(axis=2)
            for weights in (neg_gradients, hessians)
        )
        right_gains = (cum_grad[..., -1:] - cum_grad) ** 2 / (
            cum_hess[..., -1:] - cum_hess + l2_reg
        )
        gains = cum_grad**2 / (cum_hess + l2_reg) + right_gains
        feature, threshold = np.divmod(
            gains.reshape(2**level, -1).argmax(axis=1), num_bins
        )
        node = 2 * node + (
            features[np.arange(num_rows), feature[node]] > threshold[node]
        )
        tree.feature.extend(feature.tolist())
        tree.cut.extend(threshold.tolist())
    tree.leaf.extend(
        (
            np.bincount(node, neg_gradients, 2**depth)
            / (np.bincount(node, hessians, 2**depth) + l2_reg)
        ).tolist()
    )
    return tree


def _predict_tree(tree: Tree, features: np.ndarray, depth: int) -> np.ndarray:
    feature, threshold, leaf = map(np.array, tree)
    node = np.zeros(len(features), int)
    for _ in range(depth):
        node = (
            2 * node
            + 1
            + (features[np.arange(len(features)), feature[node]] > threshold[node])
        )
    return leaf[node - len(feature)]
