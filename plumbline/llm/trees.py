"""A small decision tree for binary classification, evaluated as a Spark expression."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when


@dataclass(frozen=True)
class Split:
    """An internal node that tests ``feature <= threshold``. Each child is a boolean leaf or another split."""

    feature: str
    threshold: float
    low: "Tree"
    high: "Tree"


Tree = Split | bool


def fit_tree(
    feature_names: Sequence[str],
    features: np.ndarray,
    labels: np.ndarray,
    max_depth: int,
    min_leaf: int,
) -> Tree:
    """Fit a tree greedily by Gini impurity. Ties go to the earlier feature, and a tied leaf predicts ``True``.

    The first feature identifies the row's category and is split before any other, so a threshold
    learned on one category is never applied to another.
    """
    majority_label = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_label
    splits = [
        _find_best_split(values, labels, min_leaf, feature_index)
        for feature_index, values in enumerate(features.T)
    ]
    impurity, feature_index, threshold = (
        splits[0] if splits[0][0] < np.inf else min(splits)
    )
    if impurity == np.inf:
        return majority_label
    is_low = features[:, feature_index] <= threshold
    low, high = (
        fit_tree(feature_names, features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (is_low, ~is_low)
    )
    return (
        low
        if low == high
        else Split(feature_names[feature_index], threshold, low, high)
    )


def predict(tree: Tree, features: Mapping[str, Column]) -> Column:
    """Return the tree's prediction for the given feature columns."""
    if isinstance(tree, bool):
        return lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return when(is_low, predict(tree.low, features)).otherwise(
        predict(tree.high, features)
    )


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int, feature_index: int
) -> tuple[float, int, float]:
    order = np.argsort(values)
    values, n_low, positives_low = (
        values[order],
        np.arange(1, len(values)),
        np.cumsum(labels[order])[:-1],
    )
    n_high = len(values) - n_low
    positives_high = labels.sum() - positives_low
    impurity = positives_low * (1 - positives_low / n_low) + positives_high * (
        1 - positives_high / n_high
    )
    impurity[(values[1:] == values[:-1]) | (np.minimum(n_low, n_high) < min_leaf)] = (
        np.inf
    )
    best = impurity.argmin()
    return impurity[best], feature_index, float(values[best : best + 2].mean())
