"""A small decision tree classifier that is evaluated as a column expression.

An MLlib model classifies rows. An expression can classify the elements of an array within one row,
which avoids an explode and the shuffle needed to regroup them.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Split:
    """An internal node. Samples whose `feature` is at most `threshold` go to `low`. Leaves are class labels."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_samples_leaf: int
) -> Tree:
    """Fit a tree by minimizing Gini impurity. Ties between splits go to the lowest feature index."""
    majority_class = bool(2 * labels.sum() >= len(labels))
    splits = [
        (impurity, feature, threshold)
        for feature, values in enumerate(features.T)
        for impurity, threshold in _candidate_splits(values, labels, min_samples_leaf)
    ]
    if max_depth == 0 or labels.all() or not labels.any() or not splits:
        return majority_class
    _, feature, threshold = min(splits)
    is_low = features[:, feature] <= threshold
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_samples_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def classify(tree: Tree, features: Sequence[Column]) -> Column:
    """Build an expression that predicts the class from the given feature columns."""
    if isinstance(tree, bool):
        return F.lit(tree)
    is_low = features[tree.feature] <= tree.threshold
    return F.when(is_low, classify(tree.low, features)).otherwise(
        classify(tree.high, features)
    )


def _candidate_splits(
    values: np.ndarray, labels: np.ndarray, min_samples_leaf: int
) -> list[tuple[float, float]]:
    """Return (impurity, threshold) for each split between distinct values that meets the minimum leaf size."""
    order = np.argsort(values)
    values = values[order]
    cum_positives = np.cumsum(labels[order])
    n_low = np.flatnonzero(np.diff(values)) + 1
    n_low = n_low[
        (n_low >= min_samples_leaf) & (len(values) - n_low >= min_samples_leaf)
    ]
    child_counts = (
        (n_low, cum_positives[n_low - 1]),
        (len(values) - n_low, labels.sum() - cum_positives[n_low - 1]),
    )
    impurity = sum(
        n_positive * (size - n_positive) / size for size, n_positive in child_counts
    )
    return list(
        zip(impurity.tolist(), ((values[n_low - 1] + values[n_low]) / 2).tolist())
    )
