"""Binary decision tree classifier for small datasets, using Gini impurity."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Split(NamedTuple):
    """Internal node that routes rows with feature value <= threshold to ``low``. Leaves are labels."""

    feature: int
    threshold: float
    low: Split | bool
    high: Split | bool


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf: int
) -> Tree:
    """Fit a tree to a feature matrix with one row per example. Tied leaves predict ``True``."""
    majority_class = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or labels.all() or not labels.any():
        return majority_class
    splits = [
        (*_find_best_split(column, labels, min_leaf), i)
        for i, column in enumerate(features.T)
    ]
    impurity, threshold, feature = min(splits, key=lambda split: split[0])
    if impurity == np.inf:
        return majority_class
    is_low = features[:, feature] <= threshold
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Predict the class of each row."""
    predictions = np.empty(len(features), bool)
    stack = [(tree, np.arange(len(features)))]
    while stack:
        node, indices = stack.pop()
        if not isinstance(node, Split):
            predictions[indices] = node
        elif len(indices):
            is_low = features[indices, node.feature] <= node.threshold
            stack += [(node.low, indices[is_low]), (node.high, indices[~is_low])]
    return predictions


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf: int
) -> tuple[float, float]:
    """Return the weighted impurity and threshold of the best split on one feature."""
    order = np.argsort(values, kind="stable")
    values, n_low = values[order], np.arange(1, len(values))
    positives_low = np.cumsum(labels[order])[:-1]
    n_high = len(values) - n_low
    positives_high = labels.sum() - positives_low
    impurity = positives_low * (1 - positives_low / n_low) + positives_high * (
        1 - positives_high / n_high
    )
    impurity[(values[1:] == values[:-1]) | (np.minimum(n_low, n_high) < min_leaf)] = (
        np.inf
    )
    best_index = impurity.argmin()
    return (
        float(impurity[best_index]),
        float(values[best_index] + values[best_index + 1]) / 2,
    )
