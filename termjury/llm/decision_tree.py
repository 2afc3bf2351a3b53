"""A binary decision tree (CART, Gini impurity) that tasks can apply to a NumPy array."""

from dataclasses import dataclass

import numpy as np

# Minimum decrease in Gini impurity, summed over rows, for a split. Smaller gains count as noise.
MIN_GAIN = 4.0


@dataclass(frozen=True)
class Split:
    """Rows whose ``feature`` is at most ``threshold`` go to ``low``, the others to ``high``."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def grow_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf_size: int
) -> Tree:
    """Fit a tree to boolean ``labels``. Leaves predict the majority class, or true on a tie."""
    majority = bool(2 * labels.sum() >= len(labels))
    if max_depth == 0 or len(labels) < 2 * min_leaf_size or np.all(labels == majority):
        return majority
    splits = [_find_best_split(column, labels, min_leaf_size) for column in features.T]
    feature = int(np.argmin([impurity for impurity, _ in splits]))
    impurity, threshold = splits[feature]
    if labels.sum() * (1 - labels.mean()) - impurity < MIN_GAIN:
        return majority
    low_mask = features[:, feature] <= threshold
    low, high = (
        grow_tree(features[mask], labels[mask], max_depth - 1, min_leaf_size)
        for mask in (low_mask, ~low_mask)
    )
    return low if low == high else Split(feature, threshold, low, high)


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Return the predicted label for each row."""
    if isinstance(tree, bool):
        return np.full(len(features), tree)
    low_mask = features[:, tree.feature] <= tree.threshold
    return np.where(low_mask, predict(tree.low, features), predict(tree.high, features))


def _find_best_split(
    values: np.ndarray, labels: np.ndarray, min_leaf_size: int
) -> tuple[float, float]:
    order = np.argsort(values, kind="stable")
    values = values[order]
    n_low = np.arange(1, len(values))
    n_true_low = np.cumsum(labels[order])[:-1]
    n_high = len(values) - n_low
    n_true_high = labels.sum() - n_true_low
    impurity = n_true_low * (1 - n_true_low / n_low) + n_true_high * (
        1 - n_true_high / n_high
    )
    impurity[
        (values[1:] == values[:-1]) | (np.minimum(n_low, n_high) < min_leaf_size)
    ] = np.inf
    best_index = impurity.argmin()
    return impurity[best_index], float(values[best_index] + values[best_index + 1]) / 2
