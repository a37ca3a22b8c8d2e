"""Gradient-boosted trees for binary classification, fitted on a bounded sample (Friedman, 2001)."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

_BINS, _MIN_LEAF_ROWS, _LEAF_PENALTY = 64, 2, 1.0

# Round split gains to this many decimals so that floating-point error does not break ties.
_GAIN_DIGITS = 7


class Condition(NamedTuple):
    """A split predicate: ``feature > threshold`` if ``above`` is true, otherwise its negation."""

    feature: int
    threshold: float
    above: bool


class Split(NamedTuple):
    """An internal tree node. Each child is another split or a leaf value."""

    feature: int
    threshold: float
    below: "Split | float"
    above: "Split | float"


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margins / 2)


def prior_log_odds(labels: np.ndarray) -> float:
    """Return the log odds of the positive class, with add-one smoothing to keep the result finite."""
    return float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))


def iter_decision_paths(
    node: Split | float, prefix: tuple[Condition, ...] = ()
) -> Iterator[tuple[Condition, ...]]:
    """Yield the conditions on the path to each non-root node."""
    if isinstance(node, Split):
        for above, child in ((False, node.below), (True, node.above)):
            path = (*prefix, Condition(node.feature, node.threshold, above))
            yield path
            yield from iter_decision_paths(child, path)


def _add_tree_margins(
    node: Split | float, columns: np.ndarray, rows: np.ndarray, margins: np.ndarray
) -> None:
    if not isinstance(node, Split):
        margins[rows] += node
    elif len(rows):
        above = columns[node.feature][rows] > node.threshold
        _add_tree_margins(node.below, columns, rows[~above], margins)
        _add_tree_margins(node.above, columns, rows[above], margins)


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    trees: tuple[Split | float, ...]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row."""
        columns = np.ascontiguousarray(features.T)
        margins = np.full(len(features), self.base)
        for tree in self.trees:
            _add_tree_margins(tree, columns, np.arange(len(features)), margins)
        return margins


def _quantile_bin_indices(values: np.ndarray) -> np.ndarray:
    return np.searchsorted(
        np.unique(np.quantile(np.unique(values), np.arange(1, _BINS) / _BINS)), values
    )


def _grow_tree(
    columns: np.ndarray,
    bins: np.ndarray,
    feature_ids: np.ndarray,
    grad_hess: np.ndarray,
    depth: int,
    rate: float,
) -> Split | float:
    """Grow one tree on ``feature_ids``. ``grad_hess`` holds the negative gradient and Hessian of each row's loss."""

    def build_histograms(rows: np.ndarray) -> np.ndarray:
        """Return cumulative histograms of gradient, Hessian and row count for each feature."""
        weights = *grad_hess.take(rows, axis=1), None
        feature_bins = (
            bins[feature].take(rows).astype(np.intp) for feature in feature_ids
        )
        hist = np.array(
            [
                [np.bincount(bin_ids, weight, _BINS) for weight in weights]
                for bin_ids in feature_bins
            ]
        )
        return hist.swapaxes(0, 1).cumsum(axis=2)

    def make_leaf(rows: np.ndarray) -> float:
        gradient, hessian = grad_hess.take(rows, axis=1).sum(axis=1)
        return float(rate * gradient / (hessian + _LEAF_PENALTY))

    def split_node(
        rows: np.ndarray, hist: np.ndarray, remaining_depth: int
    ) -> Split | float:
        total = hist[:, :, -1:]
        left_score, right_score, parent_score = (
            sums[0] ** 2 / (sums[1] + _LEAF_PENALTY)
            for sums in (hist, total - hist, total)
        )
        gains = (left_score + right_score - parent_score) * (
            np.minimum(hist[2], len(rows) - hist[2]) >= _MIN_LEAF_ROWS
        )
        best_idx, best_bin = np.unravel_index(
            gains.round(_GAIN_DIGITS).argmax(), gains.shape
        )
        if gains[best_idx, best_bin] <= 1e-6:
            return make_leaf(rows)
        values = columns[feature_ids[best_idx]][rows]
        above = bins[feature_ids[best_idx]][rows] > best_bin
        threshold = float(values[~above].max() + values[above].min()) / 2
        child_rows = (rows[~above], rows[above])
        if remaining_depth == 1:
            return Split(
                int(feature_ids[best_idx]), threshold, *map(make_leaf, child_rows)
            )
        # Histogram subtraction: scan only the smaller child and derive its sibling's histograms from the parent's.
        smaller = min(child_rows, key=len)
        smaller_hist = build_histograms(smaller)
        children = (
            split_node(
                child,
                smaller_hist if child is smaller else hist - smaller_hist,
                remaining_depth - 1,
            )
            for child in child_rows
        )
        return Split(int(feature_ids[best_idx]), threshold, *children)

    all_rows = np.arange(grad_hess.shape[1])
    return (
        split_node(all_rows, build_histograms(all_rows), depth)
        if depth
        else make_leaf(all_rows)
    )


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    rate: float,
    feature_share: float,
    seed: int = 0,
) -> BoostedTrees:
    """Fit trees by Newton boosting on logistic loss, sampling a ``feature_share`` fraction of features per tree."""
    base_margin = prior_log_odds(labels)
    if not len(labels):
        return BoostedTrees(base_margin, ())
    columns = np.ascontiguousarray(features.T)
    margins = np.full(len(labels), base_margin)
    bins = np.array([_quantile_bin_indices(values) for values in columns], np.uint8)
    rng = np.random.default_rng(seed)
    all_rows = np.arange(len(labels))
    trees = []
    for _ in range(n_trees):
        feature_ids = rng.permutation(len(columns))[
            : max(1, round(feature_share * len(columns)))
        ]
        probs = sigmoid(margins)
        trees.append(
            _grow_tree(
                columns,
                bins,
                feature_ids,
                np.array([labels - probs, probs * (1 - probs)]),
                depth,
                rate,
            )
        )
        _add_tree_margins(trees[-1], columns, all_rows, margins)
    return BoostedTrees(base_margin, tuple(trees))
