"""A sparse ensemble of conjunctive rules (RuleFit; Friedman and Popescu, 2008) compiled to one Spark expression."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from tideloom.llm.boosting import (
    Condition,
    fit_trees,
    iter_decision_paths,
    prior_log_odds,
    sigmoid,
)

Rule = tuple[Condition, ...]

_TREES, _DEPTH = 60, 3
_NEWTON_STEPS, _SWEEPS, _TOLERANCE = 50, 30, 1e-4


@dataclass(frozen=True)
class RuleEnsemble:
    """A logistic model whose log odds are ``intercept`` plus the weights of all rules that a row matches."""

    features: tuple[str, ...]
    intercept: float
    weights: dict[Rule, float]

    def _holds(self, condition: Condition) -> Column:
        value = F.col(self.features[condition.feature])
        return (
            value > condition.threshold
            if condition.above
            else value <= condition.threshold
        )

    def probability(self) -> Column:
        """Return the predicted probability as a native Spark expression over the columns named in ``features``."""
        terms = (
            F.when(reduce(operator.and_, map(self._holds, rule)), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def describe(self) -> list[str]:
        """Return human-readable rules, sorted by descending absolute weight."""

        def format_condition(feature: int, threshold: float, above: bool) -> str:
            return f"{self.features[feature]} {'>' if above else '<='} {threshold:.4g}"

        ranked = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        return [
            f"{weight:+.2f} if {' and '.join(format_condition(*condition) for condition in rule)}"
            for rule, weight in ranked
        ]


def fit_lasso(
    indicators: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise the total logistic loss plus an L1 term scaled by ``penalties``.

    Each Newton step is solved by coordinate descent and halved until it lowers the objective. Rows that match the
    same rules are aggregated first.
    """
    _, first_indices, group_ids = np.unique(
        np.packbits(indicators, axis=1), axis=0, return_index=True, return_inverse=True
    )
    design = np.column_stack([np.ones(len(first_indices)), indicators[first_indices]])
    row_counts, positive_counts, penalties = (
        np.bincount(group_ids),
        np.bincount(group_ids, labels),
        np.append(0.0, penalties),
    )

    def objective(weights: np.ndarray) -> float:
        margins = design @ weights
        return (
            row_counts @ np.logaddexp(0, margins)
            - positive_counts @ margins
            + penalties @ abs(weights)
        )

    weights = np.append(prior_log_odds(labels), np.zeros(indicators.shape[1]))
    for _ in range(_NEWTON_STEPS):
        probs = sigmoid(design @ weights)
        prev_objective = objective(weights)
        hessian = design.T @ (
            design * (row_counts * np.maximum(probs * (1 - probs), 1e-6))[:, None]
        )
        neg_gradient = design.T @ (positive_counts - row_counts * probs)
        new_weights = weights.copy()
        for j in np.tile(np.arange(len(weights)), _SWEEPS):
            residual_correlation = neg_gradient[j] + hessian[j, j] * new_weights[j]
            updated_weight = (
                np.sign(residual_correlation)
                * max(abs(residual_correlation) - penalties[j], 0)
                / hessian[j, j]
            )
            if updated_weight != new_weights[j]:
                neg_gradient -= hessian[j] * (updated_weight - new_weights[j])
                new_weights[j] = updated_weight
        while objective(new_weights) > prev_objective + _TOLERANCE:
            new_weights = (new_weights + weights) / 2
        weights = new_weights
        if prev_objective - objective(weights) < _TOLERANCE:
            break
    return float(weights[0]), weights[1:]


def fit_rules(
    features: np.ndarray,
    labels: np.ndarray,
    feature_names: Sequence[str],
    penalty: float = 0.02,
) -> RuleEnsemble:
    """Extract a candidate rule from each path of shallow boosted trees, then select and weight rules with the lasso.

    The penalty scales with the square root of the row count, as chance agreement does, and increases slightly with
    rule length. Unless both classes are present, the model has no rules and predicts the smoothed positive rate.
    """
    trees = fit_trees(
        features, labels, _TREES, _DEPTH, rate=0.15, feature_share=0.5
    ).trees
    candidates: dict[bytes, tuple[Rule, np.ndarray]] = {}
    for rule in sorted(
        (path for tree in trees for path in iter_decision_paths(tree)), key=len
    ):
        matches = np.all(
            [
                (features[:, feature] > threshold) == above
                for feature, threshold, above in rule
            ],
            axis=0,
        )
        candidates.setdefault(
            np.packbits(matches ^ matches[0]).tobytes(), (rule, matches)
        )
    if not candidates:
        return RuleEnsemble(tuple(feature_names), prior_log_odds(labels), {})
    rules, indicators = zip(*candidates.values())
    penalties = (
        penalty
        * np.sqrt(len(labels))
        * np.array([0.9 + 0.1 * len(rule) for rule in rules])
    )
    intercept, weights = fit_lasso(np.column_stack(indicators), labels, penalties)
    nonzero_weights = {
        rule: float(weight) for rule, weight in zip(rules, weights) if weight
    }
    return RuleEnsemble(tuple(feature_names), intercept, nonzero_weights)
