"""Test batched gradient boosting against a brute-force, single-model reference implementation."""

import numpy as np
import pytest

from tideloom.models import trees
from tideloom.models.trees import TreeSettings


def fit(datasets, settings):
    return list(
        trees.fit(
            [(trees.bin_features(x, settings.max_bins), y) for x, y in datasets],
            settings,
        )
    )


def fit_brute_force_tree(x, residuals, depth, gains):
    """Return each row's leaf value, appending each split's gain to ``gains[feature]``."""

    def score(node_residuals):
        return node_residuals.sum() ** 2 / (len(node_residuals) + 1)

    candidates = [
        (
            score(residuals[column <= thresh])
            + score(residuals[column > thresh])
            - score(residuals),
            feature,
            thresh,
        )
        for feature, column in enumerate(x.T)
        for thresh in np.unique(column)[:-1]
    ]
    gain, feature, thresh = max(candidates, default=(0, 0, 0))
    leaf_values = np.full(len(x), residuals.sum() / (len(x) + 1))
    if depth and gain > 0:
        gains[feature].append(gain)
        for mask in (x[:, feature] <= thresh, x[:, feature] > thresh):
            leaf_values[mask] = fit_brute_force_tree(
                x[mask], residuals[mask], depth - 1, gains
            )
    return leaf_values


def make_noisy_dataset(seed, n_rows):
    rng = np.random.default_rng(seed)
    x = np.column_stack(
        [rng.integers(0, cardinality, n_rows) for cardinality in (7, 2, 20, 1, 9)]
    ).astype(float)
    return x, 3 * (x[:, 0] == 5) + x[:, 1] * x[:, 2] / 9 + rng.normal(size=n_rows)


def test_model_matches_brute_force_without_subsampling():
    x, y = make_noisy_dataset(0, 600)
    (model,) = fit(
        [(x, y)],
        TreeSettings(trees=8, depth=3, learning_rate=0.2, row_share=1, feature_share=1),
    )
    expected = np.full(len(y), y.mean())
    gains = [[] for _ in x.T]
    for _ in range(8):
        expected += 0.2 * fit_brute_force_tree(x, y - expected, 3, gains)
    mean_gain = np.array([np.mean(feature_gains or 0) for feature_gains in gains])
    np.testing.assert_allclose([model.predict(row) for row in x], expected, atol=1e-6)
    np.testing.assert_allclose(model.importance, mean_gain / mean_gain.sum(), atol=1e-5)


def test_batched_fit_matches_individual_fit():
    datasets = [
        make_noisy_dataset(seed, n_rows)
        for seed, n_rows in enumerate((300, 1, 17, 2500))
    ]
    settings = TreeSettings(trees=40, depth=4)
    for (x, y), batched_model in zip(datasets, fit(datasets, settings)):
        (individual_model,) = fit([(x, y)], settings)
        predictions = np.array([batched_model.predict(row) for row in x])
        assert predictions.tolist() == [individual_model.predict(row) for row in x]
        assert batched_model.importance.tolist() == individual_model.importance.tolist()
        assert batched_model.fit_rmse == pytest.approx(
            np.sqrt(np.mean((y - predictions) ** 2))
        )


def test_importance_is_highest_for_informative_feature_and_zero_for_constant_feature():
    rng = np.random.default_rng(1)
    x = np.column_stack(
        [
            rng.normal(size=400),
            np.arange(400) % 7,
            np.full(400, 0.3),
            rng.normal(size=400),
        ]
    )
    (model,) = fit([(x, 10.0 * (x[:, 1] == 5))], TreeSettings(trees=100, depth=3))
    assert (model.importance.argmax(), model.importance[2]) == (1, 0)
    assert model.importance.sum() == pytest.approx(1)


@pytest.mark.parametrize("value", [0.0, 0.1, 1e12 / 3])
def test_constant_labels_produce_no_splits(value):
    x, _ = make_noisy_dataset(2, 77)
    (model,) = fit([(x, np.full(77, value))], TreeSettings(trees=300, depth=4))
    assert (model.predict(x[0]), model.label_std, model.importance.any()) == (
        value,
        0,
        False,
    )


def test_fit_on_tiny_training_sets_is_no_worse_than_mean_baseline():
    rng = np.random.default_rng(3)
    datasets = [(np.ones((n, 3)), rng.normal(size=n)) for n in (1, 2, 2, 3, 4, 9)]
    for (x, y), model in zip(datasets, fit(datasets, TreeSettings(trees=200, depth=3))):
        assert np.sqrt(np.mean((y - model.predict(x[0])) ** 2)) <= y.std() + 1e-9


def test_skewed_feature_does_not_collapse_bins():
    sparse = np.append(np.zeros(900), np.arange(1, 101))[:, None]
    assert len(np.unique(trees.bin_features(sparse, 32).bins)) > 20
