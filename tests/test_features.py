import random

import numpy as np
import pytest

from tests.series_builders import (
    collect_column,
    make_hourly_df,
    hourly_spec,
    split,
    table,
)
from tideloom.operators.features import FeatureSet, add_features, direct_training_set
from tideloom.operators.screening import best_splits

SPEC = hourly_spec()


def test_rolling_statistics_require_full_window_and_exclude_current_row(spark):
    features_df = add_features(
        make_hourly_df(spark, {"a": [1, 2, 4, 8], "b": [0.1] * 4}),
        SPEC,
        FeatureSet((1,), (3,), ()),
    )
    assert collect_column(features_df, "lag_1") == [None, 1, 2, 4, None, 0.1, 0.1, 0.1]
    assert collect_column(features_df, "roll_mean_3") == pytest.approx(
        [None] * 3 + [7 / 3] + [None] * 3 + [0.1]
    )
    assert collect_column(features_df, "roll_std_3") == [None] * 3 + [
        pytest.approx(1.527525)
    ] + [None] * 3 + [0]


@pytest.mark.parametrize(
    ("holdout_targets", "expected"), [(False, [4, 5, 6]), (True, [4, 5, 6, 7, 8])]
)
def test_direct_targets_exclude_holdout_unless_enabled(
    spark, holdout_targets, expected
):
    feature_set = FeatureSet((1,), (), ())
    features_df = add_features(
        split(spark, SPEC, {"a": range(1, 11)}), SPEC, feature_set
    )
    training_df = direct_training_set(features_df, SPEC, feature_set, holdout_targets)
    assert collect_column(training_df.filter("h = 2"), "target") == expected


def test_feature_set_rejects_zero_lag():
    with pytest.raises(ValueError):
        FeatureSet((0,), (), ())


def test_best_splits_matches_brute_force(spark):
    rng = random.Random(3)
    x = np.array(
        [round(rng.choice([-1, 1]) * rng.lognormvariate(3, 2)) for _ in range(500)],
        dtype=float,
    )
    y = 4 * (x > -12) + np.array([rng.random() for _ in x])
    df = table(
        spark,
        "x double, constant double, label double",
        [(value, 1.0, label) for value, label in zip(x, y)],
    )
    gains = {
        threshold: len(y) * y.var()
        - sum(len(side) * side.var() for side in (y[x <= threshold], y[x > threshold]))
        for threshold in np.unique(x)[:-1]
    }
    (best_split,) = best_splits(df, ["x", "constant"], "label").collect()
    assert (best_split.feature, best_split.threshold) == (
        "x",
        max(gains, key=gains.get),
    )
    assert best_split.gain == pytest.approx(max(gains.values()))


@pytest.mark.parametrize("labels", [[5, 5, 5, 5], [9, 0, 0, 9]])
def test_best_splits_breaks_ties_by_lowest_threshold(spark, labels):
    df = table(spark, "x double, label double", list(zip([-70, 0, 1000, 1001], labels)))
    assert best_splits(df, ["x"], "label").first().threshold == -70
