"""Compare boosted trees trained on Spark executors with the NumPy implementation."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_same_rows
from tests.series_builders import split, table
from tests.test_boosted_forecasts import FEATURES, SETTINGS, SPEC, make_seasonal_values
from tideloom.functions import boosting
from tideloom.models import trees
from tideloom.models.trees import TreeSettings
from tideloom.operators import boosted
from tideloom.plans import meters, retail


@pytest.mark.parametrize(
    "settings",
    [
        TreeSettings(60, 3),
        TreeSettings(25, 6, 0.9, 0.5, 0.5, 7, 16),
        TreeSettings(9, 1, 0.3, 1, 1, 0, 2),
    ],
    ids=["usual", "deep", "stumps"],
)
def test_spark_and_numpy_train_identical_trees(spark, settings):
    rng, horizons, series = np.random.default_rng(0), [0, 1, 3], []
    for n in (4, 9, 60, 300, 2500):
        sparse = rng.exponential(size=n) * (rng.random(n) < 0.3)
        x = np.column_stack(
            [
                rng.normal(size=(n, 2)),
                sparse,
                np.ones(n),
                np.arange(n) % 7,
                np.arange(n),
            ]
        )
        series += [
            (x, y)
            for y in (
                x[:, 0] + rng.standard_cauchy(n),
                1e9 * (x[:, 4] == 2),
                np.full(n, 0.1),
            )
        ]
    train_df = table(
        spark,
        "x array<array<double>>, y array<double>",
        [(x.tolist(), y.tolist()) for x, y in series],
    )
    models_col = boosting.boosted_trees(
        spark, F.col("x"), F.col("y"), F.lit(horizons), 6, settings
    )
    for (x, y), (packed,) in zip(
        series, train_df.select(models_col).collect(), strict=True
    ):
        expected_models = trees.fit(
            [(trees.bin_features(x, settings.max_bins), y[h:]) for h in horizons],
            settings,
        )
        for model, expected in zip(
            trees.unpack_models(packed, settings, 6), expected_models, strict=True
        ):
            np.testing.assert_equal(vars(model), vars(expected))


def test_unsplit_node_routes_large_feature_values_to_same_leaf():
    x = np.arange(5.0)[:, None]
    y = np.array([0.0, 0, 9, 9])
    (model,) = trees.fit(
        [(trees.bin_features(x, 256), y)], TreeSettings(trees=20, depth=3, row_share=1)
    )
    assert model.predict(x[4]) == model.predict(x[3]) > y.mean()


def test_fallback_without_java_compiler_matches_jvm_forecasts(
    spark, monkeypatch, tmp_path
):
    with_gap = [*make_seasonal_values(2)[:50], None, *make_seasonal_values(2)]
    with_null_target = [*make_seasonal_values(3), None, 1.0]
    series = split(
        spark,
        SPEC,
        {
            "a": make_seasonal_values(0),
            None: make_seasonal_values(1, 47),
            "short": range(9),
            "b": with_gap,
            "c": with_null_target,
        },
    )

    def build_forecasts():
        direct = boosted.forecast_direct(
            series, SPEC, FEATURES, SETTINGS, holdout_targets=True
        )
        return direct.union(
            boosted.forecast_recursive(series, SPEC, FEATURES, SETTINGS)
        ).drop("importances")

    jvm_forecasts = build_forecasts()
    missing_jar = boosting._jar(str(tmp_path), "")
    monkeypatch.setattr(boosting, "_registered", set())
    monkeypatch.setattr(boosting, "_jar", lambda *_: missing_jar)
    assert missing_jar is None
    assert_same_rows(build_forecasts(), jvm_forecasts, tolerance=0)


def test_meter_forecast_trains_trees_once_in_jvm(spark, small_dir, capsys):
    meters.meter_direct_forecast(spark, small_dir).explain()
    assert capsys.readouterr().out.count("tideloom_boosted_trees") == 1


def test_product_forecast_trains_trees_once_in_jvm(spark, small_dir, capsys):
    retail.product_direct_forecast(spark, small_dir).explain()
    assert capsys.readouterr().out.count("tideloom_boosted_trees") == 1
