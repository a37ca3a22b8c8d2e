"""Check that recursive forecast optimisations produce numerically identical results."""

import numpy as np
from pyspark.sql import functions as F

from tests.series_builders import table
from tideloom.functions import boosting
from tideloom.models import trees
from tideloom.operators import boosted


def test_rolling_statistics_match_numpy_exactly():
    for window_size in range(2, 200):
        window = 1e6 + np.random.default_rng(window_size).standard_cauchy(window_size)
        assert boosted._mean_and_std(window) == (window.mean(), window.std(ddof=1))


def test_series_of_different_lengths_can_share_random_draws_within_task(spark):
    rng = np.random.default_rng(0)
    settings = trees.TreeSettings(trees=15, depth=2)
    series = [
        (rng.normal(size=(n, 2)), rng.normal(size=n))
        for n in (5, 63, 64, 65, 300, 128, 127, 3)
    ]
    df = table(
        spark,
        "x array<array<double>>, y array<double>",
        [(x.tolist(), y.tolist()) for x, y in series],
    )
    models_col = boosting.boosted_trees(
        spark, F.col("x"), F.col("y"), F.lit([0]), 2, settings
    )
    for (x, y), (packed,) in zip(
        series, df.coalesce(1).select(models_col).collect(), strict=True
    ):
        (model,) = trees.unpack_models(packed, settings, 2)
        (expected,) = trees.fit(
            [(trees.bin_features(x, settings.max_bins), y)], settings
        )
        np.testing.assert_equal(vars(model), vars(expected))
