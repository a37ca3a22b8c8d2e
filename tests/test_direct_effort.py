"""Check that a long horizon does not multiply the rows going through the shuffle and feature generation."""

from tests.series_builders import collect_column, hourly_spec, split
from tests.test_boosted_forecasts import FEATURES, SETTINGS, make_seasonal_values
from tideloom.operators import boosted, fitting
from tideloom.operators.features import add_features


def test_direct_forecast_computes_features_once_for_all_steps(spark, monkeypatch):
    spec = hourly_spec(season=6, horizon=48)
    row_counts = []

    def add_features_spy(df, *args):
        row_counts.append(df.count())
        return add_features(df, *args)

    monkeypatch.setattr(fitting, "add_features", add_features_spy)
    forecasts_df = boosted.forecast_direct(
        split(spark, spec, {"a": make_seasonal_values(0, 150)}),
        spec,
        FEATURES,
        SETTINGS,
    )
    assert row_counts == [150]
    assert collect_column(forecasts_df, "n_fit") == [
        102 - FEATURES.lookback - h for h in range(1, 49)
    ]
