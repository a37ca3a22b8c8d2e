import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.awkward_tables import HOUR
from tests.series_builders import MONDAY, collect_column, hourly_spec, split, table
from tideloom.operators.baselines import forecast_naive, forecast_seasonal_naive
from tideloom.operators.evaluation import (
    align_with_actuals,
    comparison_table,
    leaderboard,
    min_by_error,
    top_features,
)
from tideloom.sources.tables import union_tables

SPEC = hourly_spec()


@pytest.fixture
def counting(spark):
    return split(spark, SPEC, {"a": range(1, 11)})


def make_forecasts_df(spark, hours, model="m", values=None):
    rows = [
        ("a", model, MONDAY + hour * HOUR, yhat)
        for hour, yhat in zip(hours, values or [0] * len(hours))
    ]
    return table(
        spark, "name string, model string, ts timestamp_ntz, yhat double", rows
    )


def test_baselines(counting):
    assert collect_column(forecast_naive(counting, SPEC), "yhat") == [6, 6, 6, 6]
    assert collect_column(forecast_seasonal_naive(counting, SPEC), "yhat") == [
        5,
        6,
        5,
        6,
    ]
    assert collect_column(
        forecast_seasonal_naive(counting, SPEC, holdout_actuals=True), "yhat"
    ) == [5, 6, 7, 8]
    assert forecast_naive(counting, SPEC, min_train=7).isEmpty()


def test_seasonal_naive_does_not_substitute_adjacent_periods(counting):
    with_gap_df = counting.filter("y <> 6")
    assert collect_column(
        forecast_seasonal_naive(with_gap_df, SPEC, holdout_actuals=True), "yhat"
    ) == [None, None, 7, 8]


def test_seasonal_naive_supports_horizon_with_partial_season(spark):
    spec = hourly_spec(season=2, horizon=5)
    assert collect_column(
        forecast_seasonal_naive(split(spark, spec, {"a": range(1, 9)}), spec), "yhat"
    ) == [2, 3, 2, 3, 2]


@pytest.mark.parametrize(
    "hours",
    [[20, 21, 22, 23], [5, 6, 7, 8], [6, 7, 8], [6, 7, 8, 8], [6, 7, 8, 9, 10]],
    ids=["disjoint", "shifted", "short", "repeated", "long"],
)
def test_misaligned_forecast_raises(spark, counting, hours):
    with pytest.raises(
        SparkRuntimeException, match="differ from the test rows for a, m"
    ):
        leaderboard(
            align_with_actuals(make_forecasts_df(spark, hours), counting, SPEC),
            SPEC,
            "wape",
            "m",
        ).collect()


def test_leaderboard_ranks_ties_equally_and_leaves_incomplete_forecasts_unranked(
    spark, counting
):
    predictions = {
        "base": [6] * 4,
        "good": [7, 8, 9, 9],
        "also": [7, 8, 9, 11],
        "broken": [7, 8, 9, None],
    }
    forecast_dfs = [
        make_forecasts_df(spark, range(6, 10), model, values)
        for model, values in predictions.items()
    ]
    scores_df = leaderboard(
        align_with_actuals(union_tables(forecast_dfs), counting, SPEC),
        SPEC,
        "wape",
        "base",
    )
    assert {row.model: (row.mae, row.place) for row in scores_df.collect()} == {
        "also": (0.25, 1),
        "good": (0.25, 1),
        "base": (2.5, 3),
        "broken": (None, None),
    }
    assert collect_column(scores_df, "baseline_wape", ("model",)) == pytest.approx(
        [1000 / 34] * 4
    )
    assert scores_df.agg(min_by_error("mae")["model"]).first()[0] == "also"


def test_top_features_breaks_ties_by_name(spark):
    importances = F.create_map(
        *map(F.lit, ["lag_2", 0.25, "lag_12", 0.25, "hour", 0.0, "dow", 0.5])
    )
    forecasts_df = table(spark, "name string, h int", [("a", 1), ("a", 2)]).withColumn(
        "importances", importances
    )
    assert collect_column(
        top_features(forecasts_df, SPEC, 3), "feature", ("place",)
    ) == ["dow", "lag_12", "lag_2"]


def test_comparison_table_includes_recent_history_actuals_and_forecasts(
    spark, counting
):
    comparison_df = comparison_table(
        counting, make_forecasts_df(spark, range(6, 10)), SPEC, history=2
    )
    assert collect_column(comparison_df, "value", ("curve", "ts")) == [
        7,
        8,
        9,
        10,
        5,
        6,
        0,
        0,
        0,
        0,
    ]
