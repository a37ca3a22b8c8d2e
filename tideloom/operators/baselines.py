"""Naive baseline forecasts for benchmarking fitted models. They use window expressions and need no Python UDFs."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tideloom.operators.series import steps_ahead
from tideloom.spec import SeriesSpec


def _expanding_window(spec: SeriesSpec) -> WindowSpec:
    return spec.timeline.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def step_number(spec: SeriesSpec) -> Column:
    """Return the forecast step ``h`` for each test row of a split series."""
    return (
        F.count(F.when(F.col("is_test"), 1)).over(_expanding_window(spec)).cast("int")
    )


def last_value(spec: SeriesSpec) -> Column:
    """Return the value at the forecast origin for each test row."""
    return F.last(F.when(~F.col("is_test"), F.col("y")), ignorenulls=True).over(
        _expanding_window(spec)
    )


def lagged_value(spec: SeriesSpec, periods: int) -> Column:
    """Return the value exactly ``periods`` earlier, or null if the history is too short or has a gap in that range."""
    is_exact = F.lag(spec.time, periods).over(spec.timeline) == spec.period.shift(
        F.col(spec.time), -periods
    )
    return F.when(is_exact, F.lag("y", periods).over(spec.timeline))


def seasonal_lags(spec: SeriesSpec) -> Column:
    """Return an array of values lagged by whole seasons, enough to cover the horizon."""
    return F.array(
        *(
            lagged_value(spec, offset + spec.season)
            for offset in range(0, spec.horizon, spec.season)
        )
    )


def select_seasonal_lag(lags: Column, spec: SeriesSpec, h: Column) -> Column:
    """Select the latest value from ``seasonal_lags`` that is available when forecasting ``h`` periods ahead."""
    return F.get(lags, F.floor((h - 1) / spec.season).cast("int"))


def last_season_value(spec: SeriesSpec) -> Column:
    """Return the matching value from the last training season for each test row."""
    return select_seasonal_lag(seasonal_lags(spec), spec, step_number(spec))


def _forecast_test_rows(
    series: DataFrame, spec: SeriesSpec, yhat: Column, min_train: int
) -> DataFrame:
    n_train = F.row_number().over(spec.timeline) - step_number(spec)
    forecasts = series.withColumns(
        {"h": step_number(spec), "yhat": yhat, "n_train": n_train}
    )
    is_eligible = F.col("is_test") & (F.col("n_train") >= min_train)
    return forecasts.filter(is_eligible).select(*spec.keys, "h", spec.time, "y", "yhat")


def forecast_naive(
    series: DataFrame, spec: SeriesSpec, min_train: int = 1
) -> DataFrame:
    """Forecast by repeating the last training value."""
    return _forecast_test_rows(series, spec, last_value(spec), max(min_train, 1))


def forecast_seasonal_naive(
    series: DataFrame,
    spec: SeriesSpec,
    min_train: int = 0,
    holdout_actuals: bool = False,
) -> DataFrame:
    """Forecast by repeating the last training season.

    With ``holdout_actuals``, each test row instead uses the actual from one season earlier, even if that falls
    in the holdout. This simulates refreshing the forecast every season.
    """
    if holdout_actuals:
        return _forecast_test_rows(
            series, spec, lagged_value(spec, spec.season), min_train
        )
    return _forecast_test_rows(
        series, spec, last_season_value(spec), max(min_train, spec.season)
    )


def rolling_baselines(
    series: DataFrame, spec: SeriesSpec, is_origin: Column
) -> DataFrame:
    """Compute both baselines at each selected origin with a full season of history and a full horizon of actuals.

    Returns (keys, origin_time, model, h, y, yhat).
    """
    window_values = F.collect_list("y").over(
        spec.timeline.rowsBetween(1 - spec.season, spec.horizon)
    )
    values, h = F.col("values"), F.col("h")
    return (
        series.withColumn("values", window_values)
        .filter(is_origin & (F.size(values) == spec.season + spec.horizon))
        .select(
            *spec.keys, F.col(spec.time).alias("origin_time"), values, steps_ahead(spec)
        )
        .withColumns(
            {
                "y": values[spec.season - 1 + h],
                "naive": values[spec.season - 1],
                "seasonal_naive": values[(h - 1) % spec.season],
            }
        )
        .unpivot(
            [*spec.keys, "origin_time", "h", "y"],
            ["naive", "seasonal_naive"],
            "model",
            "yhat",
        )
    )
