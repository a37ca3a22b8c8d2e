"""Household power plans: parse text meter readings and forecast hourly mean kilowatts 48 hours ahead."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideloom.functions import metrics
from tideloom.functions.numbers import is_plain_decimal, partial_sums
from tideloom.functions.times import is_time_of_day, parse_day_first
from tideloom.models.sarima import TYPICAL_COEFFICIENTS
from tideloom.models.trees import TreeSettings
from tideloom.operators.baselines import forecast_seasonal_naive, rolling_baselines
from tideloom.operators.boosted import forecast_direct, min_direct_train_rows
from tideloom.operators.cleaning import drop_missing, with_columns_once
from tideloom.operators.evaluation import top_features
from tideloom.operators.features import (
    FeatureSet,
    add_features,
    direct_training_set,
    origin_rows,
)
from tideloom.operators.profiles import autocorrelation, describe
from tideloom.operators.series import (
    repartition_by_series,
    holdout_split,
    interpolate_and_split,
    interpolate_gaps,
    merge_means,
    tail,
    with_next_point,
)
from tideloom.operators.statistical import forecast_holt_winters, forecast_sarima
from tideloom.sources.tables import read_table
from tideloom.spec import HOURLY, SeriesSpec

HOURLY_SPEC = SeriesSpec(("meter_id",), "ts", HOURLY, season=24, horizon=48)

# Features and hyperparameters for the boosted models. Lags and rolling window widths are in hours.
FEATURES = FeatureSet(
    lags=(1, 2, 3, 6, 12, 24, 48, 168),
    widths=(6, 24),
    calendar=("hour", "dow", "is_weekend"),
)
TREE_SETTINGS = TreeSettings(trees=200, depth=3)
MIN_TRAIN = min_direct_train_rows(HOURLY_SPEC, FEATURES)

# Household usage drifts seasonally, so the models use only the latest 90 days' worth of observed hours.
RECENT_HOURS = 90 * 24


def parse_power_readings(readings: DataFrame) -> DataFrame:
    """Parse readings into (meter_id, ts, kw), keeping those with a valid timestamp and a plain decimal power value."""
    power = F.col("global_active_power")
    parsed = with_columns_once(
        readings.filter(is_plain_decimal(power)),
        ts=parse_day_first(F.col("reading_date"), F.col("reading_time")),
    )
    return drop_missing(parsed, ["ts"]).select(
        "meter_id", "ts", power.cast("double").alias("kw")
    )


def hourly_partial_sums(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute mergeable hourly sums of the readings that ``parse_power_readings`` accepts.

    Grouping on the raw strings parses the date once per hour instead of once per reading, which halves the cost of
    the scan. As a result, an hour whose date appears in two formats produces two rows.
    """
    time = F.col("reading_time")
    power = F.col("global_active_power")
    partials = (
        readings.filter(is_time_of_day(time) & is_plain_decimal(power))
        .withColumn("kw", power.cast("double"))
        .groupBy(
            "meter_id", "reading_date", F.substring_index(time, ":", 1).alias("hour")
        )
        .agg(*partial_sums(F.col("kw")), *extra_aggs)
    )
    parsed = with_columns_once(
        partials,
        ts=parse_day_first(F.col("reading_date"), F.concat("hour", F.lit(":00:00"))),
    )
    return drop_missing(parsed, ["ts"]).drop("reading_date", "hour")


def hourly_means(readings: DataFrame) -> DataFrame:
    return merge_means(
        repartition_by_series(hourly_partial_sums(readings), HOURLY_SPEC), HOURLY_SPEC
    )


def hourly_means_with_span(readings: DataFrame) -> DataFrame:
    """Compute ``hourly_means`` plus the exact timestamps of each hour's first and last reading."""
    minute, second = (
        F.substring("reading_time", start, 2).cast("int") for start in (-5, -2)
    )
    offset_seconds = 60 * minute + second
    partials = hourly_partial_sums(
        readings,
        F.min(offset_seconds).alias("first"),
        F.max(offset_seconds).alias("last"),
    )
    # Build intervals after aggregating: they require a decimal conversion, which is too slow to run per reading.
    first_ts, last_ts = (
        F.col("ts") + F.make_dt_interval(secs=seconds)
        for seconds in (F.min("first"), F.max("last"))
    )
    span_aggs = first_ts.alias("first_ts"), last_ts.alias("last_ts")
    return merge_means(
        repartition_by_series(partials, HOURLY_SPEC), HOURLY_SPEC, *span_aggs
    )


def split_recent_hours(means: DataFrame) -> DataFrame:
    """Keep the most recent hours, interpolate gaps, then split into train and test rows.

    Interpolation runs before the split, so a gap spanning the forecast origin is filled partly from test data.
    """
    return holdout_split(
        interpolate_gaps(tail(means, HOURLY_SPEC, RECENT_HOURS), HOURLY_SPEC).drop(
            "observed"
        ),
        HOURLY_SPEC,
    )


def clean_meter_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse text readings into timestamped kilowatt values, dropping missing and malformed readings."""
    return parse_power_readings(read_table(spark, data_dir, "meter_readings"))


def meter_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each meter's full history to hourly mean power, omitting empty hours."""
    return hourly_means(
        read_table(spark, data_dir, "meter_readings")
    ).withColumnRenamed("n_rows", "n_readings")


def meter_recent_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each meter's latest 2,160 observed hours, interpolate the gaps and hold out the last 48 hours."""
    return interpolate_and_split(
        tail(meter_hourly_means(spark, data_dir), HOURLY_SPEC, RECENT_HOURS),
        HOURLY_SPEC,
    ).drop("observed")


def recent_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the same rows as ``meter_recent_series``, partitioned by meter for downstream windows and model fits."""
    return split_recent_hours(meter_hourly_means(spark, data_dir))


def meter_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each meter's hourly mean power over its full history, with exact quartiles."""
    return meter_hourly_means(spark, data_dir).groupBy("meter_id").agg(*describe())


def meter_power_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each meter's raw readings in one pass, with approximate quartiles within 0.5% rank error."""
    return (
        clean_meter_readings(spark, data_dir)
        .groupBy("meter_id")
        .agg(*describe("kw", rank_error=0.001))
    )


def meter_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each meter's gaps (consecutive hours with no valid reading), with the load before and after each."""
    ts, next_time = F.col("ts"), F.col("next_time")
    gaps = with_next_point(meter_hourly_means(spark, data_dir), HOURLY_SPEC).select(
        "meter_id",
        HOURLY.shift(ts, 1).alias("first_ts"),
        HOURLY.shift(next_time, -1).alias("last_ts"),
        (HOURLY.steps_between(ts, next_time) - 1).alias("n_hours"),
        F.col("y").alias("y_before"),
        F.col("next_y").alias("y_after"),
    )
    return gaps.filter(F.col("n_hours") > 0)


def meter_lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each meter's autocorrelation at lags up to one week, to validate the seasonal period and lag features."""
    train_series = recent_hours(spark, data_dir).filter(~F.col("is_test"))
    return autocorrelation(train_series, HOURLY_SPEC, max_lag=168).withColumnRenamed(
        "lag", "lag_hours"
    )


def meter_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive lag, rolling and calendar features for every meter and recent hour, with a lookback of up to one week."""
    return add_features(
        recent_hours(spark, data_dir).drop("is_filled"), HOURLY_SPEC, FEATURES
    )


def meter_direct_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training set per meter and horizon step, flagging targets that fall in the holdout."""
    training_set = direct_training_set(
        meter_features(spark, data_dir), HOURLY_SPEC, FEATURES, holdout_targets=True
    )
    return training_set.withColumnRenamed("target_time", "target_ts")


def meter_origin_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the direct models' prediction inputs: each meter's features at the forecast origin, per horizon step."""
    origin_features = origin_rows(
        meter_features(spark, data_dir), HOURLY_SPEC, FEATURES
    )
    return origin_features.withColumnsRenamed(
        {"origin_time": "origin_ts", "target_time": "target_ts"}
    )


def meter_day_earlier_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each holdout hour with the value from exactly 24 hours earlier, even if that is also in the holdout."""
    return forecast_seasonal_naive(
        recent_hours(spark, data_dir), HOURLY_SPEC, holdout_actuals=True
    ).drop("h")


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the 48-hour baselines from the end of every day, to assess how representative a single holdout is."""
    forecasts = rolling_baselines(
        recent_hours(spark, data_dir), HOURLY_SPEC, F.hour("ts") == 23
    )
    backtests = forecasts.groupBy(
        "meter_id", F.col("origin_time").alias("origin_ts"), "model"
    )
    return backtests.agg(*metrics.get_metric_columns("mae", "rmse", "wape"))


def meter_holt_winters_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each meter with Holt-Winters, using least-squares weights and its first two days for initialisation."""
    forecasts = forecast_holt_winters(
        recent_hours(spark, data_dir), HOURLY_SPEC, estimate_start=False
    )
    return forecasts.select(
        "meter_id", "h", "ts", "y", "n_train", "alpha", "beta", "gamma", "sse", "yhat"
    )


def meter_sarima_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each meter with seasonal ARIMA (2,1,2)(1,1,1,24) using typical coefficients, without fitting."""
    series = recent_hours(spark, data_dir)
    forecasts = forecast_sarima(
        series, HOURLY_SPEC, coefficients=TYPICAL_COEFFICIENTS, likelihood=False
    )
    return forecasts.select("meter_id", "h", "ts", "yhat", "css")


def meter_direct_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 48 hours per meter with a separate boosted model for each horizon step."""
    forecasts = forecast_direct(
        recent_hours(spark, data_dir), HOURLY_SPEC, FEATURES, TREE_SETTINGS
    )
    target_std = F.col("label_std").alias("target_std")
    return forecasts.select(
        "meter_id", "h", "ts", "y", "n_fit", target_std, "fit_rmse", "yhat"
    )


def meter_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the eight most important features in each meter's one-hour-ahead boosted model."""
    forecasts = forecast_direct(
        recent_hours(spark, data_dir), HOURLY_SPEC, FEATURES, TREE_SETTINGS, last_step=1
    )
    return top_features(forecasts, HOURLY_SPEC)
