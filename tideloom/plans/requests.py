"""Load-balancer traffic: five-minute request counts, forecast as hourly totals 48 hours ahead."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideloom.functions.numbers import finite_or_null
from tideloom.models.trees import TreeSettings
from tideloom.operators import boosted
from tideloom.operators.baselines import forecast_naive
from tideloom.operators.cleaning import delivery_sort_key
from tideloom.operators.evaluation import top_features
from tideloom.operators.features import FeatureSet, add_features, training_rows
from tideloom.operators.grid import (
    BLOCK_KEYS,
    repartition_by_block,
    grid_bounds,
    grid_segments,
    filter_to_grid,
    regularize,
)
from tideloom.operators.profiles import describe
from tideloom.operators.series import (
    repartition_by_series,
    holdout_split,
    sum_by_period,
)
from tideloom.operators.statistical import forecast_holt_winters, forecast_sarima
from tideloom.session import parallelism
from tideloom.sources.tables import read_table, union_tables
from tideloom.spec import FIVE_MINUTES, HOURLY, SeriesSpec
from tideloom.workspace import Workspace

SAMPLE_SPEC = SeriesSpec(("balancer_id",), "ts", FIVE_MINUTES, season=288, horizon=576)
HOURS = SeriesSpec(("balancer_id",), "ts", HOURLY, season=24, horizon=48)

# Features and hyperparameters for the boosted model. Lags and rolling window widths are in hours.
FEATURES = FeatureSet(
    lags=(1, 2, 3, 6, 12, 24, 48), widths=(6, 24), calendar=("hour", "dow")
)
TREES = TreeSettings(trees=300, depth=4)

# Default Holt-Winters smoothing parameters for level, trend and seasonality.
SMOOTHING_WEIGHTS = (0.3, 0.01, 0.2)

# Three days of history: two for the longest lag and one for training rows.
MIN_TRAIN = 72

# A balancer is a hot key if its deliveries for any day exceed ten times the expected daily sample count.
FLOOD_DELIVERIES = 10 * SAMPLE_SPEC.season
_HOT_KEYS_PER_TASK = 10


def deduplicate_deliveries(request_counts: DataFrame, *extra_keys: str) -> DataFrame:
    """Keep the latest delivery for each balancer and timestamp, preserving the feed's columns."""
    latest = request_counts.groupBy(*SAMPLE_SPEC.row_key, *extra_keys).agg(
        F.max(delivery_sort_key("requests")).alias("winner")
    )
    return latest.select(
        *SAMPLE_SPEC.row_key, "winner.requests", "winner.received_at", *extra_keys
    )


def latest_samples(request_counts: DataFrame, *extra_keys: str) -> DataFrame:
    """Return the latest delivered value as ``y`` for each balancer and timestamp."""
    return deduplicate_deliveries(request_counts, *extra_keys).select(
        *SAMPLE_SPEC.row_key, F.col("requests").alias("y"), *extra_keys
    )


def daily_delivery_stats(request_counts: DataFrame) -> DataFrame:
    """Return ``n_deliveries`` and the first and last timestamps (``ts``, ``last_ts``) per balancer and day."""
    by_day = request_counts.groupBy(
        "balancer_id", F.col("ts").cast("date").alias("day")
    )
    return by_day.agg(
        F.count("*").alias("n_deliveries"),
        F.min("ts").alias("ts"),
        F.max("ts").alias("last_ts"),
    )


def deduplicate_hot_keys(request_counts: DataFrame, days: DataFrame) -> DataFrame:
    """Deduplicate hot keys to limit shuffle skew. ``days`` is the output of ``daily_delivery_stats``.

    Balancers with many redeliveries are deduplicated early by partial aggregation, which does not change which
    delivery is ultimately kept. Only the hottest keys are selected, a few per task, so the collected list does
    not grow with the feed and no remaining balancer-day can overload a task.
    """
    hot_days_by_balancer = days.filter(
        F.col("n_deliveries") > FLOOD_DELIVERIES
    ).groupBy("balancer_id")
    ranked_balancers = hot_days_by_balancer.agg(
        F.max("n_deliveries").alias("most")
    ).orderBy(F.desc("most"))
    hot_keys = [
        row.balancer_id
        for row in ranked_balancers.take(
            _HOT_KEYS_PER_TASK * parallelism(request_counts.sparkSession)
        )
    ]
    if not hot_keys:
        return request_counts
    is_hot_key = F.col("balancer_id").isin(hot_keys).eqNullSafe(True)
    return union_tables(
        [
            request_counts.filter(~is_hot_key),
            deduplicate_deliveries(request_counts.filter(is_hot_key)),
        ]
    )


def build_interpolated_grid(request_counts: DataFrame) -> DataFrame:
    """Deduplicate deliveries and interpolate them on a complete five-minute grid.

    An initial scan finds the grid bounds and hot keys. Deduplication and grid construction then share one shuffle.
    """
    daily_stats = Workspace.scratch(request_counts.sparkSession, "deliveries").stage(
        "days", daily_delivery_stats(request_counts)
    )
    samples = latest_samples(
        repartition_by_block(
            deduplicate_hot_keys(request_counts, daily_stats), SAMPLE_SPEC
        ),
        *BLOCK_KEYS,
    )
    return regularize(
        samples, SAMPLE_SPEC, grid_bounds(daily_stats, SAMPLE_SPEC, "last_ts")
    )


def hourly_totals(request_counts: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Sum requests per balancer and clock hour. The underlying grid is complete, so no hour is missing."""
    return sum_by_period(build_interpolated_grid(request_counts), HOURS, **extra_aggs)


def split_hours(totals: DataFrame) -> DataFrame:
    return holdout_split(
        repartition_by_series(totals.select(*HOURS.row_key, "y"), HOURS), HOURS
    )


def request_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex each balancer's samples to a complete five-minute grid and interpolate missing values."""
    return build_interpolated_grid(read_table(spark, data_dir, "request_counts")).drop(
        "is_filled"
    )


def request_hourly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each balancer's gap-filled samples by hour, including partial hours, and hold out the last 48 hours."""
    return split_hours(hourly_totals(read_table(spark, data_dir, "request_counts")))


def request_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, with exact quartiles, for each balancer's gap-filled five-minute counts."""
    return request_grid(spark, data_dir).groupBy("balancer_id").agg(*describe())


def request_daily_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize five-minute load across all balancers, per day and overall, with quartiles within 1% rank error."""
    non_null_samples = request_grid(spark, data_dir).filter(F.col("y").isNotNull())
    daily_stats = (
        non_null_samples.withColumn("day", F.col("ts").cast("date"))
        .rollup("day")
        .agg(*describe(rank_error=0.002))
    )
    period = F.coalesce(F.col("day").cast("string"), F.lit("all"))
    return daily_stats.select(period.alias("period"), "*").drop("day", "y_std")


def request_grid_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each balancer's duplicates, conflicts, off-grid timestamps and gaps, which grid construction silently fixes."""
    request_counts = read_table(spark, data_dir, "request_counts")
    samples = latest_samples(request_counts)
    bounds = grid_bounds(request_counts, SAMPLE_SPEC)
    value = finite_or_null(F.col("requests"))
    n_times = F.col("n_times")
    n_present = F.col("n_present")
    raw_stats = (
        request_counts.groupBy(*SAMPLE_SPEC.row_key)
        .agg(
            F.count("*").alias("copies"),
            (F.min(value) < F.max(value)).alias("conflicts"),
        )
        .groupBy("balancer_id")
        .agg(
            F.sum("copies").alias("n_rows"),
            F.count("*").alias("n_times"),
            F.count_if("conflicts").alias("n_clashes"),
        )
    )
    on_grid_counts = (
        filter_to_grid(samples, bounds, SAMPLE_SPEC)
        .groupBy("balancer_id")
        .agg(F.count("*").alias("n_present"), F.count("y").alias("n_known"))
    )
    gap_length = F.col("steps") - F.col("y").isNotNull().cast("int")
    grid_stats = (
        grid_segments(samples, bounds, SAMPLE_SPEC)
        .groupBy("balancer_id")
        .agg(F.sum("steps").alias("grid_steps"), F.max(gap_length).alias("longest_gap"))
    )
    audit_stats = raw_stats.join(on_grid_counts, "balancer_id").join(
        grid_stats, "balancer_id"
    )
    return audit_stats.select(
        "balancer_id",
        "n_rows",
        (F.col("n_rows") - n_times).alias("repeated_rows"),
        F.col("n_clashes").alias("conflicting_times"),
        "grid_steps",
        (n_times - n_present).alias("off_grid_times"),
        (F.col("grid_steps") - n_present).alias("absent_steps"),
        (n_present - F.col("n_known")).alias("null_steps"),
        "longest_gap",
    )


def request_daily_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each balancer's load by hour of day, relative to its mean, and flag its earliest peak hour."""
    by_hour = request_hourly_series(spark, data_dir).groupBy(
        "balancer_id", F.hour("ts").alias("hour")
    )
    hourly_stats = by_hour.agg(
        F.count("*").alias("n_hours"),
        F.avg("y").alias("y_mean"),
        F.max("y").alias("y_max"),
        F.sum("y").alias("total"),
    )
    overall_mean = F.sum("total").over(HOURS.whole) / F.sum("n_hours").over(HOURS.whole)
    peak_mean = F.max("y_mean").over(HOURS.whole)
    return (
        hourly_stats.withColumn("cycle_index", F.try_divide("y_mean", overall_mean))
        .withColumn(
            "peak_hour",
            F.when(
                peak_mean - F.col("y_mean") <= 1e-9 * F.abs(peak_mean), F.col("hour")
            ),
        )
        .withColumn("is_peak", F.col("hour") == F.min("peak_hour").over(HOURS.whole))
        .drop("total", "peak_hour")
    )


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive lag, rolling and calendar features for every balancer and hour."""
    return add_features(request_hourly_series(spark, data_dir), HOURS, FEATURES)


def request_training_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled training rows for each balancer's one-step-ahead boosted model."""
    return training_rows(request_features(spark, data_dir), HOURS, FEATURES)


def request_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each balancer's holdout hours by repeating its last training value."""
    return forecast_naive(request_hourly_series(spark, data_dir), HOURS)


def request_holt_winters_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each balancer using Holt-Winters with the default smoothing parameters."""
    forecasts = forecast_holt_winters(
        request_hourly_series(spark, data_dir), HOURS, candidates=[SMOOTHING_WEIGHTS]
    )
    return forecasts.select("balancer_id", "h", "ts", "yhat", "sse")


def request_sarima_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seasonal ARIMA (2,1,2)(1,1,1,24) to each balancer by conditional least squares and forecast."""
    forecasts = forecast_sarima(
        request_hourly_series(spark, data_dir), HOURS, MIN_TRAIN, likelihood=False
    )
    coefficients = ("p1", "p2", "sp", "q1", "q2", "sq")
    return forecasts.select(
        "balancer_id",
        "h",
        "ts",
        "y",
        "n_train",
        "css_zero",
        *coefficients,
        "css",
        "yhat",
    )


def _forecast_boosted(
    spark: SparkSession, data_dir: str, **strategies: boosted.Strategy
) -> DataFrame:
    series = request_hourly_series(spark, data_dir)
    return boosted.forecast_with_one_model(
        series, HOURS, FEATURES, TREES, strategies, MIN_TRAIN
    )


def request_boosted_one_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit boosted trees per balancer and predict each holdout hour from the preceding actuals."""
    forecasts = _forecast_boosted(spark, data_dir, yhat=boosted.from_actuals)
    return forecasts.select(
        "balancer_id", "ts", "y", "n_fit", "label_std", "fit_rmse", "yhat"
    )


def request_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 48 hours per balancer with one boosted model, feeding each prediction back as history."""
    return _forecast_boosted(spark, data_dir, yhat=boosted.recursively).select(
        "balancer_id", "h", "ts", "y", "yhat"
    )


def request_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the eight features with the highest average split gain in each balancer's boosted model."""
    return top_features(
        _forecast_boosted(spark, data_dir, yhat=boosted.from_actuals), HOURS
    )


def recursive_staleness_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the MAE of recursive forecasts using fresh features and features that are one hour stale."""
    forecasts = _forecast_boosted(
        spark, data_dir, yhat=boosted.recursively, stale_yhat=boosted.recursively_stale
    )
    comparison = forecasts.select(
        "balancer_id", "h", "ts", "y", F.col("yhat").alias("fresh_yhat"), "stale_yhat"
    )
    errors = {
        kind: F.abs(F.col("y") - F.col(f"{kind}_yhat")) for kind in ("fresh", "stale")
    }
    return comparison.withColumns(
        {
            f"{kind}_mae": F.avg(error).over(HOURS.whole_in_order)
            for kind, error in errors.items()
        }
    )
