"""Reports across the three feeds, with one row per series identified by ``feed`` and ``series_id``."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideloom.functions.numbers import finite_or_null, is_plain_decimal
from tideloom.functions.times import parse_day_first
from tideloom.operators.fitting import OK, fit_outcomes
from tideloom.operators.profiles import series_extent, split_sizes
from tideloom.operators.series import holdout_split
from tideloom.operators.statistical import HOLT_WINTERS, SARIMA, forecast_statistical
from tideloom.plans import meters, requests, retail
from tideloom.session import run_concurrently
from tideloom.sources.tables import read_table, union_tables
from tideloom.spec import HOURLY, SeriesSpec
from tideloom.workspace import Workspace

_SPECS = {
    "requests": requests.HOURS,
    "retail": retail.PRODUCT_SPEC,
    "meters": meters.HOURLY_SPEC,
}


def with_feed_keys(df: DataFrame, feed: str, spec: SeriesSpec) -> DataFrame:
    """Replace the feed-specific key with ``feed`` and ``series_id`` so that feeds can be unioned."""
    (key,) = spec.keys
    return df.select(
        F.lit(feed).alias("feed"), F.col(key).cast("string").alias("series_id"), "*"
    ).drop(key)


def _union_feeds(dfs_by_feed: dict[str, DataFrame]) -> DataFrame:
    return union_tables(
        [with_feed_keys(df, feed, _SPECS[feed]) for feed, df in dfs_by_feed.items()]
    )


def feed_extents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and usable row counts and the time range of the usable rows for each series."""
    load_table = partial(read_table, spark, data_dir)
    sample_time = F.when(finite_or_null(F.col("requests")).isNotNull(), F.col("ts"))
    sale_time = F.when(retail.cleaning_outcome() == "kept", F.col("invoice_date"))
    reading_time = F.when(
        is_plain_decimal(F.col("global_active_power")),
        parse_day_first(F.col("reading_date"), F.col("reading_time")),
    )
    return _union_feeds(
        {
            "requests": series_extent(
                load_table("request_counts"), ["balancer_id"], sample_time
            ),
            "retail": series_extent(
                load_table("invoice_lines").filter(F.col("stock_code").isNotNull()),
                ["stock_code"],
                sale_time,
            ),
            "meters": series_extent(
                load_table("meter_readings"), ["meter_id"], reading_time
            ),
        }
    )


def _zero_valid_values(request_counts: DataFrame) -> DataFrame:
    """Replace finite values with 0 to reduce shuffle size while preserving the grid's steps and gaps."""
    return request_counts.withColumn(
        "requests", F.when(finite_or_null(F.col("requests")).isNotNull(), 0.0)
    )


def holdout_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each series' train/test split and flag forecast origins where interpolation leaks test data."""
    request_hours = (
        requests.build_interpolated_grid(
            _zero_valid_values(read_table(spark, data_dir, "request_counts"))
        )
        .groupBy("balancer_id", HOURLY.floor(F.col("ts")).alias("hour"))
        .agg(F.max_by("is_filled", "ts").alias("is_filled"))
        .withColumnRenamed("hour", "ts")
    )
    series_by_feed = {
        "requests": holdout_split(request_hours, requests.HOURS),
        "retail": retail.product_daily_series(spark, data_dir).withColumn(
            "is_filled", F.lit(False)
        ),
        "meters": meters.recent_hours(spark, data_dir),
    }

    def summarize_split(feed: str, spec: SeriesSpec) -> DataFrame:
        is_origin_filled = F.max_by(
            "is_filled", F.when(~F.col("is_test"), F.col(spec.time))
        )
        gap_at_origin = is_origin_filled.eqNullSafe(True).alias("gap_at_origin")
        return (
            series_by_feed[feed]
            .groupBy(*spec.keys)
            .agg(*split_sizes(spec), gap_at_origin)
        )

    return _union_feeds(
        {feed: summarize_split(feed, spec) for feed, spec in _SPECS.items()}
    )


def fit_convergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the balancers, products and meters whose Holt-Winters or seasonal ARIMA fit failed or was skipped.

    ``status`` is ``not_converged`` if the optimizer stopped before the loss converged, ``non_finite`` if the
    forecast contains non-finite values, and ``too_short`` if there was too little history to fit the model.
    """
    workspace = Workspace.scratch(spark, "convergence")
    feed_configs = {
        "requests": (requests.request_hourly_series, requests.MIN_TRAIN),
        "retail": (retail.product_daily_series, retail.MIN_TRAIN),
        "meters": (meters.recent_hours, meters.MIN_TRAIN),
    }

    def build_feed_report(feed: str) -> DataFrame:
        (build_series, min_train), spec = feed_configs[feed], _SPECS[feed]
        series = workspace.stage(feed, build_series(spark, data_dir))
        return fit_outcomes(
            series,
            forecast_statistical(series, spec, min_train),
            spec,
            [HOLT_WINTERS, SARIMA],
        )

    reports = run_concurrently(
        spark, [partial(build_feed_report, feed) for feed in feed_configs]
    )
    return _union_feeds(dict(zip(feed_configs, reports))).filter(F.col("status") != OK)
