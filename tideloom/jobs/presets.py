"""Backtest presets for the three feeds.

By default, models never train on test values and the recursive model uses up-to-date features. ``holdout_targets``
and ``stale_origin`` restore the target leakage and stale features of the *original method*, so that earlier results
can be reproduced.
"""

import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideloom.jobs.backtest import BacktestConfig
from tideloom.operators.baselines import forecast_naive, forecast_seasonal_naive
from tideloom.operators.boosted import forecast_direct, forecast_recursive
from tideloom.operators.evaluation import min_by_error
from tideloom.operators.series import resample_mean, time_span, to_points
from tideloom.plans import meters, requests, retail
from tideloom.sources.csv import read_csv
from tideloom.sources.exports import METER_EXPORT, REQUEST_EXPORT, read_exports
from tideloom.sources.tables import INVOICE_FIELDS, SCHEMAS, read_parquet, table_path
from tideloom.sources.workbooks import INVOICE_HEADERS
from tideloom.spec import SeriesSpec
from tideloom.workspace import create_scratch_dir


def _raw_aggregates(spec: SeriesSpec) -> dict[str, Column]:
    return {"n_raw": F.count("*"), **time_span(spec)}


def _hourly_totals(counts: DataFrame) -> DataFrame:
    return requests.hourly_totals(
        counts,
        samples=F.sort_array(F.collect_list("y")),
        **_raw_aggregates(requests.HOURS),
    )


def _daily_totals(lines: DataFrame, spec: SeriesSpec) -> DataFrame:
    return retail.daily_totals(lines, spec, **_raw_aggregates(spec))


def _hourly_means_from_text(readings: DataFrame) -> DataFrame:
    return meters.hourly_means_with_span(readings).withColumn("n_raw", F.col("n_rows"))


def _hourly_means_from_exports(readings: DataFrame) -> DataFrame:
    points = to_points(readings, meters.HOURLY_SPEC, "ts", METER_EXPORT.main_measure)
    return resample_mean(
        points, meters.HOURLY_SPEC, **_raw_aggregates(meters.HOURLY_SPEC)
    )


def retail_backtest(
    spec: SeriesSpec,
    start: datetime.date | None = retail.FIRST_DAY,
    end: datetime.date | None = retail.LAST_DAY,
    holdout_targets: bool = False,
) -> BacktestConfig:
    """Build the backtest config for daily units sold over a date range.

    The metric is WAPE because days when the store is closed make per-day percentage errors meaningless.
    The baseline for total demand is the value one week earlier, which uses holdout actuals after the first test week.
    More granular series use their last training week as the baseline.
    """
    aggregate_daily = partial(_daily_totals, spec=spec)
    return BacktestConfig(
        spec=spec,
        loaders={
            "parquet": lambda spark, path: aggregate_daily(
                read_parquet(spark, path, "invoice_lines")
            ),
            "csv": lambda spark, path: aggregate_daily(
                read_csv(spark, path, INVOICE_FIELDS, INVOICE_HEADERS)
            ),
        },
        split=partial(retail.split_days, spec=spec, start=start, end=end),
        baseline_name="seasonal_naive",
        baseline=partial(
            forecast_seasonal_naive, holdout_actuals=spec == retail.TOTAL_SPEC
        ),
        boosted=partial(
            forecast_direct,
            features=retail.FEATURES,
            settings=retail.TREES,
            holdout_targets=holdout_targets,
        ),
        metric="wape",
        min_train=retail.MIN_TRAIN,
        chart_history=retail.CHART_HISTORY,
        profiled="series",
    )


def request_backtest(
    device: int | str | None = None, stale_origin: bool = False
) -> BacktestConfig:
    """Build the backtest config for hourly requests per balancer, with the last value as the baseline.

    See ``ExportLayout`` for ``device``.
    """
    layout = REQUEST_EXPORT.with_device(device)
    return BacktestConfig(
        spec=requests.HOURS,
        loaders={
            "parquet": lambda spark, path: _hourly_totals(
                read_parquet(spark, path, "request_counts")
            ),
            "csv": lambda spark, path: _hourly_totals(
                read_csv(spark, path, SCHEMAS["request_counts"])
            ),
            "exports": lambda spark, path: _hourly_totals(
                read_exports(spark, path, layout)
            ),
        },
        split=requests.split_hours,
        baseline_name="naive",
        baseline=forecast_naive,
        boosted=partial(
            forecast_recursive,
            features=requests.FEATURES,
            settings=requests.TREES,
            stale_origin=stale_origin,
        ),
        metric="mape",
        min_train=requests.MIN_TRAIN,
        chart_history=96,
        profiled="rollup",
    )


def meter_backtest(
    device: int | str | None = None, holdout_targets: bool = False
) -> BacktestConfig:
    """Build the backtest config for hourly mean power per meter, with the previous day as the baseline.

    See ``ExportLayout`` for ``device``.
    """
    layout = METER_EXPORT.with_device(device)
    return BacktestConfig(
        spec=meters.HOURLY_SPEC,
        loaders={
            "parquet": lambda spark, path: _hourly_means_from_text(
                read_parquet(spark, path, "meter_readings")
            ),
            "exports": lambda spark, path: _hourly_means_from_exports(
                read_exports(spark, path, layout)
            ),
        },
        split=meters.split_recent_hours,
        baseline_name="seasonal_naive",
        baseline=partial(forecast_seasonal_naive, holdout_actuals=True),
        boosted=partial(
            forecast_direct,
            features=meters.FEATURES,
            settings=meters.TREE_SETTINGS,
            holdout_targets=holdout_targets,
        ),
        metric="wape",
        min_train=meters.MIN_TRAIN,
        chart_history=96,
        profiled="rollup",
    )


REQUESTS = request_backtest()
RETAIL_TOTAL = retail_backtest(retail.TOTAL_SPEC)
RETAIL_PRODUCTS = retail_backtest(retail.PRODUCT_SPEC)
METERS = meter_backtest()


def request_volume_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest four 48-hour forecasts of each load balancer's hourly requests."""
    return REQUESTS.run(
        spark,
        table_path(data_dir, "request_counts"),
        create_scratch_dir(spark, "requests"),
    )


def retail_total_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest four 14-day forecasts of the total units sold per day."""
    scored = RETAIL_TOTAL.run(
        spark,
        table_path(data_dir, "invoice_lines"),
        create_scratch_dir(spark, "retail"),
    )
    return scored.drop("scope")


def product_demand_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest four 14-day forecasts of every product's daily units and flag the one with the lowest MAE."""
    scored = RETAIL_PRODUCTS.run(
        spark,
        table_path(data_dir, "invoice_lines"),
        create_scratch_dir(spark, "products"),
    )
    return scored.withColumn(
        "is_best",
        F.col("model") == min_by_error("mae").over(retail.PRODUCT_SPEC.whole)["model"],
    )


def household_load_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest four 48-hour forecasts of each meter's hourly mean power."""
    return METERS.run(
        spark,
        table_path(data_dir, "meter_readings"),
        create_scratch_dir(spark, "meters"),
    )


def _build_chart_table(
    backtest: BacktestConfig, spark: SparkSession, path: str
) -> DataFrame:
    output_dir = create_scratch_dir(spark, "chart")
    backtest.run(spark, path, output_dir)
    return spark.read.parquet(f"{output_dir}/chart")


def request_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data per balancer: the last 96 training hours, holdout actuals and the three fitted forecasts."""
    return _build_chart_table(REQUESTS, spark, table_path(data_dir, "request_counts"))


def retail_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data for total demand: the last 60 training days, holdout actuals and the fitted forecasts."""
    return _build_chart_table(
        RETAIL_TOTAL, spark, table_path(data_dir, "invoice_lines")
    ).drop("scope")


def meter_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return chart data per meter: the last 96 training hours, holdout actuals and the three fitted forecasts."""
    return _build_chart_table(METERS, spark, table_path(data_dir, "meter_readings"))
