"""Wholesale demand: 14-day forecasts of daily units from invoice lines, in total and per product."""

import datetime
from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tideloom.functions import metrics
from tideloom.functions.numbers import is_positive
from tideloom.models.holt_winters import WEIGHT_GRID, WEIGHT_NAMES
from tideloom.models.trees import TreeSettings
from tideloom.operators import baselines
from tideloom.operators.boosted import (
    forecast_direct,
    forecast_recursive,
    min_direct_train_rows,
)
from tideloom.operators.cleaning import drop_cancellations, drop_missing, keep_positive
from tideloom.operators.evaluation import rank_features, top_features
from tideloom.operators.features import (
    FeatureSet,
    add_features,
    direct_training_set,
    training_rows,
)
from tideloom.operators.pooled import forecast_pooled
from tideloom.operators.profiles import describe
from tideloom.operators.screening import best_splits
from tideloom.operators.series import (
    repartition_by_series,
    fill_constant,
    holdout_split,
    sum_by_period,
    to_points,
)
from tideloom.operators.statistical import forecast_holt_winters, forecast_sarima
from tideloom.sources.tables import read_table
from tideloom.spec import DAILY, SeriesSpec
from tideloom.workspace import Workspace

PRODUCT_SPEC = SeriesSpec(("stock_code",), "sale_date", DAILY, season=7, horizon=14)
TOTAL_SPEC = replace(PRODUCT_SPEC, keys=("scope",))
MARKET_SPEC = replace(PRODUCT_SPEC, keys=("stock_code", "country"))

# Features and hyperparameters for the boosted models. Lags and window widths are in days.
FEATURES = FeatureSet(
    lags=(1, 2, 3, 7, 14, 21, 28),
    widths=(7, 14),
    calendar=("dow", "is_weekend", "month", "day"),
)
TREES = TreeSettings(trees=200, depth=3)
MIN_TRAIN = min_direct_train_rows(PRODUCT_SPEC, FEATURES)
CHART_HISTORY = 60

# Exclude the partial months at the start and end of the sales history.
FIRST_DAY = datetime.date(2010, 1, 1)
LAST_DAY = datetime.date(2011, 11, 30)

CANCELLATION_PREFIX = "C"
DAILY_UNITS_SCHEMA = "stock_code string, sale_date date, n_lines bigint, units bigint"


def filter_valid_sales(lines: DataFrame) -> DataFrame:
    """Drop cancellations, returns, adjustments and free or undated lines. Nothing is netted or deduplicated."""
    sales = keep_positive(
        drop_cancellations(lines, "invoice", CANCELLATION_PREFIX), ["quantity", "price"]
    )
    return drop_missing(sales, ["invoice_date"])


def cleaning_outcome() -> Column:
    """Label a line ``kept`` if it passes ``filter_valid_sales``, otherwise with the first rule it fails."""
    return (
        F.when(F.col("invoice").isNull(), "no_invoice")
        .when(F.col("invoice").startswith(CANCELLATION_PREFIX), "cancelled")
        .when(~is_positive(F.col("quantity")).eqNullSafe(True), "bad_quantity")
        .when(~is_positive(F.col("price")).eqNullSafe(True), "bad_price")
        .when(F.col("invoice_date").isNull(), "no_date")
        .otherwise("kept")
    )


def daily_totals(lines: DataFrame, spec: SeriesSpec, **extra_aggs: Column) -> DataFrame:
    """Sum units sold per series for each day with sales. Lines with a missing series key are dropped."""
    sales = drop_missing(
        filter_valid_sales(lines).withColumn("scope", F.lit("total")), spec.keys
    )
    return sum_by_period(
        to_points(sales, spec, "invoice_date", "quantity"), spec, **extra_aggs
    )


def split_days(
    totals: DataFrame,
    spec: SeriesSpec,
    start: datetime.date | None = FIRST_DAY,
    end: datetime.date | None = LAST_DAY,
) -> DataFrame:
    """Zero-fill days without sales, clip to the date range and flag the final horizon as the holdout."""
    daily_df = repartition_by_series(totals.select(*spec.row_key, "y"), spec)
    return holdout_split(fill_constant(daily_df, spec, 0.0, start, end), spec)


def sales_spans(lines: DataFrame) -> DataFrame:
    """Return each product's ``first_day`` and ``last_day``. An empty series has ``first_day > last_day``."""
    sale_date = F.col("invoice_date").cast("date")
    first_day = F.greatest(F.min(sale_date), F.lit(FIRST_DAY))
    last_day = F.least(F.max(sale_date), F.lit(LAST_DAY))
    return (
        filter_valid_sales(lines)
        .groupBy("stock_code")
        .agg(first_day.alias("first_day"), last_day.alias("last_day"))
    )


def daily_units(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Aggregate exact, additive ``n_lines`` and ``units`` counts per product for each day with sales."""
    sales = drop_missing(filter_valid_sales(lines), PRODUCT_SPEC.keys)
    return sales.groupBy(
        "stock_code", F.col("invoice_date").cast("date").alias("sale_date"), *group_cols
    ).agg(F.count("*").alias("n_lines"), F.sum("quantity").alias("units"))


def _load_daily_series(
    spark: SparkSession, data_dir: str, spec: SeriesSpec
) -> DataFrame:
    return split_days(
        daily_totals(read_table(spark, data_dir, "invoice_lines"), spec), spec
    )


def _count_zero_days() -> Column:
    return F.count_if(F.col("y") == 0).alias("zero_days")


def clean_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoice lines that are valid sales, with their values unchanged."""
    return filter_valid_sales(read_table(spark, data_dir, "invoice_lines"))


def invoice_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lines, units and days by month and cleaning outcome."""
    daily_counts = (
        read_table(spark, data_dir, "invoice_lines")
        .groupBy(
            F.col("invoice_date").cast("date").alias("day"),
            cleaning_outcome().alias("outcome"),
        )
        .agg(F.count("*").alias("n_lines"), F.sum("quantity").alias("units"))
    )
    month = F.coalesce(
        F.substring_index(F.col("day").cast("string"), "-", 2), F.lit("unknown")
    )
    return daily_counts.groupBy(month.alias("sale_month"), "outcome").agg(
        F.sum("n_lines").alias("n_lines"),
        F.coalesce(F.sum("units"), F.lit(0)).alias("units"),
        F.count("day").alias("n_days"),
    )


def sheet_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the days on which demand is double-counted because the unioned sheets overlap.

    A line's surplus is its total count minus its maximum count in any one sheet, so a line legitimately repeated
    on one invoice is not treated as a duplicate. Only dates present in multiple sheets can have a surplus, so
    only their lines are shuffled, and only once.
    """
    sales = clean_invoice_lines(spark, data_dir)
    line_cols = [name for name in sales.columns if name != "sheet"]
    copies = F.col("copies")
    surplus = F.col("surplus")
    quantity = F.col("quantity")
    sale_date = F.col("invoice_date").cast("date")
    sheet_dates = sales.select(sale_date.alias("sale_date"), "sheet").distinct()
    # Safe to broadcast: at most one row per calendar day, regardless of the number of lines.
    overlap_dates = F.broadcast(
        sheet_dates.groupBy("sale_date").count().filter("count > 1").select("sale_date")
    )
    return (
        sales.join(overlap_dates, sale_date == F.col("sale_date"), "left_semi")
        .repartition(*line_cols)
        .groupBy(*line_cols, "sheet")
        .agg(F.count("*").alias("in_sheet"))
        .groupBy(*line_cols)
        .agg(
            F.sum("in_sheet").alias("copies"),
            (F.sum("in_sheet") - F.max("in_sheet")).alias("surplus"),
        )
        .groupBy(sale_date.alias("sale_date"))
        .agg(
            F.sum(copies).alias("n_lines"),
            F.sum(copies * quantity).alias("units"),
            F.sum(surplus).alias("surplus_lines"),
            F.sum(surplus * quantity).alias("surplus_units"),
        )
        .filter(F.col("surplus_lines") > 0)
    )


def total_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily units across all products and countries, and hold out the last 14 days."""
    return _load_daily_series(spark, data_dir, TOTAL_SPEC).drop("scope")


def product_daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's daily units from its first sale to its last, and hold out its last 14 days."""
    return _load_daily_series(spark, data_dir, PRODUCT_SPEC)


def total_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for total daily demand, including the number of zero-demand days."""
    return (
        _load_daily_series(spark, data_dir, TOTAL_SPEC)
        .groupBy("scope")
        .agg(*describe(), _count_zero_days())
        .drop("scope")
    )


def product_demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for each product's daily demand, including the number of zero-demand days."""
    return (
        product_daily_series(spark, data_dir)
        .groupBy("stock_code")
        .agg(*describe(), _count_zero_days())
    )


def weekday_sales_pattern(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each product's demand by day of week and flag the days on which it never sells."""
    weekday_stats = (
        product_daily_series(spark, data_dir)
        .groupBy("stock_code", F.weekday("sale_date").alias("dow"))
        .agg(
            F.count("*").alias("n_days"),
            _count_zero_days(),
            F.avg("y").alias("mean_units"),
            F.sum("y").alias("units"),
        )
    )
    unit_share = F.try_divide("units", F.sum("units").over(PRODUCT_SPEC.whole))
    never_sold = F.col("zero_days") == F.col("n_days")
    return weekday_stats.withColumns(
        {"unit_share": unit_share, "never_sold": never_sold}
    ).drop("units")


def product_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive lag, rolling and calendar features for every product and day."""
    return add_features(product_daily_series(spark, data_dir), PRODUCT_SPEC, FEATURES)


def product_direct_training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one training set per product and horizon step, excluding targets in the holdout."""
    train_df = direct_training_set(
        product_features(spark, data_dir), PRODUCT_SPEC, FEATURES
    )
    return train_df.withColumnRenamed("target_time", "target_date").drop(
        "target_in_test"
    )


def product_feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the best single split on each lag and calendar feature over all products' training rows."""
    train_df = training_rows(product_features(spark, data_dir), PRODUCT_SPEC, FEATURES)
    return best_splits(train_df, [*FEATURES.lag_names, *FEATURES.calendar], "label")


def product_seasonal_naive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each product's held-out days by repeating its last training week."""
    return baselines.forecast_seasonal_naive(
        product_daily_series(spark, data_dir), PRODUCT_SPEC
    )


def zero_demand_metric_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per product how zero-demand days inflate the baseline's MAPE while its WAPE stays meaningful."""
    y = F.col("y")
    by_product = product_seasonal_naive_forecast(spark, data_dir).groupBy("stock_code")
    return by_product.agg(
        _count_zero_days(),
        F.count_if((y == 0) & (F.col("yhat") != 0)).alias("missed_zero_days"),
        metrics.mape().alias("mape"),
        F.avg(F.when(y > 0, metrics.percentage_error())).alias("nonzero_mape"),
        metrics.wape().alias("wape"),
    )


def product_country_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the naive and seasonal naive baselines on every product-country pair.

    These series are numerous and sparse, so only the three weeks that the baselines need are zero-filled.
    """
    spec = MARKET_SPEC
    first_day = F.greatest(
        F.min("sale_date").over(spec.whole_in_order), F.lit(FIRST_DAY)
    )
    last_day = F.least(F.max("sale_date").over(spec.whole_in_order), F.lit(LAST_DAY))
    daily_df = repartition_by_series(
        daily_totals(read_table(spark, data_dir, "invoice_lines"), spec), spec
    ).withColumns(
        {
            "n_train": spec.period.steps_between(first_day, last_day)
            + 1
            - spec.horizon,
            "first_used": spec.period.shift(last_day, 1 - spec.horizon - spec.season),
        }
    )
    filled_df = fill_constant(
        daily_df.filter(F.col("n_train") >= spec.season),
        spec,
        0.0,
        F.col("first_used"),
        LAST_DAY,
    )
    naive_mae = metrics.mae("y", "naive")
    seasonal_mae = metrics.mae("y", "seasonal")
    winner = F.when(naive_mae < seasonal_mae, "naive").when(
        seasonal_mae < naive_mae, "seasonal_naive"
    )
    return (
        holdout_split(filled_df, spec)
        .withColumns(
            {
                "naive": baselines.last_value(spec),
                "seasonal": baselines.last_season_value(spec),
            }
        )
        .filter("is_test")
        .groupBy(*spec.keys, "n_train")
        .agg(
            F.sum("y").cast("bigint").alias("test_units"),
            naive_mae.alias("naive_mae"),
            seasonal_mae.alias("seasonal_mae"),
            metrics.wape("y", "naive").alias("naive_wape"),
            metrics.wape("y", "seasonal").alias("seasonal_wape"),
            winner.otherwise("tie").alias("winner"),
        )
    )


def product_holt_winters_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid-search 27 Holt-Winters weight combinations per product by training error, and forecast with the best."""
    forecasts = forecast_holt_winters(
        product_daily_series(spark, data_dir), PRODUCT_SPEC, candidates=WEIGHT_GRID
    )
    rounded_cols = [F.round(name, 6).alias(name) for name in ("sse", "yhat")]
    return forecasts.select(
        "stock_code", "h", "sale_date", *WEIGHT_NAMES, *rounded_cols
    )


def product_holt_winters_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Jointly fit each product's Holt-Winters weights and initial state by least squares and forecast 14 days."""
    return forecast_holt_winters(
        product_daily_series(spark, data_dir), PRODUCT_SPEC, MIN_TRAIN
    )


def product_sarima_likelihood_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit seasonal ARIMA (2,1,2)(1,1,1,7) to each product by maximum likelihood and forecast 14 days.

    Each row includes the product's coefficients, error variance, log likelihood and convergence flag.
    """
    return forecast_sarima(
        product_daily_series(spark, data_dir), PRODUCT_SPEC, MIN_TRAIN
    )


def product_direct_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 14 days per product with a separate boosted model for each horizon step."""
    forecasts = forecast_direct(
        product_daily_series(spark, data_dir), PRODUCT_SPEC, FEATURES, TREES
    )
    target_std = F.col("label_std").alias("target_std")
    return forecasts.select(
        "stock_code", "h", "sale_date", "y", "n_fit", target_std, "fit_rmse", "yhat"
    )


def product_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all features of each product's one-day-ahead boosted model by average split gain."""
    one_step_df = forecast_direct(
        product_daily_series(spark, data_dir),
        PRODUCT_SPEC,
        FEATURES,
        TREES,
        last_step=1,
    )
    return rank_features(one_step_df, PRODUCT_SPEC, "n_fit").select(
        "stock_code", "feature", "n_fit", "importance", "place"
    )


def total_top_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight most important features of the one-day-ahead boosted model of total demand."""
    one_step_df = forecast_direct(
        _load_daily_series(spark, data_dir, TOTAL_SPEC),
        TOTAL_SPEC,
        FEATURES,
        TREES,
        last_step=1,
    )
    return top_features(one_step_df, TOTAL_SPEC).drop("scope")


def pooled_product_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one boosted model across all products and predict every held-out day one day ahead."""
    return forecast_pooled(
        product_daily_series(spark, data_dir), PRODUCT_SPEC, FEATURES, TREES
    ).drop("status")


def recursive_versus_direct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each product's recursive and direct boosted forecasts to check whether errors compound."""
    scratch = Workspace.scratch(spark, "recursive-versus-direct")
    series = scratch.stage("series", product_daily_series(spark, data_dir))
    direct_df = forecast_direct(series, PRODUCT_SPEC, FEATURES, TREES)
    recursive_df = forecast_recursive(series, PRODUCT_SPEC, FEATURES, TREES, MIN_TRAIN)
    joined_df = direct_df.select(
        "stock_code", "h", "sale_date", "y", F.col("yhat").alias("direct_yhat")
    ).join(
        recursive_df.select("stock_code", "h", F.col("yhat").alias("recursive_yhat")),
        ["stock_code", "h"],
    )
    joined_df = scratch.stage("forecasts", joined_df)
    methods = ("direct", "recursive")
    wape_df = joined_df.groupBy("h").agg(
        *(metrics.wape("y", f"{name}_yhat").alias(f"{name}_wape") for name in methods)
    )
    # Safe to broadcast: one row per horizon step, regardless of the number of products.
    return joined_df.join(F.broadcast(wape_df), "h").select(
        *joined_df.columns, "direct_wape", "recursive_wape"
    )


def direct_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much leaking holdout targets inflates the direct model's accuracy on total demand."""
    series = _load_daily_series(spark, data_dir, TOTAL_SPEC)
    clean_df, leaky_df = (
        forecast_direct(
            series, TOTAL_SPEC, FEATURES, TREES, holdout_targets=variant == "leaky"
        ).withColumnsRenamed({"n_fit": f"n_{variant}", "yhat": f"{variant}_yhat"})
        for variant in ("clean", "leaky")
    )
    # A sort-merge join lets both fits run concurrently; a broadcast join would make one wait for the other.
    joined_df = clean_df.join(
        leaky_df.select("scope", "h", "n_leaky", "leaky_yhat").hint("merge"),
        ["scope", "h"],
    )

    def compute_wape(variant: str) -> Column:
        abs_error = F.sum(F.abs(F.col("y") - F.col(f"{variant}_yhat"))).over(
            TOTAL_SPEC.whole_in_order
        )
        return F.try_divide(
            100 * abs_error, F.sum(F.abs("y")).over(TOTAL_SPEC.whole_in_order)
        ).alias(f"{variant}_wape")

    forecast_cols = ("n_clean", "n_leaky", "clean_yhat", "leaky_yhat")
    return joined_df.select(
        "h",
        "sale_date",
        "y",
        *forecast_cols,
        compute_wape("clean"),
        compute_wape("leaky"),
    )
