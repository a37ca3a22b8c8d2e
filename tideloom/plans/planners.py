"""Validation and scoring of the forecasts submitted by planners.

A *plan* is the set of rows for one product, planner and origin date. It must cover the 14 days after its origin
and is scored only if it matches the daily actuals one to one. Rows are aggregated to one per plan and day before
the join with actuals. The join key is product and day, which limits skew from products with many plans.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideloom.functions import metrics
from tideloom.functions.numbers import finite_or_null, clip_lower
from tideloom.operators.baselines import select_seasonal_lag, seasonal_lags
from tideloom.operators.evaluation import comparison_table
from tideloom.plans.retail import (
    CHART_HISTORY,
    PRODUCT_SPEC,
    product_daily_series,
    sales_spans,
)
from tideloom.sources.tables import read_table

PLAN_KEYS = ["stock_code", "planner", "origin_date"]
_DAY_KEYS = ["stock_code", "target_date"]
_SALT_BUCKETS = 16


def _actuals(series: DataFrame, *extra: Column) -> DataFrame:
    """Select actuals with a merge hint to prevent a broadcast: Spark greatly underestimates their gap-filled size."""
    return series.select(
        "stock_code", F.col("sale_date").alias("target_date"), "y", *extra
    ).hint("merge")


def deduplicate_plans(plans: DataFrame) -> DataFrame:
    """Deduplicate plan rows, returning finite planned units as ``yhat`` and the occurrence count as ``copies``."""
    grouped = plans.groupBy(
        *PLAN_KEYS, "target_date", finite_or_null(F.col("planned_units")).alias("yhat")
    )
    return grouped.agg(F.count("*").alias("copies"))


def planned_days(plans: DataFrame, actuals: DataFrame) -> DataFrame:
    """Return one row per plan and target date, with the horizon step ``h``, forecast ``yhat`` and actual ``y``."""
    units = finite_or_null(F.col("planned_units"))
    days = plans.groupBy(*PLAN_KEYS, "target_date").agg(
        F.count("*").alias("n_rows"), F.max(units).alias("yhat")
    )
    return days.withColumn("h", F.datediff("target_date", "origin_date")).join(
        actuals, _DAY_KEYS, "left"
    )


def _is_within_horizon() -> Column:
    return F.col("h").between(1, PRODUCT_SPEC.horizon)


def with_usable_flag(days: DataFrame) -> DataFrame:
    """Flag plans as usable if they have exactly one finite forecast and an actual per horizon day, and no other rows."""
    is_valid_day = (
        _is_within_horizon()
        & (F.col("n_rows") == 1)
        & F.col("yhat").isNotNull()
        & F.col("y").isNotNull()
    )
    window = (
        Window.partitionBy(*PLAN_KEYS)
        .orderBy("h")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return days.withColumn(
        "is_usable",
        F.bool_and(is_valid_day).over(window)
        & (F.count("*").over(window) == PRODUCT_SPEC.horizon),
    )


def _load_validated_days(
    spark: SparkSession, data_dir: str, series: DataFrame, *extra: Column
) -> DataFrame:
    return with_usable_flag(
        planned_days(
            read_table(spark, data_dir, "demand_plans"), _actuals(series, *extra)
        )
    )


def plan_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each plan's missing, out-of-horizon, duplicate and null rows, and its horizon days without an actual.

    Series have no gaps, so a product's date range determines which horizon days have an actual. The join is
    salted to limit skew: each range is replicated to every salt bucket and plans are hashed across the buckets.
    Spark's size estimate ignores this replication, so a merge hint prevents a broadcast join.
    """
    horizon = PRODUCT_SPEC.horizon
    origin = F.col("origin_date")
    date_ranges = sales_spans(read_table(spark, data_dir, "invoice_lines"))
    date_ranges = date_ranges.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALT_BUCKETS - 1)))
    ).hint("merge")
    plan_stats = (
        read_table(spark, data_dir, "demand_plans")
        .groupBy(*PLAN_KEYS, F.datediff("target_date", origin).alias("h"))
        .agg(
            F.count("*").alias("n"),
            F.count_if(finite_or_null(F.col("planned_units")).isNull()).alias("n_null"),
        )
        .groupBy(*PLAN_KEYS)
        .agg(
            F.sum("n").alias("n_rows"),
            (horizon - F.count_if(_is_within_horizon())).alias("missing_days"),
            F.sum(F.when(_is_within_horizon(), 0).otherwise(F.col("n"))).alias(
                "stray_rows"
            ),
            F.sum(F.col("n") - 1).alias("repeated_rows"),
            F.sum("n_null").alias("null_rows"),
        )
    )
    first_step = F.greatest(F.datediff("first_day", origin), F.lit(1))
    last_step = F.least(
        F.coalesce(F.datediff("last_day", origin), F.lit(0)), F.lit(horizon)
    )
    days_without_actual = (
        horizon - F.greatest(last_step - first_step + 1, F.lit(0))
    ).cast("bigint")
    max_violations = F.greatest(
        "missing_days", "stray_rows", "repeated_rows", "null_rows", days_without_actual
    )
    salted_stats = plan_stats.withColumn(
        "salt", F.pmod(F.hash("planner", origin), _SALT_BUCKETS)
    )
    return salted_stats.join(date_ranges, ["stock_code", "salt"], "left").select(
        *plan_stats.columns,
        days_without_actual.alias("days_without_actual"),
        (max_violations == 0).alias("is_usable"),
    )


def plan_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, MAPE and WAPE for each usable plan. Unusable plans get nulls, never partial scores."""
    days = _load_validated_days(spark, data_dir, product_daily_series(spark, data_dir))
    metric_cols = [
        F.when(F.col("is_usable"), metric()).alias(name)
        for name, metric in metrics.METRICS.items()
    ]
    return days.groupBy(*PLAN_KEYS, "is_usable").agg(*metric_cols)


def plan_floor_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare MAE before and after clipping negative forecasts to zero, per planner and origin date."""
    units, copies = F.col("yhat"), F.col("copies")

    def count_where(condition: Column) -> Column:
        return F.sum(F.when(condition, copies).otherwise(0))

    def compute_mae(forecast: Column) -> Column:
        return F.try_divide(
            F.sum(copies * F.abs(F.col("y") - forecast)), count_where(units.isNotNull())
        )

    deduplicated_plans = deduplicate_plans(read_table(spark, data_dir, "demand_plans"))
    return (
        deduplicated_plans.join(
            _actuals(product_daily_series(spark, data_dir)), _DAY_KEYS
        )
        .groupBy("planner", "origin_date")
        .agg(
            F.sum(copies).alias("n_rows"),
            count_where(units.isNull()).alias("null_rows"),
            count_where(units < 0).alias("negative_rows"),
            compute_mae(units).alias("raw_mae"),
            compute_mae(clip_lower(units)).alias("floored_mae"),
        )
    )


def plan_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank usable plans by MAE per product and origin, and flag those that beat the weekly seasonal naive baseline."""
    series = product_daily_series(spark, data_dir)
    scores = (
        _load_validated_days(
            spark, data_dir, series, seasonal_lags(PRODUCT_SPEC).alias("earlier")
        )
        .filter("is_usable")
        .withColumn(
            "baseline", select_seasonal_lag(F.col("earlier"), PRODUCT_SPEC, F.col("h"))
        )
        .groupBy(*PLAN_KEYS)
        .agg(
            *metrics.get_metric_columns("mae", "wape"),
            metrics.mae("y", "baseline").alias("baseline_mae"),
            metrics.wape("y", "baseline").alias("baseline_wape"),
        )
    )
    rounded_mae = F.round("mae", 6)
    rank = (
        F.rank()
        .over(Window.partitionBy("stock_code", "origin_date").orderBy(rounded_mae))
        .alias("place")
    )
    beats_baseline = (rounded_mae < F.round("baseline_mae", 6)).alias("beats_baseline")
    return scores.select(
        *PLAN_KEYS, "mae", "wape", rank, "baseline_mae", "baseline_wape", beats_baseline
    )


def plan_error_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per planner and horizon step across all usable plans."""
    usable_days = _load_validated_days(
        spark, data_dir, product_daily_series(spark, data_dir)
    ).filter("is_usable")
    return usable_days.groupBy("planner", "h").agg(
        F.count("*").alias("n"), *metrics.get_metric_columns("mae", "rmse", "wape")
    )


def forecast_comparison_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's chart data: recent history, holdout actuals and usable plans for the holdout period."""
    series = product_daily_series(spark, data_dir)
    last_training_day = F.max(F.when(~F.col("is_test"), F.col("sale_date"))).over(
        PRODUCT_SPEC.whole_in_order
    )
    days = _load_validated_days(
        spark, data_dir, series, last_training_day.alias("last_training_day")
    )
    forecasts = days.filter(
        F.col("is_usable") & (F.col("origin_date") == F.col("last_training_day"))
    ).select(
        "stock_code",
        F.concat(F.lit("plan:"), "planner").alias("model"),
        F.col("target_date").alias("sale_date"),
        "yhat",
    )
    return comparison_table(
        series, forecasts, PRODUCT_SPEC, CHART_HISTORY
    ).withColumnRenamed("value", "units")
