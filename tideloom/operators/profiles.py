"""Profiling statistics for assessing whether a series is suitable for forecasting."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideloom.spec import SeriesSpec

_QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def series_extent(df: DataFrame, keys: Sequence[str], usable_time: Column) -> DataFrame:
    """Return each series' row counts and usable time range. ``usable_time`` must be null for unusable rows."""
    timestamps = df.select(*keys, usable_time.alias("time"))
    return timestamps.groupBy(*keys).agg(
        F.count("*").alias("n_raw"),
        F.count("time").alias("n_usable"),
        F.min("time").alias("first_ts"),
        F.max("time").alias("last_ts"),
    )


def describe(value_col: str = "y", rank_error: float | None = None) -> list[Column]:
    """Return aggregate expressions for count, mean, sample standard deviation, min, max and quartiles.

    Exact quartiles interpolate between adjacent values and hold a group's distinct values in memory, which is fine
    for one regular series. For raw rows or many series combined, pass ``rank_error`` to approximate the quartiles
    with a mergeable sketch of bounded size.
    """
    probabilities = list(_QUARTILES.values())
    if rank_error is None:
        quartiles = F.percentile(value_col, probabilities)
    else:
        quartiles = F.percentile_approx(value_col, probabilities, round(1 / rank_error))
    statistics = {
        "mean": F.avg(value_col),
        "std": F.stddev_samp(value_col),
        "min": F.min(value_col),
        **{name: quartiles[index] for index, name in enumerate(_QUARTILES)},
        "max": F.max(value_col),
    }
    return [
        F.count(value_col).alias("n"),
        *(expr.alias(f"{value_col}_{name}") for name, expr in statistics.items()),
    ]


def split_sizes(spec: SeriesSpec) -> list[Column]:
    """Return aggregate expressions for the train and test row counts, forecast origin and test time range."""
    is_test = F.col("is_test")
    time = F.col(spec.time).cast("timestamp_ntz")
    return [
        F.count_if(~is_test).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.max(F.when(~is_test, time)).alias("origin_ts"),
        F.min(F.when(is_test, time)).alias("test_start"),
        F.max(F.when(is_test, time)).alias("test_end"),
    ]


def autocorrelation(series: DataFrame, spec: SeriesSpec, max_lag: int) -> DataFrame:
    """Compute ``n_pairs`` and ``autocorrelation`` (null for a constant series) per ``lag`` of a gap-free series."""
    y, deviation = F.col("y"), F.col("deviation")
    has_variance = F.min(y).over(spec.whole_in_order) < F.max(y).over(
        spec.whole_in_order
    )
    lag_products = (
        series.withColumn(
            "deviation",
            F.when(has_variance, y - F.avg(y).over(spec.whole_in_order)).otherwise(0.0),
        )
        .withColumn(
            "ahead",
            F.collect_list(deviation).over(spec.timeline.rowsBetween(0, max_lag)),
        )
        .select(*spec.keys, deviation, F.posexplode("ahead").alias("lag", "later"))
        .groupBy(*spec.keys, "lag")
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum(deviation * F.col("later")).alias("product"),
        )
    )
    lag_zero_product = F.min_by("product", "lag").over(spec.whole)
    return lag_products.select(
        *spec.keys,
        "lag",
        "n_pairs",
        F.try_divide("product", lag_zero_product).alias("autocorrelation"),
    ).filter(F.col("lag") > 0)
