"""Forecast evaluation against holdout actuals, with model and feature rankings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideloom.functions import metrics
from tideloom.operators.series import tail
from tideloom.spec import SeriesSpec


def align_with_actuals(
    forecasts: DataFrame, series: DataFrame, spec: SeriesSpec
) -> DataFrame:
    """Join forecasts (keys, model, time, yhat) to the actual ``y``, raising an error if they are misaligned.

    Each model must forecast exactly the test timestamps of its series, once each. Otherwise, a forecast shifted
    by one period would be scored only on the rows that happen to match, or on none and appear perfect.
    """
    actuals = series.filter("is_test").select(
        *spec.row_key, "y", F.count("*").over(spec.whole).alias("n_test")
    )
    forecast_window = Window.partitionBy(*spec.keys, "model")
    matched_times = F.collect_set(
        F.when(F.col("n_test").isNotNull(), F.col(spec.time))
    ).over(forecast_window)
    n_rows = F.count("*").over(forecast_window)
    forecast_id = F.concat_ws(
        ", ", *(F.col(column).cast("string") for column in (*spec.keys, "model"))
    )
    alignment_error = F.raise_error(
        F.concat(F.lit("forecast times differ from the test rows for "), forecast_id)
    )
    return (
        forecasts.drop("y")
        .join(actuals, spec.row_key, "left")
        .withColumn(
            "is_aligned",
            (F.size(matched_times) == n_rows) & (n_rows == F.col("n_test")),
        )
        .filter(F.when(F.col("is_aligned"), True).otherwise(alignment_error))
        .drop("n_test", "is_aligned")
    )


def min_by_error(error_col: str, label_col: str = "model") -> Column:
    """Aggregate to the (error, label) struct with the lowest non-null error, breaking ties by ascending label."""
    return F.min(F.when(F.col(error_col).isNotNull(), F.struct(error_col, label_col)))


def leaderboard(
    aligned: DataFrame, spec: SeriesSpec, metric: str, baseline: str
) -> DataFrame:
    """Score each series' models, rank them by ``metric`` and add the baseline score for comparison.

    Errors are summed in time order, so identical forecasts tie exactly and results are deterministic.
    """
    sorted_forecasts = aligned.repartition(*spec.keys).sortWithinPartitions(
        *spec.row_key
    )
    metric_names = dict.fromkeys(["mae", "rmse", metric])
    scores = sorted_forecasts.groupBy(*spec.keys, "model").agg(
        F.count("*").alias("n"), *metrics.get_metric_columns(*metric_names)
    )
    score = F.col(metric)
    return scores.withColumns(
        {
            f"baseline_{metric}": F.max(F.when(F.col("model") == baseline, score)).over(
                spec.whole
            ),
            "place": F.when(
                score.isNotNull(),
                F.rank().over(spec.whole.orderBy(score.asc_nulls_last())),
            ),
        }
    )


def rank_features(
    forecasts: DataFrame, spec: SeriesSpec, *extra_cols: str
) -> DataFrame:
    """Rank the features of each series' one-step boosted model by ``importance``, storing the rank in ``place``."""
    importances = forecasts.filter(F.col("h") == 1).select(
        *spec.keys, *extra_cols, F.explode("importances").alias("feature", "importance")
    )
    return importances.withColumn(
        "place",
        F.row_number().over(spec.whole.orderBy(F.desc("importance"), "feature")),
    )


def top_features(forecasts: DataFrame, spec: SeriesSpec, top_n: int = 8) -> DataFrame:
    """Return the ``top_n`` most important features per series, breaking ties by name."""
    ranked = rank_features(forecasts, spec)
    return ranked.filter(F.col("place") <= top_n).select(
        *spec.keys, "place", "feature", "importance"
    )


def comparison_table(
    series: DataFrame,
    forecasts: DataFrame,
    spec: SeriesSpec,
    history: int,
    *extra_cols: str,
) -> DataFrame:
    """Build backtest chart data as (keys, curve, time, value), plus ``extra_cols`` from both inputs.

    The curves are ``history`` (the last training rows), ``actual`` (the test rows) and one per model.
    """
    recent_rows = tail(series, spec, history + spec.horizon)
    curve = F.when(F.col("is_test"), "actual").otherwise("history")
    actuals = recent_rows.select(
        *spec.keys,
        curve.alias("curve"),
        spec.time,
        *extra_cols,
        F.col("y").alias("value"),
    )
    return actuals.union(
        forecasts.select(*spec.keys, "model", spec.time, *extra_cols, "yhat")
    )
