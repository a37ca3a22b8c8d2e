"""Backtest job: builds four forecasts per series from a raw feed, scores them and writes a report.

Each run writes these tables to its output directory, overwriting those of a previous run:

=================  ====================================================================================
``rollup``         the feed aggregated to one row per series and period; no other stage reads raw rows
``series``         the regularly spaced series with their train/test split
``forecasts``      each model's forecasts joined to the actuals
``scores``         ranked MAE, RMSE and the feed's percentage error per model, with baseline scores
``profile``        rows used, their exact time range, summary statistics and split sizes per series
``fits``           the status of each fit, including series that were too short to fit
``top_features``   the eight most important features of the one-step-ahead boosted model
``chart``          recent history, actuals and the three fitted forecasts, ready to plot
=================  ====================================================================================
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideloom.operators.evaluation import (
    align_with_actuals,
    comparison_table,
    leaderboard,
    top_features,
)
from tideloom.operators.fitting import NON_FINITE, fit_outcomes
from tideloom.operators.profiles import describe, split_sizes
from tideloom.operators.statistical import (
    HOLT_WINTERS,
    SARIMA,
    forecast_holt_winters,
    forecast_sarima,
    forecast_statistical,
)
from tideloom.sources.tables import union_tables
from tideloom.spec import SeriesSpec
from tideloom.workspace import Workspace

# Takes a series with a train/test split, its spec and ``min_train``; returns (keys, h, time, y, yhat, ...).
Forecaster = Callable[..., DataFrame]


@dataclass(frozen=True)
class BacktestConfig:
    """Feed-specific backtest configuration.

    ``loaders`` maps each format to a function that reads a path and aggregates it to
    (keys, time, y, n_raw, first_ts, last_ts). ``profiled`` selects the table to profile, either the rollup or the
    series. Statistics use its ``samples`` array column if present, otherwise ``y``.
    """

    spec: SeriesSpec
    loaders: Mapping[str, Callable[[SparkSession, str], DataFrame]]
    split: Callable[[DataFrame], DataFrame]
    baseline_name: str
    baseline: Forecaster
    boosted: Forecaster
    metric: str
    min_train: int
    chart_history: int
    profiled: str

    @property
    def fitted_models(self) -> dict[str, Forecaster]:
        return {
            "boosted": self.boosted,
            SARIMA: forecast_sarima,
            HOLT_WINTERS: forecast_holt_winters,
        }

    @property
    def models(self) -> dict[str, Forecaster]:
        return self.fitted_models | {self.baseline_name: self.baseline}

    def load(
        self, spark: SparkSession, path: str, source_format: str = "parquet"
    ) -> DataFrame:
        if source_format not in self.loaders:
            raise ValueError(
                f"this feed comes as {' or '.join(self.loaders)}, not as {source_format}"
            )
        return self.loaders[source_format](spark, path)

    def forecast(self, series: DataFrame) -> DataFrame:
        """Run all four models on each series with enough history and align the forecasts with its test rows."""
        # List the slowest model first so that its tasks are scheduled first.
        model_forecasts = [
            self.boosted(series, self.spec, min_train=self.min_train).withColumn(
                "model", F.lit("boosted")
            ),
            forecast_statistical(series, self.spec, self.min_train),
            self.baseline(series, self.spec, min_train=self.min_train).withColumn(
                "model", F.lit(self.baseline_name)
            ),
        ]
        valid_yhat = F.when(
            ~F.col("status").eqNullSafe(NON_FINITE), F.col("yhat")
        ).alias("yhat")
        key_cols = [*self.spec.keys, "model", "h", self.spec.time]
        aligned = align_with_actuals(union_tables(model_forecasts), series, self.spec)
        return aligned.select(
            *key_cols, "y", valid_yhat, "status", "iterations", "n_fit", "importances"
        )

    def score(self, forecasts: DataFrame) -> DataFrame:
        return leaderboard(forecasts, self.spec, self.metric, self.baseline_name)

    def prepare(
        self, rollup: DataFrame, workspace: Workspace
    ) -> tuple[DataFrame, DataFrame]:
        """Materialise the rollup and the split series, and return DataFrames backed by the written files."""
        rollup = workspace.stage("rollup", rollup)
        return rollup, workspace.stage("series", self.split(rollup))

    def profile(self, rollup: DataFrame, series: DataFrame) -> DataFrame:
        """Return one profile row per series in the feed, including series with no rows left to backtest."""
        keys = list(self.spec.keys)
        profiled_df = {"rollup": rollup, "series": series}[self.profiled]
        feed_stats = rollup.groupBy(keys).agg(
            F.sum("n_raw").alias("n_rows"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
        )
        samples = F.col("samples") if "samples" in profiled_df.columns else F.array("y")
        values = profiled_df.select(
            *keys, F.posexplode_outer(samples).alias("place", "y")
        )
        value_stats = values.groupBy(keys).agg(
            F.expr("count_if(nvl(place, 0) = 0)").alias("n_periods"), *describe()
        )
        split_counts = series.groupBy(keys).agg(*split_sizes(self.spec))
        profile = feed_stats.join(value_stats, keys, "left").join(
            split_counts, keys, "left"
        )
        return profile.fillna(0, ["n_periods", "n", "n_train", "n_test"])

    def run(
        self,
        spark: SparkSession,
        path: str,
        output: str,
        source_format: str = "parquet",
    ) -> DataFrame:
        """Run the full backtest and return one row per series, model and step, with the model's scores."""
        spec = self.spec
        rollup = self.load(spark, path, source_format)
        workspace = Workspace.claim(spark, output)
        rollup, series = self.prepare(rollup, workspace)
        forecasts = workspace.stage("forecasts", self.forecast(series))
        fitted_forecasts = forecasts.filter(F.col("model") != self.baseline_name)
        reports = workspace.stage_together(
            scores=self.score(forecasts),
            profile=self.profile(rollup, series),
            fits=fit_outcomes(series, fitted_forecasts, spec, list(self.fitted_models)),
            top_features=top_features(fitted_forecasts, spec),
            chart=comparison_table(
                series, fitted_forecasts, spec, self.chart_history, "y"
            ),
        )
        step_forecasts = forecasts.select(
            *spec.keys, "model", "h", spec.time, "y", "yhat"
        )
        return step_forecasts.join(
            reports["scores"].drop("n", "place"), [*spec.keys, "model"]
        )
