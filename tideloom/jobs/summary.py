"""Run backtests for multiple feeds concurrently and build combined reports."""

from collections.abc import Callable, Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideloom.jobs import presets
from tideloom.jobs.backtest import BacktestConfig
from tideloom.operators.evaluation import min_by_error
from tideloom.plans.overview import with_feed_keys
from tideloom.plans.retail import TOTAL_SPEC
from tideloom.session import run_concurrently
from tideloom.sources.tables import table_path, union_tables
from tideloom.workspace import Workspace, run_once, create_scratch_dir

_TABLES = {
    "requests": "request_counts",
    "retail": "invoice_lines",
    "meters": "meter_readings",
}


def get_backtest_configs(
    original_method: bool = False, device: int | str | None = None
) -> dict[str, BacktestConfig]:
    """Return each feed's backtest config. The original method uses stale recursive features and holdout targets."""
    return {
        "requests": presets.request_backtest(device, stale_origin=original_method),
        "retail": presets.retail_backtest(TOTAL_SPEC, holdout_targets=original_method),
        "meters": presets.meter_backtest(device, holdout_targets=original_method),
    }


def _union_feed_reports(
    spark: SparkSession, feeds: Iterable[str], report_fn: Callable[[str], DataFrame]
) -> DataFrame:
    return union_tables(
        run_concurrently(spark, [partial(report_fn, feed) for feed in feeds])
    )


def _get_feed_paths(data_dir: str) -> dict[str, str]:
    return {feed: table_path(data_dir, table) for feed, table in _TABLES.items()}


def summarise_backtests(
    spark: SparkSession,
    paths: Mapping[str, str],
    output_dir: str,
    formats: Mapping[str, str] | None = None,
    original_method: bool = False,
    device: int | str | None = None,
) -> DataFrame:
    """Backtest each feed in ``paths`` into ``<output_dir>/<feed>`` and write ``<output_dir>/summary``.

    Backtests that already completed with the same input files and options are skipped.
    """
    workspace = Workspace.claim(spark, output_dir)

    def summarise_feed(feed: str) -> DataFrame:
        backtest = get_backtest_configs(original_method, device)[feed]
        feed_dir = f"{output_dir}/{feed}"
        source_format = (formats or {}).get(feed, "parquet")
        options = f"{source_format=} {original_method=} {device=}"
        run_once(
            spark,
            paths[feed],
            feed_dir,
            partial(backtest.run, source_format=source_format),
            options,
        )
        metric = backtest.metric
        best = min_by_error(backtest.metric)
        scores = spark.read.parquet(f"{feed_dir}/scores")
        best_models = scores.groupBy(
            *backtest.spec.keys, F.lit(metric).alias("metric")
        ).agg(
            best["model"].alias("best_model"),
            best[metric].alias("best_error"),
            F.max(f"baseline_{metric}").alias("baseline_error"),
        )
        return with_feed_keys(best_models, feed, backtest.spec)

    return workspace.stage("summary", _union_feed_reports(spark, paths, summarise_feed))


def best_model_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the request, retail and household backtests and compare each series' best model with its baseline."""
    return summarise_backtests(
        spark, _get_feed_paths(data_dir), create_scratch_dir(spark, "summary")
    )


def backtest_input_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each backtest's input profile (row counts, exact time range, statistics, split sizes) without fitting."""

    def profile_feed(feed: str) -> DataFrame:
        backtest = get_backtest_configs()[feed]
        prepared = backtest.prepare(
            backtest.load(spark, _get_feed_paths(data_dir)[feed]),
            Workspace.scratch(spark, feed),
        )
        return with_feed_keys(backtest.profile(*prepared), feed, backtest.spec).drop(
            "origin_ts", "test_start", "test_end"
        )

    return _union_feed_reports(spark, _TABLES, profile_feed)


def original_method_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three backtests using the original method and return every forecast with its model's scores."""
    output_dir = create_scratch_dir(spark, "original-method")
    summarise_backtests(
        spark, _get_feed_paths(data_dir), output_dir, original_method=True
    )

    def read_scored_forecasts(feed: str) -> DataFrame:
        backtest = get_backtest_configs()[feed]
        spec, metric = backtest.spec, backtest.metric
        forecasts, scores = (
            spark.read.parquet(f"{output_dir}/{feed}/{table}")
            for table in ("forecasts", "scores")
        )
        scored = forecasts.join(scores, [*spec.keys, "model"]).select(
            *(*spec.keys, "model", "h"),
            F.col(spec.time).cast("timestamp_ntz").alias("ts"),
            *("y", "yhat", "n_fit", "mae", "rmse"),
            F.lit(metric).alias("metric"),
            F.col(metric).alias("error"),
            F.col(f"baseline_{metric}").alias("baseline_error"),
        )
        return with_feed_keys(scored, feed, spec)

    return _union_feed_reports(spark, _TABLES, read_scored_forecasts)
