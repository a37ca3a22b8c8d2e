"""Publish each load balancer's 48-hour load forecast."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideloom.jobs.incremental import MergedTable
from tideloom.jobs.presets import REQUESTS, request_backtest
from tideloom.operators.evaluation import min_by_error
from tideloom.operators.series import extend_into_future
from tideloom.plans.requests import HOURS
from tideloom.sources.store import partition_by_period
from tideloom.sources.tables import table_path, union_tables
from tideloom.workspace import Workspace, create_scratch_dir


class Outlook(MergedTable):
    """The most recently issued forecast per balancer and hour."""

    schema = (
        "balancer_id bigint, h int, ts timestamp_ntz, n_hours bigint, last_y double, model string, "
        "backtest_mape double, yhat double"
    )
    entry_schema = f"{schema}, issue bigint"
    key, period = "balancer_id", partition_by_period("ts", "day")

    def fold(self, entries: DataFrame) -> DataFrame:
        latest = F.max_by(F.struct(*entries.columns), "issue")
        return (
            entries.groupBy(*HOURS.row_key)
            .agg(latest.alias("forecast"))
            .select("forecast.*")
        )

    def combine(self, entries: DataFrame) -> DataFrame:
        return self.fold(entries).drop("issue")

    def issue(self, forecasts: DataFrame) -> None:
        batch_id = self.new_batch()
        affected_partitions = self.apply(
            forecasts.withColumn("issue", F.lit(batch_id)), str(batch_id)
        )
        self.journal.fold_crowded(affected_partitions, batch_id, self.fold)


def _select_best_models(series: DataFrame) -> DataFrame:
    """Select each balancer's model by lowest backtest MAPE, falling back to the baseline if history is too short."""
    best = min_by_error("mape")
    scores = REQUESTS.score(REQUESTS.forecast(series))
    best_models = scores.groupBy("balancer_id").agg(
        best["model"].alias("model"), best["mape"].alias("backtest_mape")
    )
    balancers = series.groupBy("balancer_id").agg(
        F.count("*").alias("n_hours"), F.max_by("y", "ts").alias("last_y")
    )
    return balancers.join(best_models, "balancer_id", "left").fillna(
        {"model": REQUESTS.baseline_name}
    )


def publish_outlook(
    spark: SparkSession,
    path: str,
    output_dir: str,
    source_format: str = "parquet",
    device: int | str | None = None,
) -> DataFrame:
    """Refit each balancer's best model on its full history and upsert the forecast into ``<output_dir>/outlook``.

    The table has one row per balancer and hour. A run overwrites the hours it covers and leaves the rest unchanged.
    """
    workspace = Workspace.claim(spark, output_dir)
    series = workspace.stage(
        "series",
        REQUESTS.split(request_backtest(device).load(spark, path, source_format)),
    )
    best_models = workspace.stage("choices", _select_best_models(series))
    extended = extend_into_future(series, HOURS).join(
        best_models.select("balancer_id", "model"), "balancer_id"
    )
    model_forecasts = [
        model(extended.filter(F.col("model") == name), HOURS).select(
            "balancer_id", "h", "ts", "yhat"
        )
        for name, model in REQUESTS.models.items()
    ]
    forecasts = union_tables(model_forecasts).join(best_models, "balancer_id")
    table = Outlook(spark, f"{output_dir}/outlook")
    table.issue(forecasts.withColumn("yhat", F.coalesce("yhat", "last_y")))
    return table.read()


def request_capacity_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each balancer's best model by backtest, refit it on the full history and publish a 48-hour forecast."""
    return publish_outlook(
        spark,
        table_path(data_dir, "request_counts"),
        create_scratch_dir(spark, "outlook"),
    )
