"""The command line: ``python -m tideloom <command> ...``. See ``--help`` of each command."""

import argparse
import datetime
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideloom.jobs import (
    consolidation,
    incremental,
    loads,
    outlook,
    presets,
    stored_models,
    summary,
)
from tideloom.operators.series import extend_into_future
from tideloom.plans import meters, overview, planners, requests, retail, shipments
from tideloom.session import build_session
from tideloom.sources.tables import read_parquet
from tideloom.sources.workbooks import read_workbooks
from tideloom.streaming.meters import DailyCoverage, HourlyMeans, SeasonalOutlook
from tideloom.streaming.requests import HourlyTotals, OpenGaps, SmoothedOutlook
from tideloom.streaming.sales import DailyUnits, PlanErrors
from tideloom.workspace import Workspace

_ANALYSES = {
    name: function
    for module in (requests, retail, meters, planners, shipments, overview)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
}

_STORES = {
    "requests": (incremental.SampleStore, "request_counts"),
    "meters": (incremental.HourlyPowerStore, "meter_readings"),
    "retail": (incremental.DailyUnitsStore, "invoice_lines"),
}

_STREAMING_TABLES = {
    "request-totals": HourlyTotals,
    "request-gaps": OpenGaps,
    "request-outlook": SmoothedOutlook,
    "meter-means": HourlyMeans,
    "meter-outlook": SeasonalOutlook,
    "meter-coverage": DailyCoverage,
    "daily-units": DailyUnits,
    "plan-errors": PlanErrors,
}


def backtest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backtest four forecasts of every series of a feed and print each model's median scores."""
    job = {
        "requests": presets.request_backtest(args.device, args.original_method),
        "retail": presets.retail_backtest(
            retail.TOTAL_SPEC, args.first_day, args.last_day, args.original_method
        ),
        "products": presets.retail_backtest(
            retail.PRODUCT_SPEC, args.first_day, args.last_day, args.original_method
        ),
        "meters": presets.meter_backtest(args.device, args.original_method),
    }[args.feed]
    scored = job.run(spark, args.input, args.output, args.format).filter(
        F.col("h") == 1
    )
    medians = [
        F.round(F.percentile_approx(name, 0.5), 3).alias(name)
        for name in ("mae", "rmse", job.metric)
    ]
    scored.groupBy("model").agg(F.count("mae").alias("series"), *medians).orderBy(
        job.metric
    ).show()


def summarise(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backtest any of the three feeds, skipping those already finished, and name each series' best model."""
    paths = {
        feed: getattr(args, feed)
        for feed in summary.get_backtest_configs()
        if getattr(args, feed)
    }
    if not paths:
        raise SystemExit("name at least one feed")
    formats = {feed: getattr(args, f"{feed}_format") for feed in paths}
    winners = summary.summarise_backtests(
        spark, paths, args.output, formats, args.original_method, args.device
    )
    winners.groupBy("feed", "best_model").count().orderBy(
        "feed", F.desc("count")
    ).show()


def publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast each balancer's next 48 hours with its best model and upsert them into a stored table."""
    outlook.publish_outlook(spark, args.input, args.output, args.format, args.device)


def _load_product_series(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job = presets.retail_backtest(retail.PRODUCT_SPEC, args.first_day, args.last_day)
    _, series = job.prepare(
        job.load(spark, args.input, args.format), Workspace.scratch(spark, "products")
    )
    return series


def train(spark: SparkSession, args: argparse.Namespace) -> None:
    """Fit every product's 14 direct models on all its days and store them."""
    history = extend_into_future(_load_product_series(spark, args), retail.PRODUCT_SPEC)
    stored_models.train_models(
        history, retail.PRODUCT_SPEC, retail.FEATURES, retail.TREES, args.output
    )


def forecast(spark: SparkSession, args: argparse.Namespace) -> None:
    """Forecast 14 days per product with stored models, from every day since they were trained."""
    series = _load_product_series(spark, args)
    stored_models.forecast_from_models(
        series, retail.PRODUCT_SPEC, retail.FEATURES, args.models, args.output
    )


def consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Stack the sheets of a folder of workbooks into CSV, and optionally backtest total demand from it."""
    if args.backtest:
        scored = consolidation.consolidate_and_backtest(
            spark, args.input, args.output, args.format
        )
        scored.filter(F.col("h") == 1).select(
            "model", "mae", "rmse", "wape", "lines_read", "lines_kept"
        ).show()
    else:
        consolidation.consolidate(spark, args.input, args.output, args.format)
        spark.read.parquet(f"{args.output}/summary").show()


def load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a folder of text exports into a typed table and quarantine the lines that do not parse."""
    _, layout = loads.EXPORT_SOURCES[args.feed]
    loads.load_folder(spark, args.input, layout.with_device(args.device), args.output)


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge a folder of late exports or workbooks into a stored table."""
    store_type, table = _STORES[args.feed]
    store = store_type(spark, args.output, args.shards)
    if args.start_from:
        store.load(read_parquet(spark, args.start_from, table))
    if args.feed == "retail":
        store.merge(read_workbooks(spark, args.input))
    else:
        store.merge_folder(args.input, args.device)


def follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current from the files that land in a folder, resuming where the last run stopped."""
    if (args.table == "plan-errors") != bool(args.plans):
        raise SystemExit("--plans goes with plan-errors, and only with it")
    plans = [read_parquet(spark, args.plans, "demand_plans")] if args.plans else []
    device = (
        {"device": args.device}
        if _STREAMING_TABLES[args.table] is DailyCoverage
        else {}
    )
    table = _STREAMING_TABLES[args.table](
        spark, args.output, *plans, shards=args.shards, **device
    )
    table.follow(
        args.input, args.format, args.files_per_batch, args.every
    ).awaitTermination()


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one analysis over a folder of Parquet tables and write its rows under the analysis' name."""
    rows = _ANALYSES[args.name](spark, args.input)
    Workspace.claim(spark, args.output).stage(args.name, rows).show()


def _device(text: str) -> int | str:
    return int(text) if text.removeprefix("-").isdigit() else text


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tideloom", description="Forecast and backtest demand on Apache Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable, formats: Sequence[str] = (), **subject: Sequence[str]
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__
        )
        sub.set_defaults(run=run)
        for name, choices in subject.items():
            sub.add_argument(
                name, choices=choices, metavar=name, help=", ".join(choices)
            )
        if run is not summarise:
            sub.add_argument("input", help="file or folder to read")
        sub.add_argument("output", help="folder for the job's tables")
        if formats:
            sub.add_argument(
                "--format",
                choices=formats,
                default=formats[0],
                help="of the input (%(default)s)",
            )
        if run in (backtest, summarise, publish, load, merge, follow):
            hint = "the id of the device behind all exports, or a regular expression whose group finds it in a path"
            sub.add_argument(
                "--device", type=_device, metavar="ID_OR_PATTERN", help=hint
            )
        if run in (backtest, summarise):
            hint = "use stale recursive features, and direct targets that reach into the holdout"
            sub.add_argument("--original-method", action="store_true", help=hint)
        if run in (merge, follow):
            sub.add_argument(
                "--shards",
                type=int,
                help="into how many groups a new table divides its series",
            )
        if run in (train, forecast):
            for option in ("--first-day", "--last-day"):
                sub.add_argument(
                    option, type=datetime.date.fromisoformat, help="of sales (no limit)"
                )
        return sub

    feed_formats = ["parquet", "csv", "exports"]
    sub = command(
        backtest, feed_formats, feed=["requests", "retail", "products", "meters"]
    )
    for option, default in (
        ("--first-day", retail.FIRST_DAY),
        ("--last-day", retail.LAST_DAY),
    ):
        sub.add_argument(
            option,
            type=datetime.date.fromisoformat,
            default=default,
            help="of sales (%(default)s)",
        )

    sub = command(summarise)
    for feed, job in summary.get_backtest_configs().items():
        sub.add_argument(f"--{feed}", metavar="PATH")
        sub.add_argument(
            f"--{feed}-format", choices=list(job.loaders), default="parquet"
        )

    command(query, name=list(_ANALYSES))
    command(publish, feed_formats)
    command(train, ["parquet", "csv"])
    command(forecast, ["parquet", "csv"]).add_argument(
        "--models", required=True, help="the output folder of train"
    )
    command(consolidate, ["xlsx", "parquet"]).add_argument(
        "--backtest", action="store_true"
    )
    command(load, feed=list(loads.EXPORT_SOURCES))
    sub = command(merge, feed=list(_STORES))
    sub.add_argument(
        "--start-from", metavar="PATH", help="Parquet history to load first"
    )

    sub = command(follow, ["parquet", "exports"], table=list(_STREAMING_TABLES))
    sub.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '5 minutes'; without it, catch up and stop",
    )
    sub.add_argument("--files-per-batch", type=int, default=1000)
    sub.add_argument(
        "--plans", metavar="PATH", help="Parquet table of the submitted plans"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tideloom").setLevel(logging.INFO)
    args.run(build_session(), args)
