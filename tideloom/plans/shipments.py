"""Order lines as a second source of daily demand: units shipped per line status."""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tideloom.functions.metrics import METRICS
from tideloom.operators.baselines import forecast_seasonal_naive
from tideloom.operators.cleaning import drop_cancellations, drop_missing, keep_positive
from tideloom.operators.series import holdout_split, resample_sum, to_points
from tideloom.sources.tables import read_table
from tideloom.spec import DAILY, SeriesSpec

LINE_STATUS_SPEC = SeriesSpec(
    ("l_linestatus",), "ship_date", DAILY, season=7, horizon=14
)

# Restrict the shipping history to complete months.
FIRST_DAY = datetime.date(1995, 2, 1)
LAST_DAY = datetime.date(2001, 10, 31)


def shipped_units_baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a 14-day seasonal naive forecast of units shipped, excluding returns."""
    lines = drop_cancellations(
        read_table(spark, data_dir, "lineitem"), "l_returnflag", "R"
    )
    shipments = drop_missing(
        keep_positive(lines, ["l_quantity", "l_extendedprice"]), LINE_STATUS_SPEC.keys
    )
    daily_df = resample_sum(
        to_points(shipments, LINE_STATUS_SPEC, "l_shipdate", "l_quantity"),
        LINE_STATUS_SPEC,
        FIRST_DAY,
        LAST_DAY,
    )
    forecasts = forecast_seasonal_naive(
        holdout_split(daily_df, LINE_STATUS_SPEC), LINE_STATUS_SPEC
    )
    metric_cols = [
        F.round(METRICS[name](), 4).alias(name) for name in ("mae", "rmse", "wape")
    ]
    return forecasts.groupBy(*LINE_STATUS_SPEC.keys).agg(
        F.count("*").alias("n"), *metric_cols
    )
