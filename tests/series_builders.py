"""Helpers for building time series DataFrames in operator tests."""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tests.awkward_tables import HOUR, to_arrow_table
from tideloom.operators.series import holdout_split
from tideloom.spec import HOURLY, SeriesSpec

MONDAY = datetime(2024, 1, 1)


def hourly_spec(season: int = 2, horizon: int = 4) -> SeriesSpec:
    return SeriesSpec(("name",), "ts", HOURLY, season, horizon)


def table(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(to_arrow_table(schema, rows), schema)


def make_points_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return table(spark, "name string, ts timestamp_ntz, y double", rows)


def make_hourly_df(
    spark: SparkSession, series: Mapping[str | None, Iterable[float | None]]
) -> DataFrame:
    """Build one hourly series per name, starting at midnight on a Monday, with rows in reverse order."""
    rows = [
        (name, MONDAY + hour * HOUR, y)
        for name, values in series.items()
        for hour, y in enumerate(values)
    ]
    return make_points_df(spark, rows[::-1])


def split(
    spark: SparkSession,
    spec: SeriesSpec,
    series: Mapping[str | None, Iterable[float | None]],
) -> DataFrame:
    return holdout_split(make_hourly_df(spark, series), spec)


def collect_column(
    df: DataFrame, column: str = "y", order_by: tuple[str, ...] = ("name", "ts")
) -> list:
    return [row[column] for row in df.orderBy(*order_by).collect()]
