"""Live tables for household meter readings, which can arrive weeks late."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tideloom.functions.numbers import (
    PARTIAL_SUM_NAMES,
    PARTIAL_SUM_SCHEMA,
    merged_mean,
    partial_sums,
)
from tideloom.operators.series import merge_means, steps_ahead
from tideloom.plans.meters import HOURLY_SPEC, hourly_partial_sums
from tideloom.session import cached
from tideloom.sources import exports
from tideloom.sources.exports import METER_EXPORT
from tideloom.sources.folders import escape_glob
from tideloom.sources.store import PartitionedTable, partition_by_period
from tideloom.sources.tables import SCHEMAS, table_path
from tideloom.streaming.live import LiveSeriesTable, LiveTable
from tideloom.workspace import create_scratch_dir

_READINGS_SCHEMA = "meter_id bigint, reading_date string, reading_time string, global_active_power string"
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_HOURLY_SUMS_SCHEMA = f"meter_id bigint, ts timestamp_ntz, {PARTIAL_SUM_SCHEMA}"


class HourlyMeans(LiveTable):
    """The number of valid readings and their mean power per meter and clock hour."""

    input_schema = _READINGS_SCHEMA
    entry_schema = _HOURLY_SUMS_SCHEMA
    additive = PARTIAL_SUM_NAMES
    schema = "meter_id bigint, ts timestamp_ntz, n_readings bigint, y double"
    key, period = "meter_id", partition_by_period("ts", "month")

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return hourly_partial_sums(batch_df)

    def combine(self, entries_df: DataFrame) -> DataFrame:
        return merge_means(entries_df, HOURLY_SPEC).withColumnRenamed(
            "n_rows", "n_readings"
        )


class SeasonalOutlook(LiveSeriesTable):
    """A 48-hour forecast per meter that repeats the latest observed hourly mean for the same hour of day.

    The summaries keep only each month's latest mean for each hour of day: up to 24 rows per meter and month.
    """

    input_schema = _READINGS_SCHEMA
    entry_schema = _HOURLY_SUMS_SCHEMA
    additive = PARTIAL_SUM_NAMES
    schema = "meter_id bigint, ts timestamp_ntz, y double"
    key, period = "meter_id", partition_by_period("ts", "month")
    result_schema = (
        "meter_id bigint, h int, ts timestamp_ntz, source_ts timestamp_ntz, yhat double"
    )

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        return hourly_partial_sums(batch_df)

    def combine(self, entries_df: DataFrame) -> DataFrame:
        return self._latest_by_hour_of_day(
            merge_means(entries_df, HOURLY_SPEC), self.period
        )

    def derive(self, summaries_df: DataFrame) -> DataFrame:
        by_hour = F.map_from_entries(
            F.collect_list(F.struct(F.hour("ts"), F.struct("ts", "y")))
        )
        grouped = self._latest_by_hour_of_day(summaries_df).groupBy("meter_id")
        steps_df = grouped.agg(
            F.max("ts").alias("origin"), by_hour.alias("by_hour")
        ).select("*", steps_ahead(HOURLY_SPEC))
        ts = HOURLY_SPEC.period.shift(F.col("origin"), F.col("h"))
        source = F.try_element_at("by_hour", F.hour(ts))
        return steps_df.select(
            "meter_id",
            "h",
            ts.alias("ts"),
            source["ts"].alias("source_ts"),
            source["y"].alias("yhat"),
        )

    @staticmethod
    def _latest_by_hour_of_day(hourly_df: DataFrame, *group_exprs: str) -> DataFrame:
        grouped = hourly_df.groupBy("meter_id", F.hour("ts"), *map(F.expr, group_exprs))
        return grouped.agg(
            F.max("ts").alias("ts"), F.max_by("y", "ts").alias("y")
        ).select("meter_id", "ts", "y")


class DailyCoverage(LiveTable):
    """File, line and missing-value counts and power statistics per meter and day, updated as exports arrive.

    The landing folder holds either raw delimited files (``exports``) or Parquet with one row per file.
    For raw files, each micro-batch contains only the paths, so that multiple tasks can read one file.
    Rejected lines go to ``<path>/quarantine``, partitioned by reason.
    """

    input_schema = SCHEMAS["meter_files"]
    _counts = "meter_id bigint, reading_day date, n_files bigint, n_lines bigint"
    entry_schema = f"{_counts}, kw_max double, {PARTIAL_SUM_SCHEMA}"
    additive = ("n_files", "n_lines", *PARTIAL_SUM_NAMES)
    schema = f"{_counts}, n_missing bigint, kw_mean double, kw_max double"
    key, period = "meter_id", partition_by_period("reading_day", "month")

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        shards: int | None = None,
        device: int | str | None = None,
    ):
        super().__init__(spark, path, shards)
        self.layout = METER_EXPORT.with_device(device)
        self.quarantine = PartitionedTable(
            self.folder / "quarantine", exports.REJECTED_SCHEMA, "reason"
        )

    def open(
        self, reader: DataStreamReader, landing_dir: str, source_format: str
    ) -> DataFrame:
        if source_format == "exports":
            return reader.load(
                landing_dir, "binaryFile", _BINARY_FILE_SCHEMA, recursiveFileLookup=True
            ).select("path")
        return super().open(reader, landing_dir, source_format)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_df.columns == ["path"]:
            paths = [escape_glob(path) for (path,) in batch_df.collect()]
            lines_df = exports.read_export_lines(self.folder.spark, paths, self.layout)
        else:
            lines_df = exports.split_files(batch_df, self.layout)
        with cached(exports.parse_lines(lines_df, self.layout)) as parsed_df:
            super().absorb(parsed_df, batch_id)
            self.quarantine.add_batch(exports.rejected_lines(parsed_df), str(batch_id))

    def reduce(self, batch_df: DataFrame) -> DataFrame:
        power = F.col(METER_EXPORT.main_measure)
        accepted_df = exports.accepted_rows(batch_df, METER_EXPORT)
        return accepted_df.groupBy(
            "meter_id", F.col("ts").cast("date").alias("reading_day")
        ).agg(
            F.count_distinct("file_id").alias("n_files"),
            F.count("*").alias("n_lines"),
            F.max(power).alias("kw_max"),
            *partial_sums(power),
        )

    def combine(self, entries_df: DataFrame) -> DataFrame:
        return entries_df.groupBy("meter_id", "reading_day").agg(
            F.sum("n_files").alias("n_files"),
            F.sum("n_lines").alias("n_lines"),
            F.sum(F.col("n_lines") - F.col("n_rows")).alias("n_missing"),
            merged_mean().alias("kw_mean"),
            F.max("kw_max").alias("kw_max"),
        )


def stream_meter_hourly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw readings and incrementally update hourly mean power per meter."""
    table = HourlyMeans(spark, create_scratch_dir(spark, "live-hourly-means"))
    return table.replay(table_path(data_dir, "meter_readings"))


def stream_meter_seasonal_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw readings and incrementally update a 48-hour seasonal naive forecast per meter."""
    table = SeasonalOutlook(spark, create_scratch_dir(spark, "live-seasonal-outlook"))
    return table.replay(table_path(data_dir, "meter_readings"))


def stream_meter_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the meter export files and incrementally update daily coverage and power statistics per meter."""
    table = DailyCoverage(spark, create_scratch_dir(spark, "live-coverage"))
    return table.replay(table_path(data_dir, "meter_files"))
