"""Streaming views over load balancer samples, handling late, duplicate and corrected records."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tideloom.functions.numbers import finite_or_null, merged_sum, partial_sums
from tideloom.operators.grid import grid_bounds, merge_runs, filter_to_grid
from tideloom.operators.series import (
    repartition_by_series,
    interpolate_chunks,
    extend_into_future,
    resample_sum,
    distribute_chunks,
)
from tideloom.operators.statistical import forecast_holt_winters
from tideloom.plans.requests import (
    HOURS,
    SAMPLE_SPEC,
    SMOOTHING_WEIGHTS,
    latest_samples,
    deduplicate_deliveries,
)
from tideloom.sources.store import partition_by_period
from tideloom.sources.tables import SCHEMAS, table_path
from tideloom.spec import FIVE_MINUTES, HOURLY
from tideloom.streaming.live import LiveSeriesTable, LiveTable
from tideloom.workspace import create_scratch_dir


class HourlyTotals(LiveTable):
    """Sample count, value count and total requests per balancer and hour, without grid alignment or interpolation.

    A correction retracts the previous value, so the journal stores the deduplicated record for each timestamp.
    """

    input_schema = SCHEMAS["request_counts"]
    entry_schema = f"{input_schema}, hour_ts timestamp_ntz"
    schema = "balancer_id bigint, hour_ts timestamp_ntz, n_samples bigint, n_values bigint, total_requests double"
    key, period = "balancer_id", partition_by_period("hour_ts", "day")

    def reduce(self, df: DataFrame) -> DataFrame:
        return deduplicate_deliveries(df).withColumn(
            "hour_ts", HOURLY.floor(F.col("ts"))
        )

    fold = reduce

    def combine(self, entries: DataFrame) -> DataFrame:
        return (
            latest_samples(entries)
            .groupBy("balancer_id", HOURLY.floor(F.col("ts")).alias("hour_ts"))
            .agg(F.count("*").alias("n_samples"), *partial_sums(F.col("y")))
            .groupBy("balancer_id", "hour_ts", "n_samples")
            .agg(
                F.sum("n_rows").alias("n_values"),
                F.coalesce(merged_sum(), F.lit(0.0)).alias("total_requests"),
            )
        )


class OpenGaps(LiveSeriesTable):
    """Gaps longer than five minutes between consecutive valid samples for each balancer.

    Observed timestamps are stored as contiguous runs, about one per balancer and day, so gap detection never
    rescans the samples. A late sample extends or merges runs, which shrinks or closes its gap.
    """

    input_schema = "balancer_id bigint, ts timestamp_ntz, requests double"
    entry_schema = schema = (
        "balancer_id bigint, run_start timestamp_ntz, run_end timestamp_ntz"
    )
    key, period = "balancer_id", partition_by_period("run_start", "day")
    result_schema = "balancer_id bigint, gap_start timestamp_ntz, gap_end timestamp_ntz, missing_steps bigint"

    def reduce(self, df: DataFrame) -> DataFrame:
        """Aggregate valid samples into runs, at most 288 per day since a five-minute bucket cannot contain a gap."""
        valid_samples = df.filter(finite_or_null(F.col("requests")).isNotNull())
        buckets = valid_samples.groupBy(
            "balancer_id", FIVE_MINUTES.floor(F.col("ts")).alias("slot")
        )
        return self.combine(
            buckets.agg(F.min("ts").alias("run_start"), F.max("ts").alias("run_end"))
        )

    def combine(self, entries: DataFrame) -> DataFrame:
        return merge_runs(entries, SAMPLE_SPEC)

    fold = combine

    def derive(self, summaries: DataFrame) -> DataFrame:
        next_start = F.lead("run_start").over(SAMPLE_SPEC.whole.orderBy("run_start"))
        gaps = summaries.select(
            "balancer_id",
            F.col("run_end").alias("gap_start"),
            next_start.alias("gap_end"),
        )
        inclusive_end = F.col("gap_end") - F.expr("INTERVAL 1 MICROSECOND")
        missing_steps = FIVE_MINUTES.steps_between(F.col("gap_start"), inclusive_end)
        return gaps.withColumn("missing_steps", missing_steps).filter(
            F.col("missing_steps") > 0
        )


class SmoothedOutlook(LiveSeriesTable):
    """A 48-hour Holt-Winters forecast per balancer, from its interpolated hourly totals.

    A late sample can shift the start of a balancer's grid, changing which samples align with it. Each hour is
    therefore pre-aggregated per five-minute grid offset present in it, storing the first and last non-null
    values and the sum from one to the other. A batch recomputes summaries only for the affected days.
    """

    input_schema = entry_schema = SCHEMAS["request_counts"]
    schema = (
        "balancer_id bigint, ts timestamp_ntz, last_ts timestamp_ntz, inner_sum double, "
        "first_known_ts timestamp_ntz, first_y double, last_known_ts timestamp_ntz, last_y double"
    )
    key, period = "balancer_id", partition_by_period("ts", "day")
    result_schema = (
        "balancer_id bigint, h int, ts timestamp_ntz, n_hours bigint, yhat double"
    )

    def reduce(self, df: DataFrame) -> DataFrame:
        return deduplicate_deliveries(df)

    fold = reduce

    def combine(self, entries: DataFrame) -> DataFrame:
        ts, y = F.col("ts"), F.col("y")
        known_ts = F.when(y.isNotNull(), ts)
        first_step_of_hour = FIVE_MINUTES.shift(ts, -F.floor(F.minute(ts) / 5))
        offset_window = Window.partitionBy("balancer_id", "rhythm").orderBy(
            known_ts.asc_nulls_first()
        )
        steps = FIVE_MINUTES.steps_between(ts, F.lead(ts).over(offset_window))
        segment_sum = y * steps + (F.lead(y).over(offset_window) - y) * (steps - 1) / 2
        return (
            latest_samples(entries)
            .withColumn("rhythm", first_step_of_hour)
            .withColumn("stretch", segment_sum)
            .groupBy("balancer_id", "rhythm")
            .agg(
                F.min(ts).alias("ts"),
                F.max(ts).alias("last_ts"),
                F.coalesce(F.sum("stretch"), F.lit(0.0)).alias("inner_sum"),
                F.min(known_ts).alias("first_known_ts"),
                F.min_by(y, known_ts).alias("first_y"),
                F.max(known_ts).alias("last_known_ts"),
                F.max_by(y, known_ts).alias("last_y"),
            )
            .drop("rhythm")
        )

    def derive(self, summaries: DataFrame) -> DataFrame:
        aligned = filter_to_grid(
            summaries, grid_bounds(summaries, SAMPLE_SPEC, "last_ts"), SAMPLE_SPEC
        )
        hourly = repartition_by_series(
            aligned.filter(
                F.col("last_y").isNotNull() | (F.col("ts") == F.col("grid_start"))
            ),
            HOURS,
        )
        segment_start = F.coalesce("last_known_ts", "ts")
        segment_stop = F.coalesce(
            F.lead("first_known_ts").over(HOURS.timeline), "grid_stop"
        )
        segments = hourly.select(
            "balancer_id",
            "inner_sum",
            segment_start.alias("ts"),
            F.col("last_y").alias("y"),
            F.lead("first_y").over(HOURS.timeline).alias("next_y"),
            FIVE_MINUTES.steps_between(segment_start, segment_stop).alias("steps"),
        )
        intra_hour_sum = F.when(
            F.col("observed").isNotNull(), F.col("inner_sum")
        ).otherwise(0.0)
        chunks = distribute_chunks(segments, F.col("steps"), *SAMPLE_SPEC.row_key)
        subtotals = interpolate_chunks(chunks, SAMPLE_SPEC, "inner_sum").withColumn(
            "y", F.col("y") + intra_hour_sum
        )
        extended_series = extend_into_future(resample_sum(subtotals, HOURS), HOURS)
        forecasts = forecast_holt_winters(
            extended_series, HOURS, candidates=[SMOOTHING_WEIGHTS]
        )
        return forecasts.select(
            "balancer_id", "h", "ts", F.col("n_train").alias("n_hours"), "yhat"
        )


def stream_request_hourly_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request samples and maintain hourly totals per balancer, handling duplicates and corrections."""
    table = HourlyTotals(spark, create_scratch_dir(spark, "live-hourly-totals"))
    return table.replay(table_path(data_dir, "request_counts"))


def stream_request_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request samples and track open gaps, closing them as late samples arrive."""
    table = OpenGaps(spark, create_scratch_dir(spark, "live-gaps"))
    return table.replay(table_path(data_dir, "request_counts"))


def stream_request_holt_winters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the request samples and maintain a 48-hour Holt-Winters forecast per balancer."""
    table = SmoothedOutlook(spark, create_scratch_dir(spark, "live-outlook"))
    return table.replay(table_path(data_dir, "request_counts"))
