"""Resample raw events into regular time series with a train/test split.

Raw rows are only ever aggregated, by series and period, with partial aggregation before the shuffle. Even a skewed
key holding a third of the feed is therefore reduced to one row per period before any window runs. Gaps are then
filled by exploding each observed row up to the next one, which avoids a calendar table and a join.
"""

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tideloom.functions.numbers import (
    finite_or_null,
    merged_mean,
    deterministic_sum,
    partial_sums,
)
from tideloom.session import parallelism
from tideloom.spec import SeriesSpec

Bound = Column | datetime.date | None

_STEPS_PER_CHUNK = 1000


def to_points(
    df: DataFrame, spec: SeriesSpec, time_col: str, value_col: str
) -> DataFrame:
    """Project a table to (keys, time, y), dropping rows with a null time. Non-finite values become null."""
    is_integral = isinstance(df.schema[value_col].dataType, IntegralType)
    measure = (
        F.col(value_col)
        if is_integral
        else finite_or_null(F.col(value_col).cast("double"))
    )
    return df.filter(F.col(time_col).isNotNull()).select(
        *spec.keys, F.col(time_col).alias(spec.time), measure.alias("y")
    )


def repartition_by_series(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Repartition by series so that downstream windows and per-series aggregations share one shuffle.

    The partition count is explicit because AQE coalescing cannot account for rows being exploded downstream.
    """
    return df.repartition(parallelism(df.sparkSession), *spec.keys)


def _truncate_to_period(spec: SeriesSpec) -> Column:
    return spec.period.floor(F.col(spec.time)).alias(spec.time)


def merge_means(
    partials: DataFrame, spec: SeriesSpec, *extra_aggs: Column
) -> DataFrame:
    """Merge any number of partial sums into ``n_rows`` and mean ``y`` per period."""
    return partials.groupBy(*spec.row_key).agg(
        F.sum("n_rows").alias("n_rows"), *extra_aggs, merged_mean().alias("y")
    )


def time_span(spec: SeriesSpec) -> dict[str, Column]:
    """Return aggregate expressions for the exact timestamps of a period's first and last point."""
    return {"first_ts": F.min(spec.time), "last_ts": F.max(spec.time)}


def _sums_by_period(
    points: DataFrame, spec: SeriesSpec, extra_aggs: dict[str, Column]
) -> tuple[DataFrame, list[Column]]:
    """Return partial sums and ``extra_aggs`` per period, plus expressions that preserve the extras in a merge."""
    aliased_aggs = (expr.alias(name) for name, expr in extra_aggs.items())
    partials = points.groupBy(*spec.keys, _truncate_to_period(spec)).agg(
        *partial_sums(F.col("y")), *aliased_aggs
    )
    return partials, [F.first(name).alias(name) for name in extra_aggs]


def sum_by_period(
    points: DataFrame, spec: SeriesSpec, **extra_aggs: Column
) -> DataFrame:
    """Compute ``n_rows`` and total ``y`` for each non-empty period. Periods are clock-aligned and left-closed."""
    is_integral = isinstance(points.schema["y"].dataType, IntegralType)
    total = (
        F.sum(F.col("y").cast("double"))
        if is_integral
        else deterministic_sum(F.col("y"))
    )
    aliased_aggs = (expr.alias(name) for name, expr in extra_aggs.items())
    grouped = points.groupBy(*spec.keys, _truncate_to_period(spec))
    return grouped.agg(
        F.count("y").alias("n_rows"),
        F.coalesce(total, F.lit(0.0)).alias("y"),
        *aliased_aggs,
    )


def resample_sum(
    points: DataFrame, spec: SeriesSpec, start: Bound = None, end: Bound = None
) -> DataFrame:
    """Sum by period, zero-fill gaps between each series' first and last period, and trim to an inclusive range."""
    return fill_constant(
        repartition_by_series(sum_by_period(points, spec).drop("n_rows"), spec),
        spec,
        0.0,
        start,
        end,
    )


def resample_mean(
    points: DataFrame, spec: SeriesSpec, **extra_aggs: Column
) -> DataFrame:
    """Compute ``n_rows`` and mean ``y`` per period, omitting empty periods."""
    partials, passthrough_aggs = _sums_by_period(
        points.filter(F.col("y").isNotNull()), spec, extra_aggs
    )
    return merge_means(partials, spec, *passthrough_aggs)


def _as_time(bound: Bound, series: DataFrame, spec: SeriesSpec) -> Column:
    value = bound.isoformat() if isinstance(bound, datetime.date) else bound
    return F.lit(value).cast(series.schema[spec.time].dataType)


def trim_range(
    series: DataFrame, spec: SeriesSpec, start: Bound, end: Bound
) -> DataFrame:
    """Keep the periods from ``start`` to ``end``, both inclusive."""
    return series.filter(
        F.col(spec.time).between(
            _as_time(start, series, spec), _as_time(end, series, spec)
        )
    )


def fill_constant(
    series: DataFrame,
    spec: SeriesSpec,
    fill_value: float | None,
    start: Bound = None,
    end: Bound = None,
) -> DataFrame:
    """Return one row per period between each series' first and last, filling missing values with ``fill_value``.

    The range logically applies after filling, so an empty period at its boundary is kept if the series extends past
    it. Periods outside the range are never generated. Other columns are forward-filled from the row before the gap.
    """
    time = F.col(spec.time)
    segment_end = F.coalesce(
        spec.period.shift(F.lead(time).over(spec.timeline), -1), time
    )
    segments = series.withColumns(
        {
            "_from": spec.period.steps_between(
                time, F.greatest(time, _as_time(start, series, spec))
            ),
            "_to": spec.period.steps_between(
                time, F.least(segment_end, _as_time(end, series, spec))
            ),
        }
    )
    offset = F.col("_offset")
    return (
        segments.filter(F.col("_from") <= F.col("_to"))
        .withColumn("_offset", F.explode(F.sequence("_from", "_to")))
        .withColumn(
            "y",
            F.coalesce(
                F.when(offset == 0, F.col("y")), F.lit(fill_value).cast("double")
            ),
        )
        .withColumn(spec.time, spec.period.shift(time, offset))
        .drop("_from", "_to", "_offset")
    )


def with_next_point(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Add the following row's time and value as ``next_time`` and ``next_y``."""
    return series.withColumns(
        {
            "next_time": F.lead(spec.time).over(spec.timeline),
            "next_y": F.lead("y").over(spec.timeline),
        }
    )


def split_into_chunks(segments: DataFrame, n_steps: Column) -> DataFrame:
    """Emit one row per chunk of steps, indexed by ``piece``, so that a long gap is never expanded all at once."""
    last_chunk_index = F.call_function("div", n_steps - 1, F.lit(_STEPS_PER_CHUNK))
    return segments.withColumn(
        "piece", F.explode(F.sequence(F.lit(0), last_chunk_index))
    )


def distribute_chunks(
    segments: DataFrame, n_steps: Column, *partition_cols: str
) -> DataFrame:
    """Split segments into chunks and repartition them, so that even a decades-long gap is spread across tasks."""
    return split_into_chunks(segments, n_steps).repartition(
        parallelism(segments.sparkSession), *partition_cols, "piece"
    )


def interpolate_chunks(
    segments: DataFrame, spec: SeriesSpec, *passthrough_cols: str
) -> DataFrame:
    """Expand chunks (keys, time, y, next_y, steps, piece) into rows, interpolating linearly from ``y`` to ``next_y``.

    ``observed`` is null on generated rows. If ``next_y`` is null, ``y`` is forward-filled. ``is_filled`` marks only
    the rows interpolated between two values.
    """
    offset = F.col("offset")
    y = F.col("y").cast("double")
    next_y = F.col("next_y")
    is_interpolated = (offset > 0) & y.isNotNull() & next_y.isNotNull()
    start = F.col("piece") * _STEPS_PER_CHUNK
    offsets = F.when(
        start < F.col("steps"),
        F.sequence(start, F.least(start + _STEPS_PER_CHUNK, "steps") - 1),
    )
    return segments.withColumn("offset", F.explode(offsets)).select(
        *spec.keys,
        spec.period.shift(F.col(spec.time), offset).alias(spec.time),
        F.when(offset == 0, y).alias("observed"),
        F.when(is_interpolated, y + (next_y - y) * offset / F.col("steps"))
        .otherwise(y)
        .alias("y"),
        is_interpolated.alias("is_filled"),
        *passthrough_cols,
    )


def _segments(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    n_steps = F.coalesce(
        spec.period.steps_between(F.col(spec.time), F.col("next_time")), F.lit(1)
    )
    return with_next_point(series, spec).withColumn("steps", n_steps)


def interpolate_gaps(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Fill the missing periods within each series by linear interpolation.

    Partitioning is preserved, so downstream windows and model fits need no extra shuffle.
    """
    return interpolate_chunks(
        split_into_chunks(_segments(series, spec), F.col("steps")), spec
    )


def interpolate_and_split(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Return the same rows as ``interpolate_gaps`` then ``holdout_split``, distributing long gaps across tasks.

    Holdout rows are identified by their distance from the end of the series, so no window runs over generated rows.
    """
    origin = spec.period.shift(
        F.max(spec.time).over(spec.whole_in_order), -spec.horizon
    )
    chunks = distribute_chunks(
        _segments(series, spec).withColumn("origin", origin), F.col("steps"), *spec.keys
    )
    interpolated = interpolate_chunks(chunks, spec, "origin")
    return interpolated.withColumn("is_test", F.col(spec.time) > F.col("origin")).drop(
        "origin"
    )


def tail(series: DataFrame, spec: SeriesSpec, n_rows: int) -> DataFrame:
    """Return the last ``n_rows`` rows of each series, regardless of the time range they cover."""
    return (
        series.withColumn("_recent", _is_in_tail(spec, n_rows))
        .filter("_recent")
        .drop("_recent")
    )


def holdout_split(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Flag each series' last ``horizon`` rows as ``is_test``. The last training row is the forecast origin."""
    return series.withColumn("is_test", _is_in_tail(spec, spec.horizon))


def _is_in_tail(spec: SeriesSpec, n_rows: int) -> Column:
    """Check whether a row is among the last ``n_rows`` of its series.

    Uses ``lead`` instead of a descending row number to reuse the ascending sort of the other windows.
    """
    return F.lead(spec.time, n_rows).over(spec.timeline).isNull()


def steps_ahead(spec: SeriesSpec) -> Column:
    """Return a column that explodes into one row per step ``h`` of the forecast horizon."""
    return F.explode(F.sequence(F.lit(1), F.lit(spec.horizon))).alias("h")


def extend_into_future(series: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Mark all rows as training data and append ``horizon`` future test rows with null ``y`` to be forecast."""
    n_future_rows = F.when(_is_in_tail(spec, 1), spec.horizon).otherwise(0)
    h = F.col("h")
    return (
        series.withColumn("added", n_future_rows)
        .withColumn("h", F.explode(F.sequence(F.lit(0), "added")))
        .select(
            *spec.keys,
            spec.period.shift(F.col(spec.time), h).alias(spec.time),
            F.when(h == 0, F.col("y")).alias("y"),
            (h > 0).alias("is_test"),
        )
    )
