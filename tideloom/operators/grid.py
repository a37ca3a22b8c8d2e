"""Regular time grids at the resolution of the raw samples.

The input is not yet aggregated and may be heavily skewed towards one series, so joins and windows are partitioned
by series and day. Only each day's first and last sample enter the small window that links consecutive days.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tideloom.operators.cleaning import with_columns_once
from tideloom.operators.series import interpolate_chunks, distribute_chunks
from tideloom.session import parallelism
from tideloom.spec import SeriesSpec

# Together with the series keys, these columns identify a block: samples with the same day and grid alignment.
BLOCK_KEYS = ("phase", "day")


def grid_bounds(
    df: DataFrame, spec: SeriesSpec, last_time_col: str | None = None
) -> DataFrame:
    """Return each series' ``grid_start`` (its first sample, not a clock boundary) and exclusive ``grid_stop``."""
    first_ts = F.min(spec.time)
    last_ts = F.max(last_time_col or spec.time)
    grid_stop = spec.period.shift(
        first_ts, spec.period.steps_between(first_ts, last_ts) + 1
    )
    return df.groupBy(*spec.keys).agg(
        first_ts.alias("grid_start"), grid_stop.alias("grid_stop")
    )


def _phase(time_col: str, spec: SeriesSpec) -> Column:
    return F.col(time_col) - spec.period.floor(F.col(time_col))


def _with_block(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    if set(BLOCK_KEYS) <= set(df.columns):
        return df
    return with_columns_once(
        df, phase=_phase(spec.time, spec), day=F.col(spec.time).cast("date")
    )


def repartition_by_block(df: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Repartition by series, ``phase`` and ``day`` so aggregations on those keys and the grid share one shuffle.

    Each task then buffers several operators at once, so the partition count is doubled to halve its input.
    """
    return _with_block(df, spec).repartition(
        2 * parallelism(df.sparkSession), *spec.keys, *BLOCK_KEYS
    )


def filter_to_grid(
    samples: DataFrame, bounds: DataFrame, spec: SeriesSpec
) -> DataFrame:
    """Keep the samples aligned with their series' grid and attach the grid bounds.

    A sample is aligned if its ``phase`` (offset from the clock boundary) matches that of the grid start. Bounds are
    exploded by ``day`` and joined on series, phase and day, which limits each join key to one day of steps.
    """
    days = F.explode(
        F.sequence(F.col("grid_start").cast("date"), F.col("grid_stop").cast("date"))
    )
    daily_bounds = bounds.withColumn("phase", _phase("grid_start", spec)).withColumn(
        "day", days
    )
    return _with_block(samples, spec).join(
        daily_bounds.hint("shuffle_hash"), [*spec.keys, *BLOCK_KEYS]
    )


def _daily_knots(samples: DataFrame, bounds: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Collect each grid's interpolation ``knots`` (its start and its non-null samples) by day.

    Each knot stores a ``place``, its offset in steps from the day's ``first_step``, instead of a timestamp.
    """
    time = F.col(spec.time)
    day = F.col("day")
    grid_stop = F.col("grid_stop")
    step_offset = partial(spec.period.steps_between, day.cast("timestamp_ntz"))
    knot_samples = filter_to_grid(samples, bounds, spec).filter(
        F.col("y").isNotNull() | (time == F.col("grid_start"))
    )
    return (
        knot_samples.groupBy(*spec.keys, *BLOCK_KEYS, grid_stop)
        .agg(
            F.sort_array(
                F.collect_list(F.struct(step_offset(time).alias("place"), "y"))
            ).alias("knots")
        )
        .withColumn("first_step", spec.period.shift(grid_stop, -step_offset(grid_stop)))
    )


def _build_knot_chains(
    samples: DataFrame, bounds: DataFrame, spec: SeriesSpec
) -> DataFrame:
    """Build ``places`` and ``values`` arrays of knots: one chain within each day and one linking it to the next.

    Each day is exploded into two rows. One holds all its knots and uses the day as its ``lane`` partition key. The
    other holds only the first and last knot and has a null lane, shared by all days of the series. This produces
    both kinds of chain in a single pass over the samples.

    Two primitive arrays compress far better than an array of structs. The partition count is explicit because AQE
    coalescing would see only the compressed size.
    """
    day, first_step, knots, offsets, values = map(
        F.col, ("day", "first_step", "knots", "places", "values")
    )
    endpoints = F.array(knots[0], F.element_at(knots, -1)).alias("knots")
    chains = F.array(
        F.struct(day.alias("lane"), knots),
        F.struct(F.lit(None).cast("date").alias("lane"), endpoints),
    )
    window = Window.partitionBy(*spec.keys, "lane").orderBy(day)
    is_cross_day = F.col("lane").isNull()
    next_time = F.coalesce(
        F.lead(spec.period.shift(first_step, offsets[0])).over(window), "grid_stop"
    )
    next_offset = spec.period.steps_between(first_step, next_time)
    next_value = F.lead(values[0]).over(window)
    return (
        _daily_knots(samples, bounds, spec)
        .select(*spec.keys, day, first_step, "grid_stop", F.inline(chains))
        .withColumns({"places": knots["place"], "values": knots["y"]})
        .repartition(parallelism(samples.sparkSession), *spec.keys, "lane")
        .select(
            *spec.keys,
            day,
            first_step,
            F.when(is_cross_day, F.array(offsets[1], next_offset))
            .otherwise(offsets)
            .alias("places"),
            F.when(is_cross_day, F.array(values[1], next_value))
            .otherwise(values)
            .alias("values"),
        )
    )


def _chains_to_segments(
    chains: DataFrame, spec: SeriesSpec, *passthrough_cols: str
) -> DataFrame:
    n_segments = F.size("places") - 1
    offset = F.col("place")
    endpoints = (
        F.slice(name, start, n_segments)
        for name in ("places", "values")
        for start in (1, 2)
    )
    segments = F.inline(F.arrays_zip(*endpoints)).alias(
        "place", "next_place", "y", "next_y"
    )
    return chains.select(*spec.keys, *passthrough_cols, "first_step", segments).select(
        *spec.keys,
        *passthrough_cols,
        spec.period.shift(F.col("first_step"), offset).alias(spec.time),
        "y",
        "next_y",
        (F.col("next_place") - offset).alias("steps"),
    )


def grid_segments(samples: DataFrame, bounds: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Split each grid into segments (keys, time, y, next_y, steps) at its start and at every non-null value.

    ``samples`` must have at most one row per series and timestamp. Samples not aligned with the grid are dropped.
    """
    return _chains_to_segments(_build_knot_chains(samples, bounds, spec), spec)


def regularize(
    samples: DataFrame, spec: SeriesSpec, bounds: DataFrame | None = None
) -> DataFrame:
    """Return one row per series and grid step with the ``observed`` value, interpolated ``y`` and ``is_filled``.

    ``y`` is null before the first observation and forward-filled after the last. Pass ``bounds`` when they are
    cheaper to compute from the raw rows than from ``samples``.
    """
    chains = _build_knot_chains(
        samples, grid_bounds(samples, spec) if bounds is None else bounds, spec
    )
    n_steps = F.element_at("places", -1) - F.col("places")[0]
    return interpolate_chunks(
        _chains_to_segments(
            distribute_chunks(chains, n_steps, *spec.keys, "day"), spec, "piece"
        ),
        spec,
    )


def merge_runs(runs: DataFrame, spec: SeriesSpec) -> DataFrame:
    """Merge intervals (keys, run_start, run_end) that start on the same day and overlap or are within one step."""
    window = Window.partitionBy(*spec.keys, "day").orderBy("run_start", "run_end")
    prev_max_end = F.max("run_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        runs.withColumn("day", F.col("run_start").cast("date"))
        .withColumn(
            "after_hole", F.col("run_start") > spec.period.shift(prev_max_end, 1)
        )
        .withColumn("run", F.count_if("after_hole").over(window))
        .groupBy(*spec.keys, "day", "run")
        .agg(F.min("run_start").alias("run_start"), F.max("run_end").alias("run_end"))
        .drop("day", "run")
    )
