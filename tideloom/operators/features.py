"""Lag, rolling and calendar features, and the training sets built from them.

All columns share one window specification, so Spark computes them in a single sorted pass over each series.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideloom.functions.times import CALENDAR_FIELDS
from tideloom.operators.series import steps_ahead, tail
from tideloom.spec import SeriesSpec


@dataclass(frozen=True)
class FeatureSet:
    """The lags, rolling window widths and calendar fields to compute. No feature uses the current row's value."""

    lags: tuple[int, ...]
    widths: tuple[int, ...]
    calendar: tuple[str, ...]

    def __post_init__(self) -> None:
        if any(lag < 1 for lag in self.lags) or any(width < 2 for width in self.widths):
            raise ValueError("lags start at 1 and rolling widths at 2")

    @property
    def lag_names(self) -> list[str]:
        return [f"lag_{lag}" for lag in self.lags]

    @property
    def names(self) -> list[str]:
        rolling_names = [
            f"roll_{statistic}_{width}"
            for width in self.widths
            for statistic in ("mean", "std")
        ]
        return [*self.lag_names, *rolling_names, *self.calendar]

    @property
    def lookback(self) -> int:
        """The number of leading rows in a series with incomplete features."""
        return max((*self.lags, *self.widths), default=0)


NO_FEATURES = FeatureSet((), (), ())


def add_features(
    series: DataFrame, spec: SeriesSpec, features: FeatureSet
) -> DataFrame:
    """Add feature columns to a gap-free series. Rolling statistics are null unless their window is full."""
    columns = [F.lag("y", lag).over(spec.timeline) for lag in features.lags]
    for width in features.widths:
        trailing_window = spec.timeline.rowsBetween(-width, -1)
        is_full = F.count("y").over(trailing_window) == width
        columns += [
            F.when(is_full, agg_func("y").over(trailing_window))
            for agg_func in (F.avg, F.stddev_samp)
        ]
    columns += [CALENDAR_FIELDS[name](F.col(spec.time)) for name in features.calendar]
    return series.withColumns(dict(zip(features.names, columns)))


def is_complete(features: FeatureSet) -> Column:
    return reduce(
        lambda acc, name: acc & F.col(name).isNotNull(), features.names, F.lit(True)
    )


def training_rows(
    features_df: DataFrame, spec: SeriesSpec, features: FeatureSet
) -> DataFrame:
    """Return the training rows with complete features and a non-null ``y``, aliased as ``label``."""
    train_df = features_df.filter(
        ~F.col("is_test") & is_complete(features) & F.col("y").isNotNull()
    )
    return train_df.select(*spec.row_key, F.col("y").alias("label"), *features.names)


def direct_training_set(
    features_df: DataFrame,
    spec: SeriesSpec,
    features: FeatureSet,
    holdout_targets: bool = False,
) -> DataFrame:
    """Pair each complete training row with the value ``h`` periods later, for every step of the horizon.

    The targets of the last ``h`` rows fall in the holdout. Training on them leaks test data into a backtest, so
    they are excluded unless ``holdout_targets`` is set, in which case ``target_in_test`` flags them.
    """
    future_rows = F.collect_list(F.struct("y", "is_test")).over(
        spec.timeline.rowsBetween(1, spec.horizon)
    )
    h = F.col("offset") + 1
    examples = (
        features_df.withColumn("ahead", future_rows)
        .filter(~F.col("is_test") & is_complete(features))
        .select(
            *spec.row_key,
            *features.names,
            F.posexplode("ahead").alias("offset", "later"),
        )
        .select(
            *spec.row_key,
            h.alias("h"),
            spec.period.shift(F.col(spec.time), h).alias("target_time"),
            F.col("later.y").alias("target"),
            F.col("later.is_test").alias("target_in_test"),
            *features.names,
        )
    )
    return examples if holdout_targets else examples.filter(~F.col("target_in_test"))


def origin_rows(
    features_df: DataFrame, spec: SeriesSpec, features: FeatureSet
) -> DataFrame:
    """Return the features of each series' last training row, once per forecast step with its target time."""
    origins = tail(features_df.filter(~F.col("is_test")), spec, 1).select(
        "*", steps_ahead(spec)
    )
    return origins.select(
        *spec.keys,
        "h",
        F.col(spec.time).alias("origin_time"),
        spec.period.shift(F.col(spec.time), F.col("h")).alias("target_time"),
        is_complete(features).alias("is_complete"),
        *features.names,
    )
