"""Univariate feature screening by split gain, computed across all series.

Rows are first aggregated by feature and distinct value. Running totals are then computed within narrow value buckets
(``band``) and offset by the totals of the preceding buckets, so no task has to sort all the values of a feature.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tideloom.operators.cleaning import with_columns_once

_TIE_TOLERANCE = 1e-9
_BANDS_PER_DOUBLING = 64
_BAND_KEYS = ["feature", "band"]
_TOTALS = ("n", "total")


def best_splits(df: DataFrame, features: Sequence[str], label_col: str) -> DataFrame:
    """Find each feature's best split over all its values, by reduction in the label's sum of squared deviations.

    Rows at or below ``threshold`` go left. Gains that tie within tolerance resolve to the lowest threshold.
    """
    n_left = F.col("n_left")
    n_right = F.col("n_right")
    total_left = F.col("total_left")
    splits = (
        _running_totals(_distinct_values(df, features, label_col))
        .withColumn("n_right", F.col("n_all") - n_left)
        .filter(n_right > 0)
        .withColumn("mean_left", total_left / n_left)
        .withColumn("mean_right", (F.col("total_all") - total_left) / n_right)
        .withColumn(
            "gain",
            n_left
            / F.col("n_all")
            * n_right
            * (F.col("mean_left") - F.col("mean_right")) ** 2,
        )
    )
    return _best_split_per_band(splits)


def _distinct_values(
    df: DataFrame, features: Sequence[str], label_col: str
) -> DataFrame:
    value_totals = (
        df.select(label_col, *(F.col(name).cast("double") for name in features))
        .unpivot(label_col, list(features), "feature", "threshold")
        .groupBy("feature", "threshold")
        .agg(F.count("*").alias("n"), F.sum(label_col).alias("total"))
    )
    signed_log = F.signum("threshold") * F.log2(1 + F.abs("threshold"))
    return with_columns_once(
        value_totals, band=F.floor(signed_log * _BANDS_PER_DOUBLING)
    )


def _running_totals(value_totals: DataFrame) -> DataFrame:
    """Add cumulative (``*_left``) and overall (``*_all``) row counts and label sums for each feature."""
    by_feature = Window.partitionBy("feature")
    by_band = Window.partitionBy(*_BAND_KEYS).orderBy("threshold")
    band_totals = value_totals.groupBy(*_BAND_KEYS).agg(
        *(F.sum(name).alias(name) for name in _TOTALS)
    )
    offsets = band_totals.select(
        *_BAND_KEYS,
        *(
            (F.sum(name).over(by_feature.orderBy("band")) - F.col(name)).alias(
                f"{name}_before"
            )
            for name in _TOTALS
        ),
        *(F.sum(name).over(by_feature).alias(f"{name}_all") for name in _TOTALS),
    )
    left_totals = {
        f"{name}_left": F.col(f"{name}_before") + F.sum(name).over(by_band)
        for name in _TOTALS
    }
    return value_totals.join(offsets, _BAND_KEYS).withColumns(left_totals)


def _best_split_per_band(splits: DataFrame) -> DataFrame:
    """Select each feature's best split, pruning within bands first to keep the per-feature window small.

    A candidate must have a higher gain than every lower threshold in its band and tie with the band's maximum.
    """
    gain = F.col("gain")
    by_band = Window.partitionBy(*_BAND_KEYS)
    prev_max = F.max(gain).over(
        by_band.orderBy("threshold").rowsBetween(Window.unboundedPreceding, -1)
    )
    is_candidate = (gain > F.coalesce(prev_max, F.lit(-1.0))) & (
        gain >= (1 - _TIE_TOLERANCE) * F.max(gain).over(by_band)
    )
    split = F.struct(
        "threshold", "gain", "n_left", "n_right", "mean_left", "mean_right"
    )
    return (
        splits.withColumn("contends", is_candidate)
        .filter("contends")
        .withColumn("best", F.max(gain).over(Window.partitionBy("feature")))
        .filter(gain >= (1 - _TIE_TOLERANCE) * F.col("best"))
        .groupBy("feature")
        .agg(F.min(split).alias("split"))
        .select("feature", "split.*")
    )
