"""Distributed model fitting and forecasting for every series in a table.

Spark partitions the aggregated series and collects each into one row. Each task then streams its partition, keeping
one batch of series in memory at a time. A series has one value per period, regardless of the raw row count.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tideloom.operators.features import NO_FEATURES, FeatureSet, add_features
from tideloom.operators.series import repartition_by_series
from tideloom.session import core_aligned_parallelism
from tideloom.spec import SeriesSpec

_SERIES_PER_CALL = 32

OK = "ok"
NOT_CONVERGED = "not_converged"
NON_FINITE = "non_finite"
TOO_SHORT = "too_short"
MEAN_ONLY = "mean_only"


@dataclass(frozen=True)
class HoldoutSeries:
    """The time-ordered train/test split of one series, and the ``steps`` to forecast.

    ``features`` covers both training and test rows. ``fitted`` holds any serialized models already fitted in Spark.
    """

    train: np.ndarray
    test: np.ndarray
    features: np.ndarray
    steps: np.ndarray
    fitted: bytes | None = None

    @property
    def is_complete(self) -> bool:
        return bool(np.isfinite(self.train).all())


# Returns each series' output columns, each as a scalar or one value per step. Missing columns become null.
Model = Callable[[Sequence[HoldoutSeries]], Iterable[dict]]


@dataclass(frozen=True)
class FitSpec:
    """A model to fit to series with at least ``min_train`` training rows. ``name`` populates the ``model`` column."""

    model: Model
    min_train: int
    name: str | None = None


def forecast_series(
    series: DataFrame,
    spec: SeriesSpec,
    fits: Sequence[FitSpec],
    output_ddl: str,
    features: FeatureSet = NO_FEATURES,
    parts: int = 1,
    balance: bool = True,
    fitted: Column | None = None,
) -> DataFrame:
    """Forecast the test rows of every split series with each of the ``fits``, which share one shuffle and sort.

    Returns (keys, h, time, y, status) plus the columns in ``output_ddl``, which must include ``yhat``. A failed
    fit produces null forecasts and a status instead of failing the job. ``parts`` splits a series' steps across
    that many tasks. ``balance`` adds a shuffle to even out partition sizes, which is worthwhile for all but the
    cheapest models. The ``features`` are computed after that shuffle, reusing the sort order needed for fitting.

    ``fitted`` is evaluated for each series that meets every fit's ``min_train``. It can reference ``n_train``
    and the array columns ``y``, ``features`` and ``steps``.
    """
    partition_keys = list(spec.keys)
    df = series.select(*spec.row_key, F.col("y").cast("double"), "is_test")
    if parts > 1:
        partition_keys.append("part")
        df = df.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    df = (
        df.repartitionByRange(
            core_aligned_parallelism(series.sparkSession), *partition_keys
        )
        if balance
        else repartition_by_series(df, spec)
    )
    partition_spec = replace(spec, keys=tuple(partition_keys))
    collected = _collect_series(
        add_features(df, partition_spec, features), partition_spec, features, parts
    )
    is_long_enough = F.col("n_train") >= max(fit.min_train for fit in fits)
    collected = collected.withColumn(
        "fitted", F.when(is_long_enough, fitted).cast("binary")
    )

    forecast_schema = StructType.fromDDL(
        f"h int, y double, status string, {output_ddl}"
    )
    task = _ForecastTask(fits, spec.row_key, to_arrow_schema(forecast_schema))
    output_schema = StructType(
        [*(collected.schema[name] for name in spec.row_key), *forecast_schema]
    )
    forecasts = collected.mapInArrow(task.run, output_schema)
    target_time = spec.period.shift(F.col(spec.time), F.col("h")).alias(spec.time)
    return forecasts.select(*spec.keys, "h", target_time, *forecast_schema.names[1:])


def _collect_series(
    df: DataFrame, spec: SeriesSpec, features: FeatureSet, parts: int
) -> DataFrame:
    """Collect each series into one row at its origin time, dropping those with no training rows or forecast steps."""
    feature_vector = F.array(
        *(F.col(name).cast("double") for name in features.names)
    ).cast("array<double>")
    period = F.struct(
        F.col(spec.time).alias("time"), "y", feature_vector.alias("features")
    )
    periods = F.col("periods")
    n_train = F.col("n_train")
    first_step = F.col("part") + 1 if parts > 1 else F.lit(1)
    last_step = F.least(F.col("n_test"), F.lit(spec.horizon))
    collected = df.groupBy(*spec.keys).agg(
        F.sort_array(F.collect_list(period)).alias("periods"),
        F.count_if(~F.col("is_test")).cast("int").alias("n_train"),
        F.count_if("is_test").alias("n_test"),
    )
    return collected.where((n_train > 0) & (first_step <= last_step)).select(
        *spec.keys,
        periods[n_train - 1]["time"].alias(spec.time),
        n_train,
        periods["y"].alias("y"),
        periods["features"].alias("features"),
        F.sequence(first_step, last_step, F.lit(parts)).alias("steps"),
    )


def fit_outcomes(
    series: DataFrame, forecasts: DataFrame, spec: SeriesSpec, models: Sequence[str]
) -> DataFrame:
    """Return ``n_train``, ``status`` and ``iterations`` for every series and model, including skipped fits."""
    train_counts = series.groupBy(*spec.keys).agg(
        F.count_if(~F.col("is_test")).alias("n_train")
    )
    expected_fits = train_counts.withColumn("model", F.explode(F.lit(list(models))))
    actual_fits = forecasts.where(F.col("h") == 1).select(
        *spec.keys, "model", "status", "iterations"
    )
    return expected_fits.join(actual_fits, [*spec.keys, "model"], "left").fillna(
        {"status": TOO_SHORT}
    )


@dataclass(frozen=True)
class _ForecastTask:
    """Forecasts one partition of collected series on an executor."""

    fits: Sequence[FitSpec]
    row_key: list[str]
    produced: pa.Schema

    def run(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset in range(0, len(batch), _SERIES_PER_CALL):
                chunk = batch.slice(offset, _SERIES_PER_CALL)
                holdouts = list(self._holdouts(chunk))
                for fit in self.fits:
                    if indices := [
                        i
                        for i, holdout in enumerate(holdouts)
                        if len(holdout.train) >= fit.min_train
                    ]:
                        origins = chunk.select(self.row_key).take(indices)
                        yield self._forecasts(
                            fit, origins, [holdouts[i] for i in indices]
                        )

    @staticmethod
    def _holdouts(batch: pa.RecordBatch) -> Iterator[HoldoutSeries]:
        for i, n_train in enumerate(batch["n_train"].to_pylist()):
            y, steps = (
                batch[name][i].values.to_numpy(zero_copy_only=False)
                for name in ("y", "steps")
            )
            features = (
                batch["features"][i]
                .values.flatten()
                .to_numpy(zero_copy_only=False)
                .reshape(len(y), -1)
            )
            yield HoldoutSeries(
                y[:n_train], y[n_train:], features, steps, batch["fitted"][i].as_py()
            )

    def _forecasts(
        self, fit: FitSpec, origins: pa.RecordBatch, holdouts: list[HoldoutSeries]
    ) -> pa.RecordBatch:
        """Return one row per series and step, with its key and origin time. Columns are built once for all series."""
        with np.errstate(all="ignore"):
            outputs = iter(
                fit.model([holdout for holdout in holdouts if holdout.is_complete])
            )
            results = [
                self._values(fit, holdout, next(outputs) if holdout.is_complete else {})
                for holdout in holdouts
            ]
        batch = origins.take(
            np.repeat(
                np.arange(len(holdouts)), [len(holdout.steps) for holdout in holdouts]
            )
        )
        for field in self.produced:
            column = []
            for values in results:
                value = values.get(field.name)
                column.extend(
                    value
                    if isinstance(value, (list, np.ndarray))
                    else [value] * len(values["h"])
                )
            if field.type == pa.float64():
                column = np.ma.masked_invalid(np.array(column, dtype=float))
            batch = batch.append_column(field, pa.array(column, field.type))
        return batch

    @staticmethod
    def _values(fit: FitSpec, holdout: HoldoutSeries, result: dict) -> dict:
        values = {
            "model": fit.name,
            "h": holdout.steps,
            "y": holdout.test[holdout.steps - 1],
            "status": OK,
        } | result
        return (
            values
            if np.isfinite(values.get("yhat", np.nan)).all()
            else values | {"status": NON_FINITE}
        )
