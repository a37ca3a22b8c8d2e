"""Boosted-tree forecasts for every series in a table, using one model per series or one per forecast step.

Alongside ``yhat``, each row has fit diagnostics: the training row count ``n_fit``, ``label_std`` and ``fit_rmse``.
The row for ``h`` = 1 also has feature importances (normalized mean split gain). The ``status`` is ``mean_only``
when the trees fit no better than the label mean and the model falls back to that mean.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import replace
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tideloom.functions.boosting import boosted_trees
from tideloom.functions.numbers import clip_lower
from tideloom.models import trees
from tideloom.models.trees import ENSEMBLE_SCHEMA, BoostedModel, TreeSettings
from tideloom.operators.features import FeatureSet
from tideloom.operators.fitting import (
    MEAN_ONLY,
    OK,
    FitSpec,
    HoldoutSeries,
    forecast_series,
)
from tideloom.spec import SeriesSpec

_FIT_COLUMNS = (
    "n_fit bigint, label_std double, fit_rmse double, importances map<string, double>"
)

# NumPy training is slow enough to justify splitting a series across tasks, even though each recomputes the features.
_STEPS_PER_NUMPY_TASK = 16

# Turns a fitted one-step predictor into forecasts for a series' test rows.
Strategy = Callable[
    [Callable[[np.ndarray], float], HoldoutSeries, FeatureSet], np.ndarray
]


def from_actuals(
    predict: Callable[[np.ndarray], float], holdout: HoldoutSeries, _: FeatureSet
) -> np.ndarray:
    """Predict each test row one step ahead from the preceding actuals."""
    return np.array([predict(row) for row in holdout.features[len(holdout.train) :]])


def _mean_and_std(window: np.ndarray) -> tuple[float, float]:
    """Match ``mean()`` and ``std(ddof=1)`` exactly, without the call overhead that dominates on short windows."""
    mean = np.add.reduce(window) / len(window)
    return mean, math.sqrt(np.add.reduce(np.square(window - mean)) / (len(window) - 1))


def recursively(
    predict: Callable[[np.ndarray], float],
    holdout: HoldoutSeries,
    features: FeatureSet,
    staleness: int = 0,
) -> np.ndarray:
    """Forecast recursively, appending each prediction to the history used for the next row's features."""
    history = np.append(holdout.train, np.zeros(len(holdout.test)))
    calendar = holdout.features[:, len(features.names) - len(features.calendar) :]
    for target_idx in range(len(holdout.train), len(history)):
        row_idx = target_idx - staleness
        windows = [history[row_idx - width : row_idx] for width in features.widths]
        rolling_stats = [
            statistic for window in windows for statistic in _mean_and_std(window)
        ]
        lags = [history[row_idx - lag] for lag in features.lags]
        history[target_idx] = predict(
            np.array([*lags, *rolling_stats, *calendar[row_idx]])
        )
    return history[len(holdout.train) :]


def recursively_stale(
    predict: Callable[[np.ndarray], float], holdout: HoldoutSeries, features: FeatureSet
) -> np.ndarray:
    """Forecast each step from the previous period's features, to measure the impact of this common off-by-one bug."""
    return recursively(predict, holdout, features, staleness=1)


def _fit_columns(
    models: Sequence[BoostedModel], steps: np.ndarray, feature_names: list[str]
) -> dict:
    return {
        "status": [MEAN_ONLY if model.is_mean_only else OK for model in models],
        "n_fit": [model.n_fit for model in models],
        "label_std": [model.label_std for model in models],
        "fit_rmse": [model.fit_rmse for model in models],
        "importances": [
            list(zip(feature_names, model.importance)) if h == 1 else None
            for model, h in zip(models, steps)
        ],
    }


def _fit_models_in_jvm(
    series: DataFrame,
    features: FeatureSet,
    settings: TreeSettings,
    steps: Column,
    holdout_targets: bool = False,
) -> Column | None:
    """Fit one model per step ``h`` on a collected series' complete training rows, targeting ``y`` at ``t + h``."""
    start = features.lookback + 1
    n_complete = F.col("n_train") - features.lookback
    targets = F.slice("y", start, F.size("y") if holdout_targets else n_complete)
    train_features = F.slice("features", start, n_complete)
    return boosted_trees(
        series.sparkSession,
        train_features,
        targets,
        steps,
        len(features.names),
        settings,
    )


def _load_or_fit_models(
    holdouts: Sequence[HoldoutSeries],
    features: FeatureSet,
    settings: TreeSettings,
    get_labels: Callable[[HoldoutSeries], list[np.ndarray]],
) -> Iterator[BoostedModel]:
    """Yield each series' models in order, loading the JVM-fitted ones or fitting identical ones with NumPy."""
    if all(holdout.fitted for holdout in holdouts):
        for holdout in holdouts:
            yield from trees.unpack_models(
                holdout.fitted, settings, len(features.names)
            )
        return
    training_sets = []
    for holdout in holdouts:
        binned = trees.bin_features(
            holdout.features[features.lookback : len(holdout.train)], settings.max_bins
        )
        training_sets += [(binned, labels) for labels in get_labels(holdout)]
    yield from trees.fit(training_sets, settings)


def forecast_with_one_model(
    series: DataFrame,
    spec: SeriesSpec,
    features: FeatureSet,
    settings: TreeSettings,
    strategies: Mapping[str, Strategy],
    min_train: int = 0,
) -> DataFrame:
    """Fit a one-step model per series and return a forecast column per strategy; one must be named ``yhat``."""

    def fit_predict(holdouts: Sequence[HoldoutSeries]) -> Iterator[dict]:
        models = _load_or_fit_models(
            holdouts,
            features,
            settings,
            lambda holdout: [holdout.train[features.lookback :]],
        )
        for holdout, model in zip(holdouts, models):
            forecasts = {
                name: strategy(model.predict, holdout, features)
                for name, strategy in strategies.items()
            }
            yield forecasts | _fit_columns(
                [model] * len(holdout.steps), holdout.steps, features.names
            )

    output_ddl = ", ".join([*(f"{name} double" for name in strategies), _FIT_COLUMNS])
    required_rows = max(min_train, features.lookback + 1)
    jvm_models = _fit_models_in_jvm(series, features, settings, F.lit([0]))
    return forecast_series(
        series,
        spec,
        [FitSpec(fit_predict, required_rows)],
        output_ddl,
        features,
        fitted=jvm_models,
    )


def forecast_recursive(
    series: DataFrame,
    spec: SeriesSpec,
    features: FeatureSet,
    settings: TreeSettings,
    min_train: int = 0,
    stale_origin: bool = False,
) -> DataFrame:
    """Forecast the horizon with one model per series, feeding each prediction back as history."""
    strategy = recursively_stale if stale_origin else recursively
    return forecast_with_one_model(
        series, spec, features, settings, {"yhat": strategy}, min_train
    )


def min_direct_train_rows(spec: SeriesSpec, features: FeatureSet) -> int:
    """Return the minimum training length that gives the last step's model one training example."""
    return features.lookback + spec.horizon + 1


def forecast_direct(
    series: DataFrame,
    spec: SeriesSpec,
    features: FeatureSet,
    settings: TreeSettings,
    min_train: int = 0,
    holdout_targets: bool = False,
    last_step: int | None = None,
    keep_models: bool = False,
) -> DataFrame:
    """Forecast each step with a separate model from the features at the origin, clipping negative values to 0.

    Errors cannot compound because predictions are never used as inputs. ``holdout_targets`` also trains on rows
    whose target is in the holdout; this causes target leakage and exists only to measure it. ``last_step``
    truncates the horizon. ``keep_models`` adds each step's fitted trees as the ``model`` column.
    """
    horizon = last_step or spec.horizon

    def get_labels(holdout: HoldoutSeries) -> list[np.ndarray]:
        targets = (
            np.append(holdout.train, holdout.test) if holdout_targets else holdout.train
        )
        return [
            targets[features.lookback + h : len(holdout.train) + h]
            for h in holdout.steps
        ]

    def fit_predict(holdouts: Sequence[HoldoutSeries]) -> Iterator[dict]:
        model_iter = _load_or_fit_models(holdouts, features, settings, get_labels)
        for holdout in holdouts:
            models = list(islice(model_iter, len(holdout.steps)))
            yhat = [
                model.predict(holdout.features[len(holdout.train) - 1])
                for model in models
            ]
            model_column = (
                {"model": [model.to_row() for model in models]} if keep_models else {}
            )
            yield {"yhat": yhat} | model_column | _fit_columns(
                models, holdout.steps, features.names
            )

    jvm_models = _fit_models_in_jvm(
        series, features, settings, F.col("steps"), holdout_targets
    )
    forecasts = forecast_series(
        series,
        replace(spec, horizon=horizon),
        [FitSpec(fit_predict, max(min_train, min_direct_train_rows(spec, features)))],
        f"yhat double, {_FIT_COLUMNS}"
        + (f", model struct<{ENSEMBLE_SCHEMA}>" if keep_models else ""),
        features,
        parts=math.ceil(horizon / _STEPS_PER_NUMPY_TASK) if jvm_models is None else 1,
        fitted=jvm_models,
    )
    return forecasts.withColumn("yhat", clip_lower(F.col("yhat")))
