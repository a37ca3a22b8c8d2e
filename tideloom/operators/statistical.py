"""Holt-Winters and seasonal ARIMA forecasts for every series in a table."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame

from tideloom.models import holt_winters
from tideloom.models.least_squares import OptimizationResult
from tideloom.models.sarima import Sarima, SarimaOrder
from tideloom.operators.fitting import (
    NOT_CONVERGED,
    OK,
    FitSpec,
    HoldoutSeries,
    Model,
    forecast_series,
)
from tideloom.spec import SeriesSpec

SARIMA, HOLT_WINTERS = "sarima", "holt_winters"

_TIE_TOLERANCE = 1e-9


def _per_series_model(forecast_fn: Callable[[np.ndarray, int], dict]) -> Model:
    """Build a model that calls ``forecast_fn`` with each series' training values and horizon, never its test values."""

    def forecast_batch(holdouts: Sequence[HoldoutSeries]) -> Iterator[dict]:
        for holdout in holdouts:
            try:
                yield forecast_fn(holdout.train, len(holdout.steps))
            except np.linalg.LinAlgError:
                yield {}

    return forecast_batch


def _convergence_info(result: OptimizationResult) -> dict:
    return {
        "status": OK if result.converged else NOT_CONVERGED,
        "iterations": result.iterations,
    }


def _holt_winters(
    season: int,
    min_train: int,
    candidates: Sequence[tuple[float, float, float]] | None = None,
    estimate_start: bool = True,
) -> FitSpec:
    def forecast(y: np.ndarray, horizon: int) -> dict:
        if candidates is None:
            result, initial_path = holt_winters.fit(y, season, estimate_start)
            weights = result.params[None]
            convergence = _convergence_info(result)
        else:
            weights = np.array(candidates)
            initial_path = holt_winters.initial_state_path(y, season)
            convergence = {}
        sse, yhat = holt_winters.smooth(y, initial_path, weights, horizon)
        min_sse = np.fmin.reduce(sse)
        best_index = np.argmax(sse <= min_sse + _TIE_TOLERANCE * (1 + min_sse))
        best_weights = dict(zip(holt_winters.WEIGHT_NAMES, weights[best_index]))
        return {
            "yhat": yhat[best_index],
            "n_train": len(y),
            "sse": sse[best_index],
            **best_weights,
            **convergence,
        }

    return FitSpec(
        _per_series_model(forecast), max(min_train, 2 * season), HOLT_WINTERS
    )


def forecast_holt_winters(
    series: DataFrame,
    spec: SeriesSpec,
    min_train: int = 0,
    candidates: Sequence[tuple[float, float, float]] | None = None,
    estimate_start: bool = True,
) -> DataFrame:
    """Forecast each series that has at least two seasons of training rows with additive Holt-Winters.

    By default, the weights ``alpha``, ``beta`` and ``gamma`` and the initial state are fitted to minimise ``sse``,
    the sum of squared one-step errors. If ``estimate_start`` is false or ``candidates`` is given, the initial state
    is derived from the first two seasons. The candidate with the lowest ``sse`` is used; ties go to the earliest.
    """
    output_schema = "yhat double, n_train bigint, iterations int, sse double, alpha double, beta double, gamma double"
    fit_spec = _holt_winters(spec.season, min_train, candidates, estimate_start)
    return forecast_series(
        series, spec, [fit_spec], output_schema, balance=candidates is None
    )


def _sarima(
    season: int,
    min_train: int,
    order: SarimaOrder = SarimaOrder(),
    coefficients: Mapping[str, float] | None = None,
    likelihood: bool = True,
    with_goodness: bool = True,
) -> FitSpec:
    param_names = order.names
    fixed_params = (
        None
        if coefficients is None
        else np.array([coefficients[name] for name in param_names], dtype=float)
    )

    def forecast(y: np.ndarray, horizon: int) -> dict:
        model = Sarima(y, season, order, likelihood)
        result = (
            model.fit()
            if fixed_params is None
            else OptimizationResult(fixed_params, 0, True)
        )
        return {
            "yhat": model.forecast(result.params, horizon),
            "n_train": len(y),
            **dict(zip(param_names, result.params)),
            **(model.goodness(result.params) if with_goodness else {}),
            **_convergence_info(result),
        }

    return FitSpec(
        _per_series_model(forecast),
        max(min_train, order.rows_consumed(season) + 1),
        SARIMA,
    )


def forecast_sarima(
    series: DataFrame,
    spec: SeriesSpec,
    min_train: int = 0,
    order: SarimaOrder = SarimaOrder(),
    coefficients: Mapping[str, float] | None = None,
    likelihood: bool = True,
) -> DataFrame:
    """Forecast each series with a seasonal ARIMA model, fitting its ``coefficients`` unless they are given.

    If ``likelihood`` is true, the fit maximises the Gaussian likelihood and reports ``log_likelihood`` and the error
    variance ``sigma2``. Otherwise it minimises the conditional sum of squares and reports it as ``css``, along with
    ``css_zero``, its value with all coefficients set to 0.
    """
    fit_cols = [
        *order.names,
        *(("sigma2", "log_likelihood") if likelihood else ("css", "css_zero")),
    ]
    output_schema = "yhat double, n_train bigint, iterations int, " + ", ".join(
        f"{name} double" for name in fit_cols
    )
    fit_spec = _sarima(spec.season, min_train, order, coefficients, likelihood)
    return forecast_series(
        series, spec, [fit_spec], output_schema, balance=coefficients is None
    )


def forecast_statistical(
    series: DataFrame, spec: SeriesSpec, min_train: int = 0
) -> DataFrame:
    """Compute the default seasonal ARIMA and Holt-Winters forecasts in one pass, labelled by the ``model`` column."""
    fit_specs = [
        _sarima(spec.season, min_train, with_goodness=False),
        _holt_winters(spec.season, min_train),
    ]
    return forecast_series(
        series, spec, fit_specs, "model string, yhat double, iterations int"
    )
