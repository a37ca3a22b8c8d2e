"""Forecast error metrics as aggregate expressions.

Each metric is null if any actual or forecast in the group is null, so incomplete forecasts are never partially scored.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAPE_EPSILON = 1e-3


def _absolute_error(actual: str, forecast: str) -> Column:
    return F.abs(F.col(actual) - F.col(forecast))


def _null_if_incomplete(abs_error: Column, metric: Column) -> Column:
    return F.when(F.count(abs_error) == F.count("*"), metric)


def percentage_error(actual: str = "y", forecast: str = "yhat") -> Column:
    """Absolute percentage error per row. The denominator is floored at ``MAPE_EPSILON``, so zero actuals are kept."""
    return (
        100
        * _absolute_error(actual, forecast)
        / F.greatest(F.abs(actual), F.lit(MAPE_EPSILON))
    )


def mae(actual: str = "y", forecast: str = "yhat") -> Column:
    """Mean absolute error."""
    abs_error = _absolute_error(actual, forecast)
    return _null_if_incomplete(abs_error, F.avg(abs_error))


def rmse(actual: str = "y", forecast: str = "yhat") -> Column:
    """Root mean squared error."""
    abs_error = _absolute_error(actual, forecast)
    return _null_if_incomplete(abs_error, F.sqrt(F.avg(abs_error * abs_error)))


def mape(actual: str = "y", forecast: str = "yhat") -> Column:
    """Mean absolute percentage error. Zero-demand days inflate it heavily; prefer ``wape`` for such series."""
    return _null_if_incomplete(
        _absolute_error(actual, forecast), F.avg(percentage_error(actual, forecast))
    )


def wape(actual: str = "y", forecast: str = "yhat") -> Column:
    """Total absolute error as a percentage of total demand; null if total demand is zero."""
    abs_error = _absolute_error(actual, forecast)
    return _null_if_incomplete(
        abs_error, F.try_divide(100 * F.sum(abs_error), F.sum(F.abs(actual)))
    )


METRICS = {"mae": mae, "rmse": rmse, "mape": mape, "wape": wape}


def get_metric_columns(*names: str) -> list[Column]:
    """Return the requested metrics of ``yhat`` against ``y``, each aliased to its metric name."""
    return [METRICS[name]().alias(name) for name in names]
