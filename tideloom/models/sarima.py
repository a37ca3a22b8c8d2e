"""Multiplicative seasonal ARIMA without a constant (Box and Jenkins 1970)."""

from dataclasses import dataclass, replace
from functools import lru_cache, reduce
from itertools import accumulate, pairwise

import numpy as np

from tideloom.models.least_squares import (
    OptimizationResult,
    carry_over_matrix,
    delays,
    minimise,
    solve_errors,
)

# Coefficients that suit most demand series: short memory, a slowly drifting level and stable seasonality.
TYPICAL_COEFFICIENTS = {
    "p1": 0.4,
    "p2": 0.1,
    "sp": 0.1,
    "q1": -0.8,
    "q2": -0.1,
    "sq": -0.8,
}


@dataclass(frozen=True)
class SarimaOrder:
    """The model orders (p, d, q)(P, D, Q). The seasonal period is specified per series."""

    p: int = 2
    d: int = 1
    q: int = 2
    seasonal_p: int = 1
    seasonal_d: int = 1
    seasonal_q: int = 1

    @property
    def names(self) -> list[str]:
        """Coefficient names, in parameter vector order."""
        groups = {
            "p": self.p,
            "sp": self.seasonal_p,
            "q": self.q,
            "sq": self.seasonal_q,
        }
        names = [
            f"{group}{lag}"
            for group, count in groups.items()
            for lag in range(1, count + 1)
        ]
        return [{"sp1": "sp", "sq1": "sq"}.get(name, name) for name in names]

    def rows_consumed(self, season: int) -> int:
        """Return the number of leading rows lost to differencing and autoregressive lags."""
        return self.p + self.d + season * (self.seasonal_p + self.seasonal_d)


def _expand_lag_polynomial(
    plain: np.ndarray, seasonal: np.ndarray, season: int
) -> np.ndarray:
    """Expand ``(1 + plain . B^i)(1 + seasonal . B^(season * j))`` for each row."""
    width = plain.shape[1] + 1
    factor = np.empty((len(plain), width))
    factor[:, 0], factor[:, 1:] = 1.0, plain
    expanded = np.zeros((len(plain), width + season * seasonal.shape[1]))
    expanded[:, :width] = factor
    for j, coefficient in enumerate(seasonal.T, start=1):
        expanded[:, j * season : j * season + width] += coefficient[:, None] * factor
    return expanded


def _to_invertible_ma(*factor: float) -> tuple[float, ...]:
    """Make a moving-average factor invertible by reflecting its explosive roots across the unit circle.

    The result has the same Gaussian likelihood and forecasts, and its recurrence is numerically stable.
    """
    # Both roots of a quadratic lie inside the unit circle if its coefficients lie in the invertibility triangle.
    is_invertible_ma2 = (
        len(factor) == 2 and abs(factor[0]) - 1 + 1e-6 < factor[1] < 1 - 1e-6
    )
    if is_invertible_ma2 or not sum(map(abs, factor)) > 1:
        return factor
    companion = np.eye(len(factor), k=-1)
    companion[0] = np.negative(factor)
    roots = np.linalg.eigvals(companion)
    moduli = np.abs(roots)
    if not moduli.max() > 1:
        return factor
    linear_factors = (
        np.array([1, -root]) for root in roots / np.maximum(moduli, 1) ** 2
    )
    return tuple(reduce(np.convolve, linear_factors).real[1:])


class Sarima:
    """A SARIMA model of fixed order for a single series. Neither stationarity nor invertibility is enforced.

    Both objectives condition on the leading rows consumed by the lags. The conditional sum of squares also sets
    the presample errors to 0; with ``likelihood`` they are integrated out as Gaussian noise, which matters
    when the history is only a few seasons long.
    """

    def __init__(
        self, y: np.ndarray, season: int, order: SarimaOrder, likelihood: bool
    ):
        self.y = y
        self.season = season
        self.order = order
        self.likelihood = likelihood
        self.differencing, differenced = np.ones(1), y
        for lag in [1] * order.d + [season] * order.seasonal_d:
            self.differencing = np.convolve(
                self.differencing, [1.0, *[0.0] * (lag - 1), -1.0]
            )
            differenced = differenced[lag:] - differenced[:-lag]
        max_ar_lag = order.p + season * order.seasonal_p
        self.lagged = delays(differenced, max_ar_lag + 1)[max_ar_lag:].T
        bounds = accumulate([0, order.p, order.seasonal_p, order.q, order.seasonal_q])
        self._groups = [slice(*pair) for pair in pairwise(bounds)]
        self._identity = np.eye(order.q + season * order.seasonal_q)
        self._ridge = 1 + 1e-13 * self._identity
        # Cache by MA coefficients, since most candidates in a search share them with a recent candidate.
        self._twin = lru_cache(maxsize=32)(_to_invertible_ma)
        self._recent_effects: dict[bytes, tuple[np.ndarray, np.ndarray, float]] = {}

    def _factors(self, coefficients: np.ndarray) -> list[np.ndarray]:
        p, seasonal_p, *moving_average = (
            coefficients[:, group] for group in self._groups
        )
        if self.likelihood:
            moving_average = [
                np.array([self._twin(*row) for row in factors.tolist()])
                for factors in moving_average
            ]
        return [p, seasonal_p, *moving_average]

    def _polynomials(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        p, seasonal_p, q, seasonal_q = self._factors(coefficients)
        return _expand_lag_polynomial(
            -p, -seasonal_p, self.season
        ), _expand_lag_polynomial(q, seasonal_q, self.season)

    def _effects(
        self, ma: np.ndarray, impulse_responses: np.ndarray
    ) -> list[tuple[np.ndarray, np.ndarray, float]]:
        """Return the presample errors' design matrix, precision matrix and log-determinant penalty per candidate."""
        keys = [row.tobytes() for row in ma]
        cache = self._recent_effects = {
            key: self._recent_effects[key]
            for key in keys
            if key in self._recent_effects
        }
        if misses := {key: i for i, key in enumerate(keys) if key not in cache}:
            carries = carry_over_matrix(ma)
            designs = [
                delays(impulse_responses[i], len(self._identity)) @ carries[i]
                for i in misses.values()
            ]
            precisions = (
                np.array([design.T @ design for design in designs]) * self._ridge
                + self._identity
            )
            cache.update(
                zip(misses, zip(designs, precisions, np.linalg.slogdet(precisions)[1]))
            )
        return [cache[key] for key in keys]

    def _errors(self, coefficients: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the one-step errors, prefixed with the presample errors, and a log-scale penalty.

        The penalty is the log determinant of the covariance, or 0 for the conditional sum of squares.
        """
        ar, ma = self._polynomials(coefficients)
        errors, impulse_response = solve_errors(ma, ar @ self.lagged)
        max_ma_lag = ma.shape[1] - 1
        if not self.likelihood:
            return np.hstack([np.zeros((len(ma), max_ma_lag)), errors]), np.zeros(
                len(ma)
            )
        designs, precisions, penalties = zip(*self._effects(ma, impulse_response))
        precision = np.array(precisions)
        rhs = np.array([design.T @ error for design, error in zip(designs, errors)])
        presample_errors = np.linalg.solve(precision, rhs[..., None])[..., 0]
        explained = np.array(
            [design @ presample for design, presample in zip(designs, presample_errors)]
        )
        return np.concatenate([presample_errors, errors - explained], axis=1), np.array(
            penalties
        )

    def residuals(self, coefficients: np.ndarray) -> np.ndarray:
        """Return errors scaled so that minimising their sum of squares maximises the likelihood (Ansley 1979)."""
        errors, penalty = self._errors(coefficients)
        return errors * np.exp(penalty / (2 * self.lagged.shape[1]))[:, None]

    def fit(self) -> OptimizationResult:
        initial_guess = [
            TYPICAL_COEFFICIENTS.get(name, 0.0) for name in self.order.names
        ]
        optimum = minimise(
            self.residuals, np.array([np.zeros(len(initial_guess)), initial_guess])
        )
        return replace(
            optimum, params=np.hstack(self._factors(optimum.params[None]))[0]
        )

    def goodness(self, coefficients: np.ndarray) -> dict[str, float]:
        """Return the objective's standard goodness-of-fit statistics at the given coefficients."""
        errors, penalty = self._errors(
            np.array([coefficients, np.zeros(len(coefficients))])
        )
        sse, sse_at_zero = np.square(errors).sum(axis=1)
        if not self.likelihood:
            return {"css": sse, "css_zero": sse_at_zero}
        n = self.lagged.shape[1]
        log_likelihood = -(n * (np.log(2 * np.pi * sse / n) + 1) + penalty[0]) / 2
        return {"sigma2": sse / n, "log_likelihood": log_likelihood}

    def forecast(self, coefficients: np.ndarray, horizon: int) -> np.ndarray:
        """Forecast ``horizon`` steps ahead recursively, with future errors set to 0."""
        (ar,), (ma,) = self._polynomials(coefficients[None])
        (errors,), _ = self._errors(coefficients[None])
        ma_terms = np.convolve(np.append(errors, np.zeros(horizon)), ma)[len(errors) :]
        lag_weights = -np.convolve(ar, self.differencing)[:0:-1]
        values = np.append(self.y, np.zeros(horizon))
        for t, ma_term in zip(range(len(self.y), len(values)), ma_terms):
            values[t] = lag_weights @ values[t - len(lag_weights) : t] + ma_term
        return values[len(self.y) :]
