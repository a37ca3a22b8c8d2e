"""Holt-Winters exponential smoothing with additive trend and additive seasonality (Winters 1960)."""

from functools import partial
from itertools import product

import numpy as np

from tideloom.models.least_squares import (
    OptimizationResult,
    delays,
    minimise,
    solve_errors,
)

WEIGHT_NAMES = ("alpha", "beta", "gamma")

# Candidate smoothing weights for level, trend and seasonality, from least to most responsive.
WEIGHT_GRID = tuple(product((0.05, 0.2, 0.5), (0.0, 0.01, 0.1), (0.05, 0.2, 0.4)))

# Cache of stable grid weights, keyed by seasonal period since they depend on nothing else.
_stable_grids: dict[int, np.ndarray] = {}

# Design matrix elements per batch of regressions; larger batches would not fit in the CPU cache.
_VALUES_PER_BATCH = 60_000


def initial_state_path(y: np.ndarray, season: int) -> np.ndarray:
    """Estimate the initial state from the first two seasons, expressed as the ``season + 1`` values it predicts."""
    seasonal_growth = y[season : 2 * season].mean() - y[:season].mean()
    return np.append(y[:season], y[0] + seasonal_growth)


def smooth(
    y: np.ndarray, path: np.ndarray, weights: np.ndarray, horizon: int
) -> tuple[np.ndarray, np.ndarray]:
    """Run the smoothing recurrence for each row of ``weights``, starting from the state that predicts ``path``.

    Returns each candidate's sum of squared one-step errors and its forecasts.
    """
    season = len(path) - 1
    # Use Python floats for a single candidate; they are ten times faster than one-element arrays.
    alpha, beta, gamma = weights.T if len(weights) > 1 else weights[0].tolist()
    trend = float(path[-1] - path[0]) / season
    level = float(path[:-1].mean()) - trend * (season + 1) / 2
    seasonal = (path[:-1] - level - trend * np.arange(1, season + 1)).tolist()

    trend_weight, sse = alpha * beta, 0.0
    for t, value in enumerate(y.tolist()):
        predicted_level = level + trend
        error = value - predicted_level - seasonal[t % season]
        level = predicted_level + alpha * error
        trend = trend + trend_weight * error
        seasonal[t % season] = seasonal[t % season] + gamma * error
        sse = sse + error * error
    forecasts = [
        level + h * trend + seasonal[(len(y) + h - 1) % season]
        for h in range(1, horizon + 1)
    ]
    return np.atleast_1d(sse), np.reshape(forecasts, (horizon, -1)).T


def _error_polynomial(weights: np.ndarray, season: int) -> np.ndarray:
    """Return the MA polynomial of the equivalent ARIMA model, ``(1 - B)(1 - B^season) y = ma(B) e``."""
    alpha, beta, gamma = weights.T
    ma = np.ones((len(weights), season + 2))
    ma[:, 1:-1] = (alpha * beta)[:, None]
    ma[:, 1] += alpha - 1
    ma[:, season] += gamma - 1
    ma[:, -1] = 1 - alpha - gamma
    return ma


def is_stable(weights: np.ndarray, season: int) -> np.ndarray:
    """Return whether each candidate is stable: its error polynomial has no explosive root, up to rounding error."""
    return np.array(
        [
            np.abs(np.roots(ma)).max() <= 1 + 1e-6
            for ma in _error_polynomial(weights, season)
        ]
    )


def _stable_grid(season: int) -> np.ndarray:
    if season not in _stable_grids:
        grid = np.array(WEIGHT_GRID)
        _stable_grids[season] = grid[is_stable(grid, season)]
    return _stable_grids[season].copy()


def fit(
    y: np.ndarray, season: int, estimate_start: bool
) -> tuple[OptimizationResult, np.ndarray]:
    """Fit smoothing weights in [0, 1] by least squares and return the result with its initial state path.

    The errors are linear in the initial state, so with ``estimate_start`` a small regression finds each candidate's
    optimal state and the search stays three-dimensional. A fitted initial state could mask instability, so only
    stable weights are allowed in that case.
    """
    path = initial_state_path(y, season)
    cycle, position = np.divmod(np.arange(len(y)), season)
    baseline_residuals = y - path[position] - cycle * (path[-1] - path[0])
    differencing = _error_polynomial(np.zeros((1, 3)), season)
    rhs = np.convolve(baseline_residuals, differencing[0])[: len(y)]
    ridge = 1 + 1e-12 * np.eye(season + 1)
    batch_size = max(1, _VALUES_PER_BATCH // (len(y) * (season + 1)))

    def compute_errors_and_shifts(weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        errors, impulse_response = solve_errors(_error_polynomial(weights, season), rhs)
        state_shifts = np.zeros((len(weights), season + 1))
        if not estimate_start:
            return errors, state_shifts
        for batch_start in range(0, len(weights), batch_size):
            batch = slice(batch_start, batch_start + batch_size)
            design = delays(impulse_response[batch], season + 1)
            gram = design.swapaxes(1, 2) @ design * ridge
            state_shift = np.linalg.solve(
                gram, design.swapaxes(1, 2) @ errors[batch, :, None]
            )
            errors[batch] -= (design @ state_shift)[..., 0]
            state_shifts[batch] = state_shift[..., 0]
        return errors, state_shifts

    is_feasible = partial(is_stable, season=season) if estimate_start else None
    initial_guesses = _stable_grid(season) if estimate_start else np.array(WEIGHT_GRID)
    optimum = minimise(
        lambda weights: compute_errors_and_shifts(weights)[0],
        initial_guesses,
        0.0,
        1.0,
        is_feasible,
    )
    correction, _ = solve_errors(
        differencing, compute_errors_and_shifts(optimum.params[None])[1]
    )
    return optimum, path + correction[0]
