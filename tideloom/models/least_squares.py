"""Nonlinear least-squares minimisation of one-step errors, shared by Holt-Winters and seasonal ARIMA.

In both models the errors solve ``ma(B) e = rhs``, where ``B`` is the backshift operator. Every function takes a
batch of candidate parameter vectors on its first axis, so a grid or a Jacobian is evaluated in one call.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 100
TOLERANCE = 1e-6
_MAX_STEP_SIZE = 0.5


@dataclass(frozen=True)
class OptimizationResult:
    params: np.ndarray
    iterations: int
    converged: bool


def delays(values: np.ndarray, count: int) -> np.ndarray:
    """Build a zero-padded lag matrix, with lags 0 to ``count - 1`` of the last axis along a new trailing axis."""
    length = values.shape[-1]
    # With the values reversed, each output row is a contiguous slice starting one element before the previous row.
    reversed_values = np.zeros((*values.shape[:-1], length + count + 1))
    reversed_values[..., length:0:-1] = values
    *outer, step = reversed_values.strides
    return np.ndarray(
        (*values.shape, count),
        float,
        reversed_values,
        length * step,
        (*outer, -step, step),
    ).copy()


def carry_over_matrix(ma: np.ndarray) -> np.ndarray:
    """Return the matrix that maps the last ``q`` errors, oldest first, to their terms in the next ``q`` equations."""
    return delays(ma[:, :0:-1], ma.shape[1] - 1).swapaxes(1, 2)


def _block_operators(ma: np.ndarray, block_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the matrices that map a block's right-hand side and the preceding errors to the block's errors.

    Duplicate rows of ``ma`` are solved only once.
    """
    index_by_row: dict[bytes, int] = {}
    idx = [
        index_by_row.setdefault(row.tobytes(), len(index_by_row))
        for row in ma.astype(float, copy=False)
    ]
    inverse, carry = _distinct_operators(
        b"".join(index_by_row), ma.shape[1] - 1, block_size
    )
    return (
        (inverse, carry)
        if len(index_by_row) == len(ma)
        else (inverse.take(idx, axis=0), carry.take(idx, axis=0))
    )


def _distinct_operators(
    packed_ma: bytes, order: int, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    ma = np.frombuffer(packed_ma).reshape(-1, order + 1)
    band = np.zeros((len(ma), block_size))
    band[:, : order + 1] = ma
    # In reverse order the system is upper triangular with a unit diagonal, so the solver never finds it singular.
    upper_triangular = delays(band, block_size)[:, ::-1, ::-1]
    inverse = delays(
        np.linalg.solve(upper_triangular, np.eye(1, block_size, block_size - 1)[0])[
            :, ::-1
        ],
        block_size,
    )
    return inverse, inverse[:, :, :order] @ carry_over_matrix(ma)


def solve_errors(ma: np.ndarray, rhs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Solve ``ma(B) e = rhs`` with zero initial conditions and return the errors and the impulse response.

    The recurrence advances a block of rows per matrix product instead of one row per Python statement.
    """
    batch_size = len(ma)
    order = ma.shape[1] - 1
    length = rhs.shape[-1]
    block_size = max(order + 1, 32)
    n_blocks = -(-length // block_size)
    inverse, carry = _block_operators(ma, block_size)

    padded = np.zeros((batch_size, n_blocks * block_size))
    padded[:, :length] = rhs
    solution = np.zeros((n_blocks, batch_size, block_size, 2))
    solution[..., 0] = (
        padded.reshape(batch_size, n_blocks, block_size) @ inverse.swapaxes(1, 2)
    ).swapaxes(0, 1)
    solution[0, :, :, 1] = inverse[:, :, 0]
    for previous, current in zip(solution[:, :, block_size - order :], solution[1:]):
        current -= carry @ previous
    errors, impulse_response = solution.transpose(3, 1, 0, 2).reshape(
        2, batch_size, -1
    )[:, :, :length]
    return errors, impulse_response


def sum_of_squares(residuals: np.ndarray) -> np.ndarray:
    """Return each candidate's sum of squared residuals, or infinity if its recurrence diverged."""
    loss = np.square(residuals).sum(axis=-1)
    return np.where(np.isfinite(loss), loss, np.inf)


def minimise(
    residual_fn: Callable[[np.ndarray], np.ndarray],
    initial_guesses: np.ndarray,
    lower: float = -np.inf,
    upper: float = np.inf,
    is_feasible: Callable[[np.ndarray], np.ndarray] | None = None,
) -> OptimizationResult:
    """Run damped Gauss-Newton (Marquardt 1963) from the best of ``initial_guesses``. The loss never increases.

    The search is restricted to points within the bounds that satisfy ``is_feasible``, if given. The initial guesses
    must meet the same constraints.
    """

    def compute_losses(points: np.ndarray) -> np.ndarray:
        if is_feasible is None:
            return sum_of_squares(residual_fn(points))
        feasible = is_feasible(points)
        losses = np.full(len(points), np.inf)
        if feasible.any():
            losses[feasible] = sum_of_squares(residual_fn(points[feasible]))
        return losses

    losses = sum_of_squares(residual_fn(initial_guesses))
    params = initial_guesses[losses.argmin()]
    loss = losses.min()
    diff_step = 1e-7
    damping = 1e-2
    step_accepted = True
    identity = np.eye(len(params))

    for iteration in range(MAX_ITERATIONS):
        if step_accepted:
            residuals = residual_fn(
                np.concatenate([params[None], params + diff_step * identity])
            )
            jacobian = (residuals[1:] - residuals[0]) / diff_step
            gradient = jacobian @ residuals[0]
            active_bounds = ((params <= lower) & (gradient > 0)) | (
                (params >= upper) & (gradient < 0)
            )
            jacobian[active_bounds], gradient[active_bounds] = 0.0, 0.0
            hessian = jacobian @ jacobian.T
            if not np.isfinite(hessian).all():
                return OptimizationResult(params, iteration, False)
            if not gradient.any():
                return OptimizationResult(params, iteration, True)

        dampings = damping * np.array([0.1, 1.0, 10.0])
        scale = np.diag(hessian.diagonal() + 1e-9 * loss)
        steps = np.linalg.solve(hessian + dampings[:, None, None] * scale, -gradient)
        steps /= np.abs(steps / _MAX_STEP_SIZE).max(axis=1, keepdims=True).clip(min=1)
        trials = np.clip(params + steps, lower, upper)
        losses = compute_losses(trials)
        best = losses.argmin()
        if step_accepted := losses[best] < loss:
            converged = loss - losses[best] <= TOLERANCE * loss
            params = trials[best]
            loss = losses[best]
            damping = max(dampings[best], 1e-9)
        else:
            converged = np.abs(steps[-1]).max() < diff_step
            damping *= 1000
        if converged:
            return OptimizationResult(params, iteration + 1, True)
    return OptimizationResult(params, MAX_ITERATIONS, False)
