"""Check that the least-squares optimiser avoids redundant evaluations."""

import numpy as np

from tideloom.models.least_squares import minimise


def test_jacobian_is_reused_after_rejected_step():
    jacobian_points = []

    def compute_residuals(points):
        if len(points) == 2:
            jacobian_points.append(points[0, 0])
        return np.arctan(100 * points)

    optimum = minimise(compute_residuals, np.array([[0.1]]))
    assert abs(optimum.params[0]) < 1e-9
    assert len(jacobian_points) == len(set(jacobian_points)) <= optimum.iterations
