"""Check that statistical model fitting does not repeat expensive computations."""

from unittest.mock import patch

import numpy as np

from tideloom.models import holt_winters, sarima

NOISE = np.random.default_rng(0).normal(size=200)


def test_initial_weight_stability_check_is_cached_across_fits():
    first_fit, _ = holt_winters.fit(NOISE, 24, estimate_start=True)
    with patch.object(
        holt_winters, "is_stable", wraps=holt_winters.is_stable
    ) as is_stable_spy:
        second_fit, _ = holt_winters.fit(NOISE, 24, estimate_start=True)
    assert second_fit.params.tolist() == first_fit.params.tolist()
    assert all(len(call.args[0]) <= 3 for call in is_stable_spy.call_args_list)


def test_candidates_with_same_ma_coefficients_reuse_roots_and_delays():
    candidates = np.array([[p1, 0.1, 0.1, -2.5, 1.0, -0.8] for p1 in (0.1, 0.2, 0.3)])
    expected = [
        sarima.Sarima(NOISE, 24, sarima.SarimaOrder(), True).residuals(row[None])[0]
        for row in candidates
    ]
    model = sarima.Sarima(NOISE, 24, sarima.SarimaOrder(), likelihood=True)
    with (
        patch.object(np.linalg, "eigvals", wraps=np.linalg.eigvals) as eigvals_spy,
        patch.object(sarima, "delays", wraps=sarima.delays) as delays_spy,
    ):
        for _ in range(2):
            np.testing.assert_allclose(
                model.residuals(candidates), expected, atol=1e-12
            )
    assert (eigvals_spy.call_count, delays_spy.call_count) == (1, 1)


def test_candidates_with_same_ma_coefficients_reuse_inverse_and_determinant():
    candidates = np.array([[p1, 0.1, 0.1, -0.5, 0.1, -0.8] for p1 in (0.1, 0.2, 0.3)])
    with (
        patch.object(np.linalg, "solve", wraps=np.linalg.solve) as solve_spy,
        patch.object(np.linalg, "slogdet", wraps=np.linalg.slogdet) as slogdet_spy,
    ):
        sarima.Sarima(NOISE, 24, sarima.SarimaOrder(), likelihood=True).residuals(
            candidates
        )
    assert [
        len(call.args[0])
        for call in (*solve_spy.call_args_list, *slogdet_spy.call_args_list)
    ] == [1, 3, 1]
