"""Test Holt-Winters and SARIMA against reference implementations, dense linear algebra and known parameters."""

import numpy as np
import pytest

from tests.awkward_tables import HOUR, write_tables
from tests.comparison import assert_same_rows
from tests.series_builders import MONDAY, collect_column, hourly_spec, split
from tideloom.models import holt_winters, least_squares
from tideloom.models.sarima import TYPICAL_COEFFICIENTS, Sarima, SarimaOrder
from tideloom.operators.statistical import (
    forecast_holt_winters,
    forecast_sarima,
    forecast_statistical,
)
from tideloom.plans import meters, overview, requests, retail


def reference_holt_winters(y, season, horizon, alpha, beta, gamma):
    trend = (np.mean(y[season : 2 * season]) - np.mean(y[:season])) / season
    level = np.mean(y[:season]) - trend * (season + 1) / 2
    seasonal = [y[i] - level - (i + 1) * trend for i in range(season)]
    sse = 0.0
    for value in y:
        error = value - level - trend - seasonal[-season]
        level, trend, sse = (
            level + trend + alpha * error,
            trend + alpha * beta * error,
            sse + error**2,
        )
        seasonal.append(seasonal[-season] + gamma * error)
    return sse, [
        level + (h + 1) * trend + seasonal[h % season - season] for h in range(horizon)
    ]


def reference_sarima(y, horizon, p1, p2, sp, q1, q2, sq):
    n, y = len(y), [*y, *[0.0] * horizon]
    w, e = [0.0] * len(y), [0.0] * len(y)
    for t in range(25, len(y)):
        diff_offset = y[t - 1] + y[t - 24] - y[t - 25]
        expected = (
            p1 * w[t - 1]
            + p2 * w[t - 2]
            + sp * (w[t - 24] - p1 * w[t - 25] - p2 * w[t - 26])
        )
        expected += (
            q1 * e[t - 1]
            + q2 * e[t - 2]
            + sq * (e[t - 24] + q1 * e[t - 25] + q2 * e[t - 26])
        )
        if t >= n:
            y[t] = diff_offset + expected
        elif t >= 51:
            e[t] = y[t] - diff_offset - expected
        w[t] = y[t] - diff_offset
    return sum(error**2 for error in e), y[n:]


def collect_fits_with_history(forecasts, series, key):
    training = series.where("NOT is_test").toPandas().sort_values("ts").groupby(key).y
    fits = forecasts.toPandas().sort_values("h").groupby(key)
    assert len(fits) > 5
    return [
        (rows.iloc[0], rows.yhat, training.get_group(name).tolist())
        for name, rows in fits
    ]


@pytest.mark.parametrize("length", [1, 31, 32, 33, 200])
@pytest.mark.parametrize("order", [0, 2, 40])
def test_blocked_recurrence_inverts_convolution(length, order):
    rng = np.random.default_rng(length)
    ma = np.append(1, rng.uniform(-1, 1, order) / (order + 1))
    shocks = rng.normal(size=length)
    errors, response = least_squares.solve_errors(
        ma[None], np.convolve(shocks, ma)[:length]
    )
    np.testing.assert_allclose(errors[0], shocks, atol=1e-12)
    np.testing.assert_allclose(
        np.convolve(response[0], ma)[:length], np.eye(length)[0], atol=1e-12
    )


def test_minimise_reports_non_convergence_at_max_iterations():
    optimum = least_squares.minimise(lambda params: np.exp(-params), np.zeros((1, 1)))
    assert (optimum.converged, optimum.iterations) == (
        False,
        least_squares.MAX_ITERATIONS,
    )


@pytest.mark.parametrize("forecast", [forecast_holt_winters, forecast_sarima])
def test_extrapolates_noise_free_trend_and_seasonality(spark, forecast):
    spec = hourly_spec(season=7, horizon=14)
    series = {
        "pattern": [50 - 0.7 * t + (t % 7) ** 2 / 3 for t in range(90)],
        "flat": [0.1] * 57,
        "zero": [0] * 57,
    }
    forecasts = forecast(split(spark, spec, series), spec).toPandas()
    assert len(forecasts) == 42
    np.testing.assert_allclose(forecasts.yhat, forecasts.y, atol=1e-8)


@pytest.mark.parametrize("forecast", [forecast_holt_winters, forecast_sarima])
def test_invalid_series_does_not_fail_other_series(spark, forecast):
    spec = hourly_spec(season=3, horizon=1)
    extreme_values = [(-1) ** t * 1.7e308 for t in range(30)]
    series = {
        None: range(30),
        "holed": [1, None, *range(28)],
        "overflowing": extreme_values,
        "short": range(5),
    }
    forecasts = forecast(split(spark, spec, series), spec)
    assert collect_column(forecasts, "status") == ["ok", "non_finite", "non_finite"]
    assert collect_column(forecasts, "yhat") == pytest.approx([29, None, None])


def test_estimating_initial_state_recovers_fixed_seasonality_from_noise():
    pattern = np.tile([5.0, 9, 2, 7], 101)
    y = pattern[:400] + np.random.default_rng(2).normal(size=400)
    sse = {}
    for estimate_start in (False, True):
        optimum, initial_path = holt_winters.fit(y, 4, estimate_start)
        sse[estimate_start], forecast = holt_winters.smooth(
            y, initial_path, optimum.params[None], 4
        )
    assert sse[True] < sse[False]
    np.testing.assert_allclose(forecast[0], pattern[400:], atol=0.35)


@pytest.mark.parametrize(
    "weights",
    [(0, 0, 0), (0.3, 0, 0.2), (0.5, 0.01, 0.4), (0.1, 0.9, 0.9), (0.4, 0.8, 0.6)],
)
def test_weights_are_stable_unless_impulse_response_diverges(weights):
    impulse = np.eye(1, 5000)[0]
    sse, _ = holt_winters.smooth(impulse, np.zeros(13), np.array([weights], float), 1)
    assert holt_winters.is_stable(np.array([weights], float), 12) == (sse < 100)


@pytest.mark.parametrize("likelihood", [False, True])
def test_sarima_recovers_known_coefficients(likelihood):
    shocks = np.random.default_rng(4).normal(size=3000)
    ar = np.convolve(np.convolve([1, -0.6], [1, -1]), [1, 0, 0, 0, -1])
    (y,), _ = least_squares.solve_errors(
        ar[None], np.convolve(shocks, [1, 0, 0, 0, -0.5])[:3000]
    )
    optimum = Sarima(y, 4, SarimaOrder(p=1, q=0, seasonal_p=0), likelihood).fit()
    assert optimum.converged
    np.testing.assert_allclose(optimum.params, [0.6, -0.5], atol=0.05)


@pytest.mark.parametrize(
    "moving_average",
    [(-0.5, 0.2, -0.7), (-2.5, 1.0, -1.6)],
    ids=["invertible", "explosive"],
)
def test_likelihood_and_forecast_match_dense_gaussian_reference(moving_average):
    y = np.random.default_rng(6).normal(size=80)
    q1, q2, sq = moving_average
    ma = np.convolve([1, q1, q2], [1, 0, 0, 0, sq])
    loading = np.array([np.convolve(unit, ma) for unit in np.eye(80)])
    covariance = loading @ loading.T
    ar_filtered = y[1:] - 0.3 * y[:-1]
    weights = np.linalg.solve(covariance[:79, :79], ar_filtered)
    deviance = (
        79 * (np.log(2 * np.pi * ar_filtered @ weights / 79) + 1)
        + np.linalg.slogdet(covariance[:79, :79])[1]
    )

    model = Sarima(
        y, 4, SarimaOrder(p=1, d=0, seasonal_p=0, seasonal_d=0), likelihood=True
    )
    coefficients = np.array([0.3, *moving_average])
    assert model.goodness(coefficients)["log_likelihood"] == pytest.approx(
        -deviance / 2
    )
    assert model.forecast(coefficients, 1)[0] == pytest.approx(
        0.3 * y[-1] + covariance[79, :79] @ weights
    )


def test_fitted_meter_weights_reproduce_forecast_and_beat_grid_search(
    spark, sample_dir
):
    forecasts = meters.meter_holt_winters_fit(spark, sample_dir)
    series = meters.meter_recent_series(spark, sample_dir)
    for fit, yhat, y in collect_fits_with_history(forecasts, series, "meter_id"):
        weights = (fit.alpha, fit.beta, fit.gamma)
        sse, expected = reference_holt_winters(y, 24, 48, *weights)
        assert fit.n_train == len(y) and all(0 <= weight <= 1 for weight in weights)
        np.testing.assert_allclose(
            [fit.sse, *yhat], [sse, *expected], rtol=1e-9, atol=1e-9
        )
        assert (
            sse
            <= min(
                reference_holt_winters(y, 24, 0, *params)[0]
                for params in holt_winters.WEIGHT_GRID
            )
            + 1e-9
        )


def test_fitted_request_coefficients_reproduce_forecast_and_minimise_css(
    spark, sample_dir
):
    forecasts = requests.request_sarima_fit(spark, sample_dir)
    series = requests.request_hourly_series(spark, sample_dir)
    for fit, yhat, y in collect_fits_with_history(forecasts, series, "balancer_id"):
        coefficients = fit[list(TYPICAL_COEFFICIENTS)].to_numpy(float)
        css, expected = reference_sarima(y, 48, *coefficients)
        css_zero, _ = reference_sarima(y, 0, *[0] * 6)
        np.testing.assert_allclose(
            [fit.css, fit.css_zero, *yhat],
            [css, css_zero, *expected],
            rtol=1e-8,
            atol=1e-6,
        )
        assert css <= min(
            css_zero, reference_sarima(y, 0, **TYPICAL_COEFFICIENTS)[0]
        ) * (1 + 1e-9)
        neighbours = coefficients + 0.01 * np.vstack([np.eye(6), -np.eye(6)])
        assert (
            min(reference_sarima(y, 0, *neighbour)[0] for neighbour in neighbours)
            >= 0.99 * css
        )


@pytest.mark.parametrize(
    "query", [retail.product_holt_winters_fit, retail.product_sarima_likelihood_fit]
)
def test_product_fits_beat_seasonal_naive_on_holdout(spark, sample_dir, query):
    fitted = query(spark, sample_dir).toPandas()
    baseline = retail.product_seasonal_naive_forecast(spark, sample_dir).toPandas()
    joined = fitted.merge(
        baseline, on=["stock_code", "h", "sale_date", "y"], suffixes=("", "_baseline")
    )
    assert len(joined) == len(fitted) > 0 and fitted.yhat.notna().all()
    assert (joined.y - joined.yhat).abs().sum() < (
        joined.y - joined.yhat_baseline
    ).abs().sum()


def test_single_pass_matches_both_models_and_applies_min_history_per_model(
    spark, capsys
):
    spec = hourly_spec(season=4)
    noise = np.random.default_rng(0).normal(size=60).tolist()
    series = split(
        spark,
        spec,
        {
            "long": noise,
            "short": noise[:13],
            "tiny": noise[:6],
            "holed": [None, *noise],
        },
    )
    combined_df = forecast_statistical(series, spec)
    combined_df.explain()
    assert capsys.readouterr().out.count("rangepartitioning") == 1
    for name, forecast in {
        "sarima": forecast_sarima,
        "holt_winters": forecast_holt_winters,
    }.items():
        model_df = combined_df.where(combined_df.model == name).drop("model")
        assert_same_rows(
            model_df, forecast(series, spec).select(model_df.columns), tolerance=0
        )
    assert set(collect_column(combined_df.where("name = 'short'"), "model")) == {
        "holt_winters"
    }


def test_convergence_report_lists_only_unsuccessful_fits(spark, awkward_dir):
    report = (
        overview.fit_convergence_report(spark, awkward_dir)
        .toPandas()
        .set_index(["feed", "series_id", "model"])
    )
    for series_key in (("requests", "4"), ("retail", "days56"), ("meters", "5")):
        assert {
            report.status[(*series_key, model)] for model in ("holt_winters", "sarima")
        } == {"too_short"}
    assert ("retail", "steady", "sarima") not in report.index
    assert set(report.status) <= {"too_short", "not_converged", "non_finite"}


def test_convergence_report_flags_non_converged_fit(spark, tmp_path):
    """The likelihood keeps increasing slowly on a quartic series, so the optimiser reaches its iteration limit."""
    loads = {
        1: [float(hour**4) for hour in range(148)],
        2: [float(hour % 24) for hour in range(148)],
    }
    samples = [
        (key, MONDAY + hour * HOUR, y, MONDAY)
        for key in loads
        for hour, y in enumerate(loads[key])
    ]
    data_dir = write_tables(
        tmp_path, request_counts=samples, invoice_lines=[], meter_readings=[]
    )
    report = overview.fit_convergence_report(spark, data_dir).select(
        "series_id", "model", "status", "iterations"
    )
    assert [tuple(row) for row in report.collect()] == [
        ("1", "sarima", "not_converged", least_squares.MAX_ITERATIONS)
    ]
