"""Exact seasonal ARIMA: its likelihood, the coefficients it finds, and missing weeks."""

from __future__ import annotations

import tracemalloc

import numpy as np
import pandas as pd
import pytest

from ordercast.operators.arima import covariance, evaluate, fit_exact_sarima, forecast_values
from ordercast.operators.forecasting import forecast
from ordercast.operators.models import fit_additive
from tests.rows import weekly


def simulated(n, ar, ma, seasonal_ar, season, seed, d=1, big_d=1):
    """A series whose differences follow the seasonal process, after a long start-up."""
    rng = np.random.default_rng(seed)
    e = rng.standard_normal(n + 600)
    w = np.zeros(len(e))
    for t in range(season + 1, len(e)):
        w[t] = (ar * w[t - 1] + seasonal_ar * w[t - season] - ar * seasonal_ar * w[t - season - 1]
                + e[t] + ma * e[t - 1])
    y = w[-n:]
    for _ in range(d):
        y = np.cumsum(y)
    for _ in range(big_d):
        for t in range(season, len(y)):
            y[t] += y[t - season]
    return y


def test_covariance_equals_that_of_the_impulse_responses():
    c, season = np.array([0.5, -0.3, 0.6, 0.2]), 4
    response = np.zeros(900)
    shock = np.zeros(900)
    shock[0] = 1
    for t in range(900):
        at = lambda x, lag: x[t - lag] if t >= lag else 0.0
        response[t] = (at(shock, 0) + c[1] * at(shock, 1) + c[3] * (at(shock, season) + c[1] * at(shock, season + 1))
                       + c[0] * at(response, 1) + c[2] * (at(response, season) - c[0] * at(response, season + 1)))
    want = [response[:900 - k] @ response[k:] for k in range(12)]
    assert covariance(c, season, 12)[0] == pytest.approx(want, abs=1e-9)


def test_covariance_of_a_slowly_fading_season_needs_little_memory():
    tracemalloc.start()
    covariance(np.array([0.5, 0.1, 0.98, 0.0]), 52, 115)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 1_000_000


def test_missing_values_are_integrated_out():
    """Leaving a value out equals the density of the others' differences over the gap."""
    y = simulated(40, 0.4, 0.0, 0.0, 4, 3, big_d=0)
    gap, c = 17, np.array([0.4, 0.2, 0.0, 0.0])
    effect = np.diff(np.eye(40)[gap])[:, None]
    found = evaluate(c, 4, np.diff(np.where(np.arange(40) == gap, 0, y)), effect)
    joined = np.eye(39)
    joined[gap - 1] += joined[gap]  # the two steps around the gap are only known as their sum
    joined = np.delete(joined, gap, axis=0)
    v, w = joined @ covariance(c, 4, 39) @ joined.T, np.diff(np.delete(y, gap))
    variance = w @ np.linalg.solve(v, w) / 38
    assert found.variance == pytest.approx(variance)
    assert found.deviance == pytest.approx(38 * np.log(variance) + np.linalg.slogdet(v)[1])


@pytest.mark.parametrize("missing", [0.0, 0.15])
def test_known_coefficients_are_recovered(missing):
    found = []
    for seed in range(4):
        y = simulated(320, 0.6, 0.3, 0.5, 6, seed)
        y[1:-1][np.random.default_rng(seed).random(318) < missing] = np.nan
        found.append(forecast_values(y, 4, (1, 1, 1), (1, 1, 0, 6))[1])
    assert np.mean(found, axis=0) == pytest.approx([0.6, 0.3, 0.5, 0.0], abs=0.1)


def test_random_walk_and_its_band():
    y = 100 + np.cumsum(np.random.default_rng(1).standard_normal(200))
    out, _ = forecast_values(y, 3, (0, 1, 0), (0, 0, 0, 52))
    assert out["yhat"].tolist() == pytest.approx([y[-1]] * 3)
    half = (out["yhat_upper"] - out["yhat"]) / np.sqrt([1, 2, 3])
    assert half.tolist() == pytest.approx([1.2816 * np.sqrt(np.mean(np.diff(y) ** 2))] * 3, rel=1e-3)


def test_series_with_missing_weeks_in_a_job(spark):
    rng = np.random.default_rng(2)
    season = 50 * np.sin(2 * np.pi * np.arange(170) / 52)
    series = weekly(spark, {1: list(300 + season + rng.standard_normal(170)), 2: [5.0] * 12, 3: [1.0]})
    found = forecast(series.where("day(order_week) % 7 <> 3"), "sarima_exact", 4)
    rows = {(r.category_id, r.step): r for r in found.collect()}
    for step in range(1, 5):
        assert rows[1, step].yhat == pytest.approx(300 + 50 * np.sin(2 * np.pi * (169 + step) / 52), abs=8)
        assert rows[1, step].yhat_lower < rows[1, step].yhat < rows[1, step].yhat_upper
    assert rows[2, 4].yhat == pytest.approx(5.0) and "too few" in rows[3, 1].error


def test_simulated_band_of_the_additive_model_at_four_and_eight_weeks():
    inside = []
    for seed in range(150):
        rng = np.random.default_rng(seed)
        slope = np.cumsum(rng.laplace(0, 0.15, 168) * (rng.random(168) < 0.1))
        y = 500 + np.cumsum(slope) + 10 * rng.standard_normal(168)
        weeks = pd.date_range("2018-01-01", periods=160, freq="7D")
        out = fit_additive(pd.DataFrame({"week": weeks, "value": y[:160]}), 8, clip=False)
        inside.append([(out["yhat_lower"][i] <= y[160 + i] <= out["yhat_upper"][i]) for i in range(8)])
    share = np.mean(inside, axis=0)
    assert 0.75 <= share[:4].mean() <= 0.85 and 0.75 <= share[4:].mean() <= 0.85
