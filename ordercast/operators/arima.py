"""Seasonal ARIMA by exact likelihood, for series that may miss weeks.

The differenced series is a stationary Gaussian process whose covariance the coefficients
fix, so its density is known exactly and no value serves only to start the recursion.
Weeks without a value are unknowns with a flat prior: they are integrated out of the
likelihood, estimated with the forecast, and widen its band.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd

from ordercast.operators.models import _difference_poly, _frame, _nelder_mead, _z

#: Coefficients stay within this distance of 0, so the process is stationary and invertible.
LARGEST = 0.98


def arma_covariance(ar: float, ma: float, lags: np.ndarray) -> np.ndarray:
    """Autocovariance of x_t = ar x_{t-1} + e_t + ma e_{t-1} with unit innovations."""
    first = (1 + ar * ma) * (ar + ma) / (1 - ar * ar)
    return np.where(lags == 0, (1 + 2 * ar * ma + ma * ma) / (1 - ar * ar),
                    first * np.power(float(ar), np.maximum(lags - 1, 0)))


def _memory(ar: float) -> int:
    """Lags after which an autocovariance with this AR coefficient has died out."""
    return 1 if ar == 0 else int(np.ceil(np.log(1e-12) / np.log(abs(ar)))) + 1


def covariance(coefficients: np.ndarray, season: int, n: int) -> np.ndarray:
    """Covariance matrix of n values of the seasonal process (ar, ma, seasonal ar, seasonal ma).

    The process filters twice, so its autocovariance is the convolution of the two.  It is
    summed over the seasons for which neither factor has died out.
    """
    ar, ma, seasonal_ar, seasonal_ma = coefficients
    reach = min(_memory(seasonal_ar), (n + _memory(ar)) // season + 1)
    multiples = np.arange(-reach, reach + 1)
    lags = np.arange(n)
    near = arma_covariance(ar, ma, np.arange(n + season * reach))
    by_lag = near[np.abs(lags[:, None] - season * multiples)] @ arma_covariance(seasonal_ar, seasonal_ma, np.abs(multiples))
    both_ways = np.concatenate([by_lag[:0:-1], by_lag])
    return np.lib.stride_tricks.sliding_window_view(both_ways, n)[::-1]


@dataclass
class Fit:
    """Generalised least squares of a differenced series on its missing weeks."""

    factor: np.ndarray      # Cholesky factor of the covariance
    rest: np.ndarray        # differences less the effect of the missing weeks
    missing: np.ndarray     # estimates of the missing values
    precision: np.ndarray   # of those estimates, for unit innovations
    variance: float         # of the innovations
    deviance: float         # minus twice the log likelihood, without constants


def evaluate(coefficients: np.ndarray, season: int, steps: np.ndarray, effect: np.ndarray) -> Fit:
    """The exact Gaussian fit for given coefficients.

    ``steps`` are the differences with missing weeks as 0 and ``effect`` what a unit in each
    missing week adds to them.
    """
    # The factor of a covariance bordered by columns holds those columns whitened, so no
    # separate solution is needed; the border's own variance only has to be large.
    n = len(steps)
    bordered = 1e30 * np.eye(n + 1 + effect.shape[1])
    bordered[:n, :n] = covariance(coefficients, season, n)
    bordered[n, :n], bordered[n + 1:, :n] = steps, effect.T
    whole = np.linalg.cholesky(bordered)
    factor, white = whole[:n, :n], whole[n:, :n].T
    x, design = white[:, 0], -white[:, 1:]
    precision = design.T @ design
    missing = np.linalg.solve(precision, design.T @ x) if design.shape[1] else np.zeros(0)
    rest = x - design @ missing
    free = len(steps) - len(missing)
    variance = max(float(rest @ rest) / free, 1e-300)
    deviance = free * np.log(variance) + 2 * np.log(np.diag(factor)).sum()
    if len(missing):
        deviance += np.linalg.slogdet(precision)[1]
    return Fit(factor, factor @ rest, missing, precision, variance, float(deviance))


def on_weekly_grid(history: pd.DataFrame) -> np.ndarray:
    """Values on the regular 7-day grid from the first week to the last, NaN where none was seen."""
    weeks = pd.to_datetime(history["week"])
    place = ((weeks - weeks.iloc[0]).dt.days / 7).round().astype(int).to_numpy()
    values = np.full(place[-1] + 1, np.nan)
    values[place] = history["value"].to_numpy(dtype=float)
    return values


def fit_exact_sarima(history: pd.DataFrame, horizon: int, interval_width: float = 0.8, clip: bool = True,
                     order: tuple[int, int, int] = (1, 1, 1),
                     seasonal_order: tuple[int, int, int, int] = (1, 1, 0, 52)) -> pd.DataFrame:
    """Forecast a series of (week, value) rows; weeks may be missing.  AR and MA orders are 0 or 1.

    A history too short for the seasonal difference is fitted without the season.
    """
    values = on_weekly_grid(history)
    *seasonal, season = seasonal_order
    if len(values) < len(_difference_poly(order[1], seasonal[1], season)) + 8:
        seasonal = [0, 0, 0]
    return forecast_values(values, horizon, order, (*seasonal, season), interval_width, clip)[0]


def forecast_values(values: np.ndarray, horizon: int, order: tuple[int, int, int],
                    seasonal_order: tuple[int, int, int, int], interval_width: float = 0.8,
                    clip: bool = True) -> tuple[pd.DataFrame, np.ndarray]:
    """The forecast of a regular series with NaN for missing values, and the fitted coefficients."""
    (p, d, q), (big_p, big_d, big_q, season) = order, seasonal_order
    weights = _difference_poly(d, big_d, season)
    lost, n = len(weights) - 1, len(values)
    gaps = np.flatnonzero(np.isnan(values))
    if n - lost - len(gaps) < 4:
        raise ValueError("too few observations after differencing")
    scale = float(np.nanmax(np.abs(values))) or 1.0
    known = np.nan_to_num(values / scale)
    units = np.zeros((n, len(gaps)))
    units[gaps, np.arange(len(gaps))] = 1
    difference = lambda column: np.convolve(column, weights)[lost:n]
    steps = difference(known)
    effect = np.column_stack([difference(u) for u in units.T]) if len(gaps) else np.zeros((len(steps), 0))

    used = np.array([p, q, big_p, big_q], dtype=bool)

    def unpack(x):
        coefficients = np.zeros(4)
        coefficients[used] = LARGEST * np.tanh(x)
        return coefficients

    best = (_nelder_mead(lambda x: evaluate(unpack(x), season, steps, effect).deviance,
                         np.full(used.sum(), 0.1), iters=80) if used.any() else np.zeros(0))
    coefficients = unpack(best)
    fit = evaluate(coefficients, season, steps, effect)

    # Future differences given the past ones, then levels by undoing the difference.
    joint = covariance(coefficients, season, len(steps) + horizon)
    past, cross = len(steps), joint[len(steps):, :len(steps)]
    pull = np.linalg.solve(fit.factor.T, np.linalg.solve(fit.factor, cross.T)).T
    spread = joint[past:, past:] - pull @ cross.T

    def levels(column: np.ndarray, future: np.ndarray) -> np.ndarray:
        column = list(column)
        for step in future:
            column.append(step - sum(w * column[-j] for j, w in enumerate(weights) if j and w))
        return np.array(column[n:])

    filled = known + units @ fit.missing
    yhat = levels(filled, pull @ fit.rest)
    undo = np.column_stack([levels(np.zeros(n), unit) for unit in np.eye(horizon)])
    cover = undo @ spread @ undo.T
    if len(gaps):
        through = np.column_stack([levels(u, pull @ e) for u, e in zip(units.T, effect.T)])
        cover += through @ np.linalg.solve(fit.precision, through.T)
    half = _z(interval_width) * np.sqrt(fit.variance * np.diag(cover))
    return _frame(scale * yhat, scale * (yhat - half), scale * (yhat + half), clip), coefficients
