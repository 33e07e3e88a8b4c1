"""Model-based forecasters, fitted on whole series in pandas.

Spark shuffles the series so each task holds whole series; within a task,
each series is fitted with NumPy.  Backtests fit the seasonal ARIMA of a fold
for many series at once.  A series of a few hundred weeks is tiny, so one
group always fits in memory.

Two models are provided, written from their published descriptions:

* ``additive`` -- a piecewise-linear trend with up to 25 changepoints in the
  first 80% of the history plus 10 yearly Fourier pairs, fitted by penalised
  least squares (Taylor and Letham, "Forecasting at Scale", 2018).  The
  interval comes from simulated futures under a fixed seed.
* ``sarima`` -- seasonal ARIMA (1,1,1)(1,1,0,52) fitted by conditional sum of
  squares, with intervals from the psi weights (Box and Jenkins, 1970).  When
  the history is too short to estimate the seasonal AR term it is held at 0;
  when the seasonal fit fails, ARIMA(1,1,1) is used instead.

Both floor their outputs at 0 unless ``clip=False``.

A fitter is ``f(history, horizon, interval_width=0.8, clip=True)`` where
``history`` is a pandas DataFrame with columns ``week`` and ``value`` in
week order; it returns a DataFrame with ``step, yhat, yhat_lower,
yhat_upper``.  User-supplied functions follow the same protocol.
"""

from __future__ import annotations

from statistics import NormalDist
from typing import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Fitter = Callable[..., pd.DataFrame]


def _ship_by_value() -> None:
    """Send this package's functions to Python workers by value.

    Workers then need NumPy and pandas but not this package on their path,
    which suits sessions created elsewhere (a notebook, a scheduler).
    """
    import ordercast
    from pyspark import cloudpickle
    cloudpickle.register_pickle_by_value(ordercast)


_ship_by_value()

YEAR_DAYS = 365.25


def _z(interval_width: float) -> float:
    return NormalDist().inv_cdf(0.5 + interval_width / 2.0)


def _frame(yhat, lower, upper, clip: bool) -> pd.DataFrame:
    yhat, lower, upper = (np.asarray(a, dtype=float) for a in (yhat, lower, upper))
    if clip:
        yhat, lower, upper = (np.maximum(a, 0.0) for a in (yhat, lower, upper))
    return pd.DataFrame({"step": np.arange(1, len(yhat) + 1, dtype="int32"), "yhat": yhat,
                         "yhat_lower": lower, "yhat_upper": upper})


# Additive trend + yearly seasonality -------------------------------------------

def _fourier(days: np.ndarray, order: int = 10) -> np.ndarray:
    ang = 2.0 * np.pi * days[:, None] * np.arange(1, order + 1)[None, :] / YEAR_DAYS
    return np.hstack([np.sin(ang), np.cos(ang)])


def fit_additive(history: pd.DataFrame, horizon: int, interval_width: float = 0.8,
                 clip: bool = True, n_changepoints: int = 25, changepoint_range: float = 0.8,
                 changepoint_scale: float = 0.05, seasonality_scale: float = 10.0,
                 fourier_order: int = 10, paths: int = 2000, seed: int = 1) -> pd.DataFrame:
    """Trend with changepoints plus yearly seasonality, fitted as a posterior mode.

    Values are scaled by their largest magnitude.  Priors follow the published
    model: Laplace(0, ``changepoint_scale``) on the rate changes (an L1 penalty,
    solved by iteratively reweighted least squares), Normal(0,
    ``seasonality_scale``) on the Fourier terms and Normal(0, 5) on the base
    rate and offset.  The band holds the middle of ``paths`` simulated futures,
    whose trend changes as often and as much as in the history, with the
    coefficients' own spread and the residual noise on top; it widens with the horizon, and a seed makes it repeatable.
    """
    y = history["value"].to_numpy(dtype=float)
    n = len(y)
    if n < 2:
        raise ValueError("the additive model needs at least two weeks")
    week = pd.to_datetime(history["week"]).to_numpy()
    epoch_days = week.astype("datetime64[D]").astype(np.int64).astype(float)
    d = epoch_days - epoch_days[0]
    span = d[-1] if d[-1] > 0 else 1.0
    step_days = float(np.median(np.diff(d))) if n > 1 else 7.0
    fut_days = d[-1] + step_days * np.arange(1, horizon + 1)
    scale = float(np.max(np.abs(y))) or 1.0
    ys = y / scale

    hist = int(np.floor(n * changepoint_range))
    k = max(0, min(n_changepoints, hist - 1))
    cps = (np.unique(np.round(np.linspace(0, hist - 1, k + 1)).astype(int)[1:]) if k > 0
           else np.array([], dtype=int))
    cp_t = d[cps] / span

    def design(days: np.ndarray) -> np.ndarray:
        t = days / span
        parts = [np.ones_like(t)[:, None], t[:, None]]
        if len(cp_t):
            parts.append(np.maximum(t[:, None] - cp_t[None, :], 0.0))
        parts.append(_fourier(days + epoch_days[0], fourier_order))
        return np.hstack(parts)

    x = design(d)
    n_cp = len(cp_t)
    base_sd = np.concatenate([[5.0, 5.0], np.full(n_cp, changepoint_scale),
                              np.full(2 * fourier_order, seasonality_scale)])
    sigma2 = max(float(np.var(ys)), 1e-4) * 0.25
    beta = np.zeros(x.shape[1])
    deltas = np.full(n_cp, changepoint_scale)
    for _ in range(8):
        weights = sigma2 / base_sd ** 2
        # Laplace prior: |delta| / scale is approximated by delta^2 / (2 scale |delta_prev|).
        weights[2:2 + n_cp] = sigma2 / (changepoint_scale * (np.abs(deltas) + 1e-4))
        beta = np.linalg.solve(x.T @ x + np.diag(weights), x.T @ ys)
        deltas = beta[2:2 + n_cp]
        resid = ys - x @ beta
        sigma2 = max(float(np.mean(resid ** 2)), 1e-8)
    gram = x.T @ x
    spread = np.linalg.inv(gram + np.diag(weights))
    noise_var = float(np.sum(resid ** 2)) / max(n - float(np.sum(spread * gram)), 1.0)
    # Future rate changes come as often as in the history, with Laplace sizes of the fitted mean.
    rate = n_cp / max(d[cps[-1]] / span, 1e-9) if n_cp else 0.0
    size = float(np.mean(np.abs(deltas))) if n_cp else 0.0
    dt_step = step_days / span
    rng = np.random.default_rng(seed)
    changes = rng.laplace(0.0, max(size, 1e-12), (paths, horizon)) * rng.poisson(rate * dt_step, (paths, horizon))
    strays = np.cumsum(np.cumsum(changes, axis=1) * dt_step, axis=1)
    ahead = design(fut_days)
    unsure = ahead @ spread @ ahead.T + np.eye(horizon)
    strays += rng.standard_normal((paths, horizon)) @ np.linalg.cholesky(noise_var * unsure + 1e-18 * np.eye(horizon)).T
    yhat = ahead @ beta * scale
    tail = (1.0 - interval_width) / 2.0
    lower, upper = np.quantile(strays, [tail, 1.0 - tail], axis=0) * scale
    return _frame(yhat, yhat + lower, yhat + upper, clip)


# Seasonal ARIMA by conditional sum of squares ----------------------------------

def _lag_poly(coef: float, lag: int, sign: float) -> np.ndarray:
    """1 + sign * coef * B^lag."""
    poly = np.zeros(lag + 1)
    poly[0], poly[lag] = 1.0, sign * coef
    return poly


def _ar_poly(phi: float, big_phi: float, d: int, big_d: int, s: int) -> np.ndarray:
    """Coefficients of (1 - phi B)(1 - Phi B^s)(1 - B)^d (1 - B^s)^D, lowest power first."""
    poly = np.convolve(_lag_poly(phi, 1, -1.0), _lag_poly(big_phi, s, -1.0))
    for _ in range(d):
        poly = np.convolve(poly, np.array([1.0, -1.0]))
    for _ in range(big_d):
        poly = np.convolve(poly, _lag_poly(1.0, s, -1.0))
    return np.trim_zeros(poly, "b")


def _ma_poly(theta: float, big_theta: float, s: int) -> np.ndarray:
    """Coefficients of (1 + theta B)(1 + Theta B^s)."""
    return np.trim_zeros(np.convolve(_lag_poly(theta, 1, 1.0), _lag_poly(big_theta, s, 1.0)), "b")


#: Weight of the penalty on squared ARIMA coefficients, in mean squared differences.
SHRINKAGE = 2.0


def _difference_poly(d: int, big_d: int, s: int) -> np.ndarray:
    """Coefficients of (1 - B)^d (1 - B^s)^D, lowest power first."""
    return _ar_poly(0.0, 0.0, d, big_d, s)


def _residuals(w: np.ndarray, coefficients: np.ndarray, s: int) -> np.ndarray:
    """One-step errors of differenced values, one series a row, with zeros before their start.

    ``coefficients`` holds (phi, theta, seasonal phi, seasonal theta) per series.
    """
    phi, theta, sphi, stheta = coefficients.T[:, :, None]
    u = w.copy()
    for ar, lag in ((phi, 1), (sphi, s)):
        u[:, lag:] -= ar * u[:, :-lag]
    # An MA term is undone by 1 / (1 + x) = (1 - x)(1 + x^2)(1 + x^4)..., x being its lagged part.
    for ma, lag in ((theta, 1), (stheta, s)):
        factor = -ma
        while lag < w.shape[1] and factor.any():
            u[:, lag:] += factor * u[:, :-lag]
            factor, lag = factor * factor, 2 * lag
    return u


def _nelder_mead(f, x0: np.ndarray, iters: int = 200, step: float = 0.1) -> np.ndarray:
    dim = len(x0)
    pts = [x0] + [x0 + step * np.eye(dim)[i] for i in range(dim)]
    vals = [f(p) for p in pts]
    for _ in range(iters):
        order = np.argsort(vals)
        pts = [pts[i] for i in order]
        vals = [vals[i] for i in order]
        centroid = np.mean(pts[:-1], axis=0)
        refl = centroid + (centroid - pts[-1])
        fr = f(refl)
        if fr < vals[0]:
            exp = centroid + 2.0 * (centroid - pts[-1])
            fe = f(exp)
            pts[-1], vals[-1] = (exp, fe) if fe < fr else (refl, fr)
        elif fr < vals[-2]:
            pts[-1], vals[-1] = refl, fr
        else:
            con = centroid + 0.5 * (pts[-1] - centroid)
            fc = f(con)
            if fc < vals[-1]:
                pts[-1], vals[-1] = con, fc
            else:
                pts = [pts[0]] + [pts[0] + 0.5 * (p - pts[0]) for p in pts[1:]]
                vals = [vals[0]] + [f(p) for p in pts[1:]]
        if np.max(np.abs(np.array(vals) - vals[0])) < 1e-10:
            break
    return pts[int(np.argmin(vals))]


def _nelder_mead_many(f, count: int, dim: int, iters: int = 200, step: float = 0.1) -> np.ndarray:
    """The search of ``_nelder_mead`` from 0 for ``count`` functions side by side.

    ``f(points, rows)`` gives the value of function ``rows[i]`` at ``points[i]``.
    """
    live = np.arange(count)
    pts = np.tile(np.vstack([np.zeros(dim), step * np.eye(dim)]), (count, 1, 1))
    vals = np.column_stack([f(pts[:, i], live) for i in range(dim + 1)])
    for _ in range(iters):
        order = np.argsort(vals[live], axis=1)
        p, v = np.take_along_axis(pts[live], order[:, :, None], 1), np.take_along_axis(vals[live], order, 1)
        worst, centroid = p[:, -1], p[:, :-1].mean(axis=1)
        refl = centroid + (centroid - worst)
        fr = f(refl, live)
        best, middling = fr < v[:, 0], (fr >= v[:, 0]) & (fr < v[:, -2])
        # The second try lies beyond the reflected point if that is the best so far, else inside.
        other = np.where(best[:, None], centroid + 2.0 * (centroid - worst), centroid + 0.5 * (worst - centroid))
        fo = np.full(len(live), np.inf)
        fo[~middling] = f(other[~middling], live[~middling])
        take_other = fo < np.where(best, fr, v[:, -1])
        take_refl = middling | (best & ~take_other)
        shrink = ~(take_other | take_refl)
        p[take_other, -1], v[take_other, -1] = other[take_other], fo[take_other]
        p[take_refl, -1], v[take_refl, -1] = refl[take_refl], fr[take_refl]
        if shrink.any():
            p[shrink, 1:] = p[shrink, :1] + 0.5 * (p[shrink, 1:] - p[shrink, :1])
            for i in range(1, dim + 1):
                v[shrink, i] = f(p[shrink, i], live[shrink])
        pts[live], vals[live] = p, v
        live = live[np.max(np.abs(v - v[:, :1]), axis=1) >= 1e-10]
        if not len(live):
            break
    return pts[np.arange(count), np.argmin(vals, axis=1)]


def _arima_points(y: np.ndarray, horizon: int, order: tuple[int, int, int],
                  seasonal_order: tuple[int, int, int, int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Fit (p,d,q)(P,D,Q,s) with p, q, P, Q in {0, 1} to series of one length, one a row.

    Returns their forecasts, coefficients and error variances (not finite where a fit fails).
    The series are differenced first, and every differenced value gives a residual, so a
    season of history is not lost to start-up.  A small penalty pulls the coefficients
    to 0 where the history says little about them.
    """
    p, d, q = order
    big_p, big_d, big_q, s = seasonal_order
    diff = _difference_poly(d, big_d, s)
    (count, n), lags = y.shape, len(diff) - 1
    if n - lags < 4:
        raise ValueError("too few observations after differencing")
    w = sum(c * y[:, lags - j:n - j] for j, c in enumerate(diff) if c)
    on = np.array([p, q, big_p, big_q], dtype=bool)
    penalty = SHRINKAGE * np.mean(w * w, axis=1)

    def unpack(x):
        coefficients = np.zeros((len(x), 4))
        coefficients[:, on] = np.tanh(x)
        return coefficients

    def css(x, rows):
        c = unpack(x)
        e = _residuals(w[rows], c, s)
        val = np.sum(e * e, axis=1) + penalty[rows] * np.sum(c * c, axis=1)
        return np.where(np.isfinite(val), val, 1e300)

    c = unpack(_nelder_mead_many(css, count, on.sum()) if on.any() else np.zeros((count, 0)))
    e = _residuals(w, c, s)
    sigma2 = np.sum(e * e, axis=1) / max(w.shape[1] - on.sum(), 1)

    phi, theta, sphi, stheta = c.T
    past = [np.zeros(count)] * (s + 2)  # stands before the first differenced value
    levels, steps, errs = list(y.T), [*past, *w.T], [*past, *e.T]
    for _ in range(horizon):
        steps.append(phi * steps[-1] + sphi * steps[-s] - phi * sphi * steps[-s - 1]
                     + theta * errs[-1] + stheta * errs[-s] + theta * stheta * errs[-s - 1])
        errs.append(np.zeros(count))
        levels.append(steps[-1] - sum(k * levels[-j] for j, k in enumerate(diff) if j and k))
    return np.column_stack(levels[n:]), c, sigma2


def _arima_forecast(y: np.ndarray, horizon: int, order: tuple[int, int, int],
                    seasonal_order: tuple[int, int, int, int], interval_width: float,
                    clip: bool) -> pd.DataFrame:
    """The forecast of one series with psi-weight bands; see ``_arima_points``."""
    points, coefficients, variances = _arima_points(y[None, :], horizon, order, seasonal_order)
    yhat, (phi, theta, sphi, stheta), sigma2 = points[0], coefficients[0], variances[0]
    if not np.isfinite(sigma2):
        raise FloatingPointError("non-finite fit")
    s = seasonal_order[3]
    ar, ma = _ar_poly(phi, sphi, order[1], seasonal_order[1], s), _ma_poly(theta, stheta, s)
    psi = np.zeros(horizon)
    psi[0] = 1.0
    for j in range(1, horizon):
        psi[j] = (ma[j] if j < len(ma) else 0.0) - sum(
            ar[i] * psi[j - i] for i in range(1, min(j, len(ar) - 1) + 1))
    half = _z(interval_width) * np.sqrt(sigma2 * np.cumsum(psi ** 2))
    return _frame(yhat, yhat - half, yhat + half, clip)


def sarima_points(y: np.ndarray, horizon: int) -> np.ndarray:
    """Point forecasts of ``fit_sarima`` for series of one length, one a row; NaN where a fit fails."""
    for seasonal_order in ((1, 1, 0, 52), (0, 0, 0, 52)):
        try:
            yhat, _, variance = _arima_points(y, horizon, (1, 1, 1), seasonal_order)
        except ValueError:
            continue
        return np.where(np.isfinite(variance)[:, None], np.maximum(yhat, 0.0), np.nan)
    return np.full((len(y), horizon), np.nan)


def fit_sarima(history: pd.DataFrame, horizon: int, interval_width: float = 0.8,
               clip: bool = True, order: tuple[int, int, int] = (1, 1, 1),
               seasonal_order: tuple[int, int, int, int] = (1, 1, 0, 52)) -> pd.DataFrame:
    """Seasonal ARIMA, by default (1,1,1)(1,1,0,52); ARIMA(1,1,1) when the seasonal fit fails."""
    y = history["value"].to_numpy(dtype=float)
    try:
        return _arima_forecast(y, horizon, order, seasonal_order, interval_width, clip)
    except Exception:
        return _arima_forecast(y, horizon, (1, 1, 1), (0, 0, 0, seasonal_order[3]),
                               interval_width, clip)


def fit_sarima_seasonal_ma(history: pd.DataFrame, horizon: int, interval_width: float = 0.8,
                           clip: bool = True) -> pd.DataFrame:
    """The older holdout run's variant: seasonal order (0,1,1,52)."""
    return fit_sarima(history, horizon, interval_width, clip, seasonal_order=(0, 1, 1, 52))


def fit_sarima_exact(history: pd.DataFrame, horizon: int, interval_width: float = 0.8,
                     clip: bool = True) -> pd.DataFrame:
    """Seasonal ARIMA by exact likelihood; weeks may be missing (slower than ``sarima``)."""
    from ordercast.operators.arima import fit_exact_sarima
    return fit_exact_sarima(history, horizon, interval_width, clip)


FITTERS: dict[str, Fitter] = {"additive": fit_additive, "sarima": fit_sarima, "sarima_exact": fit_sarima_exact}


#: Models that fit many series of one length at once.
POINTS_OF_MANY = {"sarima": sarima_points}

# Grouped execution -------------------------------------------------------------

def _spread(series: DataFrame, key: str) -> DataFrame:
    """Hash the series over a fixed number of partitions.

    An explicit count keeps adaptive execution from merging many CPU-heavy
    small groups into one task; the grouped call that follows reuses it.  It
    differs from the session's shuffle partitions, as Spark drops a
    repartitioning that equals the one its input already has.
    """
    from ordercast.session import parallelism
    return series.repartition(2 * parallelism(series.sparkSession) + 1, key)


def _key_type(df: DataFrame, key: str) -> str:
    return dict(df.dtypes)[key]


def forecast_grouped(series: DataFrame, fitter: Fitter, horizon: int = 4,
                     key: str = "category_id", time: str = "order_week",
                     value: str = "units_sold", interval_width: float = 0.8,
                     clip: bool = True) -> DataFrame:
    """Fit ``fitter`` on every whole series and forecast ``horizon`` weeks ahead.

    A series whose fit fails has NULL forecasts for its steps and the reason in ``error``.
    """
    ktype = _key_type(series, key)
    schema = (f"{key} {ktype}, step int, week timestamp_ntz, yhat double, "
              "yhat_lower double, yhat_upper double, error string")

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time)
        hist = pd.DataFrame({"week": pdf[time].to_numpy(), "value": pdf[value].to_numpy()})
        last = pd.Timestamp(hist["week"].iloc[-1])
        try:
            out = fitter(hist, horizon, interval_width=interval_width, clip=clip)
            out = out.assign(error=None)
        except Exception as reason:
            out = pd.DataFrame({"step": np.arange(1, horizon + 1, dtype="int32"),
                                "yhat": np.nan, "yhat_lower": np.nan, "yhat_upper": np.nan,
                                "error": f"{type(reason).__name__}: {reason}"})
        out = out.reset_index(drop=True)
        out.insert(0, key, pdf[key].iloc[0])
        out["step"] = out["step"].astype("int32")
        out["week"] = [last + pd.Timedelta(days=7 * int(s)) for s in out["step"]]
        return out[[key, "step", "week", "yhat", "yhat_lower", "yhat_upper", "error"]]

    src = _spread(series.select(key, time, value).where(F.col(value).isNotNull()), key)
    return src.groupBy(key).applyInPandas(run, schema)


def _metrics(a: np.ndarray, f: np.ndarray) -> tuple:
    err = a - f
    nz = a != 0
    mape = float(np.mean(np.abs(err[nz] / a[nz])) * 100) if nz.any() else None
    den = (np.abs(a) + np.abs(f)) / 2
    ok = den != 0
    smape = float(np.mean(np.abs(err[ok]) / den[ok]) * 100) if ok.any() else None
    return mape, smape, float(np.mean(np.abs(err))), float(np.sqrt(np.mean(err ** 2)))


def cross_validate_grouped(series: DataFrame, models: list[str], initial_train_size: int,
                           horizon: int, step: int, max_folds: int | None, key: str, time: str,
                           value: str, interval_width: float = 0.8) -> DataFrame:
    """Refit each fitted model on each fold of each series.

    A row holds a whole series, and training values are sliced in the worker, so folds
    never copy data through the shuffle.  Models in ``POINTS_OF_MANY`` fit the same fold of
    many series at once.  A failed fit keeps its row with NULL metrics and the error.
    """
    from ordercast.session import parallelism
    ktype = _key_type(series, key)
    schema = (f"{key} {ktype}, model string, fold_id int, train_end timestamp_ntz, "
              "test_start timestamp_ntz, test_end timestamp_ntz, train_size int, mape double, "
              "smape double, mae double, rmse double, error string")
    fitters = {m: FITTERS[m] for m in models}
    together = {m: POINTS_OF_MANY[m] for m in models if m in POINTS_OF_MANY}

    def score(keys: list, weeks: list[np.ndarray], vals: list[np.ndarray]) -> list[tuple]:
        rows, fold = [], 0
        while max_folds is None or fold < max_folds:
            size = initial_train_size + fold * step
            long = [i for i, v in enumerate(vals) if size + horizon <= len(v)]
            if not long:
                break
            train = np.array([vals[i][:size] for i in long])
            points = {m: fit(train, horizon) for m, fit in together.items()}
            for at, i in enumerate(long):
                hist = pd.DataFrame({"week": weeks[i][:size], "value": vals[i][:size]})
                for m, fitter in fitters.items():
                    err = None
                    try:
                        yhat = points[m][at] if m in points else None
                        if yhat is None or not np.isfinite(yhat).all():
                            yhat = fitter(hist, horizon, interval_width=interval_width)["yhat"].to_numpy(dtype=float)
                        mets = _metrics(vals[i][size:size + horizon], yhat)
                    except Exception as exc:
                        mets, err = (None, None, None, None), f"{type(exc).__name__}: {exc}"
                    rows.append((keys[i], m, fold, weeks[i][size - 1], weeks[i][size],
                                 weeks[i][size + horizon - 1], size, *mets, err))
            fold += 1
        return rows

    def run(batches):
        cols = [key, "model", "fold_id", "train_end", "test_start", "test_end", "train_size",
                "mape", "smape", "mae", "rmse", "error"]
        for batch in batches:
            for start in range(0, len(batch), 200):
                part = batch.iloc[start:start + 200]
                weeks = [np.array(x, dtype="datetime64[ns]") for x in part["weeks"]]
                out = pd.DataFrame(score(part[key].tolist(), weeks,
                                         [np.array(x, dtype=float) for x in part["vals"]]), columns=cols)
                yield out.astype({"fold_id": "int32", "train_size": "int32"})

    rows = F.array_sort(F.collect_list(F.struct(F.col(time).alias("week"), F.col(value).cast("double").alias("val"))))
    whole = series.groupBy(key).agg(rows.alias("rows")).select(
        key, F.col("rows.week").alias("weeks"), F.col("rows.val").alias("vals"))
    return whole.repartition(parallelism(series.sparkSession)).mapInPandas(run, schema)


def holdout_grouped(split: DataFrame, fitter: Fitter, key: str, time: str, value: str,
                    clip: bool = True) -> DataFrame:
    """Fit on each series' train rows and forecast its test rows: key, step, actual, yhat, error.

    A series whose fit fails has NULL forecasts and the reason in ``error``.
    """
    ktype = _key_type(split, key)
    schema = f"{key} {ktype}, step int, actual double, yhat double, error string"

    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values(time)
        train = pdf[pdf["split"] == "train"]
        test = pdf[pdf["split"] == "test"]
        if len(train) == 0 or len(test) == 0:
            return pd.DataFrame(columns=[key, "step", "actual", "yhat", "error"])
        hist = pd.DataFrame({"week": train[time].to_numpy(), "value": train[value].to_numpy()})
        error = None
        try:
            yhat = fitter(hist, len(test), clip=clip)["yhat"].to_numpy(dtype=float)
        except Exception as reason:
            yhat, error = np.full(len(test), np.nan), f"{type(reason).__name__}: {reason}"
        return pd.DataFrame({key: pdf[key].iloc[0],
                             "step": np.arange(1, len(test) + 1, dtype="int32"),
                             "actual": test[value].to_numpy(dtype=float), "yhat": yhat,
                             "error": error})

    src = _spread(split.select(key, time, value, "split"), key)
    return src.groupBy(key).applyInPandas(run, schema)
