"""Jobs without an SQL statement, checked against plain Python recomputations."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from ordercast.operators import backtest as bt
from ordercast.operators import inventory as inv
from ordercast.operators import series as ser
from ordercast.operators.models import fit_additive, fit_sarima
from ordercast.plans import forecast_jobs as fj
from ordercast.plans import quality_jobs as qj


def _student_sf2(t: float, df: float) -> float:
    """Two-sided Student tail by Simpson integration of the density."""
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    hi = abs(t) + 400.0
    n = 100000
    h = (hi - abs(t)) / n
    xs = np.linspace(abs(t), hi, n + 1)
    ys = c * (1 + xs * xs / df) ** (-(df + 1) / 2)
    return float(2 * h / 3 * (ys[0] + ys[-1] + 4 * ys[1:-1:2].sum() + 2 * ys[2:-1:2].sum()))


def _diagnose_in_pandas(values: np.ndarray) -> dict:
    s = pd.Series(values)
    n = len(s)
    mean, std = s.mean(), s.std(ddof=1)
    q1, q3 = s.quantile(0.25), s.quantile(0.75)
    sd_pop = s.std(ddof=0)
    out = {"n_weeks": n, "mean": mean, "median": s.median(), "std": std,
           "zero_pct": 100 * (s == 0).sum() / n,
           "cv": (math.inf if mean == 0 else std / mean),
           "z_outliers": int(((s - mean).abs() / sd_pop > 3).sum()) if sd_pop > 0 else 0,
           "iqr_outlier_pct": 100 * int(((s < q1 - 1.5 * (q3 - q1)) |
                                         (s > q3 + 1.5 * (q3 - q1))).sum()) / n}
    half = n // 2
    a, b = s.iloc[:half], s.iloc[half:]
    va, vb = a.var(ddof=1), b.var(ddof=1)
    se2 = va / len(a) + vb / len(b)
    t = (b.mean() - a.mean()) / math.sqrt(se2)
    df = se2 ** 2 / ((va / len(a)) ** 2 / (len(a) - 1) + (vb / len(b)) ** 2 / (len(b) - 1))
    out["shift_pct"] = (b.mean() - a.mean()) / a.mean() * 100 if a.mean() != 0 else None
    out["p_value"] = _student_sf2(t, df)
    labels = [name for name, hit in [
        ("SMALL_BASELINE", mean < 50), ("HIGH_VOLATILITY", out["cv"] > 1),
        ("MANY_OUTLIERS", out["iqr_outlier_pct"] > 10),
        ("STRUCTURAL_BREAK", out["shift_pct"] is not None and abs(out["shift_pct"]) > 50
         and out["p_value"] < 0.05),
        ("INTERMITTENT_DEMAND", out["zero_pct"] > 20)] if hit]
    out["diagnoses"] = ",".join(labels) or "BENIGN"
    return out


def test_diagnosis_matches_pandas(spark, sf001):
    filled = fj.filled_series(spark, sf001)
    got = {r.category_id: r for r in ser.diagnose(filled).collect()}
    pdf = filled.toPandas().sort_values(["category_id", "order_week"])
    assert set(got) == set(pdf["category_id"])
    for key, grp in pdf.groupby("category_id"):
        want = _diagnose_in_pandas(grp["units_sold"].to_numpy())
        row = got[key]
        assert row.n_weeks == want["n_weeks"] and row.diagnoses == want["diagnoses"]
        for col in ("mean", "median", "std", "zero_pct", "cv", "iqr_outlier_pct"):
            assert getattr(row, col) == pytest.approx(want[col], rel=1e-9)
        assert row.z_outliers == want["z_outliers"]
        assert row.struct_shift_pct == pytest.approx(want["shift_pct"], rel=1e-9)
        assert row.struct_p_value == pytest.approx(want["p_value"], rel=1e-6, abs=1e-12)


def test_risk_table_matches_python(spark, sf001):
    table = {r.category_id: r for r in fj.risk_table(spark, sf001).collect()}
    fcst = fj._best_forecasts(spark, sf001).toPandas()
    stock = {r.category_id: r.current_stock
             for r in inv.estimate_stock(fj.filled_series(spark, sf001)).collect()}
    assert set(table) == set(fcst["category_id"])
    for key, grp in fcst.groupby("category_id"):
        point, lo, hi = grp["yhat"].sum(), grp["yhat_lower"].sum(), grp["yhat_upper"].sum()
        sigma = max((hi - lo) / 2 / 1.282, 1e-6)
        s = stock.get(key, 0.0)
        p = 0.5 * math.erfc((s - point) / sigma / math.sqrt(2))
        row = table[key]
        assert row.stockout_prob_current == pytest.approx(p, rel=1e-9, abs=1e-12)
        for risk, q in ((5, 1.6448536269514722), (10, 1.2815515655446004),
                        (20, 0.8416212335729143)):
            assert getattr(row, f"order_qty_at_{risk}pct_risk") == math.ceil(
                max(0.0, point + sigma * q - s))


def test_fitted_fold_metrics_match_direct_fits(spark, sf001):
    filled = fj.filled_series(spark, sf001)
    key = filled.select("category_id").orderBy("category_id").first()[0]
    one = filled.where(f"category_id = {key}")
    cv = {(r.model, r.fold_id): r for r in
          bt.cross_validate(one, ("additive", "sarima"), 104, 4, 4, 2).collect()}
    pdf = one.toPandas().sort_values("order_week")
    weeks, vals = pdf["order_week"].to_numpy(), pdf["units_sold"].to_numpy(dtype=float)
    for fold in range(2):
        size = 104 + 4 * fold
        hist = pd.DataFrame({"week": weeks[:size], "value": vals[:size]})
        actual = vals[size:size + 4]
        for name, fit in (("additive", fit_additive), ("sarima", fit_sarima)):
            f = fit(hist, 4)["yhat"].to_numpy()
            mae = float(np.mean(np.abs(actual - f)))
            assert cv[(name, fold)].mae == pytest.approx(mae, rel=1e-9)


def test_ad_hoc_sql_lower_cases_and_caps(spark, sf001):
    df = qj.adhoc_sql(spark, sf001, "SELECT Order_Item_Id AS Item, Net_Sales FROM fct_orders")
    assert df.columns == ["item", "net_sales"]
    assert df.count() == 5000
