"""Forecasters, folds, metrics, model choice and inventory risk on hand-made inputs."""

from __future__ import annotations

import math
import time

import numpy as np
import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from ordercast.operators import backtest as bt
from ordercast.operators import forecasting as fc
from ordercast.operators import inventory as inv
from ordercast.operators.models import fit_additive, fit_sarima, sarima_points
from ordercast.operators.series import fill_weekly_gaps
from tests.rows import weekly


def test_seasonal_naive_falls_back_to_mean(spark):
    out = fc.forecast_seasonal_naive(weekly(spark, {1: list(range(10))}), horizon=4).collect()
    assert [r.yhat for r in out] == [4.5] * 4


def test_seasonal_naive_reads_one_year_back(spark):
    vals = list(range(60))
    out = {r.step: r.yhat for r in
           fc.forecast_seasonal_naive(weekly(spark, {1: vals}), horizon=4).collect()}
    # step k targets position 60 + k; one year back is position 8 + k (value 7 + k).
    assert out == {1: 8.0, 2: 9.0, 3: 10.0, 4: 11.0}


def test_naive_band_floors_only_lower(spark):
    out = fc.forecast_naive(weekly(spark, {1: [10, 0, 10, 0, 1]}), horizon=2).collect()
    s = float(np.std([10, 0, 10, 0, 1], ddof=1))
    assert out[0].yhat == 1.0 and out[0].yhat_lower == 0.0
    assert out[0].yhat_upper == pytest.approx(1 + 1.282 * s)
    single = fc.forecast_naive(weekly(spark, {2: [3.0]}), horizon=1).collect()[0]
    assert single.yhat == 3.0 and single.yhat_lower is None and single.yhat_upper is None


def test_unknown_model_is_an_error(spark):
    with pytest.raises(KeyError):
        fc.forecast(weekly(spark, {1: [1, 2, 3]}), "prophet-ish")


def test_fold_counts(spark):
    df = weekly(spark, {1: [1.0] * 103, 2: [1.0] * 104, 3: [1.0] * 108})
    folds = bt.make_folds(df, 100, 4, 4)
    counts = {r.category_id: r["count"] for r in folds.groupBy("category_id").count().collect()}
    assert counts == {2: 1, 3: 2}


def test_fold_dates_follow_published_example(spark):
    df = weekly(spark, {1: [1.0] * 145}, start="2014-12-29")
    folds = {r.fold_id: r for r in bt.make_folds(df, 104, 4, 4, 8).collect()}
    assert len(folds) == 8
    assert str(folds[0].train_end.date()) == "2016-12-19"
    assert str(folds[0].test_start.date()) == "2016-12-26"
    assert str(folds[0].test_end.date()) == "2017-01-16"
    assert folds[7].train_size == 132 and str(folds[7].train_end.date()) == "2017-07-03"
    assert str(folds[7].test_end.date()) == "2017-07-31"


def test_metric_definitions(spark):
    df = spark.createDataFrame([(0.0, 5.0), (10.0, 12.0), (20.0, 15.0)], "a double, f double")
    a, f = F.col("a"), F.col("f")
    row = df.agg(bt.mape(a, f).alias("mape"), bt.smape(a, f).alias("smape"),
                 bt.mae(a, f).alias("mae"), bt.rmse(a, f).alias("rmse")).collect()[0]
    assert row.mape == pytest.approx(22.5)
    assert row.smape == pytest.approx(82.251082, abs=1e-6)
    assert row.mae == pytest.approx(4.0)
    assert row.rmse == pytest.approx(4.242641, abs=1e-6)


def test_best_model_ties_go_to_the_first(spark):
    cmp = spark.createDataFrame([(1, 8.44, 8.36), (2, 10.5, 8.2), (3, None, 7.0), (4, None, None)],
                                "category_id bigint, naive double, seasonal_naive double")
    rounded = bt.model_comparison(
        cmp.unpivot(["category_id"], ["naive", "seasonal_naive"], "model", "median_mape"))
    best = {r.category_id: r for r in bt.best_model(rounded).collect()}
    assert best[1].best_model == "naive" and best[1].best_mape == 8.4
    assert best[2].best_model == "seasonal_naive" and best[2].vs_naive == -2.3
    assert best[3].best_model == "seasonal_naive" and best[3].vs_naive is None
    assert 4 not in best


def test_four_model_choice(spark):
    cmp = spark.createDataFrame([(1, 10.5, 8.2, 7.4, 10.0)],
                                "category_id bigint, naive double, seasonal_naive double, "
                                "additive double, sarima double")
    row = bt.best_model(cmp, fc.ALL_MODELS).collect()[0]
    assert row.best_model == "additive" and row.vs_naive_pct == -29.5


def test_failed_fit_keeps_its_row(spark):
    from ordercast.operators import models
    good = weekly(spark, {1: [float(v % 7) for v in range(112)]})
    tiny = weekly(spark, {2: [1.0] * 112})

    def picky(history, horizon, interval_width=0.8, clip=True):
        if history["value"].nunique() == 1:
            raise ValueError("constant series")
        return fit_additive(history, horizon, interval_width, clip)

    models.FITTERS["picky"] = picky
    try:
        cv = bt.cross_validate(good.unionByName(tiny), ("naive", "picky"), 104, 4, 4)
        rows = cv.where(F.col("model") == "picky").collect()
    finally:
        del models.FITTERS["picky"]
    by_key = {r.category_id: r for r in rows}
    assert by_key[2].mape is None and "constant series" in by_key[2].error
    assert by_key[1].mape is not None and by_key[1].error is None


def _seasonal_series(n: int, seed: int = 0) -> pd.DataFrame:
    rng = np.random.default_rng(seed)
    t = np.arange(n)
    y = 200 + 0.8 * t + 30 * np.sin(2 * np.pi * t * 7 / 365.25) + rng.normal(0, 4, n)
    return pd.DataFrame({"week": pd.date_range("2019-01-07", periods=n, freq="7D"), "value": y})


def test_additive_recovers_trend_and_season():
    hist = _seasonal_series(160)
    out = fit_additive(hist, 4)
    t = np.arange(160, 164)
    truth = 200 + 0.8 * t + 30 * np.sin(2 * np.pi * t * 7 / 365.25)
    assert np.max(np.abs(out["yhat"].to_numpy() - truth)) < 15
    assert (out["yhat_lower"] <= out["yhat"]).all() and (out["yhat"] <= out["yhat_upper"]).all()


def test_sarima_tracks_a_seasonal_random_walk():
    hist = _seasonal_series(160, seed=1)
    out = fit_sarima(hist, 4)
    t = np.arange(160, 164)
    truth = 200 + 0.8 * t + 30 * np.sin(2 * np.pi * t * 7 / 365.25)
    assert np.max(np.abs(out["yhat"].to_numpy() - truth)) < 25
    widths = (out["yhat_upper"] - out["yhat_lower"]).to_numpy()
    assert np.all(np.diff(widths) >= -1e-9)


def test_interval_coverage_of_additive_model():
    hits = total = 0
    for seed in range(20):
        hist = _seasonal_series(170, seed=seed)
        out = fit_additive(hist.iloc[:166], 4)
        actual = hist["value"].to_numpy()[166:170]
        hits += int(np.sum((actual >= out["yhat_lower"]) & (actual <= out["yhat_upper"])))
        total += 4
    assert 0.6 <= hits / total <= 0.98


def _risk_input(spark, point, lower, upper, key=1):
    return spark.createDataFrame([(key, 1, point, lower, upper)],
                                 "category_id bigint, step int, yhat double, yhat_lower double, "
                                 "yhat_upper double")


def test_risk_known_answers(spark):
    cases = [(1881.9164, 1620.2644, 2145.7707, 556.875, 1.0, (1663, 1588, 1498), "CRITICAL (>50%)"),
             (309.1365, 211.1492, 407.1238, 110.625, 0.995301, (325, 297, 263), "CRITICAL (>50%)"),
             (72.0, 0.0, 260.6593, 300.0, 0.012457, (0, 0, 0), "LOW (<5%)")]
    for i, (p, lo, hi, stock, prob, qty, band) in enumerate(cases):
        fcst = _risk_input(spark, p, lo, hi, i)
        st = spark.createDataFrame([(i, stock)], "category_id bigint, current_stock double")
        row = inv.risk_table(fcst, st).collect()[0]
        assert row.stockout_prob_current == pytest.approx(prob, abs=1e-6)
        assert (row.order_qty_at_5pct_risk, row.order_qty_at_10pct_risk,
                row.order_qty_at_20pct_risk) == qty
        assert row.risk_band == band


def test_risk_edges(spark):
    no_stock = spark.createDataFrame([], "category_id bigint, current_stock double")
    at_point = _risk_input(spark, 100.0, 50.0, 150.0)
    st = spark.createDataFrame([(1, 100.0)], "category_id bigint, current_stock double")
    row = inv.risk_table(at_point, st).collect()[0]
    assert row.stockout_prob_current == pytest.approx(0.5) and row.risk_band == "HIGH (20-50%)"
    flat = inv.risk_table(_risk_input(spark, 10.0, 10.0, 10.0), no_stock).collect()[0]
    assert flat.current_stock_units == 0.0 and flat.stockout_prob_current == 1.0
    assert flat.order_qty_at_5pct_risk == 11.0  # ceil(10 + 1e-6 * 1.645)


def test_inventory_flags(spark):
    import datetime as dt
    fcst = spark.createDataFrame([(k, 1, dt.datetime(2022, 2, 7), 100.0, 80.0, 120.0)
                                  for k in range(4)],
                                 "category_id bigint, step int, week timestamp_ntz, yhat double, "
                                 "yhat_lower double, yhat_upper double")
    whole = bt.forecast_whole_units(fcst)
    stock = spark.createDataFrame([(0, 99.0), (1, 100.0), (2, 300.0), (3, 301.0)],
                                  "category_id bigint, current_stock double")
    flags = {r.category_id: r.flag for r in inv.inventory_health(whole, stock).collect()}
    assert flags == {0: "STOCK-OUT RISK", 1: "OK", 2: "OK", 3: "OVERSTOCK RISK"}
    cover = inv.days_of_cover(inv.inventory_health(whole, stock)).collect()
    assert cover[0].days_of_cover == pytest.approx(99 / (100 / 28))
    summary = inv.shortfall_summary(inv.inventory_health(whole, stock)).collect()[0]
    assert (summary.total_forecast, summary.total_stock) == (400, 800)


def test_latest_count_rules(spark):
    import datetime as dt
    rows = [(1, 7, dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 2), 5, "cycle_count"),
            (2, 7, dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 3), -2, "full_count"),
            (2, 7, dt.datetime(2022, 1, 1), dt.datetime(2022, 1, 3), -2, "full_count"),
            (3, 7, dt.datetime(2022, 3, 1), dt.datetime(2022, 3, 1), 9, "system_sync"),
            (4, 8, dt.datetime(2022, 1, 5), dt.datetime(2022, 1, 5), None, "cycle_count")]
    df = spark.createDataFrame(rows, "count_id bigint, category_id bigint, counted_at timestamp_ntz, "
                                     "recorded_at timestamp_ntz, units_on_hand bigint, "
                                     "count_source string")
    got = inv.latest_stock_counts(df).collect()
    assert [(r.category_id, r.units_on_hand, r.count_id) for r in got] == [(7, -2, 2)]


def test_normal_tail_matches_python(spark):
    from ordercast.functions.stats import normal_cdf
    xs = [-8.0, -1.5, 0.0, 0.3, 2.0, 6.0]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r.p for r in df.select(normal_cdf(F.col("x")).alias("p")).collect()]
    for x, p in zip(xs, got):
        assert p == pytest.approx(0.5 * math.erfc(-x / math.sqrt(2)), rel=1e-12, abs=1e-300)


def test_demand_distribution_sigma(spark):
    totals = spark.createDataFrame([(1, 100.0, 74.36, 125.64), (2, 5.0, 5.0, 5.0)],
                                   "category_id bigint, point double, lower double, upper double")
    got = {r.category_id: r for r in inv.demand_distribution(totals, 0.8).collect()}
    assert got[1].sigma == pytest.approx(20.0) and got[1].mean == 100.0
    assert got[2].sigma == 1e-6
    wide = inv.demand_distribution(totals, 0.9).collect()
    assert {r.category_id: r.sigma for r in wide}[1] == pytest.approx(51.28 / 2 / 1.645)


def test_fitted_models_on_short_series(spark):
    df = weekly(spark, {1: [5.0] * 6, 2: [float(i % 9) for i in range(40)], 3: [1.0]})
    sarima = {(r.category_id, r.step): r.yhat for r in fc.forecast(df, "sarima", 4).collect()}
    assert all(sarima[(k, s)] is not None for k in (1, 2) for s in range(1, 5))
    assert sarima[(3, 1)] is None  # one week cannot be differenced
    cv = bt.cross_validate(df, ("additive", "sarima"), 20, 4, 4, 2).collect()
    assert {(r.model, r.error) for r in cv} == {("additive", None), ("sarima", None)}
    split = bt.holdout_split(df, 8)
    won = {r.category_id: r.winner for r in bt.holdout_backtest(split, ("additive", "sarima"), 8)
           .collect()}
    assert set(won) == {2}


def test_forecaster_errors_are_reported(spark):
    broken = lambda history, horizon, **options: history["no_such_column"]
    rows = fc.forecast(weekly(spark, {1: [5.0] * 20}), broken, 2).collect()
    assert [(r.step, r.yhat) for r in rows] == [(1, None), (2, None)]
    assert all("no_such_column" in r.error for r in rows)


def test_sarima_band_holds_its_share_at_every_length():
    for n in (104, 114, 120, 160):
        rng, held = np.random.default_rng(n), []
        for _ in range(60):  # made-up seasonal random walks
            y = 300 + 40 * np.sin(np.arange(n + 4) * 2 * np.pi / 52) + np.cumsum(rng.normal(0, 6, n + 4))
            out = fit_sarima(pd.DataFrame({"week": range(n), "value": y[:n]}), 4, clip=False)
            held += list((y[n:] >= out.yhat_lower) & (y[n:] <= out.yhat_upper))
        assert 0.7 <= np.mean(held) <= 0.93


def task_number(history, horizon, interval_width=0.8, clip=True):
    """A forecaster that tells which task it runs in."""
    return pd.DataFrame({"step": range(1, horizon + 1), "yhat": float(TaskContext.get().partitionId()),
                         "yhat_lower": 0.0, "yhat_upper": 0.0})


def test_fits_of_regularised_series_are_spread_over_tasks(spark):
    series = fill_weekly_gaps(weekly(spark, {k: [1.0, 2.0, 3.0] for k in range(40)}))
    tasks = {r.yhat for r in fc.forecast(series, task_number, 1).collect()}
    assert len(tasks) >= 8


def test_series_fitted_together_match_single_fits_at_a_fraction_of_the_time():
    rng = np.random.default_rng(8)
    for n in (40, 130):  # without and with a season
        y = 100 + np.cumsum(rng.standard_normal((200, n)), axis=1)
        y[3, 5] = np.nan
        begin = time.perf_counter()
        alone = fit_sarima(pd.DataFrame({"week": range(n), "value": y[0]}), 4)["yhat"].to_numpy()
        middle = time.perf_counter()
        together = sarima_points(y, 4)
        assert time.perf_counter() - middle < 50 * (middle - begin)
        assert together[0] == pytest.approx(alone, rel=1e-9)
        assert np.isnan(together[3]).all() and np.isfinite(np.delete(together, 3, axis=0)).all()
