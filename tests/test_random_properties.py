"""Randomised checks: metrics against NumPy, gap filling against a direct construction."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ordercast.operators import backtest as bt
from ordercast.operators import series as ser

SETTINGS = settings(max_examples=8, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

pairs = st.lists(st.tuples(st.integers(0, 50).map(float), st.integers(0, 50).map(float)),
                 min_size=1, max_size=12)


@SETTINGS
@given(rows=pairs)
def test_metrics_match_numpy(spark, rows):
    a = np.array([r[0] for r in rows])
    f = np.array([r[1] for r in rows])
    df = spark.createDataFrame(rows, "a double, f double")
    got = df.agg(bt.mape(F.col("a"), F.col("f")).alias("mape"),
                 bt.smape(F.col("a"), F.col("f")).alias("smape"),
                 bt.mae(F.col("a"), F.col("f")).alias("mae"),
                 bt.rmse(F.col("a"), F.col("f")).alias("rmse")).collect()[0]
    nz = a != 0
    want_mape = np.mean(np.abs((a[nz] - f[nz]) / a[nz])) * 100 if nz.any() else None
    den = (np.abs(a) + np.abs(f)) / 2
    ok = den != 0
    want_smape = np.mean(np.abs(a[ok] - f[ok]) / den[ok]) * 100 if ok.any() else None
    assert got.mape == (None if want_mape is None else pytest.approx(want_mape))
    assert got.smape == (None if want_smape is None else pytest.approx(want_smape))
    assert got.mae == pytest.approx(np.mean(np.abs(a - f)))
    assert got.rmse == pytest.approx(np.sqrt(np.mean((a - f) ** 2)))


weeks = st.lists(st.tuples(st.integers(0, 30), st.integers(0, 9).map(float)),
                 min_size=1, max_size=20)


@SETTINGS
@given(rows=weeks)
def test_gap_filling_matches_direct_grid(spark, rows):
    start = dt.datetime(2021, 1, 4)
    data = [(start + dt.timedelta(days=7 * w), 1, v, 1, v) for w, v in rows]
    df = spark.createDataFrame(data, "order_week timestamp_ntz, category_id bigint, "
                                     "units_sold double, orders bigint, net_sales double")
    got = {r.order_week: r.units_sold for r in ser.fill_weekly_gaps(df).collect()}
    first, last = min(w for w, _ in rows), max(w for w, _ in rows)
    want = {start + dt.timedelta(days=7 * w): 0.0 for w in range(first, last + 1)}
    for w, v in rows:
        want[start + dt.timedelta(days=7 * w)] += v
    assert got == want
