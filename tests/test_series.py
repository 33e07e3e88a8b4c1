"""Demand-series regularisation and diagnostics on hand-made series."""

from __future__ import annotations

import datetime as dt
import math

import pytest

from ordercast.operators import series as ser
from ordercast.sources.weekly_export import typed_weekly_demand
from tests.rows import weekly


def test_export_rows_are_typed(spark):
    rows = [("2020-01-06", 1, 10, 5, "12", 1.0, 2.0, 0.1, 0.1),
            ("2020-01-13 00:00:00.000", 1, 10, 5, "12.0", 1.0, None, 0.1, 0.1),
            ("2020-01-20", 1, 10, 5, "n/a", 1.0, 2.0, 0.1, 0.1),
            ("2020-01-27", 1, 10, 5, "NaN", 1.0, 2.0, 0.1, 0.1),
            ("2020-02-03", 1, 10, 5, "#VALUE!", 1.0, 2.0, 0.1, 0.1),
            ("2020-02-10", None, 10, 5, "3", 1.0, 2.0, 0.1, 0.1)]
    df = spark.createDataFrame(rows, "ORDER_WEEK string, Category_Id bigint, order_count bigint, "
                                     "unique_orders bigint, total_quantity string, "
                                     "total_gross_sales double, total_net_sales double, "
                                     "total_profit double, avg_profit_ratio double")
    got = typed_weekly_demand(df).orderBy("order_week").collect()
    assert [r.units_sold for r in got] == [12.0, 12.0, 0.0, 0.0, 0.0]
    assert got[1].order_week == dt.datetime(2020, 1, 13) and got[1].net_sales is None
    assert got[0].orders == 10


def test_fill_each_series_on_its_own_grid(spark):
    base = weekly(spark, {1: [1, 2, 3]})
    gap = base.where("order_week != timestamp_ntz'2020-01-13 00:00:00'")
    wednesday = weekly(spark, {2: [5, 6]}, start="2020-01-08")
    off_grid = weekly(spark, {1: [9]}, start="2020-01-09")
    dup = weekly(spark, {1: [4]})
    filled = ser.fill_weekly_gaps(gap.unionByName(wednesday).unionByName(off_grid)
                                  .unionByName(dup))
    rows = {(r.category_id, r.order_week): r.units_sold for r in filled.collect()}
    assert rows == {(1, dt.datetime(2020, 1, 6)): 5.0, (1, dt.datetime(2020, 1, 13)): 0.0,
                    (1, dt.datetime(2020, 1, 20)): 3.0, (2, dt.datetime(2020, 1, 8)): 5.0,
                    (2, dt.datetime(2020, 1, 15)): 6.0}
    again = ser.fill_weekly_gaps(filled)
    assert sorted(again.collect()) == sorted(filled.collect())


def test_stats_and_quartiles(spark):
    prof = ser.series_profile(weekly(spark, {1: [1, 2, 4, 10]})).collect()[0]
    assert prof.median == 3.0
    assert prof.std == pytest.approx(4.031129, abs=1e-6)
    assert prof.iqr_outliers == 0  # fences are 1.75 - 5.625 and 5.5 + 5.625
    assert prof.first_half_mean is None


def test_halves_need_twenty_points(spark):
    short = ser.structural_break(weekly(spark, {1: list(range(19))})).collect()[0]
    assert short.p_value is None and short.shift_pct is None
    long = ser.structural_break(weekly(spark, {1: [1.0] * 10 + [3.0] * 11})).collect()[0]
    assert long.first_half_mean == 1.0 and long.second_half_mean == 3.0
    assert long.shift_pct == 200.0 and long.p_value == 0.0


def test_welch_p_value(spark):
    a = [1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11]
    b = [3, 5, 7, 9, 11, 13, 15, 17, 19, 21, 23]
    got = ser.structural_break(weekly(spark, {1: a[:10] + b[:11]})).collect()[0]
    # Welch test of the two halves, computed independently below.
    x, y = a[:10], b[:11]
    mx, my = sum(x) / len(x), sum(y) / len(y)
    vx = sum((v - mx) ** 2 for v in x) / (len(x) - 1)
    vy = sum((v - my) ** 2 for v in y) / (len(y) - 1)
    se2 = vx / len(x) + vy / len(y)
    t = (my - mx) / math.sqrt(se2)
    df = se2 ** 2 / ((vx / len(x)) ** 2 / (len(x) - 1) + (vy / len(y)) ** 2 / (len(y) - 1))
    p = _student_two_sided(t, df)
    assert got.p_value == pytest.approx(p, rel=1e-6)


def _student_two_sided(t: float, df: float) -> float:
    """P(|T| > t) by numeric integration of the Student density (independent check)."""
    c = math.gamma((df + 1) / 2) / (math.sqrt(df * math.pi) * math.gamma(df / 2))
    f = lambda u: c * (1 + u * u / df) ** (-(df + 1) / 2)
    n, hi = 200000, abs(t) + 200.0
    h = (hi - abs(t)) / n
    s = f(abs(t)) + f(hi) + sum((4 if i % 2 else 2) * f(abs(t) + i * h) for i in range(1, n))
    return 2 * s * h / 3


def test_diagnosis_labels(spark):
    d = {r.category_id: r.diagnoses for r in
         ser.diagnose(weekly(spark, {1: [0.0] * 30, 2: [100.0] * 30})).collect()}
    assert d[1] == "SMALL_BASELINE,HIGH_VOLATILITY,INTERMITTENT_DEMAND"
    assert d[2] == "BENIGN"


def test_cv_single_value_is_null(spark):
    cv = ser.coefficient_of_variation(weekly(spark, {1: [5.0], 2: [0.0, 0.0]})).collect()
    got = {r.category_id: r.cv for r in cv}
    assert got[1] is None and got[2] == float("inf")


def test_top_series_keeps_whole_series(spark):
    df = weekly(spark, {1: [1, 1], 2: [5, 5], 3: [3, 3]})
    assert sorted({r.category_id for r in ser.top_series(df, k=2).collect()}) == [2, 3]


def test_weekly_csv_and_table_preference(spark, tmp_path):
    from ordercast.sources.weekly_export import load_weekly_demand
    rows = [("2020-01-06", 5, 3, 2, "7", 1.0, 9.5, 0.1, 0.1)]
    cols = ("Order_Week string, CATEGORY_ID bigint, Order_Count bigint, unique_orders bigint, "
            "Total_Quantity string, total_gross_sales double, Total_Net_Sales double, "
            "total_profit double, avg_profit_ratio double")
    path = str(tmp_path / "weekly_csv")
    spark.createDataFrame(rows, cols).write.option("header", True).csv(path)
    from_csv = load_weekly_demand(spark, path, table="no_such_weekly_table", fmt="csv").collect()
    assert [(r.category_id, r.units_sold, r.orders, r.net_sales) for r in from_csv] == [
        (5, 7.0, 3, 9.5)]
    table_rows = [("2020-01-13", 6, 4, 2, "8", 1.0, 2.5, 0.1, 0.1)]
    spark.createDataFrame(table_rows, cols).createOrReplaceTempView("weekly_export_test_view")
    try:
        from_table = load_weekly_demand(spark, path, table="weekly_export_test_view",
                                        fmt="csv").collect()
    finally:
        spark.catalog.dropTempView("weekly_export_test_view")
    assert [(r.category_id, r.units_sold) for r in from_table] == [(6, 8.0)]


def test_existing_orders_column_is_not_replaced(spark):
    df = spark.createDataFrame([("2020-01-06", 1, 99, 5, "3", 1.0)],
                               "order_week string, category_id bigint, order_count bigint, "
                               "orders bigint, total_quantity string, total_net_sales double")
    row = typed_weekly_demand(df).collect()[0]
    assert row.orders == 5
