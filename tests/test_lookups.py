"""As-of lookups over series with gaps, and exact id counts from bitmaps."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ordercast.operators.distinct import count_ids, with_id_counts
from ordercast.operators.forecasting import forecast_seasonal_naive
from ordercast.operators.series import latest_as_of
from ordercast.plans.models import Warehouse

DAY = dt.datetime(2020, 1, 6)


def days(n):
    return DAY + dt.timedelta(days=n)


def test_lookup_over_missing_weeks(spark):
    seen = spark.createDataFrame(
        [(1, days(0), 10.0), (1, days(7), None), (1, days(28), 40.0), (2, days(14), 5.0), (None, days(0), 7.0)],
        "category_id bigint, order_week timestamp_ntz, units_sold double")
    asked = spark.createDataFrame(
        [(1, days(-1), "a"), (1, days(0), "b"), (1, days(27), "c"), (1, days(27), "c2"), (1, days(90), "d"),
         (2, days(20), "e"), (3, days(20), "f"), (1, None, "g")],
        "category_id bigint, asked_at timestamp_ntz, name string")
    look = lambda **kw: {r["name"]: (r["units_sold"], r["observed_at"]) for r in
                         latest_as_of(asked, seen, "asked_at", "order_week", "units_sold", **kw).collect()}
    none = (None, None)
    assert look() == {"a": none, "b": (10.0, days(0)), "c": (10.0, days(0)), "c2": (10.0, days(0)),
                      "d": (40.0, days(28)), "e": (5.0, days(14)), "f": none, "g": none}
    assert look(within_days=20) == {"a": none, "b": (10.0, days(0)), "c": none, "c2": none, "d": none,
                                    "e": (5.0, days(14)), "f": none, "g": none}


def test_seasonal_naive_forecast_of_a_series_with_missing_weeks(spark):
    weeks = [0, 1, 3, 4, 52, 55]  # week 2 and most of the year are missing
    rows = [(1, days(7 * w), float(w)) for w in weeks]
    series = spark.createDataFrame(rows, "category_id bigint, order_week timestamp_ntz, units_sold double")
    found = {r["step"]: r["yhat"] for r in forecast_seasonal_naive(series).collect()}
    assert found == {1: 4.0, 2: 4.0, 3: 4.0, 4: 4.0}  # targets 56 to 59 look back to weeks 4 to 7
    found = {r["step"]: r["yhat"] for r in forecast_seasonal_naive(series.where("units_sold < 55")).collect()}
    assert found == {1: 1.0, 2: 1.0, 3: 3.0, 4: 4.0}


def test_id_counts_equal_count_distinct(spark, sf001):
    rng = random.Random(4)
    ids = [0, -1, 1, 32768, 32769, -32768, 10 ** 15, None] + [rng.randrange(70_000) for _ in range(500)]
    rows = spark.createDataFrame([(rng.choice("ab") if i % 9 else None, x) for i, x in enumerate(ids * 2)],
                                 "grp string, id bigint")
    want = {r["grp"]: r["n"] for r in rows.groupBy("grp").agg(F.count_distinct("id").alias("n")).collect()}
    assert {r["grp"]: r["n"] for r in count_ids(rows, ["grp"], "id", "n").collect()} == want
    fact = Warehouse.from_folder(spark, sf001).fct_orders
    keys = ["region", "market"]
    groups = with_id_counts(fact.groupBy(*keys).count(), fact, keys, {"customer_id": "c", "order_id": "o"})
    want = fact.groupBy(*keys).agg(F.count(F.lit(1)), F.count_distinct("customer_id"), F.count_distinct("order_id"))
    assert sorted(map(str, groups.collect())) == sorted(
        map(str, want.toDF(*groups.columns).collect()))
    assert "Expand" not in groups._jdf.queryExecution().executedPlan().toString()
