"""Hand-made cases for the raw feed, staging, marts and the business analyses."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from ordercast.operators import analyses, reports
from ordercast.operators import warehouse as wh
from ordercast.sources.feed import read_raw_csv, write_raw_csv
from tests.rows import feed


def test_order_dates_parse_strictly(spark):
    raw = feed(spark, [{"order_item_id": i, "order_date": d} for i, d in enumerate(
        ["1/1/2018 0:00", "01/31/2018 22:56", "2/30/2018 1:00", "junk", None, "2018-01-02 10:00",
         "", "1/1/2018 1:00\n", "1/1/2018 24:00", "1/1/18 1:00"])])
    got = {r.order_item_id: r.order_ts for r in wh.stg_orders(raw).collect()}
    assert got == {0: dt.datetime(2018, 1, 1, 0, 0), 1: dt.datetime(2018, 1, 31, 22, 56)}


def test_wall_clock_kept_in_any_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        raw = feed(spark, [{"order_date": "3/10/2019 2:30"}])
        row = wh.stg_orders(raw).collect()[0]
        assert row.order_ts == dt.datetime(2019, 3, 10, 2, 30)
        assert row.order_week == dt.datetime(2019, 3, 4, 0, 0)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


def test_flags_are_not_complements(spark):
    raw = feed(spark, [
        {"order_item_id": 1, "delivery_status": "Shipping canceled",
         "days_for_shipping_real": 5, "days_for_shipment_scheduled": 2},
        {"order_item_id": 2, "delivery_status": None, "days_for_shipping_real": None,
         "days_for_shipment_scheduled": None},
        {"order_item_id": 3, "delivery_status": "late delivery"},
    ])
    rows = {r.order_item_id: (r.is_late_flag, r.is_on_time_flag)
            for r in wh.stg_orders(raw).collect()}
    assert rows == {1: (0, 0), 2: (0, 0), 3: (0, 1)}


def test_price_bands_and_highest_price_wins(spark):
    raw = feed(spark, [{"product_card_id": i, "product_price": p}
                       for i, p in enumerate([49.99, 50.0, 199.99, 200.0, None])]
               + [{"product_card_id": 9, "product_price": 20.0},
                  {"product_card_id": 9, "product_price": 120.0}])
    dim = {r.product_id: (r.list_price, r.price_band)
           for r in wh.dim_product(wh.stg_products(raw)).collect()}
    assert [dim[i][1] for i in range(5)] == ["Low", "Mid", "Mid", "High", "High"]
    assert dim[9] == (120.0, "Mid")


def test_customer_kept_without_valid_order(spark):
    raw = feed(spark, [
        {"customer_id": 7, "order_customer_id": 7, "customer_city": "A", "order_date": "junk"},
        {"customer_id": 8, "order_customer_id": 8, "customer_city": "B"},
        {"customer_id": 8, "order_customer_id": 8, "customer_city": "C",
         "order_date": "5/20/2020 10:00"},
    ])
    stg = wh.stg_orders(raw)
    dim = {r.customer_id: r for r in wh.dim_customer(wh.stg_customers(raw), stg).collect()}
    assert dim[7].first_order_date is None and dim[7].cohort_quarter is None
    assert dim[8].first_order_date == dt.date(2020, 1, 1)
    assert dim[8].cohort_quarter == dt.date(2020, 1, 1)
    assert dim[8].customer_city == "B"


def test_scorecard_threshold(spark):
    rows = ([{"order_item_id": i, "order_region": "R49"} for i in range(49)]
            + [{"order_item_id": 100 + i, "order_region": "R50"} for i in range(50)])
    fct = wh.fct_orders(wh.stg_orders(feed(spark, rows)))
    got = [r.region for r in wh.agg_shipping_scorecard(fct, 50).collect()]
    assert got == ["R50"]


def test_trend_steps_over_missing_week(spark):
    dates = ["1/6/2020 1:00", "1/13/2020 1:00", "1/27/2020 1:00"]
    fct = wh.fct_orders(wh.stg_orders(feed(spark, [
        {"order_item_id": i, "order_date": d,
         "days_for_shipping_real": 2 if i != 2 else 9} for i, d in enumerate(dates)])))
    rows = analyses.on_time_trend(fct).orderBy("order_week").collect()
    assert [r.pct_on_time for r in rows] == [100.0, 100.0, 0.0]
    assert rows[2].wow_delta == -100.0
    assert rows[0].wow_delta is None
    assert rows[2].pct_on_time_4w_ma == 66.67


def test_growth_null_on_zero_base_and_rank_gaps(spark):
    rows = [
        {"order_item_id": 1, "product_card_id": 1, "category_name": "A", "order_item_total": 100.0,
         "order_date": "3/1/2021 1:00"},
        {"order_item_id": 2, "product_card_id": 2, "category_name": "B", "order_item_total": 100.0,
         "order_date": "3/1/2020 1:00"},
        {"order_item_id": 3, "product_card_id": 3, "category_name": "C", "order_item_total": 50.0,
         "order_date": "3/1/2020 1:00"},
    ]
    raw = feed(spark, rows)
    fct, dim = wh.fct_orders(wh.stg_orders(raw)), wh.dim_product(wh.stg_products(raw))
    got = {r.category_name: r for r in analyses.top_categories(fct, dim, (2020, 2021)).collect()}
    assert got["A"].yoy_growth_pct is None
    assert got["A"].revenue_rank == 1 and got["B"].revenue_rank == 1 and got["C"].revenue_rank == 3
    assert got["B"].yoy_growth_pct == -100.0
    assert got["C"].pct_of_total_revenue == 20.0


def test_priority_flag_uses_unrounded_late_rate(spark):
    # 5004 late of 10000 lines is 50.04%: shown as 50.0 and still above 50.
    lines = [{"order_item_id": i, "order_id": i, "order_region": "Big",
              "delivery_status": "Late delivery" if i < 5004 else "Shipping on time"}
             for i in range(10000)]
    fct = wh.fct_orders(wh.stg_orders(feed(spark, lines)))
    row = analyses.regional_performance(fct).collect()[0]
    assert row.pct_late == 50.0
    assert row.flag == analyses.PRIORITY_FLAG


def test_cohort_offsets(spark):
    rows = [{"order_item_id": 1, "order_customer_id": 5, "order_date": "3/31/2020 23:00"},
            {"order_item_id": 2, "order_customer_id": 5, "order_date": "4/1/2020 1:00"},
            {"order_item_id": 3, "order_customer_id": 5, "order_date": "1/15/2022 1:00"}]
    fct = wh.fct_orders(wh.stg_orders(feed(spark, rows)))
    got = [(r.quarter_offset, r.retention_pct) for r in analyses.cohort_retention(fct).collect()]
    assert got == [(0, 100.0), (1, 100.0)]


def test_slice_orders_category_filter_keeps_repeats(spark):
    rows = [{"order_item_id": 1, "product_card_id": 1, "category_name": "A"},
            {"order_item_id": 1, "product_card_id": 1, "category_name": "A"},
            {"order_item_id": 2, "product_card_id": 2, "category_name": "B"},
            {"order_item_id": 3, "product_card_id": 3, "category_name": "A", "order_region": None}]
    raw = feed(spark, rows)
    fct, dim = wh.fct_orders(wh.stg_orders(raw)), wh.dim_product(wh.stg_products(raw))
    assert reports.slice_orders(fct, dim, categories=["A"]).count() == 3
    assert reports.slice_orders(fct, dim, categories=["A"], regions=["North"]).count() == 2


def test_latin1_csv_round_trip(spark, tmp_path):
    # Made-up names with an accent, a comma and doubled quotes, as the extract carries them.
    raw = feed(spark, [{"order_item_id": 1, "customer_fname": 'Zoë, "the" Great',
                        "product_description": "a\nb", "order_item_total": 12.5}])
    path = str(tmp_path / "extract")
    write_raw_csv(raw, path)
    data = b"".join(open(os.path.join(path, f), "rb").read() for f in sorted(os.listdir(path))
                    if f.endswith(".csv"))
    assert "Zoë".encode("latin-1") in data
    back = read_raw_csv(spark, path, ingested_at="2020-01-02 00:00:00").collect()[0]
    assert back.customer_fname == 'Zoë, "the" Great'
    assert back.product_description == "a\nb"
    assert back.order_item_total == 12.5


def test_unparsable_number_becomes_null(spark, tmp_path):
    path = tmp_path / "bad.csv"
    header = ",".join(f"c{i}" for i in range(53))
    fields = [""] * 53
    fields[1] = "three"          # days_for_shipping_real
    fields[33] = "42"            # order_item_id
    path.write_text(header + "\n" + ",".join(fields) + "\n", encoding="latin-1")
    row = read_raw_csv(spark, str(path), ingested_at="2020-01-01 00:00:00").collect()[0]
    assert row.days_for_shipping_real is None and row.order_item_id == 42


def test_dim_date_calendar(spark):
    cal = wh.dim_date(spark, start="2018-12-31", days=14).orderBy("date_day").collect()
    assert len(cal) == 14
    first, sunday = cal[0], cal[6]
    assert (first.day_of_week_num, first.day_of_week_name, first.week_of_year) == (1, "Mon", 1)
    assert (sunday.day_of_week_num, sunday.day_of_week_name, sunday.is_weekend) == (0, "Sun", 1)
    assert first.week_start == dt.date(2018, 12, 31) and first.year_month == "2018-12"
