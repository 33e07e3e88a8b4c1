"""The streamed fact and weekly aggregate: newest version wins, restarts resume cleanly."""

from __future__ import annotations

import datetime as dt

import pytest

from ordercast.operators import warehouse as wh
from ordercast.operators import incremental
from ordercast.operators.incremental import incremental_fact
from ordercast.session import work_folder
from ordercast.streaming import fact_stream
from ordercast.streaming.fact_stream import stream_fact_upsert, stream_weekly_orders
from tests.rows import feed


def _land(spark, rows, landing: str, name: str) -> None:
    """Add one file of made-up feed rows to the landing folder (``name`` labels the batch)."""
    feed(spark, rows).coalesce(1).write.mode("append").parquet(landing)


def test_stream_keeps_newest_version_across_batches_and_restarts(spark):
    landing = work_folder(spark, "t-landing")
    work = work_folder(spark, "t-stream")
    t = dt.datetime
    # Batch 1: line 1 and 2 land; line 3 lands with an unparsable date.
    _land(spark, [
        {"order_item_id": 1, "order_item_total": 10.0, "ingested_at": t(2021, 1, 5)},
        {"order_item_id": 2, "order_item_total": 20.0, "ingested_at": t(2021, 1, 5)},
        {"order_item_id": 3, "order_date": "junk", "ingested_at": t(2021, 1, 9)},
    ], landing, "b1")
    first = stream_fact_upsert(spark, landing, f"{work}/fact", f"{work}/ckpt")
    assert sorted(r.order_item_id for r in first.collect()) == [1, 2]
    # Batch 2 arrives later: a restatement of line 1, an *older* version of line 2,
    # and an older, valid version of line 3 that must not bring it back.
    _land(spark, [
        {"order_item_id": 1, "order_item_total": 11.0, "ingested_at": t(2021, 2, 1)},
        {"order_item_id": 2, "order_item_total": 19.0, "ingested_at": t(2021, 1, 1)},
        {"order_item_id": 3, "ingested_at": t(2021, 1, 2)},
    ], landing, "b2")
    second = stream_fact_upsert(spark, landing, f"{work}/fact", f"{work}/ckpt")
    got = {r.order_item_id: r.net_sales for r in second.collect()}
    assert got == {1: 11.0, 2: 20.0}
    # A restart with nothing new changes nothing and repeats nothing.
    third = stream_fact_upsert(spark, landing, f"{work}/fact", f"{work}/ckpt")
    assert sorted(third.collect()) == sorted(second.collect())


def test_streamed_weekly_aggregate_equals_batch_definition(spark, sf0001):
    from ordercast.sources.feed import read_feed
    from pyspark.sql import functions as F
    landing = work_folder(spark, "t-landing")
    all_rows = read_feed(spark, sf0001)
    all_rows.repartitionByRange(3, F.col("ingested_at")).write.parquet(f"{landing}/feed")
    work = work_folder(spark, "t-weekly")
    got = stream_weekly_orders(spark, f"{landing}/feed", work, f"{work}/ckpt")
    fact = incremental_fact(spark, all_rows, work_folder(spark, "t") + "/f",
                            "2020-01-01 00:00:00").drop("ingested_at")
    want = wh.agg_weekly_orders(fact, wh.dim_product(wh.stg_products(all_rows)))
    cols = want.columns
    assert got.select(cols).exceptAll(want).count() == 0
    assert want.exceptAll(got.select(cols)).count() == 0


def test_a_batch_cut_short_is_repeated_from_the_state_before_it(spark, monkeypatch):
    landing, work = work_folder(spark, "t-landing"), work_folder(spark, "t-weekly")
    t = dt.datetime
    line = {"order_item_id": 1, "order_item_quantity": 5, "order_date": "1/6/2020 0:00"}
    _land(spark, [{**line, "ingested_at": t(2021, 1, 5)},
                  {**line, "order_item_id": 2, "ingested_at": t(2021, 1, 5)}], landing, "b1")

    def weeks():
        rows = stream_weekly_orders(spark, landing, work, f"{work}/ckpt").collect()
        return {str(r.order_week)[:10]: r.units_sold for r in rows}

    assert weeks() == {"2020-01-06": 10}
    # Line 1 moves to another week; the run stops before and after each write in turn.
    _land(spark, [{**line, "order_date": "1/13/2020 0:00", "ingested_at": t(2021, 2, 1)}], landing, "b2")

    def stopped(*_):
        raise OSError("stopped for the test")

    append, products = incremental.append_versions, wh.stg_products
    for name, broken in (("append_versions", stopped),
                         ("append_versions", lambda *a: (append(*a), stopped()))):
        monkeypatch.setattr(fact_stream, name, broken)
        with pytest.raises(Exception, match="stopped for the test"):
            weeks()
        monkeypatch.setattr(fact_stream, name, append)
    monkeypatch.setattr(wh, "stg_products", stopped)
    with pytest.raises(Exception, match="stopped for the test"):
        weeks()
    monkeypatch.setattr(wh, "stg_products", products)
    assert weeks() == {"2020-01-06": 5, "2020-01-13": 5}
    assert weeks() == {"2020-01-06": 5, "2020-01-13": 5}
