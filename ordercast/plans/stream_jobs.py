"""Jobs that read a folder's order feed as a stream."""

from __future__ import annotations

from ordercast.session import work_folder
from ordercast.streaming import fact_stream


def _feed_files(root: str) -> str:
    """The feed as a stream source: a pattern, which may match one file or a folder of them."""
    return f"{root.rstrip('/')}/order_item_feed.parque[t]"


def stream_fact_upsert(spark, root):
    """The order-item fact, kept current from the feed's files as they land."""
    work = work_folder(spark, "stream_fact")
    return fact_stream.stream_fact_upsert(spark, _feed_files(root), f"{work}/fact", f"{work}/checkpoint")


def stream_weekly_orders(spark, root):
    """The weekly category aggregate, revised from the feed's files as they land."""
    work = work_folder(spark, "stream_weekly")
    return fact_stream.stream_weekly_orders(spark, _feed_files(root), work, f"{work}/checkpoint")
