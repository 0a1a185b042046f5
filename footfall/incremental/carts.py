"""Incremental abandoned cart detection."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import DEFAULT_FUNNEL_STEPS, named
from footfall.functions.times import to_time_bucket
from footfall.incremental.state import get_day_partitions_between, get_affected_days
from footfall.schema import TIMESTAMP_TYPE, Table
from footfall.sources.store import Transaction

ORDER_WINDOW = timedelta(minutes=30)

ABANDONED_CARTS = Table(
    "abandoned_carts",
    {
        "event_id": "bigint",
        "user_id": "bigint",
        "ts": TIMESTAMP_TYPE,
        "device": "string",
    },
    key=("event_id",),
    time="ts",
)
_ORDER_TIMES = Table(
    "abandoned_carts_orders", {"user_id": "bigint", "ts": TIMESTAMP_TYPE}, time="ts"
)


def _find_abandoned_carts(
    carts: DataFrame, orders: DataFrame, order_window: timedelta
) -> DataFrame:
    """Return add-to-cart events with no order by the same user between ``ts`` and ``ts + order_window``, inclusive.

    With time buckets of that width, only the last order in the event's bucket and the first in the next bucket
    can matter. Each event therefore joins against at most two rows, however many orders its user has.
    """
    bucket = to_time_bucket("ts", order_window).alias("slot")
    last_in_bucket = F.struct("slot", F.max("ts").alias("ordered_at"))
    first_in_next_bucket = F.struct(
        (F.col("slot") - F.lit(order_window)).alias("slot"),
        F.min("ts").alias("ordered_at"),
    )
    candidate_orders = (
        orders.select("user_id", "ts", bucket)
        .groupBy("user_id", "slot")
        .agg(F.array(last_in_bucket, first_in_next_bucket).alias("ends"))
        .select("user_id", F.inline("ends"))
        .toDF("buyer", "cart_slot", "ordered_at")
    )
    in_window = F.col("ordered_at").between(
        F.col("ts"), F.col("ts") + F.lit(order_window)
    )
    join_condition = (
        (F.col("user_id") == F.col("buyer"))
        & (F.col("slot") == F.col("cart_slot"))
        & in_window
    )
    return (
        carts.select("*", bucket)
        .join(candidate_orders, join_condition, "left_anti")
        .select(*ABANDONED_CARTS.columns)
    )


def add_to_abandoned_carts(
    change: Transaction,
    events: DataFrame,
    orders: DataFrame,
    order_window: timedelta = ORDER_WINDOW,
) -> None:
    """Insert new add-to-cart events with no matching order into ``ABANDONED_CARTS``; delete rows new orders match."""
    date_ranges = get_affected_days(
        events.select("ts").union(orders.select("ts"))
    ).spans(margin_days=order_window.days + 1)
    new_orders = change.append(_ORDER_TIMES, orders)
    all_orders = change.before.read(_ORDER_TIMES, date_ranges).unionByName(new_orders)
    carts = events.where(named(DEFAULT_FUNNEL_STEPS.cart))
    ts = F.col("ts")
    affected_intervals = carts.select(ts.alias("since"), ts).union(
        new_orders.select(ts - F.lit(order_window), ts)
    )
    partitions = get_day_partitions_between(affected_intervals, F.col("since"), ts)
    existing = change.before.read_partitions(ABANDONED_CARTS, partitions)
    change.swap(
        ABANDONED_CARTS,
        _find_abandoned_carts(
            existing.union(carts.select(*existing.columns)), all_orders, order_window
        ),
        partitions,
    )
