"""Structured Streaming jobs. Each takes streaming DataFrames from any source and starts a query.

None of the jobs sets a watermark. Device clock skew puts event times days behind or weeks ahead, so one future-dated
event would advance the watermark and drop the late ones. State is stored in the ``footfall.incremental`` tables.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from footfall.functions.events import DEFAULT_FUNNEL_STEPS, named
from footfall.incremental.carts import add_to_abandoned_carts
from footfall.incremental.cohorts import add_to_retention
from footfall.incremental.daily import (
    add_to_channel_revenue,
    add_to_daily_funnel,
    add_to_daily_kpis,
)
from footfall.incremental.ingest import ingest_events
from footfall.incremental.monitors import add_to_duplicate_events, add_to_feed_quality
from footfall.incremental.sessions import add_to_live_sessions
from footfall.streaming.sink import Sink


def stream_event_ingest(
    sink: Sink, offered: DataFrame, users: DataFrame
) -> StreamingQuery:
    """Append new events to the sink's ``events`` table, keeping the first valid record for each event id.

    Rows with a missing required value or no match in the static ``users`` lookup go to ``quarantined_events``.
    The stream must deliver rows in arrival order.
    """
    return sink.start("event_ingest", partial(ingest_events, users=users), offered)


def stream_daily_kpis(
    sink: Sink, events: DataFrame, orders: DataFrame
) -> StreamingQuery:
    """Incrementally update ``daily_kpis``: active users, orders and revenue per day."""
    return sink.start(
        "daily_kpis",
        add_to_daily_kpis,
        events.select("user_id", "ts"),
        orders.select("ts", "amount"),
    )


def stream_daily_funnel(sink: Sink, events: DataFrame) -> StreamingQuery:
    """Incrementally update ``daily_funnel``: users who view, add to cart and purchase on each day."""
    return sink.start(
        "daily_funnel",
        add_to_daily_funnel,
        events.select("user_id", "ts", "event_name"),
    )


def stream_channel_revenue(
    sink: Sink, orders: DataFrame, users: DataFrame
) -> StreamingQuery:
    """Incrementally update ``channel_revenue``: sales per day and channel. ``users`` is a static lookup."""
    update_fn = partial(add_to_channel_revenue, users=users)
    return sink.start(
        "channel_revenue", update_fn, orders.select("user_id", "ts", "amount")
    )


def stream_retention(sink: Sink, users: DataFrame, events: DataFrame) -> StreamingQuery:
    """Incrementally update ``retention`` from signups and events, which may arrive in either order."""
    signups = users.select("user_id", "created_at")
    activity = events.select("user_id", "ts")
    return sink.start("retention", add_to_retention, signups, activity)


def stream_sessions(sink: Sink, events: DataFrame) -> StreamingQuery:
    """Incrementally update ``live_sessions``, including open sessions, and merge those bridged by a late event."""
    return sink.start(
        "sessions", add_to_live_sessions, events.select("user_id", "ts", "event_name")
    )


def stream_abandoned_carts(
    sink: Sink, events: DataFrame, orders: DataFrame
) -> StreamingQuery:
    """Incrementally update ``abandoned_carts``: cart adds not yet matched to an order in the next 30 minutes."""
    cart_adds = events.where(named(DEFAULT_FUNNEL_STEPS.cart)).drop("page")
    return sink.start(
        "abandoned_carts",
        add_to_abandoned_carts,
        cart_adds,
        orders.select("user_id", "ts"),
    )


def stream_duplicate_events(sink: Sink, events: DataFrame) -> StreamingQuery:
    """Incrementally update ``duplicate_events``: events that were resent under a new id."""
    return sink.start(
        "duplicate_events", add_to_duplicate_events, events.drop("device", "page")
    )


def stream_feed_quality(sink: Sink, lines: DataFrame) -> StreamingQuery:
    """Incrementally update ``feed_quality``: invalid, late and future-dated raw log lines per hour received."""
    return sink.start("feed_quality", add_to_feed_quality, lines)
