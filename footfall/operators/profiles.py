"""User profiles: activity and order metrics in one wide row per user."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import sum_or_zero
from footfall.functions.times import to_day
from footfall.operators.conversion import session_counts
from footfall.operators.sessions import (
    SESSION_GAP,
    build_flagged_spans,
    merge_flagged_spans,
    user_timeline_window,
)
from footfall.schema import Tables


def mark_first_slot_of_day(slots: DataFrame) -> DataFrame:
    """Flag each user's first slot of the day as ``opens_day``.

    Slots never span midnight, so counting the flags gives active days without another shuffle.
    """
    day = to_day("session_start")
    return slots.withColumn(
        "opens_day", ~day.eqNullSafe(F.lag(day).over(user_timeline_window()))
    )


def _aggregate_user_activity(events: DataFrame, gap: timedelta) -> DataFrame:
    spans = mark_first_slot_of_day(build_flagged_spans(events, gap))
    return (
        merge_flagged_spans(spans, gap, F.count_if("opens_day").alias("days_opened"))
        .groupBy("user_id")
        .agg(
            F.sum("events_in_session").alias("events"),
            F.sum("days_opened").alias("active_days"),
            *session_counts(),
            F.max("session_end").alias("last_seen"),
        )
    )


def _get_most_used_devices(events: DataFrame) -> DataFrame:
    device_counts = (
        events.where(F.col("device").isNotNull()).groupBy("user_id", "device").count()
    )
    return device_counts.groupBy("user_id").agg(
        F.min_by("device", F.struct(-F.col("count"), "device")).alias("main_device")
    )


def _aggregate_user_orders(orders: DataFrame) -> DataFrame:
    return orders.groupBy("user_id").agg(
        F.count("*").alias("orders"),
        F.sum("amount").alias("revenue"),
        F.min("ts").alias("first_order"),
    )


def user_profiles(tables: Tables, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return activity, session counts, most used device and revenue for every user, including inactive users.

    Where there is no data, counts and revenue are 0 and other values are null. Ties between devices are broken
    by ascending byte order. Each input is aggregated to one row per user before the join.
    """
    return (
        tables.users.join(
            _aggregate_user_activity(tables.events, gap), "user_id", "left"
        )
        .join(_get_most_used_devices(tables.events), "user_id", "left")
        .join(_aggregate_user_orders(tables.orders), "user_id", "left")
        .select(
            "user_id",
            "acquisition_channel",
            *(
                F.zeroifnull(name).alias(name)
                for name in ("events", "active_days", "sessions", "converted_sessions")
            ),
            "last_seen",
            "main_device",
            F.zeroifnull("orders").alias("orders"),
            sum_or_zero("revenue").alias("revenue"),
            F.datediff(to_day("first_order"), to_day("created_at")).alias(
                "days_to_first_order"
            ),
        )
    )


def user_totals(tables: Tables) -> DataFrame:
    """Return each user's event count, order count and revenue, without sessionizing events."""
    return (
        tables.users.join(tables.events.groupBy("user_id").count(), "user_id", "left")
        .join(_aggregate_user_orders(tables.orders), "user_id", "left")
        .select(
            "user_id",
            "acquisition_channel",
            F.zeroifnull("count").alias("events"),
            F.zeroifnull("orders").alias("orders"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
