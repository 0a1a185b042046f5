"""Conversion funnels from product view to cart add to purchase.

Except in ``ordered_funnel``, the steps are independent: a purchase counts without a cart add, so a rate can
exceed 1.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import (
    DEFAULT_FUNNEL_STEPS,
    FunnelSteps,
    has_event,
    named,
)
from footfall.functions.numbers import rate
from footfall.functions.times import to_day
from footfall.operators.sessions import (
    SESSION_GAP,
    SESSION_KEY,
    SLOT_KEY,
    merge_spans,
    assign_session_ids,
    session_slot,
    build_slot_spans,
)

STEP_COUNT_COLUMNS = ("users_viewed", "users_added", "users_purchased")


def flag_funnel_steps(
    events: DataFrame, *keys: Column | str, steps: FunnelSteps = DEFAULT_FUNNEL_STEPS
) -> DataFrame:
    """Return one row per user and key with a 0/1 flag for each step, named after ``STEP_COUNT_COLUMNS``."""
    flags = (
        has_event(step).alias(name)
        for step, name in zip(steps, STEP_COUNT_COLUMNS, strict=True)
    )
    return events.groupBy("user_id", *keys).agg(*flags)


def _step_conversion_rates(
    view_col: str, cart_col: str, purchase_col: str
) -> dict[str, Column]:
    return {
        "view_to_cart": rate(cart_col, view_col),
        "cart_to_purchase": rate(purchase_col, cart_col),
    }


def aggregate_step_counts(counts: DataFrame, *keys: str) -> DataFrame:
    """Sum the step counts per key and add step-to-step conversion rates."""
    totals = counts.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in STEP_COUNT_COLUMNS)
    )
    return totals.withColumns(_step_conversion_rates(*STEP_COUNT_COLUMNS))


def user_funnel(
    events: DataFrame, steps: FunnelSteps = DEFAULT_FUNNEL_STEPS
) -> DataFrame:
    """Return a single row counting the users who ever completed each step, or all nulls if there are no events."""
    return aggregate_step_counts(flag_funnel_steps(events, steps=steps))


def daily_funnel(
    events: DataFrame, steps: FunnelSteps = DEFAULT_FUNNEL_STEPS
) -> DataFrame:
    """Compute the funnel for each day with at least one event of any type, ordered by day."""
    return aggregate_step_counts(
        flag_funnel_steps(events, to_day("ts").alias("day"), steps=steps), "day"
    ).orderBy("day")


def funnel_by_segment(
    events: DataFrame, users: DataFrame, steps: FunnelSteps = DEFAULT_FUNNEL_STEPS
) -> DataFrame:
    """Compute the funnel of known users for every combination of channel, country and device, with all subtotals.

    The ``by_*`` columns distinguish subtotals from groups with a null value. A user has one channel and one
    country but may have several devices, so each user gets a row per device plus an all-devices row.
    This makes every metric additive, so the cube runs over pre-aggregated totals instead of events.
    """
    count_cols = ("users_active", *STEP_COUNT_COLUMNS)
    sum_aggs = [F.sum(name).alias(name) for name in count_cols]
    segment_cols = ["by_device", "device", "acquisition_channel", "country"]
    segment_counts = (
        flag_funnel_steps(events, "device", steps=steps)
        .join(users, "user_id")
        .withColumn("by_device", F.explode(F.lit([True, False])))
        .withColumn("device", F.when(F.col("by_device"), F.col("device")))
        .groupBy("user_id", *segment_cols)
        .agg(
            F.lit(1).alias("users_active"),
            *(F.max(name).alias(name) for name in STEP_COUNT_COLUMNS),
        )
        .groupBy(*segment_cols)
        .agg(*sum_aggs)
    )
    subsets = (
        [],
        ["acquisition_channel"],
        ["country"],
        ["acquisition_channel", "country"],
    )
    return (
        segment_counts.groupingSets(
            [["by_device", "device", *subset] for subset in subsets], *segment_cols
        )
        .agg(
            (F.grouping("acquisition_channel") == 0).alias("by_channel"),
            (F.grouping("country") == 0).alias("by_country"),
            *sum_aggs,
        )
        .select(
            "by_channel",
            "by_country",
            "by_device",
            "acquisition_channel",
            "country",
            "device",
            *count_cols,
        )
        .withColumns(_step_conversion_rates(*STEP_COUNT_COLUMNS))
    )


def _get_step_timestamps(
    events: DataFrame, gap: timedelta, steps: FunnelSteps
) -> DataFrame:
    """Return each slot's first view, first cart add, first cart add at or after that view, and last purchase."""

    def step_timestamp(step: str) -> Column:
        return F.when(named(step), F.col("ts"))

    spans = build_slot_spans(
        events,
        gap,
        F.min(step_timestamp(steps.view)).alias("first_view"),
        F.min(step_timestamp(steps.cart)).alias("first_cart"),
        F.max(step_timestamp(steps.purchase)).alias("last_purchase"),
    )
    cart_adds = (
        events.where(named(steps.cart))
        .select("user_id", session_slot(gap), "ts")
        .distinct()
    )
    return (
        spans.join(cart_adds, SLOT_KEY, "left")
        .groupBy(*spans.columns)
        .agg(F.min(_null_if_before("ts", "first_view")).alias("cart_after_view"))
    )


def _null_if_before(time_col: str, min_time_col: str) -> Column:
    """Return ``time_col`` if it is at or after ``min_time_col``, otherwise null."""
    return F.when(F.col(time_col) >= F.col(min_time_col), F.col(time_col))


def ordered_funnel(
    events: DataFrame,
    gap: timedelta = SESSION_GAP,
    steps: FunnelSteps = DEFAULT_FUNNEL_STEPS,
) -> DataFrame:
    """Count the sessions that view, then add to the cart, then purchase, grouped by session start day.

    Equal timestamps count as in order. The result depends on the earliest cart add at or after the session's
    first view. That is either in the view's slot or the first cart add of a later slot, so two cart timestamps
    per slot are enough to find it.
    """
    spans = assign_session_ids(
        _get_step_timestamps(events, gap, steps), gap
    ).withColumn(
        "viewed_at", F.min("first_view").over(Window.partitionBy(*SESSION_KEY))
    )
    session_steps = merge_spans(
        spans,
        F.min("viewed_at").alias("viewed_at"),
        F.min(
            F.coalesce(_null_if_before("first_cart", "viewed_at"), "cart_after_view")
        ).alias("added_at"),
        F.max("last_purchase").alias("last_purchase"),
    )
    return (
        session_steps.groupBy(to_day("session_start").alias("day"))
        .agg(
            F.count("*").alias("sessions"),
            F.count("viewed_at").alias("viewed"),
            F.count("added_at").alias("then_added"),
            F.count(_null_if_before("last_purchase", "added_at")).alias(
                "then_purchased"
            ),
        )
        .withColumns(_step_conversion_rates("viewed", "then_added", "then_purchased"))
    )
