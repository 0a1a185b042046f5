"""Sessionization: split each user's events wherever inactivity exceeds the session gap.

Inactivity equal to the gap continues a session, and events with the same timestamp share one. Sessions can
cross midnight and have no maximum duration.

A per-user window over raw events would send a hot key, such as the account shared by all signed-out
visitors, to a single task. To avoid this skew, events are bucketed into time slots no longer than the gap.
A user's events within one slot always share a session, so they are pre-aggregated to one row before the
shuffle. The per-user window only processes those rows: at most 48 per user per day with the default gap.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from footfall.functions.events import DEFAULT_FUNNEL_STEPS, FunnelSteps, has_event
from footfall.functions.numbers import safe_divide, rate
from footfall.functions.times import seconds_between, to_time_bucket

SESSION_GAP = timedelta(minutes=30)
SLOT_KEY = ["user_id", "slot"]
SESSION_KEY = ["user_id", "session_id"]

# Each width divides a day evenly, so no slot crosses midnight.
_SLOT_WIDTHS = tuple(
    timedelta(seconds=seconds) for seconds in (1800, 900, 600, 300, 60, 10, 1)
)


def session_slot(gap: timedelta) -> Column:
    """Return an event's ``slot``: a time bucket no wider than ``gap``, so it overlaps at most one session per user."""
    for width in _SLOT_WIDTHS:
        if width <= gap:
            return to_time_bucket("ts", width).alias("slot")
    raise ValueError(f"A session gap must be at least one second, not {gap}.")


def user_timeline_window() -> WindowSpec:
    """Return a window over each user's slots or sessions, ordered by start time."""
    return Window.partitionBy("user_id").orderBy("session_start")


def build_slot_spans(
    events: DataFrame, gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Aggregate events to one span per user and slot, with its start, end, event count and any ``extra_aggs``."""
    return events.groupBy("user_id", session_slot(gap)).agg(
        F.min("ts").alias("session_start"),
        F.max("ts").alias("session_end"),
        F.count("*").alias("events_in_session"),
        *extra_aggs,
    )


def assign_session_ids(spans: DataFrame, gap: timedelta) -> DataFrame:
    """Assign a ``session_id`` to each span. Spans may be slots or whole sessions, and may overlap."""
    max_previous_end = F.max("session_end").over(
        user_timeline_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_session = F.coalesce(
        F.col("session_start") - max_previous_end > F.lit(gap), F.lit(True)
    )
    return spans.withColumn(
        "session_id", F.sum(starts_session.cast("int")).over(user_timeline_window())
    )


def merge_spans(sessionized_spans: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Aggregate spans that have a ``session_id`` to one row per session, including any ``extra_aggs``."""
    start = F.min("session_start")
    end = F.max("session_end")
    return sessionized_spans.groupBy(*SESSION_KEY).agg(
        start.alias("session_start"),
        end.alias("session_end"),
        F.sum("events_in_session").alias("events_in_session"),
        seconds_between(start, end).alias("session_duration_seconds"),
        *extra_aggs,
    )


def sessionize(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Assign each event a ``session_id``, numbered from 1 per user in time order."""
    session_ids = assign_session_ids(build_slot_spans(events, gap), gap).select(
        *SLOT_KEY, "session_id"
    )
    return (
        events.select("*", session_slot(gap))
        .join(session_ids, SLOT_KEY)
        .select(*events.columns, "session_id")
    )


def sessions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each session's start, end, event count and duration. A single-event session lasts 0 seconds."""
    return merge_spans(assign_session_ids(build_slot_spans(events, gap), gap))


def build_flagged_spans(
    events: DataFrame,
    gap: timedelta = SESSION_GAP,
    steps: FunnelSteps = DEFAULT_FUNNEL_STEPS,
) -> DataFrame:
    """Build slot spans with product view and purchase flags."""
    return build_slot_spans(
        events,
        gap,
        has_event(steps.view).alias("viewed_in_session"),
        has_event(steps.purchase).alias("purchased_in_session"),
    )


def merge_flagged_spans(
    spans: DataFrame, gap: timedelta, *extra_aggs: Column
) -> DataFrame:
    """Merge flagged slots, existing sessions or a mix of both into sessions with conversion flags."""
    return merge_spans(
        assign_session_ids(spans, gap),
        F.max("viewed_in_session").alias("viewed_in_session"),
        F.max("purchased_in_session").alias("purchased_in_session"),
        F.max("purchased_in_session").alias("converted_in_session"),
        *extra_aggs,
    )


def session_conversion(
    events: DataFrame,
    gap: timedelta = SESSION_GAP,
    steps: FunnelSteps = DEFAULT_FUNNEL_STEPS,
) -> DataFrame:
    """Return sessions with 0/1 flags. A session with a purchase event converts, even without a view or an order."""
    return merge_flagged_spans(build_flagged_spans(events, gap, steps), gap)


def user_session_stats(session_rows: DataFrame) -> DataFrame:
    """Return each user's session count and average duration in whole seconds, by descending session count."""
    avg_duration = safe_divide(F.sum("session_duration_seconds"), F.count("*"), 0).cast(
        "bigint"
    )
    return (
        session_rows.groupBy("user_id")
        .agg(F.count("*").alias("sessions"), avg_duration.alias("avg_session_seconds"))
        .orderBy(F.desc("sessions"), "user_id")
    )


def gap_sensitivity(
    events: DataFrame,
    gap_minutes: Sequence[int] = (5, 15, 30, 60, 120),
    steps: FunnelSteps = DEFAULT_FUNNEL_STEPS,
) -> DataFrame:
    """Compute session count, duration and conversion for several gap thresholds in one pass over the events.

    Slots sized for the shortest gap are reused for every threshold. Metrics are derived from the idle time
    between slots, without building the sessions. Idle time above the gap starts a new session; otherwise it
    adds to the session's duration. A conversion is counted at the session's first slot with a purchase.
    """
    spans = build_flagged_spans(events, timedelta(minutes=min(gap_minutes)), steps)
    user_window = user_timeline_window()
    has_purchase = F.col("purchased_in_session") == 1
    spans_with_gaps = spans.withColumns(
        {
            "pause_before": F.col("session_start")
            - F.lag("session_end").over(user_window),
            "pause_after": F.lead("session_start").over(user_window)
            - F.col("session_end"),
            "previous_purchase": F.max(F.when(has_purchase, F.col("slot"))).over(
                user_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        }
    )

    def exceeds_gap(pause_column: str, minutes: int) -> Column:
        return F.coalesce(
            F.col(pause_column) > F.lit(timedelta(minutes=minutes)), F.lit(True)
        )

    def get_session_start_slot(minutes: int) -> Column:
        return F.max(F.when(exceeds_gap("pause_before", minutes), F.col("slot"))).over(
            user_window
        )

    def build_gap_metrics(minutes: int) -> Column:
        starts_session = exceeds_gap("pause_before", minutes)
        ends_session = exceeds_gap("pause_after", minutes)
        has_prior_purchase = F.coalesce(
            F.col("previous_purchase") >= F.col(f"opened_{minutes}"), F.lit(False)
        )
        idle_time = F.when(starts_session, F.lit(timedelta(0))).otherwise(
            F.col("pause_before")
        )
        return F.struct(
            F.lit(minutes).alias("gap_minutes"),
            F.count_if(starts_session).alias("sessions"),
            F.count_if(
                starts_session & ends_session & (F.col("events_in_session") == 1)
            ).alias("single_event_sessions"),
            F.count_if(has_purchase & ~has_prior_purchase).alias("converted_sessions"),
            F.sum(
                seconds_between(F.col("session_start") - idle_time, "session_end")
            ).alias("seconds"),
        )

    return (
        spans_with_gaps.withColumns(
            {
                f"opened_{minutes}": get_session_start_slot(minutes)
                for minutes in gap_minutes
            }
        )
        .agg(F.array(*map(build_gap_metrics, gap_minutes)).alias("gaps"))
        .select(F.inline("gaps"))
        .where(F.col("sessions") > 0)
        .withColumns(
            {
                "conv_per_session": rate("converted_sessions", "sessions"),
                "avg_session_seconds": safe_divide("seconds", "sessions", 0).cast(
                    "bigint"
                ),
            }
        )
        .drop("seconds")
    )
