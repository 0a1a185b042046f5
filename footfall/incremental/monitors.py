"""Incremental data quality monitors."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import to_time_bucket
from footfall.incremental.state import (
    merge_aggregates,
    partition_by_month,
    get_affected_days,
    insert_new_rows,
)
from footfall.operators.frames import union_by_name
from footfall.operators.quality import (
    ACTION_KEY,
    CLOCK_SKEW_TOLERANCE,
    aggregate_actions,
)
from footfall.schema import TIMESTAMP_TYPE, Table
from footfall.sources.event_log import parse_event_lines
from footfall.sources.store import Transaction

# Maximum delay between event time and receive time before a line counts as late.
LATENESS_THRESHOLD = timedelta(minutes=30)

_ACTION_SCHEMA = {
    "user_id": "bigint",
    "ts": TIMESTAMP_TYPE,
    "event_name": "string",
    "cnt": "bigint",
    "first_event_id": "bigint",
    "last_event_id": "bigint",
}
DUPLICATE_EVENTS = Table("duplicate_events", _ACTION_SCHEMA, key=ACTION_KEY, time="ts")
_SEEN_ACTIONS = Table("duplicate_events_seen", _ACTION_SCHEMA, time="ts")

_ISSUE_TYPES = ("invalid", "late", "future")
_LINE_COUNT_COLUMNS = (
    "total_lines",
    *(f"{issue_type}_lines" for issue_type in _ISSUE_TYPES),
)
FEED_QUALITY = Table(
    "feed_quality",
    {"received_hour": TIMESTAMP_TYPE} | dict.fromkeys(_LINE_COUNT_COLUMNS, "bigint"),
    key=("received_hour",),
    partition=partition_by_month("received_hour"),
)
_SEEN_LINES = Table(
    "feed_quality_seen",
    {"line_id": "bigint", "received_hour": TIMESTAMP_TYPE, "grade": "string"},
    key=("line_id", "received_hour", "grade"),
    time="received_hour",
)


def add_to_duplicate_events(change: Transaction, events: DataFrame) -> None:
    """Upsert into ``DUPLICATE_EVENTS`` every action duplicated within this batch or seen in an earlier one.

    The state table stores one row per action per batch, however many duplicates that batch contained.
    """
    affected_days = get_affected_days(events)
    existing_duplicates = change.before.read_partitions(
        DUPLICATE_EVENTS, set(map(str, affected_days.days))
    )
    existing_actions = change.before.read(_SEEN_ACTIONS, affected_days.spans()).alias(
        "old"
    )
    new_actions = change.append(_SEEN_ACTIONS, aggregate_actions(events))
    cross_batch_duplicates = (
        new_actions.alias("new")
        .join(existing_actions, list(ACTION_KEY))
        .groupBy(*ACTION_KEY)
        .agg(
            (F.max("new.cnt") + F.sum("old.cnt")).alias("cnt"),
            F.min(F.least("new.first_event_id", "old.first_event_id")).alias(
                "first_event_id"
            ),
            F.max(F.greatest("new.last_event_id", "old.last_event_id")).alias(
                "last_event_id"
            ),
        )
    )
    duplicates = (
        union_by_name(
            [
                existing_duplicates,
                cross_batch_duplicates,
                new_actions.where(F.col("cnt") > 1),
            ]
        )
        .groupBy(*ACTION_KEY)
        .agg(
            F.max("cnt").alias("cnt"),
            F.min("first_event_id").alias("first_event_id"),
            F.max("last_event_id").alias("last_event_id"),
        )
    )
    change.swap(DUPLICATE_EVENTS, duplicates)


def classify_lines(lines: DataFrame) -> DataFrame:
    """Return each raw line's id, received hour and ``grade``: invalid, late, future or timely."""
    delay = F.col("received_at") - F.col("ts")
    grade = (
        F.when(~F.col("is_valid"), "invalid")
        .when(delay > F.lit(LATENESS_THRESHOLD), "late")
        .when(delay < F.lit(-CLOCK_SKEW_TOLERANCE), "future")
        .otherwise("timely")
    )
    hour = to_time_bucket("received_at", timedelta(hours=1))
    return parse_event_lines(lines).select(
        "line_id", hour.alias("received_hour"), grade.alias("grade")
    )


def add_to_feed_quality(change: Transaction, lines: DataFrame) -> None:
    """Merge hourly counts of raw lines into ``FEED_QUALITY``. Redelivered lines are counted once."""
    new_lines = insert_new_rows(
        change,
        _SEEN_LINES,
        classify_lines(lines),
        get_affected_days(lines, "received_at"),
    )
    hourly_counts = new_lines.groupBy("received_hour").agg(
        F.count("*").alias("total_lines"),
        *(
            F.count_if(F.col("grade") == issue_type).alias(f"{issue_type}_lines")
            for issue_type in _ISSUE_TYPES
        ),
    )
    sum_exprs = [F.sum(name).alias(name) for name in _LINE_COUNT_COLUMNS]
    merge_aggregates(
        change,
        FEED_QUALITY,
        hourly_counts,
        lambda df: df.groupBy("received_hour").agg(*sum_exprs),
    )
