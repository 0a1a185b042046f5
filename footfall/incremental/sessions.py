"""Incremental sessionization. A late event can extend a session or merge two, but never splits one.

Stored sessions can therefore be merged with time-bucketed spans of the new events, without rereading old events.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.incremental.state import get_day_partitions_between, get_partitions
from footfall.operators.sessions import (
    SESSION_GAP,
    build_flagged_spans,
    merge_flagged_spans,
)
from footfall.schema import SECONDS_TYPE, TIMESTAMP_TYPE, Table
from footfall.sources.store import Transaction

_SESSION_SPAN_SCHEMA = {
    "session_start": TIMESTAMP_TYPE,
    "session_end": TIMESTAMP_TYPE,
    "events_in_session": "bigint",
}

# Hash-partitioned by user, because one event with an early timestamp can renumber all of a user's sessions.
NUMBERED_SESSIONS = Table(
    "numbered_sessions",
    {"user_id": "bigint", "session_id": "bigint"}
    | _SESSION_SPAN_SCHEMA
    | {
        "session_duration_seconds": SECONDS_TYPE,
        "viewed_in_session": "int",
        "purchased_in_session": "int",
        "converted_in_session": "int",
    },
    key=("user_id", "session_id"),
    partition="pmod(hash(user_id), 32)",
)

# Partitioned by start date. The few sessions that extend past the following day get their own partition, since an
# incremental batch could not locate them from its event dates.
_LONG = "long"
LIVE_SESSIONS = Table(
    "live_sessions",
    {"user_id": "bigint"}
    | _SESSION_SPAN_SCHEMA
    | {"viewed_in_session": "int", "converted_in_session": "int"},
    key=("user_id", "session_start"),
    partition=f"if(datediff(date(session_end), date(session_start)) > 1, '{_LONG}', string(date(session_start)))",
)


def add_to_numbered_sessions(
    change: Transaction, events: DataFrame, gap: timedelta = SESSION_GAP
) -> None:
    """Rebuild and renumber ``NUMBERED_SESSIONS`` only for users with new events."""
    _merge_sessions(
        change,
        NUMBERED_SESSIONS,
        get_partitions(NUMBERED_SESSIONS, events),
        events,
        gap,
    )


def add_to_live_sessions(
    change: Transaction, events: DataFrame, gap: timedelta = SESSION_GAP
) -> None:
    """Extend, merge or insert the ``LIVE_SESSIONS`` that new events belong to.

    Sessions are keyed by start time instead of a sequence number, so only the days around the events are read and
    written. This suits frequent small batches.
    """
    ts = F.col("ts")
    day_partitions = get_day_partitions_between(
        events, ts - F.lit(gap + timedelta(days=1)), ts + F.lit(gap)
    )
    _merge_sessions(change, LIVE_SESSIONS, {*day_partitions, _LONG}, events, gap)


def _merge_sessions(
    change: Transaction,
    table: Table,
    partitions: set[str],
    events: DataFrame,
    gap: timedelta,
) -> None:
    """Overwrite ``partitions`` with the merged sessions. Sessions of users without new events are copied unchanged."""
    existing = change.before.read_partitions(table, partitions)
    active_users = events.select("user_id").distinct()
    affected_sessions = existing.join(active_users, "user_id", "left_semi")
    affected_sessions = affected_sessions.withColumn(
        "purchased_in_session", F.col("converted_in_session")
    )
    merged = merge_flagged_spans(
        build_flagged_spans(events, gap).unionByName(
            affected_sessions, allowMissingColumns=True
        ),
        gap,
    )
    change.swap(
        table,
        existing.join(active_users, "user_id", "left_anti").union(
            merged.select(*table.columns)
        ),
        partitions,
    )
