"""Streaming queries that replay stored tables in micro-batches, restarting the job after each one."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.incremental.carts import ABANDONED_CARTS
from footfall.incremental.cohorts import RETENTION
from footfall.incremental.daily import CHANNEL_REVENUE, DAILY_FUNNEL, DAILY_KPIS
from footfall.incremental.ingest import EVENT_ARRIVALS
from footfall.incremental.monitors import DUPLICATE_EVENTS, FEED_QUALITY
from footfall.incremental.sessions import LIVE_SESSIONS
from footfall.queries.common import (
    SALES_COLUMNS_SQL,
    scratch_store,
    scratch_warehouse,
    sessions_sql,
)
from footfall.queries.loading import PARSED_LINES_SQL
from footfall.runtime import ScratchSpace
from footfall.schema import EVENT_LINES, EVENTS, INCOMING_EVENTS, ORDERS, USERS, Table
from footfall.sources.dataset import Dataset
from footfall.sources.store import Store
from footfall.streaming import jobs
from footfall.streaming.feeds import replay
from footfall.streaming.sink import Sink


def _replay_stream(
    dataset: Dataset,
    job: Callable[..., StreamingQuery],
    *tables: Table,
    unread: Sequence[str] = ("device", "page"),
) -> Store:
    """Replay all rows of ``tables`` through ``job`` and return its output store."""
    store = scratch_store(dataset.spark, "stream")
    with ScratchSpace(dataset.spark, "replay") as scratch:
        replay(
            dataset,
            tables,
            partial(job, Sink(store)),
            scratch.folder("landing"),
            unread=unread,
        )
    return store


def stream_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily active users, orders and revenue incrementally from the event and order streams."""
    return _replay_stream(
        Dataset(spark, data_dir), jobs.stream_daily_kpis, EVENTS, ORDERS
    ).read(DAILY_KPIS)


def stream_daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily funnel incrementally from the event stream."""
    return _replay_stream(
        Dataset(spark, data_dir), jobs.stream_daily_funnel, EVENTS
    ).read(DAILY_FUNNEL)


def stream_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention incrementally from the signup and event streams."""
    return _replay_stream(
        Dataset(spark, data_dir), jobs.stream_retention, USERS, EVENTS
    ).read(RETENTION)


def stream_revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily revenue per acquisition channel incrementally from the order stream."""
    dataset = Dataset(spark, data_dir)
    return _replay_stream(
        dataset, partial(jobs.stream_channel_revenue, users=dataset.users), ORDERS
    ).read(CHANNEL_REVENUE)


DAILY_CHANNEL_REVENUE_SQL = f"""
    SELECT ts::DATE AS day, acquisition_channel, {SALES_COLUMNS_SQL}
    FROM app_orders JOIN app_users USING (user_id) GROUP BY day, acquisition_channel
"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute sessions and their conversion flags incrementally from the event stream."""
    return _replay_stream(Dataset(spark, data_dir), jobs.stream_sessions, EVENTS).read(
        LIVE_SESSIONS
    )


LIVE_SESSIONS_SQL = f"""
    WITH {sessions_sql()}
    SELECT user_id, session_start, session_end, events_in_session,
        viewed::INT AS viewed_in_session, bought::INT AS converted_in_session
    FROM visits
"""


def stream_abandoned_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find add-to-cart events with no order in the next 30 minutes, using the event and order streams."""
    store = _replay_stream(
        Dataset(spark, data_dir),
        jobs.stream_abandoned_carts,
        EVENTS,
        ORDERS,
        unread=["page"],
    )
    return store.read(ABANDONED_CARTS)


ABANDONED_CARTS_SQL = """
    SELECT event_id, user_id, ts, device FROM app_events e
    WHERE event_name = 'add_to_cart' AND NOT EXISTS (
        FROM app_orders o WHERE o.user_id = e.user_id AND o.ts BETWEEN e.ts AND e.ts + INTERVAL 30 MINUTE
    )
"""


def stream_duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect duplicate actions in the event stream that were resent with new event ids."""
    return _replay_stream(
        Dataset(spark, data_dir), jobs.stream_duplicate_events, EVENTS
    ).read(DUPLICATE_EVENTS)


RESENT_ACTIONS_SQL = """
    SELECT user_id, ts, event_name, len(ids) AS cnt, ids[1] AS first_event_id, ids[-1] AS last_event_id
    FROM (SELECT user_id, ts, event_name, list(event_id ORDER BY event_id) AS ids FROM app_events GROUP BY ALL)
    WHERE len(ids) > 1
"""


def stream_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count invalid, late and future-dated raw log lines per hour."""
    return _replay_stream(
        Dataset(spark, data_dir), jobs.stream_feed_quality, EVENT_LINES
    ).read(FEED_QUALITY)


FEED_QUALITY_SQL = f"""
    SELECT date_trunc('hour', received_at) AS received_hour, count(*) AS total_lines,
        count(*) FILTER (NOT is_valid) AS invalid_lines,
        count(*) FILTER (ts < received_at - INTERVAL 30 MINUTE) AS late_lines,
        count(*) FILTER (ts > received_at + INTERVAL 5 MINUTE) AS future_lines
    FROM ({PARSED_LINES_SQL}) JOIN (SELECT DISTINCT line_id, received_at FROM event_lines) USING (line_id)
    GROUP BY received_hour
"""


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the incoming event stream, append each new id once, and return the appended rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset, [EVENTS])
    known_users = dataset.users.select("user_id").union(
        dataset.offered_users.select("user_id").distinct()
    )
    ingest = partial(jobs.stream_event_ingest, Sink(warehouse), users=known_users)
    with ScratchSpace(spark, "replay") as scratch:
        replay(dataset, [INCOMING_EVENTS], ingest, scratch.folder("landing"))
    return warehouse.read(EVENTS).join(warehouse.read(EVENT_ARRIVALS), EVENTS.id)


INGESTED_EVENTS_SQL = """
    SELECT event_id, user_id, ts, event_name, device, page, arrival_id
    FROM incoming_events ANTI JOIN app_events USING (event_id)
    WHERE event_id IS NOT NULL AND ts IS NOT NULL AND event_name IS NOT NULL
        AND user_id IN (SELECT user_id FROM app_users UNION SELECT user_id FROM incoming_users)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_id) = 1
"""
