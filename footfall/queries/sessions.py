"""Sessionization and session conversion queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import attribution, conversion, sessions
from footfall.queries.common import quotient_sql, rate_sql, sessions_sql
from footfall.sources.dataset import Dataset

_MEAN_SECONDS_SQL = quotient_sql(
    "sum(session_duration_seconds)", "count(*)", 0, "BIGINT"
)
_CONVERSION_COLUMNS_SQL = f"""
    count(*) FILTER (bought) AS converted_sessions, {rate_sql("converted_sessions", "count(*)")} AS conv_per_session
"""


def sessionized_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event with its per-user session ID."""
    return sessions.sessionize(Dataset(spark, data_dir).events)


SESSIONIZED_EVENTS_SQL = f"WITH {sessions_sql()} SELECT * FROM labelled"


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start time, end time, event count and duration of each session."""
    return sessions.sessions(Dataset(spark, data_dir).events)


USER_SESSIONS_SQL = (
    f"WITH {sessions_sql()} SELECT * EXCLUDE (viewed, bought) FROM visits"
)


def session_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session with product view and purchase flags."""
    return sessions.session_conversion(Dataset(spark, data_dir).events)


def session_conversion_sql(events: str) -> str:
    """Build the SQL for sessions and their conversion flags over the ``events`` relation."""
    return f"""
    WITH {sessions_sql(events)}
    SELECT * EXCLUDE (viewed, bought),
        viewed::INT AS viewed_in_session, bought::INT AS purchased_in_session, bought::INT AS converted_in_session
    FROM visits
    """


SESSION_CONVERSION_SQL = session_conversion_sql("app_events")


def user_session_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session count and mean session duration per user."""
    return sessions.user_session_stats(user_sessions(spark, data_dir))


USER_SESSION_STATS_SQL = f"""
    WITH {sessions_sql()}
    SELECT user_id, count(*) AS sessions, {_MEAN_SECONDS_SQL} AS avg_session_seconds
    FROM visits GROUP BY user_id ORDER BY sessions DESC
"""


def session_gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare session count, duration and conversion for gaps of 5 to 120 minutes, to help tune the session timeout."""
    return sessions.gap_sensitivity(Dataset(spark, data_dir).events)


SESSION_GAP_SENSITIVITY_SQL = " UNION ALL ".join(f"""(
    WITH {sessions_sql(gap_minutes=minutes)}
    SELECT {minutes} AS gap_minutes, count(*) AS sessions,
        count(*) FILTER (events_in_session = 1) AS single_event_sessions,
        {_CONVERSION_COLUMNS_SQL}, {_MEAN_SECONDS_SQL} AS avg_session_seconds
    FROM visits HAVING count(*) > 0
    )""" for minutes in (5, 15, 30, 60, 120))


def channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the session conversion rate by acquisition channel."""
    return conversion.conversion_by(
        session_conversion(spark, data_dir), Dataset(spark, data_dir).users
    )


def channel_conversion_sql(users: str, events: str) -> str:
    """Build the SQL for conversion by channel over the ``users`` and ``events`` relations."""
    return f"""
    WITH {sessions_sql(events)}
    SELECT acquisition_channel, count(*) AS sessions, {_CONVERSION_COLUMNS_SQL},
        {rate_sql("converted_sessions", "count(*) FILTER (viewed)")} AS conv_given_view
    FROM visits JOIN {users} USING (user_id) GROUP BY acquisition_channel ORDER BY sessions DESC
    """


CHANNEL_CONVERSION_SQL = channel_conversion_sql("app_users", "app_events")


def channel_conversion_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's session conversion rate with a 95% confidence interval from a user-level bootstrap."""
    return conversion.conversion_intervals(
        session_conversion(spark, data_dir), Dataset(spark, data_dir).users
    )


def daily_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of sessions with a purchase, by session start date."""
    return conversion.daily_conversion(session_conversion(spark, data_dir))


DAILY_CONVERSION_SQL = f"""
    WITH {sessions_sql()}
    SELECT session_start::DATE AS day, count(*) AS sessions, {_CONVERSION_COLUMNS_SQL}
    FROM visits GROUP BY day ORDER BY day
"""


def rolling_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily conversion with a pooled rolling rate over the last seven days that have sessions."""
    return conversion.rolling_conversion(daily_conversion(spark, data_dir))


ROLLING_CONVERSION_SQL = f"""
    WITH listed AS (SELECT *, row_number() OVER (ORDER BY day) AS place FROM ({DAILY_CONVERSION_SQL}))
    SELECT today.day, today.sessions, today.converted_sessions, today.conv_per_session,
        {rate_sql("sum(recent.converted_sessions)", "sum(recent.sessions)")} AS conv_7d_rolling
    FROM listed today JOIN listed recent ON today.place - recent.place BETWEEN 0 AND 6
    GROUP BY ALL ORDER BY today.day
"""


def rolling_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days with the minimum or maximum rolling conversion rate, including ties."""
    return conversion.rolling_extremes(rolling_conversion(spark, data_dir))


ROLLING_EXTREMES_SQL = f"""
    SELECT day, conv_7d_rolling FROM ({ROLLING_CONVERSION_SQL})
    QUALIFY 1 IN (rank() OVER (ORDER BY conv_7d_rolling), rank() OVER (ORDER BY conv_7d_rolling DESC))
    ORDER BY day
"""


def order_session_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each order to its session and the last product viewed before the order."""
    data = Dataset(spark, data_dir)
    return attribution.attribute_orders(data.orders, data.events)


ORDER_SESSION_ATTRIBUTION_SQL = f"""
    WITH {sessions_sql()}
    SELECT o.*, s.session_id, s.session_start, v.page AS last_viewed_page
    FROM app_orders o
    LEFT JOIN visits s
        ON s.user_id = o.user_id AND o.ts BETWEEN s.session_start AND s.session_end + INTERVAL 30 MINUTE
    LEFT JOIN (FROM labelled WHERE event_name = 'view_product') v
        ON v.user_id = s.user_id AND v.session_id = s.session_id AND v.ts <= o.ts
    QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY v.ts DESC, v.event_id DESC) = 1
"""
