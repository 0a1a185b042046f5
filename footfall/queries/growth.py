"""User growth and purchase journey queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import growth, journeys
from footfall.queries.common import REFERENCE_TIME
from footfall.sources.dataset import Dataset


def growth_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count weekly active, new, retained, returned and lapsed users per acquisition channel."""
    dataset = Dataset(spark, data_dir)
    return growth.growth_accounting(dataset.users, dataset.events)


GROWTH_ACCOUNTING_SQL = """
    WITH active AS (
        SELECT DISTINCT user_id, date_trunc('week', ts)::DATE AS week_start
        FROM app_events SEMI JOIN app_users USING (user_id)
    ),
    standings AS (
        SELECT user_id, week_start, is_active IS NOT NULL AS now, was_active IS NOT NULL AS before,
            week_start = min(week_start) OVER (PARTITION BY user_id) AS is_first
        FROM (SELECT *, true AS is_active FROM active)
        FULL JOIN (SELECT user_id, week_start + 7 AS week_start, true AS was_active FROM active)
            USING (user_id, week_start)
    )
    SELECT week_start, acquisition_channel, count(*) FILTER (now) AS active_users,
        count(*) FILTER (is_first) AS new_users, count(*) FILTER (now AND before) AS retained_users,
        active_users - new_users - retained_users AS returned_users, count(*) FILTER (NOT now) AS lapsed_users
    FROM standings JOIN app_users USING (user_id)
    WHERE week_start <= (SELECT max(week_start) FROM active)
    GROUP BY week_start, acquisition_channel
"""


def time_to_first_order(
    spark: SparkSession, data_dir: str, reference_time: datetime = REFERENCE_TIME
) -> DataFrame:
    """Compute time to first order per acquisition channel, accounting for right-censoring of recent signups."""
    dataset = Dataset(spark, data_dir)
    return growth.time_to_first_order(dataset.users, dataset.orders, reference_time)


def frequent_journeys(
    spark: SparkSession,
    data_dir: str,
    min_sessions: int = 20,
    min_support: float = 0.01,
) -> DataFrame:
    """Find frequent in-session action sequences before any purchase, and the conversion rate of each."""
    return journeys.frequent_journeys(
        Dataset(spark, data_dir).events, min_sessions, min_support
    )
