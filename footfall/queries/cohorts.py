"""Cohort retention queries."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import retention
from footfall.queries.common import REFERENCE_TIME, rate_sql
from footfall.sources.dataset import Dataset

TODAY = REFERENCE_TIME.date()


def _retention(spark: SparkSession, data_dir: str, *days: int) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return retention.retention(dataset.users, dataset.events, days)


def _active_on_sql(date_expr: str, events: str = "app_events") -> str:
    return f"EXISTS (SELECT 1 FROM {events} e WHERE e.user_id = u.user_id AND e.ts::DATE = {date_expr})"


def retention_sql(
    *days: int, users: str = "app_users", events: str = "app_events"
) -> str:
    """Build the retention SQL for the given day offsets and the given users and events relations."""
    flags = (
        f"{_active_on_sql(f'u.created_at::DATE + {day}', events)} AS back_{day}"
        for day in days
    )
    columns = (
        f"count(*) FILTER (back_{day}) AS retained_d{day}, "
        f"{rate_sql(f'retained_d{day}', 'cohort_size')} AS d{day}_retention"
        for day in days
    )
    return f"""
    SELECT signup_day, count(*) AS cohort_size, {", ".join(columns)}
    FROM (SELECT created_at::DATE AS signup_day, {", ".join(flags)} FROM {users} u)
    GROUP BY signup_day ORDER BY signup_day
    """


def retention_d1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each signup cohort that is active on the day after signup."""
    return _retention(spark, data_dir, 1)


RETENTION_D1_SQL = retention_sql(1)


def retention_d7(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each signup cohort that is active on day 7."""
    return _retention(spark, data_dir, 7)


RETENTION_D7_SQL = retention_sql(7)


def retention_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention on days 1, 7 and 30, with one row per signup cohort."""
    return _retention(spark, data_dir, 1, 7, 30)


RETENTION_SUMMARY_SQL = retention_sql(1, 7, 30)


def retention_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum day-1 and day-7 retention across cohorts."""
    return retention.retention_range(_retention(spark, data_dir, 1, 7))


RETENTION_RANGE_SQL = f"""
    SELECT d1[1] AS d1_min, d1[-1] AS d1_max, d7[1] AS d7_min, d7[-1] AS d7_max
    FROM (SELECT list_sort(list(d1_retention)) AS d1, list_sort(list(d7_retention)) AS d7 FROM ({retention_sql(1, 7)}))
"""


def mature_cohorts(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Return the retention summary for cohorts that are at least 30 days old."""
    return retention.mature_cohorts(retention_summary(spark, data_dir), today)


MATURE_COHORTS_SQL = (
    f"SELECT * FROM ({RETENTION_SUMMARY_SQL}) WHERE DATE '{TODAY}' - signup_day >= 30"
)


def retention_matrix(
    spark: SparkSession, data_dir: str, today: date = TODAY
) -> DataFrame:
    """Compute retention for days 0 to 30 by signup week and channel, counting users only for fully elapsed days."""
    dataset = Dataset(spark, data_dir)
    return retention.retention_matrix(dataset.users, dataset.events, today)


RETENTION_MATRIX_SQL = f"""
    WITH targets AS (
        SELECT *, created_at::DATE + day_offset AS target
        FROM (SELECT *, unnest(range(31))::INT AS day_offset FROM app_users)
    )
    SELECT date_trunc('week', created_at)::DATE AS signup_week, acquisition_channel, day_offset,
        count(*) FILTER (is_over) AS eligible_users, count(*) FILTER (is_over AND came_back) AS retained_users,
        {rate_sql("retained_users", "eligible_users")} AS retention
    FROM (SELECT *, target < DATE '{TODAY}' AS is_over, {_active_on_sql("u.target")} AS came_back FROM targets u)
    GROUP BY signup_week, acquisition_channel, day_offset
"""


def cohort_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute day-1 retention over stored and unvalidated incoming users.

    Flags cohorts that have a null signup date or more retained users than members.
    """
    dataset = Dataset(spark, data_dir)
    return retention.check_cohort_sanity(
        dataset.users.unionByName(dataset.offered_users, allowMissingColumns=True),
        dataset.events,
    )


COHORT_SANITY_SQL = f"""
    WITH listed AS (
        SELECT user_id, created_at::DATE AS signup_day FROM (FROM app_users UNION ALL BY NAME FROM incoming_users)
    )
    SELECT signup_day, count(DISTINCT user_id) AS cohort_size,
        count(DISTINCT user_id) FILTER (came_back) AS retained_d1,
        signup_day IS NULL AS null_cohort, retained_d1 > cohort_size AS over_retained
    FROM (SELECT *, {_active_on_sql("u.signup_day + 1")} AS came_back FROM listed u)
    GROUP BY signup_day
"""
