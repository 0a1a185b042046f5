"""Active user, funnel and sales queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import activity, funnels, profiles, revenue
from footfall.queries.common import (
    SALES_COLUMNS_SQL,
    quotient_sql,
    rate_sql,
    sessions_sql,
)
from footfall.sources.dataset import Dataset


def daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct active users per calendar day."""
    return activity.daily_active_users(Dataset(spark, data_dir).events)


DAILY_ACTIVE_USERS_SQL = """
    SELECT day, count(*) AS dau FROM (SELECT DISTINCT ts::DATE AS day, user_id FROM app_events)
    GROUP BY day ORDER BY day
"""


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, weekly and monthly active users, plus first-time users and stickiness."""
    return activity.rolling_active_users(Dataset(spark, data_dir).events)


ROLLING_ACTIVE_USERS_SQL = f"""
    WITH active AS (
        SELECT DISTINCT user_id, ts::DATE AS seen, min(ts::DATE) OVER (PARTITION BY user_id) AS first_seen
        FROM app_events
    )
    SELECT day,
        count(DISTINCT user_id) FILTER (seen = day) AS dau,
        count(DISTINCT user_id) FILTER (seen > day - 7) AS wau,
        count(DISTINCT user_id) AS mau,
        count(DISTINCT user_id) FILTER (first_seen = day) AS first_seen_users,
        {rate_sql("dau", "mau")} AS stickiness
    FROM (SELECT DISTINCT seen AS day FROM active) JOIN active ON seen BETWEEN day - 29 AND day
    GROUP BY day
"""


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute active users, orders, revenue and average order value per day."""
    dataset = Dataset(spark, data_dir)
    return activity.daily_kpis(dataset.events, dataset.orders)


def daily_kpis_sql(events: str, orders: str) -> str:
    """Build the daily KPI SQL for the given events and orders relations."""
    return f"""
    SELECT ts::DATE AS day, count(DISTINCT user_id) AS dau, {SALES_COLUMNS_SQL}
    FROM (SELECT ts, user_id FROM {events} UNION ALL BY NAME SELECT ts, amount FROM {orders})
    GROUP BY day
    """


DAILY_KPIS_SQL = daily_kpis_sql("app_events", "app_orders")


def user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users who ever viewed, added to cart and purchased, with conversion rates between the steps."""
    return funnels.user_funnel(Dataset(spark, data_dir).events)


def _count_users_with_event_sql(event_name: str) -> str:
    return f"CASE WHEN count(*) > 0 THEN count(DISTINCT user_id) FILTER (event_name = '{event_name}') END"


_FUNNEL_COLUMNS_SQL = f"""
    {_count_users_with_event_sql("view_product")} AS users_viewed,
    {_count_users_with_event_sql("add_to_cart")} AS users_added,
    {_count_users_with_event_sql("purchase")} AS users_purchased,
    {rate_sql("users_added", "users_viewed")} AS view_to_cart,
    {rate_sql("users_purchased", "users_added")} AS cart_to_purchase
"""
USER_FUNNEL_SQL = f"SELECT {_FUNNEL_COLUMNS_SQL} FROM app_events"


def daily_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel for each day."""
    return funnels.daily_funnel(Dataset(spark, data_dir).events)


DAILY_FUNNEL_SQL = f"SELECT ts::DATE AS day, {_FUNNEL_COLUMNS_SQL} FROM app_events GROUP BY day ORDER BY day"


def funnel_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the funnel by channel, country and device, including all subtotals."""
    dataset = Dataset(spark, data_dir)
    return funnels.funnel_by_segment(dataset.events, dataset.users)


FUNNEL_BY_SEGMENT_SQL = f"""
    SELECT grouping(acquisition_channel) = 0 AS by_channel, grouping(country) = 0 AS by_country,
        grouping(device) = 0 AS by_device, acquisition_channel, country, device,
        count(DISTINCT user_id) AS users_active, {_FUNNEL_COLUMNS_SQL}
    FROM app_events JOIN app_users USING (user_id)
    GROUP BY CUBE (acquisition_channel, country, device)
    HAVING count(*) > 0
"""


def ordered_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions per day that view, add to cart and purchase, in that order."""
    return funnels.ordered_funnel(Dataset(spark, data_dir).events)


ORDERED_FUNNEL_SQL = f"""
    WITH {sessions_sql()},
    step1 AS (
        SELECT *, bool_or(event_name = 'view_product') OVER (PARTITION BY user_id, session_id ORDER BY ts) AS has_viewed
        FROM labelled
    ),
    step2 AS (
        SELECT *,
            bool_or(has_viewed AND event_name = 'add_to_cart')
                OVER (PARTITION BY user_id, session_id ORDER BY ts) AS has_added
        FROM step1
    ),
    reached AS (
        SELECT min(ts)::DATE AS day, bool_or(has_viewed) AS view_step, bool_or(has_added) AS cart_step,
            bool_or(has_added AND event_name = 'purchase') AS purchase_step
        FROM step2 GROUP BY user_id, session_id
    )
    SELECT day, count(*) AS sessions, count(*) FILTER (view_step) AS viewed, count(*) FILTER (cart_step) AS then_added,
        count(*) FILTER (purchase_step) AS then_purchased,
        {rate_sql("then_added", "viewed")} AS view_to_cart,
        {rate_sql("then_purchased", "then_added")} AS cart_to_purchase
    FROM reached GROUP BY day
"""


def revenue_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute orders, revenue and average order value per acquisition channel."""
    dataset = Dataset(spark, data_dir)
    return revenue.revenue_by(dataset.orders, dataset.users)


REVENUE_BY_CHANNEL_SQL = f"""
    SELECT acquisition_channel, {SALES_COLUMNS_SQL}
    FROM app_orders JOIN app_users USING (user_id)
    GROUP BY acquisition_channel ORDER BY revenue DESC
"""


def cohort_revenue_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative revenue per acquired user, by signup week and channel."""
    dataset = Dataset(spark, data_dir)
    return revenue.cohort_revenue_curve(dataset.orders, dataset.users)


COHORT_REVENUE_CURVE_SQL = f"""
    WITH members AS (
        SELECT user_id, acquisition_channel, created_at::DATE AS signup_day,
            date_trunc('week', created_at)::DATE AS signup_week,
            count(*) OVER (PARTITION BY signup_week, acquisition_channel) AS cohort_size
        FROM app_users
    ),
    weekly AS (
        SELECT signup_week, acquisition_channel, ((ts::DATE - signup_day) // 7)::INT AS age_week, cohort_size,
            count(DISTINCT user_id) AS buyers, sum(amount)::DECIMAL(20, 2) AS revenue
        FROM app_orders JOIN members USING (user_id) WHERE ts::DATE >= signup_day GROUP BY ALL
    ),
    running AS (
        SELECT *,
            sum(revenue) OVER (PARTITION BY signup_week, acquisition_channel ORDER BY age_week)::DECIMAL(20, 2)
                AS cumulative_revenue
        FROM weekly
    )
    SELECT *, {quotient_sql("cumulative_revenue", "cohort_size", 2, "DECIMAL(20, 2)")} AS revenue_per_user FROM running
"""


def purchase_order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (user, timestamp) pairs whose purchase event and order counts do not match."""
    dataset = Dataset(spark, data_dir)
    return revenue.reconcile_purchases(dataset.events, dataset.orders)


PURCHASE_ORDER_RECONCILIATION_SQL = """
    SELECT user_id, ts, coalesce(e.n, 0) AS purchase_events, coalesce(o.n, 0) AS orders,
        coalesce(o.total, 0)::DECIMAL(20, 2) AS amount,
        CASE WHEN o.n IS NULL THEN 'no_order' WHEN e.n IS NULL THEN 'no_event'
            WHEN e.n > o.n THEN 'extra_events' ELSE 'extra_orders' END AS finding
    FROM (SELECT user_id, ts, count(*) AS n FROM app_events WHERE event_name = 'purchase' GROUP BY ALL) e
    FULL JOIN (SELECT user_id, ts, count(*) AS n, sum(amount) AS total FROM app_orders GROUP BY ALL) o
        USING (user_id, ts)
    WHERE e.n IS DISTINCT FROM o.n
"""


def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one wide row per user with activity, session and spend metrics."""
    return profiles.user_profiles(Dataset(spark, data_dir).stored)


USER_ACTIVITY_PROFILE_SQL = f"""
    WITH {sessions_sql()}
    SELECT user_id, acquisition_channel,
        (SELECT count(*) FROM app_events WHERE user_id = u.user_id) AS events,
        (SELECT count(DISTINCT ts::DATE) FROM app_events WHERE user_id = u.user_id) AS active_days,
        (SELECT count(*) FROM visits WHERE user_id = u.user_id) AS sessions,
        (SELECT count(*) FROM visits WHERE user_id = u.user_id AND bought) AS converted_sessions,
        (SELECT max(ts) FROM app_events WHERE user_id = u.user_id) AS last_seen,
        (
            SELECT device FROM app_events WHERE user_id = u.user_id AND device IS NOT NULL
            GROUP BY device ORDER BY count(*) DESC, device LIMIT 1
        ) AS main_device,
        (SELECT count(*) FROM app_orders WHERE user_id = u.user_id) AS orders,
        (SELECT coalesce(sum(amount), 0) FROM app_orders WHERE user_id = u.user_id)::DECIMAL(20, 2) AS revenue,
        ((SELECT min(ts)::DATE FROM app_orders WHERE user_id = u.user_id) - created_at::DATE)::INT
            AS days_to_first_order
    FROM app_users u
"""
