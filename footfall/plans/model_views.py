"""The seven models defined in Spark SQL, because the catalog stores views as SQL text.

They select from the ``users``, ``events`` and ``orders`` views in the same database and mirror the corresponding
DataFrame operators: events are pre-aggregated to user-days or half-hour slots before any per-user join or window.
"""

from __future__ import annotations

from footfall.functions.events import DEFAULT_FUNNEL_STEPS
from footfall.operators.sessions import SESSION_GAP
from footfall.schema import AMOUNT_TYPE, RATE_TYPE, SECONDS_TYPE, TOTAL_TYPE

_SESSION_GAP_INTERVAL = f"{SESSION_GAP.seconds} seconds"
_USER_DAYS_SQL = "SELECT DISTINCT user_id, CAST(ts AS DATE) AS day FROM events"


def _rate_sql(numerator: str, denominator: str) -> str:
    return f"CAST(round(try_divide(CAST({numerator} AS DECIMAL(20, 0)), {denominator}), 4) AS {RATE_TYPE})"


def _has_event_sql(event_name: str) -> str:
    return f"max(CAST(event_name = '{event_name}' AS INT))"


DAILY_KPIS = f"""
    SELECT day, sum(dau) AS dau, sum(orders) AS orders, CAST(coalesce(sum(revenue), 0) AS {TOTAL_TYPE}) AS revenue,
        CAST(round(try_divide(sum(revenue), sum(orders)), 2) AS {AMOUNT_TYPE}) AS aov
    FROM (
        SELECT day, count(*) AS dau, 0 AS orders, NULL AS revenue FROM ({_USER_DAYS_SQL}) GROUP BY day
        UNION ALL
        SELECT CAST(ts AS DATE), 0, count(*), sum(amount) FROM orders GROUP BY CAST(ts AS DATE)
    )
    GROUP BY day
"""

DAILY_FUNNEL = f"""
    SELECT day, sum(viewed) AS users_viewed, sum(added) AS users_added, sum(bought) AS users_purchased,
        {_rate_sql("sum(added)", "sum(viewed)")} AS view_to_cart, {_rate_sql("sum(bought)", "sum(added)")} AS cart_to_purchase
    FROM (
        SELECT CAST(ts AS DATE) AS day, {_has_event_sql(DEFAULT_FUNNEL_STEPS.view)} AS viewed, {_has_event_sql(DEFAULT_FUNNEL_STEPS.cart)} AS added,
            {_has_event_sql(DEFAULT_FUNNEL_STEPS.purchase)} AS bought
        FROM events GROUP BY CAST(ts AS DATE), user_id
    )
    GROUP BY day
"""


def retention(*days: int) -> str:
    cohort_size = "sum(if(age IS NULL, members, 0))"

    def build_metrics_sql(day: int) -> str:
        retained = f"sum(if(age = {day}, members, 0))"
        return f"{retained} AS retained_d{day}, {_rate_sql(retained, cohort_size)} AS d{day}_retention"

    return f"""
    SELECT signup_day, {cohort_size} AS cohort_size, {", ".join(map(build_metrics_sql, days))}
    FROM (
        SELECT CAST(created_at AS DATE) AS signup_day, NULL AS age, count(*) AS members FROM users GROUP BY 1
        UNION ALL
        SELECT CAST(created_at AS DATE), datediff(day, CAST(created_at AS DATE)) AS age, count(*)
        FROM users JOIN ({_USER_DAYS_SQL}) USING (user_id)
        GROUP BY 1, 2 HAVING age IN ({", ".join(map(str, days))})
    )
    GROUP BY signup_day
    """


def _sessions_sql(*extra_columns: str) -> str:
    columns = (
        "min(first_ts) AS session_start",
        "max(last_ts) AS session_end",
        "sum(actions) AS events_in_session",
        f"CAST(max(last_ts) - min(first_ts) AS {SECONDS_TYPE}) AS session_duration_seconds",
        *extra_columns,
    )
    return f"""
    WITH slots AS (
        SELECT user_id, min(ts) AS first_ts, max(ts) AS last_ts, count(*) AS actions,
            {_has_event_sql(DEFAULT_FUNNEL_STEPS.view)} AS viewed, {_has_event_sql(DEFAULT_FUNNEL_STEPS.purchase)} AS bought
        FROM events GROUP BY user_id, window(ts, '{_SESSION_GAP_INTERVAL}').start
    ),
    numbered AS (
        SELECT *, 1 + count_if(pause > INTERVAL {_SESSION_GAP_INTERVAL}) OVER (PARTITION BY user_id ORDER BY first_ts) AS session_id
        FROM (SELECT *, first_ts - lag(last_ts) OVER (PARTITION BY user_id ORDER BY first_ts) AS pause FROM slots)
    )
    SELECT user_id, session_id, {", ".join(columns)} FROM numbered GROUP BY user_id, session_id
    """


SESSIONS = _sessions_sql()
SESSION_CONVERSION = _sessions_sql(
    "max(viewed) AS viewed_in_session",
    "max(bought) AS purchased_in_session",
    "max(bought) AS converted_in_session",
)
