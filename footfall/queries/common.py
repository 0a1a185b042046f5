"""Shared helpers for the predefined queries: the reference time, scratch stores and SQL fragments."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from footfall.runtime import scratch_folder
from footfall.schema import CORE_TABLES, Table
from footfall.sources.dataset import Dataset
from footfall.sources.store import Store
from footfall.sources.warehouse import Warehouse

# Fixed as-of time that keeps the results of the predefined queries deterministic.
REFERENCE_TIME = datetime(2025, 6, 1)


def scratch_store(spark: SparkSession, label: str) -> Store:
    """Create an empty store in the shared scratch directory."""
    return Store(spark, scratch_folder(spark, label))


def scratch_database() -> str:
    """Generate a unique database name so that publishing does not overwrite existing views."""
    return f"footfall_{uuid.uuid4().hex}"


def scratch_warehouse(
    dataset: Dataset, initial_tables: Sequence[Table] = CORE_TABLES
) -> Warehouse:
    """Create a warehouse initialized from the stored tables of ``dataset``."""
    return Warehouse.over(
        dataset, scratch_folder(dataset.spark, "warehouse"), initial_tables
    )


def quotient_sql(numerator: str, denominator: str, scale: int, sql_type: str) -> str:
    """Build SQL for a quotient rounded half away from zero. Uses integer math because DuckDB divides in floats."""
    millionths = f"(({numerator})::DECIMAL(30, 6) * 1000000)::HUGEINT"
    divisor = f"(nullif({denominator}, 0)::HUGEINT * {10 ** (6 - scale)})"
    unscaled_value = (
        f"sign({millionths}) * ((2 * abs({millionths}) + {divisor}) // (2 * {divisor}))"
    )
    return f"(({unscaled_value})::DECIMAL(30, 0) * {10**-scale:.{scale}f})::{sql_type}"


def rate_sql(numerator: str, denominator: str) -> str:
    """Build SQL for a rate rounded to four decimal places, or null if ``denominator`` is zero."""
    return quotient_sql(numerator, denominator, 4, "DECIMAL(18, 4)")


SALES_COLUMNS_SQL = f"""
    count(amount) AS orders,
    coalesce(sum(amount), 0)::DECIMAL(20, 2) AS revenue,
    {quotient_sql("sum(amount)", "count(amount)", 2, "DECIMAL(10, 2)")} AS aov
"""


def sessions_sql(events: str = "app_events", gap_minutes: int = 30) -> str:
    """Build the sessionization CTEs: ``labelled`` (events with their session id) and ``visits`` (one row per session).

    A timestamp starts a new session if the user has no earlier event within ``gap_minutes``.
    """
    return f"""
    openings AS (
        SELECT user_id, ts AS session_start, row_number() OVER (PARTITION BY user_id ORDER BY ts) AS session_id
        FROM (
            SELECT user_id, ts FROM (SELECT DISTINCT user_id, ts FROM {events})
            QUALIFY count(*) OVER (PARTITION BY user_id ORDER BY ts RANGE INTERVAL {gap_minutes} MINUTE PRECEDING) = 1
        )
    ),
    labelled AS (
        SELECT e.*, o.session_id
        FROM {events} e ASOF JOIN openings o ON e.user_id = o.user_id AND e.ts >= o.session_start
    ),
    visits AS (
        SELECT user_id, session_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS events_in_session,
            ((epoch_us(max(ts)) - epoch_us(min(ts))) * 0.000001)::DECIMAL(18, 6) AS session_duration_seconds,
            bool_or(event_name = 'view_product') AS viewed, bool_or(event_name = 'purchase') AS bought
        FROM labelled GROUP BY user_id, session_id
    )"""


# Incoming orders with the amount in integer ``cents``, null if the amount is null, non-finite or far too large.
# A float's decimal representation reaches a half cent if and only if it is at least the float nearest that half cent.
PRICED_ORDERS_SQL = """
    priced AS (
        SELECT * EXCLUDE (below),
            (sign(amount) * (below + (abs(amount) >= (2 * below + 1) / 200)::INT))::BIGINT AS cents
        FROM (SELECT *, CASE WHEN abs(amount) < 1e12 THEN floor(abs(amount) * 100) END AS below FROM incoming_orders)
    )"""

# All incoming rows in a common schema, plus all stored ids. ``fault`` is an incoming row's row-level violation.
INCOMING_ROWS_SQL = f"""{PRICED_ORDERS_SQL},
    offers AS (
        SELECT 'users' AS table_name, arrival_id, batch_no, user_id AS row_id, user_id, created_at AS ts,
            NULL::BIGINT AS cents,
            CASE WHEN user_id IS NULL OR created_at IS NULL THEN 'missing_value' END AS fault
        FROM incoming_users
        UNION ALL
        SELECT 'events', arrival_id, batch_no, event_id, user_id, ts, NULL,
            CASE WHEN event_id IS NULL OR user_id IS NULL OR ts IS NULL OR event_name IS NULL THEN 'missing_value' END
        FROM incoming_events
        UNION ALL
        SELECT 'orders', arrival_id, batch_no, order_id, user_id, ts, cents,
            CASE WHEN order_id IS NULL OR user_id IS NULL OR ts IS NULL OR amount IS NULL THEN 'missing_value'
                WHEN cents IS NULL OR cents NOT BETWEEN 0 AND 9999999999 THEN 'bad_amount' END
        FROM priced
    ),
    stored_ids AS (
        SELECT 'users' AS table_name, user_id AS row_id FROM app_users
        UNION ALL SELECT 'events', event_id FROM app_events
        UNION ALL SELECT 'orders', order_id FROM app_orders
    )"""
