"""Queries that materialize results once and then refresh them incrementally with incoming rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.incremental.cohorts import RETENTION
from footfall.incremental.daily import DAILY_KPIS
from footfall.incremental.sessions import NUMBERED_SESSIONS
from footfall.plans import refresh
from footfall.queries.activity import daily_kpis_sql
from footfall.queries.cohorts import retention_sql
from footfall.queries.common import INCOMING_ROWS_SQL, scratch_warehouse
from footfall.queries.sessions import session_conversion_sql
from footfall.schema import EVENTS, ORDERS, USERS
from footfall.sources.dataset import Dataset


def _merged_tables_sql(order_by: str) -> str:
    """Build the ``all_users``, ``all_events`` and ``all_orders`` CTEs.

    Each holds the stored rows plus the first valid incoming row per new ID, ranked by ``order_by``.
    """
    return f"""{INCOMING_ROWS_SQL},
    winners AS (
        FROM offers ANTI JOIN stored_ids USING (table_name, row_id) WHERE fault IS NULL
        QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY {order_by}) = 1
    ),
    all_users AS (
        SELECT user_id, created_at FROM app_users UNION ALL SELECT user_id, ts FROM winners WHERE table_name = 'users'
    ),
    all_events AS (
        FROM app_events UNION ALL
        SELECT DISTINCT * EXCLUDE (arrival_id, batch_no)
        FROM incoming_events SEMI JOIN (FROM winners WHERE table_name = 'events') USING (arrival_id)
    ),
    all_orders AS (
        SELECT ts, amount FROM app_orders UNION ALL SELECT ts, cents * 0.01 FROM winners WHERE table_name = 'orders'
    )"""


def refresh_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the daily KPIs, then refresh the days affected by each incoming batch."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(data, [EVENTS, ORDERS])
    refresh.refresh_daily_kpis(warehouse)
    for _ in refresh.append_valid_batches(
        warehouse, {EVENTS: data.offered_events, ORDERS: data.offered_orders}
    ):
        refresh.refresh_daily_kpis(warehouse)
    return warehouse.read(DAILY_KPIS)


REFRESHED_DAILY_KPIS_SQL = f"""
    WITH {_merged_tables_sql("batch_no, arrival_id")} {daily_kpis_sql("all_events", "all_orders")}
"""


def refresh_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize the sessions, then extend, merge and renumber them for users with incoming events."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(data, [EVENTS])
    refresh.refresh_sessions(warehouse)
    refresh.append_valid_rows(warehouse, {EVENTS: data.offered_events})
    refresh.refresh_sessions(warehouse)
    return warehouse.read(NUMBERED_SESSIONS)


REFRESHED_SESSIONS_SQL = f"""WITH {_merged_tables_sql("arrival_id")} FROM ({session_conversion_sql("all_events")})"""


def refresh_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize cohort retention, then refresh the cohorts affected by incoming users and events."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(data, [USERS, EVENTS])
    refresh.refresh_retention(warehouse)
    refresh.append_valid_rows(
        warehouse, {USERS: data.offered_users, EVENTS: data.offered_events}
    )
    refresh.refresh_retention(warehouse)
    return warehouse.read(RETENTION)


REFRESHED_RETENTION_SQL = f"""
    WITH {_merged_tables_sql("arrival_id")} {retention_sql(1, 7, 30, users="all_users", events="all_events")}
"""
