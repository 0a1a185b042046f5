"""Data-quality checks, constraint audits and profiles."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import constraints, quality
from footfall.operators.frames import union_by_name
from footfall.plans import copies, reports
from footfall.queries.common import (
    INCOMING_ROWS_SQL,
    REFERENCE_TIME,
    PRICED_ORDERS_SQL,
    scratch_store,
)
from footfall.schema import CORE_TABLES, EVENTS
from footfall.sources.dataset import Dataset

_IS_FUTURE_SQL = f"ts - INTERVAL 5 MINUTE > TIMESTAMP '{REFERENCE_TIME}'"


def null_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming users with a null signup timestamp."""
    return quality.find_null_rows(Dataset(spark, data_dir).offered_users, "created_at")


NULL_SIGNUPS_SQL = "FROM incoming_users WHERE created_at IS NULL"


def orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored and incoming events with no matching stored or incoming user."""
    data = Dataset(spark, data_dir)
    sources = {"app_events": data.events, "incoming_events": data.offered_events}
    events = union_by_name(
        df.select(F.lit(name).alias("source_table"), *EVENTS.columns)
        for name, df in sources.items()
    )
    return quality.find_orphans(
        events, union_by_name([data.users, data.offered_users], fill_missing=True)
    )


ORPHAN_EVENTS_SQL = """
    SELECT * FROM (
        SELECT 'app_events' AS source_table, * FROM app_events
        UNION ALL SELECT 'incoming_events', * EXCLUDE (arrival_id, batch_no) FROM incoming_events
    ) ANTI JOIN (SELECT user_id FROM app_users UNION SELECT user_id FROM incoming_users) USING (user_id)
"""


def negative_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming orders whose unrounded amount is negative."""
    return quality.find_negative_rows(Dataset(spark, data_dir).offered_orders)


NEGATIVE_ORDERS_SQL = "FROM incoming_orders WHERE amount < 0"


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate stored events by user, timestamp and event name."""
    return quality.find_duplicates(Dataset(spark, data_dir).events)


DUPLICATE_EVENTS_SQL = """
    FROM (SELECT user_id, ts, event_name, count(*) AS cnt FROM app_events GROUP BY ALL) WHERE cnt > 1
"""


def future_events(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = REFERENCE_TIME,
    tolerance: timedelta = quality.CLOCK_SKEW_TOLERANCE,
) -> DataFrame:
    """Return events with a timestamp later than ``clock`` plus the clock skew tolerance."""
    return quality.find_future_rows(Dataset(spark, data_dir).events, clock, tolerance)


FUTURE_EVENTS_SQL = f"FROM app_events WHERE {_IS_FUTURE_SQL}"


def future_orders(
    spark: SparkSession,
    data_dir: str,
    clock: datetime = REFERENCE_TIME,
    tolerance: timedelta = quality.CLOCK_SKEW_TOLERANCE,
) -> DataFrame:
    """Return orders with a timestamp later than ``clock`` plus the clock skew tolerance."""
    return quality.find_future_rows(Dataset(spark, data_dir).orders, clock, tolerance)


FUTURE_ORDERS_SQL = f"FROM app_orders WHERE {_IS_FUTURE_SQL}"


def run_quality_checks(
    spark: SparkSession, data_dir: str, clock: datetime = REFERENCE_TIME
) -> DataFrame:
    """Run the six checks on all stored and incoming rows, write the failing rows, and return pass/fail per check."""
    data = Dataset(spark, data_dir)
    incoming = data.offered
    combined_tables = data.stored.map(
        lambda table, df: df.unionByName(incoming.of(table).select(*table.columns))
    )
    return reports.run_quality_checks(
        combined_tables, scratch_store(spark, "checks"), clock
    )


QUALITY_VERDICTS_SQL = f"""
    WITH every_event AS (FROM app_events UNION ALL BY NAME FROM incoming_events),
    every_order AS (FROM app_orders UNION ALL BY NAME FROM incoming_orders),
    counted AS (
        SELECT 'null_signups' AS check_name, count(*) AS findings FROM ({NULL_SIGNUPS_SQL})
        UNION ALL SELECT 'orphan_events', count(*) FROM ({ORPHAN_EVENTS_SQL})
        UNION ALL SELECT 'negative_orders', count(*) FROM every_order WHERE amount < 0
        UNION ALL SELECT 'duplicate_events', count(*)
            FROM (SELECT 1 FROM every_event GROUP BY user_id, ts, event_name HAVING count(*) > 1)
        UNION ALL SELECT 'future_events', count(*) FROM every_event WHERE {_IS_FUTURE_SQL}
        UNION ALL SELECT 'future_orders', count(*) FROM every_order WHERE {_IS_FUTURE_SQL}
    )
    SELECT *, findings = 0 AS passed FROM counted
"""


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and timestamp range of each stored table."""
    return quality.table_profile(Dataset(spark, data_dir).stored)


TABLE_PROFILE_SQL = " UNION ALL ".join(f"""
    SELECT '{table.name}' AS table_name, count(*) AS row_count,
        min({table.time}) AS first_ts, max({table.time}) AS last_ts
    FROM app_{table.name}
    """ for table in CORE_TABLES)


def dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a deduplicated copy of the events, dropping duplicates resent under new IDs."""
    return copies.write_clean_events(
        Dataset(spark, data_dir).events, scratch_store(spark, "clean-events")
    )


DEDUP_EVENTS_SQL = """
    SELECT *, count(*) OVER same_action AS copies FROM app_events
    WINDOW same_action AS (PARTITION BY user_id, ts, event_name)
    QUALIFY event_id = min(event_id) OVER same_action
"""


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every NOT NULL violation in the incoming rows."""
    return constraints.not_null_violations(Dataset(spark, data_dir).offered)


NOT_NULL_VIOLATIONS_SQL = " UNION ".join(f"""
    SELECT '{table.name}' AS table_name, arrival_id, '{column}' AS column_name, batch_no
    FROM incoming_{table.name} WHERE {column} IS NULL
    """ for table in CORE_TABLES for column in table.required)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate primary keys that would result from appending the incoming rows as is."""
    data = Dataset(spark, data_dir)
    return constraints.primary_key_violations(data.stored, data.offered)


PRIMARY_KEY_VIOLATIONS_SQL = f"""
    WITH {INCOMING_ROWS_SQL}
    SELECT table_name, row_id, count(*) - count(arrival_id) AS stored_rows, count(arrival_id) AS offered_rows
    FROM (FROM stored_ids UNION ALL BY NAME FROM offers)
    GROUP BY table_name, row_id HAVING row_id IS NULL OR count(*) > 1
"""


def foreign_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming events and orders whose user is neither stored nor in the same or an earlier batch."""
    data = Dataset(spark, data_dir)
    return constraints.foreign_key_violations(data.users, data.offered)


FOREIGN_KEY_VIOLATIONS_SQL = f"""
    WITH {INCOMING_ROWS_SQL}
    SELECT DISTINCT table_name, arrival_id, batch_no, row_id, user_id FROM offers o
    WHERE user_id IS NOT NULL
        AND NOT EXISTS (FROM app_users u WHERE u.user_id = o.user_id)
        AND NOT EXISTS (FROM incoming_users u WHERE u.user_id = o.user_id AND u.batch_no <= o.batch_no)
"""


def amount_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return incoming orders that violate the amount constraints, with the violation type."""
    return constraints.amount_violations(Dataset(spark, data_dir).offered_orders)


AMOUNT_VIOLATIONS_SQL = f"""
    WITH {PRICED_ORDERS_SQL}
    SELECT DISTINCT arrival_id, batch_no, order_id,
        CASE WHEN NOT isfinite(amount) THEN 'not_finite'
            WHEN cents IS NULL OR abs(cents) > 9999999999 THEN 'too_large'
            WHEN cents < 0 THEN 'negative' END AS violation
    FROM priced WHERE amount IS NOT NULL AND violation IS NOT NULL
"""
