"""Queries that create, load, read and copy the warehouse."""

from __future__ import annotations

import os
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.operators import constraints, keys, profiles, quality
from footfall.operators.frames import union_by_name
from footfall.plans import (
    copies,
    database_loading,
    end_to_end,
    loading,
    models,
    quarantine,
    recovery,
)
from footfall.queries.common import (
    INCOMING_ROWS_SQL,
    REFERENCE_TIME,
    PRICED_ORDERS_SQL,
    scratch_database,
    scratch_store,
    scratch_warehouse,
)
from footfall.queries.sessions import channel_conversion_sql
from footfall.runtime import scratch_folder
from footfall.schema import AMOUNT_TYPE, CORE_TABLES, EVENTS, Tables
from footfall.sources.database import Database
from footfall.sources.dataset import Dataset
from footfall.sources.warehouse import Warehouse


def create_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and populate the core tables, rerun creation to check idempotency, and describe the tables."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    warehouse.create()
    warehouse.fill(Dataset(spark, data_dir).stored)
    warehouse.create()
    return warehouse.describe()


WAREHOUSE_COLUMNS_SQL = " UNION ALL ".join(
    f"""
    SELECT '{table.name}' AS table_name, '{name}' AS column_name, {position} AS column_position,
        '{sql_type}' AS data_type, {name not in ("country", "acquisition_channel", "device", "page")} AS is_required,
        {position == 1} AS is_key, count(*) AS row_count, count({name}) AS filled_rows
    FROM app_{table.name}
    """
    for table in CORE_TABLES
    for position, (name, sql_type) in enumerate(table.columns.items(), start=1)
)


def scan_events_range(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 5, 5, 12),
    end: datetime = datetime(2025, 5, 19, 12),
) -> DataFrame:
    """Write events partitioned by day, then read the range ``[start, end)`` with partition pruning."""
    warehouse = Warehouse(spark, scratch_folder(spark, "warehouse"))
    with warehouse.change() as transaction:
        transaction.append_partitioned(EVENTS, Dataset(spark, data_dir).events)
    return warehouse.between(EVENTS, start, end)


EVENTS_IN_RANGE_SQL = (
    "FROM app_events WHERE ts >= '2025-05-05 12:00:00' AND ts < '2025-05-19 12:00:00'"
)


def conform_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast incoming order amounts from floats to decimals with cent precision, where possible."""
    return constraints.cast_amounts(
        Dataset(spark, data_dir).offered_orders.drop("batch_no")
    )


CONFORM_ORDERS_SQL = f"""
    WITH {PRICED_ORDERS_SQL}
    SELECT arrival_id, order_id, user_id, ts, try_cast(cents * 0.01 AS DECIMAL(10, 2)) AS amount,
        priced.amount IS NULL OR coalesce(abs(cents) <= 9999999999, false) AS fits
    FROM priced
"""


def next_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next available ID for each stored table."""
    return keys.next_ids(Dataset(spark, data_dir).stored)


NEXT_IDS_SQL = "SELECT " + ", ".join(
    f"(SELECT coalesce(max({table.id}) + 1, 1) FROM app_{table.name}) AS next_{table.id}"
    for table in CORE_TABLES
)


def assign_event_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign consecutive IDs to incoming events in arrival order, starting after the highest stored ID."""
    data = Dataset(spark, data_dir)
    return keys.assign_ids(data.offered_events, data.events, EVENTS.id)


ASSIGN_EVENT_IDS_SQL = """
    SELECT DISTINCT arrival_id, event_id AS offered_event_id,
        (SELECT coalesce(max(event_id), 0) FROM app_events) + dense_rank() OVER (ORDER BY arrival_id) AS new_event_id
    FROM incoming_events
"""


def insert_new_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert incoming events twice to check idempotency, skipping existing IDs, and flag the appended rows."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(data, [EVENTS])
    initial_snapshot = warehouse.snapshot()
    for _ in range(2):
        loading.insert_new(warehouse, EVENTS, data.offered_events)
    parts = {
        False: initial_snapshot,
        True: warehouse.appended_since(initial_snapshot.version),
    }
    return union_by_name(
        part.read(EVENTS).withColumn("is_new", F.lit(is_new))
        for is_new, part in parts.items()
    )


INSERT_NEW_EVENTS_SQL = """
    SELECT * EXCLUDE (arrival_id, batch_no), arrival_id IS NOT NULL AS is_new
    FROM (FROM app_events UNION ALL BY NAME FROM incoming_events WHERE event_id IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrival_id NULLS FIRST) = 1
"""

# Recurse over the batches in order, tracking which have committed. The final CTE, ``gained``, holds the inserted rows.
_BATCH_LOAD_SQL = f"""
    RECURSIVE {INCOMING_ROWS_SQL},
    batches AS (SELECT batch_no, row_number() OVER (ORDER BY batch_no) AS turn FROM offers GROUP BY batch_no),
    candidates AS (
        FROM offers ANTI JOIN stored_ids USING (table_name, row_id)
        QUALIFY row_number() OVER (PARTITION BY table_name, batch_no, row_id ORDER BY arrival_id) = 1
    ),
    objections AS (
        SELECT DISTINCT batch_no, []::INT[] AS lifted_by FROM offers WHERE fault IS NOT NULL
        UNION
        SELECT batch_no, list_concat(
            (SELECT list(DISTINCT o.batch_no) FROM offers o
                WHERE o.table_name = c.table_name AND o.row_id = c.row_id AND o.batch_no < c.batch_no),
            (SELECT list(DISTINCT u.batch_no) FROM incoming_users u WHERE u.user_id = c.user_id),
            []::INT[]
        )
        FROM candidates c ANTI JOIN app_users USING (user_id)
    ),
    walk AS (
        SELECT 0::BIGINT AS turn, []::INT[] AS accepted
        UNION ALL
        SELECT b.turn,
            CASE WHEN EXISTS (
                FROM objections o
                WHERE o.batch_no = b.batch_no AND NOT list_has_any(o.lifted_by, list_append(w.accepted, b.batch_no))
            ) THEN w.accepted ELSE list_append(w.accepted, b.batch_no) END
        FROM walk w JOIN batches b ON b.turn = w.turn + 1
    ),
    accepted_batches AS (SELECT DISTINCT unnest(accepted) AS batch_no FROM walk),
    gained AS (
        FROM candidates SEMI JOIN accepted_batches USING (batch_no)
        QUALIFY row_number() OVER (PARTITION BY table_name, row_id ORDER BY batch_no) = 1
    )"""


def load_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each incoming batch atomically and return a load report by batch and table."""
    data = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(data)
    return loading.load_report(warehouse, loading.load_batches(warehouse, data.offered))


LOAD_REPORT_SQL = f"""
    WITH {_BATCH_LOAD_SQL}
    SELECT batch_no, table_name, batch_no IN (FROM accepted_batches) AS committed,
        (SELECT count(*) FROM offers WHERE table_name = b.table_name AND batch_no = b.batch_no) AS offered_rows,
        (SELECT count(*) FROM gained WHERE table_name = b.table_name AND batch_no = b.batch_no) AS inserted_rows,
        (SELECT count(*) FROM gained WHERE table_name = b.table_name AND batch_no <= b.batch_no)
            + (SELECT count(*) FROM stored_ids WHERE table_name = b.table_name) AS stored_rows
    FROM (SELECT batch_no, unnest(['users', 'events', 'orders']) AS table_name FROM batches) b
"""


def union_core_tables(tables: Tables) -> DataFrame:
    """Union the core tables into a common schema: table name, row ID, user ID, timestamp and amount (orders only)."""
    return union_by_name(
        df.select(
            F.lit(table.name).alias("table_name"),
            F.col(table.id).alias("row_id"),
            "user_id",
            F.col(table.time).alias("ts"),
            (
                "amount"
                if "amount" in table.columns
                else F.lit(None).cast(AMOUNT_TYPE).alias("amount")
            ),
        )
        for table, df in tables.declared()
    )


def load_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a mid-batch crash, restart and replay the load, and return the inserted rows."""
    data = Dataset(spark, data_dir)
    return union_core_tables(
        recovery.simulate_crash_recovery(scratch_warehouse(data), data.offered)
    )


LOADED_ROWS_SQL = f"""
    WITH {_BATCH_LOAD_SQL}
    SELECT table_name, row_id, user_id, ts, (cents * 0.01)::DECIMAL(10, 2) AS amount FROM gained
"""


def load_with_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid incoming rows, quarantine invalid ones, and return the outcome for each arrival."""
    data = Dataset(spark, data_dir)
    return quarantine.load_with_quarantine(scratch_warehouse(data), data.offered)


ARRIVAL_OUTCOMES_SQL = f"""
    WITH {INCOMING_ROWS_SQL},
    known AS (
        SELECT user_id FROM app_users UNION SELECT user_id FROM offers WHERE table_name = 'users' AND fault IS NULL
    ),
    screened AS (
        SELECT DISTINCT table_name, arrival_id, row_id,
            CASE WHEN fault IS NOT NULL THEN fault
                WHEN EXISTS (FROM stored_ids WHERE table_name = o.table_name AND row_id = o.row_id) THEN 'stored_id'
                WHEN user_id NOT IN (FROM known) THEN 'unknown_user' END AS reason
        FROM offers o
    )
    SELECT table_name, arrival_id, row_id,
        CASE WHEN reason IS NOT NULL THEN reason
            WHEN arrival_id > min(arrival_id) OVER (PARTITION BY table_name, row_id, reason) THEN 'repeated_id'
            ELSE 'inserted' END AS outcome
    FROM screened
"""


def warehouse_end_to_end(
    spark: SparkSession, data_dir: str, clock: datetime = REFERENCE_TIME
) -> DataFrame:
    """Run the full pipeline from an empty location and return conversion by channel over the loaded tables."""
    with models.using(spark, scratch_database()):
        results = end_to_end.run_warehouse(
            Dataset(spark, data_dir), scratch_folder(spark, "run"), clock
        )
    return results.channel_conversion


# The final CTEs, ``loaded_users``, ``loaded_events`` and ``loaded_orders``, hold the tables after all batches.
LOADED_TABLES_SQL = f"""{_BATCH_LOAD_SQL},
    loaded_users AS (
        FROM app_users UNION ALL BY NAME
        SELECT DISTINCT * FROM incoming_users SEMI JOIN (FROM gained WHERE table_name = 'users') USING (arrival_id)
    ),
    loaded_events AS (
        FROM app_events UNION ALL BY NAME
        SELECT DISTINCT * FROM incoming_events SEMI JOIN (FROM gained WHERE table_name = 'events') USING (arrival_id)
    ),
    loaded_orders AS (
        SELECT ts, amount FROM app_orders UNION ALL SELECT ts, cents * 0.01 FROM gained WHERE table_name = 'orders'
    )"""

LOADED_CHANNEL_CONVERSION_SQL = f"""
    WITH {LOADED_TABLES_SQL} FROM ({channel_conversion_sql("loaded_users", "loaded_events")})
"""


def ingest_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the collector's raw log, write the typed events and quarantine invalid lines."""
    store = scratch_store(spark, "event-log")
    quarantine.ingest_event_lines(store, Dataset(spark, data_dir).event_lines)
    return quarantine.read_ingested_lines(store)


def _json_id_sql(field: str) -> str:
    return f"try_cast(regexp_extract((object -> '{field}')::VARCHAR, '^-?[0-9]+$') AS BIGINT) AS {field}"


PARSED_LINES_SQL = rf"""
    WITH fields AS (
        SELECT line_id, {_json_id_sql("event_id")}, {_json_id_sql("user_id")},
            try_cast(
                regexp_extract(object ->> 'ts', '^\d\d\d\d-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{{1,6}})?$')
                AS TIMESTAMP
            ) AS ts,
            object ->> 'event_name' AS event_name, object ->> 'device' AS device, object ->> 'page' AS page
        FROM (SELECT DISTINCT line_id, try_cast(payload AS JSON) AS object FROM event_lines)
    ),
    accepted AS (
        FROM fields WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND year(ts) > 0 AND event_name IS NOT NULL
    )
    SELECT line_id, event_id IS NOT NULL AS is_valid, event_id, user_id, ts, event_name, device, page
    FROM (SELECT DISTINCT line_id FROM event_lines) LEFT JOIN accepted USING (line_id)
"""


def _get_database(spark: SparkSession) -> Database:
    """Return a PostgreSQL database if ``PGHOST`` is set, otherwise a new database embedded in the Spark process."""
    if "PGHOST" in os.environ:
        return Database.from_environment(spark)
    return Database.embedded(spark, scratch_folder(spark, "database"))


def database_guarded_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a database that enforces constraints, load the incoming batches, and return totals after each."""
    data = Dataset(spark, data_dir)
    database = replace(_get_database(spark), guarded=True)
    database_loading.fill_database(database, data.stored)
    return database_loading.load_database(database, data.offered)


DATABASE_TOTALS_SQL = f"""
    WITH fit_users AS (FROM app_users),
    fit_events AS (FROM app_events SEMI JOIN app_users USING (user_id)),
    fit_orders AS (FROM app_orders SEMI JOIN app_users USING (user_id) WHERE amount >= 0)
    FROM (
        WITH {_BATCH_LOAD_SQL.replace("app_", "fit_")},
        held AS (SELECT table_name, batch_no, cents FROM gained UNION ALL BY NAME SELECT table_name FROM stored_ids)
        SELECT b.batch_no, b.batch_no IN (FROM accepted_batches) AS committed,
            count(*) FILTER (table_name = 'users') AS stored_users,
            count(*) FILTER (table_name = 'events') AS stored_events,
            count(*) FILTER (table_name = 'orders') AS stored_orders,
            (coalesce(sum(cents), 0)::BIGINT * 0.01 + (SELECT coalesce(sum(amount), 0) FROM fit_orders))::DECIMAL(20, 2)
                AS stored_revenue
        FROM batches b LEFT JOIN held h ON coalesce(h.batch_no <= b.batch_no, true)
        GROUP BY b.batch_no
    )
"""


def database_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables to a database twice, read them back in parallel and return their fingerprints."""
    database = _get_database(spark)
    for _ in range(2):
        database.write(Dataset(spark, data_dir).stored)
    return quality.table_fingerprints(database.tables())


TABLE_FINGERPRINTS_SQL = """
    WITH cells AS (
        SELECT 'users' AS table_name, user_id AS id, created_at AS ts, [country, acquisition_channel] AS texts,
            NULL::DECIMAL(10, 2) AS amount
        FROM app_users
        UNION ALL SELECT 'events', event_id, ts, [event_name, device, page], NULL FROM app_events
        UNION ALL SELECT 'orders', order_id, ts, [], amount FROM app_orders
    )
    SELECT table_name, count(id) AS row_count, min(id) AS min_id, max(id) AS max_id, min(ts) AS first_ts,
        max(ts) AS last_ts, coalesce(sum(len(texts) - list_count(texts)), 0)::BIGINT AS null_values,
        coalesce(sum(strlen(array_to_string(texts, ''))), 0)::BIGINT AS text_bytes,
        sum(amount)::DECIMAL(20, 2) AS amount_total
    FROM (SELECT unnest(['users', 'events', 'orders']) AS table_name) LEFT JOIN cells USING (table_name)
    GROUP BY table_name
"""


def sample_warehouse(
    spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 42
) -> DataFrame:
    """Write a sample of users with all their events and orders, and return totals per sampled user."""
    sample = copies.write_sample(
        Dataset(spark, data_dir).stored, scratch_store(spark, "sample"), fraction, seed
    )
    return profiles.user_totals(sample)
