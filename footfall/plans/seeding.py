"""Demo seed data with timestamps expressed as days before a reference time, so it always looks recent."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import at
from footfall.operators.frames import create_literal_df
from footfall.plans.loading import BatchOutcome, load_batch
from footfall.runtime import current_time
from footfall.schema import CORE_TABLES, Table, Tables
from footfall.sources.warehouse import Warehouse

# A demo dataset small enough to verify by hand. Columns match the table schemas, with days_ago replacing the timestamp.
DEMO_USERS = (
    (1, 0, "SG", "tiktok"),
    (2, 10, "SG", "instagram"),
    (3, 9, "MY", "google"),
    (4, 8, "ID", "tiktok"),
    (5, 7, "SG", "referral"),
)
DEMO_EVENTS = (
    (1, 1, 0, "view_product", "ios", "/product/123"),
    (2, 2, 9, "view_product", "android", "/product/111"),
    (3, 2, 9, "add_to_cart", "android", "/cart"),
    (4, 2, 9, "purchase", "android", "/checkout"),
    (5, 3, 8, "view_product", "ios", "/product/222"),
    (6, 3, 8, "add_to_cart", "ios", "/cart"),
    (7, 4, 7, "view_product", "ios", "/product/333"),
    (8, 5, 6, "view_product", "android", "/product/444"),
    (9, 5, 6, "purchase", "android", "/checkout"),
)
DEMO_ORDERS = (
    (1, 1, 0, Decimal("19.90")),
    (2, 2, 9, Decimal("39.90")),
    (3, 5, 6, Decimal("12.50")),
)


def build_relative_tables(
    spark: SparkSession,
    users: Sequence[tuple] = (),
    events: Sequence[tuple] = (),
    orders: Sequence[tuple] = (),
) -> Tables:
    """Build tables from literal rows in schema column order, with an integer ``days_ago`` replacing the timestamp."""

    def create_df(table: Table, rows: Sequence[tuple]) -> DataFrame:
        columns = dict(
            ("days_ago", "int") if column[0] == table.time else column
            for column in table.columns.items()
        )
        return create_literal_df(spark, columns, rows)

    return Tables(*map(create_df, CORE_TABLES, (users, events, orders)))


def build_demo_tables(spark: SparkSession) -> Tables:
    """Build the demo tables for use with ``load_relative``."""
    return build_relative_tables(spark, DEMO_USERS, DEMO_EVENTS, DEMO_ORDERS)


def resolve_times(relative_tables: Tables, reference_time: datetime) -> Tables:
    """Convert ``days_ago`` to timestamps. Negative values fall after ``reference_time``."""
    timestamp = at(reference_time) - F.col("days_ago") * F.lit(timedelta(days=1))
    return relative_tables.map(
        lambda table, df: df.withColumn(table.time, timestamp).select(*table.columns)
    )


def load_relative(
    warehouse: Warehouse,
    relative_tables: Tables,
    reference_time: datetime | None = None,
) -> BatchOutcome:
    """Resolve relative times against a single reference time and load the rows as one batch. Reloading is a no-op."""
    return load_batch(
        warehouse,
        resolve_times(relative_tables, reference_time or current_time(warehouse.spark)),
    )
