"""Populate a warehouse with synthetic test data."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import DEFAULT_FUNNEL_STEPS, named
from footfall.operators.frames import create_literal_df, union_by_name
from footfall.operators.keys import has_duplicate_ids, next_ids
from footfall.operators.quality import find_duplicates
from footfall.operators.synthetic import (
    DEFAULT_CHANNELS,
    DEFAULT_BEHAVIOUR,
    BehaviourConfig,
    generate_events,
    generate_orders,
    generate_users,
    generate_visits,
)
from footfall.plans.loading import BatchOutcome, commit_if_sound
from footfall.runtime import current_time, run_concurrently
from footfall.schema import CHANNEL_PROFILES, EVENTS, ORDERS, USERS, Table, Tables
from footfall.sources.warehouse import Warehouse, read_core_tables


def add_synthetic_batch(
    warehouse: Warehouse,
    user_count: int = 2000,
    as_of: datetime | None = None,
    seed: int = 42,
    channel_profiles: DataFrame | None = None,
    behaviour: BehaviourConfig = DEFAULT_BEHAVIOUR,
) -> BatchOutcome:
    """Generate users, events and orders with IDs above the existing ones, and load them as one batch."""
    as_of = as_of or current_time(warehouse.spark)
    if channel_profiles is None:
        channel_profiles = create_literal_df(
            warehouse.spark, CHANNEL_PROFILES.columns, DEFAULT_CHANNELS
        )
    transaction = warehouse.begin()
    first_user_id, first_event_id, first_order_id = next_ids(
        read_core_tables(transaction.before)
    ).first()

    users = transaction.append(
        USERS,
        generate_users(
            channel_profiles, user_count, first_user_id, as_of, seed, behaviour
        ),
    )
    visits = generate_visits(users, as_of, seed, behaviour)
    events = transaction.append(
        EVENTS,
        generate_events(
            visits, channel_profiles, first_event_id, seed, behaviour, first_user_id
        ),
    )
    orders = transaction.append(
        ORDERS, generate_orders(events, first_order_id, seed, behaviour)
    )
    return commit_if_sound(warehouse, transaction, Tables(users, events, orders))


def _count_duplicate_ids(table: Table, rows: DataFrame) -> int:
    """Count duplicate IDs. A cheap check on the packed IDs skips the full group-by when there are none."""
    return (
        find_duplicates(rows, table.key).count()
        if has_duplicate_ids(rows, table.id)
        else 0
    )


def audit_batch(warehouse: Warehouse, since_commit: int) -> DataFrame:
    """Return a one-row audit of data generated after ``since_commit``. The last three counts are 0 for a valid batch."""
    added = read_core_tables(warehouse.appended_since(since_commit))
    stored = warehouse.tables()
    duplicate_count = sum(
        run_concurrently(
            warehouse.spark,
            (partial(_count_duplicate_ids, *pair) for pair in stored.declared()),
        )
    )
    referenced_users = (
        union_by_name([added.events.select("user_id"), added.orders.select("user_id")])
        .groupBy("user_id")
        .count()
    )
    orphan_count = referenced_users.join(added.users, "user_id", "left_anti").agg(
        F.zeroifnull(F.sum("count"))
    )

    def count_rows(rows: DataFrame) -> Column:
        return rows.agg(F.count("*")).scalar()

    return next_ids(read_core_tables(warehouse.snapshot(since_commit))).withColumns(
        {
            "users_added": count_rows(added.users),
            "events_added": count_rows(added.events),
            "orders_added": count_rows(added.orders),
            "unmatched_purchases": count_rows(
                added.events.where(named(DEFAULT_FUNNEL_STEPS.purchase))
            )
            - count_rows(added.orders),
            "repeated_ids": F.lit(duplicate_count).cast("bigint"),
            "orphan_rows": orphan_count.scalar(),
        }
    )
