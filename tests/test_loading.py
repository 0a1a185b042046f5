"""Tests for warehouse loads: inserted rows, rejected rows and reported outcomes."""

from __future__ import annotations

import pytest

from footfall.plans import quarantine, recovery, seeding
from footfall.schema import USERS
from footfall.sources.warehouse import Warehouse
from tests.helpers import collect_sorted, make_timestamp


def count_table_rows(warehouse: Warehouse) -> list[int]:
    return [df.count() for df in warehouse.tables()]


def test_load_preserves_existing_rows_and_deduplicates_ids(spark, warehouse):
    seeding.load_relative(
        warehouse,
        seeding.build_relative_tables(spark, [(1, 2, "XB", None), (1, 2, "XA", None)]),
        make_timestamp(),
    )
    conflicting_tables = seeding.build_relative_tables(spark, [(1, 0, "XC", "ads")])
    assert not seeding.load_relative(warehouse, conflicting_tables).inserted
    assert (collect_sorted(warehouse.tables().users), warehouse.version) == (
        [(1, make_timestamp(on_day=-2), "XA", None)],
        1,
    )


def test_crash_simulation_interrupts_load_with_single_valid_batch(
    make, warehouse, caplog
):
    caplog.set_level("INFO", "footfall")
    inserted = recovery.simulate_crash_recovery(
        warehouse, make.offer(users=[(1, 1, None), (2, 2, make_timestamp())])
    )
    assert "Stopped halfway through batch 2" in caplog.messages and collect_sorted(
        inserted.users, "user_id"
    ) == [(2,)]


def test_quarantine_preserves_raw_values_and_does_not_block_later_rows(make, warehouse):
    incoming = make.offer(
        users=[(1, 1, None), (1, 1, make_timestamp()), (1, 2, None)],
        orders=[
            (1, 5, user, make_timestamp(), amount)
            for user, amount in ((1, -0.005), (2, 1.0), (1, 1.005), (1, 9.0))
        ],
    )
    outcomes_df = quarantine.load_with_quarantine(warehouse, incoming).where(
        "table_name = 'orders'"
    )
    expected = ["bad_amount", "unknown_user", "inserted", "repeated_id"]
    assert collect_sorted(outcomes_df, "arrival_id", "outcome") == list(
        enumerate(expected, start=1)
    )

    quarantine.load_with_quarantine(warehouse, incoming)
    assert collect_sorted(warehouse.tables().orders) == [
        (5, 1, make_timestamp(), "1.01")
    ]
    quarantined_orders = warehouse.read("quarantined_orders")
    quarantined_users = warehouse.read("quarantined_users")
    assert collect_sorted(quarantined_orders, "amount", "reason") == [
        (-0.005, "bad_amount"),
        (1, "unknown_user"),
    ]
    assert collect_sorted(quarantined_users, "user_id", "reason") == [
        (1, "missing_value"),
        (2, "missing_value"),
    ]
