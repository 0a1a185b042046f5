"""Incremental refresh of result tables as rows are appended to the warehouse.

The first refresh builds the result in full. Later refreshes merge only the rows appended since, by any
loader, and commit the checkpoint together with the result. A refresh is therefore idempotent and safe to
run at any time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.incremental.cohorts import RETENTION, add_to_retention
from footfall.incremental.daily import DAILY_KPIS, add_to_daily_kpis
from footfall.incremental.sessions import NUMBERED_SESSIONS, add_to_numbered_sessions
from footfall.incremental.state import read_new_rows
from footfall.operators.constraints import filter_valid_rows
from footfall.operators.frames import union_by_name
from footfall.operators.keys import new_rows
from footfall.runtime import ScratchSpace, run_concurrently
from footfall.schema import EVENTS, ORDERS, USERS, Table
from footfall.sources.warehouse import Warehouse


def refresh_daily_kpis(warehouse: Warehouse) -> None:
    """Refresh ``daily_kpis``, replacing only the days affected by new events and orders."""
    _refresh(warehouse, DAILY_KPIS, add_to_daily_kpis, EVENTS, ORDERS)


def refresh_sessions(warehouse: Warehouse) -> None:
    """Refresh ``numbered_sessions``, replacing only the sessions of users with new events."""
    _refresh(warehouse, NUMBERED_SESSIONS, add_to_numbered_sessions, EVENTS)


def refresh_retention(warehouse: Warehouse) -> None:
    """Refresh ``retention``, replacing only the cohorts affected by new users and events."""
    _refresh(warehouse, RETENTION, add_to_retention, USERS, EVENTS)


def _refresh(
    warehouse: Warehouse, target: Table, merge_fn: Callable[..., None], *sources: Table
) -> None:
    txn = warehouse.begin()
    unprocessed = read_new_rows(txn, target, *sources)
    if target.name not in txn.before.tables or unprocessed.folders:
        merge_fn(txn, *map(unprocessed.read, sources))
        warehouse.commit(txn)


def append_valid_rows(
    warehouse: Warehouse, incoming: Mapping[Table, DataFrame]
) -> None:
    """Append the first valid row for each new id in a single transaction.

    Invalid rows are dropped, and the foreign key to users is not checked.
    """
    _append(warehouse, _get_new_valid_rows(warehouse, incoming, "arrival_id"))


def append_valid_batches(
    warehouse: Warehouse, incoming: Mapping[Table, DataFrame]
) -> Iterator[int]:
    """Like ``append_valid_rows``, but commit in ascending ``batch_no`` order, yielding each number after its commit.

    No batch can be rejected here, so rows are deduplicated up front and existing ids are looked up only once.
    """
    new_dfs = _get_new_valid_rows(
        warehouse, incoming, "batch_no", "arrival_id"
    ).values()
    with ScratchSpace(warehouse.spark, "append") as scratch:
        staged_dfs = run_concurrently(
            warehouse.spark,
            (partial(scratch.materialize, df, "new-rows") for df in new_dfs),
        )
        for (batch_no,) in sorted(
            union_by_name(df.select("batch_no") for df in staged_dfs)
            .distinct()
            .collect()
        ):
            batch_dfs = (df.where(F.col("batch_no") == batch_no) for df in staged_dfs)
            _append(warehouse, dict(zip(incoming, batch_dfs, strict=True)))
            yield batch_no


def _get_new_valid_rows(
    warehouse: Warehouse, incoming: Mapping[Table, DataFrame], *order_by: str
) -> dict[Table, DataFrame]:
    snapshot = warehouse.snapshot()
    return {
        table: new_rows(
            filter_valid_rows(df, table), snapshot.read(table), table.id, order_by
        )
        for table, df in incoming.items()
    }


def _append(warehouse: Warehouse, dfs_by_table: Mapping[Table, DataFrame]) -> None:
    with warehouse.change() as txn:
        run_concurrently(
            warehouse.spark,
            (partial(txn.append, *pair) for pair in dfs_by_table.items()),
        )
