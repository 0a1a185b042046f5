"""Shared helpers for maintaining incremental results."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime, time
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import to_day
from footfall.runtime import ScratchSpace
from footfall.schema import Table
from footfall.sources.store import Transaction, Snapshot, TimeSpan

# Keeps the filter on stored rows small enough for predicate pushdown.
_MAX_SPANS = 16
_CHECKPOINT_KEY = "read_up_to"


class AffectedDays(NamedTuple):
    """The days affected by an incremental batch."""

    days: list[date]

    def spans(self, margin_days: int = 0) -> list[TimeSpan]:
        """Return up to ``_MAX_SPANS`` time spans covering the days plus a margin, split at the largest gaps.

        With a single span, one device with a reset clock could force a scan of the entire history.
        """
        ordinals = sorted(day.toordinal() for day in self.days)
        gaps = [
            (before, after)
            for before, after in pairwise(ordinals)
            if after - before > 2 * margin_days + 1
        ]
        largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: _MAX_SPANS - 1]
        bounds = sorted(
            [
                *ordinals[:1],
                *(bound for gap in largest_gaps for bound in gap),
                *ordinals[-1:],
            ]
        )
        return [
            TimeSpan(
                datetime.fromordinal(max(first - margin_days, 1)),
                datetime.combine(
                    date.fromordinal(min(last + margin_days, date.max.toordinal())),
                    time.max,
                ),
            )
            for first, last in zip(bounds[::2], bounds[1::2], strict=True)
        ]


def get_affected_days(df: DataFrame, column: str = "ts") -> AffectedDays:
    """Return the distinct days in a timestamp column. Collects one row per day to the driver."""
    return AffectedDays(
        [day for (day,) in df.select(to_day(column)).distinct().collect()]
    )


def get_partitions(table: Table, df: DataFrame) -> set[str]:
    """Return the partitions of ``table`` that the rows of ``df`` belong to."""
    return {
        name
        for (name,) in df.selectExpr(f"CAST({table.partition_by} AS STRING)")
        .distinct()
        .collect()
    }


def get_day_partitions_between(
    df: DataFrame, start_ts: Column, end_ts: Column
) -> set[str]:
    """Return the daily partitions covered by any row's range from ``start_ts`` to ``end_ts``, inclusive."""
    date_ranges = df.select(
        to_day(start_ts).alias("first"), to_day(end_ts).alias("last")
    ).distinct()
    days = date_ranges.select(
        "first",
        F.explode(F.sequence(F.lit(0), F.datediff("last", "first"))).alias("later"),
    )
    return {
        name
        for (name,) in days.select(
            F.date_add("first", "later").cast("string")
        ).collect()
    }


def partition_by_month(column: str) -> str:
    """Return a monthly partition expression, for aggregate tables too small to partition by day."""
    return f"trunc(CAST({column} AS DATE), 'month')"


def read_new_rows(txn: Transaction, consumer: Table, *sources: Table) -> Snapshot:
    """Return the rows added to ``sources`` since the last committed checkpoint of ``consumer``, and advance it.

    Returns all rows if there is no checkpoint yet.
    """
    checkpoints = dict(txn.progress.get(_CHECKPOINT_KEY, {}))
    new_folders = []
    for source in sources:
        versions = checkpoints.get(source.name, {})
        new_folders += (
            txn.before.only(txn.before.folders_of(source))
            .since(versions.get(consumer.name, 0))
            .folders
        )
        checkpoints[source.name] = versions | {consumer.name: txn.before.version}
    txn.progress[_CHECKPOINT_KEY] = checkpoints
    return txn.before.only(new_folders)


def get_min_consumed_commit(snapshot: Snapshot, source: Table) -> int:
    """Return the latest commit of ``source`` that every ``read_new_rows`` consumer has already read."""
    return min(
        snapshot.progress.get(_CHECKPOINT_KEY, {}).get(source.name, {}).values(),
        default=snapshot.version,
    )


def user_days_table(name: str) -> Table:
    """Define a state table of active user-days. Each result needs its own because results advance independently."""
    return Table(
        name, {"user_id": "bigint", "day": "date"}, key=("user_id", "day"), time="day"
    )


def insert_new_rows(
    txn: Transaction, table: Table, df: DataFrame, affected_days: AffectedDays
) -> DataFrame:
    """Append and return the distinct rows of ``df`` whose key is not already in the table.

    Spark can only broadcast the right side of a semi or anti join. Filtering the stored rows to the incoming
    keys first avoids shuffling them when the batch is small.
    """
    key_cols = list(table.key)
    incoming = df.distinct()
    existing = txn.before.read(table, affected_days.spans()).join(
        incoming, key_cols, "left_semi"
    )
    return txn.append(table, incoming.join(existing, key_cols, "left_anti"))


def merge_aggregates(
    txn: Transaction,
    table: Table,
    partial_aggs: DataFrame,
    merge_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Merge partial aggregates (a few rows per key) into ``table``, overwriting only the affected partitions."""
    with ScratchSpace(partial_aggs.sparkSession, "totals") as scratch:
        partial_aggs = scratch.materialize(partial_aggs, "partial")
        existing = txn.before.read_partitions(
            table, get_partitions(table, partial_aggs)
        )
        txn.swap(
            table,
            merge_fn(existing.unionByName(partial_aggs, allowMissingColumns=True)),
        )
