"""Data-quality checks and table profiles. Each check returns the failing rows, so an empty result means it passed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import at
from footfall.operators.frames import create_literal_df, union_by_name
from footfall.runtime import materialize
from footfall.schema import TOTAL_TYPE, Table, Tables

# Deduplication key: events that match on these columns record the same action, regardless of their ids.
ACTION_KEY = ("user_id", "ts", "event_name")

# How far in the future a timestamp may be before it is considered invalid.
CLOCK_SKEW_TOLERANCE = timedelta(minutes=5)

# An action with more than this share of all events is a hot key, too large for a single task.
_HOT_KEY_SHARE = 0.0001

# Target partition size, small enough to sort in memory.
_EVENTS_PER_TASK = 500_000


def find_null_rows(rows: DataFrame, column: str) -> DataFrame:
    """Return rows where ``column`` is null."""
    return rows.where(F.col(column).isNull())


def find_negative_rows(rows: DataFrame, column: str = "amount") -> DataFrame:
    """Return rows where ``column`` is negative. Null, NaN and -0.0 do not count as negative."""
    return rows.where(F.col(column) < 0)


def find_future_rows(
    rows: DataFrame,
    as_of: datetime | None = None,
    tolerance: timedelta = CLOCK_SKEW_TOLERANCE,
) -> DataFrame:
    """Return rows whose timestamp is strictly later than ``as_of`` plus ``tolerance``."""
    return rows.where(F.col("ts") > at(as_of) + F.lit(tolerance))


def unknown_users(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Return each distinct ``user_id`` in ``rows`` that is null or missing from ``users``.

    The result is computed eagerly from that column alone and is small or empty for healthy data. Joining against
    it instead of all users lets Spark filter wide rows without shuffling them by user.
    """
    user_ids = rows.select("user_id").distinct()
    return materialize(
        user_ids.join(users.select("user_id").distinct(), "user_id", "left_anti"),
        "unknown-users",
    )


def find_orphans(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Return rows whose ``user_id`` is null or missing from ``users``."""
    return rows.join(
        unknown_users(rows, users).toDF("_unknown"),
        F.equal_null("user_id", "_unknown"),
        "left_semi",
    )


def drop_orphans(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Keep only rows whose ``user_id`` exists in ``users``."""
    return rows.join(
        unknown_users(rows, users).toDF("_unknown"),
        F.equal_null("user_id", "_unknown"),
        "left_anti",
    )


def find_duplicates(rows: DataFrame, keys: Sequence[str] = ACTION_KEY) -> DataFrame:
    """Return each duplicated combination of ``keys`` with its row count ``cnt``. Nulls are treated as equal."""
    return rows.groupBy(*keys).agg(F.count("*").alias("cnt")).where(F.col("cnt") > 1)


def aggregate_actions(events: DataFrame) -> DataFrame:
    """Return one row per action with its event count and its minimum and maximum event id."""
    return events.groupBy(*ACTION_KEY).agg(
        F.count("*").alias("cnt"),
        F.min("event_id").alias("first_event_id"),
        F.max("event_id").alias("last_event_id"),
    )


def split_duplicate_events(
    events: DataFrame,
    materialize_fn: Callable[[DataFrame, str], DataFrame] = materialize,
) -> tuple[DataFrame, DataFrame]:
    """Split events into deduplicated rows (the lowest id per action) and dropped duplicates.

    Retained rows gain ``copies``, the action's original row count, and duplicates gain ``kept_event_id``.
    Events are shuffled once, range-partitioned by time, and both outputs read the result of ``materialize_fn``.
    """
    annotated_df = materialize_fn(_with_duplicate_stats(events), "matched-events")
    is_duplicate = F.col("event_id") > F.col("first_event_id")
    deduplicated_df = annotated_df.where(F.col("cnt").isNull() | ~is_duplicate)
    return (
        deduplicated_df.select(
            *events.columns, F.coalesce("cnt", F.lit(1)).alias("copies")
        ),
        annotated_df.where(is_duplicate).select(
            *events.columns, F.col("first_event_id").alias("kept_event_id")
        ),
    )


def _with_duplicate_stats(events: DataFrame) -> DataFrame:
    """Add each action's ``cnt`` and ``first_event_id``. Both are null if it is unique or its key contains a null.

    Duplicates are counted with a window. To avoid skew, hot keys are pre-aggregated and their rows salted by event id.
    """
    has_null_key = reduce(or_, map(F.isnull, ACTION_KEY))
    partition_cols = ["ts", "user_id", "event_name", "_apart"]
    action_window = Window.partitionBy(*partition_cols)
    num_partitions = max(
        events.sparkSession.sparkContext.defaultParallelism,
        events.count() // _EVENTS_PER_TASK,
    )
    partitioned_df = (
        events.join(F.broadcast(_find_hot_actions(events)), list(ACTION_KEY), "left")
        .withColumn(
            "_apart", F.when(F.isnotnull("cnt") | has_null_key, F.col("event_id"))
        )
        .repartitionByRange(num_partitions, *partition_cols)
        .withColumns(
            {
                "_cnt": F.count("*").over(action_window),
                "_first_event_id": F.min("event_id").over(action_window),
            }
        )
    )
    has_duplicates = (F.col("_cnt") > 1) & ~has_null_key
    stat_cols = (
        F.coalesce(name, F.when(has_duplicates, F.col(f"_{name}"))).alias(name)
        for name in ("cnt", "first_event_id")
    )
    return partitioned_df.select(*events.columns, *stat_cols)


def _find_hot_actions(events: DataFrame) -> DataFrame:
    """Return exact counts for up to about ``1 / _HOT_KEY_SHARE`` duplicated actions, including all above that share."""
    key_hash = F.xxhash64(*ACTION_KEY)
    (candidate_hashes,) = (
        events.select(key_hash.alias("digest"))
        .freqItems(["digest"], _HOT_KEY_SHARE)
        .first()
    )
    candidates_df = create_literal_df(
        events.sparkSession, {"_digest": "bigint"}, zip(candidate_hashes)
    )
    action_counts = aggregate_actions(
        events.join(
            F.broadcast(candidates_df), key_hash == F.col("_digest"), "left_semi"
        )
    )
    return materialize(action_counts.where(F.col("cnt") > 1), "crowded-actions")


def _fingerprint(table: Table, rows: DataFrame) -> DataFrame:
    null_counts = [F.count_if(F.col(name).isNull()) for name in table.columns]
    text_bytes = [
        F.zeroifnull(F.sum(F.octet_length(name)))
        for name, sql_type in table.columns.items()
        if sql_type == "string"
    ]
    amount_total = F.sum("amount") if "amount" in table.columns else F.lit(None)
    return rows.agg(
        F.lit(table.name).alias("table_name"),
        F.count("*").alias("row_count"),
        F.min(table.id).alias("min_id"),
        F.max(table.id).alias("max_id"),
        F.min(table.time).alias("first_ts"),
        F.max(table.time).alias("last_ts"),
        sum(null_counts).alias("null_values"),
        sum(text_bytes, F.lit(0)).cast("bigint").alias("text_bytes"),
        amount_total.cast(TOTAL_TYPE).alias("amount_total"),
    )


def table_fingerprints(tables: Tables) -> DataFrame:
    """Return one row of summary statistics per table, for reconciling a copy against its source."""
    return union_by_name(tables.map(_fingerprint))


def table_profile(tables: Tables) -> DataFrame:
    """Return the row count and time range of each table."""
    return table_fingerprints(tables).select(
        "table_name", "row_count", "first_ts", "last_ts"
    )
