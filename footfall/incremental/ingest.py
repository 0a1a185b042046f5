"""Incremental event ingestion with deduplication by event id."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.incremental.state import get_partitions, read_new_rows
from footfall.operators.constraints import (
    MISSING_VALUE,
    UNKNOWN_USER,
    has_missing_value,
)
from footfall.operators.keys import (
    deduplicate_by_id,
    build_id_bitmaps,
    intersect_id_bitmaps,
)
from footfall.plans.quarantine import quarantine
from footfall.runtime import ScratchSpace, run_concurrently
from footfall.schema import EVENTS, Table
from footfall.sources.store import Transaction

# Lineage: maps each streamed event to the arrival id of its source row.
EVENT_ARRIVALS = Table(
    "event_arrivals", {"event_id": "bigint", "arrival_id": "bigint"}, key=("event_id",)
)

# Bitmap index of the stored ids. Ranges of 2 ** 24 ids are assigned to partitions round-robin.
EVENT_IDS = Table(
    "event_ids",
    {"word": "bigint", "bits": "bigint"},
    partition="pmod(shiftright(word, 18), 4096)",
)


def ingest_events(change: Transaction, offered: DataFrame, users: DataFrame) -> None:
    """Append the first valid row for each new id, record it in ``EVENT_ARRIVALS``, and quarantine invalid rows.

    The full incoming rows are joined only against the small sets of unknown users and already stored ids.
    """
    spark = offered.sparkSession
    with ScratchSpace(spark, "ingest") as scratch:
        unknown_users = (
            offered.select("user_id").distinct().join(users, "user_id", "left_anti")
        )
        unknown_users = scratch.materialize(
            unknown_users.withColumn("reason", F.lit(UNKNOWN_USER)), "unknown-users"
        )
        reason = F.when(has_missing_value(EVENTS), MISSING_VALUE).otherwise(
            F.col("reason")
        )
        flagged_events = offered.join(unknown_users, "user_id", "left").select(
            *offered.columns, reason.alias("reason")
        )

        existing_ids = scratch.materialize(
            _sync_and_lookup_ids(change, offered), "held-ids"
        )
        new_events = deduplicate_by_id(
            flagged_events.where("reason IS NULL"), EVENTS.id
        ).join(existing_ids, EVENTS.id, "left_anti")
        new_events = scratch.materialize(new_events, "new-events")
        append_tasks = (
            partial(change.append, table, new_events)
            for table in (EVENTS, EVENT_ARRIVALS)
        )
        run_concurrently(
            spark,
            [
                *append_tasks,
                partial(
                    quarantine,
                    change,
                    EVENTS,
                    flagged_events.where("reason IS NOT NULL"),
                ),
            ],
        )


def _sync_and_lookup_ids(change: Transaction, offered: DataFrame) -> DataFrame:
    """Sync ``EVENT_IDS`` with new appends from any loader, then look up the incoming ids, reading only their ranges."""
    appended_bitmaps = build_id_bitmaps(
        read_new_rows(change, EVENT_IDS, EVENTS).read(EVENTS), EVENTS.id
    ).drop("rows")
    existing_bitmaps = change.before.read_partitions(
        EVENT_IDS, get_partitions(EVENT_IDS, appended_bitmaps)
    )
    change.swap(
        EVENT_IDS,
        existing_bitmaps.union(appended_bitmaps)
        .groupBy("word")
        .agg(F.bit_or("bits").alias("bits")),
    )
    incoming_bitmaps = build_id_bitmaps(offered, EVENTS.id)
    return intersect_id_bitmaps(
        change.result().read_partitions(
            EVENT_IDS, get_partitions(EVENT_IDS, incoming_bitmaps)
        ),
        incoming_bitmaps,
        EVENTS.id,
    )
