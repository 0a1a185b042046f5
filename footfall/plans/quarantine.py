"""Loading with row-level validation: valid rows are inserted and invalid rows quarantined without failing the batch."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.constraints import (
    BAD_AMOUNT,
    MISSING_VALUE,
    UNKNOWN_USER,
    cast_to_schema,
    row_violation,
)
from footfall.operators.frames import union_by_name
from footfall.operators.keys import deduplicate_by_id, held_ids
from footfall.operators.quality import unknown_users
from footfall.runtime import ScratchSpace, materialize, run_concurrently
from footfall.schema import EVENT_LINES, EVENTS, ORDERS, USERS, Table, Tables
from footfall.sources.event_log import parse_event_lines
from footfall.sources.store import Transaction, Store
from footfall.sources.warehouse import Warehouse

STORED_ID = "stored_id"
DUPLICATE_ID = "repeated_id"
INSERTED = "inserted"

LOGGED_EVENTS = Table(
    "logged_events", {"line_id": "bigint"} | EVENTS.columns, key=("line_id",), time="ts"
)
QUARANTINED_LINES = Table("quarantined_lines", EVENT_LINES.columns, key=("line_id",))


def quarantine(change: Transaction, table: Table, invalid_df: DataFrame) -> None:
    """Append invalid rows, unmodified and with their ``reason``, to ``quarantined_<table>`` once per ``arrival_id``."""
    target = Table.like(f"quarantined_{table.name}", invalid_df)
    deduped_df = invalid_df.dropDuplicates(["arrival_id"])
    change.append(
        target, deduped_df.join(change.before.read(target), "arrival_id", "left_anti")
    )


def load_with_quarantine(warehouse: Warehouse, offered: Tables) -> DataFrame:
    """Load all valid rows in one transaction, regardless of batch, and return the ``outcome`` per ``arrival_id``.

    The outcome is the first that applies of ``missing_value``, ``bad_amount``, ``stored_id``, ``unknown_user``,
    ``repeated_id`` (an earlier row with the same id is inserted) and ``inserted``, so an invalid row never
    blocks a later valid one. Existing and duplicate ids are not violations and are not quarantined.
    """
    with ScratchSpace(
        warehouse.spark, "quarantine"
    ) as scratch, warehouse.change() as change:
        load_table = partial(_validate_and_insert, change, scratch)
        user_outcomes = load_table(USERS, offered.users)
        users = change.result().read(USERS)
        facts = ((EVENTS, offered.events), (ORDERS, offered.orders))
        fact_outcomes = run_concurrently(
            warehouse.spark, (partial(load_table, *fact, users) for fact in facts)
        )
        return materialize(union_by_name([user_outcomes, *fact_outcomes]), "outcomes")


def _with_rejection_reason(
    offered: DataFrame, table: Table, existing_ids: DataFrame, users: DataFrame | None
) -> DataFrame:
    """Add each row's rejection ``reason``, which is null if the row can be inserted, subject to deduplication."""
    flagged_df = offered.join(
        existing_ids.withColumn("_stored", F.lit(STORED_ID)), table.id, "left"
    )
    reasons = [row_violation(table), F.col("_stored")]
    if users is not None:
        unknown_users_df = unknown_users(offered, users).withColumn(
            "_unknown", F.lit(UNKNOWN_USER)
        )
        flagged_df = flagged_df.join(unknown_users_df, "user_id", "left")
        reasons.append(F.col("_unknown"))
    return flagged_df.select(*offered.columns, F.coalesce(*reasons).alias("reason"))


def _validate_and_insert(
    change: Transaction,
    scratch: ScratchSpace,
    table: Table,
    offered: DataFrame,
    users: DataFrame | None = None,
) -> DataFrame:
    """Insert new valid rows, quarantine invalid rows and return the outcome per ``arrival_id``.

    The validation result is materialized so that its joins run once, in a plan where Spark can split skewed keys.
    """
    existing_ids = scratch.materialize(
        held_ids(change.before.read(table), offered, table.id), "held-ids"
    )
    flagged_df = scratch.materialize(
        _with_rejection_reason(offered, table, existing_ids, users), "screened"
    )
    eligible_df = flagged_df.where(F.col("reason").isNull())
    invalid_df = flagged_df.where(
        F.col("reason").isin(MISSING_VALUE, BAD_AMOUNT, UNKNOWN_USER)
    )
    run_concurrently(
        offered.sparkSession,
        [
            partial(
                change.append,
                table,
                deduplicate_by_id(cast_to_schema(eligible_df, table), table.id),
            ),
            partial(quarantine, change, table, invalid_df),
        ],
    )
    first_arrivals_df = eligible_df.groupBy(table.id).agg(
        F.min("arrival_id").alias("arrival_id")
    )
    return (
        flagged_df.select("arrival_id", F.col(table.id).alias("row_id"), "reason")
        .distinct()
        .join(
            first_arrivals_df.select("arrival_id", F.lit(INSERTED).alias("_won")),
            "arrival_id",
            "left",
        )
        .select(
            F.lit(table.name).alias("table_name"),
            "arrival_id",
            "row_id",
            F.coalesce("reason", "_won", F.lit(DUPLICATE_ID)).alias("outcome"),
        )
    )


def ingest_event_lines(store: Store, lines: DataFrame) -> None:
    """Store valid raw log lines as typed events and quarantine invalid lines with their payload.

    Ingestion is idempotent: each line is stored once, even if it is duplicated or redelivered.
    """
    with ScratchSpace(store.spark, "event-lines") as scratch, store.change() as change:
        existing_ids = union_by_name(
            change.before.read(t).select("line_id")
            for t in (LOGGED_EVENTS, QUARANTINED_LINES)
        )
        new_lines = lines.distinct().join(
            held_ids(existing_ids, lines, "line_id"), "line_id", "left_anti"
        )
        is_invalid = ~F.col("is_valid")
        parsed_df = parse_event_lines(new_lines).withColumn(
            "payload", F.when(is_invalid, F.col("payload"))
        )
        parsed_df = scratch.materialize(parsed_df, "parsed-lines")
        change.append(LOGGED_EVENTS, parsed_df.where("is_valid"))
        change.append(QUARANTINED_LINES, parsed_df.where(is_invalid))


def read_ingested_lines(store: Store) -> DataFrame:
    """Return every ingested line with ``is_valid`` and its event columns, which are null for quarantined lines."""
    snapshot = store.snapshot()
    valid_df = snapshot.read(LOGGED_EVENTS).select(
        "line_id", F.lit(True).alias("is_valid"), *EVENTS.columns
    )
    invalid_df = snapshot.read(QUARANTINED_LINES).select(
        "line_id", F.lit(False).alias("is_valid")
    )
    return valid_df.unionByName(invalid_df, allowMissingColumns=True)
