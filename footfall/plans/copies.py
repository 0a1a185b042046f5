"""Derived copies of the tables: a deduplicated event log and a user-level sample. Sources are never modified."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from footfall.functions.draws import KeyedRandom
from footfall.operators.quality import split_duplicate_events, drop_orphans
from footfall.plans.reports import write_results
from footfall.runtime import ScratchSpace, run_concurrently
from footfall.schema import Tables
from footfall.sources.store import Store


def write_clean_events(events: DataFrame, store: Store) -> DataFrame:
    """Write deduplicated events to ``clean_events`` and duplicates to ``dropped_events``; return the clean events."""
    with ScratchSpace(store.spark, "cleaning") as scratch:
        deduplicated, duplicates = split_duplicate_events(events, scratch.materialize)
        return write_results(
            store, {"clean_events": deduplicated, "dropped_events": duplicates}
        )["clean_events"]


def sample_users(tables: Tables, fraction: float = 0.1, seed: int = 42) -> Tables:
    """Sample a fraction of users with all their rows, keeping sessions, funnels and retention intact.

    Sampling depends only on the seed and user ID, so each table is filtered during its scan.
    The orphan check then runs only on the sampled rows.
    """
    users, *fact_tables = tables.where(
        KeyedRandom(seed, "user_id").chance("sampled", fraction)
    )
    return Tables(users, *(drop_orphans(df, users) for df in fact_tables))


def write_sample(
    tables: Tables, store: Store, fraction: float = 0.1, seed: int = 42
) -> Tables:
    """Write a sample, overwriting any existing one, and read it back. The location can be opened as a warehouse."""
    sample = sample_users(tables, fraction, seed)
    with store.change() as transaction:
        return Tables(
            *run_concurrently(
                store.spark,
                (partial(transaction.replace, *pair) for pair in sample.declared()),
            )
        )
