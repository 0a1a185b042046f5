"""Crash simulation for verifying that a load recovers on real storage and data."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from footfall.plans.loading import check_rows, load_batch, load_batches
from footfall.schema import Tables
from footfall.sources.warehouse import Warehouse, read_core_tables

log = logging.getLogger(__name__)


class SimulatedCrash(RuntimeError):
    """Raised to simulate a crash of the load job."""


def load_until_crash(
    warehouse: Warehouse, incoming: Tables, crash_batch_no: int
) -> None:
    """Load batches and simulate a crash in batch ``crash_batch_no``, between writing its users and its events.

    Raises ``ValueError`` if that batch never reaches the crash point.
    """

    def inject_crash(batch_no: int) -> None:
        if batch_no == crash_batch_no:
            raise SimulatedCrash

    try:
        load_batches(warehouse, incoming, after_users=inject_crash)
    except SimulatedCrash:
        log.info("Stopped halfway through batch %d", crash_batch_no)
    else:
        raise ValueError(
            f"The load never wrote batch {crash_batch_no}, so it could not be stopped there."
        )


def simulate_crash_recovery(warehouse: Warehouse, incoming: Tables) -> Tables:
    """Crash a load, resume it from persisted state only, replay the committed batches and return the appended rows.

    The result matches an uninterrupted run. The crash is injected in the middle batch of those that get written,
    which are all batches that pass row-level validation.
    """
    start_version = warehouse.version
    valid_batch_nos = [
        outcome.batch_no for outcome in check_rows(incoming) if not outcome.faults
    ]
    if valid_batch_nos:
        load_until_crash(
            warehouse, incoming, valid_batch_nos[len(valid_batch_nos) // 2]
        )

    reopened = Warehouse(warehouse.spark, warehouse.location)
    committed_batch_nos = [
        outcome.batch_no
        for outcome in load_batches(reopened, incoming)
        if outcome.committed
    ]
    load_batch(reopened, incoming.where(F.col("batch_no").isin(committed_batch_nos)))
    return read_core_tables(reopened.appended_since(start_version))
