"""Transitions between consecutive steps within a session."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.operators.sessions import (
    SESSION_GAP,
    SLOT_KEY,
    assign_session_ids,
    session_slot,
)
from footfall.runtime import ScratchSpace


def get_session_transitions(
    steps: DataFrame,
    scratch: ScratchSpace,
    gap: timedelta = SESSION_GAP,
    steps_per_piece: int = 1_000_000,
) -> DataFrame:
    """Return each non-null ``value`` with its ``user_id`` and the session's next value (``following``), if any.

    ``steps`` must also have ``ts`` and a ``turn`` column that breaks timestamp ties. Rows with a null value extend
    their session but do not count as steps.

    Each user's rows are sorted in chunks, and the last step of each chunk is linked to the first step of the next.
    Chunks are split at slot boundaries and at about one in ``steps_per_piece`` rows, sampled by hash, so even a burst
    of events with the same timestamp is spread across tasks.
    """
    slotted_df = steps.select("user_id", session_slot(gap), "ts", "turn", "value")
    sort_key = F.struct("ts", "turn")
    sampled_df = slotted_df.where(
        F.pmod(F.xxhash64("user_id", "turn"), steps_per_piece) == 0
    )
    boundaries = scratch.materialize(
        sampled_df.groupBy(*SLOT_KEY).agg(F.collect_list(sort_key).alias("cuts")),
        "cuts",
    )
    chunk_index = F.when(
        F.col("cuts").isNotNull(),
        F.size(F.filter("cuts", lambda boundary: boundary <= sort_key)),
    )
    chunked_df = slotted_df.join(boundaries, SLOT_KEY, "left").select(
        *slotted_df.columns, chunk_index.alias("piece")
    )

    desc_window = Window.partitionBy(*SLOT_KEY, "piece").orderBy(
        F.desc("ts"), F.desc("turn")
    )
    running_window = desc_window.rowsBetween(Window.unboundedPreceding, 0)
    next_value = F.last("value", True).over(
        desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    chunk_summary = F.struct(
        F.col("ts").alias("session_start"),
        F.first("ts").over(running_window).alias("session_end"),
        "turn",
        F.first("value", True).over(running_window).alias("last_value"),
    )
    is_first = F.lead("ts").over(desc_window).isNull()
    transitions = chunked_df.select(
        "user_id",
        "value",
        next_value.alias("following"),
        F.when(is_first, chunk_summary).alias("ends"),
    )
    transitions = scratch.materialize(transitions, "moves")

    first_value = F.coalesce("value", "following").alias("entry")
    spans = transitions.where("ends IS NOT NULL").select(
        "user_id", first_value, "ends.*"
    )
    session_window = Window.partitionBy("user_id", "session_id").orderBy(
        "session_start", "turn"
    )
    non_empty_spans = assign_session_ids(spans, gap).where("entry IS NOT NULL")
    boundary_transitions = non_empty_spans.select(
        "user_id", "last_value", F.lead("entry").over(session_window)
    )
    return transitions.drop("ends").dropna().union(boundary_transitions)
