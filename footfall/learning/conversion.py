"""Predict at session start whether the session will convert to a purchase."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import DEFAULT_FUNNEL_STEPS, named
from footfall.functions.times import at, to_day
from footfall.learning.training import score, train_classifier
from footfall.operators.sessions import (
    SESSION_GAP,
    merge_spans,
    assign_session_ids,
    build_slot_spans,
    user_timeline_window,
)
from footfall.runtime import materialize

FEATURES = (
    "acquisition_channel",
    "device",
    "day_part",
    "is_weekend",
    "experience",
    "past_log_odds",
)

# Pseudo-counts of sessions with and without a purchase, used to smooth each user's conversion odds.
_PRIOR_CONVERTED, _PRIOR_UNCONVERTED = 0.5, 4.5


def session_examples(
    users: DataFrame, events: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Build one example per session of a known user, with its first purchase time and features as of its start.

    Features come from the account, the user's prior sessions, and the time and device of the first event.
    """
    spans = build_slot_spans(
        events,
        gap,
        F.min(F.struct("ts", "event_id", "device"))["device"].alias("device"),
        F.min(F.when(named(DEFAULT_FUNNEL_STEPS.purchase), F.col("ts"))).alias(
            "purchased_at"
        ),
    )
    sessions = merge_spans(
        assign_session_ids(spans, gap),
        F.min_by("device", "slot").alias("device"),
        F.min("purchased_at").alias("purchased_at"),
    )
    past_sessions = F.col("session_id") - 1
    past_conversions = F.count("purchased_at").over(
        user_timeline_window().rowsBetween(Window.unboundedPreceding, -1)
    )
    odds = (past_conversions + _PRIOR_CONVERTED) / (
        past_sessions - past_conversions + _PRIOR_UNCONVERTED
    )
    return sessions.join(users, "user_id").select(
        "user_id",
        "session_start",
        "purchased_at",
        "acquisition_channel",
        "device",
        F.floor(F.hour("session_start") / 6).cast("string").alias("day_part"),
        (F.weekday(to_day("session_start")) >= 5).alias("is_weekend"),
        F.floor(F.log2("session_id")).alias("experience"),
        F.round(F.log(odds), 1).alias("past_log_odds"),
    )


def predict_conversion(
    users: DataFrame, events: DataFrame, cutoff: datetime, model_path: str
) -> DataFrame:
    """Train on events before ``cutoff``, save the model, and score sessions that start at or after ``cutoff``.

    Sessions still open at the cutoff are labelled using only purchases made before it.
    """
    examples = materialize(session_examples(users, events), "session-examples")
    is_train = F.col("session_start") < at(cutoff)
    converted_by_cutoff = F.when(F.col("purchased_at") < at(cutoff), 1).otherwise(0)
    train_df = examples.where(is_train).withColumn("converted", converted_by_cutoff)
    train_classifier(train_df, FEATURES, "converted", model_path)
    return score(examples.where(~is_train), model_path).select(
        "user_id",
        "session_start",
        F.col("purchased_at").isNotNull().cast("int").alias("converted"),
        "probability",
    )
