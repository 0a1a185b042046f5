"""Detect bots and shared logins so they can be excluded from metrics.

Detection is unsupervised: the baseline is estimated from all accounts. To avoid flagging heavy shoppers,
the signals measure behaviour that is implausible for one person rather than total activity.
"""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.profiles import mark_first_slot_of_day
from footfall.operators.sessions import (
    SESSION_GAP,
    merge_spans,
    assign_session_ids,
    build_slot_spans,
)
from footfall.runtime import materialize

SIGNALS = (
    "slots_per_day",
    "peak_slot_events",
    "longest_session_minutes",
    "shared_slots_per_day",
)

# A signal must grow by at least 50% to count as 10x rarer, even when normal accounts barely vary.
_MIN_GROWTH_PER_DECADE = 1.5


def account_signals(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute each active user's slots per day, peak events per slot, longest session and multi-device slots
    per day. A slot is 30 minutes with the default gap.
    """
    device_hash = F.when(F.col("device").isNotNull(), F.xxhash64("device"))
    slots = mark_first_slot_of_day(
        build_slot_spans(
            events, gap, (F.min(device_hash) != F.max(device_hash)).alias("is_shared")
        )
    )
    sessions = merge_spans(
        assign_session_ids(slots, gap),
        F.count("*").alias("slots"),
        F.count_if("is_shared").alias("shared_slots"),
        F.count_if("opens_day").alias("days"),
        F.max("events_in_session").alias("peak"),
    )
    return sessions.groupBy("user_id").agg(
        F.sum("events_in_session").alias("events"),
        F.round(F.sum("slots") / F.sum("days"), 1).alias("slots_per_day"),
        F.max("peak").alias("peak_slot_events"),
        F.floor(F.max("session_duration_seconds") / 60)
        .cast("bigint")
        .alias("longest_session_minutes"),
        F.round(F.sum("shared_slots") / F.sum("days"), 1).alias("shared_slots_per_day"),
    )


def _rarity_score(signal: str, p90: float, p99: float) -> Column:
    """Estimate ``r`` such that 1 in ``10 ** r`` normal accounts reaches this value, from a power-law tail fit."""
    log_growth_per_decade = math.log(max((1 + p99) / (1 + p90), _MIN_GROWTH_PER_DECADE))
    return F.greatest(
        1 + (F.log1p(signal) - math.log1p(p90)) / log_growth_per_decade, F.lit(0.0)
    )


def detect_automated_accounts(
    users: DataFrame, events: DataFrame, min_rarity: float = 4.0
) -> DataFrame:
    """Return each user's signals, the ``rarity`` of the most anomalous one, and an ``is_automated`` flag.

    For flagged accounts, ``reason`` names that signal. The default threshold corresponds to 1 in 10,000
    normal accounts.
    """
    signals = (
        users.select("user_id")
        .join(account_signals(events), "user_id", "left")
        .fillna(0)
    )
    signals = materialize(signals, "account-signals")
    # Exact percentiles are cheap here because the rounded signals have low cardinality.
    percentiles = (
        signals.where(F.col("events") > 0)
        .agg(*(F.percentile(signal, [0.9, 0.99]) for signal in SIGNALS))
        .first()
    )
    rarest = F.greatest(
        *(
            F.struct(
                F.round(_rarity_score(signal, *(p90_p99 or (0, 0))), 2).alias("rarity"),
                F.lit(signal).alias("signal"),
            )
            for signal, p90_p99 in zip(SIGNALS, percentiles, strict=True)
        )
    )
    is_automated = F.col("rarest.rarity") >= min_rarity
    return signals.withColumn("rarest", rarest).select(
        *signals.columns,
        "rarest.rarity",
        is_automated.alias("is_automated"),
        F.when(is_automated, F.col("rarest.signal")).alias("reason"),
    )


def filter_human_users(
    users: DataFrame, events: DataFrame, min_rarity: float = 4.0
) -> DataFrame:
    """Remove automated accounts from ``users``, so metrics that join to users exclude their activity."""
    automated = detect_automated_accounts(users, events, min_rarity).where(
        "is_automated"
    )
    return users.join(automated, "user_id", "left_anti")
