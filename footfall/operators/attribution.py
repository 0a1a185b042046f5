"""Attribution of orders to sessions and product views."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import DEFAULT_FUNNEL_STEPS, FunnelSteps, named
from footfall.operators.frames import as_of_join
from footfall.operators.sessions import (
    SESSION_GAP,
    merge_spans,
    assign_session_ids,
    build_slot_spans,
)
from footfall.runtime import materialize


def attribute_orders(
    orders: DataFrame,
    events: DataFrame,
    gap: timedelta = SESSION_GAP,
    steps: FunnelSteps = DEFAULT_FUNNEL_STEPS,
) -> DataFrame:
    """Enrich each order with its session and the last product page viewed in that session before the order.

    An order belongs to a session if it falls between the first event and ``gap`` after the last. Ties between
    views are broken by the highest ``event_id``. Only a user's latest session and latest view can qualify, so
    an as-of join looks up both without joining each order to the user's full history. Sessions and views are
    materialized once, and only for users who have orders.
    """
    buyers = materialize(orders.select("user_id").distinct(), "buyers")
    sessions = merge_spans(
        assign_session_ids(build_slot_spans(events, gap).join(buyers, "user_id"), gap)
    ).select(
        "user_id",
        F.col("session_start").alias("ts"),
        F.struct("session_start", "session_end", "session_id").alias("session"),
    )
    views = events.where(named(steps.view)).select(
        "user_id", "ts", F.struct("ts", "event_id", "page").alias("view")
    )
    history = sessions.unionByName(
        views.join(buyers, "user_id", "left_semi"), allowMissingColumns=True
    )
    enriched_orders = as_of_join(
        orders, materialize(history, "buyer-history"), "user_id", "ts"
    )

    in_session = F.col("ts") - F.col("session.session_end") <= F.lit(gap)
    viewed_in_session = in_session & (
        F.col("view.ts") >= F.col("session.session_start")
    )
    return enriched_orders.select(
        *orders.columns,
        F.when(in_session, F.col("session.session_id")).alias("session_id"),
        F.when(in_session, F.col("session.session_start")).alias("session_start"),
        F.when(viewed_in_session, F.col("view.page")).alias("last_viewed_page"),
    )
