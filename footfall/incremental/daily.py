"""Incremental daily aggregates: KPIs, funnel metrics and revenue by channel."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import DEFAULT_FUNNEL_STEPS, named
from footfall.functions.times import to_day
from footfall.incremental.state import (
    merge_aggregates,
    partition_by_month,
    get_affected_days,
    insert_new_rows,
    user_days_table,
)
from footfall.operators.activity import add_up_kpis, partial_kpis, get_user_days
from footfall.operators.funnels import STEP_COUNT_COLUMNS, aggregate_step_counts
from footfall.operators.revenue import roll_up_sales, aggregate_daily_sales
from footfall.schema import AMOUNT_TYPE, RATE_TYPE, TOTAL_TYPE, Table
from footfall.sources.store import Transaction

_SALES_SCHEMA = {"orders": "bigint", "revenue": TOTAL_TYPE, "aov": AMOUNT_TYPE}

DAILY_KPIS = Table(
    "daily_kpis",
    {"day": "date", "dau": "bigint"} | _SALES_SCHEMA,
    key=("day",),
    partition=partition_by_month("day"),
)
DAILY_FUNNEL = Table(
    "daily_funnel",
    {"day": "date"}
    | dict.fromkeys(STEP_COUNT_COLUMNS, "bigint")
    | {"view_to_cart": RATE_TYPE, "cart_to_purchase": RATE_TYPE},
    key=("day",),
    partition=partition_by_month("day"),
)
CHANNEL_REVENUE = Table(
    "channel_revenue",
    {"day": "date", "acquisition_channel": "string"} | _SALES_SCHEMA,
    key=("day", "acquisition_channel"),
    partition=partition_by_month("day"),
)
_USER_DAYS = user_days_table("daily_kpis_user_days")
_USER_STEPS = Table(
    "daily_funnel_user_steps",
    {"user_id": "bigint", "day": "date", "event_name": "string"},
    key=("user_id", "day", "event_name"),
    time="day",
)


def add_to_daily_kpis(
    change: Transaction, events: DataFrame, orders: DataFrame
) -> None:
    """Merge new orders and active users into ``DAILY_KPIS``, counting each user once per day."""
    new_user_days = insert_new_rows(
        change, _USER_DAYS, get_user_days(events), get_affected_days(events)
    )
    merge_aggregates(
        change, DAILY_KPIS, partial_kpis(new_user_days, orders), add_up_kpis
    )


def add_to_daily_funnel(change: Transaction, events: DataFrame) -> None:
    """Update ``DAILY_FUNNEL``, counting each step once per user and day. Every day with any event gets a row."""
    daily_events = events.select("user_id", to_day("ts").alias("day"), "event_name")
    new_steps = insert_new_rows(
        change,
        _USER_STEPS,
        daily_events.where(F.col("event_name").isin(*DEFAULT_FUNNEL_STEPS)),
        get_affected_days(events),
    )
    step_counts = (
        new_steps.unionByName(
            daily_events.select("day").distinct(), allowMissingColumns=True
        )
        .groupBy("day")
        .agg(
            *(
                F.count_if(named(step)).alias(column)
                for step, column in zip(
                    DEFAULT_FUNNEL_STEPS, STEP_COUNT_COLUMNS, strict=True
                )
            )
        )
    )
    merge_aggregates(
        change, DAILY_FUNNEL, step_counts, lambda df: aggregate_step_counts(df, "day")
    )


def add_to_channel_revenue(
    change: Transaction, orders: DataFrame, users: DataFrame
) -> None:
    """Merge orders from known users into ``CHANNEL_REVENUE``."""

    def aggregate_sales(sales: DataFrame) -> DataFrame:
        return roll_up_sales(sales, *CHANNEL_REVENUE.key)

    merge_aggregates(
        change,
        CHANNEL_REVENUE,
        aggregate_sales(
            aggregate_daily_sales(orders, "user_id").join(users, "user_id")
        ),
        aggregate_sales,
    )
