"""Active user metrics. A user is active on any calendar day on which they have an event.

Events are first deduplicated to one row per user and day, so high-volume accounts do not cause skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.numbers import average_order_value, rate, sum_or_zero
from footfall.functions.times import to_day
from footfall.operators.revenue import aggregate_daily_sales

# Trailing window length, in calendar days, for each active user metric.
ACTIVE_WINDOW_DAYS = {"dau": 1, "wau": 7, "mau": 30}


def get_user_days(events: DataFrame) -> DataFrame:
    """Return the distinct days on which each user was active."""
    return events.select("user_id", to_day("ts").alias("day")).distinct()


def count_active_users(user_days: DataFrame) -> DataFrame:
    """Compute ``dau`` per day from the output of ``get_user_days``."""
    return user_days.groupBy("day").agg(F.count("*").alias("dau"))


def daily_active_users(events: DataFrame) -> DataFrame:
    """Return the exact active user count for each day with an event, ordered by day."""
    return count_active_users(get_user_days(events)).orderBy("day")


def partial_kpis(user_days: DataFrame, orders: DataFrame) -> DataFrame:
    """Return partial aggregates per day: one row for the active user count and one for sales."""
    return count_active_users(user_days).unionByName(
        aggregate_daily_sales(orders), allowMissingColumns=True
    )


def add_up_kpis(partials: DataFrame) -> DataFrame:
    """Sum partial aggregates per day and add the average order value."""
    return (
        partials.groupBy("day")
        .agg(
            F.zeroifnull(F.sum("dau")).alias("dau"),
            F.zeroifnull(F.sum("orders")).alias("orders"),
            sum_or_zero(F.sum("revenue")).alias("revenue"),
        )
        .withColumn("aov", average_order_value("revenue", "orders"))
    )


def daily_kpis(events: DataFrame, orders: DataFrame) -> DataFrame:
    """Return active users and sales for each day with an event or an order. ``aov`` is null without orders."""
    return add_up_kpis(partial_kpis(get_user_days(events), orders))


def rolling_active_users(events: DataFrame) -> DataFrame:
    """Compute exact DAU, WAU, MAU, first-time users and stickiness for each day with an event.

    Each active day is carried forward only until the user's next one, which avoids double counting without a
    distinct count. Users are pre-aggregated by day and by the gap to their next active day before the rows are
    exploded over the following days.
    """
    max_window_days = max(ACTIVE_WINDOW_DAYS.values())
    user_window = Window.partitionBy("user_id").orderBy("day")
    activity_gaps = get_user_days(events).select(
        "day",
        F.least(
            F.datediff(F.lead("day").over(user_window), "day"), F.lit(max_window_days)
        ).alias("wait"),
        F.lag("day").over(user_window).isNull().alias("is_first"),
    )
    last_seen = (
        activity_gaps.groupBy("day", "wait", "is_first")
        .agg(F.count("*").alias("users"))
        .withColumn("days_ago", F.explode(F.sequence(F.lit(0), F.col("wait") - 1)))
    )

    def sum_users_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("users")).otherwise(0))

    return (
        last_seen.groupBy(F.date_add("day", "days_ago").alias("day"))
        .agg(
            *(
                sum_users_if(F.col("days_ago") < days).alias(name)
                for name, days in ACTIVE_WINDOW_DAYS.items()
            ),
            sum_users_if(F.col("is_first") & (F.col("days_ago") == 0)).alias(
                "first_seen_users"
            ),
        )
        .where(F.col("dau") > 0)
        .withColumn("stickiness", rate("dau", "mau"))
    )
