"""User growth metrics: weekly growth accounting and time to first order."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import at, to_day, to_week_start

_GROWTH_STATUSES = ("new", "retained", "returned", "lapsed")


def growth_accounting(
    users: DataFrame, events: DataFrame, dimension: str = "acquisition_channel"
) -> DataFrame:
    """Count new, retained (also active the previous week), returned and lapsed users per week and ``dimension``.

    Weeks start on Monday, and the output ends at the last week in which a known user is active. The windows only
    process one row per user and week, and one per week and group.
    """
    active_weeks = events.select(
        "user_id", to_week_start("ts").alias("week_start")
    ).distinct()
    week = F.col("week_start")
    user_window = Window.partitionBy("user_id").orderBy("week_start")
    prev_week = F.lag(week).over(user_window)
    next_week = F.lead(week).over(user_window)
    status = (
        F.when(prev_week.isNull(), "new")
        .when(prev_week == week - 7, "retained")
        .otherwise("returned")
    )
    statuses = (
        active_weeks.join(users.select("user_id", dimension), "user_id")
        .select(
            dimension,
            week,
            status.alias("now"),
            F.when(~next_week.eqNullSafe(week + 7), "lapsed").alias("next"),
        )
        .select(
            dimension,
            F.stack(F.lit(2), week, "now", week + 7, "next").alias(
                "week_start", "standing"
            ),
        )
        .where("standing IS NOT NULL")
    )
    weekly_counts = statuses.groupBy(week, dimension).agg(
        F.count_if(F.col("standing") != "lapsed").alias("active_users"),
        *(
            F.count_if(F.col("standing") == name).alias(f"{name}_users")
            for name in _GROWTH_STATUSES
        ),
    )
    last_week = F.max(F.when(F.col("active_users") > 0, week)).over(
        Window.partitionBy()
    )
    return (
        weekly_counts.withColumn("last_week", last_week)
        .where("week_start <= last_week")
        .drop("last_week")
    )


def time_to_first_order(
    users: DataFrame,
    orders: DataFrame,
    as_of: datetime | None = None,
    dimension: str = "acquisition_channel",
) -> DataFrame:
    """Compute the Kaplan-Meier estimate of the share of users who have ordered, by group and days since signup.

    Only orders placed at or after signup and before ``as_of`` count. Users without one are right-censored: they
    leave the risk set after the last observed day. Orders are pre-aggregated to one row per user and day.
    """
    observed_orders = orders.where(F.col("ts") < at(as_of))
    order_days = observed_orders.groupBy("user_id", to_day("ts").alias("day")).agg(
        F.max("ts").alias("ts")
    )
    first_order_ts = F.min(F.when(F.col("ts") >= F.col("created_at"), F.col("ts")))
    observed_users = (
        users.where(F.col("created_at") < at(as_of))
        .join(order_days, "user_id", "left")
        .groupBy("user_id", "created_at", dimension)
        .agg(first_order_ts.alias("ordered"))
    )
    end_ts = F.coalesce("ordered", at(as_of) - F.lit(timedelta(microseconds=1)))
    counts_by_age = observed_users.groupBy(
        dimension, F.datediff(to_day(end_ts), to_day("created_at")).alias("age_days")
    ).agg(
        F.count("ordered").alias("first_buyers"),
        F.count_if(F.isnull("ordered")).alias("censored_users"),
    )
    group_window = Window.partitionBy(dimension)
    at_risk = F.sum(F.col("first_buyers") + F.col("censored_users")).over(
        group_window.orderBy(F.desc("age_days"))
    )
    survival = F.product(1 - F.col("first_buyers") / F.col("users_at_risk")).over(
        group_window.orderBy("age_days")
    )
    risk_table = counts_by_age.select(
        dimension,
        "age_days",
        at_risk.alias("users_at_risk"),
        "first_buyers",
        "censored_users",
    )
    return risk_table.withColumn("ordered_share", 1 - survival)
