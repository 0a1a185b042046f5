"""Sales metrics. Revenue is always computed from orders, never from purchase events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import DEFAULT_FUNNEL_STEPS, FunnelSteps, named
from footfall.functions.numbers import average_order_value, safe_divide, sum_or_zero
from footfall.functions.times import to_day, to_week_start
from footfall.schema import TOTAL_TYPE


def aggregate_sales(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the number of ``orders`` and total ``revenue`` per grouping key."""
    return orders.groupBy(*keys).agg(
        F.count("*").alias("orders"), F.sum("amount").alias("revenue")
    )


def aggregate_daily_sales(orders: DataFrame, *keys: str) -> DataFrame:
    """Aggregate sales by day and any additional keys."""
    return aggregate_sales(orders, to_day("ts").alias("day"), *keys)


def roll_up_sales(partial_sales: DataFrame, *keys: str) -> DataFrame:
    """Roll up the output of ``aggregate_sales`` to a coarser grain and add the average order value."""
    return (
        partial_sales.groupBy(*keys)
        .agg(
            F.sum("orders").alias("orders"),
            F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
        )
        .withColumn("aov", average_order_value("revenue", "orders"))
    )


def revenue_by(
    orders: DataFrame, users: DataFrame, dimension: str = "acquisition_channel"
) -> DataFrame:
    """Aggregate sales by a column of ``users``, highest revenue first. Orders from unknown users are excluded.

    Orders are pre-aggregated per user to avoid join key skew.
    """
    user_sales = aggregate_sales(orders, "user_id").join(users, "user_id")
    return roll_up_sales(user_sales, dimension).orderBy(
        F.desc_nulls_last("revenue"), F.asc_nulls_last(dimension)
    )


def cohort_revenue_curve(
    orders: DataFrame, users: DataFrame, dimension: str = "acquisition_channel"
) -> DataFrame:
    """Compute cumulative revenue per acquired user by signup week, ``dimension`` and full weeks since signup.

    Cohort size includes users with no orders. Orders dated before the signup day are excluded.
    """
    cohort_keys = ["signup_week", dimension]
    signups = users.select(
        "user_id",
        dimension,
        "created_at",
        to_week_start("created_at").alias("signup_week"),
    )
    age_days = F.datediff("day", to_day("created_at"))
    weekly_sales = (
        aggregate_daily_sales(orders, "user_id")
        .join(signups, "user_id")
        .where(age_days >= 0)
        .groupBy(*cohort_keys, F.floor(age_days / 7).cast("int").alias("age_week"))
        .agg(
            F.count_distinct("user_id").alias("buyers"),
            F.sum("revenue").cast(TOTAL_TYPE).alias("revenue"),
        )
    )
    cohort_sizes = signups.groupBy(*cohort_keys).agg(F.count("*").alias("cohort_size"))

    cohort_window = Window.partitionBy(*cohort_keys)
    return (
        weekly_sales.unionByName(cohort_sizes, allowMissingColumns=True)
        .select(
            *cohort_keys,
            "age_week",
            F.max("cohort_size").over(cohort_window).alias("cohort_size"),
            "buyers",
            "revenue",
            F.sum("revenue")
            .over(cohort_window.orderBy("age_week"))
            .cast(TOTAL_TYPE)
            .alias("cumulative_revenue"),
        )
        .where(F.col("age_week").isNotNull())
        .withColumn(
            "revenue_per_user",
            safe_divide("cumulative_revenue", "cohort_size", 2).cast(TOTAL_TYPE),
        )
    )


def reconcile_purchases(
    events: DataFrame, orders: DataFrame, steps: FunnelSteps = DEFAULT_FUNNEL_STEPS
) -> DataFrame:
    """Return each user and timestamp where the purchase event count differs from the order count.

    No foreign key links the two tables, but conversion is computed from events and revenue from orders.
    """
    purchase_rows = events.where(named(steps.purchase)).select(
        "user_id", "ts", F.lit(False).alias("is_order")
    )
    order_rows = orders.select("user_id", "ts", F.lit(True).alias("is_order"), "amount")
    event_count = F.col("purchase_events")
    order_count = F.col("orders")
    mismatch_type = (
        F.when(order_count == 0, "no_order")
        .when(event_count == 0, "no_event")
        .when(event_count > order_count, "extra_events")
        .otherwise("extra_orders")
    )
    return (
        order_rows.unionByName(purchase_rows, allowMissingColumns=True)
        .groupBy("user_id", "ts")
        .agg(
            F.count_if(~F.col("is_order")).alias("purchase_events"),
            F.count_if("is_order").alias("orders"),
            sum_or_zero(F.sum("amount")).alias("amount"),
        )
        .where(event_count != order_count)
        .withColumn("finding", mismatch_type)
    )
