"""Approximate metrics from bounded-size sketches, which can be stored and merged without rereading the events."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.times import to_day
from footfall.operators.activity import ACTIVE_WINDOW_DAYS, get_user_days
from footfall.operators.frames import union_by_name
from footfall.operators.retention import returns, get_signups

SESSION_QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}

_MERGE_GROUPS = 256
_THETA_PRECISION = 16


def daily_user_sketches(events: DataFrame, precision: int = 15) -> DataFrame:
    """Compute the exact event count and a HyperLogLog sketch of user IDs for each day.

    The default precision uses 32 KiB per day and has a standard error of about 0.6%.
    """
    return events.groupBy(to_day("ts").alias("day")).agg(
        F.count("*").alias("events"),
        F.hll_sketch_agg("user_id", precision).alias("users"),
    )


def estimate_active_users(sketches: DataFrame) -> DataFrame:
    """Estimate daily, weekly and monthly active users for each day with events. A day may have several sketches."""

    def estimate_users_in_window(days: int) -> Column:
        return F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("days_ago") < days, F.col("users")))
        )

    return (
        sketches.withColumn(
            "days_ago",
            F.explode(
                F.sequence(F.lit(0), F.lit(max(ACTIVE_WINDOW_DAYS.values()) - 1))
            ),
        )
        .groupBy(F.date_add("day", "days_ago").alias("day"))
        .agg(
            F.sum(F.when(F.col("days_ago") == 0, F.col("events"))).alias("events"),
            *(
                estimate_users_in_window(days).alias(name)
                for name, days in ACTIVE_WINDOW_DAYS.items()
            ),
        )
        .where(F.col("events").isNotNull())
    )


def retention_sketches(
    users: DataFrame, events: DataFrame, max_day_offset: int = 30
) -> DataFrame:
    """Build a theta sketch of active users for each day and each offset from 1 to ``max_day_offset`` days since signup.

    Each sketch covers a single cohort, so its error is relative to that cohort rather than to all active users.
    It is exact up to 65,536 active users and has a standard error of 0.4% beyond that. Sketches with the same
    day and offset, such as those from late-arriving events, can be unioned.
    """
    cohort_activity = returns(get_signups(users), get_user_days(events)).where(
        F.col("day_offset").between(1, max_day_offset)
    )
    sketches = cohort_activity.groupBy("day", "day_offset").agg(
        F.theta_sketch_agg("user_id", _THETA_PRECISION).alias("active")
    )
    return sketches.groupBy("day").agg(
        F.collect_list(F.struct("day_offset", "active")).alias("by_age")
    )


def estimate_retention(
    cohorts: DataFrame, sketches: DataFrame, max_day_offset: int = 30
) -> DataFrame:
    """Estimate retained users for days 1 to ``max_day_offset`` from cohort sizes and ``retention_sketches`` output."""
    estimates = (
        sketches.select("day", F.inline("by_age"))
        .groupBy(F.date_sub("day", "day_offset").alias("signup_day"), "day_offset")
        .agg(
            F.theta_sketch_estimate(
                F.theta_union_agg("active", _THETA_PRECISION)
            ).alias("estimate")
        )
    )
    retained = F.least(F.zeroifnull("estimate"), "cohort_size")
    return (
        cohorts.withColumn(
            "day_offset", F.explode(F.sequence(F.lit(1), F.lit(max_day_offset)))
        )
        .join(estimates, ["signup_day", "day_offset"], "left")
        .select(
            "signup_day", "day_offset", "cohort_size", retained.alias("retained_users")
        )
    )


def session_length_quantiles(
    sessions: DataFrame,
    users: DataFrame,
    dimension: str = "acquisition_channel",
    quantiles: Mapping[str, float] = SESSION_QUANTILES,
    rank_error: float = 0.0002,
) -> DataFrame:
    """Compute the exact session count and approximate duration quantiles by ``dimension``, for known users only."""
    duration_seconds = F.col("session_duration_seconds").cast("double")
    estimates = F.percentile_approx(
        duration_seconds, list(quantiles.values()), math.ceil(1 / rank_error)
    )
    return (
        sessions.join(users, "user_id")
        .groupBy(dimension)
        .agg(F.count("*").alias("sessions"), estimates.alias("estimates"))
        .select(
            dimension,
            "sessions",
            *(F.col("estimates")[i].alias(name) for i, name in enumerate(quantiles)),
        )
    )


def frequent_values(
    df: DataFrame, column: str, min_share: float, error: float
) -> DataFrame:
    """Find values that make up at least ``min_share`` of a column's non-null rows, with approximate counts.

    A Misra-Gries sketch per task bounds memory regardless of cardinality. Sketches are merged in two stages
    so that no single task receives them all. Each count is off by at most ``error`` as a fraction of the
    total, and values less than ``error`` below the threshold may also be returned.
    """
    max_items_tracked = math.ceil(8 / error)
    merged_sketch = (
        df.select(F.col(column).alias("value"))
        .dropna()
        .groupBy(F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {max_items_tracked}) AS sketch"),
            F.count("*").alias("total"),
        )
        # Group by a constant: a global aggregate would also run on empty input, where the sketch merge fails.
        .groupBy(F.lit("all"))
        .agg(
            F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
            F.sum("total").alias("total"),
        )
    )
    max_candidates = math.ceil(1 / (min_share - error))
    candidates = merged_sketch.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_candidates}))", "total"
    )
    return candidates.where(F.col("count") >= (min_share - error / 2) * F.col("total"))


def heavy_hitters(
    events: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find the users and full page paths that each account for at least ``min_share`` of the events."""
    return union_by_name(
        frequent_values(events, column, min_share, error).select(
            F.lit(kind).alias("kind"),
            F.col("item").cast("string"),
            F.col("count").alias("estimated_events"),
            F.col("total").alias("total_events"),
        )
        for kind, column in (("user", "user_id"), ("page", "page"))
    )
