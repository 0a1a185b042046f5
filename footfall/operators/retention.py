"""Cohort retention.

A user is retained on day N if they have any event on exactly the Nth calendar day after their signup date.
That is neither "within N days" nor N times 24 hours. Users without events still belong to their cohort.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import rate
from footfall.functions.times import to_day, on, to_week_start
from footfall.operators.activity import get_user_days

RETENTION_DAYS = (1, 7, 30)


def get_signups(users: DataFrame, *extra_columns: str) -> DataFrame:
    """Return each user's ``signup_day`` (the cohort key) and any ``extra_columns``."""
    return users.select(
        "user_id", to_day("created_at").alias("signup_day"), *extra_columns
    )


def returns(signups: DataFrame, user_days: DataFrame) -> DataFrame:
    """Join ``get_signups`` rows to ``get_user_days`` rows and add ``day_offset``, the days since signup."""
    return signups.join(user_days, "user_id").withColumn(
        "day_offset", F.datediff("day", "signup_day")
    )


def count_cohort_users(signups: DataFrame) -> DataFrame:
    """Compute ``cohort_size`` per signup day from the output of ``get_signups``."""
    return signups.groupBy("signup_day").agg(F.count("user_id").alias("cohort_size"))


def count_retained_users(cohort_activity: DataFrame, days: Sequence[int]) -> DataFrame:
    """Compute ``retained_dN`` per signup day for each N in ``days`` from the output of ``returns``."""
    counts = (
        F.count_if(F.col("day_offset") == day).alias(f"retained_d{day}") for day in days
    )
    return cohort_activity.groupBy("signup_day").agg(*counts)


def aggregate_retention(partial_counts: DataFrame, days: Sequence[int]) -> DataFrame:
    """Sum partial cohort sizes and retained user counts per cohort, and add retention rates."""
    cohort_size = F.sum("cohort_size")
    columns = [cohort_size.alias("cohort_size")]
    for day in days:
        retained = F.zeroifnull(F.sum(f"retained_d{day}"))
        columns += [
            retained.alias(f"retained_d{day}"),
            rate(retained, cohort_size).alias(f"d{day}_retention"),
        ]
    return partial_counts.groupBy("signup_day").agg(*columns)


def _cohort_retention(
    signups: DataFrame, events: DataFrame, days: Sequence[int]
) -> DataFrame:
    retained_counts = count_retained_users(
        returns(signups, get_user_days(events)), days
    )
    return aggregate_retention(
        count_cohort_users(signups).unionByName(
            retained_counts, allowMissingColumns=True
        ),
        days,
    )


def retention(
    users: DataFrame, events: DataFrame, days: Sequence[int] = RETENTION_DAYS
) -> DataFrame:
    """Return each daily cohort's size and retention, ordered by date. Days a cohort has not reached report 0."""
    return _cohort_retention(get_signups(users), events, days).orderBy("signup_day")


def retention_range(cohorts: DataFrame, days: Sequence[int] = (1, 7)) -> DataFrame:
    """Return one row with the min and max retention rates across all cohorts, regardless of size or age."""
    agg_funcs = (("min", F.min), ("max", F.max))
    return cohorts.agg(
        *(
            agg_func(f"d{day}_retention").alias(f"d{day}_{name}")
            for day in days
            for name, agg_func in agg_funcs
        )
    )


def mature_cohorts(
    cohorts: DataFrame, today: date | None = None, min_age_days: int = 30
) -> DataFrame:
    """Return the cohorts that signed up at least ``min_age_days`` before ``today``."""
    return cohorts.where(F.col("signup_day") <= F.date_sub(on(today), min_age_days))


def over_retained(cohorts: DataFrame, day: int = 1) -> DataFrame:
    """Return the cohorts whose retained user count exceeds their size. A valid retention table has none."""
    return cohorts.where(F.col(f"retained_d{day}") > F.col("cohort_size"))


def check_cohort_sanity(users: DataFrame, events: DataFrame, day: int = 1) -> DataFrame:
    """Compute retention counts for unvalidated users and flag invalid cohorts.

    A cohort is invalid if its signup date is null or its retained user count exceeds its size. A user with
    duplicate rows is counted once in each cohort they appear in.
    """
    retained = F.col(f"retained_d{day}")
    return _cohort_retention(get_signups(users).distinct(), events, [day]).select(
        "signup_day",
        "cohort_size",
        retained,
        F.col("signup_day").isNull().alias("null_cohort"),
        (retained > F.col("cohort_size")).alias("over_retained"),
    )


def retention_matrix(
    users: DataFrame,
    events: DataFrame,
    today: date | None = None,
    max_day_offset: int = 30,
    dimension: str = "acquisition_channel",
) -> DataFrame:
    """Compute retention for each day from 0 to ``max_day_offset``, by signup week and ``dimension``.

    A user is eligible for a day only after it has ended, so recent signups do not bias the rate downward.
    Users are counted per signup day before the counts are exploded across the offsets.
    """
    signups = get_signups(users, dimension)
    cohort_sizes = (
        signups.groupBy("signup_day", dimension)
        .agg(F.count("*").alias("eligible_users"))
        .withColumn(
            "day_offset", F.explode(F.sequence(F.lit(0), F.lit(max_day_offset)))
        )
    )
    cohort_activity = (
        returns(signups, get_user_days(events))
        .where(F.col("day_offset").between(0, max_day_offset))
        .select("signup_day", dimension, "day_offset", F.lit(1).alias("retained_users"))
    )
    is_day_complete = F.date_add("signup_day", "day_offset") < on(today)
    count_columns = ("eligible_users", "retained_users")
    return (
        cohort_sizes.unionByName(cohort_activity, allowMissingColumns=True)
        .groupBy(
            to_week_start("signup_day").alias("signup_week"), dimension, "day_offset"
        )
        .agg(
            *(
                F.zeroifnull(F.sum(F.when(is_day_complete, F.col(column)))).alias(
                    column
                )
                for column in count_columns
            )
        )
        .withColumn("retention", rate("retained_users", "eligible_users"))
    )
