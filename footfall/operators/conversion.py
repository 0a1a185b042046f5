"""Session conversion rates, by channel and over time.

Parameters named ``sessions`` expect the output of ``footfall.operators.sessions.session_conversion``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.draws import KeyedRandom, poisson_from_normal
from footfall.functions.numbers import rate
from footfall.functions.times import to_day


def session_counts() -> list[Column]:
    """Return aggregate expressions that count a group's ``sessions`` and ``converted_sessions``."""
    return [
        F.count("*").alias("sessions"),
        F.sum("converted_in_session").alias("converted_sessions"),
    ]


def _aggregate_per_known_user(
    sessions: DataFrame, users: DataFrame, dimension: str
) -> DataFrame:
    totals = sessions.groupBy("user_id").agg(
        *session_counts(), F.sum("viewed_in_session").alias("viewed_sessions")
    )
    return totals.join(users.select("user_id", dimension), "user_id")


def conversion_by(
    sessions: DataFrame, users: DataFrame, dimension: str = "acquisition_channel"
) -> DataFrame:
    """Compute session conversion grouped by a column of ``users``, ordered by session count descending.

    ``conv_given_view`` divides all converted sessions, with or without a view, by the sessions with a view, so
    it can exceed 1. Sessions of unknown users are excluded.
    """
    converted = F.sum("converted_sessions")
    return (
        _aggregate_per_known_user(sessions, users, dimension)
        .groupBy(dimension)
        .agg(
            F.sum("sessions").alias("sessions"),
            converted.alias("converted_sessions"),
            rate(converted, F.sum("sessions")).alias("conv_per_session"),
            rate(converted, F.sum("viewed_sessions")).alias("conv_given_view"),
        )
        .orderBy(F.desc("sessions"), F.asc_nulls_last(dimension))
    )


def daily_conversion(sessions: DataFrame) -> DataFrame:
    """Compute session conversion per day. Each session counts only toward the day on which it starts."""
    return (
        sessions.groupBy(to_day("session_start").alias("day"))
        .agg(*session_counts())
        .withColumn("conv_per_session", rate("converted_sessions", "sessions"))
        .orderBy("day")
    )


def rolling_conversion(daily_df: DataFrame, periods: int = 7) -> DataFrame:
    """Add the pooled conversion rate over a trailing window of ``periods`` rows, including the current row.

    Days without sessions have no row, so they extend the date range covered. The window holds one row per day.
    """
    window = Window.orderBy("day").rowsBetween(1 - periods, 0)
    pooled_rate = rate(
        F.sum("converted_sessions").over(window), F.sum("sessions").over(window)
    )
    return daily_df.withColumn(f"conv_{periods}d_rolling", pooled_rate).orderBy("day")


def rolling_extremes(rolling_df: DataFrame, periods: int = 7) -> DataFrame:
    """Return all days on which the rounded rolling rate is at its minimum or maximum."""
    pooled_rate = F.col(f"conv_{periods}d_rolling")
    all_days = Window.partitionBy()
    is_extreme = (pooled_rate == F.min(pooled_rate).over(all_days)) | (
        pooled_rate == F.max(pooled_rate).over(all_days)
    )
    return (
        rolling_df.withColumn("extreme", is_extreme)
        .where("extreme")
        .select("day", pooled_rate)
        .orderBy("day")
    )


def conversion_intervals(
    sessions: DataFrame,
    users: DataFrame,
    dimension: str = "acquisition_channel",
    confidence: float = 0.95,
    resamples: int = 2000,
    seed: int = 42,
) -> DataFrame:
    """Compute session conversion per group, with a confidence interval from a Poisson bootstrap over users.

    Resampling is at the user level because a user's sessions are not independent. Users with the same session
    and conversion counts are interchangeable, and their weights sum to a single Poisson draw, so the cost
    scales with the number of distinct count profiles rather than the number of users.
    """
    profile_cols = [dimension, "sessions", "converted_sessions"]
    profiles = (
        _aggregate_per_known_user(sessions, users, dimension)
        .groupBy(*profile_cols)
        .agg(F.count("*").alias("users"))
    )
    # Repartition explicitly: Spark sizes tasks by their input, which is tiny until it is exploded per resample.
    repartitioned = profiles.repartition(
        sessions.sparkSession.sparkContext.defaultParallelism
    )

    is_observed = F.col("resample") == 0
    weight = F.when(is_observed, F.col("users")).otherwise(
        poisson_from_normal(F.col("users"), F.col("normal"))
    )
    resample_totals = (
        repartitioned.withColumn(
            "resample", F.explode(F.sequence(F.lit(0), F.lit(resamples)))
        )
        .withColumn(
            "normal", KeyedRandom(seed, *profile_cols, "resample").normal("weight")
        )
        .withColumn("drawn", weight)
        .groupBy(dimension, "resample")
        .agg(
            F.sum("drawn").alias("users"),
            F.sum(F.col("drawn") * F.col("sessions")).alias("sessions"),
            F.sum(F.col("drawn") * F.col("converted_sessions")).alias(
                "converted_sessions"
            ),
        )
    )

    tail_probability = (1 - confidence) / 2
    resampled_rate = F.when(
        ~is_observed, F.try_divide("converted_sessions", "sessions")
    )
    summary = resample_totals.groupBy(dimension).agg(
        *(
            F.max(F.when(is_observed, F.col(name))).alias(name)
            for name in ("users", "sessions", "converted_sessions")
        ),
        F.percentile(resampled_rate, [tail_probability, 1 - tail_probability]).alias(
            "interval"
        ),
    )
    return summary.select(
        dimension,
        "users",
        "sessions",
        rate("converted_sessions", "sessions").alias("conv_per_session"),
        F.col("interval")[0].alias("ci_low"),
        F.col("interval")[1].alias("ci_high"),
    )
