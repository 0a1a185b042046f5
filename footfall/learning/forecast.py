"""Forecast daily active users."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.times import to_day, on
from footfall.operators.activity import get_user_days
from footfall.runtime import materialize

_TREND_HALF_LIFE_WEEKS = 4
_SHARE_HALF_LIFE_DAYS = 14


def _forecast_overall(
    history: DataFrame, future_days: DataFrame, first_day: date
) -> DataFrame:
    """Forecast ``overall`` daily active users as a weekly linear trend times a day-of-week seasonal factor.

    Uses the full history with exponentially decaying weights. The windows hold only one row per day of the
    history and forecast horizon.
    """
    global_window = Window.partitionBy()
    weekday_window = Window.partitionBy(F.weekday("day"))
    week = F.floor(F.datediff("day", on(first_day)) / 7)
    weight = F.when(
        F.col("total").isNotNull(), F.pow(2.0, week / _TREND_HALF_LIFE_WEEKS)
    )

    def weighted_mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(weight * value).over(global_window), F.sum(weight).over(global_window)
        )

    total = F.col("total")
    centred_week = F.col("from_middle")
    slope = F.when(
        weighted_mean(centred_week**2) > 1e-9,
        weighted_mean(centred_week * total) / weighted_mean(centred_week**2),
    ).otherwise(0)
    seasonality = F.try_divide(
        F.sum(weight * total).over(weekday_window),
        F.sum(weight * F.col("trend")).over(weekday_window),
    )
    return (
        history.groupBy("day")
        .agg(F.sum("known").alias("total"))
        .unionByName(future_days, allowMissingColumns=True)
        .withColumn("from_middle", week - weighted_mean(week))
        .withColumn(
            "trend", F.greatest(weighted_mean(total) + slope * centred_week, F.lit(0.0))
        )
        .withColumn("overall", F.col("trend") * F.coalesce(seasonality, F.lit(1.0)))
        .select("day", "overall")
    )


def forecast_active_users(
    users: DataFrame,
    events: DataFrame,
    first_day: date,
    days: int = 14,
    dimension: str = "acquisition_channel",
) -> DataFrame:
    """Forecast active users per group for ``days`` days using data before ``first_day``, alongside the actuals.

    Small groups are too noisy to fit individually, so the total is forecast and allocated top-down by each
    group's recent share. Days with no active users are treated as outages and excluded from the fit.
    """
    # Clock skew can date events before signup, so fit only on ``known`` users, who signed up before ``first_day``.
    counts = F.count("*").alias("dau"), F.count_if(
        to_day("created_at") < on(first_day)
    ).alias("known")
    daily = materialize(
        get_user_days(events)
        .join(users, "user_id")
        .groupBy(dimension, "day")
        .agg(*counts),
        "daily-active",
    )
    horizon = F.explode(
        F.sequence(on(first_day), on(first_day + timedelta(days=days - 1)))
    ).alias("day")
    days_ago = F.datediff(on(first_day), "day")
    is_history = (days_ago > 0) & (F.col("known") > 0)

    weighted_users = F.sum(
        F.when(
            is_history, F.col("known") * F.pow(0.5, days_ago / _SHARE_HALF_LIFE_DAYS)
        )
    )
    shares = (
        daily.where(days_ago > 0)
        .groupBy(dimension)
        .agg(weighted_users.alias("recent"))
        .select(
            dimension,
            F.try_divide("recent", daily.agg(weighted_users).scalar()).alias("share"),
        )
    )
    overall = _forecast_overall(
        daily.where(is_history), daily.sparkSession.range(1).select(horizon), first_day
    )
    actuals = daily.withColumnsRenamed({dimension: "_group", "day": "_day"})
    return (
        shares.select("*", horizon)
        .join(overall, "day")
        .join(
            actuals,
            F.equal_null(dimension, "_group") & (F.col("day") == F.col("_day")),
            "left",
        )
        .select(
            dimension,
            "day",
            F.zeroifnull("dau").alias("actual_dau"),
            F.round(F.zeroifnull(F.col("share") * F.col("overall")), 3).alias(
                "forecast_dau"
            ),
        )
    )
