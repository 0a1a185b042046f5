"""Predict from signup-day activity whether a user will return within a week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import DEFAULT_FUNNEL_STEPS, named
from footfall.functions.times import to_day, on
from footfall.learning.training import score, train_classifier
from footfall.operators.retention import get_signups
from footfall.runtime import materialize

RETURN_WINDOW_DAYS = 7

_COUNT_FEATURES = ("events", "views", "carts", "purchases")
FEATURES = ("acquisition_channel", "was_active", *_COUNT_FEATURES)


def signup_examples(users: DataFrame, events: DataFrame) -> DataFrame:
    """Build one example per user, with features as of the end of their signup day and a ``returned`` label.

    Counts are bucketed on a log scale. Events are pre-aggregated by user and day before the join to users.
    """
    daily_counts = events.groupBy("user_id", to_day("ts").alias("day")).agg(
        F.count("*").alias("events"),
        *(
            F.count_if(named(step)).alias(name)
            for step, name in zip(
                DEFAULT_FUNNEL_STEPS, _COUNT_FEATURES[1:], strict=True
            )
        ),
    )
    days_since_signup = F.datediff("day", "signup_day")

    def sum_through_signup_day(count_col: str) -> Column:
        return F.sum(F.when(days_since_signup <= 0, F.col(count_col)).otherwise(0))

    return (
        get_signups(users, "acquisition_channel")
        .join(daily_counts, "user_id", "left")
        .groupBy("user_id", "signup_day", "acquisition_channel")
        .agg(
            F.max(
                F.when(days_since_signup.between(1, RETURN_WINDOW_DAYS), 1).otherwise(0)
            ).alias("returned"),
            (sum_through_signup_day("events") > 0).alias("was_active"),
            *(
                F.round(F.log2(1 + sum_through_signup_day(name))).alias(name)
                for name in _COUNT_FEATURES
            ),
        )
    )


def predict_returns(
    users: DataFrame,
    events: DataFrame,
    first_day: date,
    last_day: date,
    model_path: str,
) -> DataFrame:
    """Train and save a model, then score users who signed up from ``first_day`` through ``last_day``.

    Training uses only users whose return window closed before ``first_day``.
    """
    examples = materialize(signup_examples(users, events), "signup-examples")
    is_window_closed = F.col("signup_day") < on(
        first_day - timedelta(days=RETURN_WINDOW_DAYS)
    )
    train_classifier(examples.where(is_window_closed), FEATURES, "returned", model_path)
    scoring_df = examples.where(
        F.col("signup_day").between(on(first_day), on(last_day))
    )
    return score(scoring_df, model_path).select(
        "user_id", "signup_day", "returned", "probability"
    )
