"""Machine learning queries. Predictive models train on an earlier period and return predictions alongside actuals."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from footfall.learning import (
    automation,
    conversion,
    forecast,
    recommendations,
    returning,
    reviews,
    segments,
)
from footfall.operators.conversion import conversion_by
from footfall.operators.sessions import session_conversion
from footfall.runtime import scratch_folder
from footfall.schema import ACCOUNT_REVIEWS, AUDIT_EVENTS, AUDIT_USERS
from footfall.sources.dataset import Dataset

TRAINING_CUTOFF = datetime(2025, 5, 12)


def session_conversion_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict purchase probability for each session from ``cutoff`` onward, using features known at session start."""
    data = Dataset(spark, data_dir)
    return conversion.predict_conversion(
        data.users, data.events, cutoff, scratch_folder(spark, "conversion-model")
    )


def user_return_model(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 5, 1),
    last_day: date = date(2025, 5, 24),
) -> DataFrame:
    """Predict the probability of returning within a week for each user who signed up in the date range."""
    data = Dataset(spark, data_dir)
    model_path = scratch_folder(spark, "return-model")
    return returning.predict_returns(
        data.users, data.events, first_day, last_day, model_path
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five segments based on activity, funnel steps and orders."""
    return segments.segment_users(Dataset(spark, data_dir).stored)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Recommend ten unseen products per user, training on product views before ``cutoff``."""
    return recommendations.recommend_products(Dataset(spark, data_dir).events, cutoff)


def active_user_forecast(
    spark: SparkSession, data_dir: str, first_day: date = date(2025, 5, 18)
) -> DataFrame:
    """Return two weeks of forecast and actual daily active users per acquisition channel."""
    data = Dataset(spark, data_dir)
    return forecast.forecast_active_users(data.users, data.events, first_day)


def automated_account_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each account behaves like a bot or a shared login, with the reason."""
    data = Dataset(spark, data_dir)
    return automation.detect_automated_accounts(data.users, data.events)


def reviewed_account_kinds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each audited account as a human, bot or shared login, using staff reviews as training labels."""
    tables = map(
        Dataset(spark, data_dir).read, (AUDIT_USERS, AUDIT_EVENTS, ACCOUNT_REVIEWS)
    )
    return reviews.classify_accounts(*tables)


def human_channel_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session conversion by acquisition channel, excluding bots and shared logins."""
    data = Dataset(spark, data_dir)
    return conversion_by(
        session_conversion(data.events),
        automation.filter_human_users(data.users, data.events),
    )
