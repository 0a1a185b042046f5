"""Approximate queries based on bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import sketches
from footfall.operators.retention import count_cohort_users, get_signups
from footfall.operators.sessions import sessions
from footfall.plans.reports import write_results
from footfall.queries.common import scratch_store
from footfall.sources.dataset import Dataset


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per day, and estimate daily, weekly and monthly active users from the sketches alone."""
    daily_sketches = sketches.daily_user_sketches(Dataset(spark, data_dir).events)
    stored = write_results(
        scratch_store(spark, "sketches"), {"daily_users": daily_sketches}
    )
    return sketches.estimate_active_users(stored["daily_users"])


def approx_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one sketch per cohort and per day, and estimate retention on days 1 to 30 from the sketches alone."""
    dataset = Dataset(spark, data_dir)
    summaries = {
        "cohorts": count_cohort_users(get_signups(dataset.users)),
        "activity": sketches.retention_sketches(dataset.users, dataset.events),
    }
    stored = write_results(scratch_store(spark, "sketches"), summaries)
    return sketches.estimate_retention(stored["cohorts"], stored["activity"])


def approx_session_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail quantiles of session length per acquisition channel."""
    dataset = Dataset(spark, data_dir)
    return sketches.session_length_quantiles(sessions(dataset.events), dataset.users)


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users and pages that account for at least 0.5% of events, using bounded memory."""
    return sketches.heavy_hitters(Dataset(spark, data_dir).events)
