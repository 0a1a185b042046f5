"""Incremental cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.incremental.state import (
    merge_aggregates,
    partition_by_month,
    get_affected_days,
    insert_new_rows,
    user_days_table,
)
from footfall.operators.activity import get_user_days
from footfall.operators.retention import (
    RETENTION_DAYS,
    aggregate_retention,
    count_cohort_users,
    count_retained_users,
    returns,
    get_signups,
)
from footfall.schema import RATE_TYPE, Table
from footfall.sources.store import Transaction

RETENTION = Table(
    "retention",
    {"signup_day": "date", "cohort_size": "bigint"}
    | {
        name: dtype
        for n in RETENTION_DAYS
        for name, dtype in (
            (f"retained_d{n}", "bigint"),
            (f"d{n}_retention", RATE_TYPE),
        )
    },
    key=("signup_day",),
    partition=partition_by_month("signup_day"),
)
_USER_DAYS = user_days_table("retention_user_days")
_COHORT_MEMBERS = Table(
    "retention_members",
    {"user_id": "bigint", "signup_day": "date"},
    key=("user_id",),
    time="signup_day",
)


def add_to_retention(change: Transaction, users: DataFrame, events: DataFrame) -> None:
    """Merge new users and events into ``RETENTION``. An event may arrive before its user record.

    A return visit joins a user to one of their active days, and is counted when the later of the two arrives.
    """
    affected_days = get_affected_days(
        events.select("ts").union(users.select("created_at"))
    )
    date_ranges = affected_days.spans(margin_days=max(RETENTION_DAYS))
    existing_members = change.before.read(_COHORT_MEMBERS, date_ranges)
    existing_days = change.before.read(_USER_DAYS, date_ranges)
    new_members = change.append(_COHORT_MEMBERS, get_signups(users))
    new_days = insert_new_rows(change, _USER_DAYS, get_user_days(events), affected_days)

    new_returns = returns(
        existing_members.unionByName(new_members), new_days
    ).unionByName(returns(new_members, existing_days))
    retained_counts = count_retained_users(
        new_returns.where(F.col("day_offset").isin(*RETENTION_DAYS)), RETENTION_DAYS
    )
    partial_counts = count_cohort_users(new_members).unionByName(
        retained_counts, allowMissingColumns=True
    )
    merge_aggregates(
        change,
        RETENTION,
        partial_counts,
        lambda df: aggregate_retention(df, RETENTION_DAYS),
    )
