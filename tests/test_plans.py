"""Query plan checks for scalability on large and skewed data."""

from __future__ import annotations

import re
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from footfall.functions.times import at
from footfall.operators.sessions import SESSION_GAP, build_slot_spans
from footfall.queries import activity, cohorts, quality, sessions
from tests.helpers import make_timestamp, get_executed_plan

ONE_PASS_QUERIES = [
    activity.daily_kpis,
    activity.daily_funnel,
    activity.funnel_by_segment,
    activity.rolling_active_users,
    cohorts.retention_summary,
    cohorts.retention_matrix,
    sessions.session_conversion,
    sessions.channel_conversion,
    sessions.session_gap_sensitivity,
    sessions.rolling_extremes,
]


@pytest.mark.parametrize("query", ONE_PASS_QUERIES)
def test_events_are_scanned_once_and_aggregated_before_shuffle(spark, small_dir, query):
    plan = get_executed_plan(query(spark, small_dir))
    lines = plan.splitlines()
    (scan_idx,) = (
        i for i, line in enumerate(lines) if "FileScan" in line and "app_events" in line
    )
    assert "page" not in lines[scan_idx] and "event_id" not in lines[scan_idx]
    first_shuffle_idx = max(i for i in range(scan_idx) if "Exchange" in lines[i])
    assert "HashAggregate" in lines[first_shuffle_idx + 1]
    assert not re.search("Python|Cartesian|NestedLoop", plan)


def test_session_conversion_uses_two_shuffles_and_one_sort(spark, small_dir):
    plan = get_executed_plan(sessions.session_conversion(spark, small_dir))
    assert (plan.count("Exchange"), plan.count("Sort ["), plan.count("Join")) == (
        2,
        1,
        0,
    )


def test_skewed_user_is_preaggregated_to_one_row_per_half_hour(spark):
    events_df = spark.range(2 * 86400).select(
        F.lit(1).alias("user_id"),
        (at(make_timestamp()) + F.col("id") * F.lit(timedelta(seconds=1))).alias("ts"),
    )
    assert build_slot_spans(events_df, SESSION_GAP).count() == 96


def test_queries_do_not_force_broadcast_of_large_tables(spark, small_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    join_queries = (
        activity.user_activity_profile,
        activity.ordered_funnel,
        sessions.order_session_attribution,
    )
    for query in (
        *ONE_PASS_QUERIES,
        *join_queries,
        sessions.sessionized_events,
        quality.foreign_key_violations,
    ):
        assert not re.search(
            "Broadcast|Cartesian", get_executed_plan(query(session, small_dir))
        ), query.__name__


def test_retention_summary_does_not_expand_rows(spark, small_dir):
    assert "Expand" not in get_executed_plan(
        cohorts.retention_summary(spark, small_dir)
    )


def test_future_events_pushes_down_timestamp_filter(spark, small_dir):
    assert "GreaterThan(ts,2025-06-01T00:05)" in get_executed_plan(
        quality.future_events(spark, small_dir)
    )
