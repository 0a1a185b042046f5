"""Tests for sketch estimates and confidence intervals against exact results."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.functions.times import at
from footfall.operators import sketches
from footfall.operators.retention import count_cohort_users, get_signups
from footfall.queries import estimates
from footfall.queries.activity import ROLLING_ACTIVE_USERS_SQL
from footfall.queries.sessions import (
    SESSION_CONVERSION_SQL,
    channel_conversion_intervals,
)
from tests.helpers import connect_duckdb, collect_sorted, make_timestamp


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_approx_active_users_within_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT day, (SELECT count(*) FROM app_events WHERE ts::DATE = day), dau, wau, mau
        FROM ({ROLLING_ACTIVE_USERS_SQL}) ORDER BY day
    """)
    for actual, expected in zip(
        collect_sorted(estimates.approx_active_users(spark, data_dir)),
        exact.fetchall(),
        strict=True,
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_retention_is_exact_below_sketch_capacity(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT signup_day, day_offset, count(DISTINCT u.user_id), count(DISTINCT e.user_id)
        FROM (SELECT user_id, created_at::DATE AS signup_day, unnest(range(1, 31))::INT AS day_offset FROM app_users) u
        LEFT JOIN app_events e ON e.user_id = u.user_id AND e.ts::DATE = signup_day + day_offset
        GROUP BY ALL ORDER BY ALL
    """)
    assert (
        collect_sorted(estimates.approx_retention(spark, data_dir)) == exact.fetchall()
    )


def test_estimates_within_tolerance_above_sketch_capacity(spark):
    users_df = spark.range(300_000).select(
        F.col("id").alias("user_id"), at(make_timestamp()).alias("created_at")
    )
    events_df = spark.range(0, 3_000_000, 3).select(
        F.col("id").alias("user_id"), at(make_timestamp(on_day=1)).alias("ts")
    )
    retention_df = sketches.estimate_retention(
        count_cohort_users(get_signups(users_df)),
        sketches.retention_sketches(users_df, events_df),
        2,
    )
    assert collect_sorted(retention_df, "day_offset", "retained_users") == [
        (1, pytest.approx(100_000, abs=9000)),
        (2, 0),
    ]
    active_users_df = sketches.estimate_active_users(
        sketches.daily_user_sketches(events_df)
    )
    assert active_users_df.first().dau == pytest.approx(1e6, rel=0.05)


def test_small_cohorts_within_error_bound_with_millions_of_active_users(spark):
    age_days = (
        F.when(F.col("id") < 50, 1)
        .when(F.col("id") < 1_050, 2)
        .when(F.col("id") < 6_050, 3)
        .otherwise(4)
    )
    signup_ts = at(make_timestamp()) - F.make_dt_interval(age_days)
    users_df = spark.range(10_000_000).select(
        F.col("id").alias("user_id"), signup_ts.alias("created_at")
    )
    events_df = spark.range(0, 10_000_000, 2).select(
        F.col("id").alias("user_id"), at(make_timestamp()).alias("ts")
    )
    retention_df = sketches.estimate_retention(
        count_cohort_users(get_signups(users_df)),
        sketches.retention_sketches(users_df, events_df),
    )
    assert collect_sorted(
        retention_df.where("retained_users > 0"), "cohort_size", "retained_users"
    ) == [
        (size, pytest.approx(size / 2, abs=max(2, 0.03 * size)))
        for size in (50, 1_000, 5_000, 9_993_950)
    ]


def test_session_quantiles_within_rank_error(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(f"""
        SELECT acquisition_channel, list_sort(list(session_duration_seconds::DOUBLE))
        FROM ({SESSION_CONVERSION_SQL}) JOIN app_users USING (user_id) GROUP BY ALL ORDER BY 1 NULLS FIRST
    """)
    actual = collect_sorted(estimates.approx_session_quantiles(spark, data_dir))
    for (channel, count, *quantiles), (expected_channel, durations) in zip(
        actual, exact.fetchall(), strict=True
    ):
        assert (channel, count) == (expected_channel, len(durations))
        for prob, seconds in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            low = max(math.floor((prob - 0.002) * count), 1)
            high = min(math.ceil((prob + 0.002) * count + 1), count)
            assert durations[low - 1] <= seconds <= durations[high - 1]


def test_heavy_hitters(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT kind, item, count(*), sum(count(*)) OVER (PARTITION BY kind)
        FROM (SELECT unnest(['user', 'page']) AS kind, unnest([user_id::VARCHAR, page]) AS item FROM app_events)
        WHERE item IS NOT NULL GROUP BY kind, item
    """)
    actual = {
        row[:2]: row[2:]
        for row in collect_sorted(estimates.approx_heavy_hitters(spark, data_dir))
    }
    for kind, item, count, total in exact.fetchall():
        if (kind, item) in actual:
            assert count >= 0.004 * total
            assert actual.pop((kind, item)) == (
                pytest.approx(count, abs=0.001 * total),
                total,
            )
        else:
            assert count < 0.005 * total
    assert not actual


def test_finds_frequent_values_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = F.col("id") % 10_000
    value = (
        F.when(bucket < 50, -1)
        .when(bucket < 89, -2)
        .when(bucket < 3400, -3)
        .otherwise(F.col("id"))
    )
    df = spark.range(2_000_000, numPartitions=40).select(value.alias("value"))
    actual = collect_sorted(
        sketches.frequent_values(df, "value", min_share=0.005, error=0.001),
        "item",
        "count",
    )
    assert actual == [
        (-3, pytest.approx(662_200, abs=2000)),
        (-1, pytest.approx(10_000, abs=2000)),
    ]


def test_conversion_intervals_match_reference_bootstrap(spark, data_dir):
    per_user = connect_duckdb(data_dir).sql(f"""
        SELECT acquisition_channel, count(*), sum(converted_in_session)
        FROM ({SESSION_CONVERSION_SQL}) JOIN app_users USING (user_id)
        GROUP BY acquisition_channel, user_id ORDER BY ALL
    """)
    counts_by_channel = defaultdict(list)
    for channel, *counts in per_user.fetchall():
        counts_by_channel[channel].append(counts)

    actual = collect_sorted(channel_conversion_intervals(spark, data_dir))
    assert len(actual) == len(counts_by_channel)
    assert actual == collect_sorted(channel_conversion_intervals(spark, data_dir))
    for channel, n_users, n_sessions, rate, low, high in actual:
        counts = np.array(counts_by_channel[channel])
        assert (n_users, n_sessions) == (len(counts), counts[:, 0].sum())
        assert float(rate) == pytest.approx(
            counts[:, 1].sum() / n_sessions, abs=0.000051
        )
        assert 0 <= low <= high <= 1
        if n_users >= 100:
            totals = (
                np.random.default_rng(1).multinomial(
                    n_users, np.full(n_users, 1 / n_users), 10_000
                )
                @ counts
            )
            bounds = np.percentile(totals[:, 1] / totals[:, 0], [0.5, 6, 94, 99.5])
            assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]
