"""Tests for every metric on the demo shop dataset against hand-calculated values."""

from __future__ import annotations

import pytest

from footfall.operators import (
    activity,
    conversion,
    funnels,
    keys,
    quality,
    retention,
    revenue,
    sessions,
)
from footfall.plans.reports import run_quality_checks
from footfall.plans.seeding import build_demo_tables, resolve_times
from tests.helpers import day, collect_rows, collect_sorted, make_timestamp

DAYS = [day(offset) for offset in (-9, -8, -7, -6, 0)]


@pytest.fixture(scope="module")
def shop(spark):
    return resolve_times(build_demo_tables(spark), make_timestamp())


def test_daily_active_users_and_kpis(shop):
    assert collect_rows(activity.daily_active_users(shop.events)) == [
        (event_date, 1) for event_date in DAYS
    ]
    assert collect_sorted(activity.daily_kpis(shop.events, shop.orders)) == [
        (day(-9), 1, 1, "39.90", "39.90"),
        (day(-8), 1, 0, "0.00", None),
        (day(-7), 1, 0, "0.00", None),
        (day(-6), 1, 1, "12.50", "12.50"),
        (day(0), 1, 1, "19.90", "19.90"),
    ]


def test_funnels_count_purchase_without_add_to_cart(shop):
    assert collect_rows(funnels.user_funnel(shop.events)) == [
        (5, 2, 2, "0.4000", "1.0000")
    ]
    assert collect_rows(funnels.daily_funnel(shop.events)) == [
        (day(-9), 1, 1, 1, "1.0000", "1.0000"),
        (day(-8), 1, 1, 0, "1.0000", "0.0000"),
        (day(-7), 1, 0, 0, "0.0000", None),
        (day(-6), 1, 0, 1, "0.0000", None),
        (day(0), 1, 0, 0, "0.0000", None),
    ]


def test_revenue_omits_channels_without_orders(shop):
    assert collect_rows(revenue.revenue_by(shop.orders, shop.users)) == [
        ("instagram", 1, "39.90", "39.90"),
        ("tiktok", 1, "19.90", "19.90"),
        ("referral", 1, "12.50", "12.50"),
    ]
    assert collect_rows(revenue.revenue_by(shop.orders, shop.users, "country")) == [
        ("SG", 3, "72.30", "24.10")
    ]


def test_conversion_ignores_orders_without_purchase_event(shop):
    assert collect_rows(
        conversion.conversion_by(sessions.session_conversion(shop.events), shop.users)
    ) == [
        ("tiktok", 2, 0, "0.0000", "0.0000"),
        ("google", 1, 0, "0.0000", "0.0000"),
        ("instagram", 1, 1, "1.0000", "1.0000"),
        ("referral", 1, 1, "1.0000", "1.0000"),
    ]


def test_rolling_conversion_window_uses_rows_not_calendar_days(shop):
    rolling_df = conversion.rolling_conversion(
        conversion.daily_conversion(sessions.session_conversion(shop.events))
    )
    rates = ["1.0000", "0.5000", "0.3333", "0.5000", "0.4000"]
    assert collect_rows(rolling_df, "day", "conv_7d_rolling") == list(
        zip(DAYS, rates, strict=True)
    )
    assert collect_rows(conversion.rolling_extremes(rolling_df)) == [
        (day(-9), "1.0000"),
        (day(-7), "0.3333"),
    ]


def test_events_with_same_timestamp_form_one_zero_duration_session(shop):
    sessions_df = sessions.sessions(shop.events)
    assert collect_sorted(
        sessions_df,
        "user_id",
        "session_id",
        "events_in_session",
        "session_duration_seconds",
    ) == [
        (user_id, 1, event_count, "0.000000")
        for user_id, event_count in enumerate((1, 3, 2, 1, 2), start=1)
    ]
    assert collect_rows(sessions.user_session_stats(sessions_df)) == [
        (user_id, 1, 0) for user_id in range(1, 6)
    ]


def test_retention(shop):
    cohorts_df = retention.retention(shop.users, shop.events)
    assert collect_rows(
        cohorts_df,
        "signup_day",
        "cohort_size",
        "d1_retention",
        "retained_d7",
        "d30_retention",
    ) == [
        *((day(offset), 1, "1.0000", 0, "0.0000") for offset in (-10, -9, -8, -7)),
        (day(0), 1, "0.0000", 0, "0.0000"),
    ]
    assert collect_rows(retention.retention_range(cohorts_df)) == [
        ("0.0000", "1.0000", "0.0000", "0.0000")
    ]
    assert collect_rows(retention.mature_cohorts(cohorts_df, day(0))) == []
    assert collect_rows(
        retention.mature_cohorts(cohorts_df, day(21)), "signup_day"
    ) == [(day(-10),), (day(-9),)]
    assert retention.mature_cohorts(cohorts_df).count() == 5


def test_table_profile_next_ids_and_quality_checks(shop, store):
    assert collect_rows(quality.table_profile(shop)) == [
        ("users", 5, make_timestamp(on_day=-10), make_timestamp()),
        ("events", 9, make_timestamp(on_day=-9), make_timestamp()),
        ("orders", 3, make_timestamp(on_day=-9), make_timestamp()),
    ]
    assert collect_rows(keys.next_ids(shop)) == [(6, 10, 4)]
    assert (
        collect_sorted(
            run_quality_checks(shop, store, make_timestamp()), "findings", "passed"
        )
        == [(0, True)] * 6
    )
