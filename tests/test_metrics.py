"""Tests for edge cases in activity metrics, funnels, retention and data quality checks."""

from __future__ import annotations

import math

from footfall.functions.events import FunnelSteps
from footfall.operators import activity, funnels, quality, retention
from footfall.plans.copies import write_clean_events
from footfall.schema import EVENTS
from tests.helpers import (
    CART,
    MICROSECOND,
    VIEW,
    day,
    collect_rows,
    collect_sorted,
    make_timestamp,
    measure_shuffle_reads,
    write_and_read_events,
)


def test_funnel_rate_can_exceed_one(make):
    events = make.events(
        (1, make_timestamp(), VIEW),
        (1, make_timestamp(), CART),
        (2, make_timestamp(), CART),
    )
    assert collect_rows(funnels.user_funnel(events)) == [(1, 2, 0, "2.0000", "0.0000")]


def test_funnel_supports_custom_steps(make):
    events = make.events(
        (1, make_timestamp(), "open"),
        (2, make_timestamp(), "open"),
        (2, make_timestamp(), "pay"),
        (3, make_timestamp(), VIEW),
    )
    assert collect_rows(
        funnels.user_funnel(events, FunnelSteps("open", "try", "pay"))
    ) == [(2, 0, 1, "0.0000", None)]


def test_funnel_returns_single_null_row_for_empty_input(make):
    assert collect_rows(funnels.user_funnel(make.events())) == [(None,) * 5]


def test_daily_metrics_include_days_with_only_events_or_only_orders(make):
    events = make.events((1, make_timestamp(), "scroll"))
    orders = make.orders((1, make_timestamp(on_day=2), "10.00"))
    assert collect_rows(funnels.daily_funnel(events)) == [(day(0), 0, 0, 0, None, None)]
    kpis = collect_sorted(activity.daily_kpis(events, orders))
    assert kpis == [(day(0), 1, 0, "0.00", None), (day(2), 0, 1, "10.00", "10.00")]


def test_rolling_active_user_windows_use_calendar_days(make):
    events = make.events(
        *(
            (user, make_timestamp(on_day=n), VIEW)
            for user, n in ((1, 0), (2, 6), (2, 7), (3, 29), (3, 30))
        )
    )
    assert collect_sorted(activity.rolling_active_users(events)) == [
        (day(0), 1, 1, 1, 1, "1.0000"),
        (day(6), 1, 2, 2, 1, "0.5000"),
        (day(7), 1, 1, 2, 0, "0.5000"),
        (day(29), 1, 1, 3, 1, "0.3333"),
        (day(30), 1, 1, 2, 0, "0.5000"),
    ]


def test_retention_counts_exact_calendar_days(make):
    users = make.users(*((user, make_timestamp("23:59")) for user in (1, 2, 3)))
    events = make.events(
        *(
            (user, make_timestamp("00:01", n), "any")
            for user, n in ((1, 1), (1, 1), (1, 8), (2, 30), (9, 7))
        )
    )
    assert collect_rows(retention.retention(users, events)) == [
        (day(0), 3, 1, "0.3333", 0, "0.0000", 1, "0.3333")
    ]


def test_cohort_check_handles_duplicate_users_and_null_signup_dates(make):
    users = make.users(
        (1, make_timestamp()),
        (1, make_timestamp("13:00")),
        (2, None),
        (None, make_timestamp()),
    )
    result_df = retention.check_cohort_sanity(
        users,
        make.events(
            (1, make_timestamp(on_day=1), VIEW), (2, make_timestamp(on_day=1), VIEW)
        ),
    )
    assert collect_sorted(result_df) == [
        (None, 1, 0, True, False),
        (day(0), 1, 1, False, False),
    ]


def test_future_check_flags_only_timestamps_strictly_beyond_tolerance(make):
    events = make.events(
        (1, make_timestamp("12:05"), VIEW),
        (1, make_timestamp("12:05") + MICROSECOND, VIEW),
    )
    assert collect_rows(
        quality.find_future_rows(events, make_timestamp()), "event_id"
    ) == [(2,)]
    assert quality.find_future_rows(events).isEmpty()


def test_negative_check_ignores_zero_nan_and_null(make):
    amounts_df = make.frame(
        [(a,) for a in (-0.004, -math.inf, -0.0, 0.0, math.nan, None)], amount="double"
    )
    assert collect_sorted(quality.find_negative_rows(amounts_df)) == [
        (-math.inf,),
        (-0.004,),
    ]


def test_deduplication_keeps_lowest_id_and_records_dropped_events(make, store):
    events = make.events(
        (1, make_timestamp(), VIEW),
        (1, make_timestamp(), VIEW, "phone", "/a"),
        (1, make_timestamp(), VIEW + " "),
    )
    deduplicated_df = write_clean_events(events, store)
    assert collect_sorted(deduplicated_df, "event_id", "page", "copies") == [
        (1, None, 2),
        (3, None, 1),
    ]
    assert collect_sorted(
        store.read("dropped_events"), "event_id", "page", "kept_event_id"
    ) == [(2, "/a", 1)]

    assert collect_sorted(
        write_clean_events(deduplicated_df.select(*EVENTS.columns), store),
        "event_id",
        "copies",
    ) == [(1, 1), (3, 1)]
    assert store.read("dropped_events").isEmpty()


def test_deduplication_shuffles_once_and_avoids_hot_key_skew(spark, store, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [(user % 9_000, make_timestamp(), VIEW) for user in range(10_000)] + [
        (7, make_timestamp(), CART)
    ] * 30_000
    shuffle_reads = measure_shuffle_reads(
        spark,
        lambda: write_clean_events(
            write_and_read_events(session, tmp_path, rows), store
        ),
    )
    assert len(rows) <= sum(shuffle_reads) < 1.5 * len(rows)
    assert max(shuffle_reads) < max(
        15_000, 1.4 * len(rows) / spark.sparkContext.defaultParallelism
    )

    expected_clean = [
        (event_id, 2 if event_id <= 1_000 else 1) for event_id in range(1, 9_001)
    ] + [(10_001, 30_000)]
    expected_dropped = [
        (9_000 + event_id, event_id) for event_id in range(1, 1_001)
    ] + [(n, 10_001) for n in range(10_002, 40_001)]
    assert (
        collect_sorted(store.read("clean_events"), "event_id", "copies")
        == expected_clean
    )
    assert (
        collect_sorted(store.read("dropped_events"), "event_id", "kept_event_id")
        == expected_dropped
    )


def test_deduplication_handles_low_frequency_keys_and_keeps_events_with_null_keys(
    spark, store, tmp_path
):
    rows = [(user % 30_000, make_timestamp(), VIEW) for user in range(60_000)] + [
        (None, make_timestamp(), VIEW),
        (1, None, VIEW),
    ] * 2
    deduplicated_df = write_clean_events(
        write_and_read_events(spark, tmp_path, rows), store
    )
    expected = [(event_id, 2) for event_id in range(1, 30_001)] + [
        (event_id, 1) for event_id in range(60_001, 60_005)
    ]
    assert collect_sorted(deduplicated_df, "event_id", "copies") == expected
