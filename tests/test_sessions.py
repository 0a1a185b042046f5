"""Tests for session boundaries and session metrics."""

from __future__ import annotations

from datetime import datetime, timedelta
from itertools import accumulate

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.operators import attribution, conversion, funnels, sessions
from tests.helpers import (
    BUY,
    CART,
    MICROSECOND,
    VIEW,
    day,
    collect_rows,
    collect_sorted,
    make_timestamp,
)


def test_session_ends_only_when_inactivity_exceeds_gap(make):
    events_df = make.events(
        *(
            (1, make_timestamp(time), VIEW)
            for time in ("10:00", "10:30", "11:00:00.000001")
        )
    )
    actual = collect_sorted(
        sessions.sessions(events_df),
        "session_id",
        "events_in_session",
        "session_duration_seconds",
    )
    assert actual == [(1, 2, "1800.000000"), (2, 1, "0.000000")]


def test_session_spanning_midnight_is_assigned_to_start_date(make):
    events_df = make.events(
        (1, make_timestamp("23:50"), VIEW), (1, make_timestamp("00:10", on_day=1), BUY)
    )
    assert collect_rows(
        conversion.daily_conversion(sessions.session_conversion(events_df))
    ) == [(day(0), 1, 1, "1.0000")]


def test_view_to_purchase_conversion_can_exceed_one(make):
    events_df = make.events(
        (1, make_timestamp("09:00"), VIEW),
        (1, make_timestamp("09:01"), BUY),
        (1, make_timestamp("15:00"), BUY),
    )
    result_df = conversion.conversion_by(
        sessions.session_conversion(events_df), make.users((1, make_timestamp()))
    )
    assert collect_rows(result_df) == [(None, 2, 2, "1.0000", "2.0000")]


def test_mean_session_duration_is_rounded_half_up(make):
    events_df = make.events(
        *((1, make_timestamp(time), VIEW) for time in ("09:00", "12:00", "12:00:05")),
        (2, make_timestamp(), VIEW),
    )
    assert collect_rows(sessions.user_session_stats(sessions.sessions(events_df))) == [
        (1, 2, 3),
        (2, 1, 0),
    ]


def test_rolling_conversion_uses_seven_row_window(make):
    events_df = make.events(
        *((1, make_timestamp(on_day=2 * n), VIEW if n else BUY) for n in range(8))
    )
    rolling_df = conversion.rolling_conversion(
        conversion.daily_conversion(sessions.session_conversion(events_df))
    )
    assert collect_rows(rolling_df, "conv_7d_rolling")[-2:] == [
        ("0.1429",),
        ("0.0000",),
    ]


def test_rolling_extremes_returns_each_day_once_for_constant_series(make):
    events_df = make.events(*((1, make_timestamp(on_day=n), VIEW) for n in range(3)))
    rolling_df = conversion.rolling_conversion(
        conversion.daily_conversion(sessions.session_conversion(events_df))
    )
    assert collect_rows(conversion.rolling_extremes(rolling_df)) == [
        (day(n), "0.0000") for n in range(3)
    ]


def test_ordered_funnel_requires_cart_add_between_view_and_purchase(make):
    expected_by_sequence = {
        (CART, VIEW, BUY, CART): (1, 1, 0),
        (CART, VIEW, CART, BUY, CART): (1, 1, 1),
        (CART, VIEW, BUY): (1, 0, 0),
        (CART, BUY): (0, 0, 0),
    }
    steps = [
        (n, step, name)
        for n, sequence in enumerate(expected_by_sequence)
        for step, name in enumerate(sequence)
    ]
    for interval in (timedelta(minutes=1), timedelta(minutes=20)):
        events_df = make.events(
            *(
                (1, make_timestamp(on_day=n) + step * interval, name)
                for n, step, name in steps
            )
        )
        actual = collect_sorted(
            funnels.ordered_funnel(events_df),
            "day",
            "viewed",
            "then_added",
            "then_purchased",
        )
        assert [row[1:] for row in actual] == list(expected_by_sequence.values())


def test_order_is_attributed_to_last_view_in_same_session(make):
    events_df = make.events(
        (1, make_timestamp("08:00"), VIEW, None, "/earlier-session"),
        (1, make_timestamp("10:00"), "scroll"),
        (1, make_timestamp("10:20"), VIEW, None, "/tied-lower-id"),
        (1, make_timestamp("10:20"), VIEW, None, "/tied-higher-id"),
        (1, make_timestamp("10:45"), "scroll"),
        (1, make_timestamp("11:10"), VIEW, None, None),
    )
    order_times = ("07:59", "10:10", "10:20", "11:05", "11:40", "11:40:00.000001")
    result_df = attribution.attribute_orders(
        make.orders(*((1, make_timestamp(time), "1.00") for time in order_times)),
        events_df,
    )
    assert [
        row[1:]
        for row in collect_sorted(
            result_df, "order_id", "session_id", "last_viewed_page"
        )
    ] == [
        (None, None),
        (2, None),
        (2, "/tied-higher-id"),
        (2, "/tied-higher-id"),
        (2, None),
        (None, None),
    ]


def test_rejects_session_gap_under_one_second(make):
    with pytest.raises(ValueError, match="at least one second"):
        sessions.sessions(make.events(), timedelta(milliseconds=10))


@st.composite
def histories(draw) -> tuple[timedelta, list[tuple[int, datetime, int]]]:
    """Generate a session gap and shuffled (user ID, timestamp, expected session ID) events for three users."""
    gap = draw(
        st.sampled_from(
            [
                timedelta(seconds=45),
                timedelta(minutes=7),
                timedelta(minutes=30),
                timedelta(days=2),
            ]
        )
    )
    interval_strategy = st.sampled_from(
        [timedelta(0), gap / 3, gap - MICROSECOND, gap, gap + MICROSECOND, 5 * gap]
    )
    events = []
    for user_id in range(3):
        intervals = draw(st.lists(interval_strategy, min_size=15, max_size=30))
        timestamps = accumulate(
            intervals,
            initial=draw(st.datetimes(datetime(1969, 12, 25), datetime(2030, 1, 1))),
        )
        session_ids = accumulate((interval > gap for interval in intervals), initial=1)
        events += [
            (user_id, ts, session_id)
            for ts, session_id in zip(timestamps, session_ids, strict=True)
        ]
    return gap, draw(st.permutations(events))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(history=histories(), partitions=st.integers(1, 5))
def test_sessionize_splits_on_gaps_regardless_of_order_and_partitioning(
    make, history, partitions
):
    gap, expected = history
    events_df = make.events(
        *((user_id, ts, VIEW) for user_id, ts, _ in expected)
    ).repartition(partitions)
    assert collect_sorted(
        sessions.sessionize(events_df, gap), "user_id", "ts", "session_id"
    ) == sorted(expected)
