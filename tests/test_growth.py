"""Tests for time to first order and frequent journeys against Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from footfall.operators.journeys import frequent_journeys
from footfall.queries import growth
from tests.helpers import (
    BUY,
    connect_duckdb,
    collect_sorted,
    make_timestamp,
    measure_shuffle_reads,
    write_and_read_events,
)


@pytest.mark.parametrize("data", ["medium_dir", "awkward_dir", "empty_dir"])
def test_time_to_first_order_matches_kaplan_meier_reference(spark, request, data):
    data_dir = request.getfixturevalue(data)
    first_orders = connect_duckdb(data_dir).sql("""
        SELECT acquisition_channel, created_at::DATE,
            (SELECT min(ts)::DATE FROM app_orders WHERE user_id = u.user_id AND ts >= created_at AND ts < '2025-06-01')
        FROM app_users u WHERE created_at < '2025-06-01' ORDER BY 1 NULLS FIRST
    """)
    users_by_channel, expected = defaultdict(list), []
    for channel, signup_day, order_day in first_orders.fetchall():
        users_by_channel[channel].append(
            (
                ((order_day or date(2025, 5, 31)) - signup_day).days,
                order_day is not None,
            )
        )
    for channel, users in users_by_channel.items():
        survival = 1.0
        for age in sorted({age for age, _ in users}):
            at_risk = sum(duration >= age for duration, _ in users)
            buyers = users.count((age, True))
            survival *= 1 - buyers / at_risk
            expected.append(
                (
                    channel,
                    age,
                    at_risk,
                    buyers,
                    users.count((age, False)),
                    pytest.approx(1 - survival),
                )
            )
    assert collect_sorted(growth.time_to_first_order(spark, data_dir)) == expected


def find_journeys_brute_force(events, min_sessions, min_share):
    """``events`` are ``(user_id, ts, event_id, event_name)``."""
    sessions, prev_user_id, prev_ts = [], None, None
    for user_id, ts, _, name in sorted(events):
        if user_id != prev_user_id or ts - prev_ts > timedelta(minutes=30):
            sessions.append([])
        sessions[-1].append(name)
        prev_user_id, prev_ts = user_id, ts

    def extend_prefix(prefix, sequences):
        for name, count in Counter(
            name for seq, _ in sequences for name in set(seq)
        ).items():
            if count >= max(min_sessions, min_share * len(sessions)):
                suffixes = [
                    (seq[seq.index(name) + 1 :], converted)
                    for seq, converted in sequences
                    if name in seq
                ]
                journey = [*prefix, name.replace("\\", "\\\\").replace(">", "\\>")]
                yield " > ".join(journey), len(journey), count, sum(
                    converted for _, converted in suffixes
                )
                yield from extend_prefix(journey, suffixes)

    return sorted(
        extend_prefix(
            [],
            [(names[: [*names, BUY].index(BUY)], BUY in names) for names in sessions],
        )
    )


def test_journeys_span_time_buckets_and_chunks(make):
    rng = random.Random(0)
    names = ["a", "a", "", "b>\\", "c", "c", BUY]
    timestamps = [
        make_timestamp() + timedelta(minutes=10 * rng.randrange(60)) for _ in range(200)
    ]
    rows = [(rng.randrange(8), ts, rng.choice(names)) for ts in timestamps]
    rows.append((1, make_timestamp(), "rare"))
    result_df = frequent_journeys(make.events(*rows), min_sessions=4, steps_per_piece=3)
    expected = find_journeys_brute_force(
        [(user_id, ts, n, name) for n, (user_id, ts, name) in enumerate(rows)], 4, 0.01
    )
    assert (
        collect_sorted(result_df.drop("conv_per_session")) == expected
        and max(row[1] for row in expected) >= 3
    )


def test_events_are_shuffled_once_regardless_of_journey_count(spark, tmp_path):
    rng, results = random.Random(1), []
    rows = [
        (user_id, make_timestamp(), name)
        for user_id in range(2_000)
        for name in rng.choices([*"aabbcc", BUY], k=5)
    ]
    shuffle_reads = measure_shuffle_reads(
        spark,
        lambda: results.append(
            frequent_journeys(write_and_read_events(spark, tmp_path, rows))
        ),
    )
    expected = find_journeys_brute_force(
        [(user_id, ts, n, name) for n, (user_id, ts, name) in enumerate(rows)], 20, 0.01
    )
    assert collect_sorted(results[0].drop("conv_per_session")) == expected
    assert len(rows) <= sum(shuffle_reads) < 1.5 * len(rows)


def test_finds_journey_in_session_split_across_many_chunks(make):
    long_session = ["a", *["x"] * 700, "b", *["x"] * 700, "c", BUY, *["x"] * 700, "a"]
    rows = [
        (user_id, make_timestamp(), name)
        for user_id, names in enumerate(["cab", long_session, "abca", "bc"])
        for name in names
    ]
    result_df = frequent_journeys(
        make.events(*rows), min_sessions=2, steps_per_piece=50
    )
    expected = find_journeys_brute_force(
        [(user_id, ts, n, name) for n, (user_id, ts, name) in enumerate(rows)], 2, 0.01
    )
    assert (
        collect_sorted(result_df.drop("conv_per_session")) == expected
        and ("a > b > c", 3, 2, 1) in expected
    )


@pytest.mark.parametrize("data", ["small_dir", "empty_dir"])
def test_frequent_journeys_query_matches_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    events = (
        connect_duckdb(data_dir)
        .sql("SELECT user_id, ts, event_id, event_name FROM app_events")
        .fetchall()
    )
    result_df = growth.frequent_journeys(spark, data_dir)
    assert collect_sorted(
        result_df.drop("conv_per_session")
    ) == find_journeys_brute_force(events, 20, 0.01)
