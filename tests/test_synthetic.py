"""Check that synthetic data follows the specified distributions and is independent of partitioning."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Mapping
from datetime import timedelta

import pytest

from footfall.operators import synthetic
from footfall.queries import synthetic as queries
from footfall.schema import CHANNEL_PROFILES
from tests.helpers import (
    BUY,
    CART,
    VIEW,
    connect_duckdb,
    collect_sorted,
    make_timestamp,
)

NUM_USERS = 6000
FIRST_ID = 2**40
CLOCK = make_timestamp()
MUCH_LATER = make_timestamp(on_day=100)
MINUTE = timedelta(minutes=1)


def assert_matches_distribution(values: Iterable, probabilities: Mapping) -> None:
    """Assert that only expected values occur, each within five standard deviations (plus 3) of its expected count."""
    counts = Counter(values)
    assert set(counts) <= set(probabilities)
    for value, probability in probabilities.items():
        expected = counts.total() * probability
        assert (
            abs(counts[value] - expected)
            <= 5 * math.sqrt(expected * (1 - probability)) + 3
        ), value


def make_uniform_distribution(values: Iterable) -> dict:
    values = list(values)
    return dict.fromkeys(values, 1 / len(values))


@pytest.fixture(scope="module")
def profiles(make):
    rows = [
        ("ads", 3, 0.8, 0.5, 0.4),
        ("", 1, 1.0, 0.0, 1.0),
        ("retired", 0, 1.0, 1.0, 1.0),
    ]
    return make.table(CHANNEL_PROFILES, rows)


@pytest.fixture(scope="module")
def users(profiles):
    return synthetic.generate_users(profiles, NUM_USERS, FIRST_ID, CLOCK, seed=42)


@pytest.fixture(scope="module")
def visits(users):
    return synthetic.generate_visits(users, MUCH_LATER, seed=42)


def test_generate_users(users, profiles):
    user_ids, signup_times, countries, channels = zip(
        *collect_sorted(users), strict=True
    )
    assert user_ids == tuple(range(FIRST_ID, FIRST_ID + NUM_USERS))
    account_ages = [CLOCK - signup_ts for signup_ts in signup_times]
    assert_matches_distribution(
        (age.days for age in account_ages), make_uniform_distribution(range(46))
    )
    assert_matches_distribution(
        (age.seconds // 3600 for age in account_ages),
        make_uniform_distribution(range(24)),
    )
    assert_matches_distribution(
        (age / MINUTE % 60 for age in account_ages),
        make_uniform_distribution(range(60)),
    )
    assert_matches_distribution(
        countries, make_uniform_distribution(["SG", "MY", "ID", "PH", "TH"])
    )
    assert_matches_distribution(channels, {"ads": 0.75, "": 0.25})
    assert collect_sorted(
        synthetic.generate_users(profiles, NUM_USERS, FIRST_ID, CLOCK, seed=43)
    ) != collect_sorted(users)


def test_generate_users_requires_channel_with_positive_weight(profiles):
    with pytest.raises(ValueError, match="positive signup weight"):
        synthetic.generate_users(
            profiles.where("signup_weight = 0"), 1, 1, CLOCK, seed=42
        )


def test_weighted_sampling_supports_many_channels(spark):
    profiles_df = spark.range(1_001).selectExpr(
        "string(id) AS acquisition_channel", "if(id = 500, 3000, 1) AS signup_weight"
    )
    users_df = synthetic.generate_users(profiles_df, 60_000, 1, CLOCK, seed=42)
    channels = [name for (name,) in collect_sorted(users_df, "acquisition_channel")]
    assert len(channels) == 60_000
    assert_matches_distribution(
        channels, {str(n): (3_000 if n == 500 else 1) / 4_000 for n in range(1_001)}
    )


def test_generate_visits(users, visits):
    visits_by_user = defaultdict(list)
    offset_minutes = defaultdict(list)
    rows = collect_sorted(
        visits, "user_id", "visit_no", "visit_kind", "visit_start", "created_at"
    )
    for user_id, visit_no, kind, start_ts, signup_ts in rows:
        visits_by_user[user_id].append((start_ts, kind))
        offset_minutes[kind].append((start_ts - signup_ts) / MINUTE)
        assert visit_no == len(visits_by_user[user_id]) and visits_by_user[
            user_id
        ] == sorted(visits_by_user[user_id])

    offset_ranges = {
        "first": (5, 360),
        "next_day": (1440, 1679),
        "within_week": (2880, 11519),
        "later": (2880, 66239),
    }
    for kind, (low, high) in offset_ranges.items():
        assert_matches_distribution(
            (4 * (offset - low) // (high - low + 1) for offset in offset_minutes[kind]),
            make_uniform_distribution(range(4)),
        )
    pattern_probabilities = {
        (1, next_day, within_week, later): day_probability
        * week_probability
        / (6 - next_day - within_week)
        for next_day, day_probability in enumerate((0.75, 0.25))
        for within_week, week_probability in enumerate((0.88, 0.12))
        for later in range(6 - next_day - within_week)
    }
    kind_counts = [
        Counter(kind for _, kind in user_visits)
        for user_visits in visits_by_user.values()
    ]
    assert_matches_distribution(
        (tuple(counts[kind] for kind in offset_ranges) for counts in kind_counts),
        pattern_probabilities,
    )

    visits_to_date_df = synthetic.generate_visits(users.repartition(3), CLOCK, seed=42)
    assert collect_sorted(
        visits_to_date_df, "user_id", "visit_no", "visit_kind", "visit_start"
    ) == [r[:4] for r in rows if r[3] <= CLOCK]


def test_generate_events(visits, profiles):
    first_visits_df = visits.where("visit_no = 1")
    first_visit_by_user = {
        user_id: visit
        for user_id, *visit in collect_sorted(
            first_visits_df, "user_id", "visit_start", "acquisition_channel"
        )
    }
    events = collect_sorted(
        synthetic.generate_events(first_visits_df, profiles, FIRST_ID, seed=42)
    )
    assert events == collect_sorted(
        synthetic.generate_events(
            first_visits_df.repartition(3), profiles, FIRST_ID, seed=42
        )
    )
    assert events[0][0] >= FIRST_ID and len({event[0] for event in events}) == len(
        events
    )

    step_counts_by_user = defaultdict(Counter)
    offset_seconds = defaultdict(list)
    pages_by_step = defaultdict(list)
    for _, user_id, ts, event_name, _, page in events:
        step = (
            "browse" if event_name in ("page_view", "search", "scroll") else event_name
        )
        step_counts_by_user[user_id][step] += 1
        offset_seconds[step].append(
            (ts - first_visit_by_user[user_id][0]).total_seconds()
        )
        pages_by_step[step].append(page)

    product_pages = ["/product/111", "/product/222", "/product/333"]
    for step, low, high, expected_pages in (
        ("browse", 0, 1559, ["/home", "/search", "/cart", "/checkout", *product_pages]),
        (VIEW, 0, 539, product_pages),
        (CART, 300, 959, ["/cart"]),
        (BUY, 600, 1559, ["/checkout"]),
    ):
        assert_matches_distribution(
            (4 * (offset - low) // (high - low + 1) for offset in offset_seconds[step]),
            make_uniform_distribution(range(4)),
        )
        assert_matches_distribution(
            pages_by_step[step], make_uniform_distribution(expected_pages)
        )
    assert_matches_distribution(
        (counts["browse"] for counts in step_counts_by_user.values()),
        make_uniform_distribution(range(2, 9)),
    )
    funnel_probabilities = {
        "ads": {(0, 0, 0): 0.2, (1, 0, 0): 0.4, (1, 1, 0): 0.24, (1, 1, 1): 0.16},
        "": {(1, 0, 0): 1},
    }
    for channel, probabilities in funnel_probabilities.items():
        channel_step_counts = [
            counts
            for user_id, counts in step_counts_by_user.items()
            if first_visit_by_user[user_id][1] == channel
        ]
        assert_matches_distribution(
            (
                (counts[VIEW], counts[CART], counts[BUY])
                for counts in channel_step_counts
            ),
            probabilities,
        )

    user_devices = {(event[1], event[4]) for event in events}
    assert len(user_devices) == NUM_USERS
    assert_matches_distribution(
        (device for _, device in user_devices),
        make_uniform_distribution(["ios", "android", "web"]),
    )


def test_generate_orders(spark, medium_dir):
    conn = connect_duckdb(medium_dir)
    orders_df = queries.synth_orders(spark, medium_dir)
    purchases = conn.sql(
        f"SELECT event_id, user_id, ts FROM app_events WHERE event_name = '{BUY}' ORDER BY 1"
    )
    assert (
        collect_sorted(orders_df, "event_id", "user_id", "ts") == purchases.fetchall()
    )

    order_ids, amounts = zip(
        *collect_sorted(orders_df, "order_id", "amount"), strict=True
    )
    [(max_existing_id,)] = conn.sql("SELECT max(order_id) FROM app_orders").fetchall()
    assert len(set(order_ids)) == len(order_ids) and order_ids[0] == max_existing_id + 1
    assert_matches_distribution(
        ((float(amount) - 8) // 18.001 for amount in amounts),
        make_uniform_distribution(range(4)),
    )


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir", "empty_dir"])
def test_generated_batch_continues_id_sequence_and_passes_audit(spark, request, data):
    data_dir = request.getfixturevalue(data)
    user_stats = connect_duckdb(data_dir).sql(
        "SELECT count(*), coalesce(max(user_id), 0) + 1 FROM app_users"
    )
    [(user_count, next_user_id)] = user_stats.fetchall()
    assert collect_sorted(queries.synth_users(spark, data_dir), "user_id") == [
        (next_user_id + n,) for n in range(user_count)
    ]

    (audit,) = queries.synth_batch_load(spark, data_dir).collect()
    assert (audit.next_user_id, audit.users_added) == (next_user_id, user_count)
    assert 10 * user_count <= audit.events_added <= 23 * user_count
    assert (audit.orders_added > 0) == (user_count > 0)
    assert (audit.unmatched_purchases, audit.repeated_ids, audit.orphan_rows) == (
        0,
        0,
        0,
    )
