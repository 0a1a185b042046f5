"""Tests for ML models: accuracy on held-out data and absence of target leakage."""

from __future__ import annotations

import os
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from functools import partial

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.functions.times import at
from footfall.learning import (
    automation,
    conversion,
    forecast,
    recommendations,
    returning,
    reviews,
    segments,
)
from footfall.queries import predictions
from footfall.queries.sessions import SESSION_CONVERSION_SQL
from footfall.runtime import ScratchSpace, run_concurrently
from footfall.schema import ACCOUNT_REVIEWS, EVENTS, USERS, Tables
from footfall.sources.dataset import Dataset
from tests.helpers import (
    BUY,
    CART,
    VIEW,
    assert_matches_sql,
    day,
    connect_duckdb,
    collect_sorted,
    make_timestamp,
    get_executed_plan,
    write_dataset,
)

CUTOFF = predictions.TRAINING_CUTOFF


def assert_auc_and_calibration(
    scored_df, label_col: str, min_area: float, max_bias: float
) -> None:
    """Assert that ROC AUC is at least `min_area` and the mean probability is within `max_bias` of the positive rate."""
    labels, probabilities = np.array(
        collect_sorted(scored_df, label_col, "probability")
    ).T
    margins = probabilities[labels == 1][:, None] - probabilities[labels == 0]
    assert (np.sign(margins).mean() + 1) / 2 >= min_area
    assert probabilities.mean() == pytest.approx(labels.mean(), abs=max_bias)


def test_conversion_model_meets_auc_and_calibration_thresholds(spark, medium_dir):
    scored_df = predictions.session_conversion_model(spark, medium_dir)
    holdout_sessions_sql = f"""
        SELECT user_id, session_start, converted_in_session AS converted
        FROM ({SESSION_CONVERSION_SQL}) SEMI JOIN app_users USING (user_id) WHERE session_start >= '{CUTOFF}'
    """
    assert_matches_sql(scored_df.drop("probability"), holdout_sessions_sql, medium_dir)
    assert_auc_and_calibration(scored_df, "converted", min_area=0.62, max_bias=0.03)


def test_later_events_do_not_leak_into_first_session_score_after_cutoff(
    spark, awkward_dir, tmp_path
):
    dataset = Dataset(spark, awkward_dir)
    cutoff = datetime(2025, 5, 5, 12, 20)
    relabeled_event_name = F.when(F.col("ts") >= at(cutoff), BUY).otherwise(
        F.col("event_name")
    )
    relabeled_events = dataset.events.withColumn("event_name", relabeled_event_name)

    def score_first_sessions(events, run_name: str) -> dict:
        scored_df = conversion.predict_conversion(
            dataset.users, events, cutoff, str(tmp_path / run_name)
        )
        return dict(
            scored_df.groupBy("user_id")
            .agg(F.min_by("probability", "session_start"))
            .collect()
        )

    assert (
        score_first_sessions(dataset.events, "original")
        == score_first_sessions(relabeled_events, "renamed")
        != {}
    )


def test_return_model_meets_auc_and_calibration_thresholds(spark, medium_dir):
    scored_df = predictions.user_return_model(spark, medium_dir)
    holdout_users_sql = """
        SELECT user_id, created_at::DATE AS signup_day,
            EXISTS (FROM app_events WHERE user_id = u.user_id AND ts::DATE - u.created_at::DATE BETWEEN 1 AND 7)::INT
                AS returned
        FROM app_users u WHERE signup_day BETWEEN '2025-05-01' AND '2025-05-24'
    """
    assert_matches_sql(scored_df.drop("probability"), holdout_users_sql, medium_dir)
    assert_auc_and_calibration(scored_df, "returned", min_area=0.60, max_bias=0.08)


def test_events_after_signup_day_do_not_leak_into_return_score(
    spark, small_dir, tmp_path
):
    dataset = Dataset(spark, small_dir)
    truncated_events = dataset.events.join(dataset.users, "user_id").where(
        "created_at < '2025-05-01' OR date(ts) <= date(created_at)"
    )

    def score_users(events, run_name: str) -> list[tuple]:
        signup_range = date(2025, 5, 1), date(2025, 5, 24)
        scored_df = returning.predict_returns(
            dataset.users, events, *signup_range, str(tmp_path / run_name)
        )
        return collect_sorted(scored_df, "user_id", "probability")

    assert (
        score_users(dataset.events, "original")
        == score_users(truncated_events, "cut")
        != []
    )


def test_segments_are_deterministic_with_low_within_cluster_variance(spark, small_dir):
    segments_df = predictions.user_segments(spark, small_dir)
    features_sql = f"""
        SELECT user_id, count(DISTINCT ts::DATE) AS active_days, count(*) FILTER (event_name = '{VIEW}') AS views,
            count(*) FILTER (event_name = '{CART}') AS carts,
            (SELECT count(*) FROM app_orders WHERE user_id = u.user_id) AS orders
        FROM app_users u LEFT JOIN app_events USING (user_id) GROUP BY user_id
    """
    assert_matches_sql(segments_df.drop("segment"), features_sql, small_dir)
    assert collect_sorted(segments_df) == collect_sorted(
        predictions.user_segments(spark, small_dir)
    )

    rows = np.array(collect_sorted(segments_df))
    features, labels = np.log1p(rows[:, 1:5]), rows[:, 5]
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == set(range(5))
    inertia = sum(
        (labels == segment).sum() * features[labels == segment].var(axis=0).sum()
        for segment in range(5)
    )
    assert inertia <= 0.32 * (features**2).sum()


def test_segments_are_independent_of_shuffle_partition_count(spark, medium_dir):
    def compute_segments(num_partitions: int) -> list[tuple]:
        session = spark.newSession()
        session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        session.conf.set("spark.sql.shuffle.partitions", num_partitions)
        return collect_sorted(predictions.user_segments(session, medium_dir))

    assert compute_segments(2) == compute_segments(13)


def test_users_with_identical_features_share_a_segment(make):
    tables = Tables(
        make.users((1, make_timestamp()), (2, make_timestamp())),
        make.events(),
        make.orders(),
    )
    assert collect_sorted(segments.segment_users(tables)) == [
        (1, 0, 0, 0, 0, 0),
        (2, 0, 0, 0, 0, 0),
    ]


def test_recommendations_outperform_popularity_baseline(spark, medium_dir):
    views = connect_duckdb(medium_dir).sql(f"""
        SELECT DISTINCT user_id, split_part(page, '?', 1), ts < '{CUTOFF}' FROM app_events
        WHERE event_name = '{VIEW}' AND page LIKE '/item/%'
    """)
    train_views = defaultdict(set)
    holdout_views = defaultdict(set)
    recommended = defaultdict(dict)
    for user, product, is_train in views.fetchall():
        (train_views if is_train else holdout_views)[user].add(product)
    for user, rank, product in collect_sorted(
        predictions.product_recommendations(spark, medium_dir)
    ):
        recommended[user][product] = rank

    viewer_counts = Counter(
        product for seen in train_views.values() for product in seen
    )
    popularity_ranking = sorted(
        viewer_counts, key=lambda product: (-viewer_counts[product], product)
    )
    assert recommended.keys() == train_views.keys()
    hits = baseline_hits = 0
    for user, seen in train_views.items():
        unseen = [product for product in popularity_ranking if product not in seen]
        assert list(recommended[user].values()) == list(range(1, 11)) and recommended[
            user
        ].keys() <= set(unseen)
        hits += not holdout_views[user].isdisjoint(recommended[user])
        baseline_hits += not holdout_views[user].isdisjoint(unseen[:10])
    assert hits >= 1.3 * baseline_hits


def test_co_views_span_time_buckets_and_are_normalized_over_all_pairs(spark, make):
    views = [
        (1, "11:59", 1),
        (1, "12:01", 2),
        (1, "13:00", 4),
        (2, "11:29", 1),
        (2, "11:31", 2),
    ]
    views += [(3, "09:00", 1), (3, "09:01", 3)]
    views_df = make.frame(
        [(u, make_timestamp(t), p) for u, t, p in views],
        user_id="bigint",
        ts="timestamp_ntz",
        product="bigint",
    )
    with ScratchSpace(spark, "test") as scratch:
        related = collect_sorted(
            recommendations.compute_related_products(views_df, 1, scratch)
        )
    assert related == [(1, 2, 250_000), (2, 1, 285_715), (3, 1, 166_667)]


def test_candidate_join_salts_hot_products_and_shuffles_each_side_once(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    views_df = session.range(100).selectExpr(
        "id AS user_id", "id % 2 AS product", "id % 2 * 999999 + 1 AS viewers"
    )
    related_df = session.range(2).selectExpr(
        "id AS product", "7 AS related", "1 AS score", "id * 999999 + 1 AS viewers"
    )
    candidates_df = recommendations.generate_candidates(views_df, related_df)
    assert [
        ", salt#" in line
        for line in get_executed_plan(candidates_df).splitlines()
        if "Exchange" in line
    ] == [True, True]
    assert collect_sorted(candidates_df) == [(user, 7, 1) for user in range(100)]


def test_recommendation_list_is_short_only_when_unseen_products_are_exhausted(make):
    seen_by_user = {1: range(13), 2: range(11), 3: range(1)}
    events = make.events(
        *(
            (user, make_timestamp(on_day=-n), VIEW, None, f"/item/{n:02}?from=list")
            for user in seen_by_user
            for n in seen_by_user[user]
        ),
        (3, make_timestamp(on_day=1), VIEW, None, "/item/too-late"),
        (3, make_timestamp(), VIEW, None, "/not-a-product"),
    )
    assert collect_sorted(
        recommendations.recommend_products(events, before=make_timestamp(on_day=1))
    ) == [
        (2, 1, "/item/11"),
        (2, 2, "/item/12"),
        *((3, n, f"/item/{n:02}") for n in range(1, 11)),
    ]


def test_forecast_is_accurate_without_future_data_leakage(spark, medium_dir):
    forecast_df = predictions.active_user_forecast(spark, medium_dir)
    actual_dau_sql = """
        WITH active AS (
            SELECT DISTINCT acquisition_channel, user_id, ts::DATE AS day FROM app_events JOIN app_users USING (user_id)
        )
        SELECT *,
            (SELECT count(*) FROM active
                WHERE acquisition_channel IS NOT DISTINCT FROM c.acquisition_channel AND day = c.day)
                AS actual_dau
        FROM (
            SELECT DISTINCT acquisition_channel, DATE '2025-05-18' + unnest(range(14))::INT AS day
            FROM active WHERE active.day < '2025-05-18'
        ) c
    """
    assert_matches_sql(forecast_df.drop("forecast_dau"), actual_dau_sql, medium_dir)
    actuals, forecasts = np.array(
        collect_sorted(forecast_df, "actual_dau", "forecast_dau")
    ).T
    assert (
        forecasts.min() >= 0 and abs(actuals - forecasts).sum() <= 0.35 * actuals.sum()
    )

    dataset = Dataset(spark, medium_dir)
    users = dataset.users.where("created_at < '2025-05-18'")
    events = dataset.events.where("ts < '2025-05-18'")
    history_only_forecast_df = forecast.forecast_active_users(
        users, events, date(2025, 5, 18)
    )
    assert collect_sorted(
        history_only_forecast_df.drop("actual_dau")
    ) == collect_sorted(forecast_df.drop("actual_dau"))


def test_forecast_captures_trend_and_weekly_seasonality_despite_outage(make):
    def get_expected_dau(day_offset: int) -> int:
        return (10 + day_offset // 7) * (3 if day(day_offset).weekday() == 5 else 2)

    users = make.users(*((user, make_timestamp(on_day=-60)) for user in range(40)))
    recorded_days = [n for n in range(-56, 0) if n != -25]
    events = make.events(
        *(
            (user, make_timestamp(on_day=n), VIEW)
            for n in recorded_days
            for user in range(get_expected_dau(n))
        )
    )
    forecasts = collect_sorted(
        forecast.forecast_active_users(users, events, day(0)), "day", "forecast_dau"
    )
    assert forecasts == [
        (day(n), pytest.approx(get_expected_dau(n), rel=0.02)) for n in range(14)
    ]


def test_forecast_trains_on_old_history(make):
    users = make.users((1, make_timestamp(on_day=-200)))
    events = make.events((1, make_timestamp(on_day=-100), VIEW))
    assert (
        collect_sorted(
            forecast.forecast_active_users(users, events, day(0)), "forecast_dau"
        )
        == [(1.0,)] * 14
    )


def test_channel_conversion_excludes_synthetic_bot(spark, tmp_path):
    # Synthetic accounts: 300 humans with a 10% conversion rate, and a bot that views 2,000 pages and makes a purchase.
    events = [(user, make_timestamp(), VIEW) for user in range(300)] + [
        (user, make_timestamp(), BUY) for user in range(0, 301, 10)
    ]
    events += [
        (300, make_timestamp() + timedelta(seconds=n), VIEW) for n in range(2_000)
    ]
    users = [
        (user, make_timestamp(), None, "ads" if user >= 100 else "word of mouth")
        for user in range(301)
    ]
    data_dir = write_dataset(
        tmp_path,
        {USERS: users, EVENTS: [(n, *event) for n, event in enumerate(events)]},
    )
    assert collect_sorted(predictions.human_channel_conversion(spark, data_dir)) == [
        ("ads", 200, 20, "0.1000", "0.1000"),
        ("word of mouth", 100, 10, "0.1000", "0.1000"),
    ]


def test_flags_synthetic_bots_but_not_humans(spark, make, medium_dir):
    # Synthetic accounts: a scraper, a 24/7 poller, a tab left open, and a login used on two devices concurrently.
    bot_events_by_reason = {
        "peak_slot_events": [
            (1, make_timestamp() + timedelta(seconds=n), VIEW) for n in range(1500)
        ],
        "slots_per_day": [
            (2, make_timestamp() + timedelta(minutes=35 * n), "ping")
            for n in range(500)
        ],
        "longest_session_minutes": [
            (3, make_timestamp() + timedelta(minutes=20 * n), "ping")
            for n in range(500)
        ],
        "shared_slots_per_day": [
            (4, make_timestamp(f"{hour}:00"), VIEW, device)
            for hour in range(10, 16)
            for device in "ab"
        ],
    }
    dataset = Dataset(spark, medium_dir)
    users = dataset.users.union(
        make.users(*((user, make_timestamp()) for user in (1, 2, 3, 4)))
    )
    events = dataset.events.union(
        make.events(
            *(
                event
                for bot_events in bot_events_by_reason.values()
                for event in bot_events
            )
        )
    )
    classified_df = automation.detect_automated_accounts(users, events)

    flagged = dict(
        collect_sorted(classified_df.where("is_automated"), "user_id", "reason")
    )
    assert [flagged.pop(user, None) for user in (1, 2, 3, 4)] == list(
        bot_events_by_reason
    )
    (guest_user_id,) = (
        connect_duckdb(medium_dir)
        .sql("SELECT mode(user_id) FROM app_events")
        .fetchall()[0]
    )
    assert guest_user_id in flagged and len(flagged) <= 3
    assert classified_df.count() == users.count()


def test_account_classifier_meets_auc_thresholds_on_held_out_reviews(spark):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    holdout_df = predictions.reviewed_account_kinds(spark, data_dir).where("held_out")
    for kind, min_auc in (("robot", 0.83), ("shared", 0.75)):
        rows = collect_sorted(holdout_df.dropna(), "reviewed_as", f"{kind}_chance")
        positive_scores, negative_scores = (
            [score for label, score in rows if (label == kind) == is_positive]
            for is_positive in (True, False)
        )
        assert np.greater.outer(positive_scores, negative_scores).mean() >= min_auc


def test_account_classifier_uses_latest_valid_review_and_defaults_to_person_without_training_data(
    make,
):
    review_history = [
        (make_timestamp(), "robot"),
        (make_timestamp(), "shared"),
        (make_timestamp(on_day=-1), "person"),
        (make_timestamp(on_day=1), "Robot"),
    ]
    rows = [
        (review_id, user, *review)
        for user in (1, 9)
        for review_id, review in enumerate(review_history, 10 * user)
    ]
    reviews_df = make.table(ACCOUNT_REVIEWS, rows)
    classified_df = reviews.classify_accounts(
        make.users((1, make_timestamp()), (2, make_timestamp())),
        make.events(),
        reviews_df,
        held_out=1.0,
    )
    assert collect_sorted(classified_df) == [
        (1, "person", 1, 0, 0, "shared", True),
        (2, "person", 1, 0, 0, None, True),
    ]


@pytest.mark.parametrize(
    "query",
    [
        predictions.session_conversion_model,
        predictions.user_return_model,
        predictions.user_segments,
        predictions.product_recommendations,
        predictions.active_user_forecast,
        predictions.automated_account_detection,
        predictions.human_channel_conversion,
    ],
)
def test_models_handle_edge_case_and_empty_tables(spark, awkward_dir, empty_dir, query):
    edge_case_df, empty_df = run_concurrently(
        spark,
        (partial(query, spark, data_dir) for data_dir in (awkward_dir, empty_dir)),
    )
    assert empty_df.isEmpty() and empty_df.dtypes == edge_case_df.dtypes
    rows = collect_sorted(edge_case_df.drop("acquisition_channel", "reason"))
    assert rows and not any(None in row for row in rows)
