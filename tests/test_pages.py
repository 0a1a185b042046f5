"""Tests for PageRank and purchase probabilities, checked against direct solutions of their linear systems."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from footfall.operators.fixed_point import solve_fixed_point
from footfall.operators.moves import get_session_transitions
from footfall.operators.pages import purchase_probability
from footfall.queries import pages
from footfall.runtime import ScratchSpace
from footfall.sources.dataset import Dataset
from tests.helpers import (
    BUY,
    VIEW,
    connect_duckdb,
    collect_sorted,
    make_timestamp,
    get_executed_plan,
)


def read_session_sequences(data_dir: str) -> list[list[tuple[str, str | None]]]:
    """Return each session as an ordered list of (event name, page path) pairs."""
    rows = connect_duckdb(data_dir).sql(
        "SELECT user_id, ts, event_name, page FROM app_events ORDER BY user_id, ts, event_id"
    )
    sessions, prev_user, prev_ts = [], None, None
    for user, ts, name, page in rows.fetchall():
        if user != prev_user or ts - prev_ts > timedelta(minutes=30):
            sessions.append([])
        sessions[-1].append((name, page and page.split("?")[0]))
        prev_user, prev_ts = user, ts
    return sessions


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_page_importance_matches_stationary_distribution(spark, request, data):
    data_dir = request.getfixturevalue(data)
    page_sequences = [
        [path for _, path in session if path is not None]
        for session in read_session_sequences(data_dir)
    ]
    paths = sorted({path for sequence in page_sequences for path in sequence})
    transition_counts = Counter(
        pair
        for sequence in page_sequences
        for pair in pairwise(sequence)
        if pair[0] != pair[1]
    )
    count_matrix = np.array(
        [[transition_counts[source, target] for target in paths] for source in paths]
    )
    teleport = np.full(len(paths), 1 / len(paths))
    transition_matrix = np.array(
        [
            0.85 * row / row.sum() + 0.15 * teleport if row.any() else teleport
            for row in count_matrix
        ]
    )
    expected_ranks = np.linalg.solve(
        np.eye(len(paths)) - transition_matrix.T + 1, np.ones(len(paths))
    )

    actual = collect_sorted(pages.page_importance(spark, data_dir))
    assert [row[:3] for row in actual] == list(
        zip(paths, count_matrix.sum(axis=0), count_matrix.sum(axis=1), strict=True)
    )
    assert [row[3] for row in actual] == pytest.approx(expected_ranks, rel=1e-7)


@pytest.mark.parametrize("data", ["small_dir", "awkward_dir"])
def test_purchase_probabilities_match_markov_absorption_probabilities(
    spark, request, data
):
    data_dir = request.getfixturevalue(data)
    # The absorbing states are encoded as True (purchase) and False (exit).
    sessions = read_session_sequences(data_dir)
    state_sequences = [
        [
            name == BUY or path
            for name, path in session
            if name == BUY or path is not None
        ]
        for session in sessions
    ]
    transition_counts = Counter(
        pair
        for sequence in state_sequences
        for pair in pairwise([*sequence, False])
        if pair[0] is not True
    )
    paths = sorted({source for source, _ in transition_counts})
    count_matrix = np.array(
        [
            [transition_counts[source, target] for target in (*paths, True, False)]
            for source in paths
        ]
    )
    expected_probabilities = np.linalg.solve(
        np.diag(count_matrix.sum(axis=1)) - count_matrix[:, :-2], count_matrix[:, -2]
    )

    actual = collect_sorted(pages.page_purchase_probability(spark, data_dir))
    assert [row[:2] for row in actual] == list(
        zip(paths, count_matrix.sum(axis=1), strict=True)
    )
    assert [row[2] for row in actual] == pytest.approx(expected_probabilities, abs=1e-8)


def test_probability_is_exactly_zero_when_purchase_is_unreachable(make):
    pages_by_user = {1: ["/a", "/b", "/a"], 2: ["/c", "/c", "/a"], 3: ["/c", None]}
    steps = [(user, page) for user in pages_by_user for page in pages_by_user[user]]
    events = make.events(
        *(
            (user, make_timestamp(), VIEW if page else BUY, None, page)
            for user, page in steps
        )
    )
    assert collect_sorted(purchase_probability(events)) == [
        ("/a", 3, 0.0),
        ("/b", 1, 0.0),
        ("/c", 3, 0.5),
    ]


def test_splitting_skewed_time_buckets_preserves_transitions(spark, awkward_dir):
    steps_df = Dataset(spark, awkward_dir).events.selectExpr(
        "user_id", "ts", "event_id AS turn", "page AS value"
    )
    with ScratchSpace(spark, "test") as scratch:
        assert collect_sorted(
            get_session_transitions(steps_df, scratch, steps_per_piece=3)
        ) == collect_sorted(get_session_transitions(steps_df, scratch))


def test_page_queries_return_no_rows_for_empty_input(spark, empty_dir):
    assert pages.page_importance(spark, empty_dir).isEmpty()
    assert pages.page_purchase_probability(spark, empty_dir).isEmpty()


def test_solver_converges_on_long_chain_and_splits_high_degree_node(spark):
    """Each node after node 0 equals 0.5 times node 0's value plus 0.9 times its predecessor's."""
    nodes = spark.range(24).select(
        F.col("id").alias("node"), (F.col("id") == 0).cast("double").alias("constant")
    )
    edges = nodes.where("node > 0").selectExpr(
        "node", "stack(2, 0L, 0.5D, node - 1, 0.9D) AS (neighbour, weight)"
    )
    actual = collect_sorted(solve_fixed_point(nodes, edges, links_per_task=5))
    assert [value for _, value in actual] == pytest.approx(
        [5 - 4 * 0.9**node for node in range(24)], rel=1e-7
    )


def test_solver_shuffles_edges_once_and_does_not_force_hash_join(spark, monkeypatch):
    iteration_plans = []
    original_materialize = ScratchSpace.materialize

    def capture_plan(scratch, df, label):
        if label == "iterates":
            iteration_plans.append(get_executed_plan(df))
        return original_materialize(scratch, df, label)

    monkeypatch.setattr(ScratchSpace, "materialize", capture_plan)
    nodes = spark.range(3).selectExpr("id AS node", "1 AS constant")
    solve_fixed_point(
        nodes,
        nodes.where("node > 0").selectExpr(
            "node", "node - 1 AS neighbour", "0.5D AS weight"
        ),
    )
    edge_side_plans = [
        join.partition("InMemoryTableScan")[0]
        for join in iteration_plans[0].split("SortMergeJoin")[1:]
    ]
    assert ["Exchange" in plan for plan in edge_side_plans] == [
        False
    ] * 6 and "ShuffledHashJoin" not in iteration_plans[0]


def test_solver_converges_on_long_cycle_with_low_exit_probability(spark):
    """Naive fixed-point iteration would need about two million iterations to converge here."""
    nodes = spark.range(9).selectExpr("id AS node", "if(id = 0, 1e-5, 0) AS constant")
    edges = nodes.selectExpr(
        "node", "(node + 1) % 9 AS neighbour", "if(node = 0, 0.9999D, 1) AS weight"
    )
    assert [
        value for _, value in collect_sorted(solve_fixed_point(nodes, edges))
    ] == pytest.approx([0.1] * 9, abs=1e-7)
