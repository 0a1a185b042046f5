"""Analysis of page-to-page transitions within sessions.

A path is a page URL without its query string. Events without a page extend their session but do not count as
steps. Steps are ordered by timestamp and then by ``event_id``.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import DEFAULT_FUNNEL_STEPS, named, path_of
from footfall.functions.numbers import rate
from footfall.operators.fixed_point import solve_fixed_point
from footfall.operators.frames import with_group_total
from footfall.operators.moves import get_session_transitions
from footfall.operators.sessions import SESSION_GAP
from footfall.runtime import ScratchSpace, materialize

# Sentinel path for a purchase. It cannot collide with real paths, which never contain a question mark.
_PURCHASE_STATE = "?purchase"


def _count_transitions(
    events: DataFrame, gap: timedelta, path: Column, *extra_aggs: Column
) -> DataFrame:
    """Count transitions (``moves``) per ``from_path`` and ``to_path``. ``to_path`` is null at the end of a session."""
    steps = events.select(
        "user_id", "ts", F.col("event_id").alias("turn"), path.alias("value")
    )
    with ScratchSpace(events.sparkSession, "page-moves") as scratch:
        transitions = get_session_transitions(steps, scratch, gap).toDF(
            "user_id", "from_path", "to_path"
        )
        return materialize(
            transitions.groupBy("from_path", "to_path").agg(
                F.count("*").alias("moves"), *extra_aggs
            ),
            "moves",
        )


def page_transitions(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Count transitions and distinct users per path pair, with the pair's share of all transitions from its source.

    A null ``to_path`` is an exit. Self-transitions are included.
    """
    pairs = _count_transitions(
        events, gap, path_of("page"), F.count_distinct("user_id").alias("users")
    )
    pairs_with_totals = with_group_total(pairs, "from_path", "moves", "moves_out")
    return pairs_with_totals.select(
        *pairs.columns, rate("moves", "moves_out").alias("share")
    )


def _sum_transitions_if(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("moves")).otherwise(0))


def _build_graph(paths: DataFrame, pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return nodes (paths with an integer ``node`` id) and edges (pairs with ``source`` and ``target`` structs).

    This lets the solver join on integers instead of path strings in every iteration.
    """
    nodes = materialize(
        paths.withColumn("node", F.monotonically_increasing_id()), "paths"
    )
    sources = nodes.select(
        F.col("path").alias("from_path"), F.struct("*").alias("source")
    )
    targets = nodes.select(
        F.col("path").alias("to_path"), F.struct("*").alias("target")
    )
    return nodes, pairs.join(sources, "from_path").join(targets, "to_path")


def page_importance(
    events: DataFrame, gap: timedelta = SESSION_GAP, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each path in the transition graph, excluding self-transitions. The ranks sum to 1.

    Dangling nodes redistribute their rank uniformly, as teleportation does. Both add the same constant to every
    path, so the ranks are solved with a constant of 1 and normalized afterwards.
    """
    pairs = _count_transitions(events, gap, path_of("page"))
    changes_path = F.col("from_path") != F.col("to_path")
    paths = (
        pairs.withColumn("path", F.explode(F.array("from_path", "to_path")))
        .where(F.col("path").isNotNull())
        .groupBy("path")
        .agg(
            _sum_transitions_if(
                changes_path & (F.col("path") == F.col("to_path"))
            ).alias("moves_in"),
            _sum_transitions_if(
                changes_path & (F.col("path") == F.col("from_path"))
            ).alias("moves_out"),
        )
    )
    nodes, edges = _build_graph(paths, pairs.where(changes_path))
    weighted_edges = edges.select(
        F.col("target.node"),
        F.col("source.node").alias("neighbour"),
        (damping * F.col("moves") / F.col("source.moves_out")).alias("weight"),
    )
    ranks = solve_fixed_point(nodes.withColumn("constant", F.lit(1.0)), weighted_edges)
    importance = F.col("value") / ranks.agg(F.sum("value")).scalar()
    return nodes.join(ranks, "node").select(
        "path", "moves_in", "moves_out", importance.alias("importance")
    )


def purchase_probability(events: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Compute the probability that a random walk from each path reaches a purchase before an exit.

    The walk follows the observed transitions. Self-transitions only delay the outcome, so they are counted in
    ``moves`` but excluded from the equations.
    """
    path = F.when(named(DEFAULT_FUNNEL_STEPS.purchase), _PURCHASE_STATE).otherwise(
        path_of("page")
    )
    pairs = _count_transitions(events, gap, path).where(
        F.col("from_path") != _PURCHASE_STATE
    )
    leaves_path = ~F.col("to_path").eqNullSafe(F.col("from_path"))
    paths = pairs.groupBy(F.col("from_path").alias("path")).agg(
        F.sum("moves").alias("moves"),
        _sum_transitions_if(leaves_path).alias("moves_out"),
        (
            _sum_transitions_if(F.col("to_path") == _PURCHASE_STATE)
            / _sum_transitions_if(leaves_path)
        ).alias("constant"),
    )
    nodes, edges = _build_graph(paths, pairs.where(leaves_path))
    weighted_edges = edges.select(
        F.col("source.node"),
        F.col("target.node").alias("neighbour"),
        (F.col("moves") / F.col("source.moves_out")).alias("weight"),
    )
    probability = F.least(F.greatest("value", F.lit(0.0)), F.lit(1.0)).alias(
        "purchase_probability"
    )
    return nodes.join(solve_fixed_point(nodes, weighted_edges), "node").select(
        "path", "moves", probability
    )
