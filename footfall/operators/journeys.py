"""Sequential pattern mining over session events.

A session's event sequence (the ``trail`` column) is its event names, ordered by time and then by id, up to its first
purchase. A session supports a *journey* if the journey is a subsequence of it, not necessarily a contiguous one.

Events are shuffled once to build the sequences. Journeys then grow by one event per pass, as in GSP (Srikant and
Agrawal, 1996): each task counts candidate support in its own sequences, and only those counts are shuffled.
A shared account's session can last for days, so long sequences are split into chunks (the ``piece`` column) that
can be processed by different tasks.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from datetime import timedelta
from fractions import Fraction
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from footfall.functions.events import DEFAULT_FUNNEL_STEPS, named
from footfall.functions.numbers import rate
from footfall.functions.trails import (
    Journey,
    advance_through_pieces,
    count_in_trails,
    cut_runs,
)
from footfall.operators.frames import create_literal_df, union_by_name
from footfall.operators.sessions import SESSION_GAP, SESSION_KEY, assign_session_ids
from footfall.runtime import ScratchSpace, materialize
from footfall.schema import Table

_JOURNEY_COUNTS = Table(
    "counts",
    {"codes": "array<int>", "sessions": "bigint", "converted_sessions": "bigint"},
)


def frequent_journeys(
    events: DataFrame,
    min_sessions: int = 20,
    min_share: float = 0.01,
    gap: timedelta = SESSION_GAP,
    steps_per_piece: int = 100_000,
) -> DataFrame:
    """Return all frequent journeys, of any length, with their conversion rates.

    A journey is frequent if it occurs in at least ``min_sessions`` sessions and ``min_share`` of all sessions.
    The ``journey`` column joins event names with `` > ``, backslash-escaping any ``>`` or backslash within a name.

    Chunks have fewer than ``2 * steps_per_piece`` steps; their size does not affect the result. All candidates of one
    length are sent to every task. Their number depends on the thresholds and user behaviour, not on the user count.
    """
    with ScratchSpace(events.sparkSession, "journeys") as scratch:
        chunks = _build_session_chunks(events, gap, steps_per_piece, scratch)
        num_sessions = chunks.where(F.col("piece") == 0).count()
        min_support = max(
            min_sessions, math.ceil(Fraction(str(min_share)) * num_sessions)
        )

        # Prune rare event names (the chunk count bounds the session count) and encode the rest as indexes in ``names``.
        name_counts = (
            chunks.select(F.explode(F.array_distinct("trail")).alias("name"))
            .dropna()
            .groupBy("name")
            .count()
        )
        names = sorted(
            row.name
            for row in name_counts.where(F.col("count") >= min_support).collect()
        )
        vocabulary = F.lit(names).cast("array<string>")
        codes = F.transform(
            "trail", lambda name: (F.array_position(vocabulary, name) - 1).cast("int")
        )
        encoded_df = scratch.materialize(
            chunks.withColumn("trail", F.filter(codes, lambda code: code >= 0)),
            "trails",
        )

        frequent_dfs = [
            create_literal_df(events.sparkSession, _JOURNEY_COUNTS.columns, [])
        ]
        candidates = [(code,) for code in range(len(names))]
        while candidates:
            frequent_dfs.append(
                scratch.materialize(
                    _count_candidate_support(encoded_df, candidates).where(
                        F.col("sessions") >= min_support
                    ),
                    "journeys",
                )
            )
            candidates = _generate_candidates(
                [tuple(row.codes) for row in frequent_dfs[-1].select("codes").collect()]
            )

        escaped_names = F.transform(
            "codes", lambda code: F.regexp_replace(vocabulary[code], r"[>\\]", r"\\$0")
        )
        metrics = union_by_name(frequent_dfs).select(
            F.array_join(escaped_names, " > ").alias("journey"),
            F.size("codes").alias("journey_length"),
            "sessions",
            "converted_sessions",
            rate("converted_sessions", "sessions").alias("conv_per_session"),
        )
        return materialize(metrics, "journeys")


def _build_session_chunks(
    events: DataFrame, gap: timedelta, steps_per_piece: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each session's ``converted`` flag and event sequence, in chunks indexed from 0 by ``piece``.

    ``whole`` marks single-chunk sessions. The sort distributes even one user's events across many tasks, and each
    task splits its batches into *runs* of consecutive events from the same session.
    """
    steps = events.where(F.isnotnull("ts")).withColumn(
        "purchase", F.coalesce(named(DEFAULT_FUNNEL_STEPS.purchase), F.lit(False))
    )
    sorted_steps = steps.orderBy(
        "user_id", "ts", "event_id", F.desc("purchase")
    ).select(
        "user_id",
        "ts",
        "purchase",
        F.when(F.isnotnull("user_id"), F.col("event_name")).alias("event_name"),
    )
    user_type, ts_type = (sql_type for _, sql_type in sorted_steps.dtypes[:2])
    schema = f"user_id {user_type}, session_start {ts_type}, session_end {ts_type}, converted boolean, whole boolean"
    runs = sorted_steps.mapInArrow(
        partial(cut_runs, gap=gap, most_steps=steps_per_piece),
        f"{schema}, trail array<string>",
    )
    runs = scratch.materialize(
        runs.withColumn("run", F.monotonically_increasing_id()), "runs"
    )
    complete_sessions = runs.where("whole").selectExpr(
        "run AS session", "0L AS piece", "converted", "whole", "trail"
    )
    return complete_sessions.unionByName(
        scratch.materialize(
            _merge_boundary_runs(runs.where("NOT whole"), gap, steps_per_piece),
            "joined",
        )
    )


def _merge_boundary_runs(
    runs: DataFrame, gap: timedelta, steps_per_piece: int
) -> DataFrame:
    """Merge runs at batch boundaries into chunks. The windows process run timestamps and sizes, not event names."""
    session_window = Window.partitionBy(*SESSION_KEY)
    preceding_window = session_window.orderBy("run").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_assignments = (
        assign_session_ids(runs.withColumn("steps", F.size("trail")).drop("trail"), gap)
        .withColumns(
            {
                "session": F.min("run").over(session_window),
                "converted": F.max("converted").over(session_window),
                "purchases_before": F.count_if("converted").over(preceding_window),
                "steps_before": F.zeroifnull(F.sum("steps").over(preceding_window)),
            }
        )
        .where(F.col("purchases_before") == 0)
        .withColumn("piece", F.expr(f"steps_before DIV {steps_per_piece}"))
        .select(
            "run",
            "session",
            "piece",
            "converted",
            (F.max("piece").over(session_window) == 0).alias("whole"),
        )
    )
    sequence = F.flatten(
        F.sort_array(F.collect_list(F.struct("run", "trail")))["trail"]
    ).alias("trail")
    return (
        chunk_assignments.join(runs.select("run", "trail"), "run")
        .groupBy("session", "piece", "converted", "whole")
        .agg(sequence)
    )


def _count_candidate_support(
    chunks: DataFrame, candidates: Sequence[Journey]
) -> DataFrame:
    """Count the ``sessions`` and ``converted_sessions`` containing each candidate, omitting those with no support."""
    complete_sessions = chunks.where("whole").select("converted", "trail")
    partial_counts = complete_sessions.mapInArrow(
        partial(count_in_trails, journeys=candidates), _JOURNEY_COUNTS.ddl
    )

    schema = "session bigint, piece bigint, converted boolean, codes array<int>, advance array<int>"
    transitions = chunks.where("NOT whole").mapInArrow(
        partial(advance_through_pieces, journeys=candidates), schema
    )
    sorted_transitions = F.sort_array(F.collect_list(F.struct("piece", "advance")))
    matched_length = F.aggregate(
        sorted_transitions, F.lit(0), lambda acc, chunk: chunk["advance"][acc]
    )
    multi_chunk_counts = (
        transitions.groupBy("session", "converted", "codes")
        .agg(matched_length.alias("matched"))
        .where(F.col("matched") == F.size("codes"))
        .selectExpr(
            "codes", "1L AS sessions", "CAST(converted AS BIGINT) AS converted_sessions"
        )
    )
    sum_aggs = (F.sum(name).alias(name) for name in ("sessions", "converted_sessions"))
    return (
        partial_counts.unionByName(multi_chunk_counts).groupBy("codes").agg(*sum_aggs)
    )


def _generate_candidates(frequent: Sequence[Journey]) -> list[Journey]:
    """Generate the candidates of length k + 1 whose length-k prefix and suffix are both frequent."""
    extensions_by_prefix = defaultdict(list)
    for journey in frequent:
        extensions_by_prefix[journey[:-1]].append(journey[-1])
    return sorted(
        (*journey, code)
        for journey in frequent
        for code in extensions_by_prefix[journey[1:]]
    )
