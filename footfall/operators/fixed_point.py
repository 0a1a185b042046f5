"""Solve ``value(node) = constant(node) + sum of weight * value(neighbour)`` over a graph of any size.

Each step is a join and an aggregation. Plain fixed-point iteration can take thousands of steps, so after each
short cycle the iterates are combined into the estimate with the smallest residual (reduced rank extrapolation;
Eddy, 1979). This collects only one row of inner products per step to the driver.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.runtime import ScratchSpace, scratch_folder, create_isolated_session

# Lineage is truncated after this many steps. This is also the initial cycle length.
_STEPS_PER_CHECKPOINT = 6
_MAX_STEPS_PER_CYCLE = 48
_MIN_LINKS_PER_TASK = 25_000


def solve_fixed_point(
    nodes: DataFrame,
    links: DataFrame,
    tolerance: float = 1e-8,
    max_cycles: int = 200,
    links_per_task: int = 2_000_000,
) -> DataFrame:
    """Return ``node`` and ``value`` for each row of ``nodes``, which has a non-negative ``node`` and a ``constant``.

    ``links`` has ``node``, ``neighbour`` and ``weight``, and plain fixed-point iteration must converge on it.
    The solver stops once the estimated remaining error of every value is within ``tolerance``, which is
    relative for values above 1.
    """
    spark = nodes.sparkSession
    solution_path = scratch_folder(spark, "fixed-point")
    with ScratchSpace(spark, "solver") as scratch:
        links, graph_path = scratch.materialize(links, "links"), scratch.folder("graph")
        hubs = scratch.materialize(_find_hubs(links, links_per_task), "hubs")
        _split_hubs(_add_self_loops(nodes, links), hubs).write.parquet(graph_path)
        graph = _load_partitioned_graph(
            spark, graph_path, links.count(), links_per_task
        ).persist()
        try:
            _iterate(graph, tolerance, max_cycles, scratch).write.parquet(solution_path)
        finally:
            graph.unpersist()
    return spark.read.schema("node bigint, value double").parquet(solution_path)


def _load_partitioned_graph(
    spark: SparkSession, path: str, link_count: int, links_per_task: int
) -> DataFrame:
    """Load the graph, partitioned and sorted once for all steps. Lost cache blocks are recomputed from ``path``.

    There are no hot keys and every step is the same size, so the steps run in a session with AQE disabled.
    """
    parallelism = min(
        spark.sparkContext.defaultParallelism, link_count // _MIN_LINKS_PER_TASK
    )
    session = create_isolated_session(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(
        "spark.sql.shuffle.partitions",
        max(2, parallelism, math.ceil(link_count / links_per_task)),
    )
    graph = session.read.schema(
        "node bigint, neighbour bigint, weight double, constant double"
    ).parquet(path)
    return graph.repartition("neighbour").sortWithinPartitions("neighbour")


def _iterate(
    graph: DataFrame, tolerance: float, max_cycles: int, scratch: ScratchSpace
) -> DataFrame:
    estimate = graph.where("constant IS NOT NULL").selectExpr("node", "constant AS x0")
    steps = _STEPS_PER_CHECKPOINT
    previous_delta = math.inf
    for _ in range(max_cycles):
        iterates = estimate
        for step in range(steps):
            iterates = _add_next_iterate(graph, iterates, step)
            if (step + 1) % _STEPS_PER_CHECKPOINT == 0:
                iterates = scratch.materialize(iterates, "iterates")

        delta, gram_matrix = _measure_changes(iterates, steps)
        if delta == 0 or delta * _estimate_error_factor(gram_matrix) <= tolerance:
            return iterates.where("node >= 0").selectExpr("node", f"x{steps} AS value")
        weighted_sum = " + ".join(
            f"{weight!r}D * x{step}"
            for step, weight in enumerate(_solve_mixing_weights(gram_matrix), start=1)
        )
        estimate = iterates.selectExpr("node", f"{weighted_sum} AS x0")
        # Lengthen the cycle when convergence stalls, as it does on graphs with loops or chains longer than a cycle.
        if delta > previous_delta / 2:
            steps = min(2 * steps, _MAX_STEPS_PER_CYCLE)
        previous_delta = delta
    raise RuntimeError(f"No fixed point within {tolerance} after {max_cycles} cycles.")


def _add_self_loops(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Add a self-loop to each node that carries its constant instead of a weight.

    Each step reads the node's earlier values through this link, so it references the previous step only once.
    This keeps the query plan from doubling in size at every step.
    """
    self_loops = nodes.select(
        "node", F.col("node").alias("neighbour"), F.col("constant").cast("double")
    )
    return links.unionByName(self_loops, allowMissingColumns=True)


def _find_hubs(links: DataFrame, links_per_task: int) -> DataFrame:
    """Return neighbours whose links need several tasks, with that task count (``shares``) and a ``first_relay`` id.

    Relay nodes have negative ids. The unpartitioned window holds fewer rows than there are tasks.
    """
    hubs = (
        links.groupBy("neighbour")
        .agg(F.ceil(F.count("*") / links_per_task).alias("shares"))
        .where("shares > 1")
    )
    return hubs.withColumn(
        "first_relay", -F.sum("shares").over(Window.orderBy("neighbour"))
    )


def _split_hubs(graph: DataFrame, hubs: DataFrame) -> DataFrame:
    """Distribute the links that read from a hub, such as the home page, across relay nodes that replicate its value.

    This eliminates hot join keys without changing the solution.
    """
    relay_id = F.when(
        F.col("constant").isNull(),
        F.col("first_relay") + F.pmod(F.hash("node"), "shares"),
    )
    rerouted = graph.join(hubs, "neighbour", "left").withColumn(
        "neighbour", F.coalesce(relay_id, "neighbour")
    )
    relay_nodes_expr = (
        "explode(sequence(first_relay, first_relay + shares - 1)) AS node"
    )
    relay_links = hubs.selectExpr(relay_nodes_expr, "neighbour", "1D AS weight")
    return rerouted.select(*graph.columns).unionByName(
        _add_self_loops(relay_links.withColumn("constant", F.lit(0)), relay_links)
    )


def _add_next_iterate(graph: DataFrame, iterates: DataFrame, step: int) -> DataFrame:
    """Append the next iterate as a new column after ``x0`` to ``x<step>``."""
    neighbours = iterates.withColumnRenamed("node", "neighbour")
    previous_exprs = (
        f"max(if(constant IS NULL, NULL, x{i})) AS x{i}" for i in range(step + 1)
    )
    next_expr = f"sum(coalesce(constant, weight * x{step})) AS x{step + 1}"
    return (
        graph.join(neighbours, "neighbour")
        .groupBy("node")
        .agg(*map(F.expr, (*previous_exprs, next_expr)))
    )


def _measure_changes(iterates: DataFrame, steps: int) -> tuple[float, np.ndarray]:
    """Return the last step's largest delta and the Gram matrix (inner products) of all steps' deltas."""
    deltas_sql = ", ".join(
        f"(x{step + 1} - x{step}) / greatest(abs(x{steps}), 1)" for step in range(steps)
    )
    products_sql = ", ".join(f"sum(change * changes[{step}])" for step in range(steps))
    step_stats = sorted(
        iterates.selectExpr(f"array({deltas_sql}) AS changes")
        .selectExpr("changes", "posexplode(changes) AS (step, change)")
        .groupBy("step")
        .agg(
            F.max(F.abs("change")).alias("largest"),
            F.expr(f"array({products_sql}) AS products"),
        )
        .collect()
    )
    return (step_stats[-1].largest if step_stats else 0.0), np.array(
        [row.products for row in step_stats]
    )


def _estimate_error_factor(gram_matrix: np.ndarray) -> float:
    """Estimate the remaining error as a multiple of the last delta, assuming deltas keep decaying at the same rate.

    The factor is at least 10 as a safety margin, and is capped to stay within floating-point precision.
    """
    decay_rate = 1 - math.sqrt(gram_matrix[-1, -1] / gram_matrix[-2, -2])
    return 1 / min(max(decay_rate, 1e-5), 0.1)


def _solve_mixing_weights(gram_matrix: np.ndarray) -> list[float]:
    """Return the weights, summing to 1, that minimize the norm of the weighted sum of the steps' deltas."""
    norms = np.sqrt(np.diag(gram_matrix))
    correlations = gram_matrix / np.outer(norms, norms) + 1e-13 * np.eye(len(norms))
    weights = np.linalg.solve(correlations, 1 / norms) / norms
    return (weights / weights.sum()).tolist()
