"""Distributed connected components for graphs too large for a single machine.

Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
(2014). Both preserve the components and never increase the edge count, and together they flatten even a long chain
in a logarithmic number of iterations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.runtime import ScratchSpace


def find_connected_components(edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return each ``child`` with the smallest node in its component as ``parent``.

    Input edges must have ``child`` greater than ``parent``. Adjacency lists are never collected: neighbours are only
    combined in aggregations and in joins of two materialized tables, where Spark can split skewed keys.
    """
    while True:
        edges = scratch.materialize(edges.distinct(), "edges")
        parent_stats = edges.groupBy("child").agg(
            F.min("parent").alias("lowest"), F.count("*").alias("parents")
        )
        parent_stats = scratch.materialize(
            parent_stats.withColumnRenamed("child", "parent"), "parents"
        )
        large_star = edges.join(parent_stats, "parent", "left")
        if (
            parent_stats.where("parents > 1").isEmpty()
            and large_star.where("lowest IS NOT NULL").isEmpty()
        ):
            return edges
        large_star = scratch.materialize(
            large_star.select("child", F.coalesce("lowest", "parent").alias("parent")),
            "raised",
        )
        min_parents = scratch.materialize(
            large_star.groupBy("child").agg(F.min("parent").alias("lowest")), "lowest"
        )
        new_child = F.when(
            F.col("parent") == F.col("lowest"), F.col("child")
        ).otherwise(F.col("parent"))
        edges = large_star.join(min_parents, "child").select(
            new_child.alias("child"), F.col("lowest").alias("parent")
        )
