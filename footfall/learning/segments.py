"""Behavioural user segmentation."""

from __future__ import annotations

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.events import DEFAULT_FUNNEL_STEPS, named
from footfall.functions.times import to_day
from footfall.learning.training import deduplicate_with_weights
from footfall.operators.revenue import aggregate_sales
from footfall.runtime import materialize, run_concurrently
from footfall.schema import Tables

MEASURES = ("active_days", "views", "carts", "orders")


def compute_behaviour_counts(tables: Tables) -> DataFrame:
    """Count each user's active days, product views, cart adds and orders."""
    activity = (
        tables.events.groupBy("user_id", to_day("ts"))
        .agg(
            F.count_if(named(DEFAULT_FUNNEL_STEPS.view)).alias("views"),
            F.count_if(named(DEFAULT_FUNNEL_STEPS.cart)).alias("carts"),
        )
        .groupBy("user_id")
        .agg(
            F.count("*").alias("active_days"),
            F.sum("views").alias("views"),
            F.sum("carts").alias("carts"),
        )
    )
    return (
        tables.users.join(activity, "user_id", "left")
        .join(aggregate_sales(tables.orders, "user_id"), "user_id", "left")
        .select(
            "user_id", *(F.zeroifnull(measure).alias(measure) for measure in MEASURES)
        )
    )


def _standardize_features(weighted_df: DataFrame) -> list[Column]:
    """Return z-score expressions for the log-transformed measures over all users. Constant measures map to 0."""

    def mean_and_stddev(measure: str) -> Column:
        mean, mean_square = (
            F.sum(F.col("weight") * F.log1p(measure) ** power) / F.sum("weight")
            for power in (1, 2)
        )
        return F.struct(
            mean, F.when(F.min(measure) < F.max(measure), F.sqrt(mean_square - mean**2))
        )

    stats = zip(
        MEASURES, weighted_df.agg(*map(mean_and_stddev, MEASURES)).first(), strict=True
    )
    return [
        (F.log1p(measure) - mean) / stddev if stddev else F.lit(0.0)
        for measure, (mean, stddev) in stats
    ]


def _fit_centroids(points: DataFrame, k: int, seeds: range) -> list[list[float]]:
    """Fit k-means once per seed and return the lowest-cost centroids, or the points if there are at most ``k``."""
    first_rows = points.take(k + 1)
    if len(first_rows) <= k:
        return [row.features.tolist() for row in first_rows]
    estimators = (
        KMeans(k=k, seed=seed, weightCol="weight", tol=0.01) for seed in seeds
    )
    models = run_concurrently(
        points.sparkSession,
        (partial(estimator.fit, points) for estimator in estimators),
    )
    return [
        centroid.tolist()
        for centroid in min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    ]


def segment_users(
    tables: Tables, segments: int = 5, seed: int = 42, starts: int = 3
) -> DataFrame:
    """Return ``compute_behaviour_counts`` with each user's k-means ``segment``. Segment 0 is the least active.

    Users with identical counts are deduplicated into one weighted point, so k-means never iterates over all users.
    """
    counts = materialize(compute_behaviour_counts(tables), "behaviour")
    weighted_df = deduplicate_with_weights(counts.select(*MEASURES))
    features = _standardize_features(weighted_df)
    points = weighted_df.select(
        array_to_vector(F.array(*features)).alias("features"), "weight"
    )
    centroids = _fit_centroids(points, segments, range(seed, seed + starts))

    def squared_distance(centroid: list[float]) -> Column:
        return sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(features, centroid, strict=True)
        )

    distances = F.array(*map(squared_distance, sorted(centroids, key=sum))).cast(
        "array<double>"
    )
    nearest_index = F.array_position("distances", F.array_min("distances")) - 1
    return counts.withColumn("distances", distances).select(
        *counts.columns, nearest_index.cast("int").alias("segment")
    )
