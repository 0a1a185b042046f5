"""Queries that generate synthetic test data to extend the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.operators import synthetic
from footfall.operators.keys import next_id
from footfall.plans import generation
from footfall.queries.common import REFERENCE_TIME, scratch_warehouse
from footfall.sources.dataset import Dataset

SEED = 42


def synth_users(
    spark: SparkSession, data_dir: str, count: int | None = None, seed: int = SEED
) -> DataFrame:
    """Generate users that continue the stored id sequence. ``count`` defaults to the number of stored users."""
    dataset = Dataset(spark, data_dir)
    count = dataset.users.count() if count is None else count
    return synthetic.generate_users(
        dataset.channel_profiles,
        count,
        next_id(dataset.users, "user_id"),
        REFERENCE_TIME,
        seed,
    )


def synth_visits(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate a first visit and random return visits for every stored user."""
    visits = synthetic.generate_visits(
        Dataset(spark, data_dir).users, REFERENCE_TIME, seed
    )
    return visits.select("user_id", "visit_no", "visit_kind", "visit_start")


def synth_orders(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Generate an order with a random amount for every stored purchase event."""
    dataset = Dataset(spark, data_dir)
    return synthetic.generate_orders(
        dataset.events, next_id(dataset.orders, "order_id"), seed
    )


def synth_batch_load(spark: SparkSession, data_dir: str, seed: int = SEED) -> DataFrame:
    """Double the user count with synthetic users, load their events and orders, and audit the new rows."""
    dataset = Dataset(spark, data_dir)
    warehouse = scratch_warehouse(dataset)
    start_version = warehouse.version
    generation.add_synthetic_batch(
        warehouse, dataset.users.count(), REFERENCE_TIME, seed, dataset.channel_profiles
    )
    return generation.audit_batch(warehouse, start_version)
