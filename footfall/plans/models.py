"""The seven models, published as catalog views. Nothing is materialized or cached.

All functions operate on the session's current database.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.functions.times import to_day
from footfall.operators.conversion import (
    conversion_by,
    daily_conversion,
    rolling_conversion,
    rolling_extremes,
)
from footfall.operators.frames import add_row_number_from_partitions, union_by_name
from footfall.operators.quality import find_null_rows, table_profile
from footfall.operators.retention import (
    RETENTION_DAYS,
    mature_cohorts,
    over_retained,
    retention_range,
)
from footfall.operators.sessions import SESSION_KEY, user_session_stats
from footfall.plans import model_views
from footfall.plans.reports import write_results
from footfall.runtime import ScratchSpace, run_concurrently
from footfall.schema import CORE_TABLES, Tables
from footfall.sources.catalog import current_table_sql
from footfall.sources.store import Store
from footfall.sources.warehouse import Warehouse


class Model(NamedTuple):
    """A model's SQL definition, key columns, date column and the column summed as a checksum."""

    definition: str
    key: list[str]
    dated_by: str
    checksum: str


MODELS = {
    "v_daily_kpis": Model(model_views.DAILY_KPIS, ["day"], "day", "dau"),
    "v_daily_funnel": Model(model_views.DAILY_FUNNEL, ["day"], "day", "users_viewed"),
    "v_retention_d1": Model(
        model_views.retention(1), ["signup_day"], "signup_day", "retained_d1"
    ),
    "v_retention_d7": Model(
        model_views.retention(7), ["signup_day"], "signup_day", "retained_d7"
    ),
    "v_retention_summary": Model(
        model_views.retention(*RETENTION_DAYS),
        ["signup_day"],
        "signup_day",
        "retained_d30",
    ),
    "v_sessions": Model(
        model_views.SESSIONS, SESSION_KEY, "session_start", "events_in_session"
    ),
    "v_session_conversion": Model(
        model_views.SESSION_CONVERSION,
        SESSION_KEY,
        "session_start",
        "converted_in_session",
    ),
}


@contextmanager
def using(spark: SparkSession, database: str) -> Iterator[None]:
    """Temporarily set the session's current database to ``database``, creating it if it does not exist."""
    previous_database = spark.catalog.currentDatabase()
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    spark.catalog.setCurrentDatabase(database)
    try:
        yield
    finally:
        spark.catalog.setCurrentDatabase(previous_database)


def publish_models(warehouse: Warehouse, names: Iterable[str] = MODELS) -> None:
    """Create or replace views for the given models and for the ``users``, ``events`` and ``orders`` tables.

    Any session that shares the catalog can query the views. They reflect subsequent commits from any writer
    that shares the catalog, as do previously published models.
    """
    spark = warehouse.spark

    def publish_view(name: str, definition: str) -> None:
        spark.catalog.dropTempView(name)
        spark.sql(
            f"{'ALTER' if spark.catalog.tableExists(name) else 'CREATE'} VIEW {name} AS {definition}"
        )

    warehouse.share()
    run_concurrently(
        spark,
        (
            partial(publish_view, t.name, current_table_sql(warehouse.location, t))
            for t in CORE_TABLES
        ),
    )
    run_concurrently(
        spark, (partial(publish_view, name, MODELS[name].definition) for name in names)
    )


def read_model(spark: SparkSession, name: str) -> DataFrame:
    """Read a published model, sorted by its key."""
    return spark.table(name).orderBy(*MODELS[name].key)


def query_models(
    warehouse: Warehouse, query: str, names: Iterable[str] = MODELS
) -> DataFrame:
    """Publish the given models and run a SQL query against them and the core tables."""
    publish_models(warehouse, names)
    return warehouse.spark.sql(query)


def inspect_models(spark: SparkSession) -> DataFrame:
    """Return one row per published model with its row count, date range and checksum."""

    def profile_model(name: str, model: Model) -> DataFrame:
        return spark.table(name).agg(
            F.lit(name).alias("model_name"),
            F.count("*").alias("row_count"),
            F.min(to_day(model.dated_by)).alias("first_day"),
            F.max(to_day(model.dated_by)).alias("last_day"),
            F.zeroifnull(F.sum(model.checksum)).alias("total"),
        )

    return union_by_name(
        run_concurrently(
            spark, (partial(profile_model, *entry) for entry in MODELS.items())
        )
    )


def build_model_checks(
    spark: SparkSession, today: date | None = None
) -> dict[str, DataFrame]:
    """Build the post-publish checks. ``dateless_cohorts`` and ``over_retained_cohorts`` should be empty."""
    retention_d1_df = spark.table("v_retention_d1")
    return {
        "tables": table_profile(Tables(*map(spark.table, Tables._fields))),
        "models": inspect_models(spark),
        "mature_cohorts": mature_cohorts(
            read_model(spark, "v_retention_summary"), today
        ),
        "user_session_stats": user_session_stats(spark.table("v_sessions")),
        "dateless_cohorts": find_null_rows(retention_d1_df, "signup_day"),
        "over_retained_cohorts": over_retained(retention_d1_df),
    }


def write_model_reports(store: Store) -> dict[str, DataFrame]:
    """Write the retention range and the four conversion reports from the published models. Sessions are built once."""
    spark = store.spark
    required_cols = (
        "user_id",
        "session_start",
        "viewed_in_session",
        "converted_in_session",
    )
    with ScratchSpace(spark, "model-reports") as scratch:
        sessions_df = scratch.materialize(
            spark.table("v_session_conversion").select(*required_cols), "sessions"
        )
        daily_df = daily_conversion(sessions_df)
        reports = {
            "retention_range": retention_range(spark.table("v_retention_summary")),
            "channel_conversion": conversion_by(sessions_df, spark.table("users")),
            "daily_conversion": daily_df,
            "rolling_conversion": rolling_conversion(daily_df),
            "rolling_extremes": rolling_extremes(rolling_conversion(daily_df)),
        }
        return write_results(store, reports)


def export_model(store: Store, name: str) -> None:
    """Export a published model, sorted by key within each file and across files in file number order."""
    write_results(store, {name: read_model(store.spark, name)})


def read_export(store: Store, name: str) -> DataFrame:
    """Read an exported model and add ``row_position``, each row's physical position across the ordered files."""
    part_number = F.regexp_extract("_metadata.file_name", r"^part-(\d+)-", 1).cast(
        "int"
    )
    file_counter = F.regexp_extract(
        "_metadata.file_name", r"[-.]c(\d+)\.[\w.]+$", 1
    ).cast("int")
    indexed_df = store.read(name).withColumns(
        {
            "_file": F.struct(part_number, file_counter),
            "_place": F.col("_metadata.row_index"),
        }
    )
    return add_row_number_from_partitions(indexed_df, "_file", "_place", "row_position")
