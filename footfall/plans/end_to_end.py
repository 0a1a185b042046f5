"""End-to-end pipeline, from warehouse creation to reports."""

from __future__ import annotations

from datetime import datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from footfall.operators.conversion import conversion_by
from footfall.plans.loading import BatchOutcome, load_batches
from footfall.plans.models import publish_models
from footfall.plans.reports import run_quality_checks, write_standard_reports
from footfall.runtime import run_concurrently
from footfall.sources.dataset import Dataset
from footfall.sources.store import Store
from footfall.sources.warehouse import Warehouse


class RunResults(NamedTuple):
    """Results of a pipeline run: batch outcomes, written reports, quality check results and conversion by channel."""

    batches: list[BatchOutcome]
    reports: dict[str, DataFrame]
    verdicts: DataFrame
    channel_conversion: DataFrame


def run_warehouse(
    dataset: Dataset, location: str, as_of: datetime | None = None
) -> RunResults:
    """Create and populate the tables, load incoming batches, publish the models, and write reports and quality checks.

    Output goes to ``warehouse``, ``reports`` and ``checks`` under ``location``. Rerunning adds no rows.
    """
    spark = dataset.spark
    warehouse = Warehouse(spark, f"{location}/warehouse")
    warehouse.create()
    warehouse.fill(dataset.stored)
    batch_outcomes = load_batches(warehouse, dataset.offered)
    publish_models(warehouse)

    tables = warehouse.tables()
    reports, check_results = run_concurrently(
        spark,
        [
            partial(
                write_standard_reports, tables, Store(spark, f"{location}/reports")
            ),
            partial(
                run_quality_checks, tables, Store(spark, f"{location}/checks"), as_of
            ),
        ],
    )
    return RunResults(
        batch_outcomes,
        reports,
        check_results,
        conversion_by(spark.table("v_session_conversion"), tables.users),
    )
