"""Human-readable reports and data quality checks."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.operators.activity import daily_active_users
from footfall.operators.frames import union_by_name
from footfall.operators.funnels import user_funnel
from footfall.operators.quality import (
    find_duplicates,
    find_future_rows,
    find_negative_rows,
    find_null_rows,
    find_orphans,
)
from footfall.operators.revenue import revenue_by
from footfall.runtime import current_time, run_concurrently
from footfall.schema import Table, Tables
from footfall.sources.store import Store

_METRIC_VALUE_TYPE = "decimal(24,4)"


def write_results(
    store: Store, results: Mapping[str, DataFrame]
) -> dict[str, DataFrame]:
    """Write each result to its own directory and read it back. Previous results are replaced in one transaction."""
    with store.change() as txn:
        writes = (
            partial(txn.replace, Table.like(name, df), df)
            for name, df in results.items()
        )
        return dict(zip(results, run_concurrently(store.spark, writes), strict=True))


def write_standard_reports(tables: Tables, store: Store) -> dict[str, DataFrame]:
    """Write daily active users as ``dau``, the user funnel as ``funnel`` and revenue by channel as ``revenue``."""
    reports = {
        "dau": daily_active_users(tables.events),
        "funnel": user_funnel(tables.events),
        "revenue": revenue_by(tables.orders, tables.users),
    }
    return write_results(store, reports)


def unpivot_reports(reports: Mapping[str, DataFrame]) -> DataFrame:
    """Unpivot the standard reports into one row per report, label and metric, keeping null values."""
    label_cols = {"dau": "day", "funnel": None, "revenue": "acquisition_channel"}

    def unpivot_report(report_name: str, label_col: str | None) -> DataFrame:
        def to_metric_struct(metric: str) -> Column:
            return F.struct(
                F.lit(metric).alias("metric"),
                F.col(metric).cast(_METRIC_VALUE_TYPE).alias("metric_value"),
            )

        df = reports[report_name]
        return df.select(
            F.lit(report_name).alias("report"),
            (F.col(label_col) if label_col else F.lit(None))
            .cast("string")
            .alias("label"),
            F.inline(
                F.array(
                    *(
                        to_metric_struct(name)
                        for name in df.columns
                        if name != label_col
                    )
                )
            ),
        )

    return union_by_name(
        unpivot_report(report_name, label_col)
        for report_name, label_col in label_cols.items()
    )


def run_quality_checks(
    tables: Tables, store: Store, clock: datetime | None = None
) -> DataFrame:
    """Run all six checks with the same reference time, write their failing rows and return pass/fail per check."""
    clock = clock or current_time(store.spark)
    checks = {
        "null_signups": find_null_rows(tables.users, "created_at"),
        "orphan_events": find_orphans(tables.events, tables.users),
        "negative_orders": find_negative_rows(tables.orders),
        "duplicate_events": find_duplicates(tables.events),
        "future_events": find_future_rows(tables.events, clock),
        "future_orders": find_future_rows(tables.orders, clock),
    }
    counts = (
        df.agg(F.lit(name).alias("check_name"), F.count("*").alias("findings"))
        for name, df in write_results(store, checks).items()
    )
    return union_by_name(counts).withColumn("passed", F.col("findings") == 0)
