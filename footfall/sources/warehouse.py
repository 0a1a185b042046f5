"""Warehouse storage for users, events and orders."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.frames import union_by_name
from footfall.runtime import run_concurrently
from footfall.schema import CORE_TABLES, USERS, Table, Tables
from footfall.sources import catalog
from footfall.sources.dataset import Dataset
from footfall.sources.store import Transaction, Snapshot, Store, TimeSpan


def read_core_tables(snapshot: Snapshot) -> Tables:
    """Read users, events and orders from a snapshot."""
    return Tables(*(snapshot.read(table) for table in CORE_TABLES))


class Warehouse(Store):
    """A store that holds the three core tables. ``footfall.plans.loading`` adds validated rows to it."""

    @classmethod
    def over(
        cls,
        dataset: Dataset,
        location: str,
        external_tables: Sequence[Table] = CORE_TABLES,
    ) -> Warehouse:
        """Open ``location``. If it is new, initialize it from the dataset's stored tables without copying them."""
        warehouse = cls(dataset.spark, location)
        if warehouse.version == 0:
            with warehouse.change() as txn:
                for table in external_tables:
                    txn.adopt(table, dataset.path(table))
        return warehouse

    def share(self) -> None:
        """Register the tables in the catalog and write a marker file so later writers keep the catalog in sync."""
        with suppress(FileExistsError):
            if not self.files.exists(self._shared_mark):
                self.files.publish_text("", self._shared_mark)
        catalog.register_snapshot(self.snapshot())

    def commit(self, txn: Transaction) -> None:
        super().commit(txn)
        snapshot = txn.result()
        has_changes = any(
            snapshot.folders_of(table) != txn.before.folders_of(table)
            for table in CORE_TABLES
        )
        if has_changes and self.files.exists(self._shared_mark):
            catalog.register_snapshot(snapshot)

    @property
    def _shared_mark(self) -> str:
        return f"{self.location}/_shared"

    def create(self) -> None:
        """Create the core tables if they do not exist."""
        txn = self.begin()
        for table in CORE_TABLES:
            txn.declare(table)
        if txn.result().tables != txn.before.tables:
            self.commit(txn)

    def fill(self, valid_tables: Tables) -> None:
        """Bulk-load tables that are known to be valid, skipping ids that are already stored.

        Events and orders are partitioned by day and sorted by user for efficient filtering by time and user.
        """
        with self.change() as txn:

            def append_new_rows(table: Table, df: DataFrame) -> None:
                new_rows = df.join(txn.before.read(table), table.id, "left_anti")
                (txn.append if table == USERS else txn.append_partitioned)(
                    table, new_rows
                )

            run_concurrently(
                self.spark,
                (
                    partial(append_new_rows, table, df)
                    for table, df in valid_tables.declared()
                ),
            )

    def tables(self) -> Tables:
        """Read the core tables from a single consistent snapshot."""
        return read_core_tables(self.snapshot())

    def between(self, table: Table, start: datetime, end: datetime) -> DataFrame:
        """Read rows from ``start`` (inclusive) to ``end`` (exclusive), pruning other date partitions."""
        return self.read(table, [TimeSpan(start, end - timedelta(microseconds=1))])

    def describe(self) -> DataFrame:
        """Return one row per stored column with its definition, table row count and non-null count."""
        snapshot = self.snapshot()
        return union_by_name(
            _describe(table, snapshot.read(table)) for table in snapshot.tables.values()
        )


def _describe(table: Table, df: DataFrame) -> DataFrame:
    column_stats = [
        F.struct(
            F.lit(table.name).alias("table_name"),
            F.lit(name).alias("column_name"),
            F.lit(position).alias("column_position"),
            F.lit(sql_type).alias("data_type"),
            F.lit(name in table.required).alias("is_required"),
            F.lit(name in table.key).alias("is_key"),
            F.count("*").alias("row_count"),
            F.count(name).alias("filled_rows"),
        )
        for position, (name, sql_type) in enumerate(df.dtypes, start=1)
    ]
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))
