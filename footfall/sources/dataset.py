"""A directory of input tables, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.schema import (
    CHANNEL_PROFILES,
    CORE_TABLES,
    EVENT_LINES,
    EVENTS,
    INCOMING_EVENTS,
    INCOMING_ORDERS,
    INCOMING_USERS,
    ORDERS,
    USERS,
    Table,
    Tables,
)


@dataclass(frozen=True)
class Dataset:
    """Reads input tables with their declared schemas. Only the requested tables need to exist.

    ``app_users``, ``app_events`` and ``app_orders`` contain the stored rows. ``incoming_users``,
    ``incoming_events`` and ``incoming_orders`` contain the rows awaiting ingestion.
    """

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        prefix = "app_" if table in CORE_TABLES else ""
        return f"{self.folder}/{prefix}{table.name}.parquet"

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    @property
    def users(self) -> DataFrame:
        return self.read(USERS)

    @property
    def events(self) -> DataFrame:
        return self.read(EVENTS)

    @property
    def orders(self) -> DataFrame:
        return self.read(ORDERS)

    @property
    def stored(self) -> Tables:
        return Tables(self.users, self.events, self.orders)

    @property
    def offered_users(self) -> DataFrame:
        return self.read(INCOMING_USERS)

    @property
    def offered_events(self) -> DataFrame:
        return self.read(INCOMING_EVENTS)

    @property
    def offered_orders(self) -> DataFrame:
        return self.read(INCOMING_ORDERS)

    @property
    def offered(self) -> Tables:
        return Tables(self.offered_users, self.offered_events, self.offered_orders)

    @property
    def event_lines(self) -> DataFrame:
        return self.read(EVENT_LINES)

    @property
    def channel_profiles(self) -> DataFrame:
        return self.read(CHANNEL_PROFILES)
