"""Table definitions: schemas, keys and not-null constraints."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

TIMESTAMP_TYPE = "timestamp_ntz"
AMOUNT_TYPE = "decimal(10,2)"
TOTAL_TYPE = "decimal(20,2)"
RATE_TYPE = "decimal(18,4)"
SECONDS_TYPE = "decimal(18,6)"


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``columns`` maps names to SQL types, in order. ``key`` lists the primary key columns and ``required``
    the non-nullable ones. ``time`` is the timestamp column used to partition and sort stored rows.
    ``partition`` is a SQL partition expression for tables without a ``time`` column.
    """

    name: str
    columns: dict[str, str] = field(hash=False)
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    time: str | None = None
    partition: str | None = None

    @classmethod
    def like(cls, name: str, df: DataFrame) -> Table:
        """Create a table definition from the schema of ``df``."""
        return cls(name, dict(df.dtypes))

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def partition_by(self) -> str | None:
        return f"CAST({self.time} AS DATE)" if self.time else self.partition

    @property
    def id(self) -> str:
        """The primary key column. The table must have exactly one."""
        (column,) = self.key
        return column


USERS = Table(
    "users",
    {
        "user_id": "bigint",
        "created_at": TIMESTAMP_TYPE,
        "country": "string",
        "acquisition_channel": "string",
    },
    key=("user_id",),
    required=("user_id", "created_at"),
    time="created_at",
)
EVENTS = Table(
    "events",
    {
        "event_id": "bigint",
        "user_id": "bigint",
        "ts": TIMESTAMP_TYPE,
        "event_name": "string",
        "device": "string",
        "page": "string",
    },
    key=("event_id",),
    required=("event_id", "user_id", "ts", "event_name"),
    time="ts",
)
ORDERS = Table(
    "orders",
    {
        "order_id": "bigint",
        "user_id": "bigint",
        "ts": TIMESTAMP_TYPE,
        "amount": AMOUNT_TYPE,
    },
    key=("order_id",),
    required=("order_id", "user_id", "ts", "amount"),
    time="ts",
)
CORE_TABLES = (USERS, EVENTS, ORDERS)

# Incoming rows carry an arrival sequence number and a batch number. Rows with the same arrival_id
# are exact duplicates. Nothing else has been validated yet, and amounts are still floats.
_INGESTION_COLUMNS = {"arrival_id": "bigint", "batch_no": "int"}
INCOMING_USERS = Table("incoming_users", _INGESTION_COLUMNS | USERS.columns)
INCOMING_EVENTS = Table("incoming_events", _INGESTION_COLUMNS | EVENTS.columns)
INCOMING_ORDERS = Table(
    "incoming_orders", _INGESTION_COLUMNS | ORDERS.columns | {"amount": "double"}
)

# Accounts under audit, their full event history, and the verdicts from staff reviews.
AUDIT_USERS = Table("audit_users", USERS.columns)
AUDIT_EVENTS = Table("audit_events", EVENTS.columns)
ACCOUNT_REVIEWS = Table(
    "account_reviews",
    {
        "review_id": "bigint",
        "user_id": "bigint",
        "reviewed_at": TIMESTAMP_TYPE,
        "verdict": "string",
    },
)

EVENT_LINES = Table(
    "event_lines",
    {"line_id": "bigint", "received_at": TIMESTAMP_TYPE, "payload": "string"},
)
CHANNEL_PROFILES = Table(
    "channel_profiles",
    {
        "acquisition_channel": "string",
        "signup_weight": "int",
        "p_view": "double",
        "p_cart": "double",
        "p_buy": "double",
    },
    key=("acquisition_channel",),
)


class Tables(NamedTuple):
    """Related user, event and order DataFrames, either stored or incoming."""

    users: DataFrame
    events: DataFrame
    orders: DataFrame

    def declared(self) -> Iterator[tuple[Table, DataFrame]]:
        """Pair each DataFrame with its core table definition, users first."""
        return zip(CORE_TABLES, self, strict=True)

    def of(self, table: Table) -> DataFrame:
        return getattr(self, table.name)

    def map(self, transform: Callable[[Table, DataFrame], DataFrame]) -> Tables:
        return Tables(*(transform(table, df) for table, df in self.declared()))

    def where(self, condition: Column) -> Tables:
        return Tables(*(df.where(condition) for df in self))
