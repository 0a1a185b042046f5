"""Helpers for building small test tables and comparing results."""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date, datetime, time, timedelta
from decimal import Decimal
from itertools import zip_longest
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from footfall import schema
from footfall.schema import Table, Tables
from footfall.sources.dataset import Dataset

VIEW = "view_product"
CART = "add_to_cart"
BUY = "purchase"
BASE_DATE = date(2024, 3, 15)
MICROSECOND = timedelta(microseconds=1)

INCOMING_TABLES = (
    schema.INCOMING_USERS,
    schema.INCOMING_EVENTS,
    schema.INCOMING_ORDERS,
)
INPUT_TABLES = (
    *schema.CORE_TABLES,
    *INCOMING_TABLES,
    schema.EVENT_LINES,
    schema.CHANNEL_PROFILES,
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    schema.TIMESTAMP_TYPE: pa.timestamp("us"),
    schema.AMOUNT_TYPE: pa.decimal128(10, 2),
}


def day(number: int) -> date:
    return BASE_DATE + timedelta(days=number)


def make_timestamp(time_of_day: str = "12:00", on_day: int = 0) -> datetime:
    return datetime.combine(day(on_day), time.fromisoformat(time_of_day))


def arrow_table(columns: Mapping[str, str], rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table, padding short rows with nulls."""
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[sql_type]) for name, sql_type in columns.items()]
    )
    return pa.Table.from_pylist(
        [dict(zip_longest(columns, row)) for row in rows], arrow_schema
    )


def write_dataset(data_dir: Path, rows: Mapping[Table, Iterable[Sequence]]) -> str:
    """Write every input table to ``data_dir`` as Parquet. Tables missing from ``rows`` are written empty."""
    dataset = Dataset(None, str(data_dir))
    for table in INPUT_TABLES:
        pq.write_table(
            arrow_table(table.columns, rows.get(table, [])),
            dataset.path(table),
            row_group_size=400,
        )
    return str(data_dir)


def write_and_read_events(
    spark: SparkSession, data_dir: Path, rows: Iterable[Sequence]
) -> DataFrame:
    """Like ``Rows.events``, but backed by a file, for inputs too large to embed in a query plan."""
    rows_with_ids = [(event_id, *row) for event_id, row in enumerate(rows, start=1)]
    return Dataset(
        spark, write_dataset(data_dir, {schema.EVENTS: rows_with_ids})
    ).events


class Rows:
    """Factory for building test DataFrames from tuples."""

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def frame(self, rows: Iterable[Sequence], **columns: str) -> DataFrame:
        return self.spark.createDataFrame(
            arrow_table(columns, rows), Table("rows", columns).ddl
        )

    def table(self, table: Table, rows: Iterable[Sequence]) -> DataFrame:
        return self.frame(rows, **table.columns)

    def users(self, *rows: Sequence) -> DataFrame:
        return self.table(schema.USERS, rows)

    def events(self, *rows: Sequence) -> DataFrame:
        """Build events from ``(user_id, ts, event_name, device, page)`` tuples, with ids starting at 1."""
        return self.table(
            schema.EVENTS,
            [(event_id, *row) for event_id, row in enumerate(rows, start=1)],
        )

    def orders(self, *rows: Sequence) -> DataFrame:
        """Build orders from ``(user_id, ts, amount as a string)`` tuples, with ids starting at 1."""
        rows_with_ids = [
            (order_id, user_id, ts, Decimal(amount))
            for order_id, (user_id, ts, amount) in enumerate(rows, start=1)
        ]
        return self.table(schema.ORDERS, rows_with_ids)

    def offer(
        self, users: Iterable = (), events: Iterable = (), orders: Iterable = ()
    ) -> Tables:
        """Build the incoming tables from ``(batch_no, id, ...)`` tuples given in arrival order."""
        sequenced_rows = (
            [(seq, *row) for seq, row in enumerate(rows, start=1)]
            for rows in (users, events, orders)
        )
        return Tables(*map(self.table, INCOMING_TABLES, sequenced_rows))


def collect_rows(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order. Decimals become strings so that comparisons include their scale."""
    collected = (rows.select(*columns) if columns else rows).collect()
    return [
        tuple(str(value) if isinstance(value, Decimal) else value for value in row)
        for row in collected
    ]


def collect_sorted(rows: DataFrame, *columns: str) -> list[tuple]:
    """Like ``collect_rows``, but sorted, with nulls first."""
    return sorted(
        collect_rows(rows, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for table in INPUT_TABLES:
        path = Path(Dataset(None, data_dir).path(table))
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(result: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result`` matches the DuckDB query in column names, types and rows, ignoring only row order."""
    actual = result.toArrow()
    expected = connect_duckdb(data_dir).sql(sql).to_arrow_table()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    actual_rows, expected_rows = (
        Counter(tuple(row.values()) for row in t.to_pylist())
        for t in (actual, expected)
    )
    assert (actual_rows - expected_rows, expected_rows - actual_rows) == (
        Counter(),
        Counter(),
    ), data_dir


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


def measure_shuffle_reads(
    spark: SparkSession, action: Callable[[], object]
) -> list[int]:
    """Run ``action`` and return the number of shuffle records read by each of its tasks."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stages = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    task_lists = [status_store.taskList(stage, 0, 10_000) for stage in stages]
    metrics = (
        tasks.apply(n).taskMetrics().get()
        for tasks in task_lists
        for n in range(tasks.size())
    )
    return [task.shuffleReadMetrics().recordsRead() for task in metrics]
