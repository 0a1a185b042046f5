"""Validate incoming rows against table constraints, which Parquet does not enforce."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.numbers import round_to_cents
from footfall.operators.frames import union_by_name
from footfall.schema import USERS, Table, Tables

MISSING_VALUE = "missing_value"
BAD_AMOUNT = "bad_amount"
UNKNOWN_USER = "unknown_user"


def cast_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Cast the table's columns to their declared types. Values that cannot be cast become null."""
    source_types = dict(df.dtypes)
    return df.withColumns(
        {
            name: F.col(name).try_cast(dtype)
            for name, dtype in table.columns.items()
            if source_types[name] != dtype
        }
    )


def cast_amounts(orders: DataFrame) -> DataFrame:
    """Round amounts to exact cents. Where the cast fails, ``fits`` is false and the amount is null."""
    rounded_amount = round_to_cents("amount")
    return orders.withColumns(
        {
            "amount": rounded_amount,
            "fits": F.col("amount").isNull() | rounded_amount.isNotNull(),
        }
    )


def _is_missing(table: Table, column: str) -> Column:
    """Check whether a column is null after casting to its stored type. Uncastable amounts are reported separately."""
    return F.isnull(
        column if column == "amount" else F.col(column).try_cast(table.columns[column])
    )


def has_missing_value(table: Table) -> Column:
    """Check whether any required value is missing. Empty strings and NaN do not count as missing."""
    return reduce(
        operator.or_, (_is_missing(table, column) for column in table.required)
    )


def amount_violation() -> Column:
    """Return the reason an amount is invalid after rounding to cents, or null if the amount is valid or null."""
    amount = F.col("amount")
    rounded_amount = round_to_cents("amount")
    return (
        F.when(F.isnan(amount) | (F.abs(amount) == float("inf")), "not_finite")
        .when(amount.isNotNull() & rounded_amount.isNull(), "too_large")
        .when(rounded_amount < 0, "negative")
    )


def row_violation(table: Table) -> Column:
    """Return an incoming row's first row-level violation, or null if it has none. Stored data is not checked."""
    violation = F.when(has_missing_value(table), MISSING_VALUE)
    if "amount" in table.columns:
        violation = violation.when(amount_violation().isNotNull(), BAD_AMOUNT)
    return violation


def filter_valid_rows(incoming: DataFrame, table: Table) -> DataFrame:
    """Return the incoming rows that pass row-level validation, cast to the table schema."""
    return cast_to_schema(incoming.where(row_violation(table).isNull()), table)


def not_null_violations(incoming: Tables) -> DataFrame:
    """Return one row for each required value missing from an incoming record."""

    def find_violations(table: Table, df: DataFrame) -> DataFrame:
        missing_cols = F.array_compact(
            F.array(
                *(F.when(_is_missing(table, name), name) for name in table.required)
            )
        )
        return df.where(has_missing_value(table)).select(
            F.lit(table.name).alias("table_name"),
            "arrival_id",
            F.explode(missing_cols).alias("column_name"),
            "batch_no",
        )

    return union_by_name(incoming.map(find_violations)).distinct()


def primary_key_violations(stored: Tables, incoming: Tables) -> DataFrame:
    """Return the null and duplicate primary keys each table would have if all incoming rows were appended."""

    def find_violations(table: Table, stored_df: DataFrame) -> DataFrame:
        row_id = F.col(table.id).alias("row_id")
        keys = stored_df.select(row_id, F.lit(True).alias("is_stored")).unionByName(
            incoming.of(table).select(row_id, F.lit(False).alias("is_stored"))
        )
        return (
            keys.groupBy("row_id")
            .agg(
                F.count_if("is_stored").alias("stored_rows"),
                F.count_if(~F.col("is_stored")).alias("offered_rows"),
            )
            .where(
                F.col("row_id").isNull()
                | (F.col("stored_rows") + F.col("offered_rows") > 1)
            )
            .select(F.lit(table.name).alias("table_name"), "*")
        )

    return union_by_name(stored.map(find_violations))


def foreign_key_violations(stored_users: DataFrame, incoming: Tables) -> DataFrame:
    """Return incoming events and orders whose user is neither stored nor present in the same or an earlier batch.

    Each (user, batch) pair is checked once, regardless of how many rows reference it.
    """
    user_references = union_by_name(
        df.select(
            F.lit(table.name).alias("table_name"),
            "arrival_id",
            "batch_no",
            F.col(table.id).alias("row_id"),
            "user_id",
        )
        for table, df in incoming.declared()
        if table != USERS
    )
    first_batches = incoming.users.groupBy("user_id").agg(
        F.min("batch_no").alias("first_batch")
    )
    unmatched_keys = (
        user_references.select("user_id", "batch_no")
        .distinct()
        .join(stored_users, "user_id", "left_anti")
        .join(first_batches, "user_id", "left")
        .where(
            F.col("first_batch").isNull() | (F.col("first_batch") > F.col("batch_no"))
        )
    )
    violations = user_references.join(
        unmatched_keys, ["user_id", "batch_no"], "left_semi"
    )
    return violations.dropDuplicates(["table_name", "arrival_id"]).select(
        *user_references.columns
    )


def amount_violations(incoming_orders: DataFrame) -> DataFrame:
    """Return each incoming order with an invalid amount, along with the reason."""
    return (
        incoming_orders.select(
            "arrival_id", "batch_no", "order_id", amount_violation().alias("violation")
        )
        .where(F.col("violation").isNotNull())
        .distinct()
    )
