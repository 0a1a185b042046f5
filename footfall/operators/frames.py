"""General-purpose operations on DataFrames that Spark has no scalable built-in for."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from footfall.functions.times import to_time_bucket
from footfall.runtime import materialize

_AS_OF_BUCKET_WIDTH = timedelta(minutes=30)
_NUM_SALT_BUCKETS = 64


def union_by_name(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union DataFrames by column name. If ``fill_missing`` is set, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, fill_missing), dfs)


def create_literal_df(
    spark: SparkSession, columns: Mapping[str, str], rows: Iterable[Sequence]
) -> DataFrame:
    """Create a small DataFrame with the given SQL types. Unlike ``createDataFrame``, this needs no Python worker."""
    rows_json = json.dumps(
        [dict(zip(columns, row, strict=True)) for row in rows], default=str
    )
    fields = ", ".join(f"`{name}`: {sql_type}" for name, sql_type in columns.items())
    parsed = F.from_json(
        F.lit(rows_json), f"array<struct<{fields}>>", {"mode": "FAILFAST"}
    )
    return spark.range(1, numPartitions=1).select(F.inline(parsed))


def add_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    start: int = 1,
    keep: Callable[[DataFrame, str], DataFrame] = materialize,
) -> DataFrame:
    """Add a global row number as ``output_col``, beginning at ``start``. The ordering must have no ties.

    An unpartitioned window would run in a single task, so this uses a distributed sort. ``keep`` materializes
    the sorted data so that partition sizes and contents stay consistent after a task retry.
    """
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_piece": F.spark_partition_id(), "_place": F.monotonically_increasing_id()}
    )
    return add_row_number_from_partitions(
        keep(sorted_df, "sorted"), "_piece", "_place", output_col, start
    )


def add_row_number_from_partitions(
    df: DataFrame,
    partition_col: str,
    position_col: str,
    output_col: str,
    start: int = 1,
) -> DataFrame:
    """Replace ``partition_col`` and ``position_col`` with a global row number beginning at ``start``.

    Positions must be consecutive within each partition (the output of one task). The window and the broadcast
    hold only one row per partition, regardless of table size.
    """
    partition_stats = df.groupBy(partition_col).agg(
        F.count("*").alias("_size"), F.min(position_col).alias("_first")
    )
    rows_before = F.sum("_size").over(Window.orderBy(partition_col)) - F.col("_size")
    offsets = partition_stats.select(
        partition_col, (rows_before - F.col("_first") + start).alias("_shift")
    )
    numbered_df = df.join(F.broadcast(offsets), partition_col).withColumn(
        output_col, F.col(position_col) + F.col("_shift")
    )
    return numbered_df.drop(partition_col, position_col, "_shift")


def with_group_total(
    df: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_col`` over all rows with the same non-null ``key``.

    A window or a plain join would send a hot key to a single task. To avoid that skew, keys are salted
    and only the per-salt subtotals are combined.
    """
    salted_df = df.withColumn(
        "_salt", F.pmod(F.xxhash64(*df.columns), _NUM_SALT_BUCKETS)
    )
    subtotals = salted_df.groupBy(key, "_salt").agg(F.sum(value_col).alias(output_col))
    totals = subtotals.withColumn(
        output_col, F.sum(output_col).over(Window.partitionBy(key))
    )
    return salted_df.join(totals, [key, "_salt"]).select(*df.columns, output_col)


def as_of_join(df: DataFrame, history: DataFrame, key: str, time_col: str) -> DataFrame:
    """Join each row to the latest ``history`` values for its key at or before its timestamp.

    Each value column of ``history`` is looked up independently, ignoring nulls. Values must increase with time,
    e.g. a struct whose first field is the timestamp and whose remaining fields break ties.

    Rows are bucketed by time, so a hot key is spread over as many tasks as it has buckets. A row takes the
    latest value in its own bucket, falling back to the value forward-filled from earlier buckets. The forward
    fill only processes one history row per bucket.
    """
    value_cols = [name for name in history.columns if name not in (key, time_col)]
    latest_aggs = [F.max(name).alias(name) for name in value_cols]
    bucket_key = [key, "_slot"]

    def with_time_bucket(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn(
            "_slot", to_time_bucket(time_col, _AS_OF_BUCKET_WIDTH)
        )

    # Reduce both sides to one row per key and timestamp before the union, so duplicates cannot skew a bucket.
    lookups = with_time_bucket(df.select(key, time_col).distinct()).withColumn(
        "_asks", F.lit(True)
    )
    matched_history = with_time_bucket(
        with_time_bucket(history)
        .join(lookups, bucket_key, "left_semi")
        .groupBy(key, time_col)
        .agg(*latest_aggs)
    )
    bucket_window = Window.partitionBy(*bucket_key).orderBy(time_col)
    in_bucket_values = (
        union_by_name([matched_history, lookups], fill_missing=True)
        .withColumns({name: F.max(name).over(bucket_window) for name in value_cols})
        .where("_asks")
    )

    fill_window = Window.partitionBy(key).orderBy("_slot", F.asc_nulls_last("_asks"))
    latest_per_bucket = with_time_bucket(history).groupBy(*bucket_key).agg(*latest_aggs)
    forward_filled = (
        union_by_name(
            [latest_per_bucket, lookups.drop(time_col).distinct()], fill_missing=True
        )
        .select(
            *bucket_key,
            "_asks",
            *(
                F.max(name).over(fill_window).alias(f"_carried_{name}")
                for name in value_cols
            ),
        )
        .where("_asks")
    )

    resolved_cols = (
        F.coalesce(name, f"_carried_{name}").alias(name) for name in value_cols
    )
    as_of_values = in_bucket_values.join(forward_filled, bucket_key, "left").select(
        key, time_col, *resolved_cols
    )
    return df.join(as_of_values, [key, time_col], "left").select(
        *df.columns, *value_cols
    )
