"""Row id utilities: deduplication, detecting existing ids and allocating new ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from footfall.operators.frames import add_row_number
from footfall.schema import Tables

_WORD_SHIFT = 6
_WORD_BITS = 1 << _WORD_SHIFT


def deduplicate_by_id(
    df: DataFrame, key: str, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Keep the first row for each id and drop rows with a null id.

    By default, rows are ordered by ``arrival_id``, or by all non-key columns if it is absent. In that case the
    input is a standalone table rather than an incoming batch, so it is only shuffled if it has duplicate ids.
    This uses an aggregation instead of a window so that hot ids are partially aggregated before the shuffle.
    """
    df = df.where(F.col(key).isNotNull())
    value_cols = [name for name in df.columns if name != key]
    if order_by is None and "arrival_id" in value_cols:
        order_by = ["arrival_id"]
    if order_by is None and not has_duplicate_ids(df, key):
        return df
    first_row = F.min_by(F.struct(*value_cols), F.struct(*(order_by or value_cols)))
    return (
        df.groupBy(key)
        .agg(first_row.alias("_first"))
        .select(key, "_first.*")
        .select(*df.columns)
    )


def build_id_bitmaps(df: DataFrame, key: str) -> DataFrame:
    """Pack integer ids into bitmaps: a bitmask (``bits``) and row count (``rows``) per ``word`` of 64 consecutive ids.

    Ids are nearly sequential, so this shuffles about fifty times less data than the raw ids.
    """
    bit = F.call_function(
        "shiftleft",
        F.lit(1).cast("bigint"),
        F.col(key).bitwiseAND(_WORD_BITS - 1).cast("int"),
    )
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(F.shiftright(F.col(key).cast("bigint"), _WORD_SHIFT).alias("word"))
        .agg(F.bit_or(bit).alias("bits"), F.count("*").alias("rows"))
    )


def has_duplicate_ids(df: DataFrame, key: str) -> bool:
    """Return whether any id appears in more than one row."""
    return (
        not build_id_bitmaps(df, key)
        .where(F.col("rows") > F.bit_count("bits"))
        .isEmpty()
    )


def held_ids(existing_df: DataFrame, incoming_df: DataFrame, key: str) -> DataFrame:
    """Return the distinct incoming ids that are already in ``existing_df``."""
    return intersect_id_bitmaps(
        build_id_bitmaps(existing_df, key), build_id_bitmaps(incoming_df, key), key
    )


def intersect_id_bitmaps(
    existing_bitmaps: DataFrame, incoming_bitmaps: DataFrame, key: str
) -> DataFrame:
    """Return the ids present in both ``build_id_bitmaps`` outputs, as column ``key``."""
    common_bits = F.col("stored.bits").bitwiseAND(F.col("offered.bits"))
    return (
        existing_bitmaps.alias("stored")
        .join(incoming_bitmaps.alias("offered"), "word")
        .where(common_bits != 0)
        .select(
            "word",
            common_bits.alias("shared"),
            F.explode(F.sequence(F.lit(0), F.lit(_WORD_BITS - 1))).alias("bit"),
        )
        .where(F.getbit("shared", "bit") == 1)
        .select((F.shiftleft("word", _WORD_SHIFT) + F.col("bit")).alias(key))
    )


def new_rows(
    incoming_df: DataFrame,
    existing_df: DataFrame,
    key: str,
    order_by: Sequence[str] | None = None,
) -> DataFrame:
    """Return the rows to append: the first incoming row for each new id. Existing rows always take precedence."""
    deduplicated_df = deduplicate_by_id(incoming_df, key, order_by)
    return deduplicated_df.join(
        held_ids(existing_df, incoming_df, key), key, "left_anti"
    ).select(*incoming_df.columns)


def _next_id_df(df: DataFrame, key: str) -> DataFrame:
    return df.agg(F.zeroifnull(F.max(key)) + 1)


def next_id(df: DataFrame, key: str) -> int:
    """Return the maximum id plus 1, or 1 if the table is empty. Gaps below the maximum are not reused."""
    return _next_id_df(df, key).first()[0]


def next_ids(tables: Tables) -> DataFrame:
    """Return a single row with the ``next_id`` of each table."""
    next_id_cols = (
        _next_id_df(df, table.id).scalar().alias(f"next_{table.id}")
        for table, df in tables.declared()
    )
    return tables.users.sparkSession.range(1, numPartitions=1).select(*next_id_cols)


def assign_ids(incoming_df: DataFrame, existing_df: DataFrame, key: str) -> DataFrame:
    """Map each incoming row to a new sequential id in arrival order, starting after the maximum existing id."""
    arrivals = incoming_df.select(
        "arrival_id", F.col(key).alias(f"offered_{key}")
    ).distinct()
    return add_row_number(
        arrivals, ["arrival_id"], f"new_{key}", start=next_id(existing_df, key)
    )
