"""Tests for general-purpose DataFrame operators against brute-force results."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from footfall.operators import frames, keys
from footfall.schema import TIMESTAMP_TYPE
from tests.helpers import collect_sorted, make_timestamp


def test_rows_are_numbered_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(500).select(F.xxhash64("id").alias("value")).repartition(7)
    numbered_rows = collect_sorted(
        frames.add_row_number(df, ["value"], "number", start=2**40)
    )
    assert [number for _, number in numbered_rows] == list(range(2**40, 2**40 + 500))


def test_group_total_is_added_to_every_row(spark):
    df = spark.range(300).select(F.least("id", F.lit(2)).alias("key"), "id")
    result_df = frames.with_group_total(df, "key", "id", "total")
    assert collect_sorted(result_df) == [
        (0, 0, 0),
        (1, 1, 1),
        *((2, n, sum(range(2, 300))) for n in range(2, 300)),
    ]


def test_as_of_join_returns_latest_value_at_or_before_timestamp(make):
    rng = random.Random(3)

    def generate_rows(count: int) -> list[tuple]:
        return [
            (
                rng.randrange(4),
                make_timestamp() + timedelta(minutes=10 * rng.randrange(90)),
            )
            for _ in range(count)
        ]

    left_rows = generate_rows(120)
    right_rows = [(key, ts, ts) for key, ts in generate_rows(40) if key]
    result_df = frames.as_of_join(
        make.frame(left_rows, key="bigint", ts=TIMESTAMP_TYPE),
        make.frame(right_rows, key="bigint", ts=TIMESTAMP_TYPE, seen=TIMESTAMP_TYPE),
        "key",
        "ts",
    )
    assert collect_sorted(result_df) == [
        (
            key,
            ts,
            max(
                (
                    right_ts
                    for right_key, _, right_ts in right_rows
                    if right_key == key and right_ts <= ts
                ),
                default=None,
            ),
        )
        for key, ts in sorted(left_rows)
    ]


def test_create_literal_df_raises_on_type_mismatch(spark):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        frames.create_literal_df(spark, {"id": "bigint"}, [("seven",)]).collect()


def test_existing_id_lookup_is_exact_at_bitmap_word_and_int64_boundaries(make):
    shared_ids = [-(2**63), -65, -64, -1, 0, 63, 64, 2**63 - 1]
    existing_df = make.frame([(n,) for n in (*shared_ids, 1, 62, 2**40)], id="bigint")
    incoming_df = make.frame(
        [(n,) for n in (*shared_ids, *shared_ids, None, -2, 2, 2**40 + 32)], id="bigint"
    )
    assert collect_sorted(keys.held_ids(existing_df, incoming_df, "id")) == [
        (n,) for n in shared_ids
    ]
    assert (
        keys.has_duplicate_ids(existing_df, "id"),
        keys.has_duplicate_ids(incoming_df, "id"),
    ) == (False, True)


def test_deduplicate_by_id_preserves_nulls_in_first_row(make):
    rows = [(2, 7, "later"), (1, 7, None), (3, None, "no key")]
    df = make.frame(rows, arrival_id="bigint", id="bigint", text="string")
    assert collect_sorted(keys.deduplicate_by_id(df, "id")) == [(1, 7, None)]
