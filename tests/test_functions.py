"""Tests for rounding, time arithmetic and random sampling."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from footfall.functions.draws import KeyedRandom, poisson_from_normal
from footfall.functions.numbers import average_order_value, rate, round_to_cents
from footfall.functions.times import at, seconds_between, to_time_bucket
from footfall.schema import TIMESTAMP_TYPE
from tests.helpers import collect_rows


def test_rates_are_rounded_half_up_without_double_rounding(make):
    cases = {
        (1, 32): "0.0313",
        (57, 800): "0.0713",
        (1, 20001): "0.0000",
        (1, 0): None,
        (2**62, 2**61): "2.0000",
    }
    rates_df = make.frame(cases, part="bigint", whole="bigint").select(
        rate("part", "whole")
    )
    assert [value for (value,) in collect_rows(rates_df)] == list(cases.values())


def test_average_order_value_just_under_half_cent_rounds_down(make):
    df = make.frame(
        [(Decimal("100.00"), 20001), (Decimal("-0.01"), 2)],
        revenue="decimal(10,2)",
        orders="bigint",
    )
    assert collect_rows(df.select(average_order_value("revenue", "orders"))) == [
        ("0.00",),
        ("-0.01",),
    ]


def test_round_to_cents_matches_decimal_rounding(make):
    whole_cents = (*range(300), *range(0, 10**10 - 1, 33333331))
    midpoints = [
        sign * (2 * cents + 1) / 200 for cents in whole_cents for sign in (1, -1)
    ]
    amounts = [
        math.nextafter(midpoint, target)
        for midpoint in midpoints
        for target in (-math.inf, midpoint, math.inf)
    ]
    actual = (
        make.frame([(amount,) for amount in amounts], amount="double")
        .select(round_to_cents("amount"))
        .collect()
    )
    assert [cents for (cents,) in actual] == [
        Decimal(repr(a)).quantize(Decimal("0.01"), ROUND_HALF_UP) for a in amounts
    ]


def test_round_to_cents_returns_null_for_invalid_amounts(make):
    amounts = [
        (math.nan,),
        (math.inf,),
        (-math.inf,),
        (99999999.995,),
        (-1e300,),
        (None,),
    ]
    assert collect_rows(
        make.frame(amounts, amount="double").select(round_to_cents("amount"))
    ) == [(None,)] * len(amounts)


def test_time_arithmetic_ignores_dst_gap(make):
    df = make.frame(
        [(datetime(2025, 3, 9, 1, 59), datetime(2025, 3, 9, 2, 30, 0, 1))],
        start=TIMESTAMP_TYPE,
        end=TIMESTAMP_TYPE,
    )
    result_df = df.select(
        to_time_bucket("end", timedelta(hours=1)), seconds_between("start", "end")
    )
    assert collect_rows(result_df) == [(datetime(2025, 3, 9, 2), "1860.000001")]


def test_time_buckets_have_fixed_width_across_unix_epoch(make):
    df = make.frame(
        [(datetime(1969, 12, 31, 23, 31),), (datetime(1970, 1, 1, 0, 29),)],
        ts=TIMESTAMP_TYPE,
    )
    buckets = collect_rows(df.select(to_time_bucket("ts", timedelta(minutes=30))))
    assert buckets == [(datetime(1969, 12, 31, 23, 30),), (datetime(1970, 1, 1),)]


def test_rejects_timezone_aware_datetime():
    with pytest.raises(ValueError, match="no zone"):
        at(datetime(2025, 1, 1, tzinfo=timezone.utc))


def test_samples_are_uncorrelated_across_salts_seeds_and_keys(spark):
    baseline = KeyedRandom(1, "id").uniform("a")
    variants = (
        KeyedRandom(1, "id").uniform("b"),
        KeyedRandom(2, "id").uniform("a"),
        KeyedRandom(1, F.col("id") + 1).uniform("a"),
    )
    mean, *correlations = (
        spark.range(100_000)
        .agg(F.avg(baseline), *(F.corr(baseline, variant) for variant in variants))
        .first()
    )
    assert mean == pytest.approx(0.5, abs=0.005)
    assert correlations == pytest.approx([0, 0, 0], abs=0.016)


@pytest.mark.parametrize("mean", [1, 2, 3, 1000])
def test_poisson_samples_have_expected_mean_and_variance(spark, mean):
    sample = poisson_from_normal(F.lit(mean), KeyedRandom(1, "id").normal("count"))
    stats = (
        spark.range(200_000)
        .agg(F.avg(sample), F.var_pop(sample), F.avg((sample == 0).cast("int")))
        .first()
    )
    assert list(stats[:2]) == pytest.approx([mean, mean], rel=0.03)
    assert stats[2] == pytest.approx(math.exp(-mean), abs=0.015)
