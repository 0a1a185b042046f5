"""Exact arithmetic for rates and monetary amounts. Division uses decimals and rounds once, half away from zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from footfall.schema import AMOUNT_TYPE, RATE_TYPE, TOTAL_TYPE


def to_column(value: Column | str) -> Column:
    """Convert a column or column name to a ``Column``, as Spark's built-in functions do."""
    return F.col(value) if isinstance(value, str) else value


def safe_divide(total: Column | str, count: Column | str, scale: int) -> Column:
    """Divide a decimal ``total`` by ``count`` and round to ``scale`` places. Return null if ``count`` is zero.

    ``avg`` would round twice: it rounds to four extra places first, so a mean just under half a cent rounds up.
    """
    return F.round(F.try_divide(total, count), scale)


def rate(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio of two counts to four decimal places, or null if ``denominator`` is zero."""
    return safe_divide(to_column(numerator).cast("decimal(20,0)"), denominator, 4).cast(
        RATE_TYPE
    )


def average_order_value(revenue: Column | str, order_count: Column | str) -> Column:
    """Return the average order value rounded to cents, or null if there are no orders."""
    return safe_divide(revenue, order_count, 2).cast(AMOUNT_TYPE)


def sum_or_zero(revenue: Column | str) -> Column:
    """Cast a summed amount to ``TOTAL_TYPE``, replacing null with 0.00."""
    return F.coalesce(revenue, F.lit(0)).cast(TOTAL_TYPE)


def round_to_cents(amount: Column | str) -> Column:
    """Round a number to cents using its decimal representation, so the float 1.005 becomes 1.01.

    Return null for NaN, infinities and values that overflow ``AMOUNT_TYPE``.
    """
    return to_column(amount).try_cast(AMOUNT_TYPE)
