"""Exact money arithmetic and rounding rules for pricing and reporting.

Amounts are stored as doubles, whose sum depends on the order of addition and hence on partitioning.
Totals are therefore computed in integer pennies and converted back to pounds only for output.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sendworth.functions import ColumnOrName, column


def to_pennies(amount: ColumnOrName) -> Column:
    """Convert pounds to integer pennies, scaling whole pounds separately to keep precision for large amounts."""
    whole_pounds = F.rint(column(amount))
    return whole_pounds.cast("bigint") * 100 + F.rint(
        (column(amount) - whole_pounds) * 100
    ).cast("bigint")


def to_pounds(amount: ColumnOrName) -> Column:
    """Convert pennies to pounds."""
    return column(amount) / 100


def sum_pounds(amount: ColumnOrName) -> Column:
    """Sum amounts in pounds, exact to the penny regardless of row order."""
    return to_pounds(F.sum(to_pennies(amount)))


def to_wide_decimal(number: ColumnOrName) -> Column:
    """Cast an integer to decimal(38,0) to avoid 64-bit overflow in multiplication."""
    return column(number).cast("decimal(38,0)")


def is_finite(number: ColumnOrName) -> Column:
    """Return whether a number is finite, or null for null. NaN is false because Spark orders it above infinity."""
    return F.abs(column(number).cast("double")) < float("inf")


def int_div(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Divide integers, truncating towards zero, without converting to floating point."""
    return F.call_function("div", column(dividend), F.lit(column(divisor)))


def ceil_div(dividend: ColumnOrName, divisor: ColumnOrName | int) -> Column:
    """Divide non-negative integers, rounding up."""
    return int_div(column(dividend) + column(divisor) - 1, divisor)


def round_div(dividend: ColumnOrName, divisor: ColumnOrName) -> Column:
    """Round the exact quotient to the nearest integer, with ties away from zero. Return null for a zero divisor."""
    numerator = to_wide_decimal(dividend)
    denominator = F.nullif(to_wide_decimal(divisor), F.lit(0))
    magnitude = int_div(
        F.abs(numerator) * 2 + F.abs(denominator), F.abs(denominator) * 2
    )
    return F.when((numerator < 0) == (denominator < 0), magnitude).otherwise(-magnitude)


def percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Return `part` as an unrounded percentage of `total`, or null if `total` is zero."""
    return F.try_divide(column(part).cast("double") * 100, column(total).cast("double"))


def rounded_percent(part: ColumnOrName, total: ColumnOrName) -> Column:
    """Calculate a percentage from two integers, rounded to one decimal place with ties away from zero."""
    return round_div(to_wide_decimal(part) * 1000, total) / 10


def round_scaled(number: ColumnOrName, decimals: int) -> Column:
    """Round a price by scaling up, rounding half to even and scaling down, all in floating point."""
    scale = float(10**decimals)
    return F.rint(column(number) * scale) / scale


def round_exact(number: ColumnOrName, decimals: int) -> Column:
    """Round a tariff half to even using the exact binary value of the double.

    `bround` uses the double's shortest decimal representation, which can introduce false ties.
    """
    return F.translate(F.format_number(column(number), decimals), ",", "").cast(
        "double"
    )
