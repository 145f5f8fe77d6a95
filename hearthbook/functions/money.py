"""Exact arithmetic and formatting for money. Values are rounded once, half away from zero."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    format_number,
    lit,
    try_divide,
    try_mod,
    when,
)
from pyspark.sql.types import DecimalType

from hearthbook.schema import TOTAL


def coalesce_zero(amount: Column | str) -> Column:
    """Replace null with 0 and cast to the ``TOTAL`` decimal type."""
    return coalesce(amount, lit(0)).cast(TOTAL)


def sum_or_zero(amount_col: str, where: Column | None = None) -> Column:
    """Sum a column over the rows matching ``where``, returning 0 if there are none."""
    return coalesce_zero(
        F.sum(amount_col if where is None else when(where, col(amount_col)))
    )


def difference(left_col: str, right_col: str) -> Column:
    """Subtract ``right_col`` from ``left_col`` and cast to ``TOTAL``."""
    return (col(left_col) - col(right_col)).cast(TOTAL)


def mean(total: Column, count: Column) -> Column:
    """Return the double nearest to ``total / count``. Integer cents convert to double exactly."""
    return (total * 100).cast("double") / (count * 100)


def ratio(numerator: Column, denominator: Column, scale: int = 2) -> Column:
    """Return the quotient rounded to ``scale`` decimal places, or null for a zero denominator.

    Decimal division already rounds, and double rounding can change the last digit. To avoid this,
    the quotient is truncated to ``scale + 1`` places, which is exact, and then rounded.
    """
    factor = 10 ** (scale + 1)
    scaled = numerator * factor
    truncated = try_divide(scaled - try_mod(scaled, denominator), denominator)
    return F.round(truncated / factor, scale).cast(DecimalType(TOTAL.precision, scale))


def percent(part: Column, total: Column, scale: int = 2) -> Column:
    """Return ``part`` as a rounded percentage of ``total``, or null if ``total`` is 0."""
    return ratio(part * 100, total, scale)


def percent_of_positive(part: Column, total: Column, scale: int = 2) -> Column:
    """Like ``percent``, but return 0 unless ``total`` is positive, as in the monthly report."""
    return when(total > 0, percent(part, total, scale)).otherwise(0)


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division, truncating toward zero."""
    return call_function("div", dividend, lit(divisor))


def to_cents(amount: Column) -> Column:
    """Convert an amount to integer cents."""
    return (amount * 100).cast("long")


def from_cents(cents: Column) -> Column:
    """Convert integer cents to an amount of type ``TOTAL``."""
    return (cents * lit(Decimal("0.01"))).cast(TOTAL)


def format_dollars(amount: Column | str) -> Column:
    """Format an amount for display, e.g. ``$1,234.50`` or ``$-1,234.50``."""
    return concat(lit("$"), format_number(amount, 2))


def format_percent(percentage: Column | str) -> Column:
    """Format a percentage with one decimal place and no thousands separators, e.g. ``1234.5%``."""
    return concat(F.round(percentage, 1).cast("string"), lit("%"))
