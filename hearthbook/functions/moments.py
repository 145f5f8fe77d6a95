"""Mean, sample standard deviation and z-score computed from exact sums.

Spark's ``stddev_samp`` accumulates doubles, so its last digits depend on partitioning and it can
be slightly above 0 for constant amounts. Decimal sums are deterministic, so a row exactly on a
threshold is classified the same way in every run.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    rint,
    signum,
    sqrt,
    struct,
    try_divide,
    try_multiply,
    try_subtract,
)

_CENTS_PER_UNIT = 100


def aggregate_moments(amount_col: str) -> Column:
    """Aggregate amounts into a struct of ``n`` (count), ``cents`` (sum) and ``scatter``.

    ``scatter`` is ``n * sum(x^2) - sum(x)^2``, in squared cents.
    """
    n = count(amount_col)
    sum_cents = F.sum(amount_col) * _CENTS_PER_UNIT
    sum_squares = F.sum(col(amount_col) * col(amount_col)) * _CENTS_PER_UNIT**2
    exact = try_subtract(
        try_multiply(n, sum_squares), try_multiply(sum_cents, sum_cents)
    )
    overflow_fallback = n * sum_squares.cast("double") - F.pow(sum_cents, 2)
    return struct(
        n.alias("n"),
        sum_cents.cast("double").alias("cents"),
        coalesce(exact.cast("double"), greatest(overflow_fallback, lit(0.0))).alias(
            "scatter"
        ),
    )


def mean_from_moments(stats: Column) -> Column:
    """Return the mean amount."""
    return stats["cents"] / (stats["n"] * _CENTS_PER_UNIT)


def stddev_from_moments(stats: Column) -> Column:
    """Return the sample standard deviation, or null for a single row."""
    n = stats["n"].cast("double")
    return sqrt(try_divide(stats["scatter"], n * (n - 1))) / _CENTS_PER_UNIT


def is_stddev_within(stats: Column, percent: int) -> Column:
    """Check whether the sample standard deviation is at most ``percent``% of the absolute mean."""
    n = stats["n"]
    return (
        stats["scatter"] * n * 100**2 <= F.pow(stats["cents"], 2) * (n - 1) * percent**2
    )


def z_score(amount: Column, stats: Column) -> Column:
    """Return the sample z-score of ``amount``, or null if the variance is zero.

    The squared score is computed as a single division of two integers, so mathematically equal
    scores compare equal, even across groups.
    """
    n = stats["n"].cast("double")
    scaled_diff = n * rint(amount.cast("double") * _CENTS_PER_UNIT) - stats["cents"]
    return signum(scaled_diff) * sqrt(
        try_divide(scaled_diff * scaled_diff * (n - 1), n * stats["scatter"])
    )
