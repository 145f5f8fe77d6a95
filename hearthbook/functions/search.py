"""Binary search as a column expression."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, get, lit, split, when


def integer_array(values: Sequence[int]) -> Column:
    """Build a constant, non-empty bigint array, sent to Spark as one string regardless of size."""
    return split(lit(",".join(map(str, values))), ",").cast("array<bigint>")


def binary_search_floor(sorted_values: Sequence[int], value: Column) -> Column:
    """Return the index of the last element <= ``value`` in an ascending sequence, or -1."""
    sorted_array = integer_array(sorted_values)

    def advance(index: Column, step: Column) -> Column:
        return when(get(sorted_array, index + step) <= value, index + step).otherwise(
            index
        )

    steps = [2**bit for bit in reversed(range(len(sorted_values).bit_length()))]
    return aggregate(lit(steps), lit(-1), advance)
