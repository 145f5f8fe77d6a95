"""Locale-independent string functions."""

from pyspark.sql import Column
from pyspark.sql.functions import collate, lower


def lower_case(text: Column | str) -> Column:
    """Convert to lowercase using Unicode rules. Plain ``lower`` depends on the executor locale."""
    return collate(lower(collate(text, "UNICODE")), "UTF8_BINARY")
