"""Date helpers: month boundaries for job parameters, and date parts of date columns."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_add,
    date_format,
    dayofweek,
    last_day,
    least,
    rpad,
    trunc,
    year,
)

MONTHS_PER_YEAR = 12

# Dashboards expect day and month names padded to the longest one, "Wednesday" or "September".
NAME_WIDTH = 9


def month_start(day: date, offset: int = 0) -> date:
    """Return the first day of the month ``offset`` months from ``day``."""
    year_offset, month_index = divmod(day.month - 1 + offset, MONTHS_PER_YEAR)
    return date(day.year + year_offset, month_index + 1, 1)


def month_end(day: date, offset: int = 0) -> date:
    """Return the last day of the month ``offset`` months from ``day``."""
    return month_start(day, offset + 1) - timedelta(days=1)


def add_months(day: date, months: int) -> date:
    """Add ``months`` months to ``day``, clamping to the last day of the target month."""
    return min(
        month_start(day, months) + timedelta(days=day.day - 1), month_end(day, months)
    )


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the calendar months from ``start`` to ``end``, ignoring the day of month."""
    return (year(end) - year(start)) * MONTHS_PER_YEAR + F.month(end) - F.month(start)


def day_in_month(month: Column, day: Column) -> Column:
    """Return the date of ``day`` in the month starting on ``month``, clamped to month end."""
    return least(date_add(month, day - 1), last_day(month))


def day_of_week(date_col: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(date_col) - 1


def day_name(date_col: Column | str) -> Column:
    """Return the English weekday name, right-padded to ``NAME_WIDTH``."""
    return rpad(date_format(date_col, "EEEE"), NAME_WIDTH, " ")


def month_name(date_col: Column | str) -> Column:
    """Return the English month name, right-padded to ``NAME_WIDTH``."""
    return rpad(date_format(date_col, "MMMM"), NAME_WIDTH, " ")


def month_label(date_col: Column | str) -> Column:
    """Format a date as a month label, e.g. ``2024-12``."""
    return date_format(date_col, "yyyy-MM")


def quarter_label(date_col: Column | str) -> Column:
    """Format a date as a quarter label, e.g. ``2024Q4``."""
    return date_format(date_col, "yyyy'Q'Q")
