"""Calendar month arithmetic."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    array,
    lit,
    month,
    sequence,
    transform,
    trunc,
    year,
)


def month_start(date: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date, "month")


def month_index(date: Column | str) -> Column:
    """Return a sequential month index. Subtracting two indices gives the difference in months."""
    return year(date) * 12 + month(date)


def month_range(start: Column | str, end: Column | str) -> Column:
    """Return an array of month start dates from ``start`` to ``end``, inclusive."""
    offsets = sequence(lit(0), month_index(end) - month_index(start))
    return transform(offsets, lambda offset: add_months(start, offset))


def months_after(last_month: Column | str, num_months: int) -> Column:
    """Return an array of the ``num_months`` month start dates following ``last_month``."""
    return array(
        *(add_months(last_month, offset) for offset in range(1, num_months + 1))
    )
