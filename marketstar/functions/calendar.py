"""Calendar arithmetic on timestamps and dates."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def day_difference(end: Column, start: Column) -> Column:
    """Whole calendar days from ``start`` to ``end``: midnights crossed.

    23:00 to 01:00 the next day is one day. Both sides are reduced to their
    calendar date first; null when either side is null.
    """
    return F.datediff(F.to_date(end), F.to_date(start))


def month_start(value: Column) -> Column:
    """First day of the value's month, as a date."""
    return F.trunc(F.to_date(value), "month")


def months_between_starts(later: Column, earlier: Column) -> Column:
    """Whole calendar months between the months of two dates (0 for the same month)."""
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")
