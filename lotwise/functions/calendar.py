"""Calendar buckets and date labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_start(c: Column | str) -> Column:
    """The first day of the month of a timestamp, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def week_start(c: Column | str) -> Column:
    """The Monday on or before the day of a timestamp, as a date."""
    return F.to_date(F.date_trunc("week", _col(c)))


def days_between(later: Column | str, earlier: Column | str) -> Column:
    """Elapsed days between two timestamps, fractions included."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / F.lit(86_400_000_000.0)


def long_date_label(c: Column | str) -> Column:
    """A day written like 'March 05, 2025'."""
    return F.date_format(_col(c), "MMMM dd, yyyy")


def previous_month_label(c: Column | str) -> Column:
    """The month before a date, written like 'February 2025', the period a monthly report covers."""
    return F.date_format(F.add_months(F.trunc(F.to_date(_col(c)), "month"), -1), "MMMM yyyy")
